"""Readers for files and file listings."""
