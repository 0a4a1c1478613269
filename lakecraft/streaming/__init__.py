"""Incremental ingestion of landed files and refresh of derived views."""
