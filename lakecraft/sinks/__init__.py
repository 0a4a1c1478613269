"""Writing DataFrames to files and catalog tables."""
