"""Storage listings as DataFrames.

A listing is a table of (path, size, modification time).  Markers such as
``_SUCCESS`` and hidden files such as ``.part.crc`` are not data: a data
file's name (the text after the last ``/``) starts with neither ``_`` nor
``.``.  :func:`list_files` produces a listing from storage with Spark's
``binaryFile`` source without ever reading file contents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def file_name(path: Column) -> Column:
    """The text after the last ``/`` of a path."""
    return F.regexp_extract(path, r"[^/]*$", 0)


def is_data_file(path: Column) -> Column:
    name = file_name(path)
    return ~(name.startswith("_") | name.startswith("."))


def list_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """(path, size, modified_at) of every file under ``root`` matching ``glob``; contents are not read."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root).select("path", F.col("length").alias("size"),
                                    F.col("modificationTime").alias("modified_at"))
