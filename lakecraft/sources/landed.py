"""One batch loader for folders landed in different file formats and places."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Landed:
    """A folder, file or glob by its URI, the format to read it in, and what that format's reader needs."""

    location: str
    format: str
    schema: str | None = None
    options: Mapping[str, str | bool] = field(default_factory=dict)


def load_landed(spark: SparkSession, sources: Sequence[Landed], schema: str) -> DataFrame:
    """All rows of all ``sources`` with the columns of ``schema`` (DDL text) and ``source_format``.

    Formats are never guessed from names.  Columns are matched by name and must
    convert to their type without loss.  A missing location, an unknown format
    or an empty list of sources is an error.
    """
    if not sources:
        raise ValueError("nothing to load: no sources are given")
    typed = spark.createDataFrame([], schema).schema

    def load(source: Landed) -> DataFrame:
        reader = spark.read.format(source.format).options(**source.options)
        if source.schema is not None:
            reader = reader.schema(source.schema)
        return reader.load(source.location).to(typed).withColumn("source_format", F.lit(source.format))

    return reduce(DataFrame.unionByName, map(load, sources))
