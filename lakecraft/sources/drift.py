"""Load folders whose files changed their layout over time into one table.

Columns are found by name: under the name of the table, or another one that they
had once.  Folders of the same layout are read together, so the plan grows with
the number of layouts and not with that of folders.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def folder_layouts(spark: SparkSession, folders: Sequence[str]) -> dict[str, list[tuple[str, str]]]:
    """Column names and types of each folder's Parquet files, in their order."""
    return {folder: spark.read.option("mergeSchema", True).parquet(folder).dtypes for folder in folders}


def layout_report(spark: SparkSession, layouts: Mapping[str, list[tuple[str, str]]]) -> DataFrame:
    """One row per folder and column: its place, name and type."""
    rows = [(folder, place, *column) for folder, columns in layouts.items() for place, column in enumerate(columns, 1)]
    return spark.createDataFrame(rows, "folder string, place int, column_name string, data_type string")


def load_drifted(spark: SparkSession, layouts: Mapping[str, list[tuple[str, str]]], schema: str,
                 other_names: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """All rows of all folders with the columns and types of ``schema`` (DDL text).

    ``other_names`` gives, for a column, the names that it had in other layouts.
    A column that a layout lacks is null there.  A column that no name accounts
    for, two columns for one name, and a value that doesn't fit its type are
    errors, so that nothing is lost unnoticed.
    """
    fields, other_names = spark.createDataFrame([], schema).schema.fields, other_names or {}
    alike: dict[tuple, list[str]] = {}
    for folder, columns in layouts.items():
        alike.setdefault(tuple(sorted(columns)), []).append(folder)

    def load(columns: tuple, folders: list[str]) -> DataFrame:
        present, chosen = dict(columns), []
        for field in fields:
            names = [n for n in (field.name, *other_names.get(field.name, ())) if n in present]
            if len(names) > 1:
                raise ValueError(f"{folders[0]} has several columns for {field.name}: {', '.join(names)}")
            if not names:
                chosen.append(F.lit(None).cast(field.dataType).alias(field.name))
                continue
            given = F.col("`%s`" % names[0])
            value = given.try_cast(field.dataType)
            lost = given.isNotNull() & value.isNull()
            chosen.append(F.when(lost, F.raise_error(F.concat(F.lit(f"{names[0]} doesn't fit {field.name}: "), given.cast("string"))))
                          .otherwise(value).alias(field.name))
            del present[names[0]]
        if present:
            raise ValueError(f"{folders[0]} has unknown columns: {', '.join(sorted(present))}")
        return spark.read.option("mergeSchema", True).parquet(*folders).select(*chosen)

    if not alike:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.union, [load(columns, folders) for columns, folders in alike.items()])
