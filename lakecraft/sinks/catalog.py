"""Catalog operations: external tables over files and table descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakecraft.sinks.tables import ensure_schema
from lakecraft.sources.csv import CSV_OPTIONS


def register_csv_table(spark: SparkSession, table: str, location: str, header: bool = True) -> DataFrame:
    """Create the schema if missing, drop an older table of that name and define a CSV table over files.

    The table points at the files (nothing is copied) and reads every column
    as text with names from the header; dropping it leaves the files.
    """
    ensure_schema(spark, table)
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:t)", args={"t": table})
    options = {**CSV_OPTIONS, "header": str(header).lower(), "inferSchema": "false"}
    spark.catalog.createTable(table, path=location, source="csv", **options)
    return spark.table(table)


def describe_columns(spark: SparkSession, table: str) -> DataFrame:
    """One row per column in table order: position, name, SQL type, nullability, table comment."""
    fields = spark.table(table).schema.fields
    comment = spark.catalog.getTable(table).description
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable, comment) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "position int, col_name string, data_type string, nullable boolean, "
                                       "table_comment string")
