"""Data-quality expectations and column statistics as Spark aggregates.

An expectation reports ``element_count`` (all rows), ``unexpected_count``
and ``success = unexpected_count <= (1 - mostly) * element_count``.

* uniqueness: every non-NULL row whose value occurs more than once is
  unexpected; NULLs are ignored.  Computed with ``groupBy(value).count()``,
  which aggregates partially, so a value holding a third of the rows costs
  no more than any other.
* not-null: NULL rows are unexpected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Expectation:
    """One rule of a suite: ``kind`` is ``"unique"`` or ``"not_null"``."""

    rule: str
    kind: str
    column: str
    mostly: float = 1.0


REPORT_SCHEMA = T.StructType([
    T.StructField("rule", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("mostly", T.DoubleType()),
    T.StructField("element_count", T.LongType()),
    T.StructField("unexpected_count", T.LongType()),
    T.StructField("unexpected_percent", T.DoubleType()),
    T.StructField("success", T.BooleanType()),
])


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """``(value, occurrences)`` for every non-NULL value that occurs more than once."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def _success(unexpected, elements, mostly: float):
    return unexpected <= F.lit(1.0 - mostly) * elements


def expectation_report(df: DataFrame, e: Expectation) -> DataFrame:
    """One report row for one expectation (see module docstring)."""
    elements = df.agg(F.count(F.lit(1)).alias("n"))
    if e.kind == "unique":
        unexpected = repeated_values(df, e.column).agg(
            F.coalesce(F.sum("occurrences"), F.lit(0)).cast("bigint").alias("u"))
    elif e.kind == "not_null":
        unexpected = df.agg(F.count_if(F.col(e.column).isNull()).alias("u"))
    else:
        raise ValueError(f"unknown expectation kind {e.kind!r}")
    n = elements.scalar()
    u = unexpected.scalar()
    return elements.select(
        F.lit(e.rule).alias("rule"),
        F.lit(e.column).alias("column_name"),
        F.lit(float(e.mostly)).alias("mostly"),
        n.cast("bigint").alias("element_count"),
        u.cast("bigint").alias("unexpected_count"),
        F.when(n == 0, F.lit(0.0)).otherwise(F.lit(100.0) * u / n).alias("unexpected_percent"),
        _success(u, n, e.mostly).alias("success"),
    )


def validate_suite(df: DataFrame, rules: Sequence[Expectation], suite: str = "suite") -> DataFrame:
    """One row per rule plus a ``suite`` row whose success is the AND of all rules."""
    reports = [expectation_report(df, e) for e in rules]
    union = reports[0]
    for r in reports[1:]:
        union = union.unionByName(r)
    overall = union.agg(F.bool_and("success").alias("success")).select(
        F.lit(suite).alias("rule"),
        F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("double").alias("mostly"),
        F.lit(None).cast("bigint").alias("element_count"),
        F.lit(None).cast("bigint").alias("unexpected_count"),
        F.lit(None).cast("double").alias("unexpected_percent"),
        F.col("success"),
    )
    return union.unionByName(overall)


def unique_with_offenders(df: DataFrame, column: str, mostly: float) -> DataFrame:
    """Uniqueness expectation with one row per repeated value.

    Columns: value, occurrences, element_count, unexpected_count, success.
    When nothing repeats there is one row with a NULL value and 0 occurrences.
    """
    spark: SparkSession = df.sparkSession
    repeated = repeated_values(df, column)
    n = df.agg(F.count(F.lit(1))).scalar()
    u = repeated.agg(F.coalesce(F.sum("occurrences"), F.lit(0)).cast("bigint")).scalar()
    empty_marker = (spark.range(1)
                    .where(~repeated.exists())
                    .select(F.lit(None).cast(df.schema[column].dataType).alias("value"),
                            F.lit(0).cast("bigint").alias("occurrences")))
    rows = repeated.unionByName(empty_marker)
    return rows.select(
        F.col("value"), F.col("occurrences"),
        n.cast("bigint").alias("element_count"),
        u.alias("unexpected_count"),
        _success(u, n, mostly).alias("success"),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: NULL rows, blank text rows (strings only) and the row count, in one pass."""
    aggs = [F.count(F.lit(1)).alias("__total")]
    for f in df.schema.fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n__{f.name}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(F.col(f.name).rlike(r"^\s*$")).alias(f"b__{f.name}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"b__{f.name}"))
    wide = df.agg(*aggs)
    rows = F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 F.col(f"n__{f.name}").alias("null_count"),
                 F.col(f"b__{f.name}").alias("blank_count"))
        for f in df.schema.fields]))
    return wide.select(rows, F.col("__total").alias("total_rows"))


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Summary statistics per column, reshaped to one row per column.

    count (non-NULL), nulls, exact distinct count, min and max as text (numbers
    compared as numbers, strings in binary order), and mean and sample stddev
    for numeric columns (NULL otherwise).  Distinct counts multiply the rows they
    read, so they have an aggregate of their own that carries nothing else.
    """
    names = list(columns) if columns is not None else list(df.columns)
    aggs = []
    for i, name in enumerate(names):
        c = F.col(name)
        numeric = isinstance(df.schema[name].dataType, _NUMERIC)
        aggs += [
            F.count(c).alias(f"c{i}"),
            F.count_if(c.isNull()).alias(f"n{i}"),
            F.min(c).cast("string").alias(f"lo{i}"),
            F.max(c).cast("string").alias(f"hi{i}"),
            (F.avg(c) if numeric else F.lit(None)).cast("double").alias(f"m{i}"),
            (F.stddev_samp(c) if numeric else F.lit(None)).cast("double").alias(f"s{i}"),
        ]
    statistics = df.agg(*aggs).select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(f"c{i}").alias("count"), F.col(f"n{i}").alias("nulls"),
                 F.col(f"lo{i}").alias("min_value"), F.col(f"hi{i}").alias("max_value"),
                 F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("stddev"))
        for i, name in enumerate(names)])))
    distinct = df.agg(*[F.count_distinct(F.col(name)).alias(f"d{i}") for i, name in enumerate(names)]).select(
        F.inline(F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(f"d{i}").alias("distinct_count"))
                           for i, name in enumerate(names)])))
    return statistics.join(distinct, "column_name").select(
        "column_name", "count", "nulls", "distinct_count", "min_value", "max_value", "mean", "stddev")
