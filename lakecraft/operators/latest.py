"""Pick one row per key by an ordering, as an aggregate.

``row_number() OVER (PARTITION BY key ORDER BY ...) = 1`` sends every row of
a key to one task.  Expressing "first row per key" as ``min`` over a struct
whose leading fields are the sort key lets Spark aggregate partially on the
map side, so a key that holds a third of the input still leaves each map
task as a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], sort_key: Sequence[Column],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row whose ``sort_key`` struct is smallest.

    ``sort_key`` fields compare left to right, NULLs first.  To make a field
    descending negate it (numbers) or use :func:`descending_time`.  Remaining
    ties are broken by the row's own values, so the result is deterministic.
    """
    cols = list(columns) if columns is not None else list(df.columns)
    ordered = [k.alias(f"__k{i}") for i, k in enumerate(sort_key)]
    best = F.min(F.struct(*ordered, F.struct(*[F.col(c) for c in cols]).alias("__row")))
    return df.groupBy(*[F.col(k) for k in keys]).agg(best.alias("__best")).select("__best.__row.*")


def last_per_key(df: DataFrame, keys: Sequence[str], sort_key: Sequence[Column],
                 columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row whose ``sort_key`` struct is largest (ties: greatest row)."""
    cols = list(columns) if columns is not None else list(df.columns)
    ordered = [k.alias(f"__k{i}") for i, k in enumerate(sort_key)]
    best = F.max(F.struct(*ordered, F.struct(*[F.col(c) for c in cols]).alias("__row")))
    return df.groupBy(*[F.col(k) for k in keys]).agg(best.alias("__best")).select("__best.__row.*")


def descending_time(ts) -> Column:
    """Sort-key field that orders a timestamp newest first (NULLs stay first)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return -F.unix_micros(c)


def nulls_last(c) -> Column:
    """Sort-key field that puts NULL values of ``c`` after all others."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull()
