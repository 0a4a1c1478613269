"""Previous-row values along an ordered sequence per key.

A plain ``lag`` window sends every row of a key to one task and sorts it
there.  When a bucket expression is given (for example the hour of the
event time) the sequence is split into (key, bucket) window partitions, so a
hot key is spread over many tasks.  The first row of each bucket takes its
previous values from the last row of the key's preceding non-empty bucket,
taken from one row per (key, bucket), a table that is tiny next to the
input.  Both branches start from the same windowed rows, so the input is
scanned and shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  values: Sequence[str], bucket: Column | None = None,
                  prefix: str = "prev_") -> DataFrame:
    """Add ``<prefix><value>`` columns holding the previous row's values.

    Rows are ordered by ``order`` (ascending, a total order within a key);
    the first row of each key gets NULLs.  ``keys`` must not be NULL.
    ``bucket`` must never decrease along ``order`` within a key.
    """
    keys, order, values = list(keys), list(order), list(values)
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(*order)
        return df.select("*", *[F.lag(v).over(w).alias(prefix + v) for v in values])

    b = "__bucket"
    staged = df.withColumn(b, bucket)
    w = Window.partitionBy(*keys, b).orderBy(*order)
    whole_bucket = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    inner = staged.select(
        "*",
        F.row_number().over(w).alias("__rn"),
        *[F.lag(v).over(w).alias("__lag_" + v) for v in values],
        F.last(F.struct(*values)).over(whole_bucket).alias("__tail"),
    )
    # One row per (key, bucket) carries the bucket's last values; the previous
    # non-empty bucket's tail is then a lag over this much smaller table.
    wk = Window.partitionBy(*keys).orderBy(b)
    before = (inner.where(F.col("__rn") == 1)
              .select(*keys, b, F.lag("__tail").over(wk).alias("__before")))
    joined = inner.join(before, on=[*keys, b], how="left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[F.when(F.col("__rn") == 1, F.col("__before." + v)).otherwise(F.col("__lag_" + v)).alias(prefix + v)
          for v in values],
    )


def with_running_total(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                       bucket: Column | None = None, name: str = "running_total",
                       inclusive: bool = True) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before (and, if ``inclusive``, at) each row.

    Rows are ordered by ``order`` (a total order within a key).  With a
    ``bucket`` expression the sum is split like :func:`with_previous`: a
    running sum inside each (key, bucket) window partition, plus an offset
    equal to the total of the key's earlier buckets, taken from one row per
    bucket.  ``bucket`` must never decrease along ``order``.
    """
    keys, order = list(keys), list(order)
    v = F.coalesce(F.col(value), F.lit(0))
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        total = F.sum(v).over(w)
        return df.withColumn(name, total if inclusive else total - v)

    b = "__bucket"
    w = Window.partitionBy(*keys, b).orderBy(*order)
    inner = df.withColumn(b, bucket).select(
        "*",
        F.row_number().over(w).alias("__rn"),
        F.sum(v).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("__within"),
        F.sum(v).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("__bucket_total"),
    )
    wk = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (inner.where(F.col("__rn") == 1)
               .select(*keys, b, F.coalesce(F.sum("__bucket_total").over(wk), F.lit(0)).alias("__offset")))
    total = F.col("__offset") + F.col("__within")
    return (inner.join(offsets, on=[*keys, b], how="left")
            .select(*[F.col(c) for c in df.columns], (total if inclusive else total - v).alias(name)))
