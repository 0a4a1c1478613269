"""Local outlier factor for one-dimensional series, computed inside Spark.

Following Breunig, Kriegel, Ng and Sander, "LOF: Identifying Density-Based
Local Outliers" (SIGMOD 2000), with exactly k neighbours per point:

    N(p)       the kk = min(k, n - 1) nearest other points of p's series
    kdist(o)   the largest distance from o to a point of N(o)
    reach(p,o) max(|p - o|, kdist(o))
    lrd(p)     1 / (mean of reach(p, o) over N(p) + 1e-10)
    lof(p)     mean of lrd(o) over N(p) / lrd(p)

In one dimension the kk nearest points of p lie within k rows of p once the
series is sorted by value, so every step is a ``rowsBetween(-k, k)`` window
over the same sort: no cross join and no pairs beyond n * 2k.  Neighbours
tie on distance first, then on their value (smaller first), then on how
close they sit in the sort; points with equal values have equal scores, so
that last rule never changes a number.  The three windows share one shuffle
and one sort per series key.  There a series is one window partition, which
suits series that are bounded by construction (one point per measurement or
per day).  A series of any length is cut into stretches of its value-sorted
points first, which overlap so that every score still sees all points that it
depends on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecraft.operators.sequence import with_running_total


def local_outlier_factor(df: DataFrame, keys: Sequence[str], value: str, tiebreak: str,
                         k: int = 10, cut: float = 1.5) -> DataFrame:
    """Add ``lof`` (double) and ``label`` (int: -1 outlier, 1 inlier) per row.

    ``value`` is the numeric feature, ``tiebreak`` a column that makes the
    sort within a key total.  A series of one point gets a NULL ``lof`` and
    label 1.

    Neighbours are chosen once (step 1) by walking outward from the row
    through its value-sorted frame, and kept as sort positions; the later
    steps collect one number per row over the same frame and look
    neighbours up by position.
    """
    keys = list(keys)
    order = Window.partitionBy(*keys).orderBy(F.col(value), F.col(tiebreak))
    frame = order.rowsBetween(-k, k)
    staged = df.select(
        "*",
        F.col(value).cast("double").alias("__x"),
        F.row_number().over(order).alias("__pos"),
        F.least(F.lit(k), F.count(F.lit(1)).over(Window.partitionBy(*keys)) - 1).cast("int").alias("__kk"),
    )
    # Frame arrays start at sort position max(pos - k, 1): neighbour q sits at index q - that + 1.
    first_in_frame = F.greatest(F.col("__pos") - F.lit(k), F.lit(1))

    # Step 1: walk outward from the row through its value-sorted frame, taking the nearer side each time
    # (ties: the smaller value, i.e. the left side, unless both are at distance 0, then the closer position).
    left_d = "(__x - try_element_at(__cands, acc.l).x)"
    right_d = "(try_element_at(__cands, acc.r).x - __x)"
    take_left = (f"(acc.r > size(__cands)) OR (acc.l >= 1 AND ({left_d} < {right_d} OR ({left_d} = {right_d} "
                 f"AND ({left_d} > 0 OR (__self - acc.l) <= (acc.r - __self)))))")
    walk = (
        "CASE WHEN __kk > 0 THEN aggregate(sequence(1, __kk), "
        "named_struct('l', __self - 1, 'r', __self + 1, 'nb', cast(array() AS array<struct<d: double, q: int>>)), "
        f"(acc, i) -> IF({take_left}, "
        f"named_struct('l', acc.l - 1, 'r', acc.r, 'nb', array_append(acc.nb, named_struct('d', {left_d}, "
        "'q', try_element_at(__cands, acc.l).p))), "
        f"named_struct('l', acc.l, 'r', acc.r + 1, 'nb', array_append(acc.nb, named_struct('d', {right_d}, "
        "'q', try_element_at(__cands, acc.r).p)))), acc -> acc.nb) "
        "ELSE cast(array() AS array<struct<d: double, q: int>>) END")
    step1 = staged.withColumn(
        "__cands", F.collect_list(F.struct(F.col("__pos").alias("p"), F.col("__x").alias("x"))).over(frame)
    ).withColumn("__self", F.col("__pos") - first_in_frame + 1).withColumn("__near", F.expr(walk)).select(
        *staged.columns, "__near",
        F.when(F.col("__kk") > 0, F.element_at("__near", F.col("__kk")).getField("d")).alias("__kdist"))

    def at_neighbour(arr: str, q: str):
        return f"element_at({arr}, {q} - __first + 1)"

    # Step 2: local reachability density from each neighbour's k-distance.
    step2 = step1.withColumn("__first", first_in_frame).withColumn(
        "__kds", F.collect_list("__kdist").over(frame)
    ).select(
        *step1.columns, "__first",
        F.when(F.col("__kk") > 0, F.lit(1.0) / (
            F.expr("aggregate(__near, 0D, (a, c) -> a + greatest(c.d, "
                   + at_neighbour("__kds", "c.q") + "))") / F.col("__kk") + F.lit(1e-10))).alias("__lrd"))

    # Step 3: mean neighbour density over own density.
    step3 = step2.withColumn("__lrds", F.collect_list("__lrd").over(frame)).select(
        *step2.columns,
        F.when(F.col("__kk") > 0, (F.expr("aggregate(__near, 0D, (a, c) -> a + "
                                          + at_neighbour("__lrds", "c.q") + ")") / F.col("__kk"))
               / F.col("__lrd")).alias("lof"))

    return step3.select(
        *[F.col(c) for c in df.columns],
        F.col("lof"),
        F.when(F.col("lof") > F.lit(cut), F.lit(-1)).otherwise(F.lit(1)).cast("int").alias("label"),
    )


def split_local_outlier_factor(df: DataFrame, keys: Sequence[str], value: str, bucket: Column, k: int = 10,
                               cut: float = 1.5, stretch: int = 10_000) -> DataFrame:
    """The same columns as :func:`local_outlier_factor` for series of any length with distinct, non-null values.

    A score depends on points at most 3k places away: neighbours, their
    neighbours, and theirs.  So each stretch of ``stretch`` points also gets the
    3k points on either side, and only scores of its own points are kept.
    ``bucket`` must never decrease with ``value``; places are counted through it,
    so that no task sees a whole series.
    """
    if stretch < 3 * k:
        raise ValueError(f"a stretch must have at least {3 * k} points")
    place = F.col("__place") - 1
    own, margin = F.floor(place / stretch), F.lit(3 * k)
    placed = with_running_total(df.withColumn("__one", F.lit(1)), keys, [value], "__one", bucket=bucket, name="__place").drop("__one")
    copies = placed.withColumn("__own", own).withColumn("__stretch", F.explode(F.array_distinct(F.array(
        F.col("__own"), F.floor((place + margin) / stretch), F.greatest(F.floor((place - margin) / stretch), F.lit(0))))))
    scored = local_outlier_factor(copies, [*keys, "__stretch"], value, "__place", k, cut)
    return scored.where("__stretch = __own").select(*df.columns, "lof", "label")
