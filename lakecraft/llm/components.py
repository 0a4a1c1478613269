"""Connected components of a graph given as a table of links.

Joins ask for a sort-merge join: a turn makes several tables that grow with the
graph, and broadcasting them would gather each in the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecraft.session import work_root


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """Each node with the smallest node it is linked to, itself included.

    Written first, so that a join with it deals both sides out itself and can split a node with very many links.
    """
    return links.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low")).checkpoint()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.join(_smallest_neighbour(both).hint("merge"), "u").filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    low = _smallest_neighbour(links)
    moved = links.join(low.hint("merge"), "u").filter("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(low.select("u", F.col("low").alias("v")))


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``links`` has the long columns ``u`` and ``v``.  Returns ``node`` and
    ``component``; nodes without a link to another are left out.  Links are
    rewired in turn to the smallest neighbour of either end, until each node
    hangs on the smallest of its component; the number of turns grows with the
    logarithm of the largest component.  A node with very many links never
    gathers them in one place: only minima are computed per node.  Each turn is
    written to the session's checkpoint folder, so lost executors cost one turn.
    """
    work_root(links.sparkSession)
    ordered = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    current = ordered.filter("u != v").distinct().checkpoint()
    state = None
    while True:
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == state or not mark[0]:
            break
        state = mark
        current = _small_star(_large_star(current)).filter("u != v").distinct().checkpoint()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
