"""Mix documents of several sources so that each source meets its share of words.

Sources get target totals by weight.  Whole documents then have to be chosen so
that each source's total comes near its target.  This is balanced sampling by
the cube method: every document starts with the same chance, and steps that
leave the expected words and the expected number of documents unchanged push
chances to 0 or 1, until only a few documents are undecided.  For these last
ones, the combination that comes nearest to the target is taken.
"""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecraft.llm.text import WORD_PATTERN
from lakecraft.session import work_root

# Documents that one task balances at once, and how many it may leave undecided.
GROUP_DOCUMENTS = 2000
UNDECIDED = 12


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Per source its ``source_size`` and ``target``.

    ``sizes`` has ``source`` and ``size``.  Sources in order of code points, null
    last, take the ``weights`` in turn, and share ``share`` times all sizes by
    weight.  No target exceeds ``most`` times its source's size; what is cut off
    goes to the other sources by weight.  Targets are thus the smaller of that
    limit and ``level`` times the weight, with one level for all.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))) + 1
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
               .withColumn("limit", F.col("source_size") * float(most)))
    # Sources reach their limits in order of limit per weight.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    rest = (F.sum("source_size").over(everything) * float(share)
            - F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    level = rest / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    levels = sources.withColumn("level", level).withColumn("open", F.col("limit") > F.col("level") * F.col("weight"))
    final = F.max(F.when(F.col("open"), F.col("level"))).over(everything)
    return levels.withColumn("final", final).select(
        "source", "source_size",
        F.when(F.col("open"), F.least("limit", F.col("final") * F.col("weight"))).otherwise(F.col("limit")).alias("target"))


def fly(sizes: list[float], chances: list[float], seed: str, leave: int = UNDECIDED) -> list[float]:
    """Push chances to 0 or 1, keeping their sum and their size-weighted sum, until ``leave`` are undecided.

    Three undecided documents always allow such a step.  Its direction and
    length are drawn so that no document's expected chance changes.
    """
    draw, chances = random.Random(seed), list(chances)
    waiting = [i for i, p in enumerate(chances) if 0 < p < 1][::-1]
    trio: list[int] = []
    while len(trio) + len(waiting) > max(leave, 2):
        while len(trio) < 3:
            trio.append(waiting.pop())
        a, b, c = (sizes[i] for i in trio)
        step = (b - c, c - a, a - b) if a != b or b != c else (1.0, -1.0, 0.0)
        scale = max(map(abs, step))
        moves = [(chances[i], s / scale) for i, s in zip(trio, step) if s]
        up = min((1 - p) / s if s > 0 else -p / s for p, s in moves)
        down = min(p / s if s > 0 else (p - 1) / s for p, s in moves)
        move = up if draw.random() * (up + down) < down else -down
        for i, s in zip(trio, step):
            p = chances[i] + move * s / scale
            chances[i] = 0.0 if p < 1e-9 else 1.0 if p > 1 - 1e-9 else p
        trio = [i for i in trio if 0 < chances[i] < 1]
    return chances


def land(sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Decide the last documents: the combination whose total size is nearest to the expected one."""
    open_ = np.flatnonzero((chances > 0) & (chances < 1))
    picks = (np.arange(1 << len(open_))[:, None] >> np.arange(len(open_))) & 1
    off = np.abs(picks @ sizes[open_] - chances[open_] @ sizes[open_])
    count_off = np.abs(picks.sum(axis=1) - chances[open_].sum())
    decided = chances.copy()
    decided[open_] = picks[np.lexsort((count_off, np.round(off, 6)))[0]]
    return decided


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, most: int = 2, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often each document goes into the mix.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` and
    ``copies``.  A document is taken at most ``most`` times.  A source with
    target t and size s takes each document floor(t/s) times, and one time more
    with the chance that remains.  Null text has size 0, null sources form one
    source, and a source without words has the target 0.  Rows without an id are
    left out; rows that repeat an id are decided one by one.  The same input
    gives the same mix: documents are grouped and drawn by their ids.
    """
    work_root(docs.sparkSession)
    sized = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).alias("source"),
                        word_count(F.col(text_col)).alias("size")).filter(F.col("doc_id").isNotNull()).checkpoint()
    targets = source_targets(sized, weights, share, most)
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
            .withColumn("sure", F.floor(copies)).withColumn("chance", copies - F.col("sure"))
            .checkpoint())

    def decide(last: bool):
        def balance(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values(["doc_id", "size"], ignore_index=True)
            sizes = group["size"].to_numpy(float)
            chances = np.array(fly(sizes.tolist(), group["chance"].tolist(), repr(key)))
            return group.assign(chance=land(sizes, chances) if last else chances)
        return balance

    undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    parts, open_rows, turn = [rows.filter(~undecided)], rows.filter(undecided), 0
    while True:
        in_source = open_rows.groupBy("source").count().withColumnRenamed("source", "of")
        largest = in_source.agg(F.max("count")).first()[0] or 0
        last = largest <= GROUP_DOCUMENTS
        part = F.pmod(F.xxhash64("doc_id", F.lit(turn)), F.ceil(F.col("count") / GROUP_DOCUMENTS))
        grouped = (open_rows.join(in_source, F.col("source").eqNullSafe(F.col("of"))).withColumn("part", part)
                   .select(*rows.columns, "part"))
        decided = grouped.groupBy("source", "part").applyInPandas(decide(last), grouped.schema).drop("part")
        if last:
            parts.append(decided)
            break
        decided = decided.checkpoint()
        parts.append(decided.filter(~undecided))
        open_rows, turn = decided.filter(undecided), turn + 1
    result = parts[0]
    for more in parts[1:]:
        result = result.unionByName(more)
    return result.select("doc_id", "size", "source_size", "target",
                         (F.col("sure") + F.round("chance")).cast("long").alias("copies"))
