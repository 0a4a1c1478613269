"""Mines hard negatives: vectors of another label that score almost as high as a positive.

Scores are inner products of whole numbers.  Every vector is stored with its
length and its angles to a few reference directions.  The angle between two
vectors lies between the difference and the sum of their angles to any
reference, so its cosine, times both lengths, lies between two bounds.  Only
where these bounds overlap the scores that an anchor looks for are vectors
multiplied.  Vectors are stored by their nearest reference, so that whole blocks
of them are often ruled out at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecraft.session import work_root

# Vectors become whole numbers by this factor, rounded down.
SCALE = 256

# Directions that angles are measured to, chosen among so many vectors.
REFERENCES = 16
SAMPLED_VECTORS = 2048

# Anchors that are searched for in one pass over the vectors, and vectors whose bounds are compared as a block.
ANCHOR_BLOCK = 4096
ROW_BLOCK = 256

# Angles are computed in double precision; this much is added to either side of every interval.
ROUNDING = 1e-6

STORED = "vec_id long, label long, vector array<double>, length double, angles array<double>, nearest int"


def _numbers(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def angles(vectors: np.ndarray, lengths: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angles between vectors and unit references; a right angle for the vector zero, whose scores are zero anyway."""
    return np.arccos(np.clip(vectors @ references.T / np.maximum(lengths, 1e-300)[:, None], -1, 1))


def spread_directions(sample: np.ndarray, count: int) -> np.ndarray:
    """Unit vectors of the sample, each as far as possible from those chosen before."""
    lengths = np.sqrt((sample ** 2).sum(axis=1))
    units = sample[lengths > 0] / lengths[lengths > 0][:, None]
    if not len(units):
        return np.eye(1, sample.shape[1])
    chosen = [0]
    closest = units @ units[0]
    while len(chosen) < min(count, len(units)):
        chosen.append(int(closest.argmin()))
        closest = np.maximum(closest, units @ units[chosen[-1]])
    return units[chosen]


def score_bounds(low: np.ndarray, high: np.ndarray, shortest: np.ndarray, longest: np.ndarray, anchor_angles: np.ndarray,
                 anchor_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible score of every anchor with every block of vectors.

    A block's angles to each reference lie from ``low`` to ``high``, and its
    lengths from ``shortest`` to ``longest``.  A single vector is a block too.
    """
    least = np.zeros((len(anchor_angles), len(low)))
    most = np.full((len(anchor_angles), len(low)), np.pi)
    for at in range(anchor_angles.shape[1]):
        own = anchor_angles[:, at, None]
        np.maximum(least, np.maximum(low[:, at] - own, own - high[:, at]), out=least)
        np.minimum(most, np.minimum(own + high[:, at], 2 * np.pi - own - low[:, at]), out=most)
    greatest, smallest = np.cos(np.maximum(least - ROUNDING, 0)), np.cos(np.minimum(most + ROUNDING, np.pi))
    room = 1 + anchor_lengths[:, None] * longest * 1e-12
    return (anchor_lengths[:, None] * np.where(smallest > 0, shortest, longest) * smallest - room,
            anchor_lengths[:, None] * np.where(greatest > 0, longest, shortest) * greatest + room)


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two matrices of whole numbers."""
    if len(left) and len(right) and np.abs(left).max() * np.abs(right).max() * left.shape[1] >= 2.0 ** 53:
        exact = [[int(x) for x in row] for row in left], [[int(x) for x in row] for row in right]
        return (np.array(exact[0], object) @ np.array(exact[1], object).T).astype(np.int64)
    return (left @ right.T).astype(np.int64)


class Best:
    """For each of many windows of scores, the first vectors found in it: highest score first, then smallest id."""

    def __init__(self, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, same_label: bool, count: int):
        self.anchor, self.low, self.high, self.same_label = anchor, low, high, same_label
        self.score = np.full((len(anchor), count), np.iinfo(np.int64).min + 1)
        self.found = np.full((len(anchor), count), np.iinfo(np.int64).max)

    def wanted(self) -> tuple[np.ndarray, np.ndarray]:
        """Scores that may still change the result of each window."""
        return np.maximum(self.low, self.score[:, -1]), self.high

    def add(self, windows: np.ndarray, scores: np.ndarray, fits: np.ndarray, ids: np.ndarray) -> None:
        """Take in vectors: a row of scores for each of ``windows``, and whether their labels fit."""
        low, high = (bound[windows, None] for bound in self.wanted())
        fits = fits & (scores >= low) & (scores <= high)
        for row in np.flatnonzero(fits.any(axis=1)):
            at, window = np.flatnonzero(fits[row]), windows[row]
            score, found = np.append(self.score[window], scores[row, at]), np.append(self.found[window], ids[at])
            best = np.lexsort((found, -score))[:self.score.shape[1]]
            self.score[window], self.found[window] = score[best], found[best]


class Anchors:
    """A block of anchors with their angles."""

    def __init__(self, rows: list):
        self.ids = np.array([r.vec_id for r in rows], np.int64)
        self.labels = np.array([r.label for r in rows], np.int64)
        self.vectors = np.array([r.vector for r in rows], np.float64)
        self.lengths = np.array([r.length for r in rows])
        self.angles = np.array([r.angles for r in rows]).reshape(len(rows), -1)


def search(stored: DataFrame, anchors: Anchors, windows: Callable[[], Best]) -> DataFrame:
    """The best vectors of every task for each window: ``window``, ``vec_id`` and ``score``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = windows()
        for batch in batches:
            ids, labels, lengths = (batch.column(c).to_numpy() for c in ("vec_id", "label", "length"))
            vectors, measured = _numbers(batch.column("vector")), _numbers(batch.column("angles"))
            starts = np.arange(0, batch.num_rows, ROW_BLOCK)
            if not len(starts):
                continue
            whole = score_bounds(np.minimum.reduceat(measured, starts), np.maximum.reduceat(measured, starts),
                                 np.minimum.reduceat(lengths, starts), np.maximum.reduceat(lengths, starts),
                                 anchors.angles, anchors.lengths)
            for number, start in enumerate(starts.tolist()):
                rows = np.arange(start, min(start + ROW_BLOCK, batch.num_rows))
                low, high = best.wanted()
                near = np.flatnonzero((whole[0][best.anchor, number] <= high) & (whole[1][best.anchor, number] >= low))
                if not len(near):
                    continue
                own, place = np.unique(best.anchor[near], return_inverse=True)
                single = score_bounds(measured[rows], measured[rows], lengths[rows], lengths[rows], anchors.angles[own], anchors.lengths[own])
                fits = (labels[rows] == anchors.labels[own, None]) == best.same_label
                fits &= ids[rows] != anchors.ids[own, None]
                overlap = fits[place] & (single[0][place] <= high[near, None]) & (single[1][place] >= low[near, None])
                kept, columns = overlap.any(axis=1), np.flatnonzero(overlap.any(axis=0))
                if not len(columns):
                    continue
                near, place = near[kept], place[kept]
                scored, place = np.unique(place, return_inverse=True)
                scores = products(anchors.vectors[own[scored]], vectors[rows[columns]])
                best.add(near, scores[place], overlap[kept][:, columns], ids[rows[columns]])
        window, column = np.nonzero(best.found != np.iinfo(np.int64).max)
        yield pa.RecordBatch.from_arrays([pa.array(window), pa.array(best.found[window, column]), pa.array(best.score[window, column])],
                                         ["window", "vec_id", "score"])

    return stored.mapInArrow(scan, "window long, vec_id long, score long")


def _first(found: DataFrame, count: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("window").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= count)


def _store(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """Usable vectors as whole numbers with their lengths and angles to the references, near ones side by side."""
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    finite = F.forall(F.col(vector_col), lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector_col) > 0) & finite).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"), whole.alias("vector"))
    common = rows.groupBy(F.size("vector").alias("dimension")).count().orderBy(F.desc("count"), F.desc("dimension")).first()
    dimension = common["dimension"] if common else 1
    rows = rows.filter(F.size("vector") == dimension)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLED_VECTORS).select("vector").collect()
    references = spread_directions(np.array([r.vector for r in sample]).reshape(-1, dimension), REFERENCES)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = _numbers(batch.column("vector")).reshape(-1, dimension)
            lengths = np.sqrt((numbers ** 2).sum(axis=1))
            measured = angles(numbers, lengths, references)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(lengths), pa.array(list(measured), pa.list_(pa.float64())),
                 pa.array(measured.argmin(axis=1).astype(np.int32) if len(measured) else [], pa.int32())],
                ["vec_id", "label", "vector", "length", "angles", "nearest"])

    measured = rows.mapInArrow(measure, STORED)
    # Ordered by range, so that a reference that very many vectors are near to still takes many tasks.
    order = ["nearest", F.element_at("angles", F.col("nearest") + 1), "vec_id"]
    return measured.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For every anchor and each of its best positives, the best vectors of other labels that score a little lower.

    ``is_anchor`` is an expression over ``vec_id``.  Components are multiplied by
    ``SCALE`` and rounded down, and a score is the inner product with the
    anchor.  An anchor's positives are the ``positives`` other vectors of its
    label with the highest scores.  Of the vectors of other labels whose score is at
    least ``least_percent`` percent of the positive's and at most equal to it,
    the first ``negatives`` are returned: ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.  Ties go to the smaller id.

    Rows without an id or label, and vectors that are null, empty, hold null or
    non-finite parts, or have another dimension than most, take no part.  An id
    that repeats is an anchor, and may be listed, for each of its rows.
    """
    spark = vectors.sparkSession
    work_root(spark)
    stored = _store(vectors, id_col, vector_col, label_col)
    chosen = stored.filter(is_anchor)
    blocks = -(-chosen.count() // ANCHOR_BLOCK)
    results = []
    for block in range(blocks):
        anchors = Anchors(chosen.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect())
        every, limit = np.arange(len(anchors.ids)), np.iinfo(np.int64)
        found = _first(search(stored, anchors, lambda every=every, limit=limit: Best(
            every, np.full(len(every), limit.min + 1), np.full(len(every), limit.max), True, positives)), positives)
        pairs = found.orderBy("window", "rank").collect()  # at most ``positives`` rows for each anchor of the block
        window, positive, score = (np.array([p[c] for p in pairs], np.int64) for c in ("window", "vec_id", "score"))
        possible = score >= 0  # a share of a negative score lies above it
        window, positive, score = window[possible], positive[possible], score[possible]
        least = score // 100 * least_percent + (score % 100 * least_percent + 99) // 100  # rounded up, without overflow
        negative = _first(search(stored, anchors, lambda window=window, least=least, score=score: Best(
            window, least, score, False, negatives)), negatives)
        names = spark.createDataFrame(
            list(zip(range(len(window)), anchors.ids[window].tolist(), positive.tolist(), score.tolist())),
            "window long, anchor_id long, positive_id long, positive_score long")
        results.append(negative.join(names, "window").select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).checkpoint())
    if not results:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.union, results)
