"""Nearest neighbours through randomly rotated one-bit codes.

Each vector is centred, scaled to length one, rotated at random, and stored as the
signs of its coordinates.  From these bits and two correction scalars the inner
product with a query can be estimated, with a bound for the error.  Only vectors
that may be among the nearest by that bound are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecraft.session import work_root

# Width of the error bound; estimates stay within it for all but about one pair in a thousand.
BOUND = 3.3

# Queries that are searched in one pass over the vectors, and vectors compared at once.
QUERY_BLOCK = 4096
ROW_BLOCK = 2048


def usable(vector: Column, dimension: int) -> Column:
    """True for vectors of the given dimension without null or non-finite parts that aren't zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) == dimension) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def rotation(dimension: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix, the same for the same seed."""
    matrix, corner = np.linalg.qr(np.random.default_rng(seed).normal(size=(dimension, dimension)))
    return matrix * np.sign(np.diag(corner))


def _vectors(column: pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)


def encode(vectors: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, distance to the centre, and inner product of unit vector and code."""
    offset = vectors - centre
    norm = np.sqrt((offset ** 2).sum(axis=1))
    rotated = offset @ turn / np.maximum(norm, 1e-300)[:, None]
    quality = np.abs(rotated).sum(axis=1) / np.sqrt(len(centre))
    return np.packbits(rotated > 0, axis=1), norm, np.maximum(quality, 1e-9)


def build_index(vectors: DataFrame, dimension: int, centre: np.ndarray, turn: np.ndarray) -> DataFrame:
    """Add ``code``, ``norm`` and ``quality`` to rows of ``vec_id`` and ``vector``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, norm, quality = encode(_vectors(batch.column("vector"), dimension), centre, turn)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(norm), pa.array(quality)],
                [*batch.schema.names, "code", "norm", "quality"])

    return vectors.mapInArrow(add, "vec_id long, vector array<double>, code binary, norm double, quality double")


class Search:
    """The nearest vectors found so far for a block of queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, centre: np.ndarray, turn: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        offset = queries - centre
        self.norm = np.sqrt((offset ** 2).sum(axis=1))
        self.rotated = (offset @ turn / np.maximum(self.norm, 1e-300)[:, None]).astype(np.float32)
        self.score = np.full((len(ids), k), np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray, norm: np.ndarray, quality: np.ndarray) -> None:
        dimension = vectors.shape[1]
        signs = np.unpackbits(codes, axis=1, count=dimension).astype(np.float32) * 2 - 1
        inner = (self.rotated @ signs.T) / (np.sqrt(dimension) * quality)
        error = BOUND * np.sqrt(np.maximum(1 - quality ** 2, 0) / max(dimension - 1, 1)) / quality
        squares, scale = norm ** 2 + self.norm[:, None] ** 2, 2 * norm * self.norm[:, None]
        other = ids != self.ids[:, None]
        highest = np.where(other, squares - scale * np.maximum(inner - error, -1), np.inf)
        limit = self.score[:, -1] ** 2
        if highest.shape[1] >= self.k:
            limit = np.minimum(limit, np.partition(highest, self.k - 1, axis=1)[:, self.k - 1])
        lowest = squares - scale * np.minimum(inner + error, 1)
        close = other & (lowest <= (limit * (1 + 1e-9) + 1e-12)[:, None])
        for i in np.flatnonzero(close.any(axis=1)):
            rows = np.flatnonzero(close[i])
            score = np.append(self.score[i], np.sqrt(((vectors[rows] - self.queries[i]) ** 2).sum(axis=1)))
            found = np.append(self.found[i], ids[rows])
            best = np.lexsort((found, score))[:self.k]
            self.score[i], self.found[i] = score[best], found[best]

    def result(self) -> pa.RecordBatch:
        row, column = np.nonzero(np.isfinite(self.score))
        return pa.RecordBatch.from_arrays([pa.array(self.ids[row]), pa.array(self.found[row, column]),
                                           pa.array(self.score[row, column])], ["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors, by Euclidean distance, of every row where ``is_query`` holds.

    ``is_query`` is an expression over ``vec_id``.  Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score`` (the exact distance); ties go to the smaller
    id.  Vectors that are null, zero, hold null or non-finite parts, or have another
    dimension than most take no part, nor do rows without an id.  An id that
    repeats may be listed for each of its rows.  Queries are searched in blocks of
    fixed size, each in one pass over all codes, and each task keeps no more than
    ``k`` vectors per query.
    """
    spark = vectors.sparkSession
    work_root(spark)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    common = (rows.filter("size(vector) > 0").groupBy(F.size("vector").alias("dimension")).count()
              .orderBy(F.desc("count"), F.desc("dimension")).first())
    dimension = common["dimension"] if common else 1
    rows = rows.filter(F.col("vec_id").isNotNull() & usable(F.col("vector"), dimension))
    means = rows.agg(*[F.avg(F.get("vector", F.lit(i))) for i in range(dimension)]).first()
    centre = np.array([m if m is not None and np.isfinite(m) else 0.0 for m in means])
    turn = rotation(dimension)
    index = build_index(rows, dimension, centre, turn).checkpoint()

    queries = index.filter(is_query).select("vec_id", "vector")
    blocks = -(-queries.count() // QUERY_BLOCK)
    results = []
    for block in range(blocks):
        part = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        ids, points = part["vec_id"].to_numpy(), np.stack(part["vector"].to_list())

        def search(batches: Iterator[pa.RecordBatch], ids=ids, points=points) -> Iterator[pa.RecordBatch]:
            state = Search(ids, points, centre, turn, k)
            for batch in batches:
                for at in range(0, batch.num_rows, ROW_BLOCK):
                    rows = batch.slice(at, ROW_BLOCK)
                    codes = np.frombuffer(b"".join(rows.column("code").to_pylist()), np.uint8).reshape(rows.num_rows, -1)
                    state.add(rows.column("vec_id").to_numpy(), _vectors(rows.column("vector"), dimension), codes,
                              rows.column("norm").to_numpy(), rows.column("quality").to_numpy())
            yield state.result()

        results.append(index.mapInArrow(search, "query_id long, vec_id long, score double").checkpoint())
    found = results[0] if results else spark.createDataFrame([], "query_id long, vec_id long, score double")
    for more in results[1:]:
        found = found.union(more)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
