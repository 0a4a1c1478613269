"""Hard negatives against scores of all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakecraft.llm import hard_negatives

COLUMNS = "vec_id long, embedding array<float>, label int, score string, window string"


def expected(rows, is_anchor):
    whole = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, label in rows}
    result = set()
    for anchor, (own, vector) in whole.items():
        if not is_anchor(anchor):
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, (_, v) in whole.items() if i != anchor)
        for positive, p in [(-s, i) for s, i in scores if whole[i][0] == own][:5]:
            fitting = [(-s, i) for s, i in scores if whole[i][0] != own and 80 * positive <= -100 * s <= 100 * positive]
            result |= {(anchor, p, rank, i, positive, s) for rank, (s, i) in enumerate(fitting[:5], 1)}
    return result


@pytest.mark.parametrize("scale", [0.3, 2.0 ** 19])
def test_negatives_equal_scores_of_all_pairs(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 16)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 20)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 12))
    rows = [(i, ((centres[i % 6] + rng.normal(size=12) * 0.4) * scale).tolist(), int(rng.integers(0, 4))) for i in range(400)]
    rows += [(400 + i, rows[i][1], rows[i][2] + i % 2) for i in range(30)] + [(440, [0.0] * 12, 1), (450, rows[0][1], 9)]
    odd = [(500, None, 1), (510, rows[0][1], None), (520, [None] + [1.0] * 11, 1), (530, [float("nan")] * 12, 1),
           (540, [float("inf")] * 12, 1), (550, [1.0], 1), (560, [], 1), (None, rows[0][1], 1)]
    table = spark.createDataFrame([(*r, "mine", "mine") for r in rows + odd], COLUMNS).repartition(3)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    want = expected(rows, lambda i: i % 10 == 0)
    assert len(want) > 300 and len(found) == len(want) and {tuple(r) for r in found} == want


def test_bounds_hold_and_rule_out(spark):
    rng = np.random.default_rng(6)
    vectors = np.round(np.repeat(rng.normal(size=(4, 8)), 50, axis=0) * 300 + rng.normal(size=(200, 8)) * 20)
    lengths = np.sqrt((vectors ** 2).sum(axis=1))
    measured = hard_negatives.angles(vectors, lengths, hard_negatives.spread_directions(vectors, 5))
    low, high = hard_negatives.score_bounds(measured, measured, lengths, lengths, measured, lengths)
    scores = vectors @ vectors.T
    assert (low <= scores).all() and (scores <= high).all() and (high < scores.max(axis=1)[:, None] / 2).mean() > 0.3


def test_no_vectors(spark):
    empty = spark.createDataFrame([], COLUMNS)
    assert hard_negatives.hard_negatives(empty, F.col("vec_id") == 0).collect() == []
    one = spark.createDataFrame([(0, [1.0], 1, "", "")], COLUMNS)
    assert hard_negatives.hard_negatives(one, F.col("vec_id") == 0).collect() == []
