"""Operators against brute force and against hand-worked expectations."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakecraft.operators.latest import descending_time, first_per_key, last_per_key
from lakecraft.operators.outliers import local_outlier_factor
from lakecraft.operators.quality import Expectation, null_counts, profile, unique_with_offenders, validate_suite
from lakecraft.operators.sequence import with_previous, with_running_total
from lakecraft.plans import freshness

UTC = dt.timezone.utc


def brute_lof(points, k=10):
    """points: list of (x, order_key). Returns lof per index (None for a single point)."""
    n = len(points)
    if n < 2:
        return [None] * n
    kk = min(k, n - 1)
    xs = np.array([p[0] for p in points], dtype=float)
    nbrs = []
    for i in range(n):
        others = sorted((abs(xs[j] - xs[i]), xs[j], points[j][1], j) for j in range(n) if j != i)
        nbrs.append([(d, j) for d, _, _, j in others[:kk]])
    kdist = [max(d for d, _ in nb) for nb in nbrs]
    lrd = [1.0 / (np.mean([max(d, kdist[j]) for d, j in nb]) + 1e-10) for nb in nbrs]
    return [np.mean([lrd[j] for _, j in nb]) / lrd[i] for i, nb in enumerate(nbrs)]


def close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= rel * max(1.0, abs(a), abs(b))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_lof_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = []
    for key in range(6):
        n = [1, 2, 3, 11, 25, 40][key]
        for t in range(n):
            # heavy ties in some series, spread values in others
            x = float(rng.choice([0, 5, 5, 5, 9]) if key % 2 else rng.gauss(100, 30))
            rows.append((key, t, x))
    df = spark.createDataFrame(rows, "key int, t int, x double")
    got = {(r.key, r.t): (r.lof, r.label) for r in local_outlier_factor(df, ["key"], "x", "t").collect()}
    for key in range(6):
        pts = [(x, t) for k2, t, x in rows if k2 == key]
        want = brute_lof(pts)
        for (x, t), w in zip(pts, want):
            lof, label = got[(key, t)]
            assert close(lof, w, 1e-9), (key, t, lof, w)
            assert label == (-1 if w is not None and w > 1.5 else 1)


def planted_history(spark):
    """The freshness scenario with fixed jitter and planted faults (made-up monitoring data)."""
    base_m = dt.datetime(2024, 2, 1, 11, 1, tzinfo=UTC)
    base_l = dt.datetime(2024, 2, 1, 0, 1, tzinfo=UTC)
    rows = []
    for i in range(1, 76):
        d = 39 if i in (40, 41) else i
        m = base_m + dt.timedelta(days=i, minutes=1 + i % 4)
        lm = base_l + dt.timedelta(days=d, minutes=1 + (7 * i * i) % 59)
        rows.append(["t1", "lake.ops.t1", lm, m])
    by_day = {r[3].date(): r for r in rows}
    by_day[dt.date(2024, 4, 5)][2] = by_day[dt.date(2024, 4, 1)][2]
    for day, lm in ((19, dt.datetime(2024, 4, 19, 17, 16, 20)), (20, dt.datetime(2024, 4, 20, 17, 16, 15)),
                    (21, dt.datetime(2024, 4, 2, 17, 16, 30))):
        rows.append(["t1", "lake.ops.t1", lm.replace(tzinfo=UTC),
                     dt.datetime(2024, 4, day, 17, 16, 52, 55000, tzinfo=UTC)])
    return spark.createDataFrame([tuple(r) for r in rows],
                                 "id string, name string, lastModified timestamp, measureAt timestamp")


def test_planted_faults_are_found(spark):
    h = planted_history(spark)
    assert h.count() == 78
    delays = freshness.delays(h)
    assert delays.count() == 77
    assert delays.where("delay_seconds > 80000").count() == 73
    assert freshness.spikes(h, 100000).count() == 3
    gaps = freshness.gaps(h, 86400).collect()
    assert len(gaps) == 1
    assert abs(gaps[0].gap_seconds - 281512.055) < 1e-6
    assert gaps[0].gap_end.date() == dt.date(2024, 4, 19)
    scored = freshness.scored_delays(h).collect()
    assert sum(1 for r in scored if r.lof is not None and r.lof > 1.5) == 14
    planted = {dt.date(2024, 3, 12): (1320, 129.9742), dt.date(2024, 3, 13): (-1380, 133.3445),
               dt.date(2024, 3, 14): (258660, 249.4692), dt.date(2024, 4, 5): (-261960, 433.2171),
               dt.date(2024, 4, 6): (432540, 368.4949), dt.date(2024, 4, 19): (319940, 276.0828),
               dt.date(2024, 4, 21): (-1555185, 1731.3180)}
    for r in scored:
        day = r.measureAt.date()
        if day in planted:
            delay, lof = planted[day]
            assert abs(r.delay_seconds - delay) < 1e-6
            assert abs(r.lof - lof) < 1e-3
            assert r.label == -1


def test_zero_delays_dropped_and_negative_kept(spark):
    t = lambda h: dt.datetime(2024, 1, 1, h, tzinfo=UTC)
    rows = [("a", "x", t(1), t(2)), ("a", "x", t(1), t(3)), ("a", "x", t(0), t(4)), ("a", "x", t(0), t(4)),
            ("a", "x", None, t(5)), ("b", "y", t(1), t(1))]
    h = spark.createDataFrame(rows, "id string, name string, lastModified timestamp, measureAt timestamp")
    got = [(r.id, r.delay_seconds) for r in freshness.delays(h).collect()]
    assert got == [("a", -3600.0)]


def test_bucketed_previous_equals_plain_lag(spark):
    rng = random.Random(7)
    rows = [(rng.randint(1, 4), i, rng.randint(0, 500)) for i in range(600)]
    df = spark.createDataFrame(rows, "k int, id int, t int")
    plain = with_previous(df, ["k"], ["t", "id"], ["t", "id"])
    bucketed = with_previous(df, ["k"], ["t", "id"], ["t", "id"], bucket=F.floor(F.col("t") / 37))
    a = sorted(tuple(r) for r in plain.collect())
    b = sorted(tuple(r) for r in bucketed.collect())
    assert a == b
    w = Window.partitionBy("k").orderBy("t", "id")
    c = sorted(tuple(r) for r in df.select("*", F.lag("t").over(w), F.lag("id").over(w)).collect())
    assert a == c


def test_first_and_last_per_key(spark):
    # keep-first by position (Alice 25, Bob 30, Alice 25, Charlie 22, Bob 30 -> positions 0, 1, 3)
    rows = [(0, "Alice", 25), (1, "Bob", 30), (2, "Alice", 25), (3, "Charlie", 22), (4, "Bob", 30)]
    df = spark.createDataFrame(rows, "pos long, name string, age long")
    firsts = sorted(r.pos for r in first_per_key(df, ["name"], [F.col("pos")]).collect())
    assert firsts == [0, 1, 3]
    lasts = sorted(r.pos for r in last_per_key(df, ["name"], [F.col("pos")]).collect())
    assert lasts == [2, 3, 4]


def test_descending_time_sort_key(spark):
    t = lambda d: dt.datetime(2024, 1, d, tzinfo=UTC)
    df = spark.createDataFrame([("q", 1, t(1)), ("q", 2, t(3)), ("q", 3, t(2))], "k string, j int, s timestamp")
    assert first_per_key(df, ["k"], [descending_time("s")]).collect()[0].j == 2


def test_uniqueness_expectation_thresholds(spark):
    df = spark.createDataFrame([(i,) for i in [1, 2, 3, 3, 4, 5]], "user_id long")
    for mostly, ok in ((1.0, False), (0.9, False), (0.6, True)):
        r = validate_suite(df, [Expectation("u", "unique", "user_id", mostly)]).collect()
        rule = [x for x in r if x.rule == "u"][0]
        assert (rule.element_count, rule.unexpected_count, rule.success) == (6, 2, ok)
        assert [x for x in r if x.rule == "suite"][0].success == ok


def test_uniqueness_on_empty_input_and_nulls(spark):
    empty = spark.createDataFrame([], "v string")
    r = unique_with_offenders(empty, "v", 0.95).collect()
    assert [(x.value, x.occurrences, x.element_count, x.unexpected_count, x.success) for x in r] == \
        [(None, 0, 0, 0, True)]
    nulls = spark.createDataFrame([(None,), (None,), ("a",)], "v string")
    r = unique_with_offenders(nulls, "v", 1.0).collect()
    assert [(x.value, x.unexpected_count, x.success) for x in r] == [(None, 0, True)]


def test_null_counts_and_profile(spark):
    df = spark.createDataFrame([(1, " "), (None, "x"), (3, None)], "n int, s string")
    nc = {r.column_name: (r.null_count, r.blank_count, r.total_rows) for r in null_counts(df).collect()}
    assert nc == {"n": (1, 0, 3), "s": (1, 1, 3)}
    p = {r.column_name: r for r in profile(df).collect()}
    assert (p["n"]["count"], p["n"].nulls, p["n"].distinct_count, p["n"].min_value, p["n"].max_value) == (2, 1, 2, "1", "3")
    assert p["n"].mean == 2.0 and p["s"].mean is None


def test_bucketed_running_total_equals_plain_sum(spark):
    rng = random.Random(11)
    rows = [(rng.randint(1, 3), i, rng.randint(0, 300), rng.choice([None, 1, 2, 5])) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, id int, t int, v int")
    for inclusive in (True, False):
        a = sorted(tuple(r) for r in with_running_total(
            df, ["k"], ["t", "id"], "v", inclusive=inclusive).collect())
        b = sorted(tuple(r) for r in with_running_total(
            df, ["k"], ["t", "id"], "v", bucket=F.floor(F.col("t") / 41), inclusive=inclusive).collect())
        assert a == b
