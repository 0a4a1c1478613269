"""Statements that read only their days, outliers in split series, trailing windows and risk estimates."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import numpy as np
import pytest
from oracle import duck
from pyspark.sql import functions as F

from lakecraft.plans import billing, risk, trailing
from lakecraft.plans.payments import write_with_trx_date
from lakecraft.plans.querylog import slow_runs
from lakecraft.session import fresh_location


def plain_factors(values, k=10):
    order = {p: sorted((abs(q - p), q) for q in values if q != p)[:k] for p in values}
    if len(values) == 1:
        return {values[0]: None}
    reach = lambda p: sum(max(d, order[o][-1][0]) for d, o in order[p]) / len(order[p])
    density = {p: 1 / (reach(p) + 1e-10) for p in values}
    return {p: sum(density[o] for _, o in order[p]) / len(order[p]) / density[p] for p in values}


@pytest.mark.parametrize("stretch", [30, 10_000])
def test_outliers_of_one_long_series_equal_a_plain_loop(spark, stretch):
    rng = np.random.default_rng(2)
    cents = {1: sorted({int(c) for c in np.exp(rng.normal(6, 2, 400)) * rng.choice([1, -1], 400)}), 2: [5], 3: [1, 2, 9], 4: list(range(61))}
    rows = [(i * 1000 + j, i, Decimal(c) / 100) for i, series in cents.items() for j, c in enumerate(series)]
    table = spark.createDataFrame(rows + rows[:50] + [(-1, 1, None), (-2, 3, Decimal("0.01"))], "trx_id long, retailer_id int, amount decimal(38,2)")
    found = {(r.retailer_id, int(r.amount * 100)): r for r in billing.amount_outliers(table, stretch).collect()}
    want = {(i, c): factor for i, series in cents.items() for c, factor in plain_factors(series).items()}
    assert found.keys() == want.keys() and found[3, 1].payments == 2
    for key, factor in want.items():
        assert (found[key].lof is None) == (factor is None) and (factor is None or abs(found[key].lof / factor - 1) < 1e-9)
        assert found[key].label == (-1 if factor and factor > 1.5 else 1)


def test_statement_reads_only_days_of_the_period(spark):
    begin = datetime(2024, 3, 1, tzinfo=timezone.utc)
    rows = [(i, begin + timedelta(hours=6 * i), i % 2, "", Decimal(i) if i % 5 else None, 1, begin + timedelta(days=9)) for i in range(40)]
    schema = "trx_id long, transacted_at timestamp, retailer_id int, description string, amount decimal(38,2), city_id int, new_at timestamp"
    table = write_with_trx_date(spark.createDataFrame(rows + rows[:9], schema), "lake.statement_test", fresh_location(spark, "statement"))
    ends = [begin + timedelta(hours=h) for h in (18, 72, 100)]
    read = billing.between_instants(table, "transacted_at", "trx_date", ends[0], ends[1])
    # The last instant of the period lies on the day before its end, so March 4 isn't read.
    shown = read._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(trx_date" in shown and "trx_date" in shown and "2024-03-03" in shown and "2024-03-04)" not in shown
    state = lambda a, b: {r.retailer_id: (r.transactions, r.net) for r in billing.period_statement(table, a, b).collect()}
    parts, whole = (state(ends[0], ends[1]), state(ends[1], ends[2])), state(ends[0], ends[2])
    assert whole == {i: (sum(p[i][0] for p in parts), sum(p[i][1] for p in parts)) for i in (0, 1)} and whole[0][0] == 7
    assert state(ends[1], ends[1]) == {}


def test_windows_from_summaries_stay_within_their_errors(spark, sf_dir):
    found = {r.activity_date: r for r in trailing.trailing_activity_summary(spark, sf_dir, "iot.summaries_test").collect()}
    exact = duck(sf_dir).sql(trailing.EXACT_WINDOWS_SQL).fetchall()
    assert found.keys() == {r[0] for r in exact}
    for day, readings, week, month, steps in exact:
        row = found[day]
        assert row.readings_28d == readings
        assert abs(row.users_7d - week) <= max(2, 0.05 * week) and abs(row.users_28d - month) <= max(2, 0.05 * month)
        assert sum(s < row.median_steps_28d for s in steps) <= 0.52 * len(steps)
        assert sum(s <= row.median_steps_28d for s in steps) >= 0.48 * len(steps)


def test_a_period_added_again_replaces_its_share(spark):
    schema = "reading_id long, user_id long, num_steps string, timestamp string, landed_at timestamp"
    landed = lambda day: datetime(2024, 1, day, tzinfo=timezone.utc)
    rows = [(1, 1, "5", "2024-01-01 10:00:00", landed(1)), (1, 1, "5", "2024-01-01 10:00:00", landed(1)),
            (2, 2, "x", "2024-01-01 11:00:00", landed(9)), (3, None, "7", "2024-01-01 11:00:00", landed(9)), (4, 1, "9", "never", landed(9))]
    readings = spark.createDataFrame(rows, schema)
    table = trailing.create_summary_table(spark, "iot.summaries_again")
    for _ in range(2):
        for day in (1, 9):
            assert trailing.add_landed(table, readings, date(2024, 1, day), date(2024, 1, day + 1)) == [date(2024, 1, 1)]
    assert [tuple(r) for r in trailing.trailing_windows(table.read()).collect()] == [(date(2024, 1, 1), 2, 2, 2, 5)]


def test_risk_is_learned_and_held_out_risks_change_nothing(spark):
    def predict(name, change):
        rows = [(i, None if i % 7 == 0 else (i * 13 % 90 + 5 + change * (i % 5 == 0)), float(i * 13 % 90), None if i % 3 else 1.0) for i in range(400)]
        features = spark.createDataFrame(rows, "user_id long, risk int, age double, active_days double").select(
            "user_id", "risk", *[c if c in ("age", "active_days") else F.lit(None).cast("double").alias(c) for c in risk.NUMBERS + risk.LEVELLED + risk.ACTIVITY])
        return {r.user_id: r for r in risk.predict_risk(features, F.col("user_id") % 5 == 0, name).collect()}, spark.table(name).first()

    found, errors = predict("ml.errors_a", 0)
    assert len(found) == 400 and errors.mean_error < 0.5 * errors.mean_error_of_median and errors.users == 68
    assert all(0 <= r.predicted_risk <= 100 and r.held_out == (r.risk is not None and i % 5 == 0) for i, r in found.items())
    assert {i: r.predicted_risk for i, r in predict("ml.errors_b", -4)[0].items()} == {i: r.predicted_risk for i, r in found.items()}


def test_no_known_risk_gives_the_middle(spark):
    features = spark.createDataFrame([(1, None)], "user_id long, risk int").select("user_id", "risk", *[
        F.lit(None).cast("double").alias(c) for c in risk.NUMBERS + risk.LEVELLED + risk.ACTIVITY])
    assert [tuple(r) for r in risk.predict_risk(features, F.lit(True), "ml.errors_c").collect()] == [(1, None, False, 50.0)]


def test_slow_runs_take_the_longest_time_and_bear_a_median_of_zero(spark):
    rows = [("a", i, 0) for i in range(3)] + [("a", 3, 9), ("b", 1, 10), ("b", 1, 70), ("b", 2, 10), ("b", 3, 10), ("b", 3, None), ("c", 1, 1)]
    found = slow_runs(spark.createDataFrame(rows, "query_id string, job_id long, execution_time long")).collect()
    assert {tuple(r) for r in found} == {("a", 3, 9, 0, None), ("b", 1, 70, 10, 7.0)}
