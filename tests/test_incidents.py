"""Stale periods of monitored tables, followed as a stream."""

from datetime import datetime, timedelta, timezone

import pytest

from lakecraft.streaming.incidents import create_incident_table, follow, follow_freshness_log

START = datetime(2024, 1, 30, tzinfo=timezone.utc)


def at(hours):
    return None if hours is None else START + timedelta(hours=hours)


# Measuring hour and hour of the last change; stale beyond 10 hours.
LOG = {"a": [(0, -1), (6, -5), (12, -5), (12, -5), (18, -5), (24, 20), (30, None), (36, None), (42, 40), (60, 41)],
       "b": [(1, None), (7, -30), (2000, 1990)], "c": [(3, 2), (9, 8)]}
INCIDENTS = {("a", 6, 24, 3, 23.0), ("a", 30, 42, 2, None), ("a", 60, None, 1, 19.0), ("b", 1, 2000, 2, 37.0)}


@pytest.mark.parametrize("drops", [[3000], [7, 30, 3000], [1, 6, 12, 18, 31, 50, 3000]])
def test_incidents_do_not_depend_on_batches(spark, tmp_path, drops):
    table, begin = f"ops.incidents_{len(drops)}", -1
    create_incident_table(spark, table)
    for end in drops:
        rows = [(i, "t", at(changed), at(measured)) for i, log in LOG.items() for measured, changed in log if begin < measured <= end]
        spark.createDataFrame(rows[::-1], "id string, name string, lastModified timestamp, measureAt timestamp").write.mode(
            "append").parquet(str(tmp_path / "log"))
        begin = end
        for _ in range(2):  # the second run finds nothing new
            found = follow_freshness_log(spark, str(tmp_path / "log"), table, str(tmp_path / "checkpoint"), limit_hours=10)
    hours = {None: None} | {at(h).replace(tzinfo=None): h for log in LOG.values() for h, _ in log}
    to_hours = lambda t: None if t is None else hours[t.astimezone(timezone.utc).replace(tzinfo=None)]
    rows = found.collect()
    assert len(rows) == 4
    assert {(r.id, to_hours(r.opened_at), to_hours(r.closed_at), r.measurements, r.max_staleness_hours) for r in rows} == INCIDENTS


def test_a_copy_of_the_last_measurement_changes_nothing():
    state, changed = follow([(5, None), (5, None), (9, 1)], (None, None, 0, None), 3)
    assert (state, changed) == ((9, 5, 2, 8), [(5, None, 2, 8)])
    assert follow([(9, 1)], state, 3) == (state, [])
