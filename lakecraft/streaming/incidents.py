"""Follow the freshness log as a stream and keep a table of stale periods.

Each monitored table has a small state: when it was last measured, and its open
incident if there is one.  A run takes the measurements that landed since the
last one, moves the states on, and merges the incidents that changed into the
incident table.  State and table survive restarts, and merging a batch a second
time changes nothing, so a run that was cut off is simply started again.

Measurements must land in the order in which they were taken, as a collector
writes them.  One that is not later than the last of its table is a copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from lakecraft.functions.parsing import utc_date
from lakecraft.session import fresh_location
from lakecraft.sinks.tables import merge_latest, save_table
from lakecraft.streaming.ingest import ANY_FILE_AGE

LOG_SCHEMA = "id STRING, name STRING, lastModified TIMESTAMP, measureAt TIMESTAMP"
TABLE_SCHEMA = ("id STRING, opened_at TIMESTAMP, closed_at TIMESTAMP, measurements BIGINT, max_staleness_hours DOUBLE, "
                "opened_month DATE")

# Times are microseconds since 1970 inside the state, so no session zone touches them.
CHANGED = "id STRING, opened BIGINT, closed BIGINT, measurements BIGINT, staleness BIGINT"
STATE = "measured BIGINT, opened BIGINT, measurements BIGINT, staleness BIGINT"
HOUR = 3_600_000_000

KEYED_STATE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def follow(measurements: list[tuple[int, int | None]], state: tuple, limit: int) -> tuple[tuple, list[tuple]]:
    """Move the state of one table on; also returns its incidents that changed.

    ``measurements`` are pairs of measuring time and time of the last change;
    a state or an incident ends with the start, the number of stale
    measurements and the greatest staleness.
    """
    measured, opened, count, staleness = state
    changed, touched = [], False
    for at, modified in sorted(measurements, key=lambda m: m[0]):
        if measured is not None and at <= measured:
            continue
        measured, age = at, None if modified is None else at - modified
        if age is None or age > limit:
            opened, count = at if opened is None else opened, count + 1
            staleness = age if staleness is None else max(staleness, age or staleness)
            touched = True
        elif opened is not None:
            changed.append((opened, at, count, staleness))
            opened, count, staleness, touched = None, 0, None, False
    if touched:
        changed.append((opened, None, count, staleness))
    return (measured, opened, count, staleness), changed


class _Incidents(StatefulProcessor):
    def __init__(self, limit: int):
        self.limit = limit

    def init(self, handle) -> None:
        self.state = handle.getValueState("table", STATE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        state = tuple(self.state.get()) if self.state.exists() else (None, None, 0, None)
        state, changed = follow([(r.measured, r.modified) for r in rows], state, self.limit)
        self.state.update(state)
        for incident in changed:
            yield Row(id=key[0], opened=incident[0], closed=incident[1], measurements=incident[2], staleness=incident[3])

    def close(self) -> None:
        pass


@contextmanager
def _keyed_state(spark: SparkSession):
    """Streams started inside keep their state in RocksDB, as state by key needs."""
    before = spark.conf.get(KEYED_STATE)
    spark.conf.set(KEYED_STATE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(KEYED_STATE, before)


def create_incident_table(spark: SparkSession, table: str) -> None:
    """An empty table of incidents, partitioned by the month in which they opened."""
    save_table(spark.createDataFrame([], TABLE_SCHEMA), table, path=fresh_location(spark, "incidents"), partition_by=["opened_month"])


def follow_freshness_log(spark: SparkSession, log_folder: str, table: str, checkpoint: str, limit_hours: float = 36.0,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring every unseen measurement below ``log_folder`` (Parquet files) into the incident table.

    A measurement is stale if the last change is more than ``limit_hours`` old,
    or unknown.  An incident is an unbroken series of stale measurements of a
    table; it closes at the next fresh one.
    """
    def merge(batch: DataFrame, _: int) -> None:
        incidents = batch.select(
            "id", F.timestamp_micros("opened").alias("opened_at"), F.timestamp_micros("closed").alias("closed_at"),
            "measurements", (F.col("staleness") / HOUR).alias("max_staleness_hours"),
            F.trunc(utc_date(F.timestamp_micros("opened")), "month").alias("opened_month"))
        # A later version of an incident has more measurements, or is the same one closed.
        merge_latest(batch.sparkSession, table, incidents, ["id", "opened_at"],
                     [F.col("measurements"), F.col("closed_at")], partition_col="opened_month")

    reader = spark.readStream.options(**ANY_FILE_AGE).schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    log = reader.parquet(log_folder).select(
        "id", F.unix_micros("measureAt").alias("measured"), F.unix_micros("lastModified").alias("modified"))
    changed = log.groupBy("id").transformWithState(_Incidents(round(limit_hours * HOUR)), CHANGED, "Update", "None")
    with _keyed_state(spark):
        query = (changed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
                 .outputMode("update").trigger(availableNow=True).start())
        query.awaitTermination()
    return spark.table(table).drop("opened_month")


# ---------------------------------------------------------------- reference SQL (DuckDB)
INCIDENTS_SQL = (
    "WITH m AS (SELECT id, \"measureAt\" AS measured, max(\"lastModified\") AS modified FROM freshness_log GROUP BY ALL), "
    "s AS (SELECT *, (epoch_us(measured) - epoch_us(modified)) / 3.6e9 AS hours, modified IS NULL OR "
    "epoch_us(measured) - epoch_us(modified) > 36 * 3600000000 AS stale FROM m), "
    "g AS (SELECT *, count(*) FILTER (WHERE NOT stale) OVER (PARTITION BY id ORDER BY measured) AS fresh_before FROM s), "
    "f AS (SELECT id, fresh_before, min(measured) AS closed_at FROM g WHERE NOT stale GROUP BY ALL) "
    "SELECT g.id, min(measured) AS opened_at, any_value(f.closed_at) AS closed_at, count(*)::BIGINT AS measurements, "
    "max(hours) AS max_staleness_hours FROM g LEFT JOIN f ON f.id = g.id AND f.fresh_before = g.fresh_before + 1 "
    "WHERE stale GROUP BY g.id, g.fresh_before")
