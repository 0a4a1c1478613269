"""Table freshness monitoring: update delays, spikes, collector gaps, outliers.

The history holds snapshots (id, name, lastModified, measureAt) taken by a
collector every few hours.  Every monitored table is analysed in one job,
partitioned by table id; nothing is collected to the driver.  The series key
is ``id`` (the logged name may change case).  A table's delays are the
changes of ``lastModified`` between consecutive distinct
(measureAt, lastModified) pairs, ordered by measureAt then lastModified;
zero changes are dropped and negative ones (rewrites) kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.functions.parsing import seconds_between, utc_date
from lakecraft.operators.outliers import local_outlier_factor
from lakecraft.operators.sequence import with_previous, with_running_total
from lakecraft.session import read_table
from lakecraft.sinks.tables import insert_values, update_where

HISTORY = "freshness_log"
WEEK = 7 * 86400


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, HISTORY)


def _weekly(ts: str):
    """Sequence bucket: the week of an instant (splits long series across tasks)."""
    return F.floor(F.unix_seconds(ts) / F.lit(WEEK))


def distinct_pairs(history: DataFrame) -> DataFrame:
    return (history.where(F.col("lastModified").isNotNull())
            .select("id", "measureAt", "lastModified").distinct())


def series(history: DataFrame, n: int | None = None) -> DataFrame:
    """Distinct (measureAt, lastModified) pairs per id with their 1-based rank: all, or the earliest n.

    The rank is a running count split by week, so a long series is spread
    over many tasks.
    """
    pairs = distinct_pairs(history).withColumn("__one", F.lit(1))
    ranked = with_running_total(pairs, ["id"], ["measureAt", "lastModified"], "__one",
                                bucket=_weekly("measureAt"), name="rank")
    ranked = ranked.select("id", "measureAt", "lastModified", F.col("rank").cast("int").alias("rank"))
    return ranked if n is None else ranked.where(F.col("rank") <= n)


def freshness_series(spark: SparkSession, data_dir: str, n: int | None = 400) -> DataFrame:
    return series(load_history(spark, data_dir), n)


def delays(history: DataFrame) -> DataFrame:
    """Signed change of lastModified from the previous pair, in seconds and minutes."""
    seq = with_previous(distinct_pairs(history), ["id"], ["measureAt", "lastModified"], ["lastModified"],
                        bucket=_weekly("measureAt"))
    d = seconds_between("lastModified", "prev_lastModified")
    return (seq.select("id", "measureAt", "lastModified", d.alias("delay_seconds"))
            .where(F.col("delay_seconds").isNotNull() & (F.col("delay_seconds") != 0))
            .withColumn("delay_minutes", F.col("delay_seconds") / F.lit(60.0)))


def update_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays(load_history(spark, data_dir))


def spikes(history: DataFrame, threshold: float) -> DataFrame:
    return (delays(history).where(F.col("delay_seconds") > F.lit(float(threshold)))
            .select("id", "measureAt", "lastModified", "delay_seconds"))


def delay_spikes(spark: SparkSession, data_dir: str, threshold: float = 100000.0) -> DataFrame:
    """Delays strictly above ``threshold`` seconds: tables that stopped refreshing on time."""
    return spikes(load_history(spark, data_dir), threshold)


def gaps(history: DataFrame, cadence_seconds: float) -> DataFrame:
    """Consecutive distinct measurements more than 1.5 x cadence apart, with runs missed."""
    m = history.select("id", "measureAt").distinct()
    seq = with_previous(m, ["id"], ["measureAt"], ["measureAt"], bucket=_weekly("measureAt"))
    g = seconds_between("measureAt", "prev_measureAt")
    return (seq.select("id", F.col("prev_measureAt").alias("gap_start"), F.col("measureAt").alias("gap_end"),
                       g.alias("gap_seconds"))
            .where(F.col("gap_seconds") > F.lit(1.5 * cadence_seconds))
            .withColumn("missed_runs",
                        (F.round(F.col("gap_seconds") / F.lit(float(cadence_seconds))) - 1).cast("bigint")))


def collector_gaps(spark: SparkSession, data_dir: str, cadence_seconds: float = 86400.0) -> DataFrame:
    return gaps(load_history(spark, data_dir), cadence_seconds)


def scored_delays(history: DataFrame, k: int = 10, cut: float = 1.5) -> DataFrame:
    """Every delay with its local outlier factor among its own table's delays."""
    d = delays(history).withColumn("__tb", F.struct("measureAt", "lastModified"))
    return local_outlier_factor(d, ["id"], "delay_seconds", "__tb", k=k, cut=cut).drop("__tb")


def delay_outliers_lof(spark: SparkSession, data_dir: str, k: int = 10, cut: float = 1.5) -> DataFrame:
    s = scored_delays(load_history(spark, data_dir), k, cut)
    return s.select("id", "measureAt", "delay_seconds", "lof", (-F.col("lof")).alias("score"), "label")


def freshness_anomaly_report(spark: SparkSession, data_dir: str, k: int = 10, cut: float = 1.5) -> DataFrame:
    """The whole freshness job: delays of every table, scored and labelled in one plan."""
    s = scored_delays(load_history(spark, data_dir), k, cut)
    return s.select("id", "measureAt", "lastModified", "delay_seconds", "lof", "label")


def stale(history: DataFrame, limit_hours: float = 36.0) -> DataFrame:
    """Tables whose newest known change is older than ``limit_hours`` at their newest measurement."""
    latest = history.groupBy("id").agg(
        F.max(F.struct("measureAt", "lastModified")).alias("m"),
        F.min(F.struct((-F.unix_micros("measureAt")).alias("t"), F.col("name"))).alias("n"))
    hours = seconds_between("m.measureAt", "m.lastModified") / F.lit(3600.0)
    return (latest.select("id", F.col("n.name").alias("name"), F.col("m.measureAt").alias("last_measure"),
                          F.col("m.lastModified").alias("last_change"), hours.alias("staleness_hours"))
            .where(F.col("last_change").isNull() | (F.col("staleness_hours") > F.lit(float(limit_hours)))))


def stale_tables(spark: SparkSession, data_dir: str, limit_hours: float = 36.0) -> DataFrame:
    return stale(load_history(spark, data_dir), limit_hours)


def health_summary(history: DataFrame, spike_seconds: float = 100000.0, cadence_seconds: float = 86400.0,
                   k: int = 10, cut: float = 1.5) -> DataFrame:
    """One line per table: measurements, delays, spikes, backwards moves, worst delay, gaps, outliers."""
    base = history.groupBy("id").agg(F.count_distinct("measureAt").alias("measurements"))
    scored = scored_delays(history, k, cut).groupBy("id").agg(
        F.count(F.lit(1)).alias("delays"),
        F.count_if(F.col("delay_seconds") > F.lit(float(spike_seconds))).alias("spikes"),
        F.count_if(F.col("delay_seconds") < 0).alias("backwards"),
        F.max("delay_seconds").alias("max_delay_seconds"),
        F.count_if(F.col("label") == -1).alias("outliers"))
    g = gaps(history, cadence_seconds).groupBy("id").agg(F.count(F.lit(1)).alias("gaps"))
    zero = F.lit(0).cast("bigint")
    return (base.join(scored, "id", "left").join(g, "id", "left")
            .select("id", "measurements",
                    F.coalesce("delays", zero).alias("delays"), F.coalesce("spikes", zero).alias("spikes"),
                    F.coalesce("backwards", zero).alias("backwards"), "max_delay_seconds",
                    F.coalesce("gaps", zero).alias("gaps"), F.coalesce("outliers", zero).alias("outliers")))


def freshness_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return health_summary(load_history(spark, data_dir))


# ---------------------------------------------------------------- history maintenance

SNAPSHOT_COLUMNS = ["id", "name", "lastModified", "measureAt"]


def insert_snapshots(spark: SparkSession, table: str, rows) -> DataFrame:
    """Insert snapshot rows given as text (times as UTC ``yyyy-MM-dd HH:mm:ss``) into the history."""
    return insert_values(spark, table, SNAPSHOT_COLUMNS, rows)


def rewrite_last_modified(spark: SparkSession, table: str, table_id: str | None = None,
                          source_day: str = "2024-04-01", target_day: str = "2024-04-05") -> DataFrame:
    """Give every row of one table measured on ``target_day`` the lastModified seen on ``source_day``.

    The value is the largest lastModified of that table's rows measured on
    ``source_day`` (UTC), NULL if there are none; ``table_id`` defaults to the
    smallest id.  Written copy-on-write, so a failed write keeps the old table.
    """
    history = spark.table(table)
    tid = F.lit(table_id) if table_id is not None else history.agg(F.min("id")).scalar()
    day = utc_date("measureAt")
    value = (history.where((F.col("id") == tid) & (day == F.lit(source_day).cast("date")))
             .agg(F.max("lastModified")).scalar())
    target = (F.col("id") == tid) & (day == F.lit(target_day).cast("date"))
    return update_where(spark, table, {"lastModified": value}, target)


# ---------------------------------------------------------------- reference SQL (DuckDB)
_PAIRS_SQL = ("SELECT DISTINCT id, \"measureAt\", \"lastModified\" FROM freshness_log "
              "WHERE \"lastModified\" IS NOT NULL")

SERIES_SQL = ("SELECT * FROM (SELECT id, \"measureAt\", \"lastModified\", row_number() OVER (PARTITION BY id "
              "ORDER BY \"measureAt\", \"lastModified\")::INTEGER AS rank FROM (" + _PAIRS_SQL + ")) WHERE rank <= 400")

DELAYS_SQL = (
    "SELECT id, \"measureAt\", \"lastModified\", d AS delay_seconds, d / 60 AS delay_minutes FROM ("
    "SELECT *, (epoch_us(\"lastModified\") - epoch_us(lag(\"lastModified\") OVER (PARTITION BY id "
    "ORDER BY \"measureAt\", \"lastModified\"))) / 1e6 AS d FROM (" + _PAIRS_SQL + ")) "
    "WHERE d IS NOT NULL AND d <> 0")

SPIKES_SQL = ("SELECT id, \"measureAt\", \"lastModified\", delay_seconds FROM (" + DELAYS_SQL
              + ") WHERE delay_seconds > 100000")

DAILY_GAPS_SQL = (
    "SELECT id, gap_start, gap_end, gap_seconds, (round(gap_seconds / 86400) - 1)::BIGINT AS missed_runs FROM ("
    "SELECT id, lag(\"measureAt\") OVER (PARTITION BY id ORDER BY \"measureAt\") AS gap_start, "
    "\"measureAt\" AS gap_end, (epoch_us(\"measureAt\") - epoch_us(lag(\"measureAt\") OVER (PARTITION BY id "
    "ORDER BY \"measureAt\"))) / 1e6 AS gap_seconds FROM (SELECT DISTINCT id, \"measureAt\" FROM freshness_log)) "
    "WHERE gap_seconds > 1.5 * 86400")

STALE_SQL = (
    "WITH l AS (SELECT id, max(\"measureAt\") AS last_measure FROM freshness_log GROUP BY id), "
    "a AS (SELECT f.id, l.last_measure, max(f.\"lastModified\") AS last_change, min(f.name) AS name "
    "FROM freshness_log f JOIN l ON f.id = l.id AND f.\"measureAt\" = l.last_measure GROUP BY ALL) "
    "SELECT id, name, last_measure, last_change, (epoch_us(last_measure) - epoch_us(last_change)) / 3.6e9 "
    "AS staleness_hours FROM a WHERE last_change IS NULL OR (epoch_us(last_measure) - epoch_us(last_change)) "
    "/ 3.6e9 > 36")
