"""When the cluster was busiest: how many job runs were at work at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.operators.sequence import with_previous, with_running_total
from lakecraft.plans.querylog import load_runs

HOUR = 3_600_000_000
MINUTE = 60_000_000


def load_peaks(runs: DataFrame) -> DataFrame:
    """Per UTC hour: runs at work, the largest number at one moment, when that was first reached, and busy seconds.

    A run lasts from its first start until its last end.  It is cut at full
    hours, and each piece counts one up where it begins and one down where it
    ends.  Running sums are split by minute, so a crowded hour takes many tasks.
    """
    spans = runs.groupBy("query_id", "job_id").agg(
        F.unix_micros(F.min("start_time")).alias("begin"), F.unix_micros(F.max("end_time")).alias("end")).where("begin < end")
    hours = F.sequence(F.floor(F.col("begin") / HOUR), F.floor((F.col("end") - 1) / HOUR))
    pieces = spans.select("begin", "end", F.explode(hours).alias("hour")).select(
        "hour", F.greatest("begin", F.col("hour") * HOUR).alias("begin"), F.least("end", (F.col("hour") + 1) * HOUR).alias("end"))
    changes = pieces.select("hour", F.explode(F.array(
        F.struct(F.col("begin").alias("at"), F.lit(1).alias("step"), F.lit(1).alias("opened")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("step"), F.lit(0).alias("opened")))).alias("change"))
    moments = changes.groupBy("hour", "change.at").agg(F.sum("change.step").alias("step"), F.sum("change.opened").alias("opened"))
    minute = F.floor(F.col("at") / MINUTE)
    working = with_running_total(moments, ["hour"], ["at"], "step", bucket=minute, name="working")
    before = with_previous(working, ["hour"], ["at"], ["at", "working"], bucket=minute)
    busy = F.when(F.col("prev_working") > 0, F.col("at") - F.col("prev_at")).otherwise(0)
    peak = F.max(F.struct(F.col("working"), (-F.col("at")).alias("at")))
    return before.groupBy("hour").agg(F.sum("opened").alias("runs"), peak.alias("peak"), F.sum(busy).alias("busy")).select(
        F.timestamp_micros(F.col("hour") * HOUR).alias("hour_start"), "runs", F.col("peak.working").alias("peak_runs"),
        F.timestamp_micros(-F.col("peak.at")).alias("peak_at"), (F.col("busy") / 1e6).alias("busy_seconds"))


def cluster_load_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_peaks(load_runs(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)
LOAD_PEAKS_SQL = (
    "WITH s AS (SELECT epoch_us(min(start_time)) AS a, epoch_us(max(end_time)) AS b FROM query_runs GROUP BY query_id, job_id), "
    "p AS (SELECT h, greatest(a, h * 3600000000) AS a, least(b, (h + 1) * 3600000000) AS b "
    "FROM (SELECT *, unnest(generate_series(a // 3600000000, (b - 1) // 3600000000)) AS h FROM s WHERE a < b)), "
    # The largest number is always reached where some run begins.
    "c AS (SELECT x.h, x.a, count(*) AS working FROM (SELECT DISTINCT h, a FROM p) x JOIN p ON p.h = x.h AND p.a <= x.a AND p.b > x.a GROUP BY ALL), "
    "m AS (SELECT h, a, max(b) OVER (PARTITION BY h ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached, b FROM p), "
    "u AS (SELECT h, sum(greatest(0, b - greatest(a, coalesce(reached, 0)))) / 1e6 AS busy_seconds, count(*)::BIGINT AS runs FROM m GROUP BY h) "
    "SELECT make_timestamptz(h * 3600000000) AS hour_start, runs, peak_runs, make_timestamptz(peak_a) AS peak_at, busy_seconds "
    "FROM (SELECT h, max(working)::BIGINT AS peak_runs, arg_max(a, (working, -a)) AS peak_a FROM c GROUP BY h) JOIN u USING (h)")
