"""Active users and typical steps over trailing weeks, from small stored summaries.

Each event date has one stored row: the number of its readings, a sketch of its
users and one of its step counts.  Sketches can be united, so any range of days
is answered from as many rows as it has days, without reading readings again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.functions.parsing import utc_date
from lakecraft.plans.devices import READINGS_PARSED_SQL, clean_readings, load_readings
from lakecraft.session import work_root
from lakecraft.sinks.versions import OwnTable

# Standard error of the number of users: 0.8 %; of ranks among step counts: below 0.5 %.
USER_SKETCH_BITS = 14
STEP_SKETCH_SIZE = 800

PART = "landed_from DATE, readings BIGINT, users BINARY, valid_steps BIGINT, steps BINARY"


def create_summary_table(spark: SparkSession, name: str) -> OwnTable:
    return OwnTable(spark.createDataFrame([], f"parts ARRAY<STRUCT<{PART}>>, activity_date DATE"), name, "activity_date")


def add_landed(table: OwnTable, readings: DataFrame, landed_from: date, landed_before: date) -> list[date]:
    """Add the readings that landed in a period to the summaries of their event dates; returns these dates.

    Each date keeps the share of every period apart, so adding a period again
    replaces its share.  Copies of a reading have one landing time, so they meet here.
    """
    day = utc_date("landed_at")
    landed = clean_readings(readings.where((day >= F.lit(landed_from)) & (day < F.lit(landed_before))), "num_steps")
    part = landed.groupBy(utc_date("event_time").alias("activity_date")).agg(F.struct(
        F.lit(landed_from).alias("landed_from"), F.count(F.lit(1)).alias("readings"),
        F.hll_sketch_agg("user_id", F.lit(USER_SKETCH_BITS)).alias("users"), F.count("steps").alias("valid_steps"),
        F.kll_sketch_agg_bigint("steps", F.lit(STEP_SKETCH_SIZE)).alias("steps")).alias("part")).checkpoint()
    touched = [r[0] for r in part.select("activity_date").collect()]  # one row per calendar day
    if touched:
        kept = (table.read().where(F.col("activity_date").isin(touched)).select("activity_date", F.explode("parts").alias("part"))
                .where(F.col("part.landed_from") != F.lit(landed_from)))
        merged = kept.unionByName(part).groupBy("activity_date").agg(F.collect_list("part").alias("parts"))
        table.adopt(table.draft(merged.select("parts", "activity_date").hint("rebalance", F.col("activity_date"))), touched)
    return touched


def trailing_windows(summaries: DataFrame) -> DataFrame:
    """Readings, users and median steps of the 28 days (users also: 7 days) that end at each stored date."""
    daily = summaries.select("activity_date", F.explode("parts").alias("part")).select("activity_date", "part.*")
    ahead = daily.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(27))))
    counted = ahead.groupBy(F.date_add("activity_date", F.col("later")).alias("activity_date")).agg(
        F.sum("readings").alias("readings_28d"),
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("later") < 7, F.col("users")))).alias("users_7d"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_28d"),
        F.sum("valid_steps").alias("valid"), F.kll_merge_agg_bigint(F.when(F.col("valid_steps") > 0, F.col("steps"))).alias("steps"))
    return counted.join(summaries.select("activity_date"), "activity_date", "left_semi").select(
        "activity_date", "readings_28d", "users_7d", "users_28d",
        F.when(F.col("valid") > 0, F.kll_sketch_get_quantile_bigint("steps", F.lit(0.5))).alias("median_steps_28d"))


def trailing_activity_summary(spark: SparkSession, data_dir: str, table: str = "iot.daily_summaries") -> DataFrame:
    """Build the summaries by adding one landing month after the other, then answer every date."""
    work_root(spark)
    readings = load_readings(spark, data_dir)
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:t)", args={"t": table})
    summaries = create_summary_table(spark, table)
    months = readings.select(F.trunc(utc_date("landed_at"), "month").alias("m")).distinct().orderBy("m").collect()
    for (month,) in months:
        add_landed(summaries, readings, month, date(month.year + month.month // 12, month.month % 12 + 1, 1))
    return trailing_windows(summaries.read())


# ---------------------------------------------------------------- the exact answer (DuckDB), for measuring errors
EXACT_WINDOWS_SQL = (
    "WITH r AS (SELECT user_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, steps FROM (" + READINGS_PARSED_SQL + ") "
    "WHERE user_id IS NOT NULL AND event_time IS NOT NULL) "
    "SELECT d.day, count(*) AS readings_28d, count(DISTINCT r.user_id) FILTER (WHERE r.day > d.day - 7) AS users_7d, "
    "count(DISTINCT r.user_id) AS users_28d, list(r.steps) FILTER (WHERE r.steps IS NOT NULL) AS steps "
    "FROM (SELECT DISTINCT day FROM r) d JOIN r ON r.day BETWEEN d.day - 27 AND d.day GROUP BY d.day")
