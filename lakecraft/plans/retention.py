"""Weekly retention of users, from the weeks in which their devices sent readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecraft.functions.parsing import parse_event_time, utc_date
from lakecraft.plans.devices import READINGS_PARSED_SQL, load_readings


def weekly_cohorts(readings: DataFrame) -> DataFrame:
    """Per week of first activity and number of weeks since: how many of its users were active.

    Readings are reduced to distinct (user, week) pairs first, so a user who
    sends very many readings counts no more than any other.  Weeks start on Monday, in UTC.
    """
    day = utc_date(parse_event_time("timestamp"))
    weeks = (readings.select("user_id", F.date_sub(day, F.weekday(day)).alias("week"))
             .where(F.col("user_id").isNotNull() & F.col("week").isNotNull()).distinct())
    joined = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    active = (joined.groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_no"))
              .agg(F.count("*").alias("active_users")))
    everyone = F.max(F.when(F.col("week_no") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return active.select("cohort_week", "week_no", everyone.alias("cohort_users"), "active_users",
                         (F.col("active_users") / everyone).alias("retention"))


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_cohorts(load_readings(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)
WEEKLY_COHORTS_SQL = (
    "WITH weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_time AT TIME ZONE 'UTC') AS DATE) AS week "
    "FROM (" + READINGS_PARSED_SQL + ") WHERE user_id IS NOT NULL AND event_time IS NOT NULL), "
    "firsts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY ALL), "
    "sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM firsts GROUP BY ALL) "
    "SELECT *, active_users / cohort_users AS retention FROM (SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) "
    "AS week_no, cohort_users, count(*) AS active_users FROM weeks JOIN firsts USING (user_id) JOIN sizes USING (cohort_week) "
    "GROUP BY ALL)")
