"""Materialized activity view over the typed device and user tables.

The view joins every typed reading to every stored row of its user and
keeps, per (time_stamp, risk, age), the row count and mean calories, steps
and miles.  A refresh recomputes it whole from both tables and replaces the
saved table, so a reading whose user lands later is counted as soon as the
view is refreshed after that user arrives; nothing is lost to watermarks or
join state.  The join lets Spark choose the strategy: a small users table is
broadcast under the session's size threshold, and adaptive execution splits
the partitions of very active users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.session import fresh_location
from lakecraft.sinks.tables import replace_table, save_table


def activity_view(devices: DataFrame, users: DataFrame) -> DataFrame:
    joined = devices.join(users.select("user_id", "risk", "age"), "user_id")
    return joined.groupBy("time_stamp", "risk", "age").agg(
        F.avg("calories_burnt").alias("avg_calories_burnt"),
        F.count(F.lit(1)).alias("num_records"),
        F.avg("num_steps").alias("avg_num_steps"),
        F.avg("miles_walked").alias("avg_miles_walked"))


def refresh_activity_view(spark: SparkSession, devices_table: str, users_table: str, view_table: str) -> DataFrame:
    """Recompute the view from both tables; readers see the old one until the new one is written whole."""
    view = activity_view(spark.table(devices_table), spark.table(users_table))
    if spark.catalog.tableExists(view_table):
        return replace_table(spark, view_table, view, label="activity_view")
    return save_table(view, view_table, path=fresh_location(spark, "activity_view"))
