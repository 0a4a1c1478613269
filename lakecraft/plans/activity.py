"""User profiles and activity joined to them.

Profiles land as raw CSV text; a user may land again with corrected values
or be re-delivered.  The current profile of a user is its newest row by
``landed_at`` (ties: larger ``source_file``, then the greater raw values).

Activity jobs aggregate readings per (user, day) or per user *before*
joining to profiles: the output groups are profile attributes, and every
user has exactly one current profile, so pre-aggregation is exact and makes
a user who sends a tenth of all readings as cheap to join as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.functions.parsing import parse_integer, utc_date
from lakecraft.operators.latest import last_per_key
from lakecraft.plans.devices import (MEASURE_COLUMNS, READINGS_PARSED_SQL, clean_readings, distinct_readings,
                                     load_readings, with_measures)
from lakecraft.session import read_table
from lakecraft.sinks.tables import merge_latest, save_table

PROFILES = "user_profiles"
ATTRIBUTES = ["gender", "age", "height", "weight", "smoker", "familyhistory", "cholestlevs", "bp", "risk"]
INTEGER_ATTRIBUTES = ["age", "height", "weight", "risk"]


def load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PROFILES)


def profile_user_id(c="userid"):
    """Profile user id: the raw text trimmed and read as an integer (leading zeros allowed)."""
    return parse_integer(c, "int")


def typed_profile_columns() -> list:
    """Raw profile attributes with the numeric ones read as integers (else NULL)."""
    return [parse_integer(a, "int").alias(a) if a in INTEGER_ATTRIBUTES else F.col(a) for a in ATTRIBUTES]


def latest_profiles(raw: DataFrame) -> DataFrame:
    """Newest raw profile row per parsed user id; rows whose id does not parse are dropped."""
    keyed = raw.withColumn("user_id", profile_user_id()).where(F.col("user_id").isNotNull())
    raw_cols = ["userid", *ATTRIBUTES]
    return last_per_key(keyed, ["user_id"],
                        [F.col("landed_at"), F.col("source_file"), F.struct(*[F.col(c) for c in raw_cols])])


def current_profiles(raw: DataFrame) -> DataFrame:
    """One typed row per user: ``user_id`` plus typed attributes and ``landed_at``."""
    return latest_profiles(raw).select("user_id", *typed_profile_columns(), "landed_at", "source_file")


def user_profiles_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current typed profile of every user."""
    return current_profiles(load_profiles(spark, data_dir)).select(
        "user_id", "gender", "age", "bp", "risk", "landed_at")


def profile_attributes_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw profile row as (userid, landed_at, attribute, value) rows, one per attribute."""
    return load_profiles(spark, data_dir).unpivot(
        ["userid", "landed_at"], ATTRIBUTES, "attribute", "value")


def _sum_and_count(col: str, alias: str) -> list:
    return [F.sum(col).alias(f"{alias}_sum"), F.count(col).alias(f"{alias}_n")]


def _mean(alias: str):
    n = F.sum(f"{alias}_n")
    return F.when(n > 0, F.sum(f"{alias}_sum") / n)


def activity_by_profile(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Daily activity per (risk, age) of each user's current profile.

    Readings are distinct, typed and need a user and an event time.
    """
    per_user_day = (clean_readings(readings, *MEASURE_COLUMNS)
                    .groupBy("user_id", utc_date("event_time").alias("activity_date"))
                    .agg(F.count(F.lit(1)).alias("n"),
                         *_sum_and_count("calories", "cal"),
                         *_sum_and_count("steps", "steps"),
                         *_sum_and_count("miles", "miles")))
    users = current_profiles(profiles).select("user_id", "risk", "age")
    joined = per_user_day.join(users, "user_id")
    return (joined.groupBy("activity_date", "risk", "age")
            .agg(F.sum("n").alias("num_records"),
                 _mean("cal").cast("double").alias("avg_calories_burnt"),
                 _mean("steps").cast("double").alias("avg_num_steps"),
                 _mean("miles").cast("double").alias("avg_miles_walked"),
                 F.count(F.lit(1)).alias("distinct_users")))


def user_activity_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_by_profile(load_readings(spark, data_dir), load_profiles(spark, data_dir))


# Risk bands (band, low, high): a risk r is in the band with low <= r <= high.
RISK_BANDS = [("low", 0, 33), ("medium", 34, 66), ("high", 67, 100)]


def activity_by_band(spark: SparkSession, readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Readings, users, total steps and mean calories per risk band of the current profile.

    The bands are a three-row inline table, broadcast for a range join;
    users without a risk or outside every band fall in ``unknown``.
    """
    per_user = (with_measures(distinct_readings(readings, "user_id", "calories_burnt", "num_steps"))
                .where(F.col("user_id").isNotNull())
                .groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.sum("steps").alias("steps_sum"),
                     *_sum_and_count("calories", "cal")))
    users = current_profiles(profiles).select("user_id", "risk")
    bands = spark.createDataFrame(RISK_BANDS, "band string, low int, high int")
    banded = (per_user.join(users, "user_id")
              .join(F.broadcast(bands), F.col("risk").between(F.col("low"), F.col("high")), "left")
              .withColumn("band", F.coalesce(F.col("band"), F.lit("unknown"))))
    return (banded.groupBy("band")
            .agg(F.sum("n").alias("readings"),
                 F.count(F.lit(1)).alias("users"),
                 F.coalesce(F.sum("steps_sum"), F.lit(0)).cast("bigint").alias("total_steps"),
                 _mean("cal").cast("double").alias("avg_calories")))


def activity_by_risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_by_band(spark, load_readings(spark, data_dir), load_profiles(spark, data_dir))


def orphan_readings(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Device users with readings but no profile at all: reading count, devices, first landing."""
    per_user = (readings.where(F.col("user_id").isNotNull())
                .groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("readings"),
                     F.count_distinct("device_id").alias("devices"),
                     F.min("landed_at").alias("first_landed")))
    known = (profiles.select(profile_user_id().cast("bigint").alias("user_id"))
             .where(F.col("user_id").isNotNull()).distinct())
    return per_user.join(known, "user_id", "left_anti")


def orphan_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_readings(load_readings(spark, data_dir), load_profiles(spark, data_dir))


# ---------------------------------------------------------------- users dimension

# Columns of the current-users dimension; the last two are bookkeeping for merges.
DIMENSION_COLUMNS = ["user_id", *ATTRIBUTES, "updated_at", "source_file", "row_text"]


def dimension_rows(raw: DataFrame) -> DataFrame:
    """Typed dimension rows from raw profile rows; rows whose id does not parse are skipped."""
    text = F.concat_ws("\u0001", *[F.coalesce(F.col(c), F.lit("")) for c in ["userid", *ATTRIBUTES]])
    return (raw.withColumn("user_id", profile_user_id()).where(F.col("user_id").isNotNull())
            .select("user_id", *typed_profile_columns(), F.col("landed_at").alias("updated_at"),
                    "source_file", text.alias("row_text")))


def create_users_dimension(spark: SparkSession, table: str, location: str, like: DataFrame) -> DataFrame:
    """An empty users dimension, unpartitioned: users land in no order, so a batch would touch every partition."""
    return save_table(dimension_rows(like).limit(0), table, mode="overwrite", path=location)


def upsert_profiles(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """Merge landed profile rows into the current-users dimension.

    A newer row (by landing time, then source file, then row text) replaces
    all attributes of its user; new users are inserted; re-merging a batch
    changes nothing.
    """
    return merge_latest(spark, table, dimension_rows(batch), ["user_id"],
                        [F.col("updated_at"), F.col("source_file"), F.col("row_text")])


# ---------------------------------------------------------------- reference SQL (DuckDB)

_UID = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END"
# Newest raw profile row per parsed user id, with typed age and risk.
CURRENT_PROFILES_SQL = (
    "SELECT * FROM (SELECT *, " + _UID.format(c="userid") + " AS user_id, "
    + _UID.format(c="age") + " AS age_i, " + _UID.format(c="risk") + " AS risk_i FROM user_profiles) "
    "WHERE user_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY landed_at DESC, "
    "source_file DESC NULLS LAST, userid DESC NULLS LAST, gender DESC NULLS LAST, age DESC NULLS LAST, "
    "height DESC NULLS LAST, weight DESC NULLS LAST, smoker DESC NULLS LAST, familyhistory DESC NULLS LAST, "
    "cholestlevs DESC NULLS LAST, bp DESC NULLS LAST, risk DESC NULLS LAST) = 1")

LATEST_PROFILES_SQL = ("SELECT user_id, gender, age_i AS age, bp, risk_i AS risk, landed_at FROM ("
                       + CURRENT_PROFILES_SQL + ")")

ACTIVITY_BY_PROFILE_SQL = (
    "WITH r AS (" + READINGS_PARSED_SQL + "), u AS (" + CURRENT_PROFILES_SQL + ") "
    "SELECT CAST(r.event_time AT TIME ZONE 'UTC' AS DATE) AS activity_date, u.risk_i AS risk, u.age_i AS age, "
    "count(*)::BIGINT AS num_records, avg(r.calories) AS avg_calories_burnt, avg(r.steps) AS avg_num_steps, "
    "avg(r.miles) AS avg_miles_walked, count(DISTINCT r.user_id)::BIGINT AS distinct_users "
    "FROM r JOIN u ON r.user_id = u.user_id WHERE r.user_id IS NOT NULL AND r.event_time IS NOT NULL "
    "GROUP BY ALL")

ACTIVITY_BY_BAND_SQL = (
    "WITH r AS (" + READINGS_PARSED_SQL + "), u AS (" + CURRENT_PROFILES_SQL + "), "
    "b(band, low, high) AS (VALUES ('low', 0, 33), ('medium', 34, 66), ('high', 67, 100)) "
    "SELECT coalesce(b.band, 'unknown') AS band, count(*)::BIGINT AS readings, "
    "count(DISTINCT r.user_id)::BIGINT AS users, coalesce(sum(r.steps), 0)::BIGINT AS total_steps, "
    "avg(r.calories) AS avg_calories FROM r JOIN u ON r.user_id = u.user_id "
    "LEFT JOIN b ON u.risk_i BETWEEN b.low AND b.high WHERE r.user_id IS NOT NULL GROUP BY ALL")

ORPHAN_READINGS_SQL = (
    "SELECT user_id, count(*)::BIGINT AS readings, count(DISTINCT device_id)::BIGINT AS devices, "
    "min(landed_at) AS first_landed FROM device_readings d WHERE user_id IS NOT NULL AND NOT EXISTS ("
    "SELECT 1 FROM user_profiles p WHERE " + _UID.format(c="p.userid") + " = d.user_id) GROUP BY user_id")

PROFILE_ATTRIBUTES_LONG_SQL = (
    "SELECT userid, landed_at, attribute, value FROM user_profiles, LATERAL (VALUES "
    + ", ".join(f"('{a}', {a})" for a in ATTRIBUTES) + ") AS v(attribute, value)")
