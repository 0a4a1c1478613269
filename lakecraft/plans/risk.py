"""Estimate users' health risk from their profiles and activity.

The training table holds, for each version of a profile, the activity that was
known when that version landed, so that nothing later leaks into a model.
"""

from __future__ import annotations

from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.functions.parsing import parse_integer, trimmed, utc_date
from lakecraft.plans.activity import load_profiles
from lakecraft.plans.devices import READINGS_PARSED_SQL, clean_readings, load_readings
from lakecraft.session import fresh_location, work_root
from lakecraft.sinks.tables import save_table

NUMBERS = ["age", "height", "weight"]
# Spellings of the ordered levels in raw profiles, lower-cased, and the number that stands for each.
LEVELS = {"n": 0.0, "no": 0.0, "normal": 0.0, "between": 1.0, "y": 2.0, "yes": 2.0, "high": 2.0, "m": 0.0, "f": 2.0}
LEVELLED = ["gender", "smoker", "familyhistory", "cholestlevs", "bp"]
ACTIVITY = ["active_days", "steps_a_day", "calories_a_day", "miles_a_day"]


def _user_id() -> Column:
    return F.when(trimmed("userid").rlike("^[0-9]+$"), trimmed("userid").try_cast("bigint"))


def training_features(profiles: DataFrame, readings: DataFrame, days: int = 28) -> DataFrame:
    """One row per user and landing time of a profile (``as_of``) with the activity known at that moment.

    Counts readings of the ``days`` before ``as_of`` that had landed by then.
    """
    versions = profiles.select(
        _user_id().alias("user_id"), F.col("landed_at").alias("as_of"), "source_file",
        parse_integer("risk", "int").alias("risk"), parse_integer("age", "int").alias("age")
    ).where("user_id IS NOT NULL").groupBy("user_id", "as_of").agg(F.max(F.struct("source_file", "risk", "age")).alias("row"))
    known = clean_readings(readings, "landed_at", "num_steps").select("user_id", "event_time", F.col("landed_at").alias("known_at"), "steps")
    begin = F.timestamp_micros(F.unix_micros("as_of") - days * 86_400_000_000)
    counted = (versions.select("user_id", "as_of").join(known, "user_id")
               .where((F.col("known_at") <= F.col("as_of")) & (F.col("event_time") <= F.col("as_of")) & (F.col("event_time") > begin))
               .groupBy("user_id", "as_of", utc_date("event_time").alias("day")).agg(F.count(F.lit(1)).alias("n"), F.sum("steps").alias("steps"))
               .groupBy("user_id", "as_of").agg(F.sum("n").alias("readings"), F.count(F.lit(1)).alias("active_days"), F.sum("steps").alias("total_steps")))
    return versions.join(counted, ["user_id", "as_of"], "left").select(
        "user_id", "as_of", F.col("row.age").alias("age"), F.col("row.risk").alias("risk"),
        F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
        F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days"), "total_steps")


def risk_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_features(load_profiles(spark, data_dir), load_readings(spark, data_dir))


def user_features(profiles: DataFrame, readings: DataFrame) -> DataFrame:
    """The newest profile of every user as numbers, with the user's mean activity on active days; unknown ones are null."""
    risk = parse_integer("risk", "int")
    newest = profiles.select(
        _user_id().alias("user_id"), "landed_at", "source_file", F.when(risk.between(0, 100), risk).alias("risk"),
        *[parse_integer(c, "int").cast("double").alias(c) for c in NUMBERS],
        *[F.element_at(F.create_map(*[F.lit(x) for level in LEVELS.items() for x in level]), F.lower(trimmed(c))).alias(c) for c in LEVELLED]
    ).where("user_id IS NOT NULL").groupBy("user_id").agg(
        F.max(F.struct("landed_at", "source_file", "risk", *NUMBERS, *LEVELLED)).alias("row"))
    daily = clean_readings(readings, "num_steps", "calories_burnt", "miles_walked").groupBy("user_id", utc_date("event_time").alias("day")).agg(
        F.sum("steps").alias("steps"), F.sum("calories").alias("calories"), F.sum("miles").alias("miles"))
    activity = daily.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("double").alias("active_days"), *[F.avg(c).alias(f"{c}_a_day") for c in ("steps", "calories", "miles")])
    return newest.select("user_id", "row.risk", *[f"row.{c}" for c in NUMBERS + LEVELLED]).join(activity, "user_id", "left")


def predict_risk(features: DataFrame, held_out: Column, report_table: str) -> DataFrame:
    """Add ``held_out`` and ``predicted_risk`` (0 to 100) to every user, whether their risk is known or not.

    Learns a linear model, held back by a penalty so that weak evidence leaves
    predictions near the mean, from users with a known risk where ``held_out``
    is false.  Unknown attributes take the training users' median.  With fewer
    than twenty training users all get the middle risk of those, or 50.  The mean
    absolute error on held-out users, and that of always saying the median,
    are written to ``report_table``.
    """
    spark, inputs = features.sparkSession, NUMBERS + LEVELLED + ACTIVITY
    work_root(spark)
    users = features.withColumn("held_out", F.col("risk").isNotNull() & held_out).checkpoint()
    training = users.where("risk IS NOT NULL AND NOT held_out")
    known = training.agg(F.count("risk").alias("users"), F.percentile_approx("risk", 0.5).alias("median"),
                         *[F.count(c).alias(c) for c in inputs]).first()
    median = 50.0 if known["median"] is None else float(known["median"])
    inputs = [c for c in inputs if known[c]]
    if known["users"] < 20 or not inputs:
        predicted = users.withColumn("predicted_risk", F.lit(median))
    else:
        filled = [f"{c}_filled" for c in inputs]
        imputer = Imputer(strategy="median", inputCols=inputs, outputCols=filled).fit(training)
        assembler = VectorAssembler(inputCols=filled, outputCol="features")
        model = LinearRegression(labelCol="risk", predictionCol="raw", regParam=10.0).fit(assembler.transform(imputer.transform(training)))
        predicted = model.transform(assembler.transform(imputer.transform(users))).withColumn(
            "predicted_risk", F.least(F.greatest("raw", F.lit(0.0)), F.lit(100.0)))
    result = predicted.select("user_id", "risk", "held_out", "predicted_risk").checkpoint()
    errors = result.where("held_out").agg(
        F.count(F.lit(1)).alias("users"), F.avg(F.abs(F.col("risk") - F.col("predicted_risk"))).alias("mean_error"),
        F.avg(F.abs(F.col("risk") - median)).alias("mean_error_of_median"))
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:t)", args={"t": report_table})
    save_table(errors, report_table, path=fresh_location(spark, "risk_errors"))
    return result


def user_risk_prediction(spark: SparkSession, data_dir: str, report_table: str = "ml.risk_errors") -> DataFrame:
    """Risk of every user; every fifth one with a known risk is held out to measure the error."""
    features = user_features(load_profiles(spark, data_dir), load_readings(spark, data_dir))
    return predict_risk(features, F.col("user_id") % 5 == 0, report_table)


# ---------------------------------------------------------------- reference SQL (DuckDB)
_INT = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END"
TRAINING_FEATURES_SQL = (
    "WITH v AS (SELECT TRY_CAST(trim(userid) AS BIGINT) AS user_id, landed_at AS as_of, " + _INT.format(c="age") + " AS age, "
    + _INT.format(c="risk") + " AS risk FROM user_profiles WHERE regexp_full_match(trim(userid), '[0-9]+') QUALIFY row_number() OVER "
    "(PARTITION BY TRY_CAST(trim(userid) AS BIGINT), landed_at ORDER BY source_file DESC, risk DESC NULLS LAST, age DESC NULLS LAST) = 1), "
    "r AS (" + READINGS_PARSED_SQL + ") "
    "SELECT v.user_id, v.as_of, any_value(v.age) AS age, any_value(v.risk) AS risk, count(r.reading_id)::BIGINT AS readings, "
    "count(DISTINCT CAST(r.event_time AT TIME ZONE 'UTC' AS DATE))::BIGINT AS active_days, sum(r.steps)::BIGINT AS total_steps "
    "FROM v LEFT JOIN r ON r.user_id = v.user_id AND r.landed_at <= v.as_of AND r.event_time <= v.as_of "
    "AND r.event_time > v.as_of - INTERVAL 28 DAY GROUP BY v.user_id, v.as_of")
