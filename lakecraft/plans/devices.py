"""Wearable device readings: cleaning, checks and daily rollups.

Raw readings land from compressed JSON files with every measure as text and
about 2% of records delivered twice (same ``reading_id``, identical row).
Jobs that count activity first keep one row per ``reading_id``; jobs that
audit the landing (null counts, scan checks) count every landed row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakecraft.functions.parsing import (parse_decimal, parse_event_time, parse_integer, seconds_between,
                                         utc_date, utc_iso_millis)
from lakecraft.functions.udfs import create_float_square, register_square
from lakecraft.operators.outliers import local_outlier_factor
from lakecraft.operators.quality import null_counts
from lakecraft.operators.sequence import with_previous
from lakecraft.session import fresh_location, read_table
from lakecraft.sinks.tables import ensure_schema

READINGS = "device_readings"


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, READINGS)


MEASURE_COLUMNS = ("calories_burnt", "num_steps", "miles_walked", "timestamp")


def distinct_readings(raw: DataFrame, *columns: str) -> DataFrame:
    """One row per ``reading_id``, keeping ``reading_id`` and ``columns`` (all columns by default).

    Rows sharing a ``reading_id`` are identical copies, so a plain
    ``distinct`` over a projection that includes ``reading_id`` yields one
    row per id.  Unlike ``dropDuplicates(["reading_id"])``, whose
    ``first()`` buffers force a sort-based aggregate, this is a hash
    aggregate that combines on the map side and reads only the needed columns.
    """
    if not columns:
        return raw.distinct()
    return raw.select("reading_id", *[c for c in columns if c != "reading_id"]).distinct()


_PARSED = {
    "timestamp": lambda: parse_event_time("timestamp").alias("event_time"),
    "calories_burnt": lambda: parse_decimal("calories_burnt", "double").alias("calories"),
    "num_steps": lambda: parse_integer("num_steps", "bigint").alias("steps"),
    "miles_walked": lambda: parse_decimal("miles_walked", "double").alias("miles"),
}


def with_measures(raw: DataFrame) -> DataFrame:
    """Add typed ``event_time``, ``calories``, ``steps`` and ``miles`` for the raw text columns present."""
    return raw.select("*", *[parse() for c, parse in _PARSED.items() if c in raw.columns])


def clean_readings(raw: DataFrame, *columns: str) -> DataFrame:
    """Distinct readings with typed measures, keeping only rows with a user and a valid event time.

    ``columns`` names the raw columns a job needs besides ``user_id`` and
    ``timestamp`` (default: devices, landing time and every measure); only
    those are carried through the deduplicating shuffle.
    """
    wanted = columns or ("device_id", "landed_at", *MEASURE_COLUMNS)
    r = distinct_readings(raw, "user_id", "timestamp", *wanted)
    return with_measures(r).where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())


# ---------------------------------------------------------------- audits

def null_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and blank-text counts for every raw device column, in one scan."""
    return null_counts(load_readings(spark, data_dir))


def odd_steps_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, readings whose parsed step count is odd, and readings with a parsed step count."""
    steps = parse_integer("num_steps", "bigint")
    return load_readings(spark, data_dir).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(steps % 2 != 0).alias("odd_steps"),
        F.count(steps).alias("parsed_steps"),
    )


def scan_check(df: DataFrame, name: str = "scan_check") -> DataFrame:
    """Read every column of every row into the ``noop`` sink and report counts proving it.

    The full read carries observed metrics (rows, NULL users, landing range);
    the number of distinct source files comes from a one-column aggregate.
    """
    obs = Observation(name)
    (df.observe(obs,
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("user_id").isNull()).alias("null_user"),
                F.min("landed_at").alias("min_landed"),
                F.max("landed_at").alias("max_landed"))
       .write.format("noop").mode("overwrite").save())
    m = obs.get
    return df.agg(F.count_distinct("source_file").alias("files")).select(
        F.lit(m["rows"]).cast("bigint").alias("rows"),
        F.col("files"),
        F.lit(m["min_landed"]).cast("timestamp").alias("min_landed"),
        F.lit(m["max_landed"]).cast("timestamp").alias("max_landed"),
        F.lit(m["null_user"]).cast("bigint").alias("null_user"),
    )


def device_scan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table readability check of the landed device readings."""
    return scan_check(load_readings(spark, data_dir))


def readings_before(spark: SparkSession, table: str = READINGS, user: int = 7,
                    cutoff: str = "2024-02-01 00:00:00") -> DataFrame:
    """Raw readings of one user that landed before a UTC cut-off.

    The table name, the user and the cut-off are bound as parameters
    (``IDENTIFIER(:table)``, ``:user``, ``:cutoff``) and never spliced into
    the text, so quotes or SQL in them are data or an error, not code.
    """
    return spark.sql(
        "SELECT reading_id, user_id, device_id, timestamp, landed_at "
        "FROM IDENTIFIER(:table) "
        "WHERE user_id = :user AND landed_at < CAST(:cutoff AS TIMESTAMP)",
        args={"table": table, "user": int(user), "cutoff": cutoff.replace(" ", "T") + "Z"},
    )


def readings_before_date(spark: SparkSession, data_dir: str, user: int = 7,
                         cutoff: str = "2024-02-01 00:00:00") -> DataFrame:
    """Register the landed readings as ``device_readings`` and run :func:`readings_before`."""
    load_readings(spark, data_dir).createOrReplaceTempView(READINGS)
    return readings_before(spark, READINGS, user, cutoff)


# ---------------------------------------------------------------- per reading

def timestamp_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw event-time text, its parsed instant and canonical UTC text with milliseconds."""
    r = distinct_readings(load_readings(spark, data_dir), "timestamp")
    t = parse_event_time("timestamp")
    return r.select(
        "reading_id",
        F.col("timestamp").alias("raw"),
        t.alias("event_time"),
        utc_iso_millis(t).alias("canonical"),
    )


def reading_intervals(readings: DataFrame, bucket_hours: int = 1) -> DataFrame:
    """Per device, seconds since the device's previous reading (NULL for its first).

    Sequences are split into hourly buckets so that one very busy device is
    spread over many tasks (see :mod:`lakecraft.operators.sequence`).
    """
    r = (distinct_readings(readings, "device_id", "timestamp")
         .select("device_id", "reading_id", parse_event_time("timestamp").alias("event_time"))
         .where(F.col("device_id").isNotNull() & F.col("event_time").isNotNull()))
    bucket = F.floor(F.unix_seconds("event_time") / F.lit(3600 * bucket_hours))
    seq = with_previous(r, ["device_id"], ["event_time", "reading_id"], ["event_time"], bucket=bucket)
    return seq.select("device_id", "reading_id", "event_time",
                      seconds_between("event_time", "prev_event_time").alias("gap_seconds"))


def device_reading_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reading_intervals(load_readings(spark, data_dir))


def quarantine_reason():
    """The first failed validation rule of a typed reading, NULL when every rule passes."""
    return (F.when(F.col("user_id").isNull(), F.lit("missing_user"))
            .when(F.col("event_time").isNull(), F.lit("bad_time"))
            .when(F.col("steps").isNull() | (F.col("steps") < 0), F.lit("bad_steps"))
            .when(F.col("calories").isNull() | (F.col("calories") < 0), F.lit("bad_calories"))
            .when(F.col("miles").isNull() | (F.col("miles") < 0), F.lit("bad_miles")))


def validate_readings(raw: DataFrame) -> DataFrame:
    """Distinct readings with typed measures and the first failed rule (NULL when valid)."""
    v = with_measures(distinct_readings(raw, "user_id", "device_id", *MEASURE_COLUMNS))
    return v.select(
        "reading_id", "user_id", "device_id", "event_time", "calories", "steps", "miles",
        quarantine_reason().alias("reason"))


def quarantine_split(spark: SparkSession, raw: DataFrame, location: str, accepted_table: str,
                     rejected_table: str) -> tuple[DataFrame, DataFrame]:
    """Validate once, write accepted and rejected rows in one pass, and name each part as a table.

    The quarantine also holds the reason of each row.  Older tables of these names
    are replaced once the new rows are written.  Returns both tables.
    """
    validated = validate_readings(raw).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")))
    validated.write.mode("errorifexists").partitionBy("status").parquet(location)
    for table, status, left_out in ((accepted_table, "accepted", ("status", "reason")), (rejected_table, "rejected", ("status",))):
        ensure_schema(spark, table)
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:t)", args={"t": table})
        spark.catalog.createTable(table, path=f"{location}/status={status}", source="parquet",
                                  schema=validated.drop(*left_out).schema)
    return spark.table(accepted_table), spark.table(rejected_table)


def reading_quarantine(spark: SparkSession, data_dir: str, accepted_table: str = "iot.accepted_readings",
                       rejected_table: str = "iot.quarantined_readings") -> DataFrame:
    """Accept or quarantine each distinct reading, reporting the reason per rejected row."""
    accepted, rejected = quarantine_split(spark, load_readings(spark, data_dir),
                                          fresh_location(spark, "device_quarantine"), accepted_table, rejected_table)
    return (accepted.select("reading_id", F.lit(True).alias("accepted"),
                            F.lit(None).cast("string").alias("reason"))
            .unionByName(rejected.select("reading_id", F.lit(False).alias("accepted"), "reason")))


# ---------------------------------------------------------------- daily rollups

def daily_active_users(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: approximate distinct users and devices (HyperLogLog++), exact row count."""
    t = parse_event_time("timestamp")
    return (readings.select("user_id", "device_id", t.alias("event_time"))
            .where(F.col("event_time").isNotNull())
            .groupBy(utc_date("event_time").alias("activity_date"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("users"),
                 F.approx_count_distinct("device_id", rsd).alias("devices"),
                 F.count(F.lit(1)).alias("readings")))


def daily_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_active_users(load_readings(spark, data_dir))


def daily_steps(readings: DataFrame) -> DataFrame:
    """Per (user, UTC day) of distinct clean readings: counts, step and distance totals, late rows."""
    r = clean_readings(readings, "landed_at", "num_steps", "miles_walked")
    late = seconds_between("landed_at", "event_time") > F.lit(3600.0)
    return (r.groupBy("user_id", utc_date("event_time").alias("activity_date"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.coalesce(F.sum("steps"), F.lit(0)).cast("bigint").alias("total_steps"),
                 F.coalesce(F.sum("miles"), F.lit(0.0)).cast("double").alias("total_miles"),
                 F.count_if(late).alias("late_readings")))


def daily_steps_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_steps(load_readings(spark, data_dir))


def daily_step_totals(readings: DataFrame) -> DataFrame:
    """Total steps per (user, UTC day); reads neither distances nor landing times."""
    return (clean_readings(readings, "num_steps").groupBy("user_id", utc_date("event_time").alias("activity_date"))
            .agg(F.coalesce(F.sum("steps"), F.lit(0)).cast("bigint").alias("total_steps")))


def steps_percentiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC day: number of (user, day) totals and approximate median and 95th percentile."""
    totals = daily_step_totals(readings)
    pct = F.percentile_approx("total_steps", [0.5, 0.95], accuracy)
    return (totals.groupBy("activity_date")
            .agg(F.count(F.lit(1)).alias("days_count"), pct.alias("p"))
            .select("activity_date", "days_count",
                    F.col("p")[0].cast("bigint").alias("p50"),
                    F.col("p")[1].cast("bigint").alias("p95")))


def steps_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return steps_percentiles(load_readings(spark, data_dir))


def daily_steps_outliers(spark: SparkSession, data_dir: str, k: int = 10, cut: float = 1.5) -> DataFrame:
    """Local outlier factor of each user's daily step totals among that user's own days."""
    totals = daily_step_totals(load_readings(spark, data_dir))
    scored = local_outlier_factor(totals, ["user_id"], "total_steps", "activity_date", k=k, cut=cut)
    return scored.select("user_id", "activity_date", "total_steps", "lof", "label")


def daily_steps_for_landing_day(readings: DataFrame, landing_day: str) -> DataFrame:
    """Daily step rollups recomputed only for the event days that one landing day touched.

    The touched days are the UTC event dates of readings that landed on
    ``landing_day``; at most one per calendar day, so that small set
    prunes the readings before aggregating.  The rows equal
    those of :func:`daily_steps` for the same days.
    """
    d = distinct_readings(readings, "landed_at", "timestamp")
    touched = (d.where(utc_date("landed_at") == F.lit(landing_day).cast("date"))
               .select(utc_date(parse_event_time("timestamp")).alias("activity_date"))
               .where(F.col("activity_date").isNotNull()).distinct())
    dated = readings.withColumn("__day", utc_date(parse_event_time("timestamp")))
    pruned = dated.join(touched.withColumnRenamed("activity_date", "__day"), "__day", "left_semi")
    return daily_steps(pruned.drop("__day"))


def daily_steps_refresh(spark: SparkSession, data_dir: str, landing_day: str = "2024-03-15") -> DataFrame:
    return daily_steps_for_landing_day(load_readings(spark, data_dir), landing_day)


def late_readings(readings: DataFrame, limit_seconds: float = 3600.0) -> DataFrame:
    """Per UTC landing day: readings, late readings, worst lateness and oldest event day touched."""
    r = (distinct_readings(readings, "landed_at", "timestamp")
         .select("landed_at", parse_event_time("timestamp").alias("event_time"))
         .where(F.col("event_time").isNotNull())
         .withColumn("lateness", seconds_between("landed_at", "event_time")))
    is_late = F.col("lateness") > F.lit(float(limit_seconds))
    return (r.groupBy(utc_date("landed_at").alias("landing_date"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(is_late).alias("late_readings"),
                 F.max("lateness").alias("max_lateness_seconds"),
                 F.min(F.when(is_late, utc_date("event_time"))).alias("earliest_event_date_touched")))


def late_readings_report(spark: SparkSession, data_dir: str, limit_seconds: float = 3600.0) -> DataFrame:
    return late_readings(load_readings(spark, data_dir), limit_seconds)


# ---------------------------------------------------------------- functions

def steps_squared(spark: SparkSession, readings: DataFrame, function: str = "calculate_square") -> DataFrame:
    """Square each reading's parsed step count with a function registered for SQL."""
    register_square(spark, function)
    view = "readings_with_steps"
    readings.select("reading_id", parse_integer("num_steps", "bigint").alias("steps")).createOrReplaceTempView(view)
    return spark.sql(f"SELECT reading_id, steps, {function}(steps) AS steps_squared FROM {view}")


def device_steps_squared_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    return steps_squared(spark, load_readings(spark, data_dir))


def calories_squared(spark: SparkSession, readings: DataFrame, function: str = "square_float") -> DataFrame:
    """Apply a SQL-defined FLOAT square to each reading's parsed calories."""
    create_float_square(spark, function)
    return readings.select("reading_id", parse_decimal("calories_burnt", "float").alias("calories")).select(
        "reading_id", "calories", F.call_function(function, F.col("calories")).alias("calories_squared"))


def device_calories_sql_function(spark: SparkSession, data_dir: str) -> DataFrame:
    return calories_squared(spark, load_readings(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Shared SQL fragments: parsed measures of one row per reading_id.
_TIME_SQL = ("CASE WHEN regexp_full_match(\"timestamp\", "
             "'[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?Z?') "
             "THEN TRY_CAST(regexp_replace(replace(\"timestamp\", 'T', ' '), 'Z$', '') || '+00' AS TIMESTAMPTZ) END")
_DEC = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'"
_NUM_SQL = ("CASE WHEN regexp_full_match(trim({c}), " + _DEC + ") THEN TRY_CAST(trim({c}) AS DOUBLE) END")
_INT_SQL = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END"
READINGS_PARSED_SQL = (
    "SELECT *, " + _TIME_SQL + " AS event_time, " + _NUM_SQL.format(c="calories_burnt") + " AS calories, "
    + _INT_SQL.format(c="num_steps") + " AS steps, " + _NUM_SQL.format(c="miles_walked") + " AS miles "
    "FROM (SELECT DISTINCT ON (reading_id) * FROM device_readings ORDER BY reading_id)")

NULL_AND_BLANK_COUNTS_SQL = """
SELECT column_name, null_count::BIGINT AS null_count, blank_count::BIGINT AS blank_count,
       total_rows::BIGINT AS total_rows
FROM (
  SELECT count(*) AS total_rows,
         count(*) FILTER (WHERE reading_id IS NULL) AS n1, 0 AS b1,
         count(*) FILTER (WHERE user_id IS NULL) AS n2, 0 AS b2,
         count(*) FILTER (WHERE device_id IS NULL) AS n3, 0 AS b3,
         count(*) FILTER (WHERE calories_burnt IS NULL) AS n4,
         count(*) FILTER (WHERE regexp_full_match(calories_burnt, '\\s*')) AS b4,
         count(*) FILTER (WHERE num_steps IS NULL) AS n5,
         count(*) FILTER (WHERE regexp_full_match(num_steps, '\\s*')) AS b5,
         count(*) FILTER (WHERE miles_walked IS NULL) AS n6,
         count(*) FILTER (WHERE regexp_full_match(miles_walked, '\\s*')) AS b6,
         count(*) FILTER (WHERE "timestamp" IS NULL) AS n7,
         count(*) FILTER (WHERE regexp_full_match("timestamp", '\\s*')) AS b7,
         count(*) FILTER (WHERE source_file IS NULL) AS n8,
         count(*) FILTER (WHERE regexp_full_match(source_file, '\\s*')) AS b8,
         count(*) FILTER (WHERE landed_at IS NULL) AS n9, 0 AS b9
  FROM device_readings
) t,
LATERAL (VALUES ('reading_id', n1, b1), ('user_id', n2, b2), ('device_id', n3, b3),
                ('calories_burnt', n4, b4), ('num_steps', n5, b5), ('miles_walked', n6, b6),
                ('timestamp', n7, b7), ('source_file', n8, b8), ('landed_at', n9, b9))
  AS v(column_name, null_count, blank_count)
"""

ODD_STEPS_SQL = (
    "WITH s AS (SELECT " + _INT_SQL.format(c="num_steps") + " AS steps FROM device_readings) "
    "SELECT count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE steps % 2 <> 0)::BIGINT AS odd_steps, "
    "count(steps)::BIGINT AS parsed_steps FROM s")

DAILY_STEPS_SQL = (
    "WITH p AS (" + READINGS_PARSED_SQL + ") "
    "SELECT user_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS activity_date, count(*)::BIGINT AS readings, "
    "coalesce(sum(steps), 0)::BIGINT AS total_steps, coalesce(sum(miles), 0)::DOUBLE AS total_miles, "
    "count(*) FILTER (WHERE (epoch_us(landed_at) - epoch_us(event_time)) / 1e6 > 3600)::BIGINT AS late_readings "
    "FROM p WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL")

LATE_READINGS_SQL = (
    "WITH p AS (SELECT *, (epoch_us(landed_at) - epoch_us(event_time)) / 1e6 AS lateness FROM ("
    + READINGS_PARSED_SQL + ") WHERE event_time IS NOT NULL) "
    "SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landing_date, count(*)::BIGINT AS readings, "
    "count(*) FILTER (WHERE lateness > 3600)::BIGINT AS late_readings, max(lateness) AS max_lateness_seconds, "
    "min(CAST(event_time AT TIME ZONE 'UTC' AS DATE)) FILTER (WHERE lateness > 3600) AS earliest_event_date_touched "
    "FROM p GROUP BY ALL")

TIMESTAMP_NORMALIZE_SQL = (
    "SELECT reading_id, \"timestamp\" AS raw, event_time, "
    "strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') AS canonical FROM (" + READINGS_PARSED_SQL + ")")

READING_INTERVALS_SQL = (
    "SELECT device_id, reading_id, event_time, (epoch_us(event_time) - epoch_us(lag(event_time) OVER "
    "(PARTITION BY device_id ORDER BY event_time, reading_id))) / 1e6 AS gap_seconds FROM ("
    + READINGS_PARSED_SQL + ") WHERE device_id IS NOT NULL AND event_time IS NOT NULL")


READINGS_OF_USER_SEVEN_SQL = ("SELECT reading_id, user_id, device_id, \"timestamp\", landed_at FROM device_readings "
                              "WHERE user_id = 7 AND landed_at < TIMESTAMPTZ '2024-02-01 00:00:00+00'")

STEPS_SQUARED_SQL = ("SELECT reading_id, steps, steps * steps AS steps_squared FROM (SELECT reading_id, "
                     + _INT_SQL.format(c="num_steps") + " AS steps FROM device_readings)")

CALORIES_SQUARED_SQL = (
    "SELECT reading_id, calories, (calories * calories)::FLOAT AS calories_squared FROM (SELECT reading_id, "
    "CASE WHEN regexp_full_match(trim(calories_burnt), " + _DEC + ") THEN TRY_CAST(trim(calories_burnt) AS FLOAT) "
    "END AS calories FROM device_readings)")

SCAN_COUNTS_SQL = ("SELECT count(*)::BIGINT AS rows, count(DISTINCT source_file)::BIGINT AS files, "
                   "min(landed_at) AS min_landed, max(landed_at) AS max_landed, "
                   "count(*) FILTER (WHERE user_id IS NULL)::BIGINT AS null_user FROM device_readings")

QUARANTINE_SQL = (
    "SELECT reading_id, reason IS NULL AS accepted, reason FROM (SELECT reading_id, CASE "
    "WHEN user_id IS NULL THEN 'missing_user' WHEN event_time IS NULL THEN 'bad_time' "
    "WHEN steps IS NULL OR steps < 0 THEN 'bad_steps' WHEN calories IS NULL OR calories < 0 THEN 'bad_calories' "
    "WHEN miles IS NULL OR miles < 0 THEN 'bad_miles' END AS reason FROM (" + READINGS_PARSED_SQL + "))")

DAILY_STEPS_FOR_LANDING_DAY_SQL = (
    "WITH p AS (" + READINGS_PARSED_SQL + "), touched AS (SELECT DISTINCT CAST(event_time AT TIME ZONE 'UTC' AS DATE) "
    "AS d FROM p WHERE CAST(landed_at AT TIME ZONE 'UTC' AS DATE) = DATE '2024-03-15' AND event_time IS NOT NULL) "
    "SELECT * FROM (" + DAILY_STEPS_SQL + ") WHERE activity_date IN (SELECT d FROM touched)")
