"""Customer (subscriber) records exported to CSV: dedup, history, quality, reshaping.

``index_no`` is the export row number; rows sharing it are identical
copies.  A customer may appear again later with a changed city and email.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecraft.functions.udfs import greeting_udf
from lakecraft.operators.latest import first_per_key
from lakecraft.operators.quality import Expectation, profile, validate_suite
from lakecraft.session import read_table
from lakecraft.sinks.tables import save_table, write_parquet
from lakecraft.sources.csv import read_csv_with_schema

SUBSCRIBERS = "subscribers"
# The twelve flat export columns, in export order.
EXPORT_COLUMNS = ["index_no", "customer_id", "first_name", "last_name", "company", "city", "country",
                  "phone_1", "phone_2", "email", "subscription_date", "website"]


def load_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SUBSCRIBERS)


def first_per_customer(df: DataFrame) -> DataFrame:
    """The row with the smallest export row number of each customer id."""
    return first_per_key(df, ["customer_id"], [F.col("index_no")], ["index_no", "customer_id", "city", "email"])


def subscribers_first_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_per_customer(load_subscribers(spark, data_dir))


def subscribers_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every top-level column except the nested ``info`` struct."""
    df = load_subscribers(spark, data_dir)
    return profile(df, [c for c in df.columns if c != "info"])


def change_history(df: DataFrame) -> DataFrame:
    """Versions of each customer's (city, email) with validity by export row number.

    A new version starts where (city, email) differs from the previous row's
    (NULLs equal); the newest version is current.  A customer has few export
    rows, so one shuffle by customer serves every window.
    """
    by_row = Window.partitionBy("customer_id").orderBy("index_no")
    state = F.struct("city", "email")
    rows = df.select("customer_id", "index_no", "city", "email").distinct()
    starts = rows.withColumn("__starts", ~state.eqNullSafe(F.lag(state).over(by_row)))
    versions = starts.where("__starts").select(
        "customer_id", F.row_number().over(by_row).alias("version"), "city", "email",
        F.col("index_no").alias("valid_from_index"), F.lead("index_no").over(by_row).alias("valid_to_index"))
    return versions.withColumn("is_current", F.col("valid_to_index").isNull())


def subscriber_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_history(load_subscribers(spark, data_dir))


def company_first_word(df: DataFrame) -> DataFrame:
    """Leading ASCII word of the company name, and whether the name ends with 'LLC'."""
    return df.select("index_no", "company",
                     F.regexp_extract("company", r"^[A-Za-z0-9_]+", 0).alias("first_word"),
                     F.col("company").endswith("LLC").alias("is_llc"))


def subscriber_company_first_word(spark: SparkSession, data_dir: str) -> DataFrame:
    return company_first_word(load_subscribers(spark, data_dir))


def flatten_info(df: DataFrame) -> DataFrame:
    """Nested age, city and zipcode lifted to top-level columns; the struct is dropped."""
    return df.select("index_no", "customer_id", F.col("info.age").alias("age"),
                     F.col("info.address.city").alias("info_city"),
                     F.col("info.address.zipcode").alias("zipcode"))


def subscribers_flatten_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_info(load_subscribers(spark, data_dir))


DETAILS_SCHEMA = T.StructType([
    T.StructField("Car", T.StructType([T.StructField("Make", T.StringType()),
                                       T.StructField("Year", T.StringType())])),
    T.StructField("Pet", T.StructType([T.StructField("Kind", T.StringType())])),
])


def parse_details(df: DataFrame) -> DataFrame:
    """Details JSON parsed to a typed struct; car make and year and pet kind by path.

    Malformed text gives NULL fields.  A parser alone would accept text that is
    cut off, or that goes on after the object; so the text is parsed as the only
    element of a list that something else must follow.
    """
    framed = F.from_json(F.concat(F.lit('{"details":['), "details_json", F.lit('],"end":1}')), T.StructType([
        T.StructField("details", T.ArrayType(DETAILS_SCHEMA)), T.StructField("end", T.IntegerType())]))
    d = F.when((framed["end"] == 1) & (F.size(framed["details"]) == 1), F.get(framed["details"], F.lit(0)))
    year = d.getField("Car").getField("Year")
    return df.select("index_no", d.getField("Car").getField("Make").alias("car_make"),
                     F.when(year.rlike("^[0-9]+$"), year.try_cast("int")).alias("car_year"),
                     d.getField("Pet").getField("Kind").alias("pet_kind"))


def subscribers_parse_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_details(load_subscribers(spark, data_dir))


def subscriber_greeting_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Hello, <first name>' from a typed Python function (Arrow batches)."""
    return load_subscribers(spark, data_dir).select(
        "index_no", "first_name", greeting_udf(F.col("first_name")).alias("greeting"))


# The subscriber expectation suite: rule name, kind, column, mostly.
SUBSCRIBER_SUITE = [
    Expectation("unique_customer_id", "unique", "customer_id", 0.95),
    Expectation("unique_index_no", "unique", "index_no", 1.0),
    Expectation("not_null_email", "not_null", "email", 0.98),
    Expectation("not_null_customer_id", "not_null", "customer_id", 1.0),
]


def subscriber_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_suite(load_subscribers(spark, data_dir), SUBSCRIBER_SUITE)


def with_notes(subscribers: DataFrame, notes: DataFrame) -> DataFrame:
    """Subscriber rows whose customer id appears in the notes; notes never multiply rows."""
    referenced = notes.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return (subscribers.join(referenced, "customer_id", "left_semi")
            .select("index_no", "customer_id", "first_name", "last_name"))


def subscribers_with_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_notes(load_subscribers(spark, data_dir), read_table(spark, data_dir, "notes"))


def subscribers_save_table(spark: SparkSession, data_dir: str, table: str = "crm.subscribers") -> DataFrame:
    """Save subscribers as a managed table, overwriting; a second save leaves one copy."""
    df = load_subscribers(spark, data_dir)
    save_table(df, table, mode="overwrite")
    return save_table(df, table, mode="overwrite")


def csv_etl(spark: SparkSession, files: str, schema: str, country: str, output: str) -> DataFrame:
    """Read subscriber CSV with a declared schema, keep one country, project, dedup, write Snappy Parquet."""
    df = read_csv_with_schema(spark, files, schema, header=True)
    out = (df.where(F.col("country") == F.lit(country))
           .select("index_no", "customer_id", "first_name", "last_name", "city", "email",
                   (F.col("email").isNotNull() & F.col("email").contains("@")).alias("has_email"))
           .distinct())
    write_parquet(out, output, mode="overwrite", compression="snappy")
    return spark.read.parquet(output)


# ---------------------------------------------------------------- reference SQL (DuckDB)
FIRST_PER_CUSTOMER_SQL = ("SELECT DISTINCT index_no, customer_id, city, email FROM subscribers "
                          "QUALIFY index_no = min(index_no) OVER (PARTITION BY customer_id)")

COMPANY_FIRST_WORD_SQL = ("SELECT index_no, company, regexp_extract(company, '^[A-Za-z0-9_]+') AS first_word, "
                          "suffix(company, 'LLC') AS is_llc FROM subscribers")

FLATTEN_INFO_SQL = ("SELECT index_no, customer_id, info.age AS age, info.address.city AS info_city, "
                    "info.address.zipcode AS zipcode FROM subscribers")

WITH_NOTES_SQL = ("SELECT index_no, customer_id, first_name, last_name FROM subscribers s WHERE EXISTS "
                  "(SELECT 1 FROM notes n WHERE n.customer_id = s.customer_id)")

GREETING_SQL = "SELECT index_no, first_name, 'Hello, ' || first_name AS greeting FROM subscribers"

CHANGE_HISTORY_SQL = (
    "WITH d AS (SELECT DISTINCT customer_id, index_no, city, email FROM subscribers), "
    "s AS (SELECT *, CASE WHEN lag(index_no) OVER w IS NULL OR city IS DISTINCT FROM lag(city) OVER w "
    "OR email IS DISTINCT FROM lag(email) OVER w THEN 1 ELSE 0 END AS starts FROM d "
    "WINDOW w AS (PARTITION BY customer_id ORDER BY index_no)), "
    "v AS (SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY index_no) AS version FROM s) "
    "SELECT customer_id, version::INTEGER AS version, city, email, index_no AS valid_from_index, "
    "lead(index_no) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to_index, "
    "lead(index_no) OVER (PARTITION BY customer_id ORDER BY version) IS NULL AS is_current FROM v WHERE starts = 1")

QUALITY_SUITE_SQL = """
WITH n AS (SELECT count(*) AS e FROM subscribers),
u1 AS (SELECT coalesce(sum(c), 0) AS u FROM (SELECT count(*) AS c FROM subscribers WHERE customer_id IS NOT NULL
       GROUP BY customer_id HAVING count(*) > 1)),
u2 AS (SELECT coalesce(sum(c), 0) AS u FROM (SELECT count(*) AS c FROM subscribers WHERE index_no IS NOT NULL
       GROUP BY index_no HAVING count(*) > 1)),
u3 AS (SELECT count(*) FILTER (WHERE email IS NULL) AS u FROM subscribers),
u4 AS (SELECT count(*) FILTER (WHERE customer_id IS NULL) AS u FROM subscribers),
r AS (
  SELECT 'unique_customer_id' AS rule, 'customer_id' AS column_name, 0.95 AS mostly, (SELECT u FROM u1) AS u
  UNION ALL SELECT 'unique_index_no', 'index_no', 1.0, (SELECT u FROM u2)
  UNION ALL SELECT 'not_null_email', 'email', 0.98, (SELECT u FROM u3)
  UNION ALL SELECT 'not_null_customer_id', 'customer_id', 1.0, (SELECT u FROM u4)),
s AS (SELECT rule, column_name, mostly::DOUBLE AS mostly, (SELECT e FROM n)::BIGINT AS element_count,
             u::BIGINT AS unexpected_count,
             CASE WHEN (SELECT e FROM n) = 0 THEN 0.0 ELSE 100.0 * u / (SELECT e FROM n) END AS unexpected_percent,
             u <= (1 - mostly) * (SELECT e FROM n) AS success FROM r)
SELECT * FROM s
UNION ALL SELECT 'suite', NULL, NULL, NULL, NULL, NULL, bool_and(success) FROM s
"""

PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS count, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls, "
    f"count(DISTINCT {c})::BIGINT AS distinct_count, CAST(min({c}) AS VARCHAR) AS min_value, "
    f"CAST(max({c}) AS VARCHAR) AS max_value, "
    + (f"avg({c})::DOUBLE AS mean, stddev_samp({c})::DOUBLE AS stddev" if c == "index_no"
       else "NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev")
    + " FROM subscribers"
    for c in [*EXPORT_COLUMNS, "details_json"])
