"""One clean record per customer, from the raw subscriber export and the notes about them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.functions.parsing import trimmed
from lakecraft.plans.notes import load_notes
from lakecraft.plans.subscribers import load_subscribers

UNCHANGED = ["first_name", "last_name", "city", "country"]


def email_address(raw: Column) -> Column:
    """The address without surrounding white space, in lower case; NULL unless text stands on both sides of one @."""
    email = F.lower(trimmed(raw))
    return F.when(email.rlike(r"\A[^@]+@[^@]+\z"), email)


def calendar_date(raw: Column) -> Column:
    """A date written ``yyyy-MM-dd`` or ``M/d/yyyy``; NULL for other text and impossible dates."""
    iso = F.regexp_replace(raw, r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", "$3-$1-$2")
    written = raw.rlike(r"\A([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4})\z")
    return F.when(written, iso.try_cast("date"))


def master_records(subscribers: DataFrame, notes: DataFrame) -> DataFrame:
    """Newest data of every customer, how many versions there are, and how many notes.

    The newest row is the one with the largest export row number.  Repeated rows
    of either table count once, and notes are counted per customer before the join.
    """
    version = F.struct("index_no", *UNCHANGED, "email", "subscription_date", F.col("info.age").alias("age"),
                       F.col("info.address.zipcode").alias("zipcode"))
    newest = (subscribers.select("customer_id", version.alias("version")).distinct()
              .groupBy("customer_id").agg(F.max("version").alias("v"), F.count("*").alias("versions")))
    activity = (notes.where(F.col("customer_id").isNotNull()).select("note_id", "customer_id", "written_at").distinct()
                .groupBy("customer_id").agg(F.count("*").alias("notes"), F.max("written_at").alias("last_note_at")))
    return newest.join(activity, "customer_id", "left").select(
        "customer_id", *[F.col(f"v.{c}").alias(c) for c in UNCHANGED], email_address(F.col("v.email")).alias("email"),
        calendar_date(F.col("v.subscription_date")).alias("subscribed_on"), F.col("v.age").alias("age"),
        F.col("v.zipcode").alias("zipcode"), "versions", F.coalesce("notes", F.lit(0)).cast("bigint").alias("notes"),
        "last_note_at")


def customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return master_records(load_subscribers(spark, data_dir), load_notes(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)
MASTER_RECORDS_SQL = r"""
WITH newest AS (
  SELECT *, lower(trim(email, E' \t\n\r\f\x0b')) AS address
  FROM (SELECT DISTINCT ON (customer_id) * FROM subscribers ORDER BY customer_id, index_no DESC)),
versions AS (SELECT customer_id, count(DISTINCT index_no) AS versions FROM subscribers GROUP BY ALL),
activity AS (SELECT customer_id, count(DISTINCT note_id) AS notes, max(written_at) AS last_note_at FROM notes GROUP BY ALL)
SELECT n.customer_id, first_name, last_name, city, country,
       CASE WHEN regexp_full_match(address, '[^@]+@[^@]+') THEN address END AS email,
       CASE WHEN regexp_full_match(subscription_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(subscription_date AS DATE)
            WHEN regexp_full_match(subscription_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(subscription_date, '%m/%d/%Y') AS DATE) END AS subscribed_on,
       info.age AS age, info.address.zipcode AS zipcode, versions, coalesce(notes, 0) AS notes, last_note_at
FROM newest n JOIN versions v USING (customer_id) LEFT JOIN activity a ON a.customer_id = n.customer_id
"""
