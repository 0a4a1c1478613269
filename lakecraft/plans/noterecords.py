"""Turn transaction notes into typed records, and set aside those that can't be read completely."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.plans.notes import load_notes
from lakecraft.session import fresh_location, work_root
from lakecraft.sinks.tables import save_table

# What stands directly after each label.  No value is followed by a further digit.
FIELDS = {
    "transaction_no": "Transaction ID: ([0-9]+)",
    "amount": r"Amount: \$([0-9]+\.[0-9]{2})",
    "items": "Items: ([0-9]+)",
    "card_ending": "Card ending ([0-9]{4})",
    "settled_on": "settled ([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})",
}
TYPES = {"amount": "decimal(38,2)", "items": "bigint"}


def _value(field: str) -> Column:
    """The first value of a field in the text, typed; null if there is none or it doesn't fit its type."""
    found = F.nullif(F.regexp_extract("text", FIELDS[field] + "(?![0-9])", 1), F.lit(""))
    if field == "settled_on":
        month, day, year = (F.lpad(F.split_part(found, F.lit("/"), F.lit(i)), width, "0") for i, width in ((1, 2), (2, 2), (3, 4)))
        return F.concat_ws("-", year, month, day).try_cast("date")
    return found.try_cast(TYPES.get(field, "string"))


def records(notes: DataFrame) -> DataFrame:
    """One row per transaction note with its five fields, whether all were read (``complete``), and its text."""
    once = notes.where("kind = 'transaction'").select("note_id", "customer_id", "text").distinct()
    typed = once.select("note_id", "customer_id", *[_value(f).alias(f) for f in FIELDS], "text")
    whole = F.lit(True)
    for field in FIELDS:
        whole = whole & F.col(field).isNotNull()
    return typed.withColumn("complete", whole)


def transaction_note_records(spark: SparkSession, data_dir: str, records_table: str = "crm.transaction_records",
                             quarantine_table: str = "crm.unread_transactions") -> DataFrame:
    """Write complete records to one table and the other notes, with their text, to another; returns all records."""
    work_root(spark)
    found = records(load_notes(spark, data_dir)).checkpoint()
    for table, rows in ((records_table, found.where("complete").drop("text", "complete")), (quarantine_table, found.where("NOT complete"))):
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:t)", args={"t": table})
        save_table(rows, table, path=fresh_location(spark, "note_records"))
    return found.drop("text")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# DuckDB's patterns can't look ahead, so a value ends at a character that is no digit, or at the end.
_FOUND_SQL = "nullif(regexp_extract(text, '{p}([^0-9]|$)', 1), '') AS {f}"
NOTE_RECORDS_SQL = (
    "WITH f AS (SELECT note_id, customer_id, " + ", ".join(_FOUND_SQL.format(p=p, f=f) for f, p in FIELDS.items())
    + " FROM (SELECT DISTINCT * FROM notes WHERE kind = 'transaction')), "
    "t AS (SELECT note_id, customer_id, transaction_no, TRY_CAST(amount AS DECIMAL(38,2)) AS amount, TRY_CAST(items AS BIGINT) AS items, "
    "card_ending, TRY_CAST(split_part(settled_on, '/', 3) || '-' || lpad(split_part(settled_on, '/', 1), 2, '0') || '-' || "
    "lpad(split_part(settled_on, '/', 2), 2, '0') AS DATE) AS settled_on FROM f) "
    "SELECT *, transaction_no IS NOT NULL AND amount IS NOT NULL AND items IS NOT NULL AND card_ending IS NOT NULL "
    "AND settled_on IS NOT NULL AS complete FROM t")
