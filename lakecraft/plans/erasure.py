"""Erase customers from every table that names them, and from its older files.

Tables are split by a hash of the customer id, so that only the parts holding a
requested customer are rewritten.  A ledger tells how many rows went.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.session import fresh_location, work_root
from lakecraft.sinks.tables import append_table, save_table
from lakecraft.sinks.versions import OwnTable

BUCKET = "customer_bucket"


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("customer_id"), F.lit(buckets)).cast("int")


def save_by_customer(rows: DataFrame, name: str, buckets: int = 16) -> OwnTable:
    """Save rows with a ``customer_id`` as a table that customers can be erased from."""
    return OwnTable(rows.withColumn(BUCKET, _bucket(buckets)).hint("rebalance", F.col(BUCKET)), name, BUCKET)


def requests_from_junk(notes: DataFrame) -> DataFrame:
    """Stand-in requests: every customer that a junk note names."""
    return notes.where((F.col("kind") == "junk") & F.col("customer_id").isNotNull()).select("customer_id").distinct()


def erase_customers(spark: SparkSession, tables: Mapping[str, OwnTable], requests: DataFrame, ledger_table: str) -> DataFrame:
    """Remove every row of the requested customers; returns this run's part of the ledger.

    ``requests`` has a ``customer_id`` per row; repeated and null ones don't
    matter.  Ids compare exactly, and rows without one stay.  ``tables`` gives,
    for each column of the ledger, the table whose removed rows it counts.  The
    ledger is appended before anything is removed, so a run that fails halfway
    leaves a record of all it was to remove, and can be repeated.
    """
    work_root(spark)
    wanted = requests.where(F.col("customer_id").isNotNull()).select("customer_id").distinct().checkpoint()
    ledger, parts = wanted, {}
    for column, table in tables.items():
        found = (table.read().join(wanted, "customer_id", "left_semi").groupBy("customer_id", BUCKET)
                 .agg(F.count(F.lit(1)).alias(column)).checkpoint())
        parts[column] = [r[0] for r in found.select(BUCKET).distinct().collect()]  # at most one per bucket
        ledger = ledger.join(found.drop(BUCKET), "customer_id", "left")
    ledger = ledger.fillna(0, list(tables)).checkpoint()
    if spark.catalog.tableExists(ledger_table):
        append_table(ledger, ledger_table)
    else:
        save_table(ledger, ledger_table, path=fresh_location(spark, "ledger"))
    for column, table in tables.items():
        if parts[column]:
            left = table.read().where(F.col(BUCKET).isin(parts[column])).join(wanted, "customer_id", "left_anti")
            draft = table.draft(left.select(*table.read().columns).hint("rebalance", F.col(BUCKET)))
            table.adopt(draft, parts[column])
    return ledger


# ---------------------------------------------------------------- reference SQL (DuckDB)
LEDGER_SQL = (
    "SELECT customer_id, (SELECT count(*) FROM subscribers s WHERE s.customer_id = r.customer_id)::BIGINT AS subscriber_rows, "
    "(SELECT count(*) FROM notes n WHERE n.customer_id = r.customer_id)::BIGINT AS note_rows "
    "FROM (SELECT DISTINCT customer_id FROM notes WHERE kind = 'junk' AND customer_id IS NOT NULL) r")
