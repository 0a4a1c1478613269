"""Rewrite many small files into few large ones without changing a row.

Files are grouped within each partition of a table.  A partition is left alone
unless at least two of its files are smaller than half of the wanted size.  The
new files are written beside the old ones, their rows are compared with the old
ones, and only then does the table change over.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.sinks.versions import OwnTable

TARGET_BYTES = 134_217_728


def _files(rows: DataFrame, partition_col: str) -> DataFrame:
    """One row per file of a table, from file metadata alone."""
    return rows.select(partition_col, "_metadata.file_path", "_metadata.file_size").distinct()


def _layout(rows: DataFrame, partition_col: str, target_bytes: int) -> dict:
    """Per partition: number of files, their bytes, and how many are smaller than half of the target."""
    small = F.col("file_size") < target_bytes / 2
    found = _files(rows, partition_col).groupBy(partition_col).agg(
        F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes"), F.count_if(small).alias("small"))
    return {r[partition_col]: r for r in found.collect()}  # one row per partition


def _contents(rows: DataFrame, partition_col: str) -> dict:
    """Per partition: number of rows and a sum over the hashes of whole rows, which no order changes."""
    whole = F.xxhash64(*sorted(rows.columns)).cast("decimal(38,0)")
    found = rows.groupBy(partition_col).agg(F.count(F.lit(1)).alias("rows"), F.sum(whole).alias("hashes"))
    return {r[partition_col]: (r["rows"], r["hashes"]) for r in found.collect()}


def compact(spark: SparkSession, table: OwnTable, order: Sequence[str], target_bytes: int = TARGET_BYTES) -> dict:
    """Rewrite partitions with many small files; returns the number of files that each partition had before.

    Each partition gets as many files as its bytes fill, at most as many as it
    had.  ``order`` names the columns that files are sorted by; rows are dealt
    to files by their hash.  Rows that don't match the old ones are an error, and
    leave the table unchanged.
    """
    column = table.partition_col
    before = _layout(table.read(), column, target_bytes)
    wanted = {value: max(1, round(r["bytes"] / target_bytes)) for value, r in before.items() if r["small"] > 1}
    if not wanted:
        return {value: r["files"] for value, r in before.items()}
    old = table.read().where(F.col(column).isin(list(wanted)))
    type_ = old.schema[column].dataType
    while True:
        first, plan = 0, []
        for value, files in wanted.items():
            plan.append((value, files, first))
            first += files
        places = F.broadcast(spark.createDataFrame(plan, f"`{column}` {type_.simpleString()}, __files int, __first int"))
        slot = F.col("__first") + F.pmod(F.xxhash64(*order), F.col("__files")).cast("int")
        dealt = old.join(places, column).withColumn("__slot", slot).repartitionById(first, F.col("__slot"))
        # Each task has one slot, so one partition.  Sorted by it first, rows needn't be sorted a second time for the write.
        draft = table.draft(dealt.sortWithinPartitions(column, *order).select(*old.columns))
        # Large files may compress better than small ones did, and then fill fewer.
        written = _layout(table.read_draft(draft), column, target_bytes)
        fewer = {v: max(1, min(r["files"] - 1, round(r["bytes"] / target_bytes))) for v, r in written.items() if r["small"] > 1}
        if not fewer:
            break
        table.discard(draft)
        wanted |= fewer
    if _contents(table.read_draft(draft), column) != _contents(old, column):
        table.discard(draft)
        raise RuntimeError(f"{table.name}: rewritten rows differ from the old ones; the table was left as it was")
    table.adopt(draft, wanted)
    return {value: r["files"] for value, r in before.items()}


def compact_landed_devices(spark: SparkSession, table: OwnTable, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Compact landed device readings by month; one row per month with its rows, readings and files before and after."""
    before = compact(spark, table, ["landed_at", "reading_id"], target_bytes)
    files = spark.createDataFrame(list(before.items()), "landing_month date, files_before long")
    counted = table.read().groupBy("landing_month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("reading_id").alias("readings"))
    after = _files(table.read(), "landing_month").groupBy("landing_month").agg(F.count(F.lit(1)).alias("files_after"))
    return (counted.join(F.broadcast(files), "landing_month").join(after, "landing_month")
            .select("landing_month", "rows", "readings", "files_before", "files_after"))


# ---------------------------------------------------------------- reference SQL (DuckDB), where a month fills one file at most
MONTHS_SQL = (
    "SELECT CAST(date_trunc('month', landed_at AT TIME ZONE 'UTC') AS DATE) AS landing_month, count(*)::BIGINT AS rows, "
    "count(DISTINCT reading_id)::BIGINT AS readings, count(DISTINCT source_file)::BIGINT AS files_before, "
    "1::BIGINT AS files_after FROM device_readings GROUP BY 1")
