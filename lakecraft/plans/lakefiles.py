"""Lake storage audits from a file listing: table details, layout, inventory, compaction.

``data_files`` is a listing of the lake's objects (path, dataset, size,
modified_at).  One dataset may consist of very many tiny files; per-dataset
aggregates are partial on the map side, so that dataset is no hotter than
any other.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecraft.functions.parsing import utc_date, utc_timestamp_literal
from lakecraft.operators.sequence import with_running_total
from lakecraft.plans.freshness import scored_delays
from lakecraft.session import fresh_location, read_table
from lakecraft.sinks.tables import append_table, save_table
from lakecraft.sources.listing import is_data_file, list_files

DEFAULT_OPEN_COST = 4 * 1024 * 1024
DEFAULT_MAX_PARTITION_BYTES = 128 * 1024 * 1024


def load_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "data_files")


def nonempty_data_files(listing: DataFrame) -> DataFrame:
    return listing.where(is_data_file(F.col("path")) & (F.col("size") > 0))


def details(listing: DataFrame) -> DataFrame:
    """One row per dataset: hashed id, name, data-file count, bytes and newest modification."""
    data = is_data_file(F.col("path"))
    return listing.groupBy("dataset").agg(
        F.count_if(data).alias("num_files"),
        F.coalesce(F.sum(F.when(data, F.col("size"))), F.lit(0)).cast("bigint").alias("size_in_bytes"),
        F.max(F.when(data, F.col("modified_at"))).alias("lastModified"),
    ).select(F.md5(F.col("dataset")).alias("id"), F.col("dataset").alias("name"),
             "num_files", "size_in_bytes", "lastModified")


def table_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return details(load_listing(spark, data_dir))


def inventory(listing: DataFrame, suffix: str = ".parquet") -> DataFrame:
    """Non-empty data files whose path ends with ``suffix`` (case-sensitive)."""
    return (nonempty_data_files(listing).where(F.col("path").endswith(suffix))
            .select("path", "dataset", "size", "modified_at"))


def lake_file_inventory(spark: SparkSession, data_dir: str, suffix: str = ".parquet") -> DataFrame:
    return inventory(load_listing(spark, data_dir), suffix)


def lake_folder_listing(spark: SparkSession, data_dir: str, glob: str = "*.parquet") -> DataFrame:
    """List a storage folder's data files (path, size, modification time) without reading their contents."""
    listing = list_files(spark, data_dir, glob)
    return listing.where(is_data_file(F.col("path")) & (F.col("size") > 0))


def layout(listing: DataFrame, cores: int = 8, open_cost: int = DEFAULT_OPEN_COST,
           max_partition_bytes: int = DEFAULT_MAX_PARTITION_BYTES) -> DataFrame:
    """Small-files audit: files, bytes, bytes padded by the per-file open cost, split size, splits.

    ``target_split = min(max_partition_bytes, max(open_cost, padded div cores))``
    and ``est_splits = ceil(padded / target_split)``: an estimate of how many
    read tasks the dataset costs, not Spark's exact file packing.
    """
    agg = nonempty_data_files(listing).groupBy("dataset").agg(
        F.count(F.lit(1)).alias("file_count"), F.sum("size").cast("bigint").alias("total_bytes"))
    padded = F.col("total_bytes") + F.col("file_count") * F.lit(open_cost)
    target = F.least(F.lit(max_partition_bytes).cast("bigint"),
                     F.greatest(F.lit(open_cost).cast("bigint"), F.expr(f"padded_bytes div {int(cores)}")))
    return (agg.withColumn("padded_bytes", padded.cast("bigint"))
            .withColumn("mean_padded", F.expr("padded_bytes div file_count"))
            .withColumn("target_split", target.cast("bigint"))
            .withColumn("est_splits", F.ceil(F.col("padded_bytes") / F.col("target_split")).cast("bigint"))
            .select("dataset", "file_count", "total_bytes", "padded_bytes", "mean_padded",
                    "target_split", "est_splits"))


def file_layout_report(spark: SparkSession, data_dir: str, cores: int = 8, open_cost: int = DEFAULT_OPEN_COST,
                       max_partition_bytes: int = DEFAULT_MAX_PARTITION_BYTES) -> DataFrame:
    return layout(load_listing(spark, data_dir), cores, open_cost, max_partition_bytes)


def compaction_plan(listing: DataFrame, target_bytes: int = DEFAULT_MAX_PARTITION_BYTES,
                    small_fraction: float = 0.5) -> DataFrame:
    """Group each dataset's small files into rewrite groups of about ``target_bytes``.

    Small files are non-empty data files below ``small_fraction * target``.
    Within a dataset they are packed in (modified_at, path) order: a file
    joins group ``floor(bytes before it / target)``.  The bytes before a file
    are a running total split by modification day, so a dataset of very many
    tiny files spreads over many tasks.  Only groups of two or more files are
    worth a rewrite, so single-file groups are left out.  One row per planned
    file, with its group's file count and bytes.
    """
    small = (nonempty_data_files(listing).where(F.col("size") < F.lit(int(target_bytes * small_fraction)))
             .select("dataset", "path", "size", "modified_at"))
    before = with_running_total(small, ["dataset"], ["modified_at", "path"], "size",
                                bucket=utc_date("modified_at"), name="bytes_before", inclusive=False)
    grouped = before.withColumn("group_id", F.floor(F.col("bytes_before") / F.lit(target_bytes)).cast("int"))
    sizes = grouped.groupBy("dataset", "group_id").agg(F.count(F.lit(1)).alias("group_files"),
                                                       F.sum("size").cast("bigint").alias("group_bytes"))
    return (grouped.join(sizes.where(F.col("group_files") >= 2), ["dataset", "group_id"])
            .select("dataset", "group_id", "path", "size", "modified_at", "group_files", "group_bytes"))


def small_files_compaction_plan(spark: SparkSession, data_dir: str,
                                target_bytes: int = DEFAULT_MAX_PARTITION_BYTES) -> DataFrame:
    return compaction_plan(load_listing(spark, data_dir), target_bytes)


# Measuring time used when no clock is given: a fixed instant, so reruns are reproducible.
DEFAULT_MEASURED_AT = "2024-07-15 00:00:00"


def snapshot(listing: DataFrame, measured_at: str = DEFAULT_MEASURED_AT) -> DataFrame:
    """Each dataset's newest non-empty data-file time, stamped with the measuring time (UTC text)."""
    nonempty = is_data_file(F.col("path")) & (F.col("size") > 0)
    return listing.groupBy("dataset").agg(
        F.max(F.when(nonempty, F.col("modified_at"))).alias("lastModified")
    ).select(F.md5("dataset").alias("id"), F.col("dataset").alias("name"), "lastModified",
             utc_timestamp_literal(measured_at).alias("measureAt"))


def record_snapshot(spark: SparkSession, listing: DataFrame, history_table: str,
                    measured_at: str = DEFAULT_MEASURED_AT) -> DataFrame:
    """Append a snapshot to the history table (created on first use); returns the snapshot rows.

    A dataset that already has a row for this measuring time gets no other one,
    so a repeated run adds nothing and history is never overwritten.
    """
    snap = snapshot(listing, measured_at)
    if spark.catalog.tableExists(history_table):
        append_table(snap.join(spark.table(history_table), ["id", "measureAt"], "left_anti").select(*snap.columns), history_table)
    else:
        save_table(snap, history_table, mode="append", path=fresh_location(spark, "freshness_history"))
    return spark.table(history_table).where(F.col("measureAt") == utc_timestamp_literal(measured_at))


def daily_history(listing: DataFrame) -> DataFrame:
    """A daily freshness history rebuilt from a listing: per dataset and UTC day, the newest
    non-empty data file modified by the end of that day.

    Days run from each dataset's first data file to the newest file in the
    whole listing; each snapshot is stamped at the end of its day (UTC).  Per-(dataset, day) maxima are computed first, one row per
    day is generated from a date sequence, and the last known value is
    carried forward with a window, so the work grows with datasets x days,
    not with files.
    """
    files = nonempty_data_files(listing).select("dataset", "modified_at", utc_date("modified_at").alias("day"))
    per_day = files.groupBy("dataset", "day").agg(F.max("modified_at").alias("newest"))
    last_day = files.agg(F.max("day")).scalar()
    days = (per_day.groupBy("dataset").agg(F.min("day").alias("first_day"))
            .select("dataset", F.explode(F.sequence("first_day", last_day)).alias("day")))
    filled = days.join(per_day, ["dataset", "day"], "left")
    w = Window.partitionBy("dataset").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    end_of_day = F.to_utc_timestamp(F.date_add("day", 1).cast("timestamp"), F.current_timezone())
    return filled.select(F.md5("dataset").alias("id"), F.col("dataset").alias("name"),
                         F.max("newest").over(w).alias("lastModified"), end_of_day.alias("measureAt"))


def listing_freshness_outliers(spark: SparkSession, data_dir: str, k: int = 10, cut: float = 1.5) -> DataFrame:
    """End-to-end monitoring on the lake listing: rebuild daily snapshots, then score update delays.

    One row per update delay of every dataset, with its local outlier factor
    among that dataset's delays (see :mod:`lakecraft.plans.freshness`).
    """
    scored = scored_delays(daily_history(load_listing(spark, data_dir)), k, cut)
    return scored.select(F.col("id"), "measureAt", "lastModified", "delay_seconds", "lof", "label")


def freshness_snapshot(spark: SparkSession, data_dir: str, measured_at: str = DEFAULT_MEASURED_AT,
                       history_table: str | None = None) -> DataFrame:
    """Record each dataset's newest file time; by default every data folder has a history table of its own."""
    history_table = history_table or f"lake_ops.freshness_history_{zlib.crc32(data_dir.encode()):08x}"
    return record_snapshot(spark, load_listing(spark, data_dir), history_table, measured_at)


# ---------------------------------------------------------------- reference SQL (DuckDB)
_IS_DATA = "NOT (regexp_extract(path, '[^/]*$') LIKE '\\_%' ESCAPE '\\' OR regexp_extract(path, '[^/]*$') LIKE '.%')"

DETAILS_SQL = (
    "SELECT md5(dataset) AS id, dataset AS name, count(*) FILTER (WHERE " + _IS_DATA + ")::BIGINT AS num_files, "
    "coalesce(sum(size) FILTER (WHERE " + _IS_DATA + "), 0)::BIGINT AS size_in_bytes, "
    "max(modified_at) FILTER (WHERE " + _IS_DATA + ") AS \"lastModified\" FROM data_files GROUP BY dataset")

PARQUET_INVENTORY_SQL = ("SELECT path, dataset, size, modified_at FROM data_files WHERE " + _IS_DATA
                         + " AND size > 0 AND suffix(path, '.parquet')")

LAYOUT_SQL = (
    "SELECT dataset, file_count, total_bytes, padded_bytes, padded_bytes // file_count AS mean_padded, target_split, "
    "ceil(padded_bytes / target_split)::BIGINT AS est_splits FROM (SELECT *, least(134217728, greatest(4194304, "
    "padded_bytes // 8))::BIGINT AS target_split FROM (SELECT dataset, count(*)::BIGINT AS file_count, "
    "sum(size)::BIGINT AS total_bytes, (sum(size) + count(*) * 4194304)::BIGINT AS padded_bytes FROM data_files "
    "WHERE " + _IS_DATA + " AND size > 0 GROUP BY dataset))")

COMPACTION_PLAN_SQL = (
    "WITH s AS (SELECT dataset, path, size, modified_at FROM data_files WHERE " + _IS_DATA
    + " AND size > 0 AND size < 67108864), "
    "b AS (SELECT *, floor(coalesce(sum(size) OVER (PARTITION BY dataset ORDER BY modified_at, path "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) / 134217728)::INTEGER AS group_id FROM s), "
    "g AS (SELECT dataset, group_id, count(*)::BIGINT AS group_files, sum(size)::BIGINT AS group_bytes "
    "FROM b GROUP BY ALL) "
    "SELECT b.dataset, b.group_id, path, size, modified_at, group_files, group_bytes FROM b "
    "JOIN g USING (dataset, group_id) WHERE group_files >= 2")

SNAPSHOT_SQL = (
    "SELECT md5(dataset) AS id, dataset AS name, max(modified_at) FILTER (WHERE " + _IS_DATA + " AND size > 0) "
    "AS \"lastModified\", TIMESTAMPTZ '2024-07-15 00:00:00+00' AS \"measureAt\" FROM data_files GROUP BY dataset")
