"""How old the data was that queries read, from their run history and the lake's file listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecraft.functions.parsing import seconds_between
from lakecraft.plans.lakefiles import load_listing, nonempty_data_files
from lakecraft.plans.querylog import load_query_tables, load_runs, table_pairs

LIMIT_HOURS = 36.0
MICROS_PER_HOUR = 3_600_000_000


def data_age(runs: DataFrame, query_tables: DataFrame, listing: DataFrame, limit_hours: float = LIMIT_HOURS) -> DataFrame:
    """For every job run and dataset it read: the newest data file at its start, and whether that was too old.

    A table name stands for the dataset whose path it spells with dots.  The newest
    earlier file is looked up among the files of the same hour, else it is the newest
    of all earlier hours, so a dataset that most queries read is split by hour.
    """
    started = runs.groupBy("query_id", "job_id").agg(F.min("start_time").alias("started_at"))
    datasets = listing.select("dataset", F.replace("dataset", F.lit("/"), F.lit(".")).alias("table_name")).distinct()
    reads = started.join(table_pairs(query_tables).join(datasets, "table_name").select("query_id", "dataset"), "query_id")
    files = nonempty_data_files(listing).select("dataset", F.col("modified_at").alias("at")).distinct()

    events = (reads.withColumnRenamed("started_at", "at").withColumn("file_at", F.lit(None).cast("timestamp"))
              .unionByName(files.withColumn("file_at", F.col("at")), allowMissingColumns=True)
              .withColumn("hour", F.floor(F.unix_micros("at") / F.lit(MICROS_PER_HOUR))))
    hours = events.groupBy("dataset", "hour").agg(F.max("file_at").alias("newest"))
    before = Window.partitionBy("dataset").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("dataset", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    age = seconds_between("started_at", "newest_file_at")
    return (events.withColumn("same_hour", F.max("file_at").over(so_far)).where(F.col("query_id").isNotNull())
            .join(hours.select("dataset", "hour", F.max("newest").over(before).alias("earlier")), ["dataset", "hour"])
            .select("query_id", "job_id", "dataset", F.col("at").alias("started_at"),
                    F.coalesce("same_hour", "earlier").alias("newest_file_at"))
            .select("*", age.alias("data_age_seconds"),
                    F.coalesce(age > F.lit(limit_hours * 3600.0), F.lit(True)).alias("stale")))


def query_data_age(spark: SparkSession, data_dir: str, limit_hours: float = LIMIT_HOURS) -> DataFrame:
    return data_age(load_runs(spark, data_dir), load_query_tables(spark, data_dir), load_listing(spark, data_dir), limit_hours)


# ---------------------------------------------------------------- reference SQL (DuckDB)
DATA_AGE_SQL = """
WITH runs AS (SELECT query_id, job_id, min(start_time) AS started_at FROM query_runs GROUP BY ALL),
touched AS (SELECT DISTINCT q.query_id, d.dataset FROM query_tables q JOIN data_files d ON q.table_name = replace(d.dataset, '/', '.')),
files AS (SELECT dataset, modified_at FROM data_files WHERE size > 0 AND NOT regexp_matches(path, '(^|/)[_.][^/]*$')),
found AS (SELECT r.query_id, r.job_id, t.dataset, started_at, max(modified_at) AS newest_file_at
          FROM runs r JOIN touched t USING (query_id)
          LEFT JOIN files f ON f.dataset = t.dataset AND f.modified_at <= r.started_at GROUP BY ALL)
SELECT *, (epoch_us(started_at) - epoch_us(newest_file_at)) / 1e6 AS data_age_seconds,
       coalesce((epoch_us(started_at) - epoch_us(newest_file_at)) / 1e6 > 36 * 3600, true) AS stale FROM found
"""
