"""Query execution history: newest runs per table, cost, slow runs, failures.

``query_runs`` has one row per (query, job run, executor); ``query_tables``
says which tables each query touched.  Exact repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.operators.latest import descending_time, first_per_key, nulls_last
from lakecraft.operators.sequence import with_running_total
from lakecraft.session import read_table

RUN_COLUMNS = ["query_id", "job_id", "job_description", "start_time", "end_time", "execution_time",
               "result_size", "output_records", "executor_id", "executor_run_time", "executor_cpu_time",
               "executor_shuffle_read", "executor_shuffle_write", "result_prediction"]


def load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "query_runs")


def load_query_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "query_tables")


def table_pairs(query_tables: DataFrame) -> DataFrame:
    """Distinct (query_id, table_name) pairs with a table name, names as stored."""
    return query_tables.where(F.col("table_name").isNotNull()).select("query_id", "table_name").distinct()


def latest_runs_for_table(runs: DataFrame, query_tables: DataFrame, table_name: str) -> DataFrame:
    """Newest execution row of every query that touched ``table_name``.

    Newest is the latest start_time (NULL last), then the larger job_id, then
    the smaller executor_id; rows still tied are ordered by their remaining
    values, so the report is deterministic.  The name is compared as a bound
    literal.
    """
    touched = query_tables.where(F.col("table_name") == F.lit(table_name)).select("query_id").distinct()
    candidates = runs.join(touched, "query_id", "left_semi")
    order = [nulls_last("start_time"), descending_time("start_time"), -F.col("job_id"), F.col("executor_id")]
    return first_per_key(candidates, ["query_id"], order, RUN_COLUMNS)


def query_metrics_report(spark: SparkSession, data_dir: str,
                         table_name: str = "main.lake.user_activity") -> DataFrame:
    return latest_runs_for_table(load_runs(spark, data_dir), load_query_tables(spark, data_dir), table_name)


def cost_by_table(runs: DataFrame, query_tables: DataFrame) -> DataFrame:
    """Executor time and shuffle volume per table, over every query that touched it.

    Runs are summed per (query, job) before the join, so the join carries one
    row per job run instead of one per executor.
    """
    per_job = (runs.distinct().groupBy("query_id", "job_id")
               .agg(F.sum("executor_cpu_time").alias("cpu"), F.sum("executor_run_time").alias("run"),
                    F.sum("executor_shuffle_read").alias("sr"), F.sum("executor_shuffle_write").alias("sw")))
    joined = per_job.join(table_pairs(query_tables), "query_id")
    return joined.groupBy("table_name").agg(
        F.count_distinct("query_id").alias("queries"), F.count_distinct("job_id").alias("jobs"),
        F.sum("cpu").cast("bigint").alias("cpu_time"), F.sum("run").cast("bigint").alias("run_time"),
        F.sum("sr").cast("bigint").alias("shuffle_read"), F.sum("sw").cast("bigint").alias("shuffle_write"))


def query_cost_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost_by_table(load_runs(spark, data_dir), load_query_tables(spark, data_dir))


def slow_runs(runs: DataFrame, factor: float = 3.0, min_runs: int = 3) -> DataFrame:
    """Runs slower than ``factor`` x their query's lower median run time.

    A run takes the longest time that any of its rows states.  Where the median
    is zero the ratio is null.

    The lower median (element floor((n-1)/2) of the sorted times) is found
    from per-(query, time) counts: a running count over a query's distinct
    times, split into logarithmic time buckets, reaches floor((n-1)/2)+1 at
    the median.  A query with very many runs is spread over many tasks.
    """
    r = (runs.where(F.col("execution_time").isNotNull())
         .groupBy("query_id", "job_id").agg(F.max("execution_time").alias("execution_time")))
    counts = r.groupBy("query_id", "execution_time").agg(F.count(F.lit(1)).alias("c"))
    sizes = counts.groupBy("query_id").agg(F.sum("c").alias("n")).where(F.col("n") >= min_runs)
    log_bucket = F.floor(F.log2(F.greatest(F.col("execution_time"), F.lit(0)) + 1) * 4)
    cum = with_running_total(counts, ["query_id"], ["execution_time"], "c", bucket=log_bucket, name="cum")
    medians = (cum.join(sizes, "query_id")
               .where(F.col("cum") >= F.floor((F.col("n") - 1) / 2) + 1)
               .groupBy("query_id").agg(F.min("execution_time").alias("median_time")))
    return (r.join(medians, "query_id")
            .where(F.col("execution_time") > F.lit(factor) * F.col("median_time"))
            .select("query_id", "job_id", "execution_time", "median_time",
                    (F.col("execution_time") / F.nullif("median_time", F.lit(0))).cast("double").alias("ratio")))


def slow_query_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return slow_runs(load_runs(spark, data_dir))


def failure_rates(runs: DataFrame, query_tables: DataFrame) -> DataFrame:
    """Per table: runs, failed runs, runs of unknown outcome and the failure rate among known ones."""
    outcome = F.lower(F.trim(F.col("result_prediction")))
    per_run = runs.groupBy("query_id", "job_id").agg(
        F.coalesce(F.bool_or(outcome == "failed"), F.lit(False)).alias("failed"),
        (F.count("result_prediction") == 0).alias("unknown"))
    joined = per_run.join(table_pairs(query_tables), "query_id")
    agg = joined.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if("failed").alias("failed_runs"),
        F.count_if("unknown").alias("unknown_runs"))
    known = F.col("runs") - F.col("unknown_runs")
    return agg.withColumn("failure_rate", F.when(known > 0, F.col("failed_runs") / known).cast("double"))


def query_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return failure_rates(load_runs(spark, data_dir), load_query_tables(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)
METRICS_FOR_SHARED_TABLE_SQL = (
    "SELECT * FROM (SELECT DISTINCT * FROM query_runs) r WHERE query_id IN (SELECT query_id FROM query_tables "
    "WHERE table_name = 'main.lake.user_activity') QUALIFY row_number() OVER (PARTITION BY query_id "
    "ORDER BY start_time DESC NULLS LAST, job_id DESC, executor_id ASC, " + ", ".join(
        f"{c} ASC NULLS FIRST" for c in RUN_COLUMNS) + ") = 1")

COST_BY_TABLE_SQL = (
    "SELECT t.table_name, count(DISTINCT r.query_id)::BIGINT AS queries, count(DISTINCT r.job_id)::BIGINT AS jobs, "
    "sum(r.executor_cpu_time)::BIGINT AS cpu_time, sum(r.executor_run_time)::BIGINT AS run_time, "
    "sum(r.executor_shuffle_read)::BIGINT AS shuffle_read, sum(r.executor_shuffle_write)::BIGINT AS shuffle_write "
    "FROM (SELECT DISTINCT * FROM query_runs) r JOIN (SELECT DISTINCT query_id, table_name FROM query_tables "
    "WHERE table_name IS NOT NULL) t ON r.query_id = t.query_id GROUP BY t.table_name")

SLOW_RUNS_SQL = (
    "WITH r AS (SELECT query_id, job_id, max(execution_time) AS execution_time FROM query_runs "
    "WHERE execution_time IS NOT NULL GROUP BY query_id, job_id), "
    "m AS (SELECT query_id, list_sort(list(execution_time))[(floor((count(*) - 1) / 2) + 1)::INTEGER] AS median_time, "
    "count(*) AS n FROM r GROUP BY query_id) "
    "SELECT r.query_id, r.job_id, r.execution_time, m.median_time, r.execution_time / nullif(m.median_time, 0) AS ratio "
    "FROM r JOIN m USING (query_id) WHERE m.n >= 3 AND r.execution_time > 3 * m.median_time")

FAILURE_RATES_SQL = (
    "WITH runs AS (SELECT query_id, job_id, coalesce(bool_or(lower(trim(result_prediction)) = 'failed'), false) "
    "AS failed, count(result_prediction) = 0 AS unknown FROM query_runs GROUP BY ALL), "
    "j AS (SELECT * FROM runs JOIN (SELECT DISTINCT query_id, table_name FROM query_tables "
    "WHERE table_name IS NOT NULL) USING (query_id)) "
    "SELECT table_name, count(*)::BIGINT AS runs, count(*) FILTER (WHERE failed)::BIGINT AS failed_runs, "
    "count(*) FILTER (WHERE unknown)::BIGINT AS unknown_runs, CASE WHEN count(*) - count(*) FILTER (WHERE unknown) "
    "> 0 THEN (count(*) FILTER (WHERE failed))::DOUBLE / (count(*) - count(*) FILTER (WHERE unknown)) END "
    "AS failure_rate FROM j GROUP BY table_name")
