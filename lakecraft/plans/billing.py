"""Payment reviews: statements for a billing period, and unusual amounts."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.operators.outliers import split_local_outlier_factor
from lakecraft.plans.payments import load_payments

MONTH_BEGIN = datetime(2024, 3, 31, 18, tzinfo=timezone.utc)
MONTH_END = datetime(2024, 4, 30, 18, tzinfo=timezone.utc)


def between_instants(rows: DataFrame, time_col: str, day_col: str, begin: datetime, end: datetime) -> DataFrame:
    """Rows from ``begin`` on and before ``end``, reading only partitions of the UTC days in between.

    ``day_col`` is a partition column that was generated as the UTC date of
    ``time_col``.  Spark doesn't know this, so the range of days is derived here.
    """
    if end <= begin:
        return rows.where("false")
    days = [t.astimezone(timezone.utc).date() for t in (begin, end - timedelta(microseconds=1))]
    return rows.where(F.col(day_col).between(*map(F.lit, days)) & (F.col(time_col) >= F.lit(begin)) & (F.col(time_col) < F.lit(end)))


def period_statement(payments: DataFrame, begin: datetime = MONTH_BEGIN, end: datetime = MONTH_END) -> DataFrame:
    """Per retailer: payments of the period, their net amount, and how many of them reached the lake after it.

    ``payments`` is a table partitioned by ``trx_date``; copies of a payment count once.
    """
    once = between_instants(payments, "transacted_at", "trx_date", begin, end).select("trx_id", "retailer_id", "amount", "new_at").distinct()
    return once.groupBy("retailer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("net"),
        F.count_if(F.col("new_at") >= F.lit(end)).alias("late_transactions"))


def amount_outliers(payments: DataFrame, stretch: int = 10_000) -> DataFrame:
    """Every distinct amount of each retailer with its local outlier factor among that retailer's amounts."""
    amounts = payments.where("amount IS NOT NULL").select("trx_id", "retailer_id", "amount").distinct().groupBy(
        "retailer_id", "amount").agg(F.count(F.lit(1)).alias("payments"))
    cents = amounts.withColumn("cents", (F.col("amount") * 100).cast("bigint"))
    # Buckets that are an eighth of a power of two wide, so that they hold few amounts at any size.
    bucket = F.signum("cents") * F.floor(8 * F.log2(F.abs("cents") + 1))
    return split_local_outlier_factor(cents, ["retailer_id"], "cents", bucket, stretch=stretch).select(
        "retailer_id", "amount", "payments", "lof", "label")


def payment_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return amount_outliers(load_payments(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)
STATEMENT_SQL = (
    "SELECT retailer_id, count(*)::BIGINT AS transactions, coalesce(sum(amount), 0) AS net, "
    "count(*) FILTER (WHERE new_at >= TIMESTAMPTZ '2024-04-30 18:00:00+00')::BIGINT AS late_transactions "
    "FROM (SELECT DISTINCT * FROM payments WHERE transacted_at >= TIMESTAMPTZ '2024-03-31 18:00:00+00' "
    "AND transacted_at < TIMESTAMPTZ '2024-04-30 18:00:00+00') GROUP BY retailer_id")
