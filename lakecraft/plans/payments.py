"""Card payments: revenue rollups, deduplication, projections and table writes.

About 1% of payment rows are exact re-deliveries and about 5% arrive days
late.  Revenue reports that must not double count keep one row per
``trx_id`` (rows sharing an id are identical); reports that describe the
landing as received count every row.  Money stays ``decimal(38,2)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecraft.functions.parsing import add_elapsed, seconds_between, utc_date, utc_hour, utc_minute, utc_second
from lakecraft.operators.latest import first_per_key
from lakecraft.session import fresh_location, read_table
from lakecraft.sinks.tables import merge_latest, save_table, with_generated_columns, write_parquet

PAYMENTS = "payments"
MONEY = "decimal(38,2)"
COLUMNS = ["trx_id", "transacted_at", "retailer_id", "description", "amount", "city_id", "new_at"]
DECLARED_SCHEMA = ("transacted_at TIMESTAMP, trx_id LONG, retailer_id INT, description STRING, "
                   "amount DECIMAL(38,2), city_id INT, new_at TIMESTAMP")


def load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PAYMENTS)


def money_sum(c) -> F.Column:
    """Sum of money, 0 when there is nothing to sum."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


# ---------------------------------------------------------------- aggregates

def amount_per_retailer(df: DataFrame, retailers: Sequence[int] | None = None) -> DataFrame:
    """Sum of amounts and row count per retailer; a requested retailer with no rows sums to 0."""
    if retailers is not None:
        df = df.where(F.col("retailer_id").isin(list(retailers)))
    sums = df.groupBy("retailer_id").agg(money_sum("amount").alias("total"),
                                         F.count(F.lit(1)).alias("rows"))
    if retailers is None:
        return sums
    wanted = df.sparkSession.createDataFrame([(int(r),) for r in dict.fromkeys(retailers)], "retailer_id int")
    return (wanted.join(sums, "retailer_id", "left")
            .select("retailer_id",
                    F.coalesce("total", F.lit(0).cast(MONEY)).alias("total"),
                    F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows")))


def retailer_amount_sum(spark: SparkSession, data_dir: str, retailers: Sequence[int] | None = None) -> DataFrame:
    return amount_per_retailer(load_payments(spark, data_dir), retailers)


def average_by_count(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Total amount divided by a caller-supplied count; a zero count fails before any read."""
    if count == 0:
        raise ZeroDivisionError("average_by_count: the divisor must not be zero")
    total = load_payments(spark, data_dir).agg(money_sum("amount").alias("total"))
    return total.select("total", F.lit(int(count)).cast("bigint").alias("divisor"),
                        (F.col("total").cast("double") / F.lit(float(count))).alias("average"))


def revenue_per_retailer(df: DataFrame) -> DataFrame:
    return df.groupBy("retailer_id").agg(money_sum("amount").alias("revenue"))


def top_retailers(df: DataFrame, k: int = 10) -> DataFrame:
    """The k retailers with the highest revenue (ties: smaller retailer id), with their position."""
    top = revenue_per_retailer(df).orderBy(F.desc("revenue"), F.asc("retailer_id")).limit(k)
    w = Window.orderBy(F.desc("revenue"), F.asc("retailer_id"))
    return top.select(F.row_number().over(w).cast("int").alias("position"), "retailer_id", "revenue")


def top_retailers_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return top_retailers(load_payments(spark, data_dir), k)


def share_of_total(df: DataFrame) -> DataFrame:
    """Revenue per retailer and its share of the grand total, looked up once as a scalar subquery."""
    total = df.agg(F.sum("amount")).scalar()
    return revenue_per_retailer(df).select(
        "retailer_id", "revenue",
        F.when(total != 0, F.col("revenue").cast("double") / total.cast("double")).alias("share"))


def retailer_share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return share_of_total(load_payments(spark, data_dir))


def daily_revenue(df: DataFrame) -> DataFrame:
    """Per (retailer, UTC transaction day) of distinct transactions: count, gross, refunds, net."""
    d = df.select("trx_id", "retailer_id", "transacted_at", "amount").distinct()
    gross = money_sum(F.when(F.col("amount") > 0, F.col("amount")))
    refunds = money_sum(F.when(F.col("amount") < 0, F.col("amount")))
    return (d.groupBy("retailer_id", utc_date("transacted_at").alias("trx_date"))
            .agg(F.count(F.lit(1)).alias("transactions"), gross.alias("gross"), refunds.alias("refunds"))
            .withColumn("net", (F.col("gross") + F.col("refunds")).cast(MONEY)))


def retailer_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_revenue(load_payments(spark, data_dir))


# ---------------------------------------------------------------- dedup

def payments_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row duplicates removed (NULLs compare equal)."""
    return load_payments(spark, data_dir).distinct()


def conditional_dedup(df: DataFrame, marker: str = "refund") -> DataFrame:
    """Keep a row if it is first for (retailer_id, city_id), or its description contains
    ``marker`` and it is first for that description.

    "First" is the order (new_at, trx_id, transacted_at), NULLs first, over
    the whole input; exact repeats count once.  Each rule is a
    min-per-group aggregate (partial on the map side, so a retailer with a
    large share of rows is no hotter than the others); the kept rows are the
    union of both winners.
    """
    order = [F.col("new_at"), F.col("trx_id"), F.col("transacted_at")]
    by_place = first_per_key(df, ["retailer_id", "city_id"], order, COLUMNS)
    flagged = df.where(F.col("description").contains(marker))
    by_text = first_per_key(flagged, ["description"], order, COLUMNS)
    return by_place.unionByName(by_text).distinct()


def payments_conditional_dedup(spark: SparkSession, data_dir: str, marker: str = "refund") -> DataFrame:
    return conditional_dedup(load_payments(spark, data_dir), marker)


# ---------------------------------------------------------------- row-level

def projection(df: DataFrame) -> DataFrame:
    """Renamed ids, the amount, refund and lateness flags, and a constant currency."""
    return (df.select(F.col("trx_id").alias("id"), F.col("retailer_id").alias("retailer"), "amount",
                      (F.col("amount") < 0).alias("is_refund"),
                      (seconds_between("new_at", "transacted_at") > F.lit(86400.0)).alias("is_late"))
            .withColumn("currency", F.lit("USD")))


def payments_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return projection(load_payments(spark, data_dir))


# (amount > 100 AND NOT retailer_id = 42) OR description = 'refund', as SQL text and as Columns.
COMPOUND_FILTER_SQL = "(amount > 100 AND NOT retailer_id = 42) OR description = 'refund'"


def compound_filter():
    return (((F.col("amount") > 100) & ~(F.col("retailer_id") == 42))
            | (F.col("description") == "refund"))


def payments_filter_compound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments matching the compound predicate, written as SQL text (same rows as the Column form)."""
    return load_payments(spark, data_dir).where(COMPOUND_FILTER_SQL)


def calendar_parts(df: DataFrame) -> DataFrame:
    """UTC year, month, day, hour, minute, whole second and day of week (Sunday = 1)."""
    d = utc_date("transacted_at")
    return df.select("trx_id", F.year(d).alias("year"), F.month(d).alias("month"),
                     F.dayofmonth(d).alias("day"), utc_hour("transacted_at").alias("hour"),
                     utc_minute("transacted_at").alias("minute"), utc_second("transacted_at").alias("second"),
                     F.dayofweek(d).alias("day_of_week"))


def payments_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar_parts(load_payments(spark, data_dir))


def settlement_lag(df: DataFrame) -> DataFrame:
    """Whole elapsed days until the row reached the lake, and a due time 2 days 30 minutes later."""
    micros_per_day = F.lit(86_400_000_000)
    lag = F.floor((F.unix_micros("new_at") - F.unix_micros("transacted_at")) / micros_per_day)
    return df.select("trx_id", utc_date("transacted_at").alias("trx_date"),
                     lag.cast("bigint").alias("lag_days"),
                     add_elapsed("transacted_at", 2 * 86400 + 30 * 60).alias("due_at"))


def payments_settlement_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return settlement_lag(load_payments(spark, data_dir))


# ---------------------------------------------------------------- scans and writes

def declared_scan(spark: SparkSession, path: str, schema: str = DECLARED_SCHEMA) -> DataFrame:
    """Scan Parquet with a declared schema (matched by name) and report read counts."""
    df = spark.read.schema(schema).parquet(path)
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.count_if(F.col("amount").isNull()).alias("null_amount"),
                  F.count_if(F.col("description").isNull()).alias("null_description"),
                  money_sum("amount").alias("amount_total"),
                  F.count_distinct("trx_id").alias("distinct_trx"))


def payments_declared_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return declared_scan(spark, f"{data_dir.rstrip('/')}/{PAYMENTS}.parquet")


def export_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write Snappy Parquet with mode overwrite and read the folder back."""
    write_parquet(df, path, mode="overwrite", compression="snappy")
    return df.sparkSession.read.parquet(path)


def payments_parquet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export payments twice to one new folder: the second write replaces the first."""
    folder = fresh_location(spark, "payments_export")
    export_parquet(load_payments(spark, data_dir), folder)
    return export_parquet(load_payments(spark, data_dir), folder)


def write_with_trx_date(df: DataFrame, table: str, path: str) -> DataFrame:
    """Write payments with generated ``trx_date`` (UTC date of ``transacted_at``), partitioned by it."""
    generated = with_generated_columns(df, {"trx_date": utc_date("transacted_at")})
    return save_table(generated, table, mode="overwrite", path=path, partition_by=["trx_date"])


def payments_generated_date(spark: SparkSession, data_dir: str, table: str = "lake.payments_by_date") -> DataFrame:
    return write_with_trx_date(load_payments(spark, data_dir), table, fresh_location(spark, "payments_by_date"))


# ---------------------------------------------------------------- keyed upserts

def with_arrival_date(df: DataFrame) -> DataFrame:
    return df.select(*COLUMNS, utc_date("new_at").alias("arrival_date"))


def create_payments_table(spark: SparkSession, table: str, location: str, like: DataFrame) -> DataFrame:
    """An empty payments table keyed by ``trx_id``, partitioned by the UTC date of arrival."""
    return save_table(with_arrival_date(like).limit(0), table, mode="overwrite", path=location,
                      partition_by=["arrival_date"])


def upsert_payments(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """Merge a batch into the table by ``trx_id``; re-delivered or re-merged rows never double count.

    Within a key the row that reached the lake last wins (then the greatest
    row), so merging the same batch again changes nothing.  A day's batch is one
    partition, however far back its late payments were made.  Besides it, a merge
    rewrites only the days whose payments arrived again with a later time.
    """
    return merge_latest(spark, table, with_arrival_date(batch), ["trx_id"], [F.col("new_at")],
                        partition_col="arrival_date", keys_may_move=True)


# ---------------------------------------------------------------- reference SQL (DuckDB)
_UTC_DAY = "CAST({c} AT TIME ZONE 'UTC' AS DATE)"

AMOUNT_PER_RETAILER_SQL = ("SELECT retailer_id, coalesce(sum(amount), 0)::DECIMAL(38,2) AS total, "
                           "count(*)::BIGINT AS rows FROM payments GROUP BY retailer_id")

AVERAGE_BY_HUNDRED_SQL = ("SELECT coalesce(sum(amount), 0)::DECIMAL(38,2) AS total, 100::BIGINT AS divisor, "
                          "coalesce(sum(amount), 0)::DOUBLE / 100 AS average FROM payments")

DISTINCT_PAYMENTS_SQL = "SELECT DISTINCT * FROM payments"

TOP_TEN_RETAILERS_SQL = (
    "SELECT row_number() OVER (ORDER BY revenue DESC, retailer_id)::INTEGER AS position, retailer_id, revenue "
    "FROM (SELECT retailer_id, coalesce(sum(amount), 0)::DECIMAL(38,2) AS revenue FROM payments GROUP BY 1) "
    "ORDER BY revenue DESC, retailer_id LIMIT 10")

SHARE_OF_TOTAL_SQL = (
    "SELECT retailer_id, coalesce(sum(amount), 0)::DECIMAL(38,2) AS revenue, "
    "CASE WHEN (SELECT sum(amount) FROM payments) <> 0 THEN coalesce(sum(amount), 0)::DOUBLE / "
    "(SELECT sum(amount) FROM payments)::DOUBLE END AS share FROM payments GROUP BY retailer_id")

DAILY_REVENUE_SQL = (
    "SELECT retailer_id, " + _UTC_DAY.format(c="transacted_at") + " AS trx_date, count(*)::BIGINT AS transactions, "
    "coalesce(sum(amount) FILTER (WHERE amount > 0), 0)::DECIMAL(38,2) AS gross, "
    "coalesce(sum(amount) FILTER (WHERE amount < 0), 0)::DECIMAL(38,2) AS refunds, "
    "(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) + coalesce(sum(amount) FILTER (WHERE amount < 0), 0))"
    "::DECIMAL(38,2) AS net FROM (SELECT DISTINCT ON (trx_id) * FROM payments ORDER BY trx_id) GROUP BY ALL")

CONDITIONAL_DEDUP_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM payments), r AS (SELECT *, "
    "row_number() OVER (PARTITION BY retailer_id, city_id ORDER BY new_at NULLS FIRST, trx_id NULLS FIRST, "
    "transacted_at NULLS FIRST) AS by_place, "
    "row_number() OVER (PARTITION BY description, contains(description, 'refund') ORDER BY new_at NULLS FIRST, "
    "trx_id NULLS FIRST, transacted_at NULLS FIRST) AS by_text FROM d) "
    "SELECT trx_id, transacted_at, retailer_id, description, amount, city_id, new_at FROM r "
    "WHERE by_place = 1 OR (contains(description, 'refund') AND by_text = 1)")

PROJECTION_SQL = (
    "SELECT trx_id AS id, retailer_id AS retailer, amount, amount < 0 AS is_refund, "
    "(epoch_us(new_at) - epoch_us(transacted_at)) / 1e6 > 86400 AS is_late, 'USD' AS currency FROM payments")

COMPOUND_FILTER_REFERENCE_SQL = "SELECT * FROM payments WHERE " + COMPOUND_FILTER_SQL

CALENDAR_PARTS_SQL = (
    "SELECT trx_id, year(t)::INTEGER AS year, month(t)::INTEGER AS month, day(t)::INTEGER AS day, "
    "hour(t)::INTEGER AS hour, minute(t)::INTEGER AS minute, second(t)::INTEGER AS second, "
    "(dayofweek(t) + 1)::INTEGER AS day_of_week FROM (SELECT trx_id, transacted_at AT TIME ZONE 'UTC' AS t "
    "FROM payments)")

SETTLEMENT_LAG_SQL = (
    "SELECT trx_id, " + _UTC_DAY.format(c="transacted_at") + " AS trx_date, "
    "floor((epoch_us(new_at) - epoch_us(transacted_at)) / 86400000000)::BIGINT AS lag_days, "
    "transacted_at + INTERVAL 2 DAY + INTERVAL 30 MINUTE AS due_at FROM payments")

DECLARED_SCAN_SQL = (
    "SELECT count(*)::BIGINT AS rows, count(*) FILTER (WHERE amount IS NULL)::BIGINT AS null_amount, "
    "count(*) FILTER (WHERE description IS NULL)::BIGINT AS null_description, "
    "coalesce(sum(amount), 0)::DECIMAL(38,2) AS amount_total, count(DISTINCT trx_id)::BIGINT AS distinct_trx "
    "FROM payments")

ROUND_TRIP_SQL = "SELECT * FROM payments"
GENERATED_DATE_SQL = "SELECT *, " + _UTC_DAY.format(c="transacted_at") + " AS trx_date FROM payments"
