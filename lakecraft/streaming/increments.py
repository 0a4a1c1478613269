"""Keep the activity view current from what arrived, without joining everything again.

The view pairs every reading with every stored row of its user.  So new pairs
come from new readings with all users, and from earlier readings with new user
rows.  Their sums and counts are added to those stored per group, in the
partitions that they touch; averages are taken when the view is read.

Readings and users are followed as one stream, so each batch has a number.  Every
stored partition remembers the last batch added to it: after a failure, a batch is
added only to those that it had not reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.functions.parsing import utc_date
from lakecraft.session import fresh_location
from lakecraft.sinks.tables import replace_partitions, save_table
from lakecraft.streaming.ingest import ANY_FILE_AGE

MEASURES = ["calories_burnt", "num_steps", "miles_walked"]
GROUP = ["time_stamp", "risk", "age"]
READING = "user_id BIGINT, time_stamp TIMESTAMP, calories_burnt DOUBLE, num_steps DOUBLE, miles_walked DOUBLE"
USER = "user_id BIGINT, risk INT, age INT"
SUMS = ", ".join(f"{c}_sum DOUBLE, {c}_n BIGINT" for c in MEASURES)


def _part(time: Column, days: int) -> Column:
    """The partition of a group: the first UTC date of its period as text, or ``none``."""
    period = F.floor(F.unix_date(utc_date(time)) / days) * days
    return F.coalesce(F.date_from_unix_date(period.cast("int")).cast("string"), F.lit("none"))


def _pairs(readings: DataFrame, users: DataFrame) -> DataFrame:
    """Sums and counts per group over all readings paired with the rows of their users."""
    sums = [total for c in MEASURES for total in (F.sum(F.col(c) * F.col("rows")).alias(f"{c}_sum"),
                                                  F.sum(F.when(F.col(c).isNotNull(), F.col("rows")).otherwise(0)).alias(f"{c}_n"))]
    # Equal user rows are counted first, so that they don't multiply a busy user's readings.
    counted = users.groupBy("user_id", "risk", "age").agg(F.count(F.lit(1)).alias("rows"))
    return readings.join(counted, "user_id").groupBy(*GROUP).agg(F.sum("rows").alias("num_records"), *sums)


class ActivityIncrements:
    """Follows two typed tables and keeps the view's sums in ``table``; ``store`` holds what was seen and the checkpoint.

    A partition of the sums covers ``days`` days.  Only those that a batch touches are rewritten.
    """

    def __init__(self, spark: SparkSession, devices_table: str, users_table: str, table: str, store: str, days: int = 1):
        self.days = days
        self.spark, self.devices, self.users, self.table, self.store = spark, devices_table, users_table, table, store.rstrip("/")
        if not spark.catalog.tableExists(table):
            save_table(spark.createDataFrame([], f"time_stamp TIMESTAMP, risk INT, age INT, num_records BIGINT, {SUMS}, batch BIGINT, part STRING"),
                       table, path=fresh_location(spark, "activity_sums"), partition_by=["part"])

    def _seen(self, kind: str, schema: str, batch: int) -> DataFrame:
        """Readings or users of all batches before this one."""
        if not batch:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(f"{schema}, batch BIGINT").parquet(f"{self.store}/{kind}")
        return rows.where(F.col("batch") < batch).drop("batch")

    def _add(self, arrived: DataFrame, batch: int) -> None:
        new = {}
        for kind in ("readings", "users"):
            # Written first: the batch is read once, and a repeated one replaces its own folder.
            arrived.where(F.col(kind).isNotNull()).select(f"{kind}.*").write.mode("overwrite").parquet(f"{self.store}/{kind}/batch={batch}")
            schema = READING if kind == "readings" else USER
            new[kind] = self.spark.read.schema(schema).parquet(f"{self.store}/{kind}/batch={batch}")
        earlier_users, earlier_readings = self._seen("users", USER, batch), self._seen("readings", READING, batch)
        added = (_pairs(new["readings"], earlier_users.unionByName(new["users"]))
                 .unionByName(_pairs(earlier_readings, new["users"])).withColumn("part", _part(F.col("time_stamp"), self.days)).checkpoint())
        stored = self.spark.table(self.table)
        done = [r[0] for r in stored.where(F.col("batch") >= batch).select("part").distinct().collect()]
        added = added.where(~F.col("part").isin(done))
        touched = [r[0] for r in added.select("part").distinct().collect()]  # at most one per period
        if not touched:
            return
        sums = ["num_records", *[f"{c}_{part}" for c in MEASURES for part in ("sum", "n")]]
        merged = (stored.where(F.col("part").isin(touched)).drop("batch").unionByName(added).groupBy("part", *GROUP)
                  .agg(*[F.sum(c).alias(c) for c in sums]).withColumn("batch", F.lit(batch).cast("bigint")))
        replace_partitions(self.spark, self.table, merged.select(*stored.columns), "part", touched)

    def refresh(self) -> DataFrame:
        """Add what arrived since the last refresh, and return the view."""
        nothing = {"readings": F.lit(None).cast(f"STRUCT<{READING}>"), "users": F.lit(None).cast(f"STRUCT<{USER}>")}

        def arrived(table: str, kind: str, schema: str) -> DataFrame:
            row = F.struct("*").cast(f"STRUCT<{schema}>")
            names = [c.split()[0] for c in schema.split(", ")]
            rows = self.spark.readStream.options(**ANY_FILE_AGE).table(table).select(*names).select(row.alias(kind))
            return rows.select(*[F.col(kind) if k == kind else missing.alias(k) for k, missing in nothing.items()])

        both = arrived(self.devices, "readings", READING).unionByName(arrived(self.users, "users", USER))
        query = (both.writeStream.foreachBatch(self._add).option("checkpointLocation", f"{self.store}/checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        return self.view()

    def view(self) -> DataFrame:
        return self.spark.table(self.table).select(
            *GROUP, (F.col("calories_burnt_sum") / F.nullif("calories_burnt_n", F.lit(0))).alias("avg_calories_burnt"), "num_records",
            (F.col("num_steps_sum") / F.nullif("num_steps_n", F.lit(0))).alias("avg_num_steps"),
            (F.col("miles_walked_sum") / F.nullif("miles_walked_n", F.lit(0))).alias("avg_miles_walked"))
