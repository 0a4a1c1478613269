"""Nothing that was written once gets lost: old files, old snapshots, updated partitions."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lakecraft.plans import devices, lakefiles, subscribers
from lakecraft.sinks.tables import save_table, update_where

TEN_DAYS = 10 * 86400


def test_snapshots_of_two_clocks_stay_and_repeats_add_nothing(spark, sf_dir):
    table = "t_ops.snapshot_history"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    for clock in ("2024-07-15 00:00:00", "2024-07-16 00:00:00", "2024-07-16 00:00:00"):
        rows = lakefiles.freshness_snapshot(spark, sf_dir, clock, table).count()
    assert rows > 0 and spark.table(table).count() == 2 * rows


def test_update_of_a_partitioned_table_is_visible(spark):
    rows = spark.range(60).select("id", (F.col("id") % 3).cast("string").alias("part")).repartition(20)
    spark.sql("DROP TABLE IF EXISTS t_ops.parted")
    folder = tempfile.mkdtemp(prefix="parted-") + "/t"
    table = save_table(rows, "t_ops.parted", path=folder, partition_by=["part"])
    assert len(table.inputFiles()) == 3
    changed = update_where(spark, "t_ops.parted", {"id": F.lit(-1), "part": F.lit("9")}, F.col("part") == "1")
    assert {(r.part, r.n) for r in changed.groupBy("part").agg(F.count("*").alias("n")).collect()} == {("0", 20), ("2", 20), ("9", 20)}
    assert changed.filter("id = -1").count() == 20


def test_malformed_details_are_null(spark):
    whole = '{"Car": {"Make": "Kia", "Year": 2012}, "Pet": {"Kind": "dog"}}'
    # Deliberately corrupted text.
    texts = [whole, whole[:-1], whole[:-20], whole + " and more", whole + whole, whole + "]", "{bad json", "", None]
    found = subscribers.parse_details(spark.createDataFrame(list(enumerate(texts)), "index_no long, details_json string"))
    assert {tuple(r) for r in found.collect()} == {(0, "Kia", 2012, "dog"), *[(i, None, None, None) for i in range(1, len(texts))]}


def test_accepted_and_quarantined_readings_are_tables(spark, sf_dir):
    raw = devices.load_readings(spark, sf_dir)
    for readings, some in ((raw, True), (raw.filter("false"), False)):
        devices.quarantine_split(spark, readings, tempfile.mkdtemp(prefix="q-") + "/q", "t_ops.accepted", "t_ops.rejected")
        accepted, rejected = spark.table("t_ops.accepted").count(), spark.table("t_ops.rejected").count()
        assert accepted + rejected == readings.select("reading_id").distinct().count() and (accepted > 0) == some
