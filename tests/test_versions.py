"""Tables that are changed by partition: erasure of customers and compaction of small files."""

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lakecraft.plans import erasure
from lakecraft.plans.compaction import compact, compact_landed_devices
from lakecraft.sinks.versions import OwnTable


def folders(spark, table):
    return {os.path.dirname(r[0]).removeprefix("file:") for r in spark.table(table).select("_metadata.file_path").distinct().collect()}


def rows_of(df, *drop):
    return sorted(map(repr, df.drop(*drop).collect()))


def test_erased_customers_leave_no_trace(spark):
    people = [("c1", "Ann"), ("c1", "Ann"), ("c2", "Ben"), (None, "Cy"), ("C1", "Di")] + [(f"x{i}", "many") for i in range(40)]
    notes = [("c1", "a"), ("c3", "b"), (None, "c"), ("x1", "d"), ("x1", "d")]
    tables = {"people": erasure.save_by_customer(spark.createDataFrame(people, "customer_id string, name string"), "gdpr.people"),
              "notes": erasure.save_by_customer(spark.createDataFrame(notes, "customer_id string, text string"), "gdpr.notes")}
    before = {folder for t in tables for folder in folders(spark, f"gdpr.{t}")}
    asked = spark.createDataFrame([("c1",), ("c1",), ("c3",), ("none",), (None,)], "customer_id string")
    ledger = erasure.erase_customers(spark, tables, asked, "gdpr.ledger")
    assert {tuple(r) for r in ledger.collect()} == {("c1", 2, 1), ("c3", 0, 1), ("none", 0, 0)}
    gone = ("c1", "c3")
    assert rows_of(tables["people"].read(), erasure.BUCKET) == rows_of(
        spark.createDataFrame([p for p in people if p[0] not in gone], "customer_id string, name string"))
    assert rows_of(tables["notes"].read(), erasure.BUCKET) == rows_of(
        spark.createDataFrame([n for n in notes if n[0] not in gone], "customer_id string, text string"))
    after = {folder for t in tables for folder in folders(spark, f"gdpr.{t}")}
    assert before & after and all(os.path.exists(f) == (f in after) for f in before | after)  # other buckets weren't touched
    again = erasure.erase_customers(spark, tables, asked, "gdpr.ledger")
    assert {tuple(r)[1:] for r in again.collect()} == {(0, 0)} and spark.table("gdpr.ledger").count() == 6
    assert {folder for t in tables for folder in folders(spark, f"gdpr.{t}")} == after


@pytest.fixture
def landed(spark):
    # Made-up readings: 30 small files in January, one in February.
    rows = [(i, f"value {i * 7919 % 100003}" * 3, datetime(2024, 1 + i // 9000, 3), date(2024, 1 + i // 9000, 1)) for i in range(9300)]
    spark.sql("DROP TABLE IF EXISTS iot.compacted")
    return OwnTable(spark.createDataFrame(rows, "reading_id long, text string, landed_at timestamp, landing_month date")
                    .repartitionById(31, (F.col("reading_id") / 300).cast("int")), "iot.compacted", "landing_month")


@pytest.mark.parametrize("target", [1 << 27, 40_000])
def test_compaction_keeps_rows_and_then_rests(spark, landed, target):
    before, old = rows_of(landed.read()), folders(spark, landed.name)
    report = compact_landed_devices(spark, landed, target).collect()
    assert {(r.landing_month.month, r.rows, r.readings, r.files_before) for r in report} == {(1, 9000, 9000, 30), (2, 300, 300, 1)}
    sizes = [r.file_size for r in landed.read().where("landing_month < '2024-02-01'").select("_metadata.file_path", "_metadata.file_size").distinct().collect()]
    assert sum(s < target / 2 for s in sizes) <= 1 and (len(sizes) == 1 if target > 1 << 20 else 1 < len(sizes) < 30)
    assert rows_of(landed.read()) == before
    now = folders(spark, landed.name)
    assert len(old & now) == 1 and [os.path.exists(f) for f in sorted(old - now)] == [False]
    compact(spark, landed, ["landed_at"], target)
    assert folders(spark, landed.name) == now and rows_of(landed.read()) == before


@pytest.mark.parametrize("files, target_share", [(1, 0.7), (2, 1.8)])
def test_compacted_files_are_sorted_and_near_the_target(spark, landed, files, target_share):
    january = landed.read().where("landing_month < '2024-02-01'")
    held = january.select("_metadata.file_path", "_metadata.file_size").distinct().agg(F.sum("file_size")).first()[0]
    compact(spark, landed, ["text"], int(held / target_share))
    found = [r[0] for r in landed.read().where("landing_month < '2024-02-01'").select("_metadata.file_path").distinct().collect()]
    assert len(found) == files
    for file in found:
        texts = [r.text for r in spark.read.parquet(file).select("text").collect()]
        assert texts == sorted(texts)


def test_a_draft_that_lost_rows_is_not_adopted(spark, landed, monkeypatch):
    before, write = rows_of(landed.read()), landed.draft
    monkeypatch.setattr(landed, "draft", lambda rows: write(rows.where("reading_id <> 17")))
    with pytest.raises(RuntimeError, match="differ"):
        compact(spark, landed, ["reading_id"])
    assert rows_of(landed.read()) == before


def test_partitions_outside_a_change_are_safe(spark, landed):
    before = rows_of(landed.read())
    with pytest.raises(ValueError, match="also holds"):
        landed.adopt(landed.draft(landed.read()), [date(2024, 1, 1)])
    assert rows_of(landed.read()) == before
    landed.adopt(landed.draft(landed.read().where("false")), [date(2024, 1, 1)])
    assert landed.read().count() == 300
