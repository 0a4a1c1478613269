"""Sources, sinks and catalog operations on small built inputs."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lakecraft.plans.activity import ATTRIBUTES, create_users_dimension, upsert_profiles
from lakecraft.plans.payments import COLUMNS, create_payments_table, upsert_payments
from lakecraft.sinks.catalog import describe_columns, register_csv_table
from lakecraft.sinks.files import write_quoted_csv
from lakecraft.sinks.tables import (append_table, insert_values, merge_latest, save_table, update_where,
                                    with_generated_columns, write_parquet)
from lakecraft.sources.landed import Landed, load_landed
from lakecraft.sources.listing import is_data_file, list_files

UTC = dt.timezone.utc
ODD_TEXT = [(1, "plain", None, "2024-01-05", "+12"), (2, "", "a, b", "2024-02-30", " 7"),
            (3, 'say "hi"', "  padded  ", "4/22/2024", "-3"), (4, "Mürzhafen é", "", "2024", "12x")]
SCHEMA = "index_no long, name string, note string, day string, phone string"


def fresh(prefix):
    return tempfile.mkdtemp(prefix=prefix)


def test_parquet_overwrite_replaces(spark):
    df = spark.range(5)
    path = fresh("pq-") + "/t"
    write_parquet(df, path)
    write_parquet(df, path)
    assert spark.read.parquet(path).count() == 5


def test_save_twice_overwrites_and_append_keeps_duplicates(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a")], "k int, v string")
    save_table(df, "t_ops.saved", mode="overwrite")
    assert save_table(df, "t_ops.saved", mode="overwrite").count() == 2
    save_table(df, "t_ops.landing", mode="overwrite", path=fresh("tbl-") + "/landing")
    append_table(df, "t_ops.landing")
    assert append_table(df, "t_ops.landing").count() == 6


def test_generated_column_added_and_disagreement_rejected(spark):
    t = dt.datetime(2024, 5, 8, 23, 30, tzinfo=UTC)
    df = spark.createDataFrame([(1, t)], "id int, ts timestamp")
    gen = {"day": F.to_date(F.col("ts"))}
    assert with_generated_columns(df, gen).collect()[0].day == dt.date(2024, 5, 8)
    ok = df.withColumn("day", F.lit("2024-05-08").cast("date"))
    assert with_generated_columns(ok, gen).count() == 1
    bad = df.withColumn("day", F.lit("2024-05-09").cast("date"))
    with pytest.raises(Exception, match="disagrees"):
        with_generated_columns(bad, gen).write.format("noop").mode("overwrite").save()


def test_update_where_is_copy_on_write(spark):
    df = spark.createDataFrame([(1, "a", 10), (2, "b", None), (3, "c", 30)], "k int, v string, n int")
    save_table(df, "t_ops.upd", mode="overwrite", path=fresh("tbl-") + "/upd")
    out = update_where(spark, "t_ops.upd", {"v": F.lit("z"), "n": F.col("n") + 1}, F.col("n") > 15)
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a", 10), (2, "b", None), (3, "z", 31)]


def test_insert_values_casts_text_as_utc(spark):
    df = spark.createDataFrame([("a", dt.datetime(2024, 1, 1, tzinfo=UTC))], "id string, at timestamp")
    save_table(df, "t_ops.ins", mode="overwrite", path=fresh("tbl-") + "/ins")
    out = insert_values(spark, "t_ops.ins", ["id", "at"], [("b", "2024-04-19 17:16:20")])
    got = {r.id: r.at for r in out.select("id", F.unix_seconds("at").alias("at")).collect()}
    assert got["b"] == int(dt.datetime(2024, 4, 19, 17, 16, 20, tzinfo=UTC).timestamp())
    assert out.count() == 2


def test_merge_latest_is_idempotent_and_keeps_newer(spark):
    base = spark.createDataFrame([(1, "old", 5), (2, "keep", 9)], "k int, v string, ver int")
    save_table(base, "t_ops.dim", mode="overwrite", path=fresh("tbl-") + "/dim")
    batch = spark.createDataFrame([(1, "new", 6), (2, "stale", 3), (3, "ins", 1)], "k int, v string, ver int")
    merge_latest(spark, "t_ops.dim", batch, ["k"], [F.col("ver")])
    out = merge_latest(spark, "t_ops.dim", batch, ["k"], [F.col("ver")])
    assert sorted(tuple(r) for r in out.collect()) == [(1, "new", 6), (2, "keep", 9), (3, "ins", 1)]


def test_external_csv_table_drop_keeps_files(spark):
    df = spark.createDataFrame(ODD_TEXT, SCHEMA)
    root = fresh("csv-") + "/ext"
    glob = write_quoted_csv(df, root, header=True)
    t = register_csv_table(spark, "t_ops.ext", glob)
    assert set(dict(t.dtypes).values()) == {"string"} and t.count() == 4
    t2 = register_csv_table(spark, "t_ops.ext", glob)
    assert t2.count() == 4
    spark.sql("DROP TABLE t_ops.ext")
    assert spark.read.options(header=True).csv(glob).count() == 4


def test_listing_skips_markers_and_hidden_files(spark):
    root = fresh("ls-")
    spark.range(3).write.parquet(root + "/ds")
    open(os.path.join(root, "ds", ".hidden.crc"), "w").write("x")
    files = list_files(spark, root).collect()
    assert files and all(r.path.endswith(".parquet") and r.size > 0 for r in files)
    listing = spark.createDataFrame([("ds/_SUCCESS", 0), ("ds/.part-0.crc", 8), ("ds/part-0.parquet", 10)],
                                    "path string, size long")
    kept = [r.path for r in listing.where(is_data_file(F.col("path"))).collect()]
    assert kept == ["ds/part-0.parquet"]


def test_describe_columns(spark):
    spark.sql("DROP TABLE IF EXISTS t_ops.described")
    spark.catalog.createTable("t_ops.described", path=fresh("tbl-") + "/d", source="parquet",
                              schema=spark.createDataFrame([], "a bigint, b float").schema, description="hello")
    rows = describe_columns(spark, "t_ops.described").collect()
    assert [(r.position, r.col_name, r.data_type, r.nullable, r.table_comment) for r in rows] == [
        (1, "a", "bigint", True, "hello"), (2, "b", "float", True, "hello")]


def test_partition_scoped_merge_moves_keys_and_keeps_others(spark):
    base = spark.createDataFrame([(1, "a", 1, "p1"), (2, "b", 1, "p1"), (3, "c", 1, "p2")],
                                 "k int, v string, ver int, part string")
    spark.sql("DROP TABLE IF EXISTS t_ops.parted")
    save_table(base, "t_ops.parted", mode="overwrite", path=fresh("tbl-") + "/parted", partition_by=["part"])
    # Key 1 moves from p1 to p3 with a newer version; key 3 gets an older version that must lose.
    batch = spark.createDataFrame([(1, "a2", 2, "p3"), (3, "old", 0, "p2")], "k int, v string, ver int, part string")
    out = merge_latest(spark, "t_ops.parted", batch, ["k"], [F.col("ver")], partition_col="part", keys_may_move=True)
    want = [(1, "a2", 2, "p3"), (2, "b", 1, "p1"), (3, "c", 1, "p2")]
    assert sorted(tuple(r) for r in out.select("k", "v", "ver", "part").collect()) == want
    again = merge_latest(spark, "t_ops.parted", batch, ["k"], [F.col("ver")], partition_col="part",
                         keys_may_move=True)
    assert sorted(tuple(r) for r in again.select("k", "v", "ver", "part").collect()) == want
    # Stable partitions: only the batch's partition is rewritten.
    stable = spark.createDataFrame([(2, "b2", 5, "p1")], "k int, v string, ver int, part string")
    out = merge_latest(spark, "t_ops.parted", stable, ["k"], [F.col("ver")], partition_col="part")
    assert sorted(tuple(r) for r in out.select("k", "v", "ver", "part").collect()) == [
        (1, "a2", 2, "p3"), (2, "b2", 5, "p1"), (3, "c", 1, "p2")]


def files_of(table):
    return [f.removeprefix("file:").replace("///", "/") for f in table.inputFiles()]


def test_only_the_last_replaced_version_stays(spark):
    base = spark.createDataFrame([(k, 0, f"p{k % 2}") for k in range(4)], "k int, ver int, part string")
    for name, partition_by in (("t_ops.whole", []), ("t_ops.by_part", ["part"])):
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        versions = [files_of(save_table(base, name, path=fresh("tbl-") + "/first", partition_by=partition_by))]
        for ver in range(1, 5):
            batch = spark.createDataFrame([(1, ver, "p1")], "k int, ver int, part string")
            table = merge_latest(spark, name, batch, ["k"], [F.col("ver")], partition_col=(partition_by or [None])[0])
            assert {(r.k, r.ver) for r in table.collect()} == {(0, 0), (1, ver), (2, 0), (3, 0)}
            versions.append(files_of(table))
            assert all(map(os.path.exists, versions[-2]))  # for jobs that still read them
        # The first files were there before any change, so they stay.
        assert [all(map(os.path.exists, files)) for files in versions] == [True, False, False, True, True]


def test_late_payments_leave_earlier_days_alone(spark):
    def arrived(*rows):
        return spark.createDataFrame([(i, f"2024-05-{made:02}T08:00:00Z", 1, "made up", "9.50", 1, f"2024-05-{at:02}T09:00:00Z") for i, made, at in rows],
                                     ", ".join(f"{c} string" if c in ("transacted_at", "description", "amount", "new_at") else f"{c} int" for c in COLUMNS)
                                     ).selectExpr("bigint(trx_id)", "timestamp(transacted_at)", "retailer_id", "description",
                                                  "CAST(amount AS DECIMAL(38,2)) AS amount", "city_id", "timestamp(new_at)")

    spark.sql("DROP TABLE IF EXISTS t_ops.late")
    days = [arrived(*[(day * 10 + i, day, day) for i in range(3)]) for day in (1, 2, 3)]
    create_payments_table(spark, "t_ops.late", fresh("tbl-") + "/late", days[0])
    for day in days:
        upsert_payments(spark, "t_ops.late", day)
    before = set(files_of(spark.table("t_ops.late")))
    late = arrived((40, 4, 4), (41, 1, 4), (42, 2, 4), (43, 3, 4))
    upsert_payments(spark, "t_ops.late", late)
    assert before < set(files_of(spark.table("t_ops.late")))
    # A payment that arrives again with another date of payment leaves the day where it was.
    again = upsert_payments(spark, "t_ops.late", arrived((11, 2, 5)))
    assert len(before - set(files_of(again))) == 1
    made = {r.trx_id: r.made for r in again.select("trx_id", F.dayofmonth("transacted_at").alias("made")).collect()}
    assert again.count() == len(made) == 13 and made[11] == 2 and made[41] == 1


def test_a_batch_of_many_users_writes_few_files(spark):
    def landed(users, risk, day):
        text = [F.lit(str(risk) if a == "risk" else "1").alias(a) for a in ATTRIBUTES]
        return spark.range(users).select(F.col("id").cast("string").alias("userid"), *text, F.lit("made-up.csv").alias("source_file"),
                                         F.lit(f"2024-05-0{day}T00:00:00Z").cast("timestamp").alias("landed_at"))

    spark.sql("DROP TABLE IF EXISTS t_ops.users")
    create_users_dimension(spark, "t_ops.users", fresh("tbl-") + "/users", landed(1, 0, 1))
    upsert_profiles(spark, "t_ops.users", landed(500, 1, 2))
    users = upsert_profiles(spark, "t_ops.users", landed(300, 2, 3))
    assert len(files_of(users)) <= 8
    assert {r.risk: r["count"] for r in users.groupBy("risk").count().collect()} == {1: 200, 2: 300}


def test_a_table_made_anew_keeps_folders_of_the_old_one(spark):
    rows = spark.createDataFrame([(1, 0)], "k int, ver int")
    save_table(rows, "t_ops.anew", path=fresh("tbl-") + "/a")
    old = files_of(update_where(spark, "t_ops.anew", {"ver": F.lit(1)}, F.lit(True)))
    spark.sql("DROP TABLE t_ops.anew")
    save_table(rows, "t_ops.anew", path=fresh("tbl-") + "/b")
    for _ in range(3):
        update_where(spark, "t_ops.anew", {"ver": F.col("ver") + 1}, F.lit(True))
    assert all(map(os.path.exists, old)) and spark.table("t_ops.anew").first().ver == 3


def test_landed_formats_load_into_one_typed_table(spark):
    root, schema = fresh("mixed-"), "index_no LONG, name STRING"
    rows = spark.createDataFrame([(1, " a "), (2, ""), (3, None)], schema)
    rows.write.json(root + "/x")
    rows.selectExpr("int(index_no) AS index_no", "name", "1 AS other").write.orc(root + "/y")
    got = load_landed(spark, [Landed(root + "/x", "json", schema), Landed(root + "/y", "orc")], schema)
    assert dict(got.dtypes) == {"index_no": "bigint", "name": "string", "source_format": "string"}
    assert sorted(map(repr, got.drop("source_format").collect())) == sorted(map(repr, rows.union(rows).collect()))
    for wrong in ([Landed(root + "/none", "orc")], [Landed(root + "/y", "no_such_format")], []):
        with pytest.raises(Exception):
            load_landed(spark, wrong, schema)
