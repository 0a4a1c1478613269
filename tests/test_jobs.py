"""Job-level guarantees: parameters, errors, equivalent forms and plan shape."""

import os

import pytest
from pyspark.sql import functions as F

from table_folder import data_root
from lakecraft.functions.udfs import greeting_native, greeting_udf
from lakecraft.operators.outliers import local_outlier_factor
from lakecraft.plans import activity, devices, freshness, lakefiles, payments, registered, subscribers


@pytest.fixture(scope="module")
def d():
    return os.path.join(data_root(), "sf0.01")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_zero_divisor_fails_before_reading(spark):
    with pytest.raises(ZeroDivisionError):
        payments.average_by_count(spark, "/nonexistent/folder", count=0)


def test_average_uses_the_given_divisor(spark, d):
    r = payments.average_by_count(spark, d, count=7).collect()[0]
    assert r.divisor == 7 and abs(r.average - float(r.total) / 7) < 1e-9


def test_parameters_are_bound_not_spliced(spark, d):
    devices.load_readings(spark, d).createOrReplaceTempView("device_readings")
    rows = devices.readings_before(spark, "device_readings", 7, "2024-02-01 00:00:00").collect()
    assert rows and all(r.user_id == 7 for r in rows)
    # A made-up hostile table name must be rejected, never executed.
    with pytest.raises(Exception):
        devices.readings_before(spark, "device_readings; DROP VIEW device_readings", 7).collect()
    with pytest.raises(ValueError):
        devices.readings_before(spark, "device_readings", "7 OR 1=1")
    assert spark.catalog.tableExists("device_readings")


def test_compound_filter_text_and_columns_agree(spark, d):
    p = payments.load_payments(spark, d)
    a = p.where(payments.COMPOUND_FILTER_SQL)
    b = p.where(payments.compound_filter())
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert "PushedFilters: [Or(" in plan_of(a)


def test_greeting_function_equals_concatenation(spark, d):
    s = subscribers.load_subscribers(spark, d)
    both = s.select(greeting_udf(F.col("first_name")).alias("u"), greeting_native(F.col("first_name")).alias("n"))
    assert both.where(~F.col("u").eqNullSafe(F.col("n"))).count() == 0
    nulls = spark.createDataFrame([(None,)], "first_name string").select(greeting_udf("first_name").alias("g"))
    assert nulls.collect()[0].g is None


def test_scan_check_does_not_depend_on_split_size(spark, d):
    first = devices.device_scan_check(spark, d).collect()
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
        second = devices.device_scan_check(spark, d).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert first == second
    assert first[0].rows == devices.load_readings(spark, d).count()


def test_results_do_not_depend_on_partitioning(spark, d):
    raw = devices.load_readings(spark, d)
    a = {(r.user_id, r.activity_date): r for r in devices.daily_steps(raw).collect()}
    b = {(r.user_id, r.activity_date): r for r in devices.daily_steps(raw.repartition(13, "source_file")).collect()}
    assert a.keys() == b.keys()
    for key, x in a.items():
        y = b[key]
        assert (x.readings, x.total_steps, x.late_readings) == (y.readings, y.total_steps, y.late_readings)
        assert abs(x.total_miles - y.total_miles) <= 1e-9 * max(1.0, abs(x.total_miles))


def test_jobs_prune_columns_and_stay_in_the_jvm(spark, d):
    plan = plan_of(activity.user_activity_clean(spark, d))
    assert "source_file" not in plan.split("ReadSchema")[1].split("\n")[0] if "ReadSchema" in plan else True
    for df in (activity.user_activity_clean(spark, d), freshness.freshness_anomaly_report(spark, d),
               payments.payments_conditional_dedup(spark, d), lakefiles.file_layout_report(spark, d)):
        p = plan_of(df)
        assert "Python" not in p and "CartesianProduct" not in p


def test_lof_plan_has_no_pairwise_join(spark):
    df = spark.createDataFrame([(1, i, float(i % 7)) for i in range(50)], "k int, t int, x double")
    p = plan_of(local_outlier_factor(df, ["k"], "x", "t"))
    assert "Join" not in p and "CartesianProduct" not in p


def test_risk_bands_are_broadcast_from_a_fixed_inline_table(spark, d):
    p = plan_of(activity.activity_by_risk_band(spark, d))
    assert "BroadcastNestedLoopJoin" in p or "BroadcastExchange" in p


def test_freshness_series_cap_keeps_the_earliest(spark, d):
    capped = freshness.freshness_series(spark, d, n=5)
    assert capped.groupBy("id").agg(F.max("rank").alias("m")).where("m > 5").count() == 0
    full = freshness.freshness_series(spark, d, n=None)
    assert full.where("rank <= 5").exceptAll(capped).count() == 0


def test_series_keep_the_newest_measurements_of_long_histories(spark):
    history = spark.range(450).select(F.lit(1).alias("id"), F.timestamp_seconds(F.col("id") * 3600).alias("measureAt"),
                                      F.timestamp_seconds(F.col("id") * 60).alias("lastModified"))
    assert freshness.series(history).agg(F.max("rank")).first()[0] == 450


def test_folder_listing_matches_the_file_system(spark, d):
    got = {os.path.basename(r.path): r.size for r in lakefiles.lake_folder_listing(spark, d).collect()}
    want = {f: os.path.getsize(os.path.join(d, f)) for f in os.listdir(d) if f.endswith(".parquet")}
    assert got == want


def test_daily_history_from_listing_matches_brute_force(spark):
    import datetime as dt

    utc = dt.timezone.utc
    t = lambda d, h: dt.datetime(2024, 1, d, h, tzinfo=utc)
    # A made-up listing: two datasets, a marker file and an empty file that must not count.
    files = [("a/p1.parquet", "a", 10, t(1, 5)), ("a/p2.parquet", "a", 10, t(1, 9)), ("a/_SUCCESS", "a", 0, t(6, 1)),
             ("a/p3.parquet", "a", 10, t(4, 2)), ("b/q1.parquet", "b", 10, t(2, 3)), ("b/q0.parquet", "b", 0, t(5, 3))]
    listing = spark.createDataFrame(files, "path string, dataset string, size long, modified_at timestamp")
    got = {(r.name, r.measureAt.astimezone(utc) if r.measureAt.tzinfo else r.measureAt.replace(tzinfo=utc)):
           r.lastModified.replace(tzinfo=utc) for r in lakefiles.daily_history(listing).collect()}
    want = {}
    real = [f for f in files if f[2] > 0 and not f[0].split("/")[-1].startswith("_")]
    last_day = max(f[3].date() for f in real)
    for ds in ("a", "b"):
        mine = [f[3] for f in real if f[1] == ds]
        day = min(mine).date()
        while day <= last_day:
            end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), utc)
            want[(ds, end)] = max(m for m in mine if m < end)
            day += dt.timedelta(days=1)
    assert got == want


def test_stale_tables_on_built_history(spark):
    import datetime as dt

    utc = dt.timezone.utc
    t = lambda d, h=0: dt.datetime(2024, 3, d, h, tzinfo=utc)
    # Made-up snapshots: "fresh" changed 10 h before its last look, "stale" 3 days before, "blank" never known,
    # "tied" has two rows at its last look that differ (the larger lastModified counts) and two names.
    rows = [("fresh", "a", t(1), t(1, 12)), ("fresh", "a", t(5), t(5, 10)),
            ("stale", "b", t(1), t(2)), ("stale", "b", t(2), t(5)),
            ("blank", "c", None, t(3)), ("blank", "c", None, t(4)),
            ("tied", "Z.t", t(1), t(9)), ("tied", "A.t", t(8, 20), t(9)), ("tied", "q", None, t(2))]
    h = spark.createDataFrame(rows, "id string, name string, lastModified timestamp, measureAt timestamp")
    got = {r.id: (r.name, r.staleness_hours) for r in freshness.stale(h, 36).collect()}
    assert got == {"stale": ("b", 72.0), "blank": ("c", None)}
    got = {r.id: (r.name, r.staleness_hours) for r in freshness.stale(h, 2).collect()}
    assert got["tied"] == ("A.t", 4.0) and "fresh" in got


def test_details_json_matches_python_json(spark, d):
    import json

    df = subscribers.load_subscribers(spark, d)
    got = {r.index_no: (r.car_make, r.car_year, r.pet_kind) for r in subscribers.parse_details(df).collect()}

    def expected(text):
        try:
            obj = json.loads(text) if text is not None else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            return (None, None, None)
        car = obj.get("Car") if isinstance(obj.get("Car"), dict) else {}
        pet = obj.get("Pet") if isinstance(obj.get("Pet"), dict) else {}
        year = car.get("Year")
        year = str(year) if year is not None else None
        return (car.get("Make"), int(year) if year is not None and year.isdigit() and year.isascii() else None,
                pet.get("Kind"))

    for r in df.select("index_no", "details_json").collect():
        assert got[r.index_no] == expected(r.details_json), r


def test_registered_square_is_found_by_name(spark, d):
    out = devices.device_steps_squared_udf(spark, d)
    assert spark.catalog.functionExists("calculate_square")
    bad = out.where(F.col("steps").isNotNull() & (F.col("steps_squared") != F.col("steps") * F.col("steps")))
    assert bad.count() == 0 and out.where(F.col("steps").isNull() & F.col("steps_squared").isNotNull()).count() == 0
    sq = devices.device_calories_sql_function(spark, d)
    assert dict(sq.dtypes) == {"reading_id": "bigint", "calories": "float", "calories_squared": "float"}


def test_registered_functions_are_described_and_called(spark, sf_dir):
    rows = {r.function_name: r for r in registered.registered_functions_report(spark, sf_dir).collect()}
    assert {n: r.return_type for n, r in rows.items()} == {
        "calculate_square": "bigint", "calculate_square_sql": "float", "greet": "string"}
    payments_table = payments.load_payments(spark, sf_dir)
    assert rows["calculate_square_sql"].calls == payments_table.count() and all(r.description for r in rows.values())
    assert rows["calculate_square_sql"].null_results == payments_table.where("city_id IS NULL").count()
    with pytest.raises(Exception, match="no_such_function"):
        registered.function_report(spark, "no_such_function", payments_table.select("city_id"))
