"""Writing rows by day and by source file."""

import datetime as dt
import re

from pyspark.sql import functions as F

from lakecraft.sinks.files import _with_file_name, split_by_day, write_json_files


def test_days_are_split_once_and_keep_every_row(spark, tmp_path):
    at = lambda day, hour: dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)
    rows = [(1, at(2, 0)), (1, at(2, 0)), (2, at(1, 23)), (3, None), (4, at(2, 23))]
    spark.createDataFrame(rows, "id int, landed_at timestamp").write.parquet(str(tmp_path / "rows"))
    days = split_by_day(spark.read.parquet(str(tmp_path / "rows")), "landed_at")
    assert list(days) == [None, dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    assert [sorted(r.id for r in day.collect()) for day in days.values()] == [[3], [2], [1, 1, 4]]
    # Days are read from their own files, not from the table they came from.
    assert not any(str(tmp_path) in name for day in days.values() for name in day.inputFiles())


def test_small_files_are_packed_by_several_tasks(spark, tmp_path):
    rows = spark.range(40).select("id", F.concat(F.lit("f"), F.col("id")).alias("source"))
    write_json_files(rows, str(tmp_path / "out"), F.col("source"))
    names = [f.name for f in (tmp_path / "out").glob("*/part-*")]
    assert len(names) == 40 and len({re.match(r"part-\d+", name)[0] for name in names}) > 1
    assert spark.read.json(str(tmp_path / "out")).count() == 40


def test_folder_names_are_made_once_per_file(spark, tmp_path):
    sources = ["in/a-1.json", "in/a--1.json", "in/b.json", None]
    rows = spark.createDataFrame([(i, sources[i % 4]) for i in range(40)], "id int, source string")
    rows.write.parquet(str(tmp_path / "rows"))
    named = _with_file_name(spark.read.parquet(str(tmp_path / "rows")), F.col("source"))
    # The pattern is matched for distinct names, not for every row.
    matching = [line for line in named._jdf.queryExecution().optimizedPlan().toString().splitlines() if "regexp_replace" in line]
    assert len(matching) == 1 and "Aggregate" in matching[0]
    write_json_files(spark.read.parquet(str(tmp_path / "rows")), str(tmp_path / "out"), F.col("source"))
    counts = {f.name: spark.read.json(str(f)).count() for f in (tmp_path / "out").glob("file=*")}
    assert counts == {"file=in_a_1_json": 20, "file=in_b_json": 10, "file=__HIVE_DEFAULT_PARTITION__": 10}
