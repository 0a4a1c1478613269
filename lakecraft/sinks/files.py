"""File exports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecraft.functions.parsing import utc_date
from lakecraft.session import fresh_location


def split_by_day(rows: DataFrame, time_col: str) -> dict[date | None, DataFrame]:
    """The rows of each UTC day of ``time_col``, in the order of the days; rows without a time come first.

    They are written once, partitioned by day, so that a job that goes through
    the days reads each row once and not the whole table every day.
    """
    folder = fresh_location(rows.sparkSession, "by_day")
    dealt = rows.withColumn("__day", utc_date(time_col))
    dealt.hint("rebalance", F.col("__day")).write.partitionBy("__day").parquet(folder)
    dealt = rows.sparkSession.read.schema(dealt.schema).parquet(folder)
    days = [r[0] for r in dealt.select("__day").distinct().orderBy("__day").collect()]
    return {day: dealt.where(F.col("__day").eqNullSafe(F.lit(day).cast("date"))).drop("__day") for day in days}


def _with_file_name(rows: DataFrame, file_key: Column) -> DataFrame:
    """Add ``file``, the folder name for each row's ``file_key``: every run of special characters becomes one ``_``.

    Names are made once per file and broadcast, as matching a pattern for every row takes longer than writing it.
    """
    keyed = rows.withColumn("__key", file_key.cast("string"))
    names = keyed.select(F.col("__key").alias("__named")).distinct().withColumn(
        "file", F.regexp_replace("__named", "[^A-Za-z0-9]+", "_"))
    return keyed.join(F.broadcast(names), F.col("__key").eqNullSafe(F.col("__named"))).drop("__key", "__named")


def csv_field(c: Column) -> Column:
    """One CSV field: NULL as an empty unquoted field, anything else quoted with quotes doubled."""
    return F.when(c.isNull(), F.lit("")).otherwise(
        F.concat(F.lit('"'), F.regexp_replace(c.cast("string"), '"', '""'), F.lit('"')))


def write_quoted_csv(df: DataFrame, path: str, header: bool = True, file_key: Column | None = None,
                     columns: list[str] | None = None) -> str:
    """Write every value quoted and NULL as an empty unquoted field, so NULL and '' differ.

    Lines are built as JVM expressions and written as text.  Each task writes one
    file without any shuffle; with ``file_key`` there is one file per distinct
    value, in a sub-folder of its own.  Each file starts with the header line
    when ``header`` is set.  ``columns`` selects the written columns (all by
    default).  Returns a glob matching the written files.
    """
    cols = list(columns) if columns is not None else list(df.columns)
    line = F.concat_ws(",", *[csv_field(F.col(c)) for c in cols])
    names = ",".join('"%s"' % c.replace('"', '""') for c in cols)
    if file_key is None:
        # The lower 33 bits of this id number the rows of a partition.
        first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
        with_header = F.when(first, F.concat(F.lit(names + "\n"), line)).otherwise(line)
        df.select((with_header if header else line).alias("value")).write.mode("append").text(f"{path.rstrip('/')}/all")
        return f"{path.rstrip('/')}/all/part-*"
    body = _with_file_name(df, file_key).select("file", F.lit(1).alias("line_kind"), line.alias("value"))
    if header:
        heads = body.select("file").distinct().select("file", F.lit(0).alias("line_kind"),
                                                       F.lit(names).alias("value"))
        body = heads.unionByName(body)
    (body.repartition("file").sortWithinPartitions("file", "line_kind").select("file", "value")
     .write.mode("append").partitionBy("file").text(path))
    return f"{path.rstrip('/')}/*/part-*"


def write_json_files(df: DataFrame, path: str, file_key: Column, compression: str = "gzip",
                     timestamp_format: str = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX") -> str:
    """Write JSON lines, one file per distinct ``file_key`` value, in its own sub-folder.

    Timestamps keep microseconds; NULL fields are left out of the objects.
    Files are dealt to a fixed number of tasks: by the size of their rows Spark
    would give them to few, though packing text takes far longer than moving rows.
    Returns a glob matching the written files.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (_with_file_name(df, file_key).repartition(tasks, "file")
     .write.mode("append").partitionBy("file").option("compression", compression)
     .option("timestampFormat", timestamp_format).json(path))
    return f"{path.rstrip('/')}/*/*.json*"
