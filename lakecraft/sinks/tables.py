"""Table writes without a transactional table format.

Plain Parquet catalog tables cannot be updated in place, and Spark refuses
to overwrite a table while reading it.  Changes are therefore written
copy-on-write: the new version goes to a fresh folder, and only after that
write succeeds is the table pointed at it.  A failed write leaves the old
table untouched.  These helpers assume a single writer per table.

The files that a change replaces stay until the next change of the same
partition, for jobs that are still reading them.  Then they are removed, if the
same process wrote them through these helpers; other files are never removed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecraft.session import fresh_location

# The keys of a batch of at most so many rows are sent to every task, so that the table's keys needn't be shuffled to find them.
SMALL_BATCH_ROWS = 1_000_000

# Folders written by this process, by table and partition ("" for a whole table): the one in use, and the one it replaced.
_versions: dict[tuple[str, str], tuple[str | None, str | None]] = {}


def ensure_schema(spark: SparkSession, table: str) -> None:
    """Create the schema (database) part of a qualified table name if it is missing.

    A new schema gets its own folder under the job work folder, so managed
    tables never collide with files left in a shared warehouse by an earlier
    session.
    """
    parts = table.split(".")
    if len(parts) > 1:
        schema = ".".join(parts[:-1])
        if not spark.catalog.databaseExists(schema):
            location = fresh_location(spark, "schema-" + schema.replace(".", "_"))
            spark.sql("CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:s) LOCATION '%s'" % location.replace("'", "\\'"),
                      args={"s": schema})


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", compression: str = "snappy",
                  partition_by: Sequence[str] = ()) -> None:
    """Write Parquet files; ``overwrite`` replaces the folder, never doubling it."""
    w = df.write.mode(mode).option("compression", compression)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def save_table(df: DataFrame, table: str, mode: str = "overwrite", path: str | None = None,
               partition_by: Sequence[str] = ()) -> DataFrame:
    """Create, overwrite or append to a catalog table; returns the table read by name.

    Without ``path`` the table is managed (its files live in the warehouse);
    with ``path`` it is an external Parquet table at that folder.  Rows are
    gathered by partition before the write, so files follow the partitions and
    not the tasks; a large partition still gets several tasks.
    """
    spark = df.sparkSession
    ensure_schema(spark, table)
    if mode != "append":
        # The name may stand for another table now, and old folders may be in use elsewhere.
        for key in [k for k in _versions if k[0] == table]:
            del _versions[key]
    if partition_by:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    w = df.write.mode(mode).format("parquet")
    if path is not None:
        w = w.option("path", path)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(table)
    return spark.table(table)


def append_table(df: DataFrame, table: str) -> DataFrame:
    """Append rows to an existing table, keeping every duplicate."""
    df.write.mode("append").format("parquet").saveAsTable(table)
    return df.sparkSession.table(table)


def with_generated_columns(df: DataFrame, generated: Mapping[str, Column]) -> DataFrame:
    """Add columns computed from others; a supplied value that disagrees fails the job.

    The check is a ``raise_error`` inside the projection, so it costs no
    extra pass: the write itself fails on the first disagreeing row.
    """
    out = df
    for name, expr in generated.items():
        if name in df.columns:
            bad = ~F.col(name).eqNullSafe(expr)
            out = out.withColumn(name, F.when(bad, F.raise_error(
                F.concat(F.lit(f"supplied {name} disagrees with its generating expression: "),
                         F.col(name).cast("string")))).otherwise(expr))
        else:
            out = out.withColumn(name, expr)
    return out


def _keep_two_versions(spark: SparkSession, table: str, folders: Mapping[str, str | None]) -> None:
    """Note the new folder of each changed partition (None: dropped), and remove the one before the last."""
    for value, folder in folders.items():
        used, replaced = _versions.get((table, value), (None, None))
        _versions[table, value] = folder, used
        if replaced:
            path = spark._jvm.org.apache.hadoop.fs.Path(replaced)
            path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def replace_table(spark: SparkSession, table: str, new_version: DataFrame, label: str = "version") -> DataFrame:
    """Copy-on-write swap of an external table, with at most one partition column, to a new version."""
    location = fresh_location(spark, label)
    partitions = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    if len(partitions) > 1:
        raise ValueError(f"{table} has several partition columns; only one is supported")
    if partitions:
        new_version.hint("rebalance", F.col(partitions[0])).write.mode("errorifexists").partitionBy(*partitions).parquet(location)
        written = _written_partitions(spark, location, partitions[0], new_version.schema)
        existing = _partition_values(spark, table, partitions[0])
        _change_partitions(spark, table, partitions[0], location, written, existing, existing - written)
        return spark.table(table)
    new_version.write.mode("errorifexists").parquet(location)
    spark.sql("ALTER TABLE IDENTIFIER(:t) SET LOCATION '%s'" % location.replace("'", "\\'"), args={"t": table})
    spark.catalog.refreshTable(table)
    _keep_two_versions(spark, table, {"": location})
    return spark.table(table)


def update_where(spark: SparkSession, table: str, assignments: Mapping[str, Column],
                 predicate: Column) -> DataFrame:
    """``UPDATE table SET col = expr WHERE predicate`` as a copy-on-write rewrite.

    Every assignment sees the old row; a NULL predicate leaves the row as it
    was.  Scalar subqueries in the expressions are evaluated once.
    """
    current = spark.table(table)
    hit = F.coalesce(predicate, F.lit(False))
    new_version = current.select(*[
        F.when(hit, assignments[c]).otherwise(F.col(c)).cast(current.schema[c].dataType).alias(c)
        if c in assignments else F.col(c)
        for c in current.columns])
    return replace_table(spark, table, new_version, label=table.replace(".", "_") + "-update")


def text_to(type_: T.DataType, c: Column) -> Column:
    """Cast literal text to a column type; timestamp text is read as UTC wall-clock time."""
    if isinstance(type_, T.TimestampType):
        return F.concat(F.regexp_replace(c, " ", "T"), F.lit("Z")).cast("timestamp")
    return c.cast(type_)


def insert_values(spark: SparkSession, table: str, columns: Sequence[str],
                  rows: Sequence[Sequence[str | None]]) -> DataFrame:
    """``INSERT INTO table (columns) VALUES ...`` with text values cast to the table's types."""
    target = spark.table(table).schema
    literal = spark.createDataFrame([tuple(r) for r in rows],
                                    T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    typed = literal.select(*[
        text_to(f.dataType, F.col(f.name)).alias(f.name) if f.name in columns
        else F.lit(None).cast(f.dataType).alias(f.name)
        for f in target.fields])
    typed.write.insertInto(table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def _latest(rows: DataFrame, keys: Sequence[str], order: Sequence[Column], cols: Sequence[str]) -> DataFrame:
    sort_key = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)], F.struct(*cols).alias("__row"))
    return (rows.withColumn("__key", sort_key)
            .groupBy(*keys).agg(F.max("__key").alias("__best"))
            .select("__best.__row.*"))


def _partition_values(spark: SparkSession, table: str, partition_col: str) -> set[str]:
    prefix = partition_col + "="
    return {r[0][len(prefix):] for r in spark.sql("SHOW PARTITIONS IDENTIFIER(:t)", args={"t": table}).collect()}


def _written_partitions(spark: SparkSession, location: str, partition_col: str, schema: T.StructType) -> set[str]:
    """Partition values present under ``location``, from its file listing (no job runs)."""
    marker = f"/{partition_col}="
    found = set()
    for f in spark.read.schema(schema).parquet(location).inputFiles():
        if marker in f:
            found.add(f.split(marker, 1)[1].split("/", 1)[0])
    return found


def _point_partitions(spark: SparkSession, table: str, partition_col: str, location: str, written: set[str],
                      existing: set[str], emptied: set[str]) -> None:
    """Point the written partitions at their new files under ``location`` and drop the emptied ones."""
    def spec(value: str) -> str:
        return "PARTITION (`%s` = '%s')" % (partition_col, value.replace("'", "\\'"))

    new = sorted(written - existing)
    if new:
        spark.sql("ALTER TABLE IDENTIFIER(:t) ADD " + " ".join(
            f"{spec(v)} LOCATION '{location}/{partition_col}={v}'" for v in new), args={"t": table})
    for v in sorted(written & existing):
        spark.sql(f"ALTER TABLE IDENTIFIER(:t) {spec(v)} SET LOCATION '{location}/{partition_col}={v}'",
                  args={"t": table})
    if emptied:
        spark.sql("ALTER TABLE IDENTIFIER(:t) DROP IF EXISTS " + ", ".join(spec(v) for v in sorted(emptied)),
                  args={"t": table})
    spark.catalog.refreshTable(table)


def _change_partitions(spark: SparkSession, table: str, partition_col: str, location: str, written: set[str],
                       existing: set[str], emptied: set[str]) -> None:
    _point_partitions(spark, table, partition_col, location, written, existing, emptied)
    _keep_two_versions(spark, table, {**dict.fromkeys(emptied), **{v: f"{location}/{partition_col}={v}" for v in written}})


def replace_partitions(spark: SparkSession, table: str, rows: DataFrame, partition_col: str, values: Sequence) -> DataFrame:
    """Replace the partitions ``values`` by ``rows``, which hold each of them; others are neither read nor written."""
    location = fresh_location(spark, table.replace(".", "_") + "-partitions")
    rows.hint("rebalance", F.col(partition_col)).write.mode("errorifexists").partitionBy(partition_col).parquet(location)
    _change_partitions(spark, table, partition_col, location, {str(v) for v in values},
                       _partition_values(spark, table, partition_col), set())
    return spark.table(table)


def merge_latest(spark: SparkSession, table: str, batch: DataFrame, keys: Sequence[str],
                 order: Sequence[Column], partition_col: str | None = None,
                 keys_may_move: bool = False) -> DataFrame:
    """Upsert ``batch`` into ``table`` by ``keys``: per key the row with the largest ``order`` wins.

    Rows of the batch and the current rows of the same keys compete, so
    re-merging a batch changes nothing, and an older row never replaces a
    newer one.

    For a table partitioned by ``partition_col`` only the touched partitions
    are rewritten: their merged contents go to a fresh folder and each one is
    then pointed at its new files; other partitions are neither read nor
    written.  When the partition value is fixed per key (a hash bucket of the
    key, or the date of an immutable event) the touched partitions are those
    the batch carries; their values (at most one per partition of the table)
    are collected first, so the old rows are read with a partition filter
    and the new partitions are known without listing the output.  With
    ``keys_may_move`` the partitions currently holding the batch's keys
    (found with a semi join, which reads the keys of the whole table) are
    rewritten too.  An unpartitioned table is rewritten whole.  All of it is
    copy-on-write (see module docstring).
    """
    current = spark.table(table)
    cols = current.columns
    incoming = batch.select(*cols)
    if partition_col is None:
        merged = _latest(current.unionByName(incoming), keys, order, cols)
        return replace_table(spark, table, merged, label=table.replace(".", "_") + "-merge")

    # One value per touched partition: bounded by the table's partition count.
    arrived = {r[0]: r[1] for r in incoming.groupBy(partition_col).count().collect()}
    touched = set(arrived)
    if keys_may_move:
        wanted = incoming.select(*[F.col(k).alias(f"__{k}") for k in keys]).distinct()
        if sum(arrived.values()) <= SMALL_BATCH_ROWS:
            wanted = F.broadcast(wanted)
        same_key = reduce(and_, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
        holding = current.select(*keys, partition_col).join(wanted, same_key, "left_semi").select(partition_col)
        touched |= {r[0] for r in holding.distinct().collect()}
    if not touched:
        return current
    old = current.where(F.col(partition_col).isin(touched))
    merged = _latest(old.unionByName(incoming), keys, order, cols)
    location = fresh_location(spark, table.replace(".", "_") + "-merge")
    merged.hint("rebalance", F.col(partition_col)).write.mode("errorifexists").partitionBy(partition_col).parquet(location)
    written = (_written_partitions(spark, location, partition_col, merged.schema) if keys_may_move
               else {str(v) for v in touched})
    existing = _partition_values(spark, table, partition_col)

    emptied = {str(v) for v in touched} & existing - written if keys_may_move else set()
    _change_partitions(spark, table, partition_col, location, written, existing, emptied)
    return spark.table(table)
