"""Load landed device files once, archive them, and set damaged ones aside.

The landing folder is a queue: a file that was dealt with leaves it, to the
archive or to quarantine.  So neither its listing nor the stream's memory of file
names grows with the history, and a file may be as old as it likes.  Each run
streams what lies there.  A batch writes its results under a number of its own
before it moves any file; after a failure the same run goes on, finds what the
batch had finished, and does the rest.

Files must be renamed into the landing folder, not written there in place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.sinks.tables import ensure_schema
from lakecraft.streaming.ingest import ANY_FILE_AGE, DEVICE_TABLE_SCHEMA, read_landed_devices, typed_device_rows

FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
UNPACKED_BYTES = 1 << 20


def is_whole_gzip(content: bytes) -> bool:
    """True if gzip data can be unpacked to its end and its checksums hold; empty data isn't whole."""
    rest = content
    while rest:
        unpack = zlib.decompressobj(31)
        try:
            while not unpack.eof:
                out = unpack.decompress(rest, UNPACKED_BYTES)
                rest = unpack.unconsumed_tail
                if not rest and not out and not unpack.eof:
                    return False
        except zlib.error:
            return False
        rest = unpack.unused_data
    return bool(content)


def _checked(files: DataFrame) -> DataFrame:
    """The path of every file and whether it is whole."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = [is_whole_gzip(content.as_buffer().to_pybytes()) for content in batch.column("content")]
            yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(whole, pa.bool_())], ["path", "whole"])

    return files.select("path", "content").mapInArrow(check, "path STRING, whole BOOLEAN")


class Intake:
    """Takes files from ``landing`` and keeps everything else below ``store``; ``table`` gets the typed readings."""

    def __init__(self, spark: SparkSession, landing: str, store: str, table: str):
        self.spark, self.landing, self.store, self.table = spark, landing.rstrip("/"), store.rstrip("/"), table
        if not spark.catalog.tableExists(table):
            ensure_schema(spark, table)
            schema = spark.createDataFrame([], f"{DEVICE_TABLE_SCHEMA}, landed_file STRING, load STRING").schema
            spark.sql("CREATE TABLE IDENTIFIER(:t) (%s) USING parquet PARTITIONED BY (load) LOCATION '%s'" % (
                ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema), f"{self.store}/readings"), args={"t": table})

    def _path(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(name)
        return path, path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())

    def _exists(self, name: str) -> bool:
        path, system = self._path(name)
        return system.exists(path)

    def _move(self, name: str, folder: str) -> None:
        """Move a landed file into a folder; one that isn't there any more was moved before."""
        path, system = self._path(name)
        target, _ = self._path(folder)
        if system.exists(path):
            system.mkdirs(target)
            if not system.rename(path, self._path(f"{folder}/{path.getName()}")[0]):
                raise OSError(f"{name} can't be moved to {folder}")

    def _take(self, files: DataFrame, load: str) -> None:
        """Deal with one batch of files.  What a former attempt finished is kept."""
        report, readings = f"{self.store}/files/load={load}", f"{self.store}/readings/load={load}"
        if not self._exists(f"{report}/_SUCCESS"):
            _checked(files).write.mode("overwrite").parquet(report)
        found = self.spark.read.parquet(report).collect()  # at most as many as a batch has files
        whole = [r.path for r in found if r.whole]
        if whole:
            if not self._exists(f"{readings}/_SUCCESS"):
                # Spark gives this name as in a URL, but for the plus sign, which stands for itself.
                name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias("landed_file")
                typed_device_rows(read_landed_devices(self.spark, whole), name).write.mode("overwrite").parquet(readings)
            self.spark.sql(f"ALTER TABLE IDENTIFIER(:t) ADD IF NOT EXISTS PARTITION (load = '{load}') LOCATION '{readings}'",
                           args={"t": self.table})
        for row in found:
            self._move(row.path, f"{self.store}/{'archive' if row.whole else 'quarantine'}/{load}")

    def run(self, max_files_per_trigger: int = 1000) -> None:
        """Take in everything that lies in the landing folder."""
        number = 0
        while self._exists(f"{self.store}/runs/{number}/done"):
            number += 1
        checkpoint = f"{self.store}/runs/{number}"
        files = (self.spark.readStream.format("binaryFile").schema(FILE_SCHEMA).options(**ANY_FILE_AGE)
                 .option("maxFilesPerTrigger", max_files_per_trigger).load(self.landing))
        query = (files.writeStream.foreachBatch(lambda batch, part: self._take(batch, f"{number}-{part}"))
                 .option("checkpointLocation", f"{checkpoint}/stream").trigger(availableNow=True).start())
        query.awaitTermination()
        path, system = self._path(f"{checkpoint}/done")
        system.create(path).close()

    def report(self) -> DataFrame:
        """One row per file ever taken in: its name, ``loaded`` or ``damaged``, and its rows in the readings table."""
        if not self._exists(f"{self.store}/files"):
            return self.spark.createDataFrame([], "landed_file STRING, status STRING, rows_loaded BIGINT")
        files = self.spark.read.parquet(f"{self.store}/files").select(
            F.regexp_extract("path", "[^/]*$", 0).alias("landed_file"), "load", "whole")
        rows = self.spark.table(self.table).groupBy("landed_file", "load").agg(F.count(F.lit(1)).alias("rows_loaded"))
        return files.join(rows, ["landed_file", "load"], "left").select(
            "landed_file", F.when(F.col("whole"), "loaded").otherwise("damaged").alias("status"),
            F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"))
