"""Partitioned tables whose files one run has written itself.

Such a table is changed partition by partition: a draft is written beside it,
may be checked, and is then adopted.  Only after that are the files that it
replaces removed, so nobody ever reads half a change, and a failure before it
leaves the table as it was.  As every folder was made by the same object, no file
of anyone else can be removed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from lakecraft.session import fresh_location
from lakecraft.sinks.tables import _partition_values, _point_partitions, ensure_schema


class OwnTable:
    """A Parquet table, partitioned by one column, that holds ``rows`` at first.

    Files follow the tasks that ``rows`` come from.  A DataFrame that was read
    from the table before a change may miss its files afterwards, so read it
    again with :meth:`read`.
    """

    def __init__(self, rows: DataFrame, name: str, partition_col: str):
        self.spark, self.name, self.partition_col = rows.sparkSession, name, partition_col
        ensure_schema(self.spark, name)
        location = fresh_location(self.spark, name.replace(".", "_"))
        rows.write.mode("errorifexists").format("parquet").partitionBy(partition_col).option("path", location).saveAsTable(name)
        self._folders = self._partitions_in(location)
        self._drafts: set[str] = set()

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def _path(self, folder: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        return path, path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())

    def _partitions_in(self, location: str) -> dict[str, str]:
        """The folder of each partition value below ``location``."""
        path, system = self._path(location)
        names = [status.getPath().getName() for status in system.listStatus(path) if status.isDirectory()]
        start = self.partition_col + "="
        return {name[len(start):]: f"{location}/{name}" for name in names if name.startswith(start)}

    def draft(self, rows: DataFrame) -> str:
        """Write new contents of some partitions to a new folder, which :meth:`adopt` or :meth:`discard` takes."""
        location = fresh_location(self.spark, self.name.replace(".", "_"))
        rows.write.mode("errorifexists").partitionBy(self.partition_col).parquet(location)
        self._drafts.add(location)
        return location

    def read_draft(self, draft: str) -> DataFrame:
        return self.spark.read.schema(self.read().schema).parquet(draft)

    def discard(self, draft: str) -> None:
        """Remove a draft."""
        self._drafts.remove(draft)
        self._remove(draft)

    def adopt(self, draft: str, values: Iterable) -> None:
        """Replace the partitions ``values`` by those of a draft, then remove their old files.

        Partitions that the draft doesn't hold are dropped.
        """
        self._drafts.remove(draft)
        new, replaced = self._partitions_in(draft), {str(v) for v in values}
        if not set(new) <= replaced:
            raise ValueError(f"the draft also holds the partitions {sorted(set(new) - replaced)}")
        existing = _partition_values(self.spark, self.name, self.partition_col)
        _point_partitions(self.spark, self.name, self.partition_col, draft, set(new), existing, (replaced & existing) - set(new))
        for value in replaced & set(self._folders):
            self._remove(self._folders.pop(value))
        self._folders.update(new)

    def _remove(self, folder: str) -> None:
        path, system = self._path(folder)
        system.delete(path, True)
