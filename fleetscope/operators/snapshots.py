"""A readings store with a log of versions, for several writers and for rewriting files in place.

The log holds one small file per version, which lists the folders that make up the store, one
or more for each UTC day. Data folders are never changed. A writer puts its rows in a new folder and then
commits the next version; a reader takes its list from the last version. So readers see all of
a commit or nothing, a writer that stops leaves only a folder that no version names,
and of two writers that start from one version, the second has to look again.

Committing is a rename that fails if the version exists. That holds on HDFS and local disks; an object store
needs a file system connector that keeps this promise. Folders of earlier versions
are kept, so that their readers can finish.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections import defaultdict
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.operators.dedup import first_of_table, possible_matches
from fleetscope.operators.store import within_time_of
from fleetscope.schema import KEY, STORED_COLUMNS, STORED_SCHEMA
from fleetscope.session import configure, materialize

#: Rows of a file after compaction, about 100 MB; one task sorts them, and should do so in memory.
FILE_ROWS = 2_000_000
#: Writers of one process take turns; those of other processes meet at the commit.
_TURNS: dict[str, threading.Lock] = defaultdict(threading.Lock)


class SnapshotStore:
    """Readings below ``root``, one row per key. ``order_type`` is the type of a column ``arrival_order`` kept with each."""

    def __init__(self, spark: SparkSession, root: str, base_paths: Sequence[str] = (), order_type: str | None = None):
        self.spark, self.root, self.base_paths = configure(spark), root.rstrip("/"), list(base_paths)
        self.extra = ["arrival_order"] if order_type else []
        self.schema = T.StructType(STORED_SCHEMA.fields + ([T.StructField("arrival_order", T._parse_datatype_string(order_type))] if order_type else []))
        self._jvm = spark._jvm
        self._log = self._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_log")
        self._files = self._log.getFileSystem(spark._jsc.hadoopConfiguration())
        self._files.mkdirs(self._log)

    # -- versions -------------------------------------------------------------
    def version(self) -> int:
        """The last committed version; 0 for an empty store."""
        names = [status.getPath().getName() for status in self._files.listStatus(self._log)]
        return max((int(name) for name in names if name.isdigit()), default=0)

    def folders(self, version: int | None = None) -> list[dict]:
        """The folders of a version, by default the last: day, path and rows."""
        version = self.version() if version is None else version
        if not version:
            return []
        source = self._files.open(self._jvm.org.apache.hadoop.fs.Path(self._log, f"{version:020d}"))
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8"))
        finally:
            source.close()

    def commit(self, base: int, folders: list[dict]) -> bool:
        """Make ``folders`` the version after ``base``; False if another writer made that version first."""
        hadoop = self._jvm.org.apache.hadoop.fs
        waiting, final = hadoop.Path(self._log, f"_{uuid.uuid4().hex}"), hadoop.Path(self._log, f"{base + 1:020d}")
        sink = self._files.create(waiting)
        sink.write(bytearray(json.dumps(folders).encode()))
        sink.close()
        context = hadoop.FileContext.getFileContext(self._log.toUri(), self.spark._jsc.hadoopConfiguration())
        no_overwrite = self.spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
        try:
            context.rename(waiting, final, no_overwrite)
            return True
        except Py4JJavaError as error:
            self._files.delete(waiting, False)
            if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
                return False
            raise

    # -- reading ------------------------------------------------------------------
    def _read(self, folders: list[dict]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[folder["path"] for folder in folders])

    def read(self, first=None, last=None) -> DataFrame:
        """The stored rows of the last version, or only those of the UTC days from ``first`` to ``last``."""
        found = [f for f in self.folders() if (first is None or f["day"] >= str(first)) and (last is None or f["day"] <= str(last))]
        return self._read(found).select(*STORED_COLUMNS)

    # -- writing --------------------------------------------------------------------
    def _write(self, rows: DataFrame, files: int | None = None) -> list[dict]:
        """Write ``rows`` to a new folder, sorted for lookups within each day, and list its days."""
        path = f"{self.root}/data-{uuid.uuid4().hex[:16]}"
        order = ["day", "uuid", "ts"]
        rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).withColumn("day", F.to_date("ts"))
        rows = rows.repartitionByRange(files, *order) if files else rows.repartitionByRange(*order)
        rows.sortWithinPartitions(*order).write.partitionBy("day").parquet(path)
        if not any(status.isDirectory() for status in self._files.listStatus(self._jvm.org.apache.hadoop.fs.Path(path))):
            return []
        days = self.spark.read.parquet(path).groupBy(F.col("day").cast("string").alias("day")).count().collect()
        return [{"day": d.day, "path": f"{path}/day={d.day}", "rows": d["count"]} for d in sorted(days)]

    def insert(self, candidates: DataFrame, order: Sequence[str], earliest_wins: bool = False) -> DataFrame:
        """Store the first candidate per key (by ``order``) whose key is absent; return the rows stored.

        With ``earliest_wins``, a candidate that comes before the stored row in ``arrival_order``
        takes its place, so the result doesn't depend on the order of calls. Rows of the base tables always stay.
        A call that is repeated stores nothing more. The candidates are read several times, so
        they should be a table or a written copy.
        """
        firsts = first_of_table(candidates.select(*STORED_COLUMNS, *dict.fromkeys([*order, *self.extra])), order)
        for path in self.base_paths:
            stored = within_time_of(self.spark.read.parquet(path), candidates).select(*KEY)
            firsts = firsts.join(possible_matches(stored, candidates), KEY, "left_anti")
        if self.base_paths:
            firsts = materialize(firsts, "candidates")
        with _TURNS[self.root]:
            while True:
                version = self.version()
                listed = self.folders(version)
                days = {str(row.day) for row in firsts.select(F.to_date("ts").alias("day")).distinct().collect()}
                touched = [f for f in listed if f["day"] in days]
                stored = possible_matches(self._read(touched), candidates) if touched else self._read([])
                if earliest_wins:
                    held = stored.select(*KEY, F.col("arrival_order").alias("held"))
                    new = firsts.join(held, KEY, "left").filter("held is null or arrival_order < held")
                    new = materialize(new, "new-rows")
                    changed = {str(row.day) for row in new.filter("held is not null").select(F.to_date("ts").alias("day")).distinct().collect()}
                    new = new.drop("held")
                else:
                    new, changed = firsts.join(stored.select(*KEY), KEY, "left_anti") if touched else firsts, set()
                # Days in which a stored row loses its place are written anew, the others only gain a folder.
                replaced = [f for f in touched if f["day"] in changed]
                kept = self._read(replaced).join(new.select(*KEY), KEY, "left_anti")
                written = self._write(new.select(*self.schema.names).unionByName(kept) if replaced else new)
                if not written or self.commit(version, [f for f in listed if f not in replaced] + written):
                    # Without earliest_wins, the folders just written hold the new rows and no others.
                    return (new if earliest_wins else self._read(written)).select(*STORED_COLUMNS)

    def compact(self, file_rows: int = FILE_ROWS) -> dict[str, int]:
        """Write every day that lies in several folders into one, in files of about ``file_rows`` rows.

        Returns the number of folders, files and bytes before and after. What other writers add
        meanwhile is kept; a day that one of them wrote anew is left for the next run.
        """
        before, listed = self._size(), self.folders()
        per_day = defaultdict(list)
        for folder in listed:
            per_day[folder["day"]].append(folder)
        old = [f for folders in per_day.values() if len(folders) > 1 for f in folders]
        if old:
            written = self._write(self._read(old), max(1, round(sum(f["rows"] for f in old) / file_rows)))
            while True:
                version = self.version()
                now = self.folders(version)
                stale = {f["day"] for f in old if f not in now}
                gone = [f for f in old if f["day"] not in stale]
                if self.commit(version, [f for f in now if f not in gone] + [f for f in written if f["day"] not in stale]):
                    break
        return {**{f"{k}_before": v for k, v in before.items()}, **{f"{k}_after": v for k, v in self._size().items()}}

    def _size(self) -> dict[str, int]:
        listed = self.folders()
        sizes = [self._files.getContentSummary(self._jvm.org.apache.hadoop.fs.Path(f["path"])) for f in listed]
        return {"folders": len(listed), "files": sum(s.getFileCount() for s in sizes), "bytes": sum(s.getLength() for s in sizes)}
