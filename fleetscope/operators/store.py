"""The stored readings: a parquet table with one row per reading key.

Layout: partitioned by ``ts_date`` (the UTC day of ``ts``) and, inside each
day, range-partitioned and sorted by (uuid, ts), so a lookup of one device in
a window prunes days by folder and row groups by min/max statistics. A store
may also name read-only base snapshots (for example an existing table in
another folder); they are read together with the appended folder and never
written.

Appending is insert-if-absent: the batch is reduced to its first arrival per
key, anti-joined with the stored keys of the batch's own days, and appended.
Because the anti-join reads only what is committed, replaying a batch after a
failure appends nothing twice; a stored row never changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators.dedup import first_of_table, possible_matches
from fleetscope.schema import KEY, STORED_COLUMNS, STORED_SCHEMA
from fleetscope.session import configure, materialize

from pyspark.sql import types as _T

PARTITION_COLUMN = "ts_date"
_EXTRA_TYPES = {"string": _T.StringType(), "bigint": _T.LongType(), "int": _T.IntegerType()}
BATCH_COLUMN = "batch_id"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A parquet table that may not exist yet, or may hold no file because nothing was written to it."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def stored_columns(df: DataFrame) -> DataFrame:
    """Project to the ten stored columns with their stored types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STORED_SCHEMA.fields])


def within_time_of(readings: DataFrame, keys: DataFrame, ts_col: str = "ts") -> DataFrame:
    """``readings`` narrowed to the time range (and days) that ``keys`` covers.

    A join of a very large table against a smaller key set would otherwise
    scan and shuffle the whole table; the range comes from one small
    aggregate of the keys and reaches the scan as a pushed filter (and as a
    partition filter on a day-partitioned store).
    """
    b = keys.agg(F.min(ts_col).alias("lo"), F.max(ts_col).alias("hi")).first()
    if b is None or b["lo"] is None:
        return readings.limit(0)
    out = readings.filter(F.col("ts").between(F.lit(b["lo"]), F.lit(b["hi"])))
    if PARTITION_COLUMN in readings.columns:
        out = out.filter(F.col(PARTITION_COLUMN).between(F.to_date(F.lit(b["lo"])), F.to_date(F.lit(b["hi"]))))
    return out


class ReadingStore:
    """An appendable readings table at ``root``, plus optional read-only base snapshots."""

    def __init__(self, spark: SparkSession, root: str, base_paths: Sequence[str] = (),
                 extra: Sequence[tuple[str, str]] = ()):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self.base_paths = list(base_paths)
        # Columns kept next to the stored ones, such as the arrival position.
        self.extra = list(extra)

    # -- creation -----------------------------------------------------------
    def create(self) -> "ReadingStore":
        """Create the table folder if absent (idempotent); an existing table is untouched."""
        if not path_exists(self.spark, self.root):
            empty = self.spark.createDataFrame([], self._file_schema())
            empty.write.mode("ignore").partitionBy(PARTITION_COLUMN).parquet(self.root)
        return self

    def _file_schema(self):
        from pyspark.sql import types as T
        return T.StructType(
            list(STORED_SCHEMA.fields)
            + [T.StructField(n, _EXTRA_TYPES[t]) for n, t in self.extra]
            + [T.StructField(BATCH_COLUMN, T.StringType()),
               T.StructField(PARTITION_COLUMN, T.DateType())]
        )

    # -- reading ------------------------------------------------------------
    def appended(self) -> DataFrame:
        """Rows appended to this store, with ``batch_id`` and ``ts_date``."""
        self.create()
        return self.spark.read.schema(self._file_schema()).parquet(self.root)

    def read(self, ts_range: tuple | None = None) -> DataFrame:
        """All stored rows, the ten columns. ``ts_range`` narrows the scan, and the days it reads."""
        parts = []
        app = self.appended()
        if ts_range is not None:
            first, last = F.lit(ts_range[0]).cast("timestamp"), F.lit(ts_range[1]).cast("timestamp")
            app = app.filter(F.col("ts").between(first, last) & F.col(PARTITION_COLUMN).between(F.to_date(first), F.to_date(last)))
        parts.append(stored_columns(app))
        for p in self.base_paths:
            base = self.spark.read.parquet(p)
            if ts_range is not None:
                base = base.filter(F.col("ts").between(F.lit(ts_range[0]), F.lit(ts_range[1])))
            parts.append(stored_columns(base))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # -- writing ------------------------------------------------------------
    def new_rows(self, candidates: DataFrame, order: Sequence[str]) -> DataFrame:
        """Candidates reduced to the first arrival per key whose key is not stored.

        ``candidates`` has the ten stored columns plus the ``order`` columns.
        They are read several times, so they should be a table or a written copy.
        The stored side is read only for the days and time range the batch
        covers; those bounds come from one small aggregate of the batch.
        """
        firsts = first_of_table(candidates, order)
        # Same keys, same bounds; the candidates are usually a staged table, cheap to scan.
        bounds = candidates.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).first()
        if bounds is None or bounds["lo"] is None:
            return firsts.limit(0)
        stored = self.read(ts_range=(bounds["lo"], bounds["hi"])).select(*KEY)
        return firsts.join(possible_matches(stored, candidates), KEY, "left_anti")

    def load(self, table: DataFrame, order: Sequence[str], batch_id: str) -> None:
        """As ``insert_if_absent``, but nothing is returned, so no copy of the new rows is written."""
        self.create()
        self.append(self.new_rows(table, order), batch_id)

    def append(self, rows: DataFrame, batch_id: str) -> None:
        """Append rows (ten stored columns) under ``batch_id``, laid out for lookups."""
        extra = [F.col(n).cast(t).alias(n) for n, t in self.extra]
        out = rows.select(*[F.col(f.name).cast(f.dataType) for f in STORED_SCHEMA.fields], *extra) \
            .withColumn(BATCH_COLUMN, F.lit(batch_id)) \
            .withColumn(PARTITION_COLUMN, F.to_date("ts"))
        out = out.repartitionByRange(PARTITION_COLUMN, "uuid", "ts") \
            .sortWithinPartitions(PARTITION_COLUMN, "uuid", "ts")
        out.write.mode("append").partitionBy(PARTITION_COLUMN).parquet(self.root)

    def insert_if_absent(self, candidates: DataFrame, order: Sequence[str], batch_id: str) -> DataFrame:
        """Append the first arrival of every key the store lacks; return the rows this call appended.

        Keys that are stored already are left out whatever batch stored them, so a
        replay completes a batch that was committed in part, and changes nothing
        else. The new rows are written once beside the store; the append and
        the result both read that copy.
        """
        self.create()
        new = self.new_rows(candidates, order).select(*STORED_COLUMNS, *[n for n, _ in self.extra])
        new = materialize(new, "appended")
        self.append(new, batch_id)
        return new


def create_table(spark: SparkSession, name: str, location: str) -> None:
    """Register the readings table in the catalog, idempotently (CREATE TABLE IF NOT EXISTS)."""
    ReadingStore(spark, location).create()
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STORED_SCHEMA.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}, {BATCH_COLUMN} string, {PARTITION_COLUMN} date) "
        f"USING parquet PARTITIONED BY ({PARTITION_COLUMN}) LOCATION '{location}'"
    )
