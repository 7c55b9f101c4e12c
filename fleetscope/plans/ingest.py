"""Batch ingest jobs: CSV exports, publish bodies, deliveries, or all three at once.

Each job classifies its input, materializes the classified batch once in the
shared work folder (so the later steps and any retry see the same rows), then

* appends the first arrival of every new key to the readings store,
* writes the batch's rejects (raw text, stage, reason) into the ``rejects``
  table, replacing that batch's partition so a replay does not double them,
* for publish bodies, lands the admitted messages with id, batch id and time,
* appends one row per attempt to the ``batches`` table with its counts.

The returned DataFrame is the rows the batch appended, read back from the store.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators.store import ReadingStore, read_written
from fleetscope.plans import arrivals as A
from fleetscope.schema import BREAKER_LIMIT, STORED_COLUMNS
from fleetscope.session import configure


REJECTS_SCHEMA = ("source string, file_name string, record_no bigint, arrival_id bigint, message_id string, "
                  "raw string, stage string, reason string, ingested_at timestamp, batch_id string")
BATCHES_SCHEMA = ("batch_id string, attempt int, source string, read bigint, rejected bigint, "
                  "duplicates bigint, stored bigint, success boolean, finished_at timestamp")


def input_id(source: str, rows: DataFrame) -> str:
    """A batch id that the input's rows decide: equal for a replay, another for other input."""
    total = rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
    return f"{source}-{total[0]}-{int(total[1] or 0) % (1 << 64):016x}"


@dataclass
class IngestTarget:
    """The folders one ingest pipeline writes under ``root``."""

    spark: SparkSession
    root: str
    base_paths: Sequence[str] = ()

    def __post_init__(self):
        configure(self.spark)
        self.root = self.root.rstrip("/")
        self.store = ReadingStore(self.spark, f"{self.root}/gpu_metrics", self.base_paths).create()

    @property
    def rejects_path(self) -> str:
        return f"{self.root}/rejects"

    @property
    def batches_path(self) -> str:
        return f"{self.root}/batches"

    @property
    def messages_path(self) -> str:
        return f"{self.root}/messages"

    def staging_path(self, batch_id: str) -> str:
        return f"{self.root}/_staging/batch_id={batch_id}"

    def rejects(self) -> DataFrame:
        return read_written(self.spark, self.rejects_path, REJECTS_SCHEMA)

    def batches(self) -> DataFrame:
        return read_written(self.spark, self.batches_path, BATCHES_SCHEMA)

    def messages(self) -> DataFrame:
        fields = ", ".join(f"{f} string" for f in A.message_fields())
        names = f"arrival_id bigint, message_id string, {fields}, ingested_at timestamp, batch_id string"
        return read_written(self.spark, self.messages_path, names)

    # -- shared steps -----------------------------------------------------
    def stage(self, classified: DataFrame, batch_id: str) -> DataFrame:
        """Write the classified batch once and return it read back (lineage cut)."""
        path = self.staging_path(batch_id)
        # The staging folder of a batch is this pipeline's own; a replay of the batch rewrites it.
        classified.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(classified.schema).parquet(path)

    def write_rejects(self, rejects: DataFrame, batch_id: str) -> None:
        cols = {
            "source": "string", "file_name": "string", "record_no": "bigint", "arrival_id": "bigint",
            "message_id": "string", "raw": "string", "stage": "string", "reason": "string",
        }
        out = rejects.select(*[
            (F.col(c) if c in rejects.columns else F.lit(None)).cast(t).alias(c) for c, t in cols.items()
        ]).withColumn("ingested_at", F.current_timestamp()).withColumn("batch_id", F.lit(batch_id))
        out.write.mode("overwrite").partitionBy("batch_id").parquet(self.rejects_path)

    def record_batch(self, batch_id: str, source: str, read: int, rejected: int,
                     candidates: int, stored: int, success: bool) -> None:
        attempt = self.batches().filter(F.col("batch_id") == batch_id).count() + 1
        row = self.spark.createDataFrame(
            [(batch_id, attempt, source, read, rejected, candidates - stored, stored, success)],
            "batch_id string, attempt int, source string, read bigint, rejected bigint, "
            "duplicates bigint, stored bigint, success boolean",
        ).withColumn("finished_at", F.current_timestamp())
        row.write.mode("append").parquet(self.batches_path)

    def store_batch(self, staged: DataFrame, order: Sequence[str], batch_id: str, source: str,
                    reject_rows: DataFrame, classified: DataFrame | None = None) -> DataFrame:
        """Append new keys, write rejects and the batch record; return the appended rows.

        The record counts the rows of ``classified``, if ``staged`` lacks the rejected ones.
        """
        candidates = A.stored_shape(staged, *order)
        try:
            appended = self.store.insert_if_absent(candidates, order, batch_id)
            self.write_rejects(reject_rows, batch_id)
        except Exception:
            self.record_batch(batch_id, source, staged.count(), 0, 0, 0, False)
            raise
        counts = (staged if classified is None else classified).agg(
            F.count(F.lit(1)).alias("read"),
            F.count_if(F.col("stage").isNotNull()).alias("rejected"),
            F.count_if(F.col("stage").isNull()).alias("candidates"),
        ).first()
        stored = appended.count()
        self.record_batch(batch_id, source, counts["read"], counts["rejected"], counts["candidates"],
                          stored, True)
        return appended


def ingest_exports(target: IngestTarget, exports: DataFrame, batch_id: str,
                   limit: int = BREAKER_LIMIT, time_mode: str = A.TIME_SOURCE,
                   ingest_time=None) -> DataFrame:
    """Load CSV export files into the store; quarantine every record that cannot be stored."""
    classified = A.export_rows(exports, limit=limit, time_mode=time_mode, ingest_time=ingest_time)
    staged = target.stage(A.without_stored_text(classified.drop("bad")), batch_id)
    file_rejects = A.export_file_rejects(exports).withColumn("raw", F.lit(None).cast("string"))
    rejects = staged.filter(F.col("stage").isNotNull()) \
        .select("file_name", "record_no", "raw", "stage", "reason") \
        .unionByName(file_rejects, allowMissingColumns=True) \
        .withColumn("source", F.lit("csv"))
    return target.store_batch(staged, ["file_name", "record_no"], batch_id, "csv", rejects)


def ingest_arrivals(target: IngestTarget, arrivals: DataFrame, batch_id: str) -> DataFrame:
    """Admit, land, convert and store publish bodies; quarantine the rest."""
    staged = target.stage(A.without_stored_text(A.arrival_rows(arrivals)), batch_id)
    landed = staged.filter(F.col("stage").isNull() | (F.col("stage") == A.STAGE_CONVERSION)) \
        .select("arrival_id", "message_id", *A.message_fields()) \
        .withColumn("ingested_at", F.current_timestamp()).withColumn("batch_id", F.lit(batch_id))
    landed.write.mode("overwrite").partitionBy("batch_id").parquet(target.messages_path)
    rejects = staged.filter(F.col("stage").isNotNull()).select(
        "arrival_id", "message_id", F.col("body").alias("raw"), "stage", "reason"
    ).withColumn("source", F.lit("queue"))
    return target.store_batch(staged, ["arrival_id"], batch_id, "queue", rejects)


def ingest_deliveries(target: IngestTarget, responses: DataFrame, batch_id: str) -> DataFrame:
    """Convert and store delivered messages; quarantine each unconvertible message once."""
    staged = target.stage(A.delivery_rows(responses), batch_id)
    bad = staged.filter(F.col("stage").isNotNull())
    once = bad.groupBy("message_id").agg(
        F.min_by(F.struct("stage", "reason", F.to_json(F.struct(*A.message_fields())).alias("raw")),
                 F.struct("poll_id", "position")).alias("_r")
    ).select("message_id", "_r.raw", "_r.stage", "_r.reason")
    # A collector that polls writes one batch per poll; a whole table is loaded as one batch.
    rejects = once.withColumn("source", F.lit("delivery"))
    return target.store_batch(staged, ["poll_id", "position"], batch_id, "delivery", rejects)


def ingest_all(target: IngestTarget, exports: DataFrame, arrivals: DataFrame,
               responses: DataFrame, batch_id: str, limit: int = BREAKER_LIMIT) -> DataFrame:
    """Load all three arrival paths under one earliest-arrival-wins rule.

    Each path is classified and staged once; the unified candidates and
    every path's rejects are then read from the staged rows.
    """
    csv = target.stage(A.without_stored_text(A.export_rows(exports, limit=limit).drop("bad")), f"{batch_id}-csv")
    msg = target.stage(A.without_stored_text(A.arrival_rows(arrivals)), f"{batch_id}-queue")
    dlv = target.stage(A.delivery_rows(responses), f"{batch_id}-delivery")
    unified = A.unify_staged(csv, msg, dlv) \
        .withColumnRenamed("value", "value_num").withColumn("stage", F.lit(None).cast("string"))
    staged = target.stage(unified, batch_id)
    csv_rej = csv.filter(F.col("stage").isNotNull()) \
        .select("file_name", "record_no", "raw", "stage", "reason").withColumn("source", F.lit("csv")) \
        .unionByName(A.export_file_rejects(exports).withColumn("source", F.lit("csv")),
                     allowMissingColumns=True)
    msg_rej = msg.filter(F.col("stage").isNotNull()).select(
        "arrival_id", F.col("body").alias("raw"), "stage", "reason").withColumn("source", F.lit("queue"))
    dlv_rej = dlv.filter(F.col("stage").isNotNull()).groupBy("message_id").agg(
        F.min_by(F.struct("stage", "reason"), F.struct("poll_id", "position")).alias("_r")
    ).select("message_id", "_r.stage", "_r.reason").withColumn("source", F.lit("delivery"))
    rejects = csv_rej.unionByName(msg_rej, allowMissingColumns=True) \
        .unionByName(dlv_rej, allowMissingColumns=True)
    classified = csv.select("stage").unionByName(msg.select("stage")).unionByName(dlv.select("stage"))
    return target.store_batch(staged, ["arrival_order"], batch_id, "all", rejects, classified)


def replay_polls(target: IngestTarget, responses: DataFrame, poll_groups: int = 1) -> DataFrame:
    """Apply deliveries to the store in poll order, ``poll_groups`` consecutive groups of polls.

    Each group is one insert-if-absent batch. The final store equals a single
    first-wins load of everything, whatever the grouping.
    """
    polls = responses.select("poll_id")
    if poll_groups <= 1:
        ingest_deliveries(target, responses, input_id("replay", responses))
    else:
        bounds = polls.agg(F.percentile_approx("poll_id", [i / poll_groups for i in range(1, poll_groups)])
                           .alias("q")).first()["q"]
        edges = [None, *sorted(set(bounds)), None]
        for i in range(len(edges) - 1):
            lo, hi = edges[i], edges[i + 1]
            part = responses
            if lo is not None:
                part = part.filter(F.col("poll_id") > lo)
            if hi is not None:
                part = part.filter(F.col("poll_id") <= hi)
            ingest_deliveries(target, part, input_id("replay", part))
    return target.store.read().select(*STORED_COLUMNS)


def csv_publish(exports: DataFrame, publish_time, limit: int = BREAKER_LIMIT) -> DataFrame:
    """The publish bodies a producer sends for every export file: file_name, record_no, body.

    Fields are trimmed, a blank host becomes the producer's host, the
    timestamp becomes ``publish_time``, and records are published up to the
    breaker's cut unless malformed or missing metric_name, uuid or value.
    Value text is not checked here.
    """
    rows = A.export_rows(exports, limit=limit, time_mode=A.TIME_INGEST, ingest_time=publish_time)
    sent = rows.filter(F.col("stage").isNull() | (F.col("stage") == A.STAGE_CONVERT))
    from fleetscope.sources.messages import encode_body
    body = encode_body({f: F.col(f) for f in A.message_fields()})
    return sent.select("file_name", "record_no", body.alias("body"))
