"""Runnable jobs: each takes a SparkSession and a folder of the project's tables.

The folder holds ``gpu_metrics``, ``metric_exports``, ``queue_messages``,
``consume_responses`` and ``lookup_requests`` as ``<name>.parquet``. Every job
reads whole tables and returns a DataFrame; jobs that store data write under
a fresh folder of the session's shared work folder (``spark.checkpoint.dir``)
and return what they wrote, read back.

Lookups and reports have defaults for what they show: see the constants below.
"""

from __future__ import annotations

import zlib

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import clean
from fleetscope.operators.convert import convert_typed as _convert_typed
from fleetscope.operators.dedup import first_wins
from fleetscope.operators.snapshots import SnapshotStore
from fleetscope.operators.store import ReadingStore
from fleetscope.plans import arrivals as A
from fleetscope.plans import fleet, history, ingest, lookups, recovery, reports, stats, summaries
from fleetscope.schema import CSV_REQUIRED, LOOKUP_CAP, MESSAGE_FIELDS
from fleetscope.session import materialize, new_work_dir
from fleetscope.sources import csv_export, deliveries, messages
from fleetscope.sources import tables as T

# The moment stall_alerts reports on unless told otherwise.
ALERT_CHECK_TIME = "2026-05-10T12:00:00Z"

# What a lookup shows unless told otherwise: a device that reports all the time, and two weeks of it.
SHOWN_DEVICE = "GPU-5e1f0c2a-7b3d-4c9e-a1f2-0d6b8e4c3a90"
SHOWN_START, SHOWN_END = "2026-05-04T00:00:00Z", "2026-05-18T00:00:00Z"

# How long a device must be silent to be reported.
OUTAGE_SECONDS = 24 * 3600.0

# How much older than its arrival a reading must be to count as late.
LATE_LAG_SECONDS = 3600.0


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)


# -- CSV exports ------------------------------------------------------------

def csv_scan(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every well-formed data record of every readable export file, as strings.

    Files that cannot be read (empty, or missing a required column) are
    reported with their reason in ``<out_dir>/failed_files``.
    """
    exports = T.metric_exports(spark, tables_dir)
    out = out_dir or new_work_dir(spark, "csv-scan")
    csv_export.file_failures(exports).write.mode("errorifexists").parquet(f"{out}/failed_files")
    return csv_export.csv_scan(exports)


def csv_malformed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structurally bad records of readable export files."""
    return csv_export.malformed_records(T.metric_exports(spark, tables_dir))


def export_file_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-file validation of every export: status, missing column, record counts."""
    return csv_export.export_file_check(T.metric_exports(spark, tables_dir))


def _well_formed(spark, tables_dir) -> DataFrame:
    recs = csv_export.export_records(T.metric_exports(spark, tables_dir))
    return recs.filter(F.col("malformed").isNull())


def normalize_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed records with message field names."""
    recs = _well_formed(spark, tables_dir).select("file_name", "record_no", *CSV_REQUIRED)
    return clean.normalize_rows(recs)


def resolve_hostname(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repaired host name of every well-formed record."""
    recs = _well_formed(spark, tables_dir)
    return recs.select("file_name", "record_no",
                       clean.resolved_hostname(F.col("Hostname"), F.col("producer_host")).alias("hostname"))


def stamp_ingest_time(spark: SparkSession, tables_dir: str, ingest_time=None) -> DataFrame:
    """Every well-formed record's timestamp replaced by the ingest second."""
    recs = _well_formed(spark, tables_dir).select("file_name", "record_no", "timestamp")
    return clean.stamp_ingest_time(recs, ingest_time if ingest_time is not None else _now())


def validate_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """valid and reason (first empty required field) of every normalized record."""
    recs = normalize_rows(spark, tables_dir)
    return clean.validate_required(recs).select("file_name", "record_no", "valid", "reason")


def bad_row_breaker(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """Where each readable file stops being read, and how many records are kept and cut."""
    return stats.bad_row_breaker(T.metric_exports(spark, tables_dir), limit=limit)


def assign_message_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stable, unique message id for every well-formed record."""
    recs = _well_formed(spark, tables_dir).select("file_name", "record_no")
    return clean.assign_message_id(recs)


def quarantine_rejects(spark: SparkSession, tables_dir: str, root: str | None = None,
                       batch_id: str | None = None) -> DataFrame:
    """Every export record that cannot be stored, with stage and reason.

    The rejects, with raw text, go to the ``rejects`` table under ``root``,
    replacing that batch's partition, so a replay adds each record once.
    """
    exports = T.metric_exports(spark, tables_dir)
    batch_id = batch_id or ingest.input_id("quarantine", exports)
    target = ingest.IngestTarget(spark, root or new_work_dir(spark, "quarantine"))
    rows = A.export_rejects(exports).withColumn("source", F.lit("csv"))
    target.write_rejects(rows, batch_id)
    return target.rejects().filter(F.col("batch_id") == batch_id) \
        .select("file_name", "record_no", "stage", "reason")


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected export records counted by file, stage and reason."""
    return stats.reject_summary(T.metric_exports(spark, tables_dir))


def source_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The producer's counters per readable export file."""
    return stats.source_stats(T.metric_exports(spark, tables_dir))


def csv_publish(spark: SparkSession, tables_dir: str, publish_time=None, out_dir: str | None = None) -> DataFrame:
    """Publish bodies for every export file, written as a text folder, one JSON object per line."""
    publish_time = publish_time if publish_time is not None else _now()
    bodies = ingest.csv_publish(T.metric_exports(spark, tables_dir), publish_time)
    out = out_dir or new_work_dir(spark, "csv-publish")
    stats.source_stats(T.metric_exports(spark, tables_dir), publish_time=publish_time).write.mode("errorifexists").parquet(f"{out}/counters")
    bodies.write.mode("errorifexists").parquet(f"{out}/bodies")
    written = spark.read.parquet(f"{out}/bodies")
    messages.write_bodies(written, f"{out}/text")
    return written


def csv_ingest(spark: SparkSession, tables_dir: str, root: str | None = None,
               time_mode: str = A.TIME_SOURCE, ingest_time=None) -> DataFrame:
    """Load every export file into a store based on gpu_metrics; return the stored rows.

    With ``time_mode`` ``A.TIME_INGEST``, records are stored under ``ingest_time``
    (now, by default) instead of their own time.
    """
    if time_mode == A.TIME_INGEST and ingest_time is None:
        ingest_time = _now()
    target = ingest.IngestTarget(spark, root or new_work_dir(spark, "csv-ingest"),
                                 [T.table_path(tables_dir, "gpu_metrics")])
    exports = T.metric_exports(spark, tables_dir)
    return ingest.ingest_exports(target, exports, ingest.input_id("csv", exports), time_mode=time_mode, ingest_time=ingest_time)


def live_replay_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load the export files as live telemetry: each record is stored under the second its file was closed.

    So the records of one series in one file share a key, and only the first is stored. How many
    storable records each file loses this way is written to ``<root>/shared_keys``.
    """
    target = ingest.IngestTarget(spark, root or new_work_dir(spark, "live-replay"), [T.table_path(tables_dir, "gpu_metrics")])
    exports = T.metric_exports(spark, tables_dir)
    batch_id = ingest.input_id("live", exports)
    stored = ingest.ingest_exports(target, exports, batch_id, time_mode=A.TIME_INGEST, ingest_time=F.col("exported_at"))
    storable = A.stored_shape(spark.read.parquet(target.staging_path(batch_id)), "file_name", "record_no")
    winners = first_wins(storable, ["file_name", "record_no"]).groupBy("file_name").agg(F.count("*").alias("_first"))
    lost = storable.groupBy("file_name").agg(F.count("*").alias("storable")).join(winners, "file_name", "left") \
        .select("file_name", "storable", (F.col("storable") - F.coalesce("_first", F.lit(0))).alias("lost"))
    lost.write.mode("overwrite").parquet(f"{target.root}/shared_keys")
    return stored


# -- publish bodies -------------------------------------------------------------

def message_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admission reason and the nine string fields of every publish arrival."""
    arr = T.queue_messages(spark, tables_dir)
    return messages.message_decode(arr).select("arrival_id", "reason", *MESSAGE_FIELDS)


def convert_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed conversion of every admitted publish body, with the reason where it fails."""
    adm = messages.admitted_messages(T.queue_messages(spark, tables_dir))
    conv = _convert_typed(adm)
    return conv.select("arrival_id", "ts", F.col("value_num").alias("value"), "hostname", "gpu_id",
                       "metric_name", "uuid", "reason")


def message_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Admit, land, convert and store publish bodies; return the stored rows."""
    target = ingest.IngestTarget(spark, root or new_work_dir(spark, "message-ingest"),
                                 [T.table_path(tables_dir, "gpu_metrics")])
    arrivals = T.queue_messages(spark, tables_dir)
    return ingest.ingest_arrivals(target, arrivals, ingest.input_id("queue", arrivals))


def late_arrivals(spark: SparkSession, tables_dir: str, lag_seconds: float = LATE_LAG_SECONDS) -> DataFrame:
    """Publish bodies whose reading is older than the lag on arrival, and whether their key is new."""
    return fleet.late_arrivals(T.queue_messages(spark, tables_dir), T.gpu_metrics(spark, tables_dir),
                               lag_seconds)


def stall_alerts(spark: SparkSession, tables_dir: str, now=ALERT_CHECK_TIME) -> DataFrame:
    """Each producer's alert states at ``now``."""
    return stats.stall_alerts(T.queue_messages(spark, tables_dir), now)


def message_encode(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored readings as JSON messages, also written one per line to a text folder."""
    enc = messages.message_encode(T.gpu_metrics(spark, tables_dir))
    out = out_dir or new_work_dir(spark, "message-encode")
    enc.write.mode("errorifexists").parquet(f"{out}/bodies")
    written = spark.read.parquet(f"{out}/bodies")
    messages.write_bodies(written, f"{out}/text")
    return written


# -- deliveries -------------------------------------------------------------------

def delivery_unnest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per delivered message of every consume response."""
    d = deliveries.delivery_unnest(T.consume_responses(spark, tables_dir))
    return d.select("poll_id", "position", "delivery_id", "lease_expires", "message_id", *MESSAGE_FIELDS)


def dedup_first_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first delivery of every reading key among convertible deliveries."""
    cand = A.delivery_candidates(T.consume_responses(spark, tables_dir))
    firsts = first_wins(cand.select("ts", "hostname", "gpu_id", "metric_name", "value", "uuid",
                                    "message_id", "poll_id", "position"), ["poll_id", "position"])
    return firsts


def insert_if_absent(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Append convertible deliveries whose key gpu_metrics lacks; return the appended rows."""
    store = ReadingStore(spark, root or new_work_dir(spark, "insert-if-absent"),
                         [T.table_path(tables_dir, "gpu_metrics")])
    responses = T.consume_responses(spark, tables_dir)
    return store.insert_if_absent(materialize(A.delivery_candidates(responses), "candidates"), ["poll_id", "position"], ingest.input_id("deliveries", responses))


def delivery_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Collector job over every consume response; return the stored rows."""
    target = ingest.IngestTarget(spark, root or new_work_dir(spark, "delivery-ingest"),
                                 [T.table_path(tables_dir, "gpu_metrics")])
    responses = T.consume_responses(spark, tables_dir)
    return ingest.ingest_deliveries(target, responses, ingest.input_id("delivery", responses))


def outage_backfill(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store the readings that only failed database writes held; return the rows stored.

    Totals of messages and writes are written to ``<root>/write_totals``.
    """
    root = (root or new_work_dir(spark, "outage-backfill")).rstrip("/")
    store = ReadingStore(spark, f"{root}/gpu_metrics", [T.table_path(tables_dir, "gpu_metrics")])
    lost, totals = recovery.lost_readings(T.consume_responses(spark, tables_dir), T.poll_writes(spark, tables_dir))
    totals.write.mode("overwrite").parquet(f"{root}/write_totals")
    return store.insert_if_absent(materialize(lost, "candidates"), ["poll_id", "position"], "backfill")


def store_compact(spark: SparkSession, tables_dir: str, root: str | None = None, batches: int = 8) -> DataFrame:
    """Load gpu_metrics and the deliveries, the latter in many small batches, then compact the store and return all of it.

    The folders, files and bytes before and after are written to ``<root>/compactions``.
    """
    root = (root or new_work_dir(spark, "store-compact")).rstrip("/")
    store = SnapshotStore(spark, f"{root}/gpu_metrics")
    store.insert(T.gpu_metrics(spark, tables_dir).withColumn("_pos", F.monotonically_increasing_id()), ["_pos"])
    delivered = materialize(A.delivery_candidates(T.consume_responses(spark, tables_dir)), "deliveries")
    bounds = delivered.agg(F.percentile_approx("poll_id", [k / batches for k in range(1, batches)])).first()[0] or []
    edges = [None, *sorted(set(bounds)), None]
    for low, high in zip(edges, edges[1:]):
        part = delivered if low is None else delivered.filter(F.col("poll_id") > low)
        store.insert(part if high is None else part.filter(F.col("poll_id") <= high), ["poll_id", "position"])
    report = store.compact()
    spark.createDataFrame([report]).write.mode("append").parquet(f"{root}/compactions")
    return store.read()


def ordered_batch_replay(spark: SparkSession, tables_dir: str, poll_groups: int = 4,
                         root: str | None = None) -> DataFrame:
    """The store after applying the polls in order, group by group."""
    target = ingest.IngestTarget(spark, root or new_work_dir(spark, "ordered-replay"),
                                 [T.table_path(tables_dir, "gpu_metrics")])
    return ingest.replay_polls(target, T.consume_responses(spark, tables_dir), poll_groups)


def load_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collector's counters over all deliveries."""
    return stats.load_stats(T.consume_responses(spark, tables_dir))


def delivery_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published, acked, redelivered, dropped and pending totals."""
    return stats.delivery_reconcile(T.consume_responses(spark, tables_dir))


def poison_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered messages that never convert."""
    return stats.poison_messages(T.consume_responses(spark, tables_dir))


def redelivery_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery gaps of redelivered messages."""
    return stats.redelivery_gaps(T.consume_responses(spark, tables_dir))


def key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading keys delivered with conflicting content, and the version kept."""
    return fleet.key_conflicts(T.consume_responses(spark, tables_dir), T.gpu_metrics(spark, tables_dir))


def unified_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load all three arrival paths under one earliest-arrival rule; return the stored rows."""
    target = ingest.IngestTarget(spark, root or new_work_dir(spark, "unified-ingest"),
                                 [T.table_path(tables_dir, "gpu_metrics")])
    inputs = [T.metric_exports(spark, tables_dir), T.queue_messages(spark, tables_dir), T.consume_responses(spark, tables_dir)]
    batch_id = "-".join(ingest.input_id(name, rows) for name, rows in zip(("csv", "queue", "delivery"), inputs))
    return ingest.ingest_all(target, *inputs, batch_id)


def ingest_then_serve(spark: SparkSession, tables_dir: str, cap: int = LOOKUP_CAP, root: str | None = None) -> DataFrame:
    """Load all three arrival paths into one store, then answer every logged lookup from that store.

    Known devices come from the device list in ``<root>/devices``, which starts with those of
    gpu_metrics and gains those of the new rows. Also written: the ordered list
    (``<root>/listing``) and each answer's ranked entries (``<root>/entries``).
    """
    root = (root or new_work_dir(spark, "ingest-then-serve")).rstrip("/")
    devices = f"{root}/devices"
    lookups.write_inventory(lookups.gpu_inventory(T.gpu_metrics(spark, tables_dir)), devices)
    known = lookups.update_inventory(devices, unified_ingest(spark, tables_dir, root))
    lookups.list_gpus(known).write.mode("overwrite").parquet(f"{root}/listing")

    stored = ReadingStore(spark, f"{root}/gpu_metrics", [T.table_path(tables_dir, "gpu_metrics")]).read()
    requests = T.lookup_requests(spark, tables_dir)
    statuses = materialize(lookups.request_status(requests, stored, inventory=known), "lookup-statuses")
    lookups.telemetry_batch(requests, stored, cap, statuses=statuses).write.mode("overwrite").parquet(f"{root}/entries")
    return lookups.served_answers(statuses, spark.read.parquet(f"{root}/entries"))


# -- stored readings and lookups ------------------------------------------------------

def telemetry_range(spark: SparkSession, tables_dir: str, device_id: str = SHOWN_DEVICE,
                    start=SHOWN_START, end=SHOWN_END) -> DataFrame:
    """One device's readings in an inclusive window, as lookup entries."""
    return lookups.telemetry_range(T.gpu_metrics(spark, tables_dir), device_id, start, end)


def get_telemetry(spark: SparkSession, tables_dir: str, device_id: str = SHOWN_DEVICE,
                  start=None, end=None, cap: int = LOOKUP_CAP) -> DataFrame:
    """One device's readings in an inclusive window (by default, all of them), oldest first, capped."""
    return lookups.get_telemetry(T.gpu_metrics(spark, tables_dir), device_id, start, end, cap)


def store_lookup_pruning(spark: SparkSession, tables_dir: str, device_id: str = SHOWN_DEVICE,
                         start="2026-05-10T12:00:00Z", end="2026-05-12T12:00:00Z", cap: int = LOOKUP_CAP,
                         root: str | None = None) -> DataFrame:
    """Load gpu_metrics and every export file into one store, and look up one device's window there.

    The store is partitioned by day and sorted by device and time. The files and
    bytes that the lookup reads, and those of the whole store, are added to
    ``<root>/lookup_scans``.
    """
    target = ingest.IngestTarget(spark, root or new_work_dir(spark, "store-lookup"))
    readings = T.gpu_metrics(spark, tables_dir).withColumn("_pos", F.monotonically_increasing_id())
    target.store.load(readings, ["_pos"], "initial-load")
    exports = T.metric_exports(spark, tables_dir)
    ingest.ingest_exports(target, exports, ingest.input_id("csv", exports))
    stored = target.store.appended()
    lookups.scan_report(stored, start, end).write.mode("append").parquet(f"{target.root}/lookup_scans")
    return lookups.get_telemetry(stored, device_id, start, end, cap)


def resolve_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged lookup with its bounds resolved and 400s flagged."""
    return lookups.resolve_requests(T.lookup_requests(spark, tables_dir))


def gpu_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each requested id has any stored reading."""
    return lookups.gpu_exists(T.lookup_requests(spark, tables_dir), T.gpu_metrics(spark, tables_dir))


def _known_devices(spark: SparkSession, path: str | None) -> DataFrame | None:
    """The device list kept at ``path``, as ``gpu_inventory_build`` writes it; without one, lookups scan all readings for known devices."""
    return lookups.read_inventory(spark, path) if path else None


def telemetry_batch(spark: SparkSession, tables_dir: str, cap: int = LOOKUP_CAP, devices: str | None = None) -> DataFrame:
    """The ranked readings of every valid logged lookup; ``devices`` is the path of a device list."""
    return lookups.telemetry_batch(T.lookup_requests(spark, tables_dir), T.gpu_metrics(spark, tables_dir), cap,
                                   inventory=_known_devices(spark, devices))


def telemetry_envelope(spark: SparkSession, tables_dir: str, cap: int = LOOKUP_CAP,
                       out_dir: str | None = None, devices: str | None = None) -> DataFrame:
    """The response envelope of every logged lookup; the JSON form is written alongside."""
    env = lookups.telemetry_envelope(T.lookup_requests(spark, tables_dir), T.gpu_metrics(spark, tables_dir), cap,
                                     _known_devices(spark, devices))
    out = out_dir or new_work_dir(spark, "telemetry-envelope")
    env.write.mode("errorifexists").parquet(f"{out}/envelopes")
    written = spark.read.parquet(f"{out}/envelopes")
    lookups.envelope_json(written).write.mode("errorifexists").parquet(f"{out}/json")
    return written


def answer_lookups(spark: SparkSession, tables_dir: str, cap: int = LOOKUP_CAP,
                   out_dir: str | None = None, devices: str | None = None) -> DataFrame:
    """Status and capped count of every logged lookup; entries and totals are written alongside."""
    req = T.lookup_requests(spark, tables_dir)
    readings = T.gpu_metrics(spark, tables_dir)
    out = out_dir or new_work_dir(spark, "answer-lookups")
    env = lookups.telemetry_envelope(req, readings, cap, _known_devices(spark, devices))
    env.write.mode("errorifexists").parquet(f"{out}/envelopes")
    written = spark.read.parquet(f"{out}/envelopes")
    lookups.request_stats(written).write.mode("errorifexists").parquet(f"{out}/totals")
    return written.select("request_id", "id", "status", "count")


def latest_values_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every logged lookup, the newest value of each of the device's metrics when the request arrived."""
    return history.latest_values(T.lookup_requests(spark, tables_dir), T.gpu_metrics(spark, tables_dir))


def device_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stay of every device in a host's slot."""
    return history.device_history(T.gpu_metrics(spark, tables_dir))


def readings_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per device and instant, with a column per metric."""
    return reports.readings_wide(T.gpu_metrics(spark, tables_dir))


def energy_use(spark: SparkSession, tables_dir: str, max_hold: float = 3600.0) -> DataFrame:
    """Energy that each device used per day."""
    return reports.energy_use(T.gpu_metrics(spark, tables_dir), max_hold)


def straggler_gpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's daily level of every metric, compared with the devices of its model."""
    return reports.straggler_gpus(T.gpu_metrics(spark, tables_dir))


def request_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals over all logged lookups."""
    ans = lookups.request_status(T.lookup_requests(spark, tables_dir), T.gpu_metrics(spark, tables_dir))
    return lookups.request_stats(ans)


def list_gpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The device list in host and GPU order."""
    return lookups.list_gpus(T.gpu_metrics(spark, tables_dir))


def gpu_inventory_build(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Build and publish the device list table; return it."""
    inv = lookups.gpu_inventory(T.gpu_metrics(spark, tables_dir))
    return lookups.write_inventory(inv, path or new_work_dir(spark, "gpu-inventory"))


def uuid_host_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """uuids seen on more than one host."""
    return fleet.uuid_host_moves(T.gpu_metrics(spark, tables_dir))


def slot_uuid_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host GPU slots that reported more than one uuid."""
    return fleet.slot_uuid_changes(T.gpu_metrics(spark, tables_dir))


def approx_gpu_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct devices per model and metric."""
    return fleet.approx_gpu_count(T.gpu_metrics(spark, tables_dir))


def approx_active_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct series per host and day."""
    return fleet.approx_active_series(T.gpu_metrics(spark, tables_dir))


def device_outages(spark: SparkSession, tables_dir: str, gap_seconds: float = OUTAGE_SECONDS) -> DataFrame:
    """When each device stopped reporting, and for how long."""
    return summaries.device_outages(T.gpu_metrics(spark, tables_dir), gap_seconds)


def hourly_rollup(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Hourly summaries of the stored readings, kept right while deliveries add late ones.

    The summary table lies in ``<root>/hourly``. It is built from the store, and
    after the deliveries are loaded, only the hours they fall in are written anew.
    """
    target = ingest.IngestTarget(spark, root or new_work_dir(spark, "hourly"),
                                 [T.table_path(tables_dir, "gpu_metrics")])
    path = f"{target.root}/hourly"
    summaries.write_hours(summaries.hourly_summary(target.store.read()), path)
    responses = T.consume_responses(spark, tables_dir)
    new = ingest.ingest_deliveries(target, responses, ingest.input_id("delivery", responses))
    summaries.update_hours(new, target.store.read(), path)
    return summaries.read_hours(spark, path)


def ingest_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per arrival path: read, rejected, storable, new keys, redelivered, dropped, pending."""
    return stats.ingest_health(T.metric_exports(spark, tables_dir), T.queue_messages(spark, tables_dir),
                               T.consume_responses(spark, tables_dir), T.gpu_metrics(spark, tables_dir))


def jdbc_io(spark: SparkSession, tables_dir: str, url: str | None = None) -> DataFrame:
    """Append gpu_metrics rows a database table lacks, then read the table back in parallel."""
    from fleetscope.sources import jdbc
    return jdbc.sync_and_read(spark, T.gpu_metrics(spark, tables_dir), url=url)




def table_create(spark: SparkSession, tables_dir: str, root: str | None = None,
                 name: str | None = None) -> DataFrame:
    """Create the readings table (idempotently) and load gpu_metrics into it; return it.

    The table is registered in the catalog, partitioned by day and laid out
    for lookups by device and time; the load is an insert-if-absent, so
    running it again adds nothing. Each tables folder has a table of its own,
    unless ``name`` is given. A table that exists keeps its location.
    """
    from fleetscope.operators.store import create_table

    name = name or f"gpu_metrics_{zlib.crc32(tables_dir.rstrip('/').encode()):08x}"
    location = root or new_work_dir(spark, "table-create")
    if spark.catalog.tableExists(name):
        known = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter("col_name = 'Location'").first()["data_type"]
        if root is not None and not known.rstrip("/").endswith(root.split(":", 1)[-1].rstrip("/")):
            raise ValueError(f"table {name} lies in {known}, not in {root}")
        location = known
    create_table(spark, name, location)
    store = ReadingStore(spark, location)
    readings = T.gpu_metrics(spark, tables_dir).withColumn("_pos", F.monotonically_increasing_id())
    store.load(readings, ["_pos"], "initial-load")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.sql(f"REFRESH TABLE {name}")
    return spark.table(name).select(*[c for c in spark.table(name).columns
                                      if c not in ("batch_id", "ts_date")])


# -- streams, run until every present input is taken in ---------------------------

def _stream_root(spark: SparkSession, purpose: str) -> str:
    return new_work_dir(spark, purpose)


def stream_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Export files ingested as a stream; the rows the stream stored."""
    from fleetscope.streaming import jobs as S
    return S.stream_ingest(spark, tables_dir, root or _stream_root(spark, "stream-ingest"))


def stream_csv_publish(spark: SparkSession, tables_dir: str, publish_time=None,
                       root: str | None = None) -> DataFrame:
    """Export files published as a stream; every body written."""
    from fleetscope.streaming import jobs as S
    return S.stream_csv_publish(spark, tables_dir, root or _stream_root(spark, "stream-publish"),
                                publish_time if publish_time is not None else _now())


def stream_message_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish bodies ingested as a stream; the rows the stream stored."""
    from fleetscope.streaming import jobs as S
    return S.stream_message_ingest(spark, tables_dir, root or _stream_root(spark, "stream-messages"))


def stream_dedup(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """First arrival of every new key across the publish stream, with its arrival_id."""
    from fleetscope.streaming import jobs as S
    return S.stream_dedup(spark, tables_dir, root or _stream_root(spark, "stream-dedup"))


def stream_reject_quarantine(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish arrivals that cannot be stored, quarantined as a stream."""
    from fleetscope.streaming import jobs as S
    return S.stream_reject_quarantine(spark, tables_dir, root or _stream_root(spark, "stream-rejects"))


def stream_stall_alerts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Producer alert states per minute, kept from the arrival stream."""
    from fleetscope.streaming import jobs as S
    return S.stream_stall_alerts(spark, tables_dir, root or _stream_root(spark, "stream-alerts"))


def stream_delivery_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Deliveries ingested as a stream; the rows the stream stored."""
    from fleetscope.streaming import jobs as S
    return S.stream_delivery_ingest(spark, tables_dir, root or _stream_root(spark, "stream-deliveries"))


def stream_unified_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """All three arrival paths as concurrent streams into one store; the rows they stored."""
    from fleetscope.streaming import jobs as S
    return S.stream_unified_ingest(spark, tables_dir, root or _stream_root(spark, "stream-unified"))


def stream_metrics(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Consumed, rejected and written totals of the delivery stream."""
    from fleetscope.streaming import jobs as S
    return S.stream_metrics(spark, tables_dir, root or _stream_root(spark, "stream-metrics"))


def stream_gpu_inventory(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The device list kept current from the stream of stored rows."""
    from fleetscope.streaming import jobs as S
    return S.stream_gpu_inventory(spark, tables_dir, root or _stream_root(spark, "stream-inventory"))


def stream_lookup_answers(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Lookup requests answered as a stream."""
    from fleetscope.streaming import jobs as S
    return S.stream_lookup_answers(spark, tables_dir, root or _stream_root(spark, "stream-lookups"))


__all__ = [n for n in dir() if not n.startswith("_")]
