"""Lookups over the stored readings: device list, one device's window, and tables of requests.

A single lookup is a filter on bare ``uuid`` and ``ts`` columns, so both reach
the parquet scan as pushed filters, followed by an ordered limit, which plans
as a per-partition top-k (``TakeOrderedAndProject``) with no full sort.

A table of requests is answered in one job, without joining a request to
every reading in its window (a request over a busy device's whole history
would otherwise pull all of that device's rows before the cap):

1. requests are checked the way the API checks them (400, then 404, else 200);
2. the readings of requested devices, inside the span their requests cover,
   get a rank within their device, oldest first. The rank is a two-level
   count: readings per (device, time bucket), a running sum over a device's
   buckets, and a row number inside each bucket, so no task holds a whole
   device;
3. the bounds of the requests' windows stand on the same time line, so the same
   count gives each window its rank range (lo, hi]: the rows before its start and
   the rows up to its end. Requests are never joined with readings for this;
4. the count is ``min(hi - lo, cap)``, and the rows are fetched by an
   equi-join on (device, rank) for ranks lo+1 .. lo+cap, so at most ``cap``
   rows per request are ever produced, and a hot device's rows are spread by
   rank over the whole cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.parse import format_rfc3339, parse_rfc3339
from fleetscope.schema import ENTRY_COLUMNS, LOOKUP_CAP
from fleetscope.session import materialize

# Order of a device's readings: oldest first, ties broken on the rest of the key.
ENTRY_ORDER = ["ts", "hostname", "gpu_id", "metric_name"]

ENTRY_ARRAY_TYPE = ("array<struct<timestamp:timestamp,metric_name:string,value:double,"
                    "hostname:string,gpu_id:string,model_name:string>>")

STATUS_OK = 200
STATUS_BAD_REQUEST = 400
STATUS_NOT_FOUND = 404


def _entries(readings: DataFrame) -> DataFrame:
    return readings.select(F.col("ts").alias("timestamp"), "metric_name", "value",
                           "hostname", "gpu_id", "model_name")


def _window(readings: DataFrame, device_id, start, end) -> DataFrame:
    """Rows of one device in [start, end]; on a day-partitioned store the days are pruned too.

    A bound that is None leaves its side open.
    """
    rows = readings.filter(F.col("uuid") == F.lit(device_id))
    # A ts range does not prune ts_date folders by itself; say it in days as well.
    by_day = "ts_date" in readings.columns
    if start is not None:
        lo = F.lit(start).cast("timestamp")
        rows = rows.filter((F.col("ts") >= lo) & (F.col("ts_date") >= F.to_date(lo) if by_day else F.lit(True)))
    if end is not None:
        hi = F.lit(end).cast("timestamp")
        rows = rows.filter((F.col("ts") <= hi) & (F.col("ts_date") <= F.to_date(hi) if by_day else F.lit(True)))
    return rows


def scan_report(stored: DataFrame, start, end) -> DataFrame:
    """Files and bytes of a day-partitioned store, in all and in the days that a lookup of [start, end] reads."""
    files = stored.select("ts_date", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")).distinct()
    read = F.col("ts_date").between(F.to_date(F.lit(start).cast("timestamp")), F.to_date(F.lit(end).cast("timestamp")))
    return files.agg(F.count_if(read).alias("files_read"), F.sum(F.when(read, F.col("bytes"))).alias("bytes_read"),
                     F.count("*").alias("files"), F.sum("bytes").alias("bytes"))


def telemetry_range(readings: DataFrame, device_id: str, start, end) -> DataFrame:
    """One device's readings with start <= ts <= end, as lookup entries; no order, no cap."""
    return _entries(_window(readings, device_id, start, end))


def get_telemetry(readings: DataFrame, device_id: str, start, end, cap: int = LOOKUP_CAP) -> DataFrame:
    """One device's readings in [start, end], oldest first, at most ``cap`` rows."""
    rows = _window(readings, device_id, start, end) \
        .orderBy(*[F.col(c).asc() for c in ENTRY_ORDER]).limit(cap)
    return _entries(rows)


def gpu_exists_flag(ids: DataFrame, readings: DataFrame, id_col: str = "id",
                    inventory: DataFrame | None = None) -> DataFrame:
    """``ids`` plus ``exists``: whether any stored reading has that uuid exactly.

    With a current device list (``inventory``, as gpu_inventory_build writes
    it) the probe reads that fleet-sized table instead of the readings.
    """
    if inventory is not None:
        known = inventory.select(F.col("id").alias("_uuid")).distinct()
    else:
        known = readings.select(F.col("uuid").alias("_uuid")).distinct()
    return ids.join(known, ids[id_col] == known["_uuid"], "left") \
        .withColumn("exists", F.col("_uuid").isNotNull()).drop("_uuid")


def gpu_exists(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """One row per distinct requested id: ``id`` and ``exists``."""
    ids = requests.select("id").distinct()
    return gpu_exists_flag(ids, readings).select("id", "exists")


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Fill default bounds (now - 1 h, now; now = received_at), parse them, flag 400s.

    Columns: request_id, id, start, end, status (400 or null when still valid).
    """
    now = F.col("received_at")
    start = F.when(F.col("start_time") == "", now - F.expr("INTERVAL 1 HOUR")) \
        .otherwise(parse_rfc3339(F.col("start_time")))
    end = F.when(F.col("end_time") == "", now).otherwise(parse_rfc3339(F.col("end_time")))
    out = requests.select("request_id", "id", start.alias("start"), end.alias("end"))
    bad = (
        (F.col("id") == "")
        | F.col("start").isNull()
        | F.col("end").isNull()
        | (F.col("start") > F.col("end"))
    )
    return out.withColumn("status", F.when(bad, F.lit(STATUS_BAD_REQUEST)).cast("int"))


def request_status(requests: DataFrame, readings: DataFrame,
                   inventory: DataFrame | None = None) -> DataFrame:
    """Resolved requests with the final status: 400, 404 for an unknown uuid, else 200."""
    resolved = resolve_requests(requests)
    flagged = gpu_exists_flag(resolved, readings, inventory=inventory)
    status = F.coalesce(
        F.col("status"),
        F.when(~F.col("exists"), F.lit(STATUS_NOT_FOUND)).otherwise(F.lit(STATUS_OK)),
    ).cast("int")
    return flagged.withColumn("status", status).drop("exists")


# Width of the time buckets the two-level rank counts in.
RANK_BUCKET_SECONDS = 3600

# Order of what shares an instant on a device's time line.
_START, _READING, _END = 0, 1, 2


def _bucket(ts: Column, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000))


def rank_ranges(statuses: DataFrame, readings: DataFrame, bucket_seconds: int = RANK_BUCKET_SECONDS):
    """Rank ranges of status-200 requests and the ranked readings they index.

    Returns ``(ranges, ranked)``: ranges has request_id, id, lo, hi (the
    request's rows are ranks lo+1 .. hi of its device); ranked has the entry
    columns plus uuid and ``device_rank``.
    """
    # Both inputs are read by several branches below; each is written once.
    ok = materialize(statuses.filter(F.col("status") == STATUS_OK)
                     .select("request_id", "id", "start", "end"), "lookup-requests")
    spans = ok.groupBy("id").agg(F.min("start").alias("_lo"), F.max("end").alias("_hi"))
    r = readings.select("uuid", "ts", "metric_name", "value", "hostname", "gpu_id", "model_name")
    inside = r.join(spans, (r["uuid"] == spans["id"]) & r["ts"].between(spans["_lo"], spans["_hi"]),
                    "left_semi").withColumn("_place", F.lit(_READING))
    # A window's start stands before the readings of its instant, its end after them.
    bounds = ok.select("request_id", F.col("id").alias("uuid"), F.inline(F.array(
        F.struct(F.col("start").alias("ts"), F.lit(_START).alias("_place")),
        F.struct(F.col("end").alias("ts"), F.lit(_END).alias("_place")))))
    line = inside.unionByName(bounds, allowMissingColumns=True) \
        .withColumn("_b", _bucket(F.col("ts"), bucket_seconds))

    is_reading = (F.col("_place") == _READING).cast("long")
    counts = line.groupBy("uuid", "_b").agg(F.sum(is_reading).alias("_n"))
    earlier = Window.partitionBy("uuid").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("uuid", "_b", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    so_far = Window.partitionBy("uuid", "_b").orderBy("ts", "_place", *ENTRY_ORDER[1:]) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = materialize(line.join(offsets, ["uuid", "_b"])
                         .withColumn("device_rank", F.col("_before") + F.sum(is_reading).over(so_far))
                         .drop("_before", "_b"), "lookup-ranked")

    ranges = ranked.filter(F.col("_place") != _READING).groupBy("request_id", F.col("uuid").alias("id")).agg(
        F.max(F.when(F.col("_place") == _START, F.col("device_rank"))).alias("lo"),
        F.max(F.when(F.col("_place") == _END, F.col("device_rank"))).alias("hi"))
    return ranges, ranked.filter(F.col("_place") == _READING).drop("_place", "request_id")


def telemetry_batch(requests: DataFrame, readings: DataFrame, cap: int = LOOKUP_CAP,
                    statuses: DataFrame | None = None,
                    bucket_seconds: int = RANK_BUCKET_SECONDS, inventory: DataFrame | None = None) -> DataFrame:
    """Ranked, capped readings of every status-200 request: request_id, rank, entry columns.

    Known devices come from ``inventory`` if given, which saves a pass over all readings; so with the other lookups below.
    """
    st = statuses if statuses is not None else request_status(requests, readings, inventory)
    ranges, ranked = rank_ranges(st, readings, bucket_seconds)
    wanted = ranges.filter(F.col("hi") > F.col("lo")).select(
        "request_id", F.col("id").alias("uuid"), "lo",
        F.explode(F.sequence(F.col("lo") + 1, F.least(F.col("hi"), F.col("lo") + cap))).alias("device_rank"),
    )
    rows = wanted.join(ranked, ["uuid", "device_rank"])
    return rows.select("request_id", (F.col("device_rank") - F.col("lo")).cast("int").alias("rank"),
                       F.col("ts").alias("timestamp"), "metric_name", "value", "hostname", "gpu_id",
                       "model_name")


def telemetry_envelope(requests: DataFrame, readings: DataFrame, cap: int = LOOKUP_CAP,
                       inventory: DataFrame | None = None) -> DataFrame:
    """One envelope per request: request_id, id, status, count, data (never null)."""
    st = materialize(request_status(requests, readings, inventory), "lookup-statuses")
    rows = telemetry_batch(requests, readings, cap, statuses=st)
    entry = F.struct(*[F.col(c) for c in ENTRY_COLUMNS])
    grouped = rows.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("rank"), entry.alias("e")))).alias("_d")
    )
    out = st.join(grouped, "request_id", "left")
    empty = F.array().cast(ENTRY_ARRAY_TYPE)
    data = F.coalesce(F.transform(F.col("_d"), lambda x: x["e"]), empty)
    count = F.when(F.col("status") == STATUS_OK, F.size(data)).cast("int")
    return out.select(
        "request_id", "id", "status", count.alias("count"),
        F.when(F.col("status") == STATUS_OK, data).otherwise(empty).alias("data"),
    )


def served_answers(statuses: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per request from its status and its capped entries: count, first_ts and last_ts, null unless the status is 200."""
    found = entries.groupBy("request_id").agg(F.count("*").cast("int").alias("_n"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    count = F.when(F.col("status") == STATUS_OK, F.coalesce("_n", F.lit(0)))
    return statuses.join(found, "request_id", "left").select("request_id", "id", "status", count.alias("count"), "first_ts", "last_ts")


def envelope_json(envelopes: DataFrame) -> DataFrame:
    """The envelope as the API's JSON text ``{id, count, data}``, with request_id and status."""
    data = F.transform("data", lambda e: e.withField("timestamp", format_rfc3339(e["timestamp"])))
    body = F.to_json(F.struct(F.col("id"), F.col("count"), data.alias("data")))
    return envelopes.select("request_id", "status", body.alias("json"))


def answer_lookups(requests: DataFrame, readings: DataFrame, cap: int = LOOKUP_CAP,
                   bucket_seconds: int = RANK_BUCKET_SECONDS, inventory: DataFrame | None = None) -> DataFrame:
    """Status and capped count of every request: request_id, id, status, count."""
    st = materialize(request_status(requests, readings, inventory), "lookup-statuses")
    ranges, _ = rank_ranges(st, readings, bucket_seconds)
    out = st.join(ranges.select("request_id", (F.col("hi") - F.col("lo")).alias("_n")), "request_id", "left")
    count = F.when(F.col("status") == STATUS_OK,
                   F.least(F.coalesce(F.col("_n"), F.lit(0)), F.lit(cap))).cast("int")
    return out.select("request_id", "id", "status", count.alias("count"))


def request_stats(answers: DataFrame) -> DataFrame:
    """Totals over answered requests: all, successful (200) and failed (any other status)."""
    return answers.agg(
        F.count(F.lit(1)).alias("requests_total"),
        F.count_if(F.col("status") == STATUS_OK).alias("requests_success"),
        F.count_if(F.col("status") != STATUS_OK).alias("requests_error"),
    )


def gpu_inventory(readings: DataFrame) -> DataFrame:
    """Distinct (uuid AS id, hostname, gpu_id, model_name) of the stored readings."""
    return readings.select(F.col("uuid").alias("id"), "hostname", "gpu_id", "model_name").distinct()


def list_gpus(readings_or_inventory: DataFrame) -> DataFrame:
    """The device list ordered by hostname, gpu_id, id, model_name in binary text order.

    Takes stored readings, or an inventory table with an ``id`` column.
    """
    inv = readings_or_inventory if "id" in readings_or_inventory.columns \
        else gpu_inventory(readings_or_inventory)
    return inv.select("id", "hostname", "gpu_id", "model_name").distinct() \
        .orderBy("hostname", "gpu_id", "id", "model_name")


def write_inventory(inventory: DataFrame, path: str) -> DataFrame:
    """Persist the device list at ``path``; a failed build leaves the previous list in place.

    The list is written to a fresh folder next to ``path`` first. Only a
    complete write is published, by one more line in the table of versions.
    """
    spark = inventory.sparkSession
    version = f"{path.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    inventory.write.mode("errorifexists").parquet(version)
    line = spark.createDataFrame([(version,)], "current string").withColumn("published_at", F.current_timestamp())
    line.coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/_versions")
    return spark.read.parquet(version)


def update_inventory(path: str, new_readings: DataFrame) -> DataFrame:
    """Publish the device list at ``path`` with the devices of ``new_readings`` added; the readings stored before aren't read."""
    listed = read_inventory(new_readings.sparkSession, path)
    return write_inventory(listed.unionByName(gpu_inventory(new_readings)).distinct(), path)


def read_inventory(spark, path: str) -> DataFrame:
    """The last published device list at ``path``."""
    versions = spark.read.parquet(f"{path.rstrip('/')}/_versions")
    return spark.read.parquet(versions.agg(F.max_by("current", "published_at")).first()[0])
