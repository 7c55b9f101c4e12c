"""Insert-if-absent, first-wins, replays and streams, on made-up readings and real tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from fleetscope import jobs
from fleetscope.operators.dedup import first_wins
from fleetscope.operators.store import ReadingStore
from fleetscope.plans import ingest
from fleetscope.schema import KEY
from tests.helpers import norm_rows, spark_rows

T = dt.datetime(2026, 5, 4, 12, 0, 0)
SCHEMA = ("ts timestamp, hostname string, gpu_id string, metric_name string, value double, device string, "
          "uuid string, model_name string, labels_raw string, message_id string, pos bigint")


def reading(pos, ts=T, host="h", gpu="0", metric="m", value=1.0, uuid="GPU-1"):
    return (ts, host, gpu, metric, value, "nvidia0", uuid, "H100", "", f"m{pos}", pos)


def test_first_wins_keeps_lowest_position(spark):
    rows = [reading(3, value=3.0), reading(1, value=1.0, uuid="GPU-2"), reading(2, value=2.0),
            reading(4, gpu=""), reading(5, gpu="")]
    out = first_wins(spark.createDataFrame(rows, SCHEMA), ["pos"]).collect()
    by_gpu = {r.gpu_id: r for r in out}
    assert len(out) == 2 and by_gpu["0"].value == 1.0 and by_gpu["0"].uuid == "GPU-2" and by_gpu[""].pos == 4


def test_insert_if_absent_is_idempotent(spark, workdir):
    base_rows = [reading(0, value=9.0)]
    base = os.path.join(workdir, "base")
    spark.createDataFrame(base_rows, SCHEMA).drop("pos").write.parquet(base)
    store = ReadingStore(spark, os.path.join(workdir, "store"), [base]).create()
    one_instant_two_offsets = T + dt.timedelta(hours=1)
    batch = spark.createDataFrame([
        reading(1, value=1.0),                                   # key already stored: skipped
        reading(2, ts=T + dt.timedelta(days=3)),                  # late and new: stored
        reading(3, ts=one_instant_two_offsets, value=3.0),
        reading(4, ts=one_instant_two_offsets, value=4.0),        # same key later: skipped
        reading(5, ts=T - dt.timedelta(days=30), gpu="7"),        # far older than the rest: stored
    ], SCHEMA)
    got = store.insert_if_absent(batch, ["pos"], "b1").collect()
    assert sorted(r.message_id for r in got) == ["m2", "m3", "m5"]
    again = store.insert_if_absent(batch, ["pos"], "b1").count()
    replay = store.insert_if_absent(batch, ["pos"], "b2").count()
    assert again == 0 and replay == 0
    everything = store.read().collect()
    assert len(everything) == 4 and {r.value for r in everything if r.ts == T} == {9.0}
    assert store.insert_if_absent(batch.limit(0), ["pos"], "empty").count() == 0


def test_insert_if_absent_job_matches_dedup_minus_store(spark, small_tables, workdir):
    appended = jobs.insert_if_absent(spark, small_tables, root=os.path.join(workdir, "s"))
    firsts = jobs.dedup_first_wins(spark, small_tables)
    stored = spark.read.parquet(os.path.join(small_tables, "gpu_metrics.parquet"))
    expected = firsts.join(stored.select(*KEY), KEY, "left_anti")
    assert sorted(r.message_id for r in appended.collect()) == sorted(r.message_id for r in expected.collect())


def test_ordered_replay_equals_single_load(spark, small_tables, workdir):
    a = jobs.ordered_batch_replay(spark, small_tables, poll_groups=5, root=os.path.join(workdir, "a"))
    b = jobs.ordered_batch_replay(spark, small_tables, poll_groups=1, root=os.path.join(workdir, "b"))
    assert norm_rows(spark_rows(a)) == norm_rows(spark_rows(b))


def test_csv_ingest_twice_stores_nothing_more(spark, small_tables, workdir):
    root = os.path.join(workdir, "ingest")
    first = jobs.csv_ingest(spark, small_tables, root=root).count()
    target = ingest.IngestTarget(spark, root, [os.path.join(small_tables, "gpu_metrics.parquet")])
    exports = spark.read.parquet(os.path.join(small_tables, "metric_exports.parquet"))
    second = ingest.ingest_exports(target, exports, "csv-again").count()
    assert first > 0 and second == 0
    batches = target.batches().collect()
    assert len({b.batch_id for b in batches} - {"csv-again"}) == 1 and all(b.success for b in batches)
    for b in batches:
        # Every record read is stored, a duplicate of a stored or earlier key, or rejected.
        assert b.read == b.stored + b.duplicates + b.rejected
    rejects = target.rejects().filter(F.col("batch_id") != "csv-again")
    assert rejects.count() == jobs.reject_summary(spark, small_tables).agg(F.sum("records")).first()[0]


def split_table(spark, src, dst, key, parts):
    """Write a table as several parquet files, one per range of ``key``, for streaming in batches."""
    df = spark.read.parquet(src)
    os.makedirs(dst, exist_ok=True)
    bounds = df.approxQuantile(key, [i / parts for i in range(1, parts)], 0.0) if parts > 1 else []
    edges = [None, *bounds, None]
    for i in range(len(edges) - 1):
        part = df
        if edges[i] is not None:
            part = part.filter(F.col(key) > edges[i])
        if edges[i + 1] is not None:
            part = part.filter(F.col(key) <= edges[i + 1])
        part.coalesce(1).write.parquet(os.path.join(dst, f"part-{i:03d}"))
        # File streams take files in modification order; keep the parts in key order.
    return dst


def stream_copy(spark, tables, workdir, name, key, parts):
    folder = os.path.join(workdir, f"{name}-parts")
    split_table(spark, os.path.join(tables, f"{name}.parquet"), folder, key, parts)
    flat = os.path.join(workdir, f"{name}-flat")
    os.makedirs(flat, exist_ok=True)
    k = 0
    for d in sorted(os.listdir(folder)):
        for f in sorted(os.listdir(os.path.join(folder, d))):
            if f.endswith(".parquet"):
                os.link(os.path.join(folder, d, f), os.path.join(flat, f"{k:04d}.parquet"))
                os.utime(os.path.join(flat, f"{k:04d}.parquet"), (1_700_000_000 + k, 1_700_000_000 + k))
                k += 1
    return flat


def test_stall_alerts_at_a_minute_match_the_minute_grid(spark, small_tables):
    from fleetscope.plans import stats
    arrivals = spark.read.parquet(os.path.join(small_tables, "queue_messages.parquet"))
    at = "2026-05-10T12:00:00Z"
    point = {r.producer: tuple(r)[1:] for r in stats.stall_alerts(arrivals, at).collect()}
    grid = stats.stall_alerts_by_minute(arrivals).filter(F.col("minute") == F.lit(at).cast("timestamp"))
    assert {r.producer: tuple(r)[2:] for r in grid.collect()} == point
