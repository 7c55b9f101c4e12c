"""The store with a log of versions, concurrent streams into it, and jobs that recover or serve its readings."""

from __future__ import annotations

import datetime as dt
import shutil
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetscope import jobs
from fleetscope.operators.snapshots import SnapshotStore
from fleetscope.plans import arrivals, history, lookups
from tests.helpers import norm_rows, spark_rows

START = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
READINGS = "ts timestamp, hostname string, gpu_id string, metric_name string, value double, device string, uuid string, model_name string, labels_raw string, message_id string, place long"


def readings(spark, numbers, place=0):
    """Made-up readings, eight an hour over several days; equal numbers give equal keys."""
    rows = [(START + dt.timedelta(hours=n // 8), "host", str(n % 8), "power", float(place), "", f"GPU-{n % 8}", "", "", f"m-{place}-{n}", place * 10_000 + n) for n in numbers]
    return spark.createDataFrame(rows, READINGS)


def stored(store):
    return {(r.ts, r.gpu_id): r.value for r in store.read().collect()}


def test_first_wins_over_many_inserts_and_a_compaction(spark, workdir):
    store = SnapshotStore(spark, workdir)
    assert store.read().count() == 0 and store.compact()["files_after"] == 0
    for place in range(4):
        new = store.insert(readings(spark, range(place * 100, place * 100 + 200), place), ["place"])
        assert new.count() == (200 if place == 0 else 100)
    before, rows = store.version(), norm_rows(spark_rows(store.read()))
    assert store.insert(readings(spark, range(0, 300), 9), ["place"]).count() == 0 and store.version() == before
    report = store.compact()
    days = {f["day"] for f in store.folders()}
    assert report["folders_after"] == len(days) < report["folders_before"] and report["files_after"] < report["files_before"]
    assert norm_rows(spark_rows(store.read())) == rows and len(rows) == 500
    assert store.insert(readings(spark, range(450, 510), 5), ["place"]).count() == 10
    one_day = store.read(first="2026-05-05", last="2026-05-05")
    assert one_day.count() == 192 and {r.ts.day for r in one_day.select("ts").distinct().collect()} <= {5, 4, 6}


@pytest.mark.parametrize("step", ["_write", "commit", "after"])
def test_a_stopped_compaction_loses_and_doubles_nothing(spark, workdir, monkeypatch, step):
    store = SnapshotStore(spark, workdir)
    for place in range(3):
        store.insert(readings(spark, range(place * 50, place * 50 + 50), place), ["place"])
    rows = norm_rows(spark_rows(store.read()))

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        if step == "after":
            commit = store.commit
            patch.setattr(store, "commit", lambda *args: commit(*args) and stop())
        else:
            patch.setattr(store, step, stop)
        with pytest.raises(KeyboardInterrupt):
            store.compact()
    again = SnapshotStore(spark, workdir)
    assert norm_rows(spark_rows(again.read())) == rows
    again.compact()
    assert norm_rows(spark_rows(again.read())) == rows


def test_writers_that_meet_at_a_commit(spark, workdir, monkeypatch):
    """Another writer commits between this writer's look at the store and its own commit."""
    store, other = SnapshotStore(spark, workdir), SnapshotStore(spark, f"{workdir}/")
    commit, waiting = store.commit, [lambda: other.commit(0, other._write(readings(spark, range(30), 1)))]

    def late(*args):
        if waiting:
            assert waiting.pop()()
        return commit(*args)

    monkeypatch.setattr(store, "commit", late)
    assert store.insert(readings(spark, range(20, 50), 2), ["place"]).count() == 20
    assert sorted(stored(store).values()) == [1.0] * 30 + [2.0] * 20
    waiting.append(lambda: other.commit(store.version(), store.folders() + other._write(readings(spark, range(50, 60), 3))))
    store.compact()
    assert len(stored(store)) == 60 and store.read().count() == 60


def test_the_earliest_arrival_wins_in_any_order(spark, workdir):
    for name, order in (("up", [0, 1, 2]), ("down", [2, 1, 0]), ("mixed", [1, 2, 0, 1])):
        store = SnapshotStore(spark, f"{workdir}/{name}", order_type="bigint")
        for place in order:
            rows = readings(spark, range(place * 10, place * 10 + 300), place).withColumn("arrival_order", F.lit(place))
            store.insert(rows, ["arrival_order"], earliest_wins=True)
        found = store.read().groupBy("value").count().collect()
        assert {r.value: r["count"] for r in found} == {0.0: 300, 1.0: 10, 2.0: 10}


def test_a_backfill_runs_once(spark, small_tables, workdir):
    first = jobs.outage_backfill(spark, small_tables, workdir)
    assert first.count() > 0 and jobs.outage_backfill(spark, small_tables, workdir).count() == 0
    totals = spark.read.parquet(f"{workdir}/write_totals").first()
    loaded = jobs.load_stats(spark, small_tables).first()
    assert totals.consumed == loaded[0] and totals.successful_writes > totals.failed_writes > 0


def test_live_replay_keeps_one_record_per_series_and_file(spark, tiny_tables, workdir):
    got = jobs.live_replay_ingest(spark, tiny_tables, workdir).collect()
    exports = spark.read.parquet(f"{tiny_tables}/metric_exports.parquet")
    rows = arrivals.export_rows(exports.withColumn("body", F.col("body")), time_mode=arrivals.TIME_INGEST, ingest_time=START).filter("stage is null")
    firsts, per_file = {}, defaultdict(int)
    for r in sorted(rows.collect(), key=lambda r: (r.file_name, r.record_no)):
        per_file[r.file_name] += 1
        firsts.setdefault((r.exported_at.replace(microsecond=0), r.hostname, r.gpu_id, r.metric_name), (r.file_name, r.value_num))
    assert norm_rows([(r.ts, r.hostname, r.gpu_id, r.metric_name, r.value) for r in got]) == norm_rows([(*key, value) for key, (_, value) in firsts.items()])
    lost = {r.file_name: r.lost for r in spark.read.parquet(f"{workdir}/shared_keys").collect()}
    kept = [name for name, _ in firsts.values()]
    assert lost == {name: n - kept.count(name) for name, n in per_file.items()} and sum(lost.values()) > 0
    assert jobs.live_replay_ingest(spark, tiny_tables, workdir).count() == 0


def test_lookups_are_served_from_what_was_loaded(spark, tiny_tables, workdir):
    got = {r.request_id: r for r in jobs.ingest_then_serve(spark, tiny_tables, cap=20, root=workdir).collect()}
    base = spark.read.parquet(f"{tiny_tables}/gpu_metrics.parquet").select("uuid", "ts")
    held = defaultdict(list)
    for r in base.unionByName(jobs.unified_ingest(spark, tiny_tables).select("uuid", "ts")).collect():
        held[r.uuid].append(r.ts)
    requests = lookups.resolve_requests(spark.read.parquet(f"{tiny_tables}/lookup_requests.parquet")).collect()
    assert len(got) == len(requests)
    for r in requests:
        if r.status or r.id not in held:
            expected = (r.status or 404, None, None, None)
        else:
            found = sorted(t for t in held[r.id] if r.start <= t <= r.end)[:20]
            expected = (200, len(found), found[0] if found else None, found[-1] if found else None)
        assert tuple(got[r.request_id])[2:] == expected
    listing = spark.read.parquet(f"{workdir}/listing")
    assert {r.id for r in listing.collect()} == set(held)


def test_a_device_that_moves_away_and_back(spark):
    slots = "AAABBAA" + "A" * 40 + "C"
    rows = [(START + dt.timedelta(minutes=25 * k), f"host-{s}", "0", metric, "GPU-1") for k, s in enumerate(slots) for metric in ("power", "heat")]
    rows += [(START, "unknown-host", "0", "power", "GPU-1"), (START, "host-A", "1", "power", "")]
    got = history.device_history(spark.createDataFrame(rows, "ts timestamp, hostname string, gpu_id string, metric_name string, uuid string")).orderBy("first_ts").collect()
    assert [(r.hostname, r.readings) for r in got] == [("host-A", 6), ("host-B", 4), ("host-A", 84), ("host-C", 2)]
