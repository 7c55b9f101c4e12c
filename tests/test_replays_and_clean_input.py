"""Replays, further input to one store, input without any fault, and values at the edges of their range."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import random
import struct

import pytest
from pyspark.sql import functions as F

from fleetscope import jobs
from fleetscope.functions.parse import parse_rfc3339, parse_strict_float, shortest_double_text
from fleetscope.operators.store import ReadingStore
from fleetscope.plans import arrivals as A
from fleetscope.plans import fleet, lookups, stats
from fleetscope.schema import KEY
from fleetscope.sources.messages import message_decode

BODY = ('{"timestamp":"2026-05-0%dT10:00:00Z","metric_name":"m","gpu_id":"0","device":"nvidia0","uuid":"GPU-1",'
        '"model_name":"H100","hostname":"h","value":"1.5","labels_raw":""}')
HEADER = "timestamp,metric_name,gpu_id,device,uuid,modelName,Hostname,value,labels_raw\n"


def arrivals(spark, days, first=1, at=dt.datetime(2026, 5, 9, 12, 0, 30)):
    rows = [(first + k, at, "p", BODY % day) for k, day in enumerate(days)]
    return spark.createDataFrame(rows, "arrival_id bigint, arrived_at timestamp, producer string, body string")


def exports(spark, name, days):
    body = HEADER + "".join(f"2026-05-0{d}T10:00:00Z,m,0,nvidia0,GPU-1,H100,h,1.5,\n" for d in days)
    return spark.createDataFrame([(name, "h", dt.datetime(2026, 5, 9), body)],
                                 "file_name string, producer_host string, exported_at timestamp, body string")


def test_replay_completes_a_batch_committed_in_part(spark, small_tables, workdir):
    root = os.path.join(workdir, "store")
    whole = jobs.insert_if_absent(spark, small_tables, root=root).count()
    files = sorted(glob.glob(f"{root}/ts_date=*/*.parquet"))
    for path in files[::2]:  # files of the test's own store
        os.unlink(path)
    spark.catalog.clearCache()
    left = ReadingStore(spark, root).appended().count()
    again = jobs.insert_if_absent(spark, small_tables, root=root).count()
    stored = ReadingStore(spark, root).appended()
    assert 0 < left < whole and again == whole - left
    assert stored.count() == whole == stored.select(*KEY).distinct().count()


def test_further_input_is_stored(spark, workdir):
    for name, folder, days in (("a.csv", "one", [1, 2]), ("b.csv", "two", [2, 3, 4])):
        exports(spark, name, days).write.parquet(f"{workdir}/{folder}/metric_exports.parquet")
        spark.createDataFrame([], "ts timestamp, hostname string, gpu_id string, metric_name string, value double, device string, "
                              "uuid string, model_name string, labels_raw string, message_id string").write.parquet(f"{workdir}/{folder}/gpu_metrics.parquet")
    root = f"{workdir}/store"
    assert jobs.csv_ingest(spark, f"{workdir}/one", root=root).count() == 2
    assert jobs.csv_ingest(spark, f"{workdir}/two", root=root).count() == 2
    assert jobs.csv_ingest(spark, f"{workdir}/two", root=root).count() == 0
    now = dt.datetime(2026, 6, 1, 8, 0, 0)
    live = jobs.csv_ingest(spark, f"{workdir}/one", root=f"{workdir}/live", time_mode=A.TIME_INGEST, ingest_time=now).collect()
    assert [r.ts for r in live] == [now]  # one series, one second, one reading


def test_producer_first_seen_in_the_last_minute_has_no_state(spark):
    assert stats.stall_alerts_by_minute(arrivals(spark, [1])).count() == 0


def test_each_tables_folder_has_its_own_catalog_table(spark, small_tables, tiny_tables):
    for folder in (tiny_tables, small_tables, tiny_tables):
        expected = spark.read.parquet(f"{folder}/gpu_metrics.parquet").select(*KEY).distinct().count()
        assert jobs.table_create(spark, folder).count() == expected
    with pytest.raises(ValueError):
        jobs.table_create(spark, tiny_tables, root="/another/folder")


def test_any_double_reads_back_from_its_text(spark):
    draw = random.Random(5)
    values = [struct.unpack("<d", draw.randbytes(8))[0] for _ in range(2000)]
    values = [v for v in values if math.isfinite(v)] + [1e200, 5e-324, 2e23, 1.7976931348623157e308, -0.0, 12.5]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", shortest_double_text("v").alias("text")).collect()
    assert all(float(r.text) == r.v for r in rows)
    assert {r.v: r.text for r in rows}[2e23] == "2e+23"
    assert all(len(r.text.split("e")[0].replace("-", "").replace(".", "")) <= len(repr(abs(r.v)).split("e")[0].replace(".", ""))
               for r in rows if "e" in r.text)


def test_strict_parsers(spark):
    rows = [("2026-05-04T00:00:00Z\n", "55.2\n"), ("2026-05-04T00:00:00+19:00", "55.2"), ("2026-05-04T00:00:00-23:59", "1e5")]
    got = spark.createDataFrame(rows, "t string, v string").select(parse_rfc3339("t").cast("string"), parse_strict_float("v")).collect()
    assert [tuple(r) for r in got] == [(None, None), ("2026-05-03 05:00:00", 55.2), ("2026-05-04 23:59:00", 100000.0)]


def test_a_body_is_one_object(spark):
    good = BODY % 4
    bodies = [good, f" {good}\n", f"{good},{good}", f"{good}],[{good}", f'{good},"b":{good}', f"{good} x", f"[{good}]"]
    rows = spark.createDataFrame([(k, b) for k, b in enumerate(bodies)], "arrival_id bigint, body string")
    reasons = {r.arrival_id: r.reason for r in message_decode(rows).collect()}
    assert reasons == {0: None, 1: None, **dict.fromkeys(range(2, 7), "bad_json")}


def test_published_counters_equal_bodies(spark, small_tables, workdir):
    out = f"{workdir}/publish"
    bodies = jobs.csv_publish(spark, small_tables, publish_time=dt.datetime(2026, 6, 1), out_dir=out)
    sent = {r[0]: r[1] for r in bodies.groupBy("file_name").count().collect()}
    counters = {r.file_name: r.rows_sent_total for r in spark.read.parquet(f"{out}/counters").collect() if r.rows_sent_total}
    assert sent == counters


def test_envelope_text_keeps_microseconds(spark):
    entry = "array(named_struct('timestamp', timestamp'2026-05-04 00:00:03.123456', 'value', 1.0D))"
    row = spark.sql(f"SELECT 1L request_id, 'GPU-1' id, 200 status, 1 count, {entry} data")
    assert '"timestamp":"2026-05-04T00:00:03.123456Z"' in lookups.envelope_json(row).first()["json"]


def test_an_empty_uuid_is_a_device(spark):
    rows = spark.createDataFrame([("H100", "m", u) for u in ("", "a", "b", "a")], "model_name string, metric_name string, uuid string")
    assert fleet.approx_gpu_count(rows).first()["gpus"] == 3


def test_restamped_records_carry_the_ingest_second(spark, small_tables):
    stamps = jobs.stamp_ingest_time(spark, small_tables).select(F.col("timestamp")).distinct().collect()
    assert len(stamps) == 1 and stamps[0][0].endswith("Z")
