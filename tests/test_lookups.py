"""Lookups: rank-range answers against a brute-force range join, and plan shape."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetscope import jobs
from fleetscope.plans import lookups as L
from tests.helpers import norm_rows, spark_rows


def brute_force_batch(statuses, readings, cap):
    ok = statuses.filter(F.col("status") == 200)
    j = ok.join(readings, (ok["id"] == readings["uuid"]) & readings["ts"].between(ok["start"], ok["end"]))
    w = Window.partitionBy("request_id").orderBy("ts", "hostname", "gpu_id", "metric_name")
    r = j.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= cap)
    return r.select("request_id", F.col("rank").cast("int"), F.col("ts").alias("timestamp"), "metric_name",
                    "value", "hostname", "gpu_id", "model_name")


@pytest.mark.parametrize("cap,bucket", [(20, 60), (7, 86400), (1000, 3600)])
def test_batch_matches_brute_force(spark, small_tables, cap, bucket):
    req = spark.read.parquet(os.path.join(small_tables, "lookup_requests.parquet"))
    readings = spark.read.parquet(os.path.join(small_tables, "gpu_metrics.parquet"))
    st = L.request_status(req, readings)
    got = L.telemetry_batch(req, readings, cap, statuses=st, bucket_seconds=bucket)
    want = brute_force_batch(st, readings, cap)
    assert norm_rows(spark_rows(got)) == norm_rows(spark_rows(want))
    counts = {r.request_id: r["count"] for r in L.answer_lookups(req, readings, cap, bucket).collect()}
    per = {r.request_id: r["n"] for r in want.groupBy("request_id").agg(F.count("*").alias("n")).collect()}
    for r in st.collect():
        expected = per.get(r.request_id, 0) if r.status == 200 else None
        assert counts[r.request_id] == expected


def test_thousands_of_requests_for_one_device(spark):
    readings = spark.range(3000).select(
        F.timestamp_seconds(F.floor(F.col("id") / 3) * 7).alias("ts"), F.lit("m").alias("metric_name"),
        F.col("id").cast("double").alias("value"), F.lit("h").alias("hostname"),
        (F.col("id") % 3).cast("string").alias("gpu_id"), F.lit("").alias("model_name"), F.lit("g").alias("uuid"))
    statuses = spark.range(4000).select(
        F.col("id").alias("request_id"), F.lit("g").alias("id"), F.lit(200).alias("status"),
        F.timestamp_seconds(F.col("id") * 2 - 500).alias("start"),
        F.timestamp_seconds(F.col("id") * 2 - 500 + F.col("id") % 90).alias("end"))
    got = L.telemetry_batch(None, readings, 11, statuses=statuses, bucket_seconds=600)
    assert norm_rows(spark_rows(got)) == norm_rows(spark_rows(brute_force_batch(statuses, readings, 11)))


def test_envelope_never_null_and_ordered(spark, small_tables):
    env = jobs.telemetry_envelope(spark, small_tables, cap=5).collect()
    for e in env:
        assert e.data is not None
        if e.status == 200:
            assert e["count"] == len(e.data) <= 5
            keys = [(d.timestamp, d.hostname, d.gpu_id, d.metric_name) for d in e.data]
            assert keys == sorted(keys)
        else:
            assert e["count"] is None and e.data == []


def test_single_lookup_plan_pushes_filters(spark, small_tables):
    df = jobs.get_telemetry(spark, small_tables)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "PushedFilters: [IsNotNull(uuid), EqualTo(uuid," in plan or "EqualTo(uuid" in plan


def test_no_python_udfs_in_plans(spark, small_tables):
    for name in ["csv_scan", "message_decode", "delivery_unnest", "telemetry_batch", "key_conflicts",
                 "approx_gpu_count"]:
        plan = getattr(jobs, name)(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_list_gpus_binary_order(spark):
    rows = [("GPU-b", "node-1", "10", "H"), ("GPU-a", "node-1", "2", "H"), ("GPU-c", "Node-1", "0", "H"),
            ("GPU-a", "node-1", "2", "H")]
    df = spark.createDataFrame(rows, "uuid string, hostname string, gpu_id string, model_name string")
    got = [tuple(r) for r in L.list_gpus(df).collect()]
    assert got == [("GPU-c", "Node-1", "0", "H"), ("GPU-b", "node-1", "10", "H"), ("GPU-a", "node-1", "2", "H")]


def test_lookup_on_store_prunes_days(spark, small_tables, workdir):
    import datetime as dt

    from fleetscope.operators.store import ReadingStore

    store = ReadingStore(spark, os.path.join(workdir, "store"))
    readings = spark.read.parquet(os.path.join(small_tables, "gpu_metrics.parquet"))
    store.append(readings, "load-0")
    table = store.appended()
    device = jobs.SHOWN_DEVICE
    start, end = dt.datetime(2026, 5, 6), dt.datetime(2026, 5, 7, 12)
    got = L.get_telemetry(table, device, start, end, cap=50)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ts_date" in plan
    assert "EqualTo(uuid," in plan
    flat = L.get_telemetry(readings, device, start, end, cap=50)
    assert spark_rows(got) == spark_rows(flat)


def test_status_from_inventory_equals_status_from_readings(spark, small_tables):
    req = spark.read.parquet(os.path.join(small_tables, "lookup_requests.parquet"))
    readings = spark.read.parquet(os.path.join(small_tables, "gpu_metrics.parquet"))
    inv = L.gpu_inventory(readings)
    a = L.request_status(req, readings)
    b = L.request_status(req, readings, inventory=inv)
    assert norm_rows(spark_rows(a)) == norm_rows(spark_rows(b))


def test_lookups_take_known_devices_from_the_list(spark, tiny_tables, workdir):
    """The same answers with a device list; a device missing from the list is unknown, although it has readings."""
    path = os.path.join(workdir, "devices")
    listed = jobs.gpu_inventory_build(spark, tiny_tables, path)
    plain = norm_rows(spark_rows(jobs.answer_lookups(spark, tiny_tables)))
    assert norm_rows(spark_rows(jobs.answer_lookups(spark, tiny_tables, devices=path))) == plain
    assert norm_rows(spark_rows(jobs.telemetry_batch(spark, tiny_tables, devices=path))) == norm_rows(spark_rows(jobs.telemetry_batch(spark, tiny_tables)))
    L.write_inventory(listed.limit(0), path)
    assert {r.status for r in jobs.answer_lookups(spark, tiny_tables, devices=path).collect()} <= {400, 404}
