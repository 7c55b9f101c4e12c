"""Jobs' side effects: replace-on-success, idempotent second runs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fleetscope import jobs
from fleetscope.plans import lookups as L
from fleetscope.plans.ingest import IngestTarget


def test_inventory_replaced_only_by_a_successful_build(spark, small_tables, workdir):
    path = os.path.join(workdir, "inventory")
    first = jobs.gpu_inventory_build(spark, small_tables, path=path)
    n = first.count()
    assert L.read_inventory(spark, path).count() == n
    broken = first.withColumn("id", F.raise_error(F.lit("made-up build failure for the test")))
    with pytest.raises(Exception):
        L.write_inventory(broken, path)
    assert L.read_inventory(spark, path).count() == n
    smaller = first.limit(3)
    L.write_inventory(smaller, path)
    assert L.read_inventory(spark, path).count() == 3


def test_table_create_twice_adds_nothing(spark, small_tables, workdir):
    root = os.path.join(workdir, "table")
    a = jobs.table_create(spark, small_tables, root=root, name="readings_once").count()
    b = jobs.table_create(spark, small_tables, root=root, name="readings_once").count()
    assert a == b == spark.read.parquet(os.path.join(small_tables, "gpu_metrics.parquet")).count()


def test_csv_scan_reports_failed_files(spark, small_tables, workdir):
    from tests.test_round_trips import python_files

    out = os.path.join(workdir, "scan")
    jobs.csv_scan(spark, small_tables, out_dir=out).count()
    got = {r.file_name: r.reason for r in spark.read.parquet(os.path.join(out, "failed_files")).collect()}
    want = {e["file_name"]: ("empty" if status == "empty" else f"missing_column:{missing}")
            for e, status, missing, _, _ in python_files(small_tables) if status != "ok"}
    assert got == want and len(want) > 0


def test_unified_batch_record_counts_what_was_rejected(spark, tiny_tables, workdir):
    stored = jobs.unified_ingest(spark, tiny_tables, root=workdir).count()
    record = IngestTarget(spark, workdir).batches().first()
    assert record.success and record.stored == stored
    assert 0 < record.rejected and record.read == record.rejected + record.duplicates + record.stored


def test_ingest_time_is_stamped_on_every_record(spark, tiny_tables):
    rows = jobs.stamp_ingest_time(spark, tiny_tables, "2026-05-10T12:00:00Z")
    assert rows.count() == jobs.normalize_rows(spark, tiny_tables).count()
    assert [r[0] for r in rows.select("timestamp").distinct().collect()] == ["2026-05-10T12:00:00Z"]
