"""Summaries and lookups that follow what was ingested, against DuckDB over the same rows."""

from __future__ import annotations

from fleetscope import jobs
from tests.helpers import norm_rows, spark_rows


def test_lookup_reads_few_days_of_what_was_ingested(spark, small_tables, workdir):
    got = jobs.store_lookup_pruning(spark, small_tables, root=workdir)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ts_date" in plan and "EqualTo(uuid" in plan
    scan = spark.read.parquet(f"{workdir}/lookup_scans").first()
    assert 0 < scan.files_read < scan.files and 0 < scan.bytes_read < scan.bytes
    window = f"uuid = '{jobs.SHOWN_DEVICE}' AND ts BETWEEN '2026-05-10T12:00:00Z' AND '2026-05-12T12:00:00Z'"
    columns = ["ts", "metric_name", "value", "hostname", "gpu_id", "model_name"]
    rows = jobs.csv_ingest(spark, small_tables).filter(window).select(columns).unionByName(
        spark.read.parquet(f"{small_tables}/gpu_metrics.parquet").filter(window).select(columns))
    want = rows.orderBy("ts", "hostname", "gpu_id", "metric_name").limit(1000)
    assert norm_rows(spark_rows(got), ordered=True) == norm_rows(spark_rows(want), ordered=True)
