"""Each stream job, run over the whole table, ends with exactly its batch counterpart's rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from fleetscope import jobs
from fleetscope.plans import arrivals as A
from fleetscope.plans import lookups
from fleetscope.schema import KEY
from tests.helpers import norm_rows, spark_rows


def same(a, b):
    assert norm_rows(spark_rows(a)) == norm_rows(spark_rows(b))


def test_inventory_stream_equals_inventory_of_all_stored(spark, small_tables, workdir):
    inv = jobs.stream_gpu_inventory(spark, small_tables, root=os.path.join(workdir, "inv"))
    stored = spark.read.parquet(os.path.join(small_tables, "gpu_metrics.parquet")).select(
        "uuid", "hostname", "gpu_id", "model_name").unionByName(
        jobs.delivery_ingest(spark, small_tables, root=os.path.join(workdir, "d")).select(
            "uuid", "hostname", "gpu_id", "model_name"))
    same(inv, lookups.gpu_inventory(stored))


def test_lookup_stream_equals_batch(spark, small_tables, workdir):
    same(jobs.stream_lookup_answers(spark, small_tables, root=os.path.join(workdir, "l")),
         jobs.answer_lookups(spark, small_tables, out_dir=os.path.join(workdir, "lb")))


def test_publish_stream_equals_batch(spark, small_tables, workdir):
    t = dt.datetime(2026, 6, 1, 0, 0, 0)
    same(jobs.stream_csv_publish(spark, small_tables, publish_time=t, root=os.path.join(workdir, "p")),
         jobs.csv_publish(spark, small_tables, publish_time=t, out_dir=os.path.join(workdir, "pb")))


def test_reject_stream_equals_batch(spark, small_tables):
    arrivals = spark.read.parquet(os.path.join(small_tables, "queue_messages.parquet"))
    batch = A.arrival_rows(arrivals).filter(F.col("stage").isNotNull()).select("arrival_id", "stage", "reason")
    same(jobs.stream_reject_quarantine(spark, small_tables), batch)


def test_dedup_stream_equals_first_arrivals(spark, small_tables, workdir):
    arrivals = spark.read.parquet(os.path.join(small_tables, "queue_messages.parquet"))
    cand = A.arrival_candidates(arrivals)
    stored = spark.read.parquet(os.path.join(small_tables, "gpu_metrics.parquet")).select(*KEY)
    from fleetscope.operators.dedup import first_wins
    firsts = first_wins(cand, ["arrival_id"]).join(stored, KEY, "left_anti") \
        .select(*KEY, "value", "uuid", "arrival_id")
    same(jobs.stream_dedup(spark, small_tables, root=os.path.join(workdir, "s")), firsts)
