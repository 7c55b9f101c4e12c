"""Storing a table moves its rows as rarely as it can."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from fleetscope.operators.dedup import first_of_table, first_wins
from fleetscope.operators.snapshots import SnapshotStore
from fleetscope.operators.store import ReadingStore
from fleetscope.session import work_root
from tests.helpers import norm_rows, spark_rows
from tests.test_snapshots_and_recovery import readings


def copied_rows(spark, before):
    """Rows with a host name in the folders that the work folder has gained."""
    root = work_root(spark).split(":", 1)[-1]
    new = [f"{root}/{name}" for name in sorted(set(os.listdir(root)) - before)]
    return sum(table.count() for table in map(spark.read.parquet, new) if "hostname" in table.columns)


def folders(spark):
    root = work_root(spark).split(":", 1)[-1]
    os.makedirs(root, exist_ok=True)
    return set(os.listdir(root))


def test_a_versioned_store_takes_a_table_without_copies(spark, workdir):
    store, before = SnapshotStore(spark, workdir), folders(spark)
    assert store.insert(readings(spark, range(300)), ["place"]).count() == 300
    assert store.insert(readings(spark, range(200, 400), 1), ["place"]).count() == 100
    assert copied_rows(spark, before) == 0 and store.read().count() == 400


def test_a_day_partitioned_store_loads_a_table_without_copies(spark, workdir):
    store, before = ReadingStore(spark, workdir), folders(spark)
    for _ in range(2):
        store.load(readings(spark, range(300)).unionByName(readings(spark, range(50), 1)), ["place"], "load")
    assert copied_rows(spark, before) == 0
    assert sorted(r.value for r in store.read().collect()) == [0.0] * 300


def test_first_rows_of_a_table_with_repeated_and_null_keys(spark):
    rows = readings(spark, range(60)).unionByName(readings(spark, range(40, 80), 1))
    rows = rows.withColumn("hostname", F.when(F.col("gpu_id") != "3", F.col("hostname")))
    found = first_of_table(rows, ["place"])
    assert norm_rows(spark_rows(found)) == norm_rows(spark_rows(first_wins(rows, ["place"]).select(rows.columns))) and found.count() == 80
