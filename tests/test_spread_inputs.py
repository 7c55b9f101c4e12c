"""Inputs that one task would read are spread over the cores before they are parsed."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fleetscope.sources.tables import spread


def largest_share(df):
    """The part of all rows that lies in the fullest partition."""
    rows = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(rows) / sum(rows)


def test_one_row_group_is_spread_however_many_splits_its_file_has(spark, workdir):
    path, usual = f"{workdir}/polls.parquet", spark.conf.get("spark.sql.files.maxPartitionBytes")
    pq.write_table(pa.table({"poll_id": range(20_000), "response": [f"made-up response {n}" for n in range(20_000)]}), path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        polls = spark.read.parquet(path)
        assert polls.rdd.getNumPartitions() > spark.sparkContext.defaultParallelism and largest_share(polls) == 1
        assert largest_share(spread(polls, "poll_id")) < 0.5 and spread(polls, "poll_id").count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    even = spark.range(20_000).withColumnRenamed("id", "poll_id")
    assert spread(even, "poll_id") is even
    assert spread(even.limit(0), "poll_id").count() == 0
