"""Load the project tables from a folder of parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.session import configure

TABLES = ("gpu_metrics", "metric_exports", "queue_messages", "consume_responses", "lookup_requests")


def spread(df: DataFrame, key: str) -> DataFrame:
    """Spread rows over the cluster when a few tasks would read most of them.

    A table of whole files or raw bodies is often one parquet row group,
    which one task reads, into however many partitions Spark splits the file;
    parsing it would then run on one core. So the rows of each partition are
    counted, which reads no column. Rows are hashed on ``key`` (so a retried
    task gets the same rows), into as many partitions as the input has, or one
    for each core if that is more. Inputs that are already spread are left as they are.
    """
    if key not in df.columns:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    rows = df.groupBy(F.spark_partition_id()).count().agg(F.sum("count").alias("all"), F.max("count").alias("most")).first()
    if rows["all"] and rows["most"] * parallelism > 2 * rows["all"]:
        return df.repartition(max(parallelism, df.rdd.getNumPartitions()), key)
    return df


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of ``tables_dir`` as a DataFrame (``<name>.parquet``)."""
    configure(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def gpu_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "gpu_metrics")


def metric_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "metric_exports")


def queue_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "queue_messages")


def consume_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "consume_responses")


def poll_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "poll_writes")


def lookup_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lookup_requests")
