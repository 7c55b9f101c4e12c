"""What dashboards show of the stored readings: hourly summaries, and when devices were silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

HOURLY_SCHEMA = ("uuid string, metric_name string, readings bigint, min_value double, max_value double, "
                 "avg_value double, hour timestamp")


def hourly_summary(readings: DataFrame) -> DataFrame:
    """Readings per device, metric and UTC hour: their number, and the range and mean of the finite values."""
    value = F.when(~F.isnan("value") & (F.abs("value") != float("inf")), F.col("value"))
    return readings.groupBy("uuid", "metric_name", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count("*").alias("readings"), F.min(value).alias("min_value"),
        F.max(value).alias("max_value"), F.avg(value).alias("avg_value"))


def write_hours(summary: DataFrame, path: str) -> None:
    """Write whole hours of a summary at ``path``; hours that ``summary`` lacks stay as they are."""
    summary.repartitionByRange("hour", "uuid").write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("hour").parquet(path)


def update_hours(new: DataFrame, readings: DataFrame, path: str) -> None:
    """Bring the summary at ``path`` up to date with ``new`` rows, which ``readings`` holds already.

    The hours of the new rows are summarized anew from all their readings, so a
    repeated update changes nothing.
    """
    hours = new.select(F.date_trunc("hour", "ts").alias("_hour")).distinct()
    touched = readings.join(hours, F.date_trunc("hour", "ts") == F.col("_hour"), "left_semi")
    write_hours(hourly_summary(touched), path)


def read_hours(spark: SparkSession, path: str) -> DataFrame:
    """The summary at ``path``."""
    return spark.read.schema(HOURLY_SCHEMA).parquet(path) \
        .select("uuid", "metric_name", "hour", "readings", "min_value", "max_value", "avg_value")


def device_outages(readings: DataFrame, gap_seconds: float) -> DataFrame:
    """Every time a device reported nothing for more than ``gap_seconds``.

    A device that is silent up to the table's latest instant has no
    ``resumed_at``. Its silence counts up to that instant. Rows without a uuid
    name no device.
    """
    latest = F.lit(readings.agg(F.max("ts")).first()[0]).cast("timestamp")
    instants = readings.filter("uuid <> ''").groupBy("uuid", "ts").agg(F.min("hostname").alias("hostname")) \
        .withColumn("day", F.to_date("ts"))
    # First between the instants of one day, then from day to day, so that no task sorts all of a busy device.
    within = instants.select("uuid", "ts", "hostname", F.lead("ts").over(
        Window.partitionBy("uuid", "day").orderBy("ts")).alias("resumed_at")).filter("resumed_at IS NOT NULL")
    days = instants.groupBy("uuid", "day").agg(F.min("ts").alias("first"), F.max(F.struct("ts", "hostname")).alias("last"))
    across = days.select("uuid", "last.ts", "last.hostname", F.lead("first").over(
        Window.partitionBy("uuid").orderBy("day")).alias("resumed_at"))
    silent = (F.unix_micros(F.coalesce("resumed_at", latest)) - F.unix_micros("ts")) / 1_000_000
    return within.unionByName(across).withColumn("silent_seconds", silent) \
        .filter(F.col("silent_seconds") > gap_seconds) \
        .select("uuid", F.col("ts").alias("silent_from"), "resumed_at", "silent_seconds", "hostname")
