"""What a device did over time: its stays in host slots, and its state at given moments.

A busy device may hold a large share of all readings. So its time line is cut into hours,
each hour is reduced on its own, and only the hours' results are put in order per device.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.schema import UNKNOWN_HOST
from fleetscope.session import materialize


def _hour() -> Column:
    return F.date_trunc("hour", F.col("ts"))


def _stays(rows: DataFrame, by: list[str], order: list[str]) -> DataFrame:
    """Join neighbouring rows (first_ts, last_ts, readings) of one slot, in ``order`` within ``by``."""
    line = Window.partitionBy(*by).orderBy(*order)
    before = F.lag(F.struct("hostname", "gpu_id")).over(line)
    moved = rows.withColumn("_moved", F.when(before == F.struct("hostname", "gpu_id"), 0).otherwise(1))
    numbered = moved.withColumn("stay", F.sum("_moved").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*by, "stay", "hostname", "gpu_id").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("readings").alias("readings"))


def device_history(readings: DataFrame) -> DataFrame:
    """One row per stay of a device (uuid) in a slot (hostname, gpu_id): first_ts, last_ts and its readings.

    A stay ends when the device shows in another slot, however long it was silent before. If it shows in
    several slots at one instant, they count in text order. Readings without a uuid or a known host are left out.
    """
    known = readings.filter((F.col("uuid") != "") & ~F.col("hostname").isin("", UNKNOWN_HOST))
    seen = known.groupBy("uuid", "ts", "hostname", "gpu_id").agg(F.count("*").alias("readings"))
    seen = seen.select("uuid", _hour().alias("hour"), "hostname", "gpu_id", F.col("ts").alias("first_ts"), F.col("ts").alias("last_ts"), "readings")
    hourly = _stays(seen, ["uuid", "hour"], ["first_ts", "hostname", "gpu_id"]).withColumnRenamed("stay", "part")
    return _stays(hourly, ["uuid"], ["hour", "part"]).select("uuid", "hostname", "gpu_id", "first_ts", "last_ts", "readings")


def latest_values(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """For every request, the newest reading of each metric of its device, at or before ``received_at``.

    Of readings of one instant, the one with the lowest hostname, then gpu_id, counts. Requests without
    an id, for unknown devices, or from before their first reading give no rows. A request
    is never joined with its device's readings: both stand on one time line, and each takes the last reading before it.
    """
    asked = requests.filter("id <> ''").select("request_id", F.col("id").alias("uuid"), F.col("received_at").alias("ts"))
    held = readings.join(asked.select("uuid").distinct(), "uuid", "left_semi").select(
        "uuid", "metric_name", "ts", F.struct("ts", "value", "hostname", "gpu_id", "model_name").alias("reading"))
    places = asked.join(held.select("uuid", "metric_name").distinct(), "uuid")
    line = materialize(held.unionByName(places, allowMissingColumns=True).withColumn("hour", _hour()), "request-line")

    series = ["uuid", "metric_name"]
    place = [F.col("ts"), F.col("request_id").isNotNull(), F.desc("reading.hostname"), F.desc("reading.gpu_id")]
    in_hour = Window.partitionBy(*series, "hour").orderBy(*place)
    filled = line.withColumn("_last", F.last("reading", ignorenulls=True).over(in_hour.rowsBetween(Window.unboundedPreceding, 0)))
    # The last reading of every hour, carried over to the hours after it.
    newest = F.when(F.col("reading").isNotNull(), F.struct(-F.unix_micros("ts"), F.col("reading.hostname"), F.col("reading.gpu_id")))
    hours = line.groupBy(*series, "hour").agg(F.min_by("reading", newest).alias("_end"))
    earlier = Window.partitionBy(*series).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(*series, "hour", F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    found = (filled.filter(F.col("request_id").isNotNull()).join(carried, [*series, "hour"])
             .select("request_id", "metric_name", "ts", F.coalesce("_last", "_carried").alias("r")).filter("r is not null"))
    age = (F.unix_micros("ts") - F.unix_micros("r.ts")) / 1e6
    return found.select("request_id", "metric_name", F.col("r.ts").alias("timestamp"), "r.value", "r.hostname", "r.gpu_id", "r.model_name", age.alias("age_seconds"))
