"""Reports on what the devices did each day: energy, cards that differ from their peers, and one wide row per instant."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.session import materialize

#: Names under which devices report their power draw in watts.
POWER_METRICS = ("DCGM_FI_DEV_POWER_USAGE", "power_usage")

#: Columns of the wide table, in order; each is the metric DCGM_FI_DEV_<NAME> unless listed in OTHER_NAMES.
WIDE_COLUMNS = ("gpu_util", "gpu_temp", "fb_used", "fb_free", "power_usage", "sm_clock", "mem_clock", "memory_temp",
                "mem_copy_util", "gr_engine_active", "xid_errors", "pcie_replay_counter")
OTHER_NAMES = {"gr_engine_active": "DCGM_FI_PROF_GR_ENGINE_ACTIVE"}
#: Columns that older exporters report under the column's own name.
LEGACY_COLUMNS = ("gpu_util", "gpu_temp", "fb_used", "power_usage")


def readings_wide(readings: DataFrame) -> DataFrame:
    """One row per (ts, hostname, gpu_id, uuid) with a column per metric, null where it was not reported.

    A metric's current name goes before its legacy name. ``readings`` counts all rows of the
    instant, those of other metrics too.
    """
    def reported(name: str):
        return F.max(F.when(F.col("metric_name") == name, F.col("value")))

    columns = []
    for name in WIDE_COLUMNS:
        value = reported(OTHER_NAMES.get(name, f"DCGM_FI_DEV_{name.upper()}"))
        columns.append((F.coalesce(value, reported(name)) if name in LEGACY_COLUMNS else value).alias(name))
    return readings.groupBy("ts", "hostname", "gpu_id", "uuid").agg(
        F.max("model_name").alias("model_name"), *columns, F.count("*").alias("readings"))


def energy_use(readings: DataFrame, max_hold: float = 3600.0) -> DataFrame:
    """Covered seconds and kWh of every device (uuid) and UTC day.

    A power reading holds until the device's next one, but for ``max_hold`` seconds at most; a longer silence
    adds nothing. Of readings of one instant the highest counts. Negative and non-finite values, and
    readings without a uuid, are left out.

    One device may hold a large share of all readings, so its time line is put in order hour by hour. Only the
    first instant of each hour is needed to close the hour before.
    """
    if max_hold <= 0:
        raise ValueError("max_hold must be positive")
    power = readings.filter((F.col("uuid") != "") & F.col("metric_name").isin(*POWER_METRICS)
                            & (F.col("value") >= 0) & (F.col("value") < float("inf")))
    power = power.select("uuid", F.date_trunc("hour", "ts").alias("hour"), F.unix_micros("ts").alias("start"), "value")
    hours = power.groupBy("uuid", "hour").agg(F.min("start").alias("_first"))
    hours = hours.select("uuid", "hour", F.lead("_first").over(Window.partitionBy("uuid").orderBy("hour")).alias("_next_hour"))
    instants = power.groupBy("uuid", "hour", "start").agg(F.max("value").alias("watts"))
    following = F.lead("start").over(Window.partitionBy("uuid", "hour").orderBy("start"))
    spans = instants.withColumn("_next", following).join(hours, ["uuid", "hour"]).select(
        "uuid", "watts", "start", F.least(F.coalesce("_next", "_next_hour"), F.col("start") + F.lit(round(max_hold * 1e6))).alias("stop"))

    day_of = lambda micros: F.to_date(F.timestamp_micros(micros))
    parts = spans.withColumn("day", F.explode(F.sequence(day_of(F.col("start")), day_of(F.col("stop") - 1))))
    midnight = lambda day: F.unix_micros(day.cast("timestamp"))
    covered = F.least("stop", midnight(F.date_add("day", 1))) - F.greatest("start", midnight(F.col("day")))
    # Watts times microseconds are whole numbers for all usual readings, so their sum doesn't depend on its order.
    return parts.withColumn("_covered", covered).groupBy("uuid", "day").agg(
        (F.sum("_covered") / 1e6).alias("measured_seconds"), (F.sum(F.col("watts") * F.col("_covered")) / 3.6e12).alias("kwh"))


def _levels(readings: DataFrame, by: list[str]) -> DataFrame:
    """The number of readings and their lower median for each group.

    Equal values are counted before the shuffle, and the groups are sorted, not held in memory.
    """
    counted = readings.groupBy(*by, "value").agg(F.count("*").alias("_n"))
    group = Window.partitionBy(*by)
    up_to = F.sum("_n").over(group.orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counted.withColumn("_up_to", up_to).withColumn("readings", F.sum("_n").over(group))
    return ranked.filter(F.col("_up_to") * 2 >= F.col("readings")).groupBy(*by, "readings").agg(F.min("value").alias("level"))


def straggler_gpus(readings: DataFrame) -> DataFrame:
    """Every device's daily level of each metric beside that of the devices of its model.

    ``level`` is the median of a device's values, ``peer_level`` the median of the levels, ``spread`` the
    median distance from it, and ``score`` the device's distance in spreads: its sign tells the direction, and it is null where all
    peers agree. Of an even number of values the lower middle one is the median. Only finite
    values with a uuid and a model count.
    """
    usable = readings.filter((F.col("uuid") != "") & (F.col("model_name") != "")
                             & (F.col("value") > float("-inf")) & (F.col("value") < float("inf")))
    usable = usable.select(F.to_date("ts").alias("day"), "model_name", "metric_name", "uuid", (F.col("value") + 0.0).alias("value"))
    peers_by = ["day", "model_name", "metric_name"]
    levels = materialize(_levels(usable, [*peers_by, "uuid"]), "device-levels")
    # A group of peers is at most the devices of one model, so its levels fit in a task.
    median = lambda value: F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {value})")
    peers = levels.groupBy(*peers_by).agg(F.count("*").alias("peers"), median("level").alias("peer_level"))
    beside = levels.join(peers, peers_by)
    spreads = beside.groupBy(*peers_by).agg(median("abs(level - peer_level)").alias("spread"))
    score = F.when(F.col("spread") != 0, (F.col("level") - F.col("peer_level")) / F.col("spread"))
    return beside.join(spreads, peers_by).select(*peers_by, "uuid", "readings", "level", "peers", "peer_level", "spread", score.alias("score"))
