"""Fleet analyses over stored readings and deliveries: moves, replacements, conflicts, lateness, sizing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.operators.store import within_time_of
from fleetscope.plans import arrivals as A
from fleetscope.schema import KEY

# log2 of the sketch's register count: about 0.8% relative error at large
# counts; small counts are held as exact hash coupons.
SKETCH_LG_K = 14


def uuid_host_moves(readings: DataFrame) -> DataFrame:
    """(uuid, hostname) pairs of uuids seen on two or more hosts, with time range and count."""
    per = readings.filter(F.col("uuid") != "").groupBy("uuid", "hostname").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("readings"),
    )
    hosts = F.count(F.lit(1)).over(Window.partitionBy("uuid"))
    return per.withColumn("_hosts", hosts).filter(F.col("_hosts") >= 2).drop("_hosts")


def slot_uuid_changes(readings: DataFrame) -> DataFrame:
    """(hostname, gpu_id, uuid) rows of slots that reported two or more uuids."""
    per = readings.groupBy("hostname", "gpu_id", "uuid").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("readings"),
    )
    uuids = F.count(F.lit(1)).over(Window.partitionBy("hostname", "gpu_id"))
    return per.withColumn("_uuids", uuids).filter(F.col("_uuids") >= 2).drop("_uuids")


def _normalized_value(col: str = "value") -> F.Column:
    # -0.0 and 0.0 are one version; NaN equals NaN in Spark grouping.
    return F.when(F.col(col) == 0.0, F.lit(0.0)).otherwise(F.col(col))


def key_conflicts(responses: DataFrame, readings: DataFrame) -> DataFrame:
    """Keys whose versions (stored row and converted deliveries) differ in value or uuid.

    The stored table is only semi-joined to the delivered keys, so its size
    costs one scan; the version count is a distinct count per key.
    """
    d = A.delivery_candidates(responses).select(
        *KEY, "value", "uuid", F.struct(F.lit(1).alias("src"), F.col("poll_id").cast("long").alias("poll_id"),
                 F.col("position").alias("position")).alias("_o"))
    keys = d.select(*KEY).distinct()
    stored = within_time_of(readings, d).select(*KEY, "value", "uuid").join(keys, KEY, "left_semi") \
        .withColumn("_o", F.struct(F.lit(0).alias("src"), F.lit(0).cast("long").alias("poll_id"),
                                   F.lit(0).alias("position")))
    versions = d.unionByName(stored).withColumn("_v", _normalized_value())
    per = versions.groupBy(*KEY).agg(
        F.count_distinct(F.struct("_v", "uuid")).alias("versions"),
        F.min_by(F.struct("value", "uuid"), F.col("_o")).alias("_kept"),
    )
    return per.filter(F.col("versions") >= 2).select(
        *KEY, F.col("versions").cast("int"), F.col("_kept.value").alias("kept_value"),
        F.col("_kept.uuid").alias("kept_uuid"),
    )


def late_arrivals(arrivals: DataFrame, readings: DataFrame, lag_seconds: float = 3600.0) -> DataFrame:
    """Admitted, converted publish bodies older than ``lag_seconds`` on arrival, and whether new."""
    conv = A.stored_shape(A.arrival_rows(arrivals), "arrival_id", "arrived_at")
    firsts = conv.groupBy(*KEY).agg(F.min("arrival_id").alias("_first"))
    lag = (F.unix_micros("arrived_at") - F.unix_micros("ts")) / F.lit(1e6)
    late = conv.withColumn("lag_seconds", lag).filter(F.col("lag_seconds") > lag_seconds)
    stored_keys = within_time_of(readings, late).select(*KEY) \
        .join(late.select(*KEY).distinct(), KEY, "left_semi") \
        .withColumn("_stored", F.lit(True))
    out = late.join(firsts, KEY, "left").join(stored_keys, KEY, "left")
    new_key = (F.col("_first") == F.col("arrival_id")) & F.col("_stored").isNull()
    return out.select("arrival_id", "ts", "arrived_at", F.col("lag_seconds").cast("double"),
                      new_key.alias("new_key"))


def approx_gpu_count(readings: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per (model_name, metric_name): estimated distinct uuids and the exact reading count.

    Sketches skip empty strings, hence the prefix.
    """
    return readings.groupBy("model_name", "metric_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col("uuid")), lg_k)).alias("gpus"),
        F.count(F.lit(1)).alias("readings"),
    )


def approx_active_series(readings: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per host and UTC day: estimated distinct (gpu_id, metric_name) series and exact readings."""
    series = F.to_json(F.struct("gpu_id", "metric_name"))
    return readings.groupBy("hostname", F.to_date("ts").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(series, lg_k)).alias("series"),
        F.count(F.lit(1)).alias("readings"),
    )
