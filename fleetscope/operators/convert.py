"""Typed conversion of string messages to stored rows, by strict parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.parse import parse_rfc3339, parse_strict_float
from fleetscope.functions.text import compute_once


def convert_typed(messages: DataFrame) -> DataFrame:
    """Add ``ts``, ``value_num`` and ``reason`` ('bad_timestamp', 'bad_value' or null).

    The timestamp is checked first, so a row has at most one reason; rows
    with a reason get null ``ts`` and ``value_num``.
    """
    out = compute_once(messages, {"_ts": parse_rfc3339(F.col("timestamp")),
                                  "_num": parse_strict_float(F.col("value"))})
    reason = F.when(F.col("_ts").isNull(), F.lit("bad_timestamp")) \
        .when(F.col("_num").isNull(), F.lit("bad_value"))
    out = out.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return out.withColumn("ts", F.when(ok, F.col("_ts"))) \
        .withColumn("value_num", F.when(ok, F.col("_num"))).drop("_ts", "_num")


def to_stored(converted: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Converted messages (reason null) as the ten stored columns, plus ``keep`` columns."""
    good = converted.filter(F.col("reason").isNull())
    return good.select(
        "ts",
        "hostname",
        "gpu_id",
        "metric_name",
        F.col("value_num").alias("value"),
        "device",
        "uuid",
        "model_name",
        "labels_raw",
        "message_id",
        *keep,
    )
