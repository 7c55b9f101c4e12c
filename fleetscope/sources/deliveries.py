"""Queue consume responses: one row per delivered message."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.parse import parse_rfc3339
from fleetscope.schema import CONSUME_RESPONSE_SCHEMA, MESSAGE_FIELDS
from fleetscope.sources.tables import spread


def delivery_unnest(responses: DataFrame) -> DataFrame:
    """Flatten ``{messages: [...]}`` to one row per delivery, numbered from 1 within its poll.

    An empty list gives no rows. Absent message fields become ''. Keeps
    poll_id, consumer_id and polled_at for ordering and accounting.
    """
    parsed = spread(responses, "poll_id").select(
        "poll_id", "consumer_id", "polled_at",
        F.from_json("response", CONSUME_RESPONSE_SCHEMA).alias("_r"),
    )
    exploded = parsed.select(
        "poll_id", "consumer_id", "polled_at",
        F.posexplode(F.coalesce(F.col("_r.messages"), F.array())).alias("_pos", "_d"),
    )
    return exploded.select(
        "poll_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "consumer_id",
        "polled_at",
        F.coalesce(F.col("_d.delivery_id"), F.lit("")).alias("delivery_id"),
        parse_rfc3339(F.col("_d.lease_expires")).alias("lease_expires"),
        F.coalesce(F.col("_d.message.message_id"), F.lit("")).alias("message_id"),
        *[F.coalesce(F.col(f"_d.message.{f}"), F.lit("")).alias(f) for f in MESSAGE_FIELDS],
    )
