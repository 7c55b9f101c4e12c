"""Find readings that were consumed from the queue and then lost, because no write that held them succeeded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.operators.dedup import first_wins
from fleetscope.plans import arrivals as A
from fleetscope.schema import KEY
from fleetscope.session import materialize


def _with_outcome(rows: DataFrame, poll_writes: DataFrame) -> DataFrame:
    """``rows`` with ``written``: whether the database accepted the write of the row's poll."""
    accepted = poll_writes.groupBy("poll_id").agg(F.bool_or(F.col("error") == "").alias("_ok"))
    return rows.join(accepted, "poll_id", "left").withColumn("written", F.coalesce("_ok", F.lit(False))).drop("_ok")


def lost_readings(responses: DataFrame, poll_writes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lost, totals) of all consume responses and what became of each poll's write.

    lost has the first delivery of every key that only failed writes held, with poll_id and position. A
    poll without an outcome failed. totals is one row: consumed, validation_errors,
    successful_writes and failed_writes; a poll without a convertible message makes no write.
    """
    rows = materialize(_with_outcome(A.delivery_rows(responses), poll_writes), "delivery-outcomes")
    good = A.stored_shape(rows, "poll_id", "position", "written")
    saved = good.groupBy(*KEY).agg(F.bool_or("written").alias("_saved")).filter("not _saved").select(*KEY)
    lost = first_wins(good.drop("written"), ["poll_id", "position"]).join(saved, KEY, "left_semi")

    convertible = F.count_if(F.col("stage").isNull())
    polls = rows.groupBy("poll_id", "written").agg(F.count("*").alias("n"), convertible.alias("good"))
    wrote = F.col("good") > 0
    totals = polls.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("consumed"), F.coalesce(F.sum(F.col("n") - F.col("good")), F.lit(0)).alias("validation_errors"),
                       F.count_if(wrote & F.col("written")).alias("successful_writes"), F.count_if(wrote & ~F.col("written")).alias("failed_writes"))
    return lost, totals
