"""The bad-record breaker: a producer stops reading a file at its Nth consecutive bad record.

The length of the run of bad records ending at record r is r minus the number
of the last good record before it. That number is a running maximum, which is
computed as a two-level scan so that no window ever holds a whole file:

1. records are cut into chunks of ``chunk_rows`` consecutive numbers;
2. a window inside each (file, chunk) gives the running maximum within it;
3. a window over the chunk maxima of a file (a few rows per million records)
   carries the maximum of all earlier chunks into each chunk.

The cut of a file is the lowest bad record whose run reaches the limit; the
minimum is a partial aggregate, so even one huge file is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.schema import BREAKER_LIMIT

DEFAULT_CHUNK_ROWS = 1 << 20


def run_lengths(records: DataFrame, bad_col: str = "bad", file_col: str = "file_name",
                order_col: str = "record_no", chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add ``run``: consecutive bad records ending at this one (0 for a good record).

    ``order_col`` must number the records of a file densely from 1.
    """
    good_no = F.when(~F.col(bad_col), F.col(order_col))
    chunked = records.withColumn("_chunk", F.floor(F.col(order_col) / F.lit(chunk_rows))) \
        .withColumn("_good_no", good_no)
    within = Window.partitionBy(file_col, "_chunk").orderBy(order_col) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chunked = chunked.withColumn("_last_good_in", F.max("_good_no").over(within))
    chunk_max = chunked.groupBy(file_col, "_chunk").agg(F.max("_good_no").alias("_chunk_good"))
    earlier = Window.partitionBy(file_col).orderBy("_chunk") \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_max.select(file_col, "_chunk", F.max("_chunk_good").over(earlier).alias("_carry"))
    joined = chunked.join(carry, [file_col, "_chunk"], "left")
    last_good = F.coalesce(F.greatest(F.col("_last_good_in"), F.col("_carry")),
                           F.col("_last_good_in"), F.col("_carry"), F.lit(0))
    run = F.when(F.col(bad_col), F.col(order_col) - last_good).otherwise(F.lit(0))
    return joined.withColumn("run", run.cast("long")).drop("_chunk", "_good_no", "_last_good_in", "_carry")


def breaker_cuts(records: DataFrame, limit: int = BREAKER_LIMIT, bad_col: str = "bad",
                 file_col: str = "file_name", order_col: str = "record_no",
                 chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """One row per file that trips: ``file_col`` and ``cut`` (the record where the run hits ``limit``)."""
    runs = run_lengths(records, bad_col, file_col, order_col, chunk_rows)
    return runs.filter(F.col("run") >= F.lit(limit)).groupBy(file_col) \
        .agg(F.min(order_col).alias("cut"))


def with_cut(records: DataFrame, limit: int = BREAKER_LIMIT, bad_col: str = "bad",
             file_col: str = "file_name", order_col: str = "record_no",
             chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add ``cut`` (null if the file never trips) and ``after_cut`` to each record."""
    cuts = breaker_cuts(records, limit, bad_col, file_col, order_col, chunk_rows)
    joined = records.join(cuts, file_col, "left")
    return joined.withColumn(
        "after_cut", F.coalesce(F.col(order_col) >= F.col("cut"), F.lit(False))
    )
