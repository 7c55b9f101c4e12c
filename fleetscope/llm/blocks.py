"""Compare two sides of a key in blocks of bounded size.

A key may hold a large share of all rows. Both sides of such a key are dealt
into blocks, and each block of one side meets each block of the other in a
task of its own, so no task ever holds a whole key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_blocks(left: DataFrame, right: DataFrame, key: list[str], row_ids: tuple[str, str], block_rows: int,
                   compare: Callable, schema: str) -> DataFrame:
    """``compare(left rows, right rows)`` (pandas) for every pair of blocks of every key that both sides hold."""
    sizes = [side.groupBy(*key).agg(F.ceil(F.count("*") / block_rows).cast("int").alias(n))
             for side, n in ((left, "left_blocks"), (right, "right_blocks"))]
    blocks = sizes[0].join(sizes[1], key)

    def deal(side: DataFrame, own: str, other: str, row_id: str) -> DataFrame:
        dealt = (side.join(blocks, key)
                 .withColumn(own, F.pmod(F.xxhash64(row_id), F.col(f"{own}_blocks")).cast("int"))
                 .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)))
                 .drop("left_blocks", "right_blocks"))
        return dealt.toDF(*dealt.columns)  # both sides may come from one table

    by = [*key, "left", "right"]
    return (deal(left, "left", "right", row_ids[0]).groupBy(*by)
            .cogroup(deal(right, "right", "left", row_ids[1]).groupBy(*by))
            .applyInPandas(compare, schema))
