"""First-arrival-wins deduplication on the reading key.

Implemented as ``min_by`` in a grouped aggregate rather than a window: the
aggregate combines map-side, so a key that arrives millions of times (a hot
replay) is reduced inside every map task before the shuffle, and no single
task ever holds all copies of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.schema import KEY
from fleetscope.session import materialize

#: Hashes of keys that are sent to every task at most, about 100 MB; more are matched by a shuffle.
BROADCAST_KEYS = 2_000_000


def first_wins(df: DataFrame, order: Sequence[str], key: Sequence[str] = KEY) -> DataFrame:
    """One row per ``key``: the row with the lowest ``order`` tuple, all columns kept.

    ``order`` must be unique per row (an arrival position), so the winner is
    fully determined.
    """
    payload = [c for c in df.columns if c not in key]
    winner = F.min_by(F.struct(*[F.col(c) for c in payload]), F.struct(*[F.col(c) for c in order]))
    out = df.groupBy(*key).agg(winner.alias("_w"))
    return out.select(*key, *[F.col(f"_w.{c}").alias(c) for c in payload])


def first_of_table(df: DataFrame, order: Sequence[str], key: Sequence[str] = KEY) -> DataFrame:
    """As ``first_wins``, for a table that is cheap to scan and in which few keys repeat.

    Only hashes of the keys are shuffled to find those that repeat, and then only the
    rows of these. If many repeat, all rows are grouped.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*key))
    repeated = materialize(hashed.groupBy("_hash").count().filter("count > 1").select("_hash"), "repeated-keys")
    found = repeated.count()
    if not found:
        return df
    if found > BROADCAST_KEYS:
        return first_wins(df, order, key).select(df.columns)
    once = hashed.join(F.broadcast(repeated), "_hash", "left_anti").select(df.columns)
    several = hashed.join(F.broadcast(repeated), "_hash", "left_semi").select(df.columns)
    return once.unionByName(first_wins(several, order, key))


def possible_matches(stored: DataFrame, rows: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """``stored`` without rows whose key is surely not among those of ``rows``, so that a join of both shuffles less.

    The hashes of few rows are sent to the stored files; for many, all of ``stored`` is returned.
    """
    if rows.count() > BROADCAST_KEYS:
        return stored
    hashes = rows.select(F.xxhash64(*key).alias("_hash"))
    return stored.withColumn("_hash", F.xxhash64(*key)).join(F.broadcast(hashes), "_hash", "left_semi").drop("_hash")
