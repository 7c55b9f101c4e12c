"""Near-duplicate texts by SuperMinHash signatures, banding and exact verification.

Every document becomes the set of its word shingles. Documents with equal sets
form one class, and only one document of a class goes further, so copies never
multiply. SuperMinHash gives each set a signature. Sets that agree on all rows
of a band share a bucket. Within buckets, links are confirmed on the full sets
and joined into components.

A bucket may hold very many similar documents, so pairs are never listed for a
whole bucket. First, every document is compared with one pivot of its buckets,
and then with the largest component there; documents that already share a
component are left alone. What is still apart is compared in full, in blocks, so
no candidate pair between two components goes unchecked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.blocks import compare_blocks
from fleetscope.llm.components import components, forest
from fleetscope.llm.words import mix64, shingle_sets
from fleetscope.session import WorkTables

#: With 5 rows a band, two sets of similarity 0.8 share none of 30 bands with probability 7e-6.
BANDS, BAND_ROWS = 30, 5
PIVOT_ROUNDS = 2
#: Sets that a task holds at once on each side of a comparison.
BLOCK_ROWS = 500
#: Buckets beyond this size are compared as a whole, not by pairs of components.
SMALL_BUCKET = 50

_STEP = 0x9E3779B97F4A7C15
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def super_min_hash(hashes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """SuperMinHash signatures (sets x size) of consecutive sets of ``counts`` hashed elements.

    Every element deals the ranks 0, 1, 2, ... (plus a random fraction) to the
    positions of its own random permutation, one rank a round. A position keeps
    its least value. A set is finished as soon as all of its positions hold less
    than the next rank; large sets need a single round.
    """
    sets = len(counts)
    least = np.full(sets * size, np.iinfo(np.uint64).max, dtype=np.uint64)
    owner = np.repeat(np.arange(sets), counts)
    order = None
    for rank in range(size):
        random = mix64(hashes + np.uint64(rank * _STEP % (1 << 64)))
        chosen = rank + (((random >> _HALF) * np.uint64(size - rank)) >> _HALF).astype(np.int64)
        if rank == 0:
            position = chosen
        else:
            rows = np.arange(len(hashes))
            position = order[rows, chosen]
            order[rows, chosen] = order[rows, rank]
            order[rows, rank] = position
        np.minimum.at(least, owner * size + position, (np.uint64(rank) << _HALF) | (random & _LOW))
        unfinished = least.reshape(sets, size).max(axis=1) >= np.uint64(rank + 1) << _HALF
        going = unfinished[owner]
        if not going.any():
            break
        if rank == 0:
            hashes, owner, chosen = hashes[going], owner[going], chosen[going]
            order = np.tile(np.arange(size, dtype=np.uint8 if size <= 256 else np.uint16), (len(hashes), 1))
            rows = np.arange(len(hashes))
            order[rows, chosen] = 0
            order[:, 0] = chosen
        elif going.mean() < 0.7:
            hashes, owner, order = hashes[going], owner[going], order[going]
    return least.reshape(sets, size)


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def _sketch(words: int):
    """Per document: set size, a 128-bit fingerprint of the set, and one key per band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for row, hashes, counts in shingle_sets(batch.column(1), words):
                signature = super_min_hash(hashes, counts, BANDS * BAND_ROWS).reshape(-1, BANDS, BAND_ROWS)
                keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(counts), 1))
                for k in range(BAND_ROWS):
                    keys = mix64(keys + signature[:, :, k])
                yield pa.RecordBatch.from_arrays([
                    ids.slice(row, len(counts)), pa.array(counts.astype(np.int64)),
                    pa.array(_sums(mix64(hashes), counts).view(np.int64)),
                    pa.array(_sums(mix64(hashes ^ np.uint64(_STEP)), counts).view(np.int64)),
                    pa.FixedSizeListArray.from_arrays(pa.array(keys.reshape(-1).view(np.int64)), BANDS).cast(pa.list_(pa.int64())),
                ], names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes, counts in shingle_sets(batch.column(1), words):
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(counts)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes.view(np.int64))),
                ], names=["doc", "shingles"])

    return run


def _confirm(percent: int):
    """Links that join each right-hand set with every left-hand component holding a set with 100 * intersection >= percent * union.

    Only as many links are returned as it takes to connect the same sets.
    """

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            sizes = left["shingles"].map(len).to_numpy()
            pool, owner = np.concatenate(left["shingles"].to_list()), np.repeat(np.arange(len(left)), sizes)
            order = np.argsort(pool, kind="stable")
            pool, owner = pool[order], owner[order]
            ids = left["doc"].to_numpy()
            places = left["component"].to_numpy() if "component" in left else np.full(len(left), -1)
            for doc, place, shingles in zip(right["doc"], right.get("component", right["doc"]), right["shingles"]):
                start, end = np.searchsorted(pool, shingles), np.searchsorted(pool, shingles, side="right")
                times = end - start
                at = np.repeat(start - (np.cumsum(times) - times), times) + np.arange(times.sum())
                shared = np.bincount(owner[at], minlength=len(left))
                shared[places == place] = -1  # joined already
                linked = np.flatnonzero(100 * shared >= percent * (sizes + len(shingles) - shared))
                _, first = np.unique(places[linked], return_index=True)
                found += [(doc, other) for other in ids[linked[first]]]
        return pd.DataFrame([(a, b) for a, b in forest(found).items() if a != b], columns=["a", "b"], dtype="int64")

    return run


def _mixed_buckets(entries: DataFrame, groups: DataFrame, step: int) -> tuple[DataFrame, DataFrame]:
    """Bucket entries with their components; and the buckets that hold several, each with its size, a pivot and its largest component."""
    sizes = groups.groupBy("component").agg(F.count("*").alias("members"))
    placed = entries.join(groups.join(sizes, "component"), "doc")
    seat = F.struct(F.xxhash64("doc", F.lit(step)).alias("draw"), "doc", "component")
    buckets = placed.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"),
        F.min(seat).alias("pivot"), F.max(F.struct("members", "component")).alias("largest"))
    return placed.drop("members"), buckets.filter("low < high").drop("low", "high")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Near-duplicate groups of ``docs`` (doc_id, text; other columns are ignored).

    Returns doc_id, n_shingles (size of the document's set of distinct
    ``words``-word shingles), component_id (smallest doc_id reachable over links,
    itself included) and kept (whether doc_id is that smallest). Two documents are
    linked when 100 * shared >= percent * united shingles; links are confirmed
    on the full sets. A text with fewer words is one shingle. A text that is
    null or has no word has an empty set and is linked with nothing. A repeated
    doc_id gives one row per input row. Rows without a doc_id are left out. An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    tables = WorkTables(spark, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).filter("doc_id is not null")
    sketches = tables.save(texts.mapInArrow(
        _sketch(words), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "sketches")

    filled = sketches.filter("n_shingles > 0")
    classes = tables.save(filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("doc")), "classes")
    first = filled.join(classes, (filled["doc_id"] == classes["doc"]) & (filled["set_a"] == classes["set_a"]) & (filled["set_b"] == classes["set_b"]))
    entries = first.select("doc", F.explode("bands").alias("bucket")).distinct()
    shared = entries.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket")
    entries = tables.save(entries.join(shared, "bucket"), "entries")
    groups = tables.save(entries.select("doc").distinct().withColumn("component", F.col("doc")), "groups")
    wanted = texts.join(groups, texts["doc_id"] == groups["doc"], "left_semi")
    sets = tables.save(wanted.mapInArrow(_sets(words), "doc long, shingles array<long>").dropDuplicates(["doc"]), "sets")

    def join_groups(links: DataFrame, step: int) -> DataFrame:
        links = tables.save(links, f"links-{step}")
        known = groups.filter("doc <> component").select(F.col("doc").alias("a"), F.col("component").alias("b"))
        joined = components(known.unionByName(links), tables).withColumnRenamed("id", "doc")
        return tables.save(groups.select("doc").join(joined, "doc", "left")
                           .select("doc", F.coalesce("component", "doc").alias("component")), f"groups-{step}")

    def compare(homes: DataFrame, visitors: DataFrame, key: str) -> DataFrame:
        return compare_blocks(homes.join(sets, "doc"), visitors.join(sets, "doc"), [key], ("doc", "doc"), BLOCK_ROWS,
                              _confirm(percent), "a long, b long")

    for step in range(PIVOT_ROUNDS + 1):
        placed, mixed = _mixed_buckets(entries, groups, step)
        apart = placed.join(mixed, "bucket")
        if step < PIVOT_ROUNDS:  # one document of the bucket
            chosen = apart.filter("component <> pivot.component").groupBy("doc").agg(F.min("pivot").alias("pivot"))
            chosen = chosen.select("doc", F.col("pivot.doc").alias("home"))
        else:  # all documents of the bucket's largest component
            chosen = apart.filter("component <> largest.component").groupBy("doc").agg(F.max("largest").alias("largest"))
            chosen = chosen.select("doc", F.col("largest.component").alias("home"))
        chosen = tables.save(chosen, f"chosen-{step}")
        if chosen.isEmpty():
            break  # no bucket holds two components
        homes = chosen.select("home").distinct()
        members = groups.select("doc", (F.col("doc") if step < PIVOT_ROUNDS else F.col("component")).alias("home"))
        groups = join_groups(compare(members.join(homes, "home"), chosen, "home"), step)
    else:
        placed, mixed = _mixed_buckets(entries, groups, step)
        apart = tables.save(placed.join(mixed, "bucket").select("bucket", "doc", "component", "n", "largest"), "apart")
        # Small buckets: every pair of components once, however many buckets they share.
        small = apart.filter(F.col("n") <= SMALL_BUCKET).select("bucket", "component").distinct()
        pairs = small.join(small.toDF("bucket", "home"), "bucket").filter("home < component").select("home", "component").distinct()
        pairs = tables.save(pairs, "pairs")
        homes = groups.withColumnRenamed("component", "home").join(pairs.select("home").distinct(), "home")
        links = compare(homes, groups.join(pairs, "component").select("doc", "home"), "home")
        # Large ones: all that is outside the largest component against the whole bucket, in blocks.
        large = apart.filter(F.col("n") > SMALL_BUCKET)
        more = compare(large.select("bucket", "doc", "component"), large.filter("component <> largest.component").select("bucket", "doc", "component"), "bucket")
        groups = join_groups(links.unionByName(more), step + 1)
    tables.drop("sets", "entries")

    classes = classes.join(groups, "doc", "left").select("set_a", "set_b", F.coalesce("component", "doc").alias("component"))
    return (sketches.drop("bands").join(classes, ["set_a", "set_b"], "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))
