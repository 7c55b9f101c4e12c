"""Pack documents into training sequences of one capacity.

Bins are kept in order of the room they have left. Each carries one bitmap of the
sources it holds and one of its duplicate clusters. A piece of text goes to the bin
with the least sufficient room; if that bin holds the same cluster, or as much of the source as it may, the
search goes on to the next larger one until a compatible bin is found, else a new
bin opens. Large pieces go first.

Documents are dealt at random into groups of bounded size, packed one per task. A
group is thousands of documents, so its last, half-filled bins hardly matter.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.words import hash_shingles, hash_words, text_blocks
from fleetscope.session import WorkTables

CAPACITY = 2048
#: Documents of a group.
GROUP_ROWS = 4_096
#: Sketch values per text; texts of similarity 0.8 share none of them with probability 0.2 ** 4.
CLUSTERS = 4
#: A source too large for one piece per bin may have this many times its even share in one: bins filled last hold many small pieces.
SHARES = 4
#: Part of the room that may stay empty to keep the pieces of one source apart.
SPARE = 0.5


def pack(sizes: list[int], sources: list, clusters: list[list], capacity: int, spare: float = SPARE) -> list[tuple[int, int]]:
    """(bin, place in the bin) for every piece; no bin holds a cluster twice, or a source above its share (None never conflicts).

    A source has one bit, unless keeping its pieces apart would leave more than ``spare`` of all room empty: then it has several,
    in proportion to its number of pieces. A bin that has all bits of a source set takes no more of it.
    """
    full_bins = max(1, -(-sum(sizes) // capacity))
    source_bits, used = {}, 0
    for s, n in Counter(s for s in sources if s is not None).items():
        share = 1 if n * (1 - spare) <= full_bins else -(-SHARES * n // full_bins)
        source_bits[s] = ((1 << share) - 1) << used
        used += share
    shared = Counter(c for group in clusters for c in set(group))
    cluster_bits = {c: 1 << k for k, c in enumerate(c for c, n in shared.items() if n > 1)}
    room: list[tuple[int, int]] = []  # (room left, bin), in order
    held_sources: list[int] = []
    held_clusters: list[int] = []
    out = [(0, 0)] * len(sizes)
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        source, cluster = source_bits.get(sources[k], 0), 0
        for c in clusters[k]:
            cluster |= cluster_bits.get(c, 0)
        at = bisect_left(room, (sizes[k], -1))
        while at < len(room) and (source and not source & ~held_sources[room[at][1]] or held_clusters[room[at][1]] & cluster):
            at += 1
        if at < len(room):
            left, number = room.pop(at)
        else:
            left, number = capacity, len(held_sources)
            held_sources.append(0)
            held_clusters.append(0)
        out[k] = (number, capacity - left)
        free = source & ~held_sources[number]
        held_sources[number] |= free & -free
        held_clusters[number] |= cluster
        if left > sizes[k]:
            insort(room, (left - sizes[k], number))
    return out


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each text, and the least shingle hash in each part of the hash range: its duplicate clusters."""
    for batch in batches:
        for first, data, offsets in text_blocks(batch.column(2)):
            words = hash_words(data, offsets)
            hashes, doc = hash_shingles(words, 5)
            least = np.full(len(words.counts) * CLUSTERS, np.iinfo(np.uint64).max, np.uint64)
            np.minimum.at(least, doc * CLUSTERS + (hashes >> np.uint64(62)).astype(np.int64), hashes)
            least = pa.array(least.view(np.int64), mask=least == np.iinfo(np.uint64).max)
            rows = len(words.counts)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, rows), batch.column(1).slice(first, rows), pa.array(words.counts.astype(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * CLUSTERS), least),
            ], names=["doc_id", "source", "size", "clusters"])


def _pack_group(capacity: int, spare: float):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "size"], kind="stable")
        pieces = []  # document, piece, first word, words, bin, place
        tails = []
        full = 0
        for k, size in enumerate(rows["size"]):
            for piece in range(size // capacity):
                pieces.append((k, piece, piece * capacity, capacity, full, 0))
                full += 1
            if size % capacity:
                tails.append((k, size // capacity, size - size % capacity, size % capacity))
        sources = [None if pd.isna(s) else s for s in rows["source"]]
        # A document is a cluster of its own, too, so that its copies part even if it is too short for shingles.
        clusters = [[int(c) for c in group if not pd.isna(c)] + ([] if pd.isna(doc) else [("document", doc)])
                    for doc, group in zip(rows["doc_id"], rows["clusters"])]
        places = pack([t[3] for t in tails], [sources[t[0]] for t in tails], [clusters[t[0]] for t in tails], capacity, spare)
        pieces += [(*tail, full + number, place) for tail, (number, place) in zip(tails, places)]
        pieces = np.array(pieces, dtype=np.int64).reshape(-1, 6)
        found = rows[["doc_id", "source"]].iloc[pieces[:, 0]].reset_index(drop=True)
        for k, name in enumerate(["piece", "first_word", "n_words", "bin_id", "place"], 1):
            found[name] = pieces[:, k]
        found["bin_id"] += int(rows["group"].iloc[0]) << 32
        return found

    return run


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, spare: float = SPARE) -> DataFrame:
    """Place the words of ``docs`` (doc_id, text, source; others are ignored) into bins of ``capacity`` words.

    Returns one row per piece: doc_id, source, piece (from 0), first_word, n_words,
    bin_id and place (its first position in the bin). A text longer than a bin
    fills whole bins, and its rest is packed like any other piece. Pieces that
    share a bin come from different duplicate clusters and different sources. Only a source so large that this
    would leave more than ``spare`` of the room empty has several in one, up to ``SHARES`` times its even share.
    A null source conflicts with nothing. A document given several times is packed as often,
    each time into another bin. Null and empty texts have no words and no row.
    An empty table gives an empty result.
    """
    tables = WorkTables(docs.sparkSession, "packing")
    source = F.col("source").cast("string").alias("source")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sized = docs.select("doc_id", source, F.col("text").cast("string").alias("text")).mapInArrow(
        _measure, f"doc_id {id_type}, source string, size long, clusters array<long>")
    sized = tables.save(sized.filter("size > 0"), "sizes")
    groups = max(1, -(-sized.count() // GROUP_ROWS))
    # Copies of a document must meet, so that they end in different bins; similar texts mostly do, by chance of the group.
    dealt = sized.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(groups)).cast("int"))
    return dealt.groupBy("group").applyInPandas(
        _pack_group(capacity, spare), f"doc_id {id_type}, source string, piece int, first_word long, n_words long, bin_id long, place long")
