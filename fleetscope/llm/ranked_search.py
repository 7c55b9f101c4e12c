"""Ranked lexical search of all documents for a set of queries.

Documents are indexed in shards: for every term that a query holds, the documents
that hold it, with their impacts on a score. For pairs of common terms the shard also
stores what both add to a score at most where their lists intersect, which is less than the
sum of their own maxima.

A query takes its terms by falling maximum. Once the terms that are left can't lift
an unseen document to the best found so far, only documents seen already are scored
to the end. Bounds for the terms left are sums over single terms and stored pairs,
whichever is less, so that point comes earlier than with single maxima.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.words import ByteHashes, runs, text_blocks
from fleetscope.session import WorkTables

#: Entries after which a shard of the index is closed.
SHARD_ENTRIES = 2_000_000
#: Common terms of which all pairs are stored, and queries that are broadcast at once.
PAIRED_TERMS, QUERY_BLOCK = 48, 5_000
#: A score unit, the weight of a document's length, and of it the share (per cent) that the length decides.
UNIT, LENGTH_WEIGHT, LENGTH_SHARE = 1_000_000_000, 20, 50

#: Terms are runs of ASCII letters and digits and all characters beyond ASCII.
_TERM = np.zeros(256, np.uint8)
_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1

INDEX_COLUMNS = "docs binary, sizes binary, terms binary, starts binary, rows binary, times binary, n_docs long, n_terms long"


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, row) of every term of a block of texts; A-Z count as a-z."""
    starts, ends, doc = runs(data, offsets, _TERM)
    return ByteHashes(data).ranges(starts, ends), doc


def _index(vocabulary, most_entries: int):
    """One row per shard: documents, their sizes, and for each query term found the (document, times) list."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        held: list[tuple] = []
        entries = rows = 0

        def shard() -> pa.RecordBatch:
            docs, sizes, term, row, times = (np.concatenate([part[k] for part in held]) for k in range(5))
            order = np.argsort(term, kind="stable")  # rows stay in order within a term
            terms, starts = np.unique(term[order], return_index=True)
            columns = [docs, sizes, terms.astype(np.int32), np.append(starts, len(order)).astype(np.int64), row[order], times[order]]
            return pa.RecordBatch.from_arrays([*(pa.array([c.tobytes()], pa.binary()) for c in columns), pa.array([int((sizes > 0).sum())]),
                                               pa.array([int(sizes.sum())])], names=[c.split()[0] for c in INDEX_COLUMNS.split(", ")])

        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for first, data, offsets in text_blocks(batch.column(1)):
                hashes, doc = term_hashes(data, offsets)
                count = len(offsets) - 1
                place = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
                found = known[place] == hashes if len(known) else np.zeros(len(hashes), bool)
                entry, times = np.unique(place[found] * np.int64(count) + doc[found], return_counts=True)
                held.append((ids[first:first + count], np.bincount(doc, minlength=count).astype(np.int64), (entry // count).astype(np.int32),
                             (entry % count + rows).astype(np.int32), times.astype(np.int32)))
                entries, rows = entries + len(entry) + count, rows + count
                if entries >= most_entries:
                    yield shard()
                    held, entries, rows = [], 0, 0
        if held:
            yield shard()

    return run


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for terms, starts in zip(batch.column(0), batch.column(1)):
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(terms.as_py(), np.int32)), pa.array(np.diff(np.frombuffer(starts.as_py(), np.int64)))],
                                             names=["term", "n_docs"])


@dataclass
class Queries:
    """A block of queries, with what the whole corpus says about their terms."""

    ids: list[int]
    terms: list[np.ndarray]   # places in the vocabulary, per query
    weights: np.ndarray       # per term of the vocabulary
    common: np.ndarray        # terms of which all pairs are stored
    n_docs: int
    n_terms: int


class Shard:
    """Impact lists of one part of the documents, with the maxima of terms and of pairs of terms."""

    def __init__(self, row: dict, queries: Queries):
        self.docs = np.frombuffer(row["docs"], np.int64)
        sizes = np.frombuffer(row["sizes"], np.int64)
        terms, starts = np.frombuffer(row["terms"], np.int32), np.frombuffer(row["starts"], np.int64)
        rows, times = np.frombuffer(row["rows"], np.int32), np.frombuffer(row["times"], np.int32).astype(np.int64)
        length = 100 - LENGTH_SHARE + (LENGTH_SHARE * sizes * queries.n_docs) // queries.n_terms
        impacts = np.repeat(queries.weights[terms], np.diff(starts)) * ((UNIT * times) // (1000 * times + LENGTH_WEIGHT * length[rows]))
        self.lists = {t: (rows[a:b], impacts[a:b]) for t, a, b in zip(terms.tolist(), starts[:-1], starts[1:])}
        self.most = {t: int(impacts.max()) for t, (_, impacts) in self.lists.items()}
        self.pairs = self._pairs([t for t in queries.common.tolist() if t in self.lists])

    def _pairs(self, terms: list[int]) -> dict[tuple[int, int], int]:
        """What two terms add to a score at most: together where their lists intersect, else one of them alone."""
        table = np.zeros((len(terms), len(self.docs)), np.int64)
        for k, t in enumerate(terms):
            rows, impacts = self.lists[t]
            table[k, rows] = impacts
        pairs = {}
        for k, t in enumerate(terms):
            rows, impacts = self.lists[t]
            both = (table[k + 1:, rows] + impacts).max(axis=1) if k + 1 < len(terms) else []
            for other, joint in zip(terms[k + 1:], both):
                pairs[t, other] = pairs[other, t] = max(int(joint), self.most[other])
        return pairs

    def bounds(self, terms: list[int]) -> list[int]:
        """For each k, the most that the first k terms add to a score."""
        out = [0]
        for k, t in enumerate(terms):
            out.append(out[-1] + self.most[t])
            if k and (t, terms[k - 1]) in self.pairs:
                out[-1] = min(out[-1], out[-3] + self.pairs[t, terms[k - 1]])
        return out

    def best(self, terms: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """(documents, scores) of the ``count`` best documents, best first, ties to the smaller id."""
        terms = sorted((t for t in terms.tolist() if t in self.lists and self.most[t]), key=lambda t: (self.most[t], t))
        bounds, left, worst = self.bounds(terms), len(terms), 0
        scores = np.zeros(len(self.docs), np.int64)
        while left and bounds[left] >= worst:  # an unseen document may still be among the best
            left -= 1
            rows, impacts = self.lists[terms[left]]
            scores[rows] += impacts
            seen = scores[scores > 0]
            if len(seen) >= count:
                worst = int(np.partition(seen, len(seen) - count)[len(seen) - count])
        rows = np.flatnonzero((scores > 0) & (scores + bounds[left] >= worst))
        found = scores[rows]
        while left:
            left -= 1
            held, impacts = self.lists[terms[left]]
            place = np.minimum(np.searchsorted(held, rows), len(held) - 1)
            found = found + np.where(held[place] == rows, impacts[place], 0)
            near = found + bounds[left] >= worst
            rows, found = rows[near], found[near]
        order = np.lexsort((self.docs[rows], -found))[:count]
        return self.docs[rows[order]], found[order]


def _search(shared, count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        for batch in batches if queries.ids else ():
            for row in range(len(batch)):
                shard = Shard(batch.slice(row, 1).to_pylist()[0], queries)
                found = [shard.best(terms, count) for terms in queries.terms]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(np.array(queries.ids, np.int64), [len(docs) for docs, _ in found])),
                    pa.array(np.concatenate([docs for docs, _ in found])), pa.array(np.concatenate([scores for _, scores in found]))],
                    names=["item_id", "doc_id", "score"])

    return run


def _search_block(docs: DataFrame, items: DataFrame, count: int, tables: WorkTables) -> DataFrame:
    spark = docs.sparkSession
    asked = items.toArrow()
    texts = asked["text"].combine_chunks() if asked.num_rows else pa.array([], pa.string())
    hashes, owner = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for first, data, offsets in text_blocks(texts):
        found, row = term_hashes(data, offsets)
        hashes.append(found)
        owner.append(row + first)
    vocabulary, place = np.unique(np.concatenate(hashes), return_inverse=True)
    owner, place = np.concatenate(owner), place.reshape(-1)

    index = tables.save(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                        .filter("doc_id is not null").mapInArrow(_index(spark.sparkContext.broadcast(vocabulary), SHARD_ENTRIES), INDEX_COLUMNS), "index")
    total = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = index.select("terms", "starts").mapInArrow(_lists, "term int, n_docs long").groupBy("term").agg(F.sum("n_docs").alias("n_docs")).toArrow()
    n_docs = np.zeros(len(vocabulary), np.int64)
    n_docs[held["term"].to_numpy()] = held["n_docs"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * total[0] + 2) / (2 * n + 1))) for n in n_docs.tolist()], np.int64)
    queries = Queries(asked["item_id"].to_pylist(), [np.unique(place[owner == k]) for k in range(asked.num_rows)], weights,
                      np.argsort(-n_docs, kind="stable")[:PAIRED_TERMS], total[0], max(total[1], 1))
    return index.mapInArrow(_search(spark.sparkContext.broadcast(queries), count), "item_id long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, count: int = 50) -> DataFrame:
    """The ``count`` best documents of ``docs`` (doc_id, text) for the terms of each row of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score, best first, equal scores by ascending
    doc_id. All numbers but a term's weight are integers. With N documents that hold a term,
    of which df hold this one, the weight is floor(1000 ln((2N+2)/(2df+1))). A document's score
    adds up each distinct term's weight times a fraction that grows with its occurrences
    and falls with the document's length.

    Documents that share no term with an item, or only terms without weight, aren't returned. Null and
    empty texts have no terms; an item without terms has no rows, and neither have rows without an id.
    Items with one item_id are one item with all their terms. A document given several
    times is ranked as often. An empty side gives an empty result.
    """
    tables = WorkTables(docs.sparkSession, "ranked-search")
    items = tables.save(items.filter("item_id is not null").groupBy(F.col("item_id").cast("long").alias("item_id"))
                        .agg(F.concat_ws(" ", F.collect_list("text")).alias("text")), "items")
    blocks = max(1, -(-items.count() // QUERY_BLOCK))
    found = None
    for k in range(blocks):
        part = _search_block(docs, items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k), count, tables)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count).select("item_id", "rank", "doc_id", "score")
