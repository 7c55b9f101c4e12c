"""Token counts of texts by byte-pair merging, without making token ids.

A text starts as one symbol per character. The adjacent pair with the lowest rank is
merged again and again: a heap holds the pairs, and a linked list the symbols that are
left. The count is the number of first symbols, less one for each merge. A
character outside the vocabulary counts as many symbols as it has bytes.

No vocabulary piece has a space after another character, so a text falls into
words that merge on their own, and equal words have equal counts. Words fall into parts in
the same way, between characters that stand side by side in no piece.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What the vocabulary writes for a space.
SPACE = "▁"
#: Words whose counts a task remembers, and the longest of them; it starts over beyond that, which bounds its memory.
KNOWN_WORDS, KNOWN_LENGTH = 500_000, 64
#: Characters of a text that are split into words at once.
SLICE = 1_000_000
_WORDS = re.compile(r" *[^ ]+| +")


class MergeCounter(dict):
    """Remembered counts of words, by a vocabulary's pieces and their ranks (lower merges first)."""

    def __init__(self, ranks: dict[str, float]):
        super().__init__()
        self.ranks = ranks
        self.beside = {piece[k:k + 2] for piece in ranks for k in range(len(piece) - 1)}
        if any(" " in piece.lstrip(" ") for piece in ranks):
            raise ValueError("pieces that hold a space after another character are not supported")

    @classmethod
    def from_model(cls, model: bytes) -> "MergeCounter":
        """A counter for a sentencepiece BPE model with byte fallback, no normalization and a leading space."""
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=model)
        usable = [k for k in range(pieces.get_piece_size()) if not (pieces.is_byte(k) or pieces.is_control(k) or pieces.is_unknown(k))]
        return cls({pieces.id_to_piece(k).replace(SPACE, " "): -pieces.get_score(k) for k in usable})

    def merge(self, part: str) -> int:
        """Symbols left of ``part`` once no adjacent pair makes a piece."""
        ranks, size = self.ranks, len(part)
        weight = [1 if char in ranks else len(char.encode()) for char in part]
        if size == 1:
            return weight[0]
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(ranks[pair], k, k + 1, k + 2) for k in range(size - 1) if (pair := part[k:k + 2]) in ranks]
        heapify(heap)
        total = sum(weight)
        while heap:
            _, left, right, end = heappop(heap)
            if after[left] != right or after[right] != end:
                continue  # one of the two has been merged since
            total -= weight[left] + weight[right] - 1
            weight[left], after[left], after[right] = 1, end, -1
            if end < size:
                before[end] = left
                pair = part[left:after[end]]
                if pair in ranks:
                    heappush(heap, (ranks[pair], left, end, after[end]))
            if left:
                first = before[left]
                pair = part[first:end]
                if pair in ranks:
                    heappush(heap, (ranks[pair], first, left, end))
        return total

    def __missing__(self, word: str) -> int:
        cuts = [0, *(k for k in range(1, len(word)) if word[k - 1:k + 1] not in self.beside), len(word)]
        if len(cuts) > 2:
            count = sum([self[word[a:b]] for a, b in zip(cuts, cuts[1:])])
        else:
            count = self.merge(word)
        if len(word) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = count
        return count

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        if not text:
            return 0
        text = " " + text.replace(SPACE, " ")
        total = start = 0
        while start < len(text):
            end = start + SLICE
            while end < len(text) and (text[end] != " " or text[end - 1] == " "):
                end = text.find(" ", end + 1)
                if end < 0:
                    end = len(text)
            total += sum(map(self.__getitem__, _WORDS.findall(text[start:end])))
            start = end
        return total


@lru_cache(maxsize=1)
def shared_counter(model: bytes) -> MergeCounter:
    """One counter for all tasks that a Python worker runs."""
    return MergeCounter.from_model(model)


def _count(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared_counter(model.value)
        for batch in batches:
            counts = [counter.count(text.as_py() or "") for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(counts, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Tokens of every text of ``docs`` (doc_id, text; others are ignored), by the sentencepiece model at ``model_path``.

    Returns doc_id, n_bytes (of the text in UTF-8), n_tokens and over_limit (more than
    ``limit`` tokens). Begin and end tokens aren't counted, and special tokens' strings are
    plain text. Null texts count as empty and have no tokens. Repeated rows are each counted,
    and an empty table gives an empty result. Long texts are split into words
    slice by slice; only a single word is ever merged as a whole.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    counted = rows.mapInArrow(_count(model), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
