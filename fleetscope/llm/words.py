"""Word hashes of whole texts, computed on Arrow's text buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return (``[^\\x20\\x09-\\x0D]+``), with A-Z lower-cased. Each word becomes a 64-bit hash. All words of a block of
texts are hashed together with numpy, so no Python object per word is made.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are hashed in blocks of about this many bytes, which bounds a task's memory.
BLOCK_BYTES = 2_000_000

_WORD = np.ones(256, dtype=np.uint8)
_WORD[[0x20, *range(0x09, 0x0E)]] = 0
#: Letters (with all non-ASCII bytes), digits, and other characters as runs of their own.
LETTERS, DIGITS, MARKS = 1, 2, 3
KINDS = _WORD * MARKS
KINDS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = LETTERS
KINDS[ord("0"):ord("9") + 1] = DIGITS
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= 2 * BLOCK_BYTES:
            _powers[base] = have
    return have[:n]


@dataclass
class Words:
    """Words of a block of texts, in text order."""

    hashes: np.ndarray  # uint64, one per word
    doc: np.ndarray     # row of each word within the block
    counts: np.ndarray  # words per row


class ByteHashes:
    """Hashes of any byte ranges of one block, each in constant time."""

    def __init__(self, data: np.ndarray, lower: bool = True):
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.multiply(_BYTE_VALUES[_LOWER[data] if lower else data], _power(_BASE, len(data)), out=self.total[1:])
        np.cumsum(self.total, out=self.total)
        self.back = _power(_BASE_INVERSE, len(data))

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of non-empty ranges; equal bytes give equal hashes wherever they lie."""
        return mix64((self.total[ends] - self.total[starts]) * self.back[starts])


def runs(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, row) of every longest run of bytes of one kind within a text; kind 0 separates."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    kind = kinds[data]
    change = np.ones(len(data) + 1, dtype=bool)
    np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
    change[offsets] = True
    edges = np.flatnonzero(change)
    starts, ends = edges[:-1], edges[1:]
    filled = kind[starts] > 0
    starts, ends = starts[filled], ends[filled]
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of rows; nulls count as empty texts."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def hash_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Hash every word of the texts that lie in ``data`` between ``offsets``."""
    starts, ends, doc = runs(data, offsets, _WORD)
    return Words(ByteHashes(data).ranges(starts, ends), doc, np.bincount(doc, minlength=len(offsets) - 1))


def hash_shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, row) of every run of ``size`` words; a shorter text gives its whole sequence once."""
    starts = np.cumsum(words.counts) - words.counts
    within = np.arange(len(words.hashes)) - starts[words.doc]
    left = words.counts[words.doc] - within  # words from here to the text's end
    take = np.flatnonzero((left >= size) | (within == 0))
    length = np.minimum(left[take], size)
    out = words.hashes[take] + length.astype(np.uint64)
    for k in range(1, size):
        more = np.flatnonzero(length > k)
        out[more] = mix64(out[more] * np.uint64(_BASE)) + words.hashes[take[more] + k]
    return mix64(out), words.doc[take]


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, distinct shingle hashes, set sizes per row) for blocks of rows, sorted within each row."""
    for row, data, offsets in text_blocks(texts):
        hashes, doc = hash_shingles(hash_words(data, offsets), size)
        counts = np.bincount(doc, minlength=len(offsets) - 1)
        ends = np.cumsum(counts)
        for start, end in zip(ends - counts, ends):
            hashes[start:end].sort()
        keep = np.ones(len(hashes), dtype=bool)
        keep[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
        yield row, hashes[keep], np.bincount(doc[keep], minlength=len(offsets) - 1)
