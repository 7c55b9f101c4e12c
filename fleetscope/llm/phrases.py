"""Phrases whose words stand together more often than chance, by Toivonen's method.

A sample of documents proposes phrases that may be frequent. One full pass then counts, exactly,
the proposed phrases and their negative border: phrases that weren't proposed, but whose
parts (the phrase without its last or its first word) were. No other phrase can be
frequent unless one of the border is. If some of the border are frequent,
they join the proposals, and a further pass counts the phrases that now have both parts among
them, until no pass finds more.

What is proposed reaches the tasks as a bitmap of fixed size, however many phrases there are. Two
phrases may share a bit; then more is counted than needed, and all counts stay exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.words import ByteHashes, mix64, runs, text_blocks
from fleetscope.session import WorkTables

#: Most words of a phrase.
LONGEST = 5
#: One document in this many is in the sample, which proposes what would reach this share of the wanted count.
SAMPLE, SAFETY = 8, 0.4
#: Bits of the bitmap of proposed phrases (4 MB).
FILTER_BITS = 25
#: Distinct phrases whose counts a task holds before it passes them on.
HELD_PHRASES = 1_000_000
#: Language of texts that name none.
UNKNOWN = "und"

_BREAK = np.zeros(256, np.uint8)
_BREAK[[ord(c) for c in ".,;:!?"] + [*range(0x0A, 0x0E)]] = 1
_WORD = 1 - _BREAK
_WORD[[0x20, 0x09]] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _numbered(hashes: np.ndarray, size: int) -> np.ndarray:
    """Phrase numbers: a hash with the phrase's size in the last three bits."""
    return (hashes & ~np.uint64(7) | np.uint64(size)).view(np.int64)


class Bitmap:
    """Which phrases are proposed, by a part of their number."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits
        self.shift = np.uint64(64 - (8 * len(bits)).bit_length() + 1)

    @staticmethod
    def place(phrase: Column) -> Column:
        return F.shiftrightunsigned(phrase, 64 - FILTER_BITS) + 1  # Spark numbers the bits from 1

    @classmethod
    def of(cls, phrases: DataFrame) -> "Bitmap":
        """Built in Spark from a column ``phrase``; only the bitmap itself reaches the driver."""
        place = cls.place(F.col("phrase"))
        parts = phrases.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
        for row in parts.toLocalIterator():
            at = (row.part - 1) * 4096
            bits[at:at + 4096] = np.frombuffer(row.bits, np.uint8)
        return cls(bits)

    def holds(self, phrases: np.ndarray) -> np.ndarray:
        place = phrases.view(np.uint64) >> self.shift
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


class Block:
    """The words of a block of texts; a phrase's hash follows from that of its first words and its last word."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray):
        self.data = data
        self.starts, self.ends, self.doc = runs(data, offsets, _WORD)
        self.words = ByteHashes(data).ranges(self.starts, self.ends)
        self.languages = languages
        piece = np.cumsum(_BREAK[data], dtype=np.int64)[self.starts]
        change = np.ones(len(piece) + 1, bool)
        change[1:-1] = (piece[1:] != piece[:-1]) | (self.doc[1:] != self.doc[:-1])
        edges = np.flatnonzero(change)
        self.left = np.repeat(edges[1:], np.diff(edges)) - np.arange(len(piece))  # words from here to the piece's end

    def levels(self, proposed: Bitmap | None, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """(size, first words, phrase numbers, whether each is proposed) of the phrases whose parts are proposed."""
        at, hashes = np.arange(len(self.words)), mix64(self.words + self.languages[self.doc])
        for size in range(1, longest + 1):
            phrases = _numbered(hashes, size)
            known = proposed.holds(phrases) if proposed else np.zeros(len(phrases), bool)
            yield size, at, phrases, known
            follows = np.zeros(len(at), bool)
            follows[:-1] = known[:-1] & known[1:] & (at[1:] == at[:-1] + 1) & (self.left[at[:-1]] > size)
            at, hashes = at[follows], hashes[follows]
            hashes = mix64(hashes * _STEP + self.words[at + size])


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[Block, list[str]]]:
    """Blocks of a batch of (lang, text)."""
    names = batch.column(0).to_pylist()
    number = {name: int.from_bytes(blake2b(name.encode(), digest_size=8).digest(), "little") for name in set(names)}
    languages = np.array([number[name] for name in names], np.uint64)
    for first, data, offsets in text_blocks(batch.column(1)):
        own = slice(first, first + len(offsets) - 1)
        yield Block(data, offsets, languages[own]), names[own]


def _count(proposed, before, sizes: range, most_held: int):
    """(phrase, times): phrases of ``sizes`` with both parts in ``proposed`` but not both in ``before``.

    All words are counted, and under size 0 the words of each language.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, old = proposed and proposed.value, before and before.value
        held, waiting, n_waiting = (np.zeros(0, np.int64), np.zeros(0, np.int64)), [], 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            phrases, times = (np.concatenate([held[k], *(part[k] for part in waiting)]) for k in (0, 1))
            order = np.argsort(phrases)
            phrases, times = phrases[order], times[order]
            first = np.flatnonzero(np.concatenate([[True], phrases[1:] != phrases[:-1]])[:len(phrases)])
            return phrases[first], np.add.reduceat(times, first) if len(first) else times

        def batch_of(counts: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts[0]), pa.array(counts[1])], names=["phrase", "times"])

        for batch in batches:
            for block, _ in _blocks(batch):
                if 1 in sizes and not old:
                    waiting.append(np.unique(_numbered(block.languages[block.doc], 0), return_counts=True))
                part_before = np.ones(len(block.words) + 1, bool)  # whether ``before`` held the phrase that starts here
                for size, at, phrases, _ in block.levels(known, sizes[-1]):
                    done = part_before[at] & part_before[at + 1] if old else np.zeros(len(at), bool)
                    if size in sizes:
                        waiting.append(np.unique(phrases[~done], return_counts=True))
                        n_waiting += len(waiting[-1][0])
                    if old:
                        part_before[:] = False
                        part_before[at] = done & old.holds(phrases)
                if n_waiting > most_held:
                    held, waiting, n_waiting = merged(), [], 0
                    if len(held[0]) > most_held:
                        yield batch_of(held)
                        held = (held[0][:0], held[1][:0])
        yield batch_of(merged())

    return run


def _name(frequent, wanted, most_held: int):
    """(phrase, lang, text) of the phrases in ``wanted``, some of ``frequent``, once for every stretch of texts that a task holds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for batch in batches:
            for block, names in _blocks(batch):
                rows: list[tuple] = []
                new = [seen]
                docs, firsts = np.unique(block.languages, return_index=True)
                for number, doc in zip(_numbered(docs, 0), firsts.tolist()):
                    if number not in seen:
                        rows.append((int(number), names[doc], ""))
                new.append(np.setdiff1d(_numbered(docs, 0), seen))
                for size, at, phrases, _ in block.levels(frequent.value, LONGEST):
                    known = wanted.value.holds(phrases)
                    found, first = np.unique(phrases[known], return_index=True)
                    fresh = np.isin(found, seen, assume_unique=True, invert=True)
                    new.append(found[fresh])
                    start = at[known][first[fresh]]
                    for phrase, k, a, b in zip(found[fresh].tolist(), start.tolist(), block.starts[start].tolist(), block.ends[start + size - 1].tolist()):
                        words = block.data[a:b].tobytes().lower().replace(b"\t", b" ").split(b" ")
                        rows.append((phrase, names[block.doc[k]], b" ".join(filter(None, words)).decode()))
                seen = np.concatenate(new)
                if len(seen) > most_held:
                    seen = seen[:0]
                columns = list(zip(*rows)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.string())],
                                                 names=["phrase", "lang", "text"])

    return run


def _names(frequent: DataFrame, samples: list[DataFrame], tables: WorkTables) -> DataFrame:
    """(phrase, name: lang and text) of every row of ``frequent``.

    Most phrases are found in the first of ``samples``, a small part of the texts, so few tasks
    name the same one. The next is only searched for those that are still without a name.
    """
    spark = frequent.sparkSession
    known = spark.sparkContext.broadcast(Bitmap.of(frequent))
    left, named = frequent.select("phrase"), None
    for k, texts in enumerate(samples):
        wanted = spark.sparkContext.broadcast(Bitmap.of(left)) if k else known
        found = tables.save(texts.mapInArrow(_name(known, wanted, HELD_PHRASES), "phrase long, lang string, text string")
                            .join(left, "phrase", "left_semi").groupBy("phrase").agg(F.min(F.struct("lang", "text")).alias("name")), f"named-{k}")
        named = found if named is None else named.unionByName(found)
        left = tables.save(left.join(found, "phrase", "left_anti"), f"unnamed-{k}")
        if left.isEmpty():
            break
    return named


def frequent_phrases(docs: DataFrame, sample: DataFrame, least: int, tables: WorkTables, longest: int = LONGEST) -> DataFrame:
    """(phrase, times) of all phrases of up to ``longest`` words that ``docs`` (lang, text) hold ``least`` times or more.

    ``sample`` is one in SAMPLE of their rows. The result doesn't depend on it, only the number of passes does.

    phrase is a number whose last three bits are the phrase's size; size 0 stands for all words of a language.
    """
    spark = docs.sparkSession

    def count(rows: DataFrame, sizes: range, proposed: Bitmap | None, before: Bitmap | None = None) -> DataFrame:
        share = [bits and spark.sparkContext.broadcast(bits) for bits in (proposed, before)]
        return rows.mapInArrow(_count(*share, sizes, HELD_PHRASES), "phrase long, times long").groupBy("phrase").agg(F.sum("times").alias("times"))

    # The sample proposes phrases, one size after the other.
    enough = max(2, int(SAFETY * least / SAMPLE))
    proposals = bits = None
    for size in range(1, longest):
        found = tables.save(count(sample, range(size, size + 1), bits).filter(F.col("times") >= enough).select("phrase"), f"proposed-{size}")
        proposals = found if proposals is None else proposals.unionByName(found)
        bits = Bitmap.of(proposals)

    frequent = tables.save(count(docs, range(1, longest + 1), bits).filter(F.col("times") >= least), "frequent-0")
    failures, step = frequent, 0
    while True:
        # Phrases of the border that turned out frequent; the longest have no longer ones to propose.
        failures = tables.save(failures.select("phrase").filter(F.col("phrase").bitwiseAND(7).between(1, longest - 1))
                               .join(proposals, "phrase", "left_anti"), f"failures-{step}")
        if failures.isEmpty():
            return frequent
        step += 1
        proposals, before = proposals.unionByName(failures), bits
        bits = Bitmap.of(proposals)
        failures = tables.save(count(docs, range(2, longest + 1), bits, before).filter(F.col("times") >= least), f"frequent-{step}")
        frequent = frequent.unionByName(failures)


def _first_words(n: Column) -> Column:
    return F.array_join(F.slice("words", F.lit(1), n), " ")


def _last_words(n: Column) -> Column:
    return F.array_join(F.slice("words", F.col("size") - n + 1, n), " ")


def collocations(docs: DataFrame, least: int = 100, count: int = 2_000) -> DataFrame:
    """The ``count`` phrases of each language whose words belong together most.

    ``docs`` has doc_id, text and lang. A-Z count as a-z. Texts fall into pieces at the
    marks ``.,;:!?`` and line ends, pieces into words at spaces and tabs, and a phrase is 2 to 5 words in a row
    in one piece, found at least ``least`` times in its language.

    Returns lang, rank (from 1), phrase, a (its occurrences), l and r (those of the parts it is cut into), n (all words
    of the language) and score = floor(1000 a n / (l r)), of the cut with the lowest score; ties go to the
    shortest first part. Phrases that occur only within one longer phrase are left out. Equal scores rank by
    falling a, then by phrase. Null texts have no words, texts without a language
    count as ``und``, repeated rows count each time, and an empty table gives an empty result.
    """
    tables = WorkTables(docs.sparkSession, "phrases")
    docs = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = docs.select("lang", "text")
    sample = tables.save(docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0).select("lang", "text"), "sample")
    frequent = frequent_phrases(texts, sample, least, tables)
    phrases = tables.save(frequent.join(_names(frequent, [sample, texts], tables), "phrase").select(
        "name.lang", F.col("name.text").alias("phrase"), F.col("phrase").bitwiseAND(7).cast("int").alias("size"), F.col("times").alias("a")), "phrases")

    found = phrases.filter("size > 1").withColumn("words", F.split("phrase", " "))
    longer = found.filter("size > 2").select("lang", F.explode(F.array(_first_words(F.col("size") - 1), _last_words(F.col("size") - 1))).alias("phrase"), "a")
    kept = found.join(longer.distinct(), ["lang", "phrase", "a"], "left_anti")

    total = phrases.filter("size = 0").select("lang", F.col("a").alias("n"))
    cuts = kept.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", _first_words(F.col("cut")).alias("left"), _last_words(F.col("size") - F.col("cut")).alias("right"))
    part = phrases.filter("size between 1 and 4")
    scored = (cuts.join(part.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
              .join(part.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"]).join(total, "lang"))
    wide = {c: F.col(c).cast("decimal(18,0)") for c in "alrn"}
    scored = scored.withColumn("top", F.lit(1000).cast("decimal(4,0)") * wide["a"] * wide["n"]).withColumn("bottom", wide["l"] * wide["r"])
    scored = scored.withColumn("score", F.expr("top div bottom"))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.select("lang", "phrase", "a", "least.l", "least.r", "n", "least.score").withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= count).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
