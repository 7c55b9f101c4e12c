"""Toxicity of texts, with disguised words restored first.

Writers hide words behind digits and signs for letters ("1d10t"), spacing
("i d i o t") and repetition ("idiooot"). Each such span is read as a lattice of the
characters it may stand for, and the likeliest path under a character trigram
model is taken as what was meant (a noisy channel, decoded by Viterbi's algorithm).

Labelled documents give a lexicon of words and word beginnings that mark toxic
texts, each with a weight. A text's score is a logistic function of the weights that
its words, plain and restored, add up to.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.labelled import FIT_DOCUMENTS, fold, labelled_sample
from fleetscope.llm.words import KINDS, LETTERS, ByteHashes, runs, text_blocks

#: Letters that digits and signs stand for.
STANDS_FOR = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
#: Signs that only separate the letters of a word.
SEPARATES = " .-_*\t\n\r\v\f"
#: Lengths in bytes of the word beginnings that the lexicon may hold.
BEGINNINGS = (4, 5, 6, 7)
#: Restored spans that a task remembers; it starts over beyond that.
KNOWN_SPANS = 100_000
_SIGN, _SEPARATOR, _LETTER = np.zeros(256, bool), np.zeros(256, bool), KINDS == LETTERS
_SIGN[[ord(c) for c in STANDS_FOR]] = True
_SEPARATOR[[ord(c) for c in ".-_*"]] = True
_BEGINS = np.uint64(0xA0761D6478BD642F)


#: Letters that a corpus' trigrams are counted over, after the word boundary: a to z, and small Latin-1 letters.
#: So there are at most 60 ** 3 trigrams, whatever the corpus.
ALPHABET = "^abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
#: A corpus' trigrams weigh as much as this many in all, so its size doesn't change what the lexicon's words weigh.
CORPUS_WEIGHT = 1_000_000


def _letter_codes() -> tuple[np.ndarray, np.ndarray]:
    """Place in ALPHABET of single bytes, and of the second bytes of two-byte letters that start with 0xC3."""
    single, double = np.zeros(256, np.uint8), np.zeros(256, np.uint8)
    for code, letter in enumerate(ALPHABET[1:], 1):
        for form in {letter, letter.upper()}:
            found = form.encode()
            if len(found) == 1:
                single[found[0]] = code
            elif len(found) == 2 and found[0] == 0xC3:
                double[found[1]] = code
    return single, double


_SINGLE, _DOUBLE = _letter_codes()


def count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(trigram, times) of the words of a column of texts; a trigram is the number of its three places in ALPHABET."""
    size = len(ALPHABET)
    times = np.zeros(size ** 3, np.int64)
    for batch in batches:
        for _, data, offsets in text_blocks(batch.column(0)):
            codes, lead = _SINGLE[data], np.flatnonzero(data[:-1] == 0xC3)
            codes[lead + 1] = _DOUBLE[data[lead + 1]]
            kept = np.ones(len(codes), bool)
            kept[lead] = False
            cuts = np.zeros(len(codes), bool)  # words don't run on from one text to the next
            starts = offsets[1:-1][offsets[1:-1] < len(codes)]
            cuts[starts] = True
            codes = np.insert(codes[kept], np.flatnonzero(cuts[kept]), 0)
            codes = np.concatenate([[0], codes, [0]]).astype(np.int32)
            codes = codes[np.concatenate([[True], (codes[1:] > 0) | (codes[:-1] > 0)])]
            number = (codes[:-2] * size + codes[1:-1]) * size + codes[2:]
            times += np.bincount(number[codes[1:-1] > 0], minlength=size ** 3)
    seen = np.flatnonzero(times)
    yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(times[seen])], names=["trigram", "times"])


@dataclass
class LetterModel:
    """Character trigrams of words, smoothed by their bigrams and single characters."""

    counts: Counter = field(default_factory=Counter)

    def _add(self, before: str, char: str, times: float) -> None:
        for part in (before + char, before[1] + char, char, "", before + "?", before[1] + "?"):
            self.counts[part] += times

    def learn(self, word: str, times: float) -> None:
        word = f"^^{word}^"
        for k in range(2, len(word)):
            self._add(word[k - 2:k], word[k], times)

    @classmethod
    def of_corpus(cls, trigrams: np.ndarray, times: np.ndarray) -> "LetterModel":
        """A model from what ``count_letters`` found in a whole corpus."""
        model, size = cls(), len(ALPHABET)
        weight = CORPUS_WEIGHT / max(CORPUS_WEIGHT, int(times.sum()))
        for number, n in zip(trigrams.tolist(), (times * weight).tolist()):
            a, b, c = (ALPHABET[number // size ** 2], ALPHABET[number // size % size], ALPHABET[number % size])
            model._add(a + b, c, n)
            if a == "^":
                model._add("^^", b, n)  # every word starts once, whatever follows its first letter
        return model

    def chance(self, before: str, char: str) -> float:
        single = (self.counts[char] + 0.1) / (self.counts[""] + 30)
        double = (self.counts[before[1] + char] + 2 * single) / (self.counts[before[1] + "?"] + 2)
        return float(np.log((self.counts[before + char] + double) / (self.counts[before + "?"] + 1)))

    def restore(self, span: str) -> str:
        """The likeliest word behind ``span``, or words if separators stand between some."""
        paths = {"^^": (0.0, "")}
        for place, char in enumerate(span):
            following: dict[str, tuple[float, str]] = {}
            options = [(c, -0.5) for c in STANDS_FOR.get(char, "")] + [(char, 0.0 if char.isalpha() else -6.0)]
            if char in SEPARATES:
                options = [("", 0.0), (" ", 0.0)]  # within a word, or between two
            elif char == "!" and not span[place:].strip("!"):
                options.append(("", 0.0))  # an exclamation
            elif place and char == span[place - 1]:
                options.append(("", -0.5))  # the same letter once more
            for state, (score, word) in paths.items():
                for letter, cost in options:
                    if letter == " ":
                        if state != "^^":
                            total = score + self.chance(state, "^")
                            if "^^" not in following or total > following["^^"][0]:
                                following["^^"] = (total, word + " ")
                        continue
                    total = score + cost + (self.chance(state, letter) if letter else 0.0)
                    state_after = (state + letter)[-2:]
                    if state_after not in following or total > following[state_after][0]:
                        following[state_after] = (total, word + letter)
            paths = following
        return max((score + self.chance(state, "^"), word) for state, (score, word) in paths.items())[1]


def disguised(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, row) of the spans that may hide a word."""
    starts, ends, doc = runs(data, offsets, (KINDS > 0).astype(np.uint8))
    if not len(starts):
        return starts, ends, doc
    padded = np.concatenate([data, np.zeros(5, np.uint8)])
    at = [padded[k:len(data) + k] for k in range(5)]
    letter, sign = _LETTER[at[0]], _SIGN[at[0]]
    hint = (sign & _LETTER[at[1]]) | (letter & _SIGN[at[1]])
    hint |= letter & (at[0] == at[1]) & (at[1] == at[2])
    hint |= letter & _SEPARATOR[at[1]] & _LETTER[at[2]] & _SEPARATOR[at[3]] & _LETTER[at[4]]
    hidden = np.logical_or.reduceat(hint, starts) & np.logical_or.reduceat(letter, starts)
    # Single characters in a row, four or more, make one span.
    single = (ends - starts == 1) & (letter | sign)[starts]
    joined = single.copy()
    joined[1:] &= single[:-1] & (doc[1:] == doc[:-1])
    joined[0] = False
    heads = np.flatnonzero(~joined)
    tails = np.append(heads[1:], len(starts)) - 1
    spaced = tails - heads >= 3
    return (np.concatenate([starts[hidden], starts[heads[spaced]]]), np.concatenate([ends[hidden], ends[tails[spaced]]]),
            np.concatenate([doc[hidden], doc[heads[spaced]]]))


def word_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, keys, start) of every word of letters; keys hold its own hash and those of its beginnings (0 if too short)."""
    starts, ends, doc = runs(data, offsets, np.where(_LETTER, 1, 0).astype(np.uint8))
    hashes = ByteHashes(data)
    keys = np.zeros((len(BEGINNINGS) + 1, len(starts)), np.uint64)
    if len(starts):
        keys[0] = hashes.ranges(starts, ends)
    for k, size in enumerate(BEGINNINGS, 1):
        long = ends - starts >= size
        keys[k, long] = hashes.ranges(starts[long], starts[long] + size) ^ _BEGINS
    return doc, keys, starts


@dataclass
class ToxicityModel:
    letters: LetterModel
    keys: np.ndarray      # sorted hashes of the lexicon
    weights: np.ndarray   # weight of each
    slope: np.ndarray     # of the logistic function: intercept, total weight
    known: dict[str, str] = field(default_factory=dict)

    def restored(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The restored words of a block as a block of their own, with the row of each."""
        words, rows = [], []
        if len(self.known) > KNOWN_SPANS:
            self.known.clear()
        for start, end, row in zip(*disguised(data, offsets)):
            span = data[start:end].tobytes().decode("utf-8", "replace").lower().strip(".,;:?\"'()")
            if span not in self.known:
                self.known[span] = self.letters.restore(span)
            if self.known[span] != span.rstrip("!"):  # plain words count already
                words.append(self.known[span].encode())
                rows.append(row)
        return np.frombuffer(b"".join(words), np.uint8), np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64), np.array(rows, np.int64)

    def weight(self, keys: np.ndarray) -> np.ndarray:
        """Per word, the largest weight among its keys."""
        if not len(self.keys) or not keys.size:
            return np.zeros(keys.shape[1])
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.weights[at], 0.0).max(axis=0)

    def totals(self, texts: pa.Array) -> np.ndarray:
        """What the words of each text add up to."""
        out = np.zeros(len(texts))
        for first, data, offsets in text_blocks(texts):
            size = len(offsets) - 1
            doc, keys, _ = word_keys(data, offsets)
            out[first:first + size] += np.bincount(doc, weights=self.weight(keys), minlength=size)
            hidden, cuts, rows = self.restored(data, offsets)
            if len(rows):
                doc, keys, _ = word_keys(hidden, cuts)
                out[first:first + size] += np.bincount(rows[doc], weights=self.weight(keys), minlength=size)
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope[0] + self.slope[1] * np.log1p(self.totals(texts)), -30, 30)))


def _lexicon(docs: np.ndarray, keys: np.ndarray, labels: np.ndarray, least_documents: int = 4, least_weight: float = 2.0,
             enough: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Keys that mark toxic texts, with weights, from distinct (document, word) rows and their keys.

    The best key is taken again and again. Its words then count no more, and a
    document with ``enough`` marked words is explained. So words that merely occur
    in the same few documents, such as copies, are not taken for marks.
    """
    toxic, clean = max(labels.sum(), 1), max((1 - labels).sum(), 1)
    names, key = np.unique(keys, return_inverse=True)
    word, doc = np.tile(np.arange(len(docs)), len(keys)), np.tile(docs, len(keys))
    order = np.lexsort((doc, key.reshape(-1)))
    order = order[names[key.reshape(-1)[order]] > 0]
    key, word, doc = key.reshape(-1)[order], word[order], doc[order]

    def documents(key: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Documents per key; the rows are sorted by key and document."""
        first = np.ones(len(key), bool)
        first[1:] = (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])
        return np.bincount(key[first], minlength=len(names)).astype(float)

    bad_rows = labels[doc] == 1
    fine = documents(key[~bad_rows], doc[~bad_rows])
    key, word, doc = key[bad_rows], word[bad_rows], doc[bad_rows]
    found, weights, marked, open_word = [], [], np.zeros(len(labels), int), np.ones(len(docs), bool)
    while len(key):
        bad = documents(key, doc)
        weight = np.log((bad + 0.5) / toxic) - np.log((fine + 0.5) / clean)
        gain = np.where((bad >= least_documents) & (weight >= least_weight), bad * weight, 0)
        best = int(gain.argmax())
        if not gain[best]:
            break
        found.append(names[best])
        weights.append(weight[best])
        hit = key == best
        open_word[word[hit]] = False
        marked[np.unique(doc[hit])] += 1
        left = open_word[word] & (marked[doc] < enough)
        key, word, doc = key[left], word[left], doc[left]
    order = np.argsort(np.array(found, np.uint64))
    return np.array(found, np.uint64)[order], np.array(weights, float)[order]


def fit(texts: pa.Array, labels: np.ndarray, letters: LetterModel | None = None) -> ToxicityModel:
    """Lexicon and logistic function from labelled texts (1: toxic).

    ``letters`` is the character model of the whole corpus; without one, it is counted on
    the words of ``texts``. Words of the lexicon are added to either.
    """
    labels = np.asarray(labels, dtype=int)
    keys, docs = [np.zeros((len(BEGINNINGS) + 1, 0), np.uint64)], [np.zeros(0, np.int64)]
    words: Counter = Counter()
    for first, data, offsets in text_blocks(texts):
        doc, block, _ = word_keys(data, offsets)
        order = np.lexsort((block[0], doc))
        once = np.ones(len(doc), bool)
        once[1:] = (block[0][order][1:] != block[0][order][:-1]) | (doc[order][1:] != doc[order][:-1])
        keys.append(block[:, order[once]])
        docs.append(doc[order[once]] + first)
    for text in filter(None, texts.to_pylist()):
        words.update(text.lower().split())
    model = ToxicityModel(letters or LetterModel(), *_lexicon(np.concatenate(docs), np.concatenate(keys, axis=1), labels), np.array([-3.0, 1.0]))

    plain = [w.strip(".,;:!?\"'()") for w in words]
    plain = [w for w in plain if w.isalpha()]
    block = " ".join(plain).encode()
    _, block_keys, _ = word_keys(np.frombuffer(block, np.uint8), np.array([0, len(block)]))
    marks = model.weight(block_keys) if plain else []
    for word, mark in zip(plain, marks):
        if mark or letters is None:
            model.letters.learn(word, 50.0 if mark else 1.0)

    x, y = np.column_stack([np.ones(len(labels)), np.log1p(model.totals(texts))]), labels
    slope = np.zeros(2)
    for _ in range(25 if len(labels) else 0):
        chance = 1 / (1 + np.exp(-np.clip(x @ slope, -30, 30)))
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + 0.1 * np.eye(2)
        slope -= np.linalg.solve(curve, x.T @ (chance - y) + 0.1 * slope)
    model.slope = slope
    return model


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.value.scores(batch.column(1)))], names=["doc_id", "score"])

    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0, toxic: float = 0.5, limit: int = FIT_DOCUMENTS) -> DataFrame:
    """Toxicity of every document of ``docs`` (doc_id, text), learnt from ``labels`` (doc_id, toxic: 1 or 0).

    Returns doc_id, held_out (in the fold that is never learnt from), score (chance
    of label 1) and predicted (1 if score >= ``toxic``). Lexicon and logistic function are fitted on up
    to ``limit`` labelled documents; the character model is counted over all documents. Null and empty texts score as texts without a
    toxic word. Null labels and labels without a document are ignored; without
    any label, every score is 0.5. Repeated rows score alike, and an empty table gives
    an empty result.
    """
    sample = labelled_sample(docs, labels, "toxic", folds, held_out, limit).toArrow().to_pandas()
    counts = (docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count_letters, "trigram int, times long")
              .groupBy("trigram").agg(F.sum("times").alias("times")).orderBy("trigram").toArrow().to_pandas())
    letters = LetterModel.of_corpus(counts["trigram"].to_numpy(), counts["times"].to_numpy())
    model = fit(pa.array(sample["text"], pa.string()), sample["label"].to_numpy(), letters)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scored = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _score(shared), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.select("doc_id", (fold(folds) == held_out).alias("held_out"), "score", (F.col("score") >= toxic).cast("int").alias("predicted"))
