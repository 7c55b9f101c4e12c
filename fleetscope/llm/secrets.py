"""Find secrets in texts: patterns first, then a small character network.

Three patterns find assigned secrets, access keys and long hexadecimal strings. Every
other long run of key-like characters, or what the patterns leave of it, is a candidate. A convolutional network reads
all characters of each candidate, in overlapping windows, and judges it by what it
learnt from labelled findings: what the patterns find in the corpus, ordinary words of
the corpus run together, and invented keys and harmless strings of other forms. Other
candidates of the corpus may be secrets or not, so nothing is learnt from them. The
threshold is the strictest that still finds a wanted share of held-out secrets.
"""

from __future__ import annotations

import hashlib
import itertools
import re
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.words import KINDS, runs, text_blocks

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LEAST = {"assign": 12, "access": 18, "hex": 16}
#: Order of the kinds at one start; ``model`` is what the network adds.
KIND_ORDER = {"assign": 0, "access": 1, "hex": 2, "model": 3}
CANDIDATE, LEAST_REST = re.compile(r"[A-Za-z0-9+/_=.-]{16,}"), 16
#: Kinds whose match may be the middle of a longer key.
GLUED, ALPHANUMERIC = ("access", "hex"), string.ascii_letters + string.digits
#: Words too short to be a candidate, and what joins them in harmless strings.
ORDINARY, JOINTS = re.compile(r"(?<![^\s])[A-Za-z]{2,15}(?![^\s.,;:!?])"), ("", "", "-", "_", ".", "/")
WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Documents and findings that the network is trained on at most.
FIT_DOCUMENTS, FIT_FINDINGS = 2_000, 2_000
#: Characters read: before a candidate, of it, and after it.
BEFORE, INSIDE, AFTER = 12, 40, 8
PLACEHOLDER = "[secret]"

_HEX_BYTES, _KEY_BYTES = np.zeros(256, np.uint8), np.zeros(256, np.uint8)
_HEX_BYTES[[*b"0123456789abcdef"]] = 1
_KEY_BYTES[[*b"+/_=.-"]] = 1
_KEY_BYTES[48:58] = _KEY_BYTES[65:91] = _KEY_BYTES[97:123] = 1


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the patterns' matches, leftmost first and not overlapping within a kind."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST["assign"]]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= LEAST["access"]]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text) if len(m[0]) >= LEAST["hex"]]
    return sorted(found, key=lambda s: (s[0], KIND_ORDER[s[2]]))


def candidates(text: str, known: list[tuple[int, int, str]]) -> list[tuple[int, int, int, int]]:
    """(start, end, first, last) of what known spans leave of key-like runs, and of the characters to judge it by.

    A long rest is judged by itself. A short one that a key or hexadecimal string runs
    into without a break is part of a longer key, and judged together with it.
    """
    found, spans, at = [], sorted(known), 0
    for run in CANDIDATE.finditer(text):
        while at < len(spans) and spans[at][1] <= run.start():
            at += 1
        start, before = run.start(), None
        for span in [*itertools.takewhile(lambda s: s[0] < run.end(), spans[at:]), (run.end(), run.end(), None)]:
            end = max(start, span[0])
            if end - start >= LEAST_REST:
                found.append((start, end, start, end))
            elif end > start:
                rest = text[start:end]
                if before in GLUED and (glued := len(rest) - len(rest.lstrip(ALPHANUMERIC))):
                    found.append((start, start + glued, max(run.start(), start - INSIDE // 2), start + glued))
                    start += glued
                if span[2] in GLUED and start < end and (glued := len(rest) - len(rest.rstrip(ALPHANUMERIC))):
                    found.append((end - glued, end, end - glued, min(run.end(), end + INSIDE // 2)))
            if span[1] >= start:
                start, before = span[1], span[2]
    return [c for c in found if any(x.isalnum() for x in text[c[0]:c[1]])]


def window(text: str, start: int, end: int) -> str:
    """Up to ``INSIDE`` characters of a candidate in their surroundings, as the network reads them."""
    end = min(end, start + INSIDE)
    return text[max(0, start - BEFORE):start].rjust(BEFORE) + text[start:end].ljust(INSIDE) + text[end:end + AFTER].ljust(AFTER)


def windows_over(text: str, start: int, end: int) -> list[str]:
    """Overlapping windows that together show the whole candidate, its end included."""
    last = max(start, end - INSIDE)
    return [window(text, at, end) for at in [*range(start, last, INSIDE // 2), last]]


def _inputs(windows: list[str]) -> np.ndarray:
    """Characters as numbers below 97; all others are one."""
    codes = np.frombuffer("".join(windows).encode("utf-32-le"), np.uint32).reshape(len(windows), -1).astype(np.int64)
    return np.where((codes >= 32) & (codes < 127), codes - 31, 0)


class CharNetwork:
    """Characters -> vectors -> convolution -> rectifier -> largest and mean response -> chance of a secret."""

    def __init__(self, width: int = 5, size: int = 8, filters: int = 24, seed: int = 0):
        random = np.random.default_rng(seed)
        self.width = width
        self.parts = {"chars": random.normal(0, 0.5, (96, size)), "filters": random.normal(0, 0.2, (width * size, filters)),
                      "bias": np.zeros(filters), "out": random.normal(0, 0.2, 2 * filters), "offset": np.zeros(1)}
        self.scale, self.threshold = np.array([1.0, 0.0]), 0.5

    def _forward(self, codes: np.ndarray) -> tuple:
        p, places = self.parts, codes.shape[1] - self.width + 1
        vectors = p["chars"][codes]
        patches = np.concatenate([vectors[:, k:k + places] for k in range(self.width)], axis=2)
        response = np.maximum(patches @ p["filters"] + p["bias"], 0)
        pooled = np.concatenate([response.max(axis=1), response.mean(axis=1)], axis=1)
        return patches, response, pooled, pooled @ p["out"] + p["offset"]

    def train(self, windows: list[str], labels: np.ndarray, epochs: int = 12, rate: float = 0.01, recall: float = 0.98) -> None:
        """Fit by Adam; the last quarter is held out for the calibration and the threshold."""
        codes, labels = _inputs(windows), np.asarray(labels, float)
        random = np.random.default_rng(1)
        order = random.permutation(len(codes))
        kept, held = np.split(order, [len(order) * 3 // 4])
        mean, spread, step = ({k: np.zeros_like(v) for k, v in self.parts.items()} for _ in range(2)), None, 0
        mean, spread = mean
        for _ in range(epochs):
            for rows in np.array_split(random.permutation(kept), max(1, len(kept) // 64)):
                step += 1
                for name, slope in self._slopes(codes[rows], labels[rows]).items():
                    mean[name] = 0.9 * mean[name] + 0.1 * slope
                    spread[name] = 0.999 * spread[name] + 0.001 * slope ** 2
                    self.parts[name] -= rate * (mean[name] / (1 - 0.9 ** step)) / (np.sqrt(spread[name] / (1 - 0.999 ** step)) + 1e-8)
        raw = self._forward(codes[held])[3]
        x = np.column_stack([raw, np.ones(len(raw))])
        for _ in range(20):
            chance = 1 / (1 + np.exp(-np.clip(x @ self.scale, -30, 30)))
            curve = (x * (chance * (1 - chance))[:, None]).T @ x + 0.1 * np.eye(2)
            self.scale = self.scale - np.linalg.solve(curve, x.T @ (chance - labels[held]) + 0.1 * (self.scale - [1.0, 0.0]))
        found = np.sort(self.chances(windows=[windows[k] for k in held if labels[k]]))
        self.threshold = float(found[int((1 - recall) * len(found))]) if len(found) else 0.5

    def _slopes(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        p = self.parts
        patches, response, pooled, raw = self._forward(codes)
        error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels) / len(labels)
        filters, places = response.shape[2], response.shape[1]
        back = np.repeat((error[:, None] * p["out"][filters:] / places)[:, None, :], places, axis=1)
        rows, columns = np.arange(len(codes))[:, None], np.arange(filters)
        back[rows, response.argmax(axis=1), columns] += error[:, None] * p["out"][:filters]
        back = back * (response > 0)
        inner = back @ p["filters"].T
        chars, size = np.zeros_like(p["chars"]), p["chars"].shape[1]
        for k in range(self.width):
            np.add.at(chars, codes[:, k:k + places], inner[:, :, k * size:(k + 1) * size])
        return {"chars": chars, "filters": np.tensordot(patches, back, axes=([0, 1], [0, 1])), "bias": back.sum(axis=(0, 1)),
                "out": pooled.T @ error, "offset": np.array([error.sum()])}

    def chances(self, windows: list[str]) -> np.ndarray:
        out = [self._forward(_inputs(windows[k:k + 512]))[3] for k in range(0, len(windows), 512)]
        raw = np.concatenate([*out, np.zeros(0)])
        return 1 / (1 + np.exp(-np.clip(raw * self.scale[0] + self.scale[1], -30, 30)))


def invented_findings(count: int, seed: int = 0) -> tuple[list[str], list[int]]:
    """Windows around made-up keys (1) and harmless strings (0), so that both classes are always known."""
    random = np.random.default_rng(seed)
    letters = "abcdefghijklmnopqrstuvwxyz"
    alphabets = [letters + letters.upper() + "0123456789", letters.upper() + "234567", letters + "0123456789", letters + letters.upper() + "0123456789+/"]
    syllables = ["an", "ber", "con", "de", "er", "fi", "ga", "hin", "in", "ja", "ko", "la", "men", "no", "or", "pre", "ra", "sta", "ti", "un"]

    def word() -> str:
        return "".join(random.choice(syllables, random.integers(1, 4)))

    windows, labels = [], []
    for k in range(count):
        if k % 2:
            key = random.choice(["", "", "ghp_", "sk_live_", "xoxb-"]) + "".join(random.choice(list(alphabets[random.integers(4)]), random.integers(20, 48)))
        else:
            key = [lambda: f"{word()}-{word()}-{word()}-{random.integers(1, 2030)}", lambda: f"{word()}.{word()}{random.integers(1, 99)}.example.com",
                   lambda: f"/{word()}/{word()}/{word()}{random.integers(1, 99)}.html", lambda: f"20{random.integers(10, 30)}-0{random.integers(1, 10)}-1{random.integers(0, 10)}-{word()}-{word()}",
                   lambda: "-".join(str(random.integers(100, 9999)) for _ in range(5)), lambda: f"{word()}_{word()}_{word()}_v{random.integers(1, 20)}"][random.integers(6)]()
            key += word() * (len(key) < 16)
        text = " ".join([word(), random.choice([word(), "key:", "id =", "see"]), key, word(), word()])
        start = text.index(key)
        windows.append(window(text, start, start + len(key)))
        labels.append(k % 2)
    return windows, labels


def _suspects(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """(row, text) of all texts that can hold a match or candidate; the rest is told from its bytes alone."""
    for first, data, offsets in text_blocks(texts):
        size = len(offsets) - 1
        flagged = np.zeros(size, bool)
        starts, ends, doc = runs(data, offsets, _HEX_BYTES)
        flagged[doc[ends - starts >= LEAST["hex"]]] = True
        starts, ends, doc = runs(data, offsets, _KEY_BYTES)
        flagged[doc[ends - starts >= 16]] |= True
        for row in range(size):
            raw = data[offsets[row]:offsets[row + 1]].tobytes()
            if not flagged[row]:
                low = raw.lower()
                flagged[row] = any(w.encode() in low for w in WORDS)
            if flagged[row]:
                yield first + row, raw.decode("utf-8")


def ordinary_run(text: str) -> str | None:
    """A harmless candidate in its surroundings: neighbouring words of ``text``, run together."""
    words = [m[0] for m in ORDINARY.finditer(text)]
    if len(words) < 12:
        return None
    draw = zlib.crc32(text.encode())
    at, joint = draw % (len(words) - 11) + 1, JOINTS[draw // 7 % len(JOINTS)]
    size = next((n for n in range(1, 10) if len(joint.join(words[at:at + n])) >= 16), 9)
    run = joint.join(words[at:at + size])
    seen = f"{words[at - 1]} {run} {words[at + size]}"
    start = len(words[at - 1]) + 1
    return window(seen, start, start + len(run))


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for _, text in _suspects(batch.column(0)):
            rows += [(window(text, a, b), 1) for a, b, _ in base_spans(text)]
        rows += [(run, 0) for run in map(ordinary_run, filter(None, batch.column(0).to_pylist())) if run]
        if rows:
            yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["seen", "label"]), schema=pa.schema([("seen", pa.string()), ("label", pa.int32())]))


def train_network(docs: DataFrame, documents: int = FIT_DOCUMENTS, findings: int = FIT_FINDINGS) -> CharNetwork:
    """A network trained on up to ``findings`` labelled strings of up to ``documents`` documents, and as many invented ones."""
    picked = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents).dropDuplicates()
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(picked), "doc_id").select("text")
    rows = texts.mapInArrow(_labelled, "seen string, label int").orderBy(F.xxhash64("seen"), "seen").limit(findings).toArrow().to_pandas()
    windows, labels = invented_findings(findings)
    network = CharNetwork()
    network.train(rows["seen"].to_list() + windows, np.array(rows["label"].to_list() + labels))
    return network


def find_spans(texts: pa.Array, network: CharNetwork) -> Iterator[tuple[int, str, list[tuple[int, int, str]]]]:
    """(row, text, spans) of every text with a finding; spans by start, then kind."""
    waiting = []
    for row, text in _suspects(texts):
        known = base_spans(text)
        waiting.append((row, text, known, candidates(text, known)))
    seen = [windows_over(text, first, last) for _, text, _, more in waiting for _, _, first, last in more]
    chances = network.chances(list(itertools.chain.from_iterable(seen)))
    cuts = np.cumsum([0, *map(len, seen)])[:-1]
    highest = iter(np.maximum.reduceat(chances, cuts) if len(cuts) else [])
    for row, text, known, more in waiting:
        added = [(a, b, "model") for a, b, _, _ in more if next(highest) >= network.threshold]
        if known or added:
            yield row, text, sorted(known + added, key=lambda s: (s[0], KIND_ORDER[s[2]]))


def _listing(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _report(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = {kind: np.zeros(batch.num_rows, np.int64) for kind in KIND_ORDER}
            digests, spans = [hashlib.sha256(b"").hexdigest()] * batch.num_rows, [""] * batch.num_rows
            for row, _, found in find_spans(batch.column(1), shared.value):
                for _, _, kind in found:
                    counts[kind][row] += 1
                digests[row] = hashlib.sha256(_listing([s for s in found if s[2] != "model"]).encode()).hexdigest()
                spans[row] = _listing(found)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(counts[k]) for k in KIND_ORDER), pa.array(digests), pa.array(spans)],
                                             names=["doc_id", *(f"n_{k}" for k in KIND_ORDER), "base_sha256", "spans"])

    return run


def find_secrets(docs: DataFrame, network: CharNetwork | None = None) -> DataFrame:
    """Secrets in every text of ``docs`` (doc_id, text; others are ignored).

    Returns doc_id, n_assign, n_access, n_hex and n_model (spans of each kind),
    base_sha256 (of the patterns' spans) and spans: ``kind:start:end`` in characters,
    comma-joined, by start and then kind. Null and empty texts have no spans; their
    digest is that of an empty string. Repeated rows get equal results; an empty
    table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network or train_network(docs))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _report(shared), f"doc_id {kind}, n_assign long, n_access long, n_hex long, n_model long, base_sha256 string, spans string")


def redact(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with every span, or run of overlapping spans, replaced by a placeholder."""
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], PLACEHOLDER]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _redacted(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = batch.column(at).to_pylist()
            for row, text, found in find_spans(batch.column(at), shared.value):
                texts[row] = redact(text, found)
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return run


def redact_secrets(docs: DataFrame, network: CharNetwork | None = None) -> DataFrame:
    """``docs``, all columns kept, with every secret of its texts replaced by a placeholder; null texts stay null."""
    shared = docs.sparkSession.sparkContext.broadcast(network or train_network(docs))
    return docs.mapInArrow(_redacted(shared), docs.schema)
