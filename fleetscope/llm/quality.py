"""Text quality by logistic regression over hashed word n-grams.

Texts are cut into runs of letters, digits and marks. Single runs and pairs of
neighbours are hashed into a fixed number of features, weighted by how much of the
text they make up. A run that repeats the one before it counts as a repetition,
whatever the word. The weights come from follow-the-regularised-leader updates, which
leave most of them at exactly zero; a score is one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.labelled import FIT_DOCUMENTS, fold, labelled_sample
from fleetscope.llm.words import KINDS, ByteHashes, mix64, runs, text_blocks

#: Features are numbered with this many bits.
BITS = 18
_REPEATED, _PAIR = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)


def features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, row, feature, value) for blocks of texts; the squared values of a text add up to 1."""
    for first, data, offsets in text_blocks(texts):
        starts, ends, doc = runs(data, offsets, KINDS)
        tokens = ByteHashes(data).ranges(starts, ends)
        follows = doc[1:] == doc[:-1]
        again = np.zeros(len(tokens), dtype=bool)
        again[1:] = follows & (tokens[1:] == tokens[:-1])
        tokens = np.where(again, _REPEATED, tokens)
        pairs = mix64(tokens[:-1] * _PAIR + tokens[1:])[follows]
        feature = np.concatenate([tokens, pairs]) >> np.uint64(64 - BITS)
        rows = np.concatenate([doc, doc[1:][follows]]).astype(np.uint64)
        keys, counts = np.unique((rows << np.uint64(BITS)) | feature, return_counts=True)
        rows, feature = (keys >> np.uint64(BITS)).astype(np.int64), (keys & np.uint64((1 << BITS) - 1)).astype(np.int64)
        length = np.sqrt(np.bincount(rows, weights=counts.astype(float) ** 2, minlength=len(offsets) - 1))
        yield first, rows, feature, counts / length[rows]


def fit(examples: list[tuple[int, np.ndarray, np.ndarray]], epochs: int = 4, rate: float = 0.5, l1: float = 0.2, l2: float = 0.1) -> np.ndarray:
    """Weights, then the intercept, after follow-the-regularised-leader passes over (label, features, values)."""
    size = (1 << BITS) + 1
    good = sum(label for label, _, _ in examples)
    usual = np.log((good + 1) / (len(examples) - good + 1))  # an unknown text's score; fixed, so that short texts keep it
    pull, squares, weights = np.zeros(size), np.zeros(size), np.zeros(size)
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for k in order.permutation(len(examples)):
            label, at, values = examples[k]
            z, n = pull[at], squares[at]
            w = np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2))
            error = 1 / (1 + np.exp(-np.clip(usual + w @ values, -30, 30))) - label
            gradient = error * values
            step = (np.sqrt(n + gradient ** 2) - np.sqrt(n)) / rate
            pull[at] += gradient - step * w
            squares[at] += gradient ** 2
    active = np.abs(pull) > l1
    weights[active] = (np.sign(pull) * l1 - pull)[active] / ((1 + np.sqrt(squares[active])) / rate + l2)
    weights[-1] = usual
    return weights


def scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Chance that each text is of good quality."""
    out = np.zeros(len(texts))
    for first, rows, feature, values in features(texts):
        size = len(rows) and rows.max() + 1
        out[first:first + size] += np.bincount(rows, weights=values * weights[feature], minlength=size)
    return 1 / (1 + np.exp(-np.clip(out + weights[-1], -30, 30)))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, rows, feature, values in features(batch.column(0)):
            cuts = np.searchsorted(rows, np.arange(1, (rows[-1] if len(rows) else -1) + 1))
            parts = list(zip(np.split(feature.astype(np.int32), cuts), np.split(values.astype(np.float32), cuts)))
            yield pa.RecordBatch.from_pandas(pd.DataFrame({
                "label": batch.column(1).slice(first, len(parts)).to_pylist(),
                "at": [p[0] for p in parts], "amount": [p[1] for p in parts]}),
                schema=pa.schema([("label", pa.int32()), ("at", pa.list_(pa.int32())), ("amount", pa.list_(pa.float32()))]))


def _score(weights):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores(batch.column(1), weights.value))], names=["doc_id", "score"])

    return run


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2, good: float = 0.7, limit: int = FIT_DOCUMENTS) -> DataFrame:
    """Quality of every document of ``docs`` (doc_id, text), learnt from ``labels`` (doc_id, quality: 1 good, 0 bad).

    Returns doc_id, held_out (in the fold that is never learnt from), score (chance
    of label 1) and predicted (1 if score >= ``good``). The model is fitted on up
    to ``limit`` labelled documents. Null and empty texts score by the intercept
    alone. Null labels and labels without a document are ignored; without any label,
    every score is 0.5. Repeated rows score alike, and an empty table gives an empty result.
    """
    sample = labelled_sample(docs, labels, "quality", folds, held_out, limit)
    rows = sample.mapInArrow(_examples, "label int, at array<int>, amount array<float>").toArrow().to_pandas()
    weights = docs.sparkSession.sparkContext.broadcast(fit(list(zip(rows["label"], rows["at"], rows["amount"]))))
    scored = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _score(weights), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.select("doc_id", (fold(folds) == held_out).alias("held_out"), "score", (F.col("score") >= good).cast("int").alias("predicted"))
