"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The most labelled documents that a classifier is fitted on, whatever the table's size.
FIT_DOCUMENTS = 4_000


def fold(folds: int) -> Column:
    """The document's fold: crc32 of doc_id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, limit: int = FIT_DOCUMENTS) -> DataFrame:
    """(text, label 0 or 1) of up to ``limit`` labelled documents outside the held-out fold.

    Rows are picked by a hash of doc_id, so the same tables give the same sample.
    Only ids and labels are sorted, and at most ``limit`` of them are broadcast.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).filter(F.col("label").isin(0, 1) & (fold(folds) != held_out))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(limit).dropDuplicates(["doc_id"])
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")
