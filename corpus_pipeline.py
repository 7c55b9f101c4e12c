"""Prepare a document table for training: from raw documents to packed sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. It is written as
Parquet, and the next stage reads the copy. All stages but the last return the
columns of ``documents``.

Rows are told apart by a number of their own, not by doc_id. So a repeated doc_id stands for as many
documents as it has rows, and rows without one are documents like any other. Null and empty texts have no
language, and end with the first stage. An empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.language import document_languages
from fleetscope.llm.mixing import mixed_documents
from fleetscope.llm.packing import pack_documents
from fleetscope.llm.secrets import redact_secrets
from fleetscope.llm.text_duplicates import near_duplicates
from fleetscope.session import WorkTables, configure


ROW = "_row_number"


def _keep(spark: SparkSession, docs: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``choose`` returns the doc_id of, when it gets them with row numbers as doc_id."""
    # This copy of all texts stays on disk as long as the returned rows are read, so it is packed tightly.
    rows = WorkTables(spark, "numbered").save(docs.withColumn(ROW, F.monotonically_increasing_id()), "rows", compression="zstd")
    chosen = choose(rows.withColumn("doc_id", F.col(ROW)).drop(ROW)).select(F.col("doc_id").alias(ROW))
    return rows.join(chosen, ROW, "left_semi").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without text in a known language."""
    return _keep(spark, docs, lambda rows: document_languages(rows).filter("accepted"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    return _keep(spark, docs, lambda rows: near_duplicates(rows).filter("kept"))


def blank_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets by a placeholder and count characters anew."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources come near their target weights."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place all words in training sequences."""
    return pack_documents(docs, spare=0.1)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", blank_secrets),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    configure(spark)
    tables = WorkTables(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = tables.save(stage(spark, docs, tables_dir), name)
    return docs
