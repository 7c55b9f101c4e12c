"""One function per corpus job: (spark, tables_dir) -> DataFrame, over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetscope.llm import language, mixing, packing, phrases, quality, ranked_search, secrets, text_duplicates, token_counts, token_files, toxicity, vector_duplicates, vector_search
from fleetscope.sources.tables import read_table


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles have a similarity of 0.8 or more."""
    return text_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), words=2)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a mix of all sources takes each document."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, and whether it is accepted."""
    return language.document_languages(read_table(spark, tables_dir, "documents"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every web page, from its text, markup and address."""
    return language.page_languages(read_table(spark, tables_dir, "pages"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    return vector_duplicates.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality.score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"), count=20)


def text_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bins of 2,048 words that hold every document."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), spare=0.1)


def token_index(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write every document's token ids as Arrow files, and list the documents in them.

    The tokenizer file defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_files.encode_corpus(read_table(spark, tables_dir, "documents"), path)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of secrets in every document."""
    return secrets.find_secrets(read_table(spark, tables_dir, "documents"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def token_totals(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Tokens of every document.

    The model file defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), path)
