"""Language of texts from several kinds of evidence, joined by Bayes' rule.

The evidence of a text is the text itself (byte trigrams), the language that its
markup declares, the suffix of its address, and its host. The trigrams of each
language are counted over all texts that declare it. What a declaration or
suffix is worth, and which languages a host writes in, is counted over all texts by
grouped aggregation. A host's shares are smoothed towards those of its suffix, and these
towards the shares of all texts, so a host seen once counts little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.words import KINDS, LETTERS, text_blocks
from fleetscope.session import WorkTables

#: Bits that number a trigram, and languages whose counts a task holds at once (1 MB each).
BITS, HELD_LANGUAGES = 17, 64
#: Name of the language of texts that fit no known one.
UNKNOWN = "und"
#: Neighbouring trigrams say nearly the same, so each counts for this share.
TRUST = 0.25
#: Texts that a host's own shares must outweigh.
SMOOTH = 10.0

_FOLD = np.full(256, 32, np.uint8)
_FOLD[KINDS == LETTERS] = np.flatnonzero(KINDS == LETTERS)
_FOLD[ord("A"):ord("Z") + 1] += 32


def trigrams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, letters per row, row, trigram number) of the letters and gaps of blocks of texts."""
    for first, data, offsets in text_blocks(texts):
        letters = _FOLD[data]
        kept = np.ones(len(letters), bool)
        kept[1:] = (letters[1:] != 32) | (letters[:-1] != 32)
        doc = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))[kept]
        letters = letters[kept].astype(np.uint32)
        number = letters[:-2] * np.uint32(65_599) + letters[1:-1] * np.uint32(2_654_435) + letters[2:] * np.uint32(40_503_841)
        number = (number ^ (number >> np.uint32(15))) * np.uint32(2_246_822_519) >> np.uint32(32 - BITS)
        whole = (doc[2:] == doc[:-2]) & ((letters[1:-1] != 32) | (letters[2:] != 32))
        yield first, np.bincount(doc[letters != 32], minlength=len(offsets) - 1), doc[2:][whole], number[whole]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(declared, number, times) of the trigrams of declared texts, summed before they leave the task.

    Every declared language has a row, even if its texts have no trigram.
    """
    held: dict[str, np.ndarray] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for name, times in held.items():
            seen = np.union1d(np.flatnonzero(times), [0])
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen)), pa.array(seen.astype(np.int32)), pa.array(times[seen])],
                                             names=["declared", "number", "times"])
        held.clear()

    for batch in batches:
        label, names = pd.factorize(batch.column(1).to_pandas())
        # One block at a time: a batch of long texts has far more trigrams than a task may hold.
        for first, letters, doc, number in trigrams(batch.column(0)):
            own = label[first:first + len(letters)]
            of_trigram = own[doc]
            for k in np.unique(own):
                name = names[k]
                if name not in held and len(held) >= HELD_LANGUAGES:
                    yield from counted()
                times = held.setdefault(name, np.zeros(1 << BITS, np.int64))
                times += np.bincount(number[of_trigram == k], minlength=1 << BITS)
    yield from counted()


def fit(counts: pd.DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and per trigram the log chance in each, from ``counts`` (declared, number, times).

    The last language is the unknown one, with equal chances.
    """
    size = 1 << BITS
    languages = sorted(counts["declared"].unique())
    chances = np.full((len(languages) + 1, size), -np.log(size), np.float32)
    rows = counts.groupby("declared").indices
    number, times = counts["number"].to_numpy(), counts["times"].to_numpy()
    for k, name in enumerate(languages):
        own = np.full(size, 0.02)
        own[number[rows[name]]] += times[rows[name]]
        chances[k] = np.log(own / own.sum())
    return [*languages, UNKNOWN], chances


def _likelihoods(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chances = shared.value
        for batch in batches:
            for first, n_letters, doc, number in trigrams(batch.column(0)):
                rows = len(n_letters)
                sums = np.stack([np.bincount(doc, weights=row[number], minlength=rows) for row in chances], axis=1)
                sizes = np.arange(rows + 1, dtype=np.int32) * len(chances)
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(first, rows) for c in batch.columns[1:]), pa.array(n_letters),
                     pa.ListArray.from_arrays(pa.array(sizes), pa.array(TRUST * sums.reshape(-1)))],
                    names=[*batch.schema.names[1:], "n_letters", "fit"])

    return run


def primary_tag(declared: Column) -> Column:
    """The primary language subtag ("pt" of "pt-BR"), or null where none is declared.

    Anything but two or three letters before the first hyphen or underscore is no
    language, and neither are the tags for unknown, several or no languages. So markup full of odd values
    adds at most the few hundred registered tags.
    """
    tag = F.lower(F.regexp_extract(declared, r"^\s*([A-Za-z]{2,3})(?:[-_].*)?\s*$", 1))
    return F.when((tag != "") & ~tag.isin(UNKNOWN, "mul", "zxx", "mis"), tag)


def _best(scores: Column) -> Column:
    return F.array_position(scores, F.array_max(scores)).cast("int") - 1


def _logs(counts: list[str], toward: Column, weight: float) -> Column:
    """Smoothed log shares of the languages, from one count column each."""
    total = sum(F.col(c) for c in counts)
    return F.array(*[F.log((F.col(c) + weight * F.exp(F.get(toward, F.lit(k)))) / (total + weight)) for k, c in enumerate(counts)])


def identify_languages(rows: DataFrame, least: float = 0.5) -> DataFrame:
    """Language of every text of ``rows`` (id, text, declared, suffix, host; all but id may be null).

    Returns id, language, confidence (its chance, given all evidence) and accepted:
    whether the text has letters, its language is a known one, and the confidence
    is at least ``least``. Known languages are those that any row declares, however
    rare; their trigrams are counted over all declared texts. A declaration counts by
    its primary tag (see ``primary_tag``). Missing evidence counts for nothing. Null texts and texts without any letters get no
    language and aren't accepted. Repeated rows get equal results; an empty table
    gives an empty result.
    """
    spark = rows.sparkSession
    tables = WorkTables(spark, "languages")
    rows = rows.select("id", *[F.col(c).cast("string").alias(c) for c in ("text", "declared", "suffix", "host")])
    rows = rows.withColumn("declared", primary_tag(F.col("declared")))
    told = rows.filter("declared is not null").select("text", "declared")
    counts = told.mapInArrow(_count, "declared string, number int, times long").groupBy("declared", "number").agg(F.sum("times").alias("times"))
    languages, chances = fit(counts.toArrow().to_pandas())
    shared = spark.sparkContext.broadcast(chances)
    kind = rows.schema["id"].dataType.simpleString()
    scored = tables.save(rows.select("text", "id", "declared", "suffix", "host").mapInArrow(
        _likelihoods(shared), f"id {kind}, declared string, suffix string, host string, n_letters long, fit array<double>"), "scored")

    # What texts alone say, counted for each declaration, suffix and host.
    names = [f"n{k}" for k in range(len(languages))]
    told = scored.filter("n_letters > 0").withColumn("best", _best(F.col("fit")))

    def counted(*by: str) -> DataFrame:
        return told.groupBy(*by).agg(*[F.count(F.when(F.col("best") == k, 1)).cast("double").alias(n) for k, n in enumerate(names)])

    even = F.array(*[F.lit(float(-np.log(len(languages))))] * len(languages))
    overall = counted().select(_logs(names, even, 1.0).alias("overall"))
    overall = F.array(*[F.lit(float(x)) for x in overall.first()[0]])
    by_declared = counted("declared").select("declared", F.zip_with(_logs(names, overall, 1.0), overall, lambda a, b: a - b).alias("of_declared"))
    by_suffix = counted("suffix").select("suffix", _logs(names, overall, SMOOTH).alias("of_suffix"))
    by_host = (counted("suffix", "host").join(by_suffix.withColumnRenamed("suffix", "named"), F.col("suffix").eqNullSafe(F.col("named")))
               .select("suffix", "host", _logs(names, F.col("of_suffix"), SMOOTH).alias("prior")))

    joined = (scored.join(by_declared.filter("declared is not null"), "declared", "left")
              .join(by_host.select(F.col("suffix").alias("s"), F.col("host").alias("h"), "prior"),
                    F.col("suffix").eqNullSafe(F.col("s")) & F.col("host").eqNullSafe(F.col("h")), "left"))
    nothing = F.array(*[F.lit(0.0)] * len(languages))
    total = F.zip_with(F.zip_with("fit", F.coalesce("prior", overall), lambda a, b: a + b), F.coalesce("of_declared", nothing), lambda a, b: a + b)
    most = F.array_max("total")
    chance = F.lit(1.0) / F.aggregate(F.transform("total", lambda x: F.exp(x - F.array_max("total"))), F.lit(0.0), lambda a, b: a + b)
    known = F.array(*[F.lit(x) for x in languages])
    return (joined.withColumn("total", total).withColumn("has_text", (F.col("n_letters") > 0) & most.isNotNull())
            .select("id", F.when(F.col("has_text"), F.get(known, _best(F.col("total")))).alias("language"),
                    F.when(F.col("has_text"), chance).otherwise(F.lit(0.0)).alias("confidence"))
            .withColumn("accepted", F.coalesce((F.col("language") != UNKNOWN) & (F.col("confidence") >= least), F.lit(False))))


def document_languages(docs: DataFrame) -> DataFrame:
    """``identify_languages`` for documents (doc_id, text, lang, source): doc_id, language, confidence, accepted.

    ``lang`` is the declared language and ``source`` the host.
    """
    rows = docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"), F.lit(None).cast("string").alias("suffix"), F.col("source").alias("host"))
    return identify_languages(rows).withColumnRenamed("id", "doc_id")


def page_languages(pages: DataFrame) -> DataFrame:
    """``identify_languages`` for web pages (page_id, url, html): page_id, language, confidence, accepted.

    The text is what stands outside tags, scripts and styles. The html tag declares the language.
    """
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]+)", 1))
    text = F.regexp_replace(F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->", " "), r"(?s)<[^>]*>|&[a-zA-Z0-9#]+;", " ")
    declared = F.nullif(F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([a-zA-Z]+)", 1), F.lit(""))
    rows = pages.select(F.col("page_id").alias("id"), text.alias("text"), declared.alias("declared"),
                        F.nullif(F.regexp_extract(host, r"\.([a-z]+)$", 1), F.lit("")).alias("suffix"), F.nullif(host, F.lit("")).alias("host"))
    return identify_languages(rows).withColumnRenamed("id", "page_id")
