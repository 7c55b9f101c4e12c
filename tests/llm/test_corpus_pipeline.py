"""The corpus pipeline on odd rows, and stage by stage."""

from __future__ import annotations

import random
from pathlib import Path

import corpus_pipeline
from fleetscope.session import work_root

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def sentence(draw, count):
    """Made-up prose."""
    return " ".join(draw.choice("the meeting went well today and everyone was quite content with what we had decided there about summer".split()) + draw.choice(["", "", "s", "ly"]) for _ in range(count))


def test_odd_rows_go_through_all_stages(spark, workdir):
    draw = random.Random(1)
    texts = [sentence(draw, 60) for _ in range(40)]
    rows = [(k, t, "en", f"s{k % 4}", len(t)) for k, t in enumerate(texts)]
    rows += [(7, sentence(draw, 60), "en", "s1", 0), (None, sentence(draw, 60), None, None, None), (None, texts[3], "en", "s2", 0),
             (5, texts[5], "en", "s1", 0), (50, None, "en", "s1", 0), (51, "", None, "s1", 0), (52, "123 456", "en", "s1", 0)]
    # The key is made up for the test. The long text fills more than one block of any stage.
    rows += [(60, sentence(draw, 50) + " password = hunter2hunter2 " + sentence(draw, 9), "en", "s3", 0), (61, sentence(draw, 450_000), "en", "s0", 0)]
    docs, found = spark.createDataFrame(rows, DOCS).repartition(3), {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, workdir).write.parquet(f"{workdir}/{number}")
        found[name] = docs = spark.read.parquet(f"{workdir}/{number}")
        assert name == "pack" or docs.columns == [c.split()[0] for c in DOCS.split(", ")]
    languages = found["language"].collect()
    assert len(languages) == len(rows) - 3 and not {50, 51, 52} & {r.doc_id for r in languages}
    kept = found["near_duplicates"].collect()
    # Both rows of id 7 stay, for their texts differ; of two equal texts one goes, whatever the ids.
    assert len(kept) == len(languages) - 2 and len({r.text for r in kept}) == len(kept)
    assert sum(r.doc_id == 7 for r in kept) == 2 and sum(r.doc_id is None for r in kept) >= 1
    clean = found["secrets"].collect()
    assert len(clean) == len(kept) and not any("hunter2" in r.text for r in clean) and all(r.n_chars == len(r.text) for r in clean)
    assert found["mix"].count() > 0
    words = sum(len(r.text.split()) for r in found["mix"].select("text").collect())
    assert found["pack"].selectExpr("sum(n_words)").first()[0] == words


def test_an_empty_table_stays_empty(spark, workdir):
    spark.createDataFrame([], DOCS).write.parquet(f"{workdir}/documents.parquet")
    assert corpus_pipeline.run(spark, workdir).count() == 0


def test_the_numbered_copy_of_all_texts_is_packed_tightly(spark, workdir):
    draw = random.Random(2)
    rows = [(k, sentence(draw, 2000), "en", "s0", 0) for k in range(100)]
    docs, folder = spark.createDataFrame(rows, DOCS).coalesce(1), Path(work_root(spark).removeprefix("file:"))
    before = set(folder.rglob("*.parquet"))
    corpus_pipeline.keep_known_languages(spark, docs, workdir).write.parquet(f"{workdir}/kept")
    docs.write.option("compression", "snappy").parquet(f"{workdir}/plain")
    assert spark.read.parquet(f"{workdir}/kept").count() == len(rows)

    def size(files):
        return sum(p.stat().st_size for p in files if p.is_file())

    assert size(set(folder.rglob("*.parquet")) - before) < 0.8 * size(Path(workdir, "plain").glob("*.parquet"))
