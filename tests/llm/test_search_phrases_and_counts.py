"""Ranked search, phrases and token counts against brute force and the tokenizer itself."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest

from fleetscope.llm import phrases, ranked_search, token_counts


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def made_up_texts(seed, count, vocabulary):
    """Invented texts of few words, with phrases that stand together, and odd rows."""
    draw = random.Random(seed)
    fixed = ["new york city", "ad hoc", "çà et là", "a b a b a b", "Über alles"]
    texts = []
    for _ in range(count):
        parts = [draw.choice(fixed) if draw.random() < 0.2 else f"w{int(draw.expovariate(0.2)) % vocabulary}" for _ in range(draw.choice([1, 5, 40, 90]))]
        texts.append("".join(p + draw.choice([" ", " ", " ", "  ", "\t", ". ", ", ", "\n"]) for p in parts))
    texts[::9] = [t.upper() for t in texts[::9]]
    return [*texts, None, "", " \t\n", "...", "x" * 3000, texts[0], texts[0], "solo"]


def brute_collocations(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[k:k + n]) for n in range(1, 6) for k in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        often = {p: n for p, n in found.items() if n >= least}
        within = {p[a:b] for p, n in often.items() for a in range(len(p)) for b in range(a + 2, len(p) + 1) if b - a < len(p) and often[p[a:b]] == n}
        ranked = []
        for p, a in often.items():
            if len(p) > 1 and p not in within:
                score, cut = min((1000 * a * totals[lang] // (often[p[:k]] * often[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), often[p[:cut]], often[p[cut:]]))
        out += [(lang, k, p.decode(), -a, left, right, totals[lang], -score) for k, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("filter_bits", [25, 16])
def test_collocations_equal_brute_force(spark, monkeypatch, filter_bits):
    """Also with a bitmap so small that many phrases share a bit, and with counts passed on early."""
    monkeypatch.setattr(phrases, "FILTER_BITS", filter_bits)
    monkeypatch.setattr(phrases, "HELD_PHRASES", 500)
    texts = made_up_texts(5, 400, 40)
    rows = [(k, t, ["en", "fr", None][k % 3]) for k, t in enumerate(texts)]
    # A phrase that one document alone repeats is missing from most samples.
    rows.append((9001, "rare birds sing loud here. " * 30, "en"))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 as phrase", "2 as times").repartition(3)
    got = sorted(tuple(r) for r in phrases.collocations(table, least=12, count=60).collect())
    assert got == brute_collocations(rows, 12, 60)
    assert any(r[2] == "rare birds sing loud here" for r in got) and {r[0] for r in got} == {"en", "fr", "und"}


def brute_ranking(docs, items, count):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    found = [(doc, Counter(term.findall(lower(text)))) for doc, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in found), sum(sum(c.values()) for _, c in found)
    holding = Counter(t for _, c in found for t in c)
    out = []
    for item, text in items:
        terms = set(term.findall(lower(text)))
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) for t in terms}
        scores = []
        for doc, c in found:
            length = 50 + 50 * sum(c.values()) * n_docs // n_terms
            scores.append((-sum(weight[t] * (10 ** 9 * c[t] // (1000 * c[t] + 20 * length)) for t in terms if t in c), doc))
        out += [(item, k, doc, -score) for k, (score, doc) in enumerate(sorted(s for s in scores if s[0])[:count], 1)]
    return sorted(out)


def test_ranked_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "SHARD_ENTRIES", 700)
    monkeypatch.setattr(ranked_search, "PAIRED_TERMS", 12)
    monkeypatch.setattr(ranked_search, "QUERY_BLOCK", 5)
    docs = list(enumerate(made_up_texts(7, 300, 60)))
    docs += [(1000 + k, "tie one two") for k in range(30)]
    items = [(1, "tie"), (2, "new york CITY w3 w7 unseen"), (3, None), (4, "!?"), (5, "là w1 w2 w3 w4 w5 w6"), (6, "w1"), *((k, f"w{k} w{k + 3} ad hoc und über") for k in range(7, 14))]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' as score", "1 as item_id").repartition(3)
    found = ranked_search.search_documents(table, spark.createDataFrame(items, "item_id long, text string"), count=10)
    assert sorted(tuple(r) for r in found.collect()) == brute_ranking(docs, items, 10)


def test_pair_bounds_are_bounds_and_tighter(spark):
    """Two terms that never meet in a document bound a score by the larger one, not by the sum."""
    import numpy as np

    terms, starts = np.array([0, 1], np.int32), np.array([0, 3, 6])
    row = {"docs": np.arange(6).tobytes(), "sizes": np.full(6, 9).tobytes(), "terms": terms.tobytes(), "starts": starts.tobytes(),
           "rows": np.arange(6, dtype=np.int32).tobytes(), "times": np.ones(6, np.int32).tobytes()}
    shard = ranked_search.Shard(row, ranked_search.Queries([1], [terms], np.array([500, 700]), terms, 6, 54))
    assert shard.bounds([0, 1]) == [0, shard.most[0], shard.most[1]]


def test_token_counts_equal_the_tokenizer(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    plain, draw = SentencePieceProcessor(model_file=path), random.Random(1)
    odd = [*"ab the  \n\t.,'▁0é中\x00😀", "ing", "<s>", "</s>", "<unk>", "<0x0A>", "   ", "　", "\r\n", "https://", "é"]
    texts = made_up_texts(3, 60, 5000) + ["".join(draw.choices(odd, k=draw.randrange(50))) for _ in range(1500)] + ["word " * 3000]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'a' as n_tokens").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in token_counts.count_tokens(table, path, limit=20).collect()}
    for k, text in enumerate(texts):
        n = len(plain.encode(text or ""))
        assert got[k] == (len((text or "").encode()), n, n > 20), repr(text)


def test_long_texts_are_counted_slice_by_slice(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        counter = token_counts.MergeCounter.from_model(file.read())
    texts = ["several  words   of one text ", "     a b", "   ", "unbroken" * 9, "a       b"]
    whole = [counter.count(text) for text in texts]
    for size in (1, 3, 11):
        monkeypatch.setattr(token_counts, "SLICE", size)
        assert [counter.count(text) for text in texts] == whole


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert token_counts.count_tokens(docs, path).count() == phrases.collocations(docs).count() == 0
    assert ranked_search.search_documents(docs, items).count() == ranked_search.search_documents(items.selectExpr("item_id as doc_id", "text"), items.limit(0)).count() == 0
