"""Ranked search against a plain score of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from lakemart.llm import lexical_search

DOCS = "doc_id long, text string, score long, item_id string"
ITEMS = "item_id long, text string, doc_id int"
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def terms(text):
    return TERM.findall((text or "").translate(UPPER))


def expected(docs, items, top):
    held = [(d, Counter(terms(t)), len(terms(t))) for d, t, *_ in docs if d is not None]
    count, total = sum(n > 0 for *_, n in held), sum(n for *_, n in held)
    df = Counter(t for _, tf, _ in held for t in tf)
    rows = []
    for item, text, _ in set(items):
        scored = []
        for doc, tf, n in held:
            m = 75 + 25 * n * count // total
            score = sum(
                math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 12 * m))
                for t in terms(text) if tf[t]
            )
            if score > 0:
                scored.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


def test_equal_to_a_score_of_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "SHARD_DOCUMENTS", 150)
    monkeypatch.setattr(lexical_search, "STEP_DOCUMENTS", 16)
    rng = random.Random(5)
    words = ["the", "of", "The", "ÉCOLE", "école", "日本", "a1", "x\x7fy", *[f"w{i}" for i in range(200)]]
    common = [40, 30, 20, 5, 5, 3, 3, 3, *[1] * 200]
    texts = [" ".join(rng.choices(words, common, k=rng.randint(0, 60))) for _ in range(900)]
    docs = [(i, t, 1, "x") for i, t in enumerate(texts)]
    # Ties, repeated rows, texts without terms and one very long text.
    docs += [(2000 + i, texts[i % 3], 1, "x") for i in range(60)] + docs[:40]
    docs += [(3000, None, 1, None), (3001, "", 1, "x"), (3002, "... ", 1, "x"), (None, "the w1", 1, "x"), (3003, "the w5 " * 20_000, 1, "x")]
    items = [(i, " ".join(rng.choices(words, common, k=rng.randint(1, 25))), 1) for i in range(40)]
    items += [(50, texts[0], 1), (51, "the", 1), (52, None, 1), (53, "absent", 1), items[0]]
    found, asked = spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS)
    for top, block_terms in ((20, 10**6), (3, 100)):
        got = lexical_search.best_documents(found, asked, top, block_terms)
        assert sorted(map(tuple, got.collect())) == expected(docs, items, top)


def test_two_texts_of_one_query_are_ranked_apart(spark):
    docs = spark.createDataFrame([(1, "a b", 1, ""), (2, "c d", 1, ""), (3, "e", 1, "")], DOCS)
    items = spark.createDataFrame([(7, "a", 1), (7, "c", 1), (None, "e", 1)], ITEMS)
    rows = lexical_search.best_documents(docs, items).select("item_id", "rank", "doc_id").collect()
    assert sorted(map(tuple, rows)) == [(7, 1, 1), (7, 1, 2)]


def test_no_rows(spark):
    docs, items = spark.createDataFrame([(1, "a", 1, "")], DOCS), spark.createDataFrame([(1, "a", 1)], ITEMS)
    assert lexical_search.best_documents(docs.limit(0), items).collect() == []
    assert lexical_search.best_documents(docs, items.limit(0)).collect() == []
