"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from lakemart.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n int"
UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def expected(rows, min_count, top):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(UPPER)):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, f in counts.items():
        wanted = [p for p, a in f.items() if len(p) > 1 and a >= min_count]
        inner = Counter()
        for p in wanted:
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inner[p[i : i + size]] = max(inner[p[i : i + size]], f[p])
        scored = []
        for p in wanted:
            a = f[p]
            score, _, left, right = min(
                (1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))
            )
            if inner[p] < a:
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(result)


def test_equal_to_a_plain_count(spark):
    rng = random.Random(3)
    words = ["a", "B", "b", "ça", "Ça", "new", "york", "city", "日本", "x\x1cy", "|", "é"]
    rows = []
    for i in range(400):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r"]) for _ in range(rng.randint(0, 40)))
        rows.append((i, text, rng.choice(["en", "fr", None]), "x", 1))
    rows += [(900, None, "en", "x", 1), (901, "", None, None, None), (902, "long words " * 3000, "de", "x", 1), *rows[:50]]
    # Text that repeats itself overlaps with its own phrases.
    rows.append((903, "same " * 200, "xx", "x", 1))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    for min_count, top in ((5, 40), (30, 1000)):
        got = sorted(map(tuple, collocations.collocations(docs, min_count, top).collect()))
        assert got == expected(rows, min_count, top)


def test_counts_beyond_64_bits(spark, monkeypatch):
    big = 3_000_000_000
    found = [("en", [], "", 4 * big), ("en", ["a"], "a", big), ("en", ["b"], "b", big), ("en", ["a", "b"], "a b", big)]
    made = spark.createDataFrame(found, "lang string, words array<string>, phrase string, f long")
    monkeypatch.setattr(collocations, "phrase_counts", lambda texts, min_count: made)
    row = collocations.collocations(spark.createDataFrame([], SCHEMA)).first()
    assert (row.a, row.l, row.r, row.score) == (big, big, big, 4000)


def test_no_rows(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_runs_with_a_rare_pair_are_not_counted(spark):
    texts = spark.createDataFrame([(f"new york city x{i}", "en") for i in range(50)], "text string, lang string")
    short = collocations.run_counts(texts)
    assert short.agg({"n": "sum"}).first()[0] == 50 * (4 + 3)
    common = collocations.often_counted(short, 50).tobytes()
    assert collocations.run_counts(texts, common).agg({"n": "sum"}).first()[0] == 50
