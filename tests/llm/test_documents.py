"""Near-duplicates, quality rules, toxicity and quality scores on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from lakemart.llm import components, near_dedup, quality_classifier, quality_rules, toxicity

SCHEMA = "doc_id long, text string, source string, lang string, n_words int"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i % 3}", None, 1) for i, t in enumerate(texts)], SCHEMA)


def words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def shingles(text, size):
    found = words(text)
    return {tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}É" for i in range(3000)]
    texts = [None, "", " \n ", "one two", "One TWO", "one", "one"]
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.randint(5, 200))
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, len(copy) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    sets = [shingles(t, 4) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    rows = near_dedup.near_duplicates(frame(spark, texts), shingle=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group, strict=True))
    }
    kept = near_dedup.without_duplicates(frame(spark, ["a b c d e f", "a b c d e f", None]))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2] and kept.columns[0] == "doc_id"
    assert near_dedup.near_duplicates(frame(spark, []).limit(0)).collect() == []


def test_near_duplicates_within_a_passage_shared_by_very_many(spark):
    passage = [f"p{i}" for i in range(103)]
    # Those with 10 words of their own are alike (100 of 124 shingles), the others are not (100 of 132 or less).
    texts = [" ".join(passage + [f"d{n}w{i}" for i in range(12 if n in (700, 800) else 20)]) for n in range(1500)]
    rows = near_dedup.near_duplicates(frame(spark, texts), shingle=4).where("NOT kept").collect()
    assert [(r.doc_id, r.component_id) for r in rows] == [(800, 700)]


def test_only_buckets_of_several_classes_are_kept(spark):
    bands = [(1, [5, 6, 7]), (2, [5, 8, 9]), (3, [6, 5, 9]), (4, [0, 1, 2]), (4, [0, 3, 4])]
    members = near_dedup.bucket_members(spark.createDataFrame(bands, "id long, bands array<long>")).collect()
    assert sorted(r.id for r in members) == [1, 2, 2, 3] and len({r.key for r in members}) == 2


def test_repeated_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text), (1, text), (1, "other words of the same id"), (None, text), (2, text + " more"), (3, None), (3, None)]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle=4).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in found) == [(1, 1, True)] * 3 + [(2, 1, False)] + [(3, 3, True)] * 2


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 130)] + [(5, i) for i in range(6, 40)] + [(7, 7), (3, None), (2, 200), (200, 2)]
    found = components.components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == (
        {i: 100 for i in range(101, 131)} | {i: 5 for i in range(6, 40)} | {200: 2}
    )


def test_quality_measurements_match_plain_python(spark):
    texts = [
        None, "", "a", "a b", "a b c", "a b c a b c", "a a a a a", "x y z\nx y z\n\n \nq #$% |", "\x1c b\n\x1c b", "é ü é ü é ü",
        "w " * 3000, " ".join(f"w{i}" for i in range(60)),
    ]
    rows = {r.document.doc_id: r for r in quality_rules.ledger(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(found[k : k + 3]) for k in range(len(found) - 2)]
        often = Counter(windows)
        inside = {k + d for k, w in enumerate(windows) if often[w] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)
        )
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, text
        failed = len(found) < 50 or 100 * len(inside) > 50 * len(found)
        assert bool(r.failed & quality_rules.rule_mask(quality_rules.BASE_RULES)) == failed
    kept = quality_rules.without_rejected(frame(spark, texts), "v1")
    assert [tuple(r) for r in kept.collect()] == [(11, texts[11], "s2", None, 1)]
    counts = {r.rule: (r.failing, r.only_this) for r in quality_rules.ablation(quality_rules.ledger(frame(spark, texts)), "base").collect()}
    assert counts["few_words"] == (10, 6) and counts["repeated_words"] == (5, 1)


def labelled(spark, n=400):
    """Made-up documents, a quarter of them with a made-up term of abuse and half of those misspelled."""
    rng = random.Random(8)
    calm = [f"{a}{b}{c}" for a in ("ba", "do", "ki", "lu") for b in ("ren", "sto", "mi") for c in ("t", "gas", "")]
    texts = []
    for i in range(n):
        text = rng.choices(calm, k=60)
        if i % 4 == 0:
            text[rng.randrange(60)] = "zorvuk" if i % 8 else rng.choice(["zorrvuk", "zorvk", "zarvuk"])
        texts.append(" ".join(text))
    labels = spark.createDataFrame([(i, int(i % 4 == 0), int(i % 5 > 0)) for i in range(n)], "doc_id long, toxic int, quality int")
    return frame(spark, texts), labels


def test_toxicity_finds_held_out_and_misspelled_terms(spark):
    docs, labels = labelled(spark)
    model = toxicity.learn_toxicity(docs, labels)
    rows = toxicity.score_toxicity(docs, model).collect()
    held_out = [r for r in rows if r.held_out]
    assert len(held_out) > 40 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in held_out) >= 0.95 * len(held_out)
    odd = frame(spark, [None, "", "zorvuk"])
    assert [r.predicted for r in toxicity.score_toxicity(odd, model).orderBy("doc_id").collect()] == [0, 0, 1]
    assert [r.doc_id for r in toxicity.without_toxic(odd, model).orderBy("doc_id").collect()] == [0, 1]
    nothing = toxicity.learn_toxicity(docs, labels.limit(0))
    assert toxicity.score_toxicity(odd, nothing).where("predicted = 1").count() == 0


def test_many_rare_terms_are_learned_and_copies_are_not(spark):
    rng = random.Random(7)
    neutral = ["".join(rng.choices("bdfgklmn", k=6)) for _ in range(400)]
    # Made-up terms: each in only six of 600 toxic texts. The last word of a copied text is in thirty.
    terms = ["".join(rng.choices("aeiouy", k=7)) for _ in range(100)]
    toxic = [" ".join([*rng.choices(neutral, k=5), terms[i % 100], *rng.choices(neutral, k=5)]) for i in range(600)]
    copies = [" ".join([*neutral[:8], "xxcopiedxx"])] * 30
    rows = [(t, 1) for t in toxic + copies] + [(" ".join(rng.choices(neutral, k=12)), 0) for _ in range(2500)]
    found = toxicity.learn_terms(spark.createDataFrame(rows, "text string, label int"))
    assert all(any(t.startswith(f) for f in found) for t in terms)
    assert not any("xxcopiedxx".startswith(f) for f in found)


def test_terms_behind_punctuation_and_no_documents(spark):
    lexicon = toxicity.Lexicon(["idio"])
    assert [lexicon.errors(w) for w in ("(idiot)", "**idiot**", '"idiots', "(idxot", "(fine)")] == [0, 0, 0, 1, 2]
    docs = frame(spark, ["a"]).limit(0)
    model = toxicity.learn_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(docs, model).collect() == toxicity.without_toxic(docs, model).collect() == []
    assert quality_rules.without_rejected(docs, "v1").collect() == []


def test_lexicon_counts_errors_and_quotations():
    lexicon = toxicity.Lexicon(["zorvuk"])
    assert [lexicon.errors(w) for w in ("zorvuk", "zorvuks", "zorvu", "zrovuk", "orvuk", "calm", "")] == [0, 0, 1, 2, 1, 2, 2]
    assert lexicon.hits('You zorvuk! and then a while later they said "zorvuk" to him') == (1, 0, 1)


def test_quality_scores_follow_site_and_text(spark):
    docs, labels = labelled(spark)
    docs = docs.withColumn("source", F.when(F.col("doc_id") % 5 > 0, "good").otherwise("bad"))
    rows = quality_classifier.score_quality(docs, labels).collect()
    assert len(rows) == 400
    held_out = [r for r in rows if r.held_out]
    assert sum(r.kept == (r.doc_id % 5 > 0) for r in held_out) >= 0.95 * len(held_out)
    assert len(quality_classifier.score_quality(docs, labels.limit(0)).collect()) == 400
    assert quality_classifier.score_quality(docs.limit(0), labels).collect() == []
