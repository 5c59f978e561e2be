"""The whole corpus pipeline on small made-up tables."""

from __future__ import annotations

import random

import corpus_pipeline

from lakemart.llm.storage import new_folder

DOCS = "doc_id long, text string, lang string, source string, n_chars int, sequence_id string, document string"
LABELS = "doc_id long, quality int, toxic int"


def test_decisions_take_effect_and_odd_rows_pass(spark):
    rng = random.Random(3)
    words = ["the", "and", "of", "to", "in", "a", "is", *["".join(rng.choices("abcdefghilmnoprstu", k=6)) for _ in range(800)]]

    def text():
        return ". ".join(" ".join(rng.choices(words, [30] * 7 + [1] * 800, k=20)).capitalize() for _ in range(8)) + "."

    texts = [text() for _ in range(60)]
    texts += [text() + " You foulwordxyz foulwordxyz." for _ in range(40)]
    texts += [texts[0], None, "", "short"]
    rows = [(i, t, None, "s", 1, "x", "y") for i, t in enumerate(texts)]
    rows.append(rows[1])
    base = new_folder(spark, "test-pipeline")
    spark.createDataFrame(rows, DOCS).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, 1, int(60 <= i < 100)) for i in range(100)], LABELS).write.parquet(f"{base}/labels.parquet")
    packed = corpus_pipeline.run(spark, base).collect()
    kept = {r.doc_id for r in packed}
    assert kept <= set(range(60)) and len(kept) > 50 and 0 in kept
    assert len(packed) == len({(r.sequence_id, r.offset) for r in packed})


def test_no_documents(spark):
    base = new_folder(spark, "test-pipeline")
    spark.createDataFrame([], DOCS).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([], LABELS).write.parquet(f"{base}/labels.parquet")
    assert corpus_pipeline.run(spark, base).collect() == []
