"""Token counts, BPE coding and packing against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakemart.llm import bpe, packing, token_counts

FRAGMENTS = [
    "'re", "'r", "'ll", " ", "  ", "\n", " \n", "the", " Hello", "12", "!!", "<|endoftext|>", "<|endof",
    "<|startoftext|>", "é", "é", "Σ", "日本", "🙂", "\x1c", "\xa0", "aaaa", "-----", "\0", "'", "x",
]
SCHEMA = "doc_id long, text string, ids string, steps int"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    made = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 9))) for _ in range(300)]
    return [None, "", " ", *made, "long " * 5000, "unbroken" * 3000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns named like outputs must not disturb.
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_every_prefix_count(texts):
    counter = token_counts.prefix_counter(bpe.tokenizer_path(None, token_counts.BYTE_TOKENIZER))
    reference = library(token_counts.BYTE_TOKENIZER)
    for text in texts[2:-2]:
        expected = [len(reference.encode(text[: i + 1], add_special_tokens=False)) for i in range(len(text))]
        assert counter.counts(text).tolist() == expected, text


def test_stored_counts_answer_questions(docs, texts):
    reference = library(token_counts.BYTE_TOKENIZER)
    store = token_counts.prefix_counts(docs, limit=4)
    rows = store.select(
        "*", token_counts.tokens_before(F.col("steps"), 3).alias("three"), token_counts.longest_prefix(F.col("steps"), 4).alias("cut")
    ).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.n_bytes == len(text.encode()) and r.cut == r.cut_chars
        assert r.n_tokens == len(reference.encode(text, add_special_tokens=False))
        assert r.three == len(reference.encode(text[:3], add_special_tokens=False))


def test_encode_and_decode(docs, texts):
    reference = library(bpe.WORD_TOKENIZER)
    for r in bpe.encode_documents(docs).collect():
        ids = reference.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == reference.decode(ids, skip_special_tokens=False)


def test_packed_pieces_give_back_the_documents(docs, texts):
    reference = library(token_counts.BYTE_TOKENIZER)
    rows = packing.packed_documents(docs, capacity=64).collect()
    by_doc, by_sequence = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length <= 64 and r.start == len(by_doc.setdefault(r.doc_id, []))
        assert r.piece == 0 or r.length == 64
        by_doc[r.doc_id] += ids
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        assert by_doc[i] == [*reference.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    total = 0
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
        total += at
    assert len(by_sequence) <= -(-total // 64) + 2


def test_configurations_place_every_piece():
    demand = np.zeros(101, np.int64)
    demand[[60, 40, 35, 33, 100, 1]] = [500, 500, 200, 400, 7, 3]
    plan = packing.configurations(demand, 100)
    placed = np.zeros(101, np.int64)
    for n, fill in plan:
        assert n > 0 and sum(size * copies for size, copies in fill.items()) <= 100
        for size, copies in fill.items():
            placed[size] += n * copies
    assert (placed == demand).all()
    assert packing.configurations(np.zeros(101, np.int64), 100) == []


def test_few_sequences_for_lengths_that_fit_badly():
    rng = np.random.default_rng(1)
    # (lengths, pieces, most sequences); from 513 on, no fourth piece fits.
    for low, high, pieces, most in ((513, 1023, 51_800, 20_400), (400, 999, 120_000, 41_800), (1, 2048, 100_000, 50_800), (1025, 1025, 9, 9)):
        demand = np.bincount(rng.integers(low, high + 1, pieces), minlength=2049)
        plan = packing.configurations(demand, 2048)
        placed = np.zeros(2049, np.int64)
        for n, fill in plan:
            assert n > 0 and sum(size * copies for size, copies in fill.items()) <= 2048
            for size, copies in fill.items():
                placed[size] += n * copies
        assert (placed == demand).all() and sum(n for n, _ in plan) <= most


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert packing.packed_documents(none).collect() == []
    assert bpe.encode_documents(none).collect() == token_counts.prefix_counts(none).collect() == []


def test_checksum_covers_little_endian_ids(spark):
    ids = np.array([5, 70_000], "<u4").tobytes()
    row = spark.createDataFrame([(bytearray(ids),)], "ids binary").select(F.crc32("ids")).first()
    assert row[0] == zlib.crc32(ids)
