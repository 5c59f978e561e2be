"""Token files against the tokenizers library, and reads that skip rows."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakemart.llm import token_files
from lakemart.llm.storage import new_folder

SCHEMA = "doc_id long, text string, ids string, part int"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    texts = [None, "", " ", "<|endoftext|> é", "日本 🙂", "long " * 30_000]
    texts += [" ".join(rng.choices(["the", "Hello", "12", "x\n", "é"], k=rng.randint(1, 30))) for _ in range(6_000)]
    # Even ids only, in no order.
    made = [(2 * i - 8, t, "x", 1) for i, t in enumerate(texts)]
    rng.shuffle(made)
    return made


@pytest.fixture(scope="module")
def path(spark, rows):
    path = new_folder(spark, "test-token-files")
    token_files.write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(5), path, stripe_bytes=4096, index_rows=1000)
    return path


def test_files_hold_all_ids_in_order(spark, rows, path):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.BYTE_TOKENIZER))
    found = token_files.checksums(token_files.read_token_files(spark, path)).join(token_files.starts(spark, path), "part")
    got = {r.doc_id: (r.before + r.place, r.n_tokens, r.ids_crc32) for r in found.collect()}
    assert len(got) == len(rows)
    start = 0
    for doc, text, *_ in sorted(rows):
        ids = np.array([*reference.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert got[doc] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def scanned_rows(df):
    """Rows that the scan of a finished query gave to the next step."""
    df.collect()
    leaf = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return leaf.metrics().apply("numOutputRows").value()


def test_a_few_documents_are_read_without_the_others(spark, rows, path):
    texts = {doc: text for doc, text, *_ in rows}
    wanted = token_files.read_token_files(spark, path, [0, 5_000])
    assert {r.doc_id for r in wanted.collect()} == {0, 5_000} <= texts.keys()
    assert 0 < scanned_rows(wanted) < len(rows) / 2
    # Within the range of ids, but in no Bloom filter.
    assert scanned_rows(token_files.read_token_files(spark, path, [5_001])) == 0


def test_repeated_and_missing_ids(spark):
    path = new_folder(spark, "test-token-files")
    docs = spark.createDataFrame([(1, "a b", "", 1)] * 3 + [(None, "c", "", 1), (1, None, "", 1)], SCHEMA)
    token_files.write_token_files(docs, path)
    lengths = token_files.read_token_files(spark, path).orderBy("part", "place").select("doc_id", F.size("ids")).collect()
    assert lengths[0] == (None, 2) and sorted(map(tuple, lengths[1:])) == [(1, 1), (1, 3), (1, 3), (1, 3)]


def test_no_rows(spark):
    path = new_folder(spark, "test-token-files")
    token_files.write_token_files(spark.createDataFrame([], SCHEMA), path)
    assert token_files.read_token_files(spark, path).collect() == token_files.starts(spark, path).collect() == []
