"""Stores token ids in ORC files and reads them back, all or only some documents.

Documents lie in ascending order of their id, over all files. ORC keeps whole
numbers in run-length encoded stripes, so readers can share a large file stripe by
stripe. Each stripe has a row index with the smallest and largest document id of
every few thousand rows, and Bloom filters on the ids: a reader that asks for
some documents skips all other rows without decoding them.

Every row also holds its place in its file. The number of ids before a document
therefore needs only one total per file, not a running sum over all documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.llm.batches import map_slices
from lakemart.llm.bpe import tokenizer_path
from lakemart.llm.packing import text_encoder
from lakemart.llm.storage import new_folder
from lakemart.llm.token_counts import BYTE_TOKENIZER
from lakemart.sources.tables import read_input

END_ID = 2
STRIPE_BYTES = 64 << 20
INDEX_ROWS = 2_000
FILE_SCHEMA = "doc_id long, part int, place long, length long, ids array<int>"


def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int = END_ID,
    folder: str | None = None,
    name: str = BYTE_TOKENIZER,
    stripe_bytes: int = STRIPE_BYTES,
    index_rows: int = INDEX_ROWS,
) -> None:
    """Encode each ``text`` of ``docs``, end it with ``end_id`` and write it to the new folder ``path``.

    A row holds ``doc_id``, ``ids`` and their number ``length``; ``part`` numbers the
    files in the order of their documents, and ``place`` counts the ids before the
    document in its file. A null or empty text is the end id alone. Repeated rows
    are each written; of equal ids the order is open, and rows without an id come
    first. Other columns are ignored. An empty table gives a folder without rows.
    """

    def make():
        encoder = text_encoder(tokenizer_path(folder, name))
        part, written = TaskContext.get().partitionId(), 0

        def apply(cols):
            nonlocal written
            end = np.array([end_id], np.uint32)
            found = [
                np.append(encoder.encode_to_numpy(t or "", allowed_special="all", disallowed_special=()), end)
                for t in cols["text"].to_pylist()
            ]
            bounds = np.cumsum([0, *map(len, found)])
            place = written + bounds[:-1]
            written += int(bounds[-1])
            ids = np.concatenate(found).astype(np.int32) if found else np.zeros(0, np.int32)
            return {
                "doc_id": cols["doc_id"],
                "part": np.full(len(found), part, np.int32),
                "place": place,
                "length": np.diff(bounds),
                "ids": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)),
            }

        return apply

    # The text's hash spreads an id that very many different rows share.
    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    writer = map_slices(ordered, make, FILE_SCHEMA).write
    writer.options(
        **{
            "orc.stripe.size": str(stripe_bytes),
            "orc.row.index.stride": str(index_rows),
            "orc.bloom.filter.columns": "doc_id",
        }
    ).orc(path)


def read_token_files(spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """The rows of token files; with ``doc_ids`` only theirs, skipping stripes and rows by their index."""
    rows = spark.read.schema(FILE_SCHEMA).orc(path)
    return rows if doc_ids is None else rows.where(F.col("doc_id").isin(list(doc_ids)))


def starts(spark: SparkSession, path: str) -> DataFrame:
    """Per file (``part``) the number of ids ``before`` it."""
    totals = read_token_files(spark, path).groupBy("part").agg(F.max(F.col("place") + F.col("length")).alias("n"))
    # A row per file, so one task can add them up.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))


def checksums(rows: DataFrame) -> DataFrame:
    """``doc_id``, ``part``, ``place``, and number and CRC-32 of the ids (as little-endian 32-bit integers) per row."""

    def make():
        def apply(cols):
            ids = cols["ids"].flatten().to_numpy().astype("<u4")
            bounds = np.cumsum([0, *cols["ids"].value_lengths().to_pylist()])
            crcs = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            return {c: cols[c] for c in ("doc_id", "part", "place")} | {"n_tokens": np.diff(bounds), "ids_crc32": crcs}

        return apply

    schema = "doc_id long, part int, place long, n_tokens long, ids_crc32 long"
    return map_slices(rows.select("doc_id", "part", "place", "ids"), make, schema)


def stored_documents(spark: SparkSession, base: str) -> DataFrame:
    """Writes the token ids of all documents and reports, from the files, each one's start, length and checksum."""
    path = new_folder(spark, "token-files")
    write_token_files(read_input(spark, base, "documents"), path)
    found = checksums(read_token_files(spark, path)).join(starts(spark, path), "part")
    return found.select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
