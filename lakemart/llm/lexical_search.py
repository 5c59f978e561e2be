"""Ranks documents for text queries by the terms they share.

Documents are scored in shards of a few thousand, each by two means. A query's
rare terms have short posting lists: they are taken term at a time, and their
contributions summed into one accumulator per document. Its common terms have
long lists, which are never summed whole. The accumulators then act as one more
list with a known bound, and all lists are taken document at a time: a document is
left as soon as its sum so far and the bounds of the remaining long lists
cannot reach the query's best results found so far.

Queries are a table of their own. They are held in memory in blocks of bounded
size, each scored against all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.llm.batches import map_slices
from lakemart.llm.storage import stored
from lakemart.sources.tables import read_input

TOP_DOCUMENTS = 20
# Terms of all queries that are held at once.
BLOCK_TERMS = 1_000_000
SHARD_DOCUMENTS = 4096
# Documents taken at a time, after which the results so far raise the bar for the next.
STEP_DOCUMENTS = 512
# A list with more than this share of a shard's documents is long.
LONG_SHARE = 1 / 16

# Digits, letters and all characters beyond ASCII make terms; only A-Z change case.
TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


class Query(NamedTuple):
    """A query's id and how often it holds each term, by term number."""

    item: int
    terms: dict[int, int]


def query_blocks(items: DataFrame, block_terms: int) -> Iterator[tuple[dict[bytes, int], list[Query]]]:
    """The queries in blocks, each with the numbers of its terms."""
    numbers: dict[bytes, int] = {}
    queries: list[Query] = []
    held = 0
    for row in items.where("item_id is not null").select("item_id", F.col("text").cast("binary")).distinct().toLocalIterator():
        terms = Counter(terms_of(row[1]))
        if queries and held + len(terms) > block_terms:
            yield numbers, queries
            numbers, queries, held = {}, [], 0
        queries.append(Query(row[0], {numbers.setdefault(t, len(numbers)): n for t, n in terms.items()}))
        held += len(terms)
    if queries:
        yield numbers, queries


def term_frequencies(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, its number of terms ``n``, and which of the numbered ``terms`` it holds how often (``tf``)."""

    def make():
        number = numbers.get

        def apply(cols):
            n, terms, tf = [], [], []
            for text in cols["text"].cast(pa.binary()).to_pylist():
                words = terms_of(text)
                counts = Counter(map(number, words))
                counts.pop(None, None)
                n.append(len(words))
                terms.append(list(counts))
                tf.append(list(counts.values()))
            return {"doc_id": cols["doc_id"], "n": n, "terms": terms, "tf": tf}

        return apply

    named = docs.where("doc_id is not null").select("doc_id", "text")
    return map_slices(named, make, "doc_id long, n long, terms array<int>, tf array<int>")


class Shard:
    """The posting lists of some documents."""

    def __init__(self, lengths: np.ndarray, sizes: np.ndarray, terms: np.ndarray, tf: np.ndarray, weights: np.ndarray):
        """``lengths`` is each document's norm, ``sizes`` its number of postings."""
        self.size = len(lengths)
        rows = np.repeat(np.arange(self.size), sizes)
        values = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 12 * lengths[rows]))
        order = np.argsort(terms, kind="stable")
        self.rows, self.values = rows[order], values[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        self.whole: dict[int, tuple[np.ndarray, int]] = {}

    def list_of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self.starts[term], self.starts[term + 1])
        return self.rows[own], self.values[own]

    def long_list(self, term: int) -> tuple[np.ndarray, int]:
        """A long list's contribution to every document, and the highest of them."""
        if term not in self.whole:
            rows, values = self.list_of(term)
            spread = np.zeros(self.size, np.int64)
            spread[rows] = values
            self.whole[term] = spread, int(values.max())
        return self.whole[term]

    def search(self, query: Query, best: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents (by place) that may be among the best, their scores, and the raised ``best`` scores.

        ``best`` holds the highest scores found before, in ascending order.
        """
        summed = np.zeros(self.size, np.int64)
        long = []
        for term, times in query.terms.items():
            held = self.starts[term + 1] - self.starts[term]
            if held > self.size * LONG_SHARE:
                values, most = self.long_list(term)
                long.append((most * times, times, values))
            elif held:
                rows, values = self.list_of(term)
                summed[rows] += values * times
        long.sort(key=lambda entry: -entry[0])
        left = sum(most for most, _, _ in long)
        places, scores = [], []
        for start in range(0, self.size, STEP_DOCUMENTS):
            score, open_bound = summed[start : start + STEP_DOCUMENTS], left
            least = max(int(best[0]), 1)
            at = np.flatnonzero(score + open_bound >= least)
            score = score[at]
            for most, times, values in long:
                if not len(at):
                    break
                score = score + values[start + at] * times
                open_bound -= most
                may = score + open_bound >= least
                at, score = at[may], score[may]
            if len(at):
                best = np.sort(np.concatenate([best, score]))[-len(best) :]
                places.append(start + at)
                scores.append(score)
        if not places:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), best
        return np.concatenate(places), np.concatenate(scores), best


def search_block(docs: DataFrame, numbers: dict[bytes, int], queries: list[Query], top: int) -> DataFrame:
    """The best documents of every query of one block."""
    found = stored(term_frequencies(docs, numbers), "term-frequencies")
    count, total = found.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(numbers), np.int64)
    # A row per term of the block's queries.
    for term, df in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1)))

    def make():
        best = [np.zeros(top, np.int64) for _ in queries]

        def apply(cols):
            ids, n = cols["doc_id"].to_numpy(), cols["n"].to_numpy()
            terms, tf = (cols[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "tf"))
            sizes = cols["terms"].value_lengths().to_numpy()
            shard = Shard(75 + 25 * n * count // max(total, 1), sizes, terms, tf, weights)
            out = {"query": [], "item_id": [], "doc_id": [], "score": []}
            for i, query in enumerate(queries):
                places, scores, best[i] = shard.search(query, best[i])
                chosen = np.lexsort((ids[places], -scores))[:top]
                chosen = chosen[scores[chosen] >= best[i][0]]
                out["query"] += [i] * len(chosen)
                out["item_id"] += [query.item] * len(chosen)
                out["doc_id"] += ids[places[chosen]].tolist()
                out["score"] += scores[chosen].tolist()
            return out

        return apply

    scored = map_slices(found, make, "query int, item_id long, doc_id long, score long", rows=SHARD_DOCUMENTS)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return scored.select("item_id", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= top)


def best_documents(docs: DataFrame, items: DataFrame, top: int = TOP_DOCUMENTS, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``top`` documents of ``docs`` (``doc_id``, ``text``) for each query of ``items`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, a whole number that
    grows with rare terms, with their repeats in the document and with its brevity.
    Only scores above 0 count; ties go to the smaller ``doc_id``. A null or empty text
    has no terms, so it finds nothing and is not found. Rows without an id are left out,
    repeated documents each count, a repeated row of ``items`` is one query, and
    the texts of an id with several are ranked apart. Other columns are ignored.
    Without documents or queries the result is empty.
    """
    blocks = [search_block(docs, numbers, queries, top) for numbers, queries in query_blocks(items, block_terms)]
    if not blocks:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionAll, blocks)


def benchmark_matches(spark: SparkSession, base: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return best_documents(read_input(spark, base, "documents"), read_input(spark, base, "benchmark"))
