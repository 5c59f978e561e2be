"""Toxicity scores from abusive terms, their misspellings and their context.

The lexicon is learned from labelled documents: beginnings of words that are
far more common in toxic texts than in others, the shortest that qualify. A
term is counted once for all places with the same words some way before and after
it, so copies of a text don't make its words look common. The terms form a trie. A word is looked up by running the Levenshtein automaton for one
error over the trie, so a misspelled term is found without comparing the word
with every term. Each hit is judged by the words around it: inside quotation
marks or next to a verb of reporting it counts as a quotation. A logistic model
turns the numbers of direct, misspelled and quoted terms into a score.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple
from zlib import crc32

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from lakemart.llm.batches import map_slices
from lakemart.llm.labels import fit_logistic, held_out, sigmoid, training_labels
from lakemart.llm.storage import stored
from lakemart.sources.tables import read_input

SHORTEST_TERM, LONGEST_TERM = 4, 16
# A term occurs in this many places of toxic training texts, and this many times as often as in others.
MIN_TOXIC = 4
MIN_ODDS = 30
# Words between a term and those that tell places apart: more than a set phrase has.
APART = 6
WINDOW = 4
CACHED_WORDS = 1_000_000
EDGES = regex.compile(r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$")
QUOTES = regex.compile(r"[\"“”„«»‹›]")
# Words that introduce someone else's speech.
REPORTING = frozenset("said says wrote writes called calls quoted quote quotes reported insult insults term word".split())


def plain(word: str) -> str:
    """A lower-cased word without the punctuation around it."""
    return word if word.isalpha() else EDGES.sub("", word)


class Lexicon:
    """Terms in a trie, searched with at most one spelling error."""

    def __init__(self, terms: list[str]):
        self.root: dict = {}
        for term in terms:
            node = self.root
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = True
        self.begun: dict[str, list] = {}
        self.known: dict[str, int] = {}

    def errors(self, word: str) -> int:
        """Spelling errors (0 or 1) between a term and the word's beginning, 2 if no term is near.

        Punctuation around the word does not count.
        """
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            self.known[word] = found = self._search(plain(word))
        return found

    def _search(self, word: str) -> int:
        head = word[:SHORTEST_TERM]
        start = self.begun.get(head)
        if start is None:
            start = [(self.root, 0)]
            start = self._spread(start)
            for letter in head:
                start = self._step(start, letter)
            self.begun[head] = start
        states, best = start, 2
        for letter in word[SHORTEST_TERM:]:
            best = min([best, *[e for node, e in states if "" in node]])
            if not states or not best:
                return best
            states = self._step(states, letter)
        return min([best, *[e for node, e in states if "" in node]])

    def _step(self, states: list, letter: str) -> list:
        """The automaton's states after one more letter."""
        after = []
        for node, errors in states:
            if letter in node:
                after.append((node[letter], errors))
            if not errors:
                after.append((node, 1))
                after += [(child, 1) for ch, child in node.items() if ch and ch != letter]
        return self._spread(after)

    @staticmethod
    def _spread(states: list) -> list:
        """Add the states in which the word lacks a letter of the term."""
        return states + [(child, 1) for node, errors in states if not errors for ch, child in node.items() if ch]

    def hits(self, text: str) -> tuple[int, int, int]:
        """Direct, misspelled and quoted terms in a text."""
        words = text.lower().split()
        near = [(i, e) for i, w in enumerate(words) if len(w) >= SHORTEST_TERM and (e := self.errors(w)) < 2]
        counts = [0, 0, 0]
        for i, errors in near:
            around = words[max(0, i - WINDOW) : i + WINDOW + 1]
            quoted = any(map(QUOTES.search, around)) or any(plain(w) in REPORTING for w in around)
            counts[2 if quoted else errors] += 1
        return tuple(counts)


def learn_terms(texts: DataFrame) -> list[str]:
    """The lexicon from ``text`` and ``label``: all beginnings of words that tell toxic texts apart.

    Beginnings are counted in the toxic texts first; only those found often
    enough there are counted in the others.
    """

    def places(wanted: frozenset[str] | None):
        heads = wanted and {t[:SHORTEST_TERM] for t in wanted}

        def make():
            def apply(cols):
                found: set[tuple[str, int]] = set()
                for text in cols["text"].to_pylist():
                    words = [plain(w) for w in (text or "").lower().split()]
                    earlier, later = words[:1] * APART + words, words[APART:] + words[-1:] * APART
                    for before, word, after in zip(earlier, words, later, strict=False):
                        if len(word) < SHORTEST_TERM or (wanted is not None and word[:SHORTEST_TERM] not in heads):
                            continue
                        near = crc32(f"{before} {after}".encode("utf-8", "replace"))
                        for n in range(SHORTEST_TERM, min(len(word), LONGEST_TERM) + 1):
                            if wanted is None or word[:n] in wanted:
                                found.add((word[:n], near))
                return {"term": [t for t, _ in found], "near": [c for _, c in found]}

            return apply

        return make

    def totals(label: int, wanted: frozenset[str] | None) -> DataFrame:
        found = map_slices(texts.where(F.col("label") == label).select("text"), places(wanted), "term string, near long")
        return found.distinct().groupBy("term").agg(F.count(F.lit(1)).alias("n"))

    sizes = {r.label: r.n for r in texts.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    # Both tables come from the bounded number of training texts.
    toxic = {r.term: r.n for r in totals(1, None).where(F.col("n") >= MIN_TOXIC).collect()}
    clean = {r.term: r.n for r in totals(0, frozenset(toxic)).collect()}
    scale = max(sizes.get(0, 0), 1) / max(sizes.get(1, 0), 1)
    telling = {t for t, n in toxic.items() if n * scale >= MIN_ODDS * (clean.get(t, 0) + 0.5)}
    return sorted(t for t in telling if not any(t[:i] in telling for i in range(SHORTEST_TERM, len(t))))


class ToxicityModel(NamedTuple):
    """A lexicon and the weights of direct, misspelled and quoted terms, the intercept last."""

    terms: list[str]
    weights: np.ndarray

    def scorer(self) -> Callable[[list[str | None]], np.ndarray]:
        """A function from texts to scores, for use inside one task."""
        lexicon = Lexicon(self.terms)
        return lambda texts: sigmoid(features(lexicon, texts) @ self.weights[:-1] + self.weights[-1])


def features(lexicon: Lexicon, texts: list[str | None]) -> np.ndarray:
    return np.log1p(np.array([lexicon.hits(t or "") for t in texts], float).reshape(-1, 3))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the labelled texts of ``docs`` outside the held-out fold.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); a bounded number of rows is
    used. Without any, the model calls nothing toxic.
    """
    chosen = training_labels(labels, "toxic")
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label"), "labelled")
    terms = learn_terms(texts)

    def measure():
        lexicon = Lexicon(terms)

        def apply(cols):
            x = features(lexicon, cols["text"].to_pylist())
            return {"label": cols["label"], "direct": x[:, 0], "misspelled": x[:, 1], "quoted": x[:, 2]}

        return apply

    # Four numbers for each of the bounded number of training rows.
    seen = map_slices(texts, measure, "label int, direct double, misspelled double, quoted double").toPandas()
    weights = fit_logistic(seen[["direct", "misspelled", "quoted"]].to_numpy(float), seen["label"].to_numpy(float), penalty=1e-4)
    if not len(seen):
        weights[-1] = -1.0
    return ToxicityModel(terms, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` for every row of ``docs``.

    Only the text enters a score. Null and empty texts score as texts without
    abusive terms. Repeated rows each give a row; other columns are not carried.
    """

    def make():
        score = model.scorer()
        return lambda cols: {"doc_id": cols["doc_id"], "score": score(cols["text"].to_pylist())}

    scored = map_slices(docs.select("doc_id", "text"), make, "doc_id long, score double")
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs``, all columns, that are not predicted toxic."""

    def make():
        score = model.scorer()
        return lambda cols: cols | {"score": score(cols["document"].field("text").to_pylist())}

    rows = docs.select(F.struct("*").alias("document"))
    schema = StructType([*rows.schema.fields, StructField("score", DoubleType())])
    return map_slices(rows, make, schema).where("score < 0.5").select("document.*")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    docs = read_input(spark, base, "documents")
    return score_toxicity(docs, learn_toxicity(docs, read_input(spark, base, "labels")))
