"""Document quality from a text classifier and the record of its site.

A logistic model scores each text by its measurements. Sites and their
sections are scored by the labels of their documents, shrunk towards the level
above: a section with few labels takes its site's rate, a site with few labels
the global one. How strongly is estimated from how much the sites differ. The
text's evidence and the section's rate are added as log-odds.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm.labels import fit_logistic, held_out, training_labels
from lakemart.llm.quality_rules import measure
from lakemart.llm.storage import stored
from lakemart.sources.tables import read_input

LEVELS = ("source", "lang")
FEATURES = ("size", "symbols", "repeated_words", "repeated_lines", "word_length")


def _features() -> list[Column]:
    words = F.greatest("n_words", F.lit(1))
    return [
        F.log1p("n_words").alias("size"),
        F.log1p(100 * F.col("n_symbols") / words).alias("symbols"),
        (F.col("n_repeat_words") / words).alias("repeated_words"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("repeated_lines"),
        F.log1p(F.col("word_chars") / words).alias("word_length"),
    ]


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def prior_strength(groups: DataFrame, rate: float) -> float:
    """Labels that the level above is worth, from the spread of the groups' rates (method of moments).

    ``groups`` has ``n`` labels and ``good`` among them per group.
    """
    found = groups.where("n > 1").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - rate, 2)).alias("spread"), F.count(F.lit(1)).alias("k")
    ).first()
    noise = rate * (1 - rate)
    if not found.n or not noise:
        return 100.0
    between = (found.spread - found.k * noise) / found.n
    return float(np.clip(noise / max(between, 1e-9) - 1, 1.0, 1000.0))


def site_rates(known: DataFrame, levels: tuple[str, ...]) -> tuple[DataFrame, float]:
    """The shrunk rate of good documents per combination of ``levels``, and the global rate."""
    total = known.agg(F.count("label").alias("n"), F.sum("label").alias("good")).first()
    rate = ((total.good or 0) + 1) / (total.n + 2)
    rates = None
    for depth in range(1, len(levels) + 1):
        keys = list(levels[:depth])
        groups = known.groupBy(*keys).agg(F.count("label").alias("n"), F.sum(F.coalesce("label", F.lit(0))).alias("good"))
        strength = prior_strength(groups, rate)
        above = F.lit(rate)
        if rates is not None:
            groups, above = groups.join(rates.withColumnRenamed("rate", "above"), keys[:-1]), F.col("above")
        rates = groups.select(*keys, ((F.col("good") + strength * above) / (F.col("n") + strength)).alias("rate"))
    return rates, rate


def score_quality(docs: DataFrame, labels: DataFrame, levels: tuple[str, ...] = LEVELS) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1), ``site_rate`` and ``kept`` for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). The held-out fold's labels are
    used neither for the text model (fitted on a bounded number of rows) nor
    for the rates. A null level value is a group of its own; null and empty
    texts are scored by zero measurements. Other columns are not carried.
    """
    named = docs.select("doc_id", "text", *[F.coalesce(F.col(c).cast("string"), F.lit("\0")).alias(c) for c in levels])
    measured = measure(named).select("document.doc_id", *[f"document.{c}" for c in levels], *_features())
    measured = stored(measured, "measurements")
    # Five numbers for each of the bounded number of training rows.
    seen = measured.join(F.broadcast(training_labels(labels, "quality")), "doc_id").select(*FEATURES, "label").toPandas()
    weights = fit_logistic(seen[list(FEATURES)].to_numpy(float), seen["label"].to_numpy(float), penalty=1e-4)
    usable = labels.where(F.col("quality").isin(0, 1) & ~held_out("doc_id")).groupBy("doc_id").agg(F.max("quality").alias("label"))
    known = measured.select("doc_id", *levels).join(usable, "doc_id", "left")
    rates, rate = site_rates(known, levels)
    evidence = F.lit(float(weights[-1]))
    for name, weight in zip(FEATURES, weights, strict=False):
        evidence = evidence + F.col(name) * float(weight)
    joined = measured.join(stored(rates, "site-rates"), list(levels))
    odds = evidence + _logit(F.col("rate")) - float(np.log(rate / (1 - rate)))
    score = 1 / (1 + F.exp(-odds))
    return joined.select(
        "doc_id", held_out("doc_id").alias("held_out"), score.alias("score"), F.col("rate").alias("site_rate"), (score >= 0.5).alias("kept")
    )


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document from its text and the record of its source and language."""
    return score_quality(read_input(spark, base, "documents"), read_input(spark, base, "labels"))
