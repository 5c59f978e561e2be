"""Prepares a document corpus for training: quality rules, toxicity, near-duplicates, packing.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame. Its result is
written and read again as the next stage's ``docs``, so a lost executor never
sends the work back further than one stage. All stages but the last return
the columns of ``documents``; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemart.llm import near_dedup, packing, quality_rules, toxicity
from lakemart.llm.storage import stored
from lakemart.sources.tables import read_input


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return quality_rules.without_rejected(docs, "v1")


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not predicted toxic, by a model learned from the labelled ones among them."""
    return toxicity.without_toxic(docs, toxicity.learn_toxicity(docs, read_input(spark, sf_dir, "labels")))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id."""
    return near_dedup.without_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, cut into pieces and packed into sequences."""
    return packing.packed_documents(docs)


STAGES = [
    ("quality_rules", keep_quality),
    ("toxicity", keep_civil),
    ("near_dedup", keep_distinct),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
