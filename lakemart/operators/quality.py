"""Data-quality checks as DataFrame transforms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.operators.joins import orphans


def null_rates(df: DataFrame) -> DataFrame:
    """``(column_name, nulls, rows, rate)`` for every column of ``df``.

    All counts come from a single aggregation pass (one partial aggregate per
    task), then the one wide row is unpivoted into one row per column.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns],
    )
    long = counts.unpivot("_rows", df.columns, "column_name", "nulls")
    return long.select(
        "column_name",
        F.col("nulls").cast("bigint").alias("nulls"),
        F.col("_rows").cast("bigint").alias("rows"),
        F.when(F.col("_rows") > 0, F.col("nulls") / F.col("_rows")).cast("double").alias("rate"),
    )


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys that occur in two or more rows: ``copies`` rows and ``distinct_versions``
    distinct full rows among them (nulls compare equal)."""
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy(key)
        .agg(F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("distinct_versions"))
        .where(F.col("copies") > 1)
    )


def spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` that differ only by case or surrounding spaces.

    One row per normalised value (trimmed, lower-cased) written in more than
    one way: ``spellings`` counts the distinct raw forms, ``variants`` lists
    them sorted, ``rows`` counts the rows. Nulls are left out.
    """
    raw = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    normalised = F.lower(F.trim(F.col(column)))
    return (
        raw.groupBy(normalised.alias("normalized_value"))
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.array_sort(F.collect_list(column)).alias("variants"),
            F.sum("_n").cast("bigint").alias("rows"),
        )
        .where(F.col("spellings") > 1)
    )


def exact_repeats(df: DataFrame) -> DataFrame:
    """Distinct rows occurring two or more times, with ``copies`` (nulls compare equal)."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def orphan_keys(fact: DataFrame, dimensions: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Fact rows an inner star join drops, counted per dimension and key value.

    ``dimensions`` holds ``(label, dimension, key)``. A null key forms its own
    group; a row orphaned in several dimensions counts under each. Fact rows
    are counted per key before the anti join, so a hot key reaches the join as
    one row instead of millions.
    """
    parts = []
    for label, dimension, key in dimensions:
        per_key = fact.groupBy(key).agg(F.count(F.lit(1)).alias("line_count"))
        lost = orphans(per_key, dimension, key)
        parts.append(
            lost.select(F.lit(label).alias("dimension"), F.col(key).alias("key_value"), "line_count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def verdict(results: DataFrame, run: str, first: str, final: str) -> DataFrame:
    """``Success`` when the first status is exactly ``OK`` and the final one exactly
    ``SUCCESS``; otherwise ``Fail`` with the cause. A null status fails."""
    first_ok = F.col(first).eqNullSafe(F.lit("OK"))
    final_ok = F.col(final).eqNullSafe(F.lit("SUCCESS"))
    return results.select(
        F.col(run).alias("run_id"),
        F.when(first_ok & final_ok, F.lit("Success")).otherwise(F.lit("Fail")).alias("verdict"),
        F.when(~first_ok, F.lit("first_status_not_ok"))
        .when(~final_ok, F.lit("final_status_not_success"))
        .alias("cause"),
    )


def not_true(predicate: Column) -> Column:
    """Rows where ``predicate`` is false or unknown."""
    return ~F.coalesce(predicate, F.lit(False))
