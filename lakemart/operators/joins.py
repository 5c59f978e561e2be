"""Join operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def star_join(fact: DataFrame, dimensions: list[tuple[DataFrame, str]]) -> DataFrame:
    """Inner-join ``fact`` to each ``(dimension, key)`` in turn.

    Fact rows with a null or unmatched key drop out; a key present k times in
    a dimension yields k copies of the fact row. No broadcast is forced: the
    planner broadcasts a dimension only when its measured size is under
    ``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution re-checks this
    with runtime sizes) and otherwise shuffles both sides, splitting skewed
    fact keys into several tasks.
    """
    joined = fact
    for dimension, key in dimensions:
        joined = joined.join(dimension, on=key, how="inner")
    return joined


def orphans(fact: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Fact rows that an inner join on ``key`` drops: null key or no match."""
    keys = dimension.select(key).where(F.col(key).isNotNull())
    return fact.join(keys, on=key, how="left_anti")


def with_matches(left: DataFrame, right: DataFrame, key: str, flag: str = "found") -> DataFrame:
    """``left`` with a boolean ``flag`` telling whether ``key`` occurs in ``right``."""
    present = right.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return left.join(present, on=key, how="left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
