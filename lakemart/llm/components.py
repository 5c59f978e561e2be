"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.storage import stored


def _stars(edges: DataFrame, upward: bool) -> DataFrame:
    """Link each node's larger (``upward``) or smaller neighbours to the least of its neighbourhood.

    ``edges`` has every edge once, as (a, b) with a > b. The least neighbour is
    stored before the join, so a node with very many edges can be split.
    """
    if upward:
        edges = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    near = edges.join(stored(least, "least-neighbour"), "a")
    if upward:
        linked = near.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        linked = near.select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(
            near.select("a", F.col("m").alias("b"))
        )
    return linked.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component.

    ``edges`` has integer columns ``a`` and ``b``; order, repeats, loops and
    nulls do not matter. Returns ``node`` and ``component`` for every node that is not
    the smallest of its component (a node without edges to others is not returned). Alternates two star
    steps, each linear in the edges, until the edges stop changing.
    """
    ordered = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current, before = stored(ordered.distinct(), "edges"), None
    while True:
        count, total = current.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("decimal(38,0)"))).first()
        if (count, total) == before or not count:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = (count, total)
        current = stored(_stars(_stars(current, True), False), "edges")
