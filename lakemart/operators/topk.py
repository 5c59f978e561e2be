"""Sorting, limits and top-k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], n: int, tiebreak: list[Column] | None = None) -> DataFrame:
    """The first ``n`` rows by ``order``, then ``tiebreak``.

    Sort-then-limit plans as ``TakeOrderedAndProject``: each task keeps its own
    best ``n`` rows and only those are merged, so no full sort or shuffle of
    the data happens.
    """
    return df.orderBy(*order, *(tiebreak or [])).limit(n)


def preview(df: DataFrame, n: int = 100) -> DataFrame:
    """Any ``n`` rows of ``df`` (fewer if it has fewer), for a quick readability check."""
    return df.limit(n)


def numbered(
    df: DataFrame, order: list[str], name: str = "position", partitions: int | None = None
) -> DataFrame:
    """All rows of ``df`` sorted by the unique key ``order``, numbered 1, 2, 3 ... in that order.

    A global ``row_number()`` would pull every row into one task. Instead the
    rows are range-partitioned and sorted, materialised with a reliable
    checkpoint (range bounds are sampled, so a recomputation could move rows
    between partitions), numbered within each partition, and shifted by the
    row counts of all earlier partitions. The offsets table has one row per
    partition, so broadcasting it is bounded by the partition count.

    The result keeps the range partitioning and sort, so its partitions, read
    in order, list the rows in ``order``.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in order]
    pid = F.spark_partition_id().cast("bigint")
    staged = (
        df.repartitionByRange(partitions, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", pid)
        .withColumn("_index", F.monotonically_increasing_id() - F.shiftleft(pid, 33))
        .checkpoint(eager=True)
    )
    sizes = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"),
    )
    result = staged.join(F.broadcast(offsets), "_part").withColumn(
        name, F.col("_offset") + F.col("_index") + 1
    )
    return result.drop("_part", "_index", "_offset").sortWithinPartitions(name)
