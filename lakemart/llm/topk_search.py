"""Exact top-k search by inner product, as a Voronoi join.

Vectors are grouped by their nearest pivot. A group's summary (its radius and
its members closest to the pivot) bounds every score between it and a query:
the score with the pivot, give or take the query's length times a distance.
The closest members of all groups guarantee each query a k-th best score; the
query is sent only to groups that may hold a better one. Groups and queries
are cut into blocks of bounded size, solved locally, and the local results
are merged.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.llm.batches import map_slices
from lakemart.llm.storage import stored
from lakemart.sources.tables import read_input

SCALE = 256
PIVOTS = 64
BLOCK_ROWS = 16_384
EXACT = 2.0**53


def _matrix(values: list[bytes], width: int) -> np.ndarray:
    """Stored vectors as rows; missing components are zero."""
    rows = np.zeros((len(values), width))
    for row, value in zip(rows, values, strict=True):
        vector = np.frombuffer(value, np.float64)
        row[: len(vector)] = vector[:width]
    return rows


def _spread(vec_id: int) -> int:
    """A hash of an id: queries are often chosen by a remainder of theirs."""
    return crc32(vec_id.to_bytes(8, "little", signed=True))


def scaled_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down, as 64-bit floats.

    Leaves out vectors that are null or hold a null or non-finite component,
    and rows without an id.
    """

    def make():
        def apply(cols):
            kept = [
                (i, np.floor(np.array(v, np.float64) * scale).tobytes())
                for i, v in zip(cols["vec_id"].to_pylist(), cols["embedding"].to_pylist(), strict=True)
                if i is not None and v is not None and None not in v and np.isfinite(np.array(v, np.float64)).all()
            ]
            return {"vec_id": [i for i, _ in kept], "vector": [v for _, v in kept]}

        return apply

    return map_slices(vectors.select("vec_id", "embedding"), make, "vec_id long, vector binary", rows=4096)


def top_scores(vectors: DataFrame, is_query: Column, k: int, pivots: int = PIVOTS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` highest inner products of every query with all other vectors.

    ``vectors`` has ``vec_id`` (unique) and ``vector`` as ``scaled_vectors`` gives
    them; queries are the rows for which ``is_query`` holds. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller
    ``vec_id``, and fewer rows than ``k`` if there are fewer vectors. An empty
    table gives an empty result.
    """
    vectors = stored(vectors, "vectors")
    # At most ``pivots`` vectors, spread over the table by a hash.
    chosen = [r.vector for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()]
    width = max((len(v) // 8 for v in chosen), default=0)
    width = max(width, (vectors.agg(F.max(F.length("vector"))).first()[0] or 0) // 8)
    centers = _matrix(chosen, width)

    def assign():
        def apply(cols):
            rows = _matrix(cols["vector"].to_pylist(), width)
            apart = np.stack([np.linalg.norm(rows - c, axis=1) for c in centers], axis=1)
            group = apart.argmin(axis=1)
            return cols | {"cell": group.tolist(), "distance": apart[np.arange(len(rows)), group].tolist()}

        return apply

    grouped = stored(map_slices(vectors, assign, "vec_id long, vector binary, cell int, distance double"), "voronoi-cells")
    # A row per pivot, and its k + 1 closest members: one of them may be the query itself.
    sizes = {r.cell: (r.n, r.radius) for r in grouped.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("radius")).collect()}
    nearest = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    close = grouped.select("cell", "distance", nearest.alias("nth")).where(F.col("nth") <= k + 1).collect()
    close_cell, close_distance = np.array([r.cell for r in close], int), np.array([r.distance for r in close])
    blocks = {cell: -(-n // block_rows) for cell, (n, _) in sizes.items()}
    query_blocks = max(1, -(-grouped.where(is_query).count() // block_rows))

    def route():
        cells = np.array(sorted(sizes), int)
        radius = np.array([sizes[c][1] for c in cells])

        def apply(cols):
            out = {"query_id": [], "vector": [], "cell": [], "block": [], "query_block": []}
            for i, value in zip(cols["vec_id"].to_pylist(), cols["vector"].to_pylist(), strict=True):
                query = _matrix([value], width)[0]
                length, scores = np.linalg.norm(query), centers @ query
                sure = np.sort(scores[close_cell] - length * close_distance)[::-1]
                least = sure[k] if len(sure) > k else -np.inf
                slack = 1e-9 * (abs(least) + length) + 1
                for cell in cells[scores[cells] + length * radius >= least - slack].tolist():
                    for block in range(blocks[cell]):
                        for column, v in zip(out.values(), (i, value, cell, block, _spread(i) % query_blocks), strict=True):
                            column.append(v)
            return out

        return apply

    routed = map_slices(
        grouped.where(is_query).select("vec_id", "vector"),
        route,
        "query_id long, vector binary, cell int, block int, query_block int",
    )
    asked = stored(routed, "routed-queries")
    per_cell = F.element_at(F.create_map(*[F.lit(x) for pair in blocks.items() for x in pair]), F.col("cell")) if blocks else F.lit(1)
    keys = ["cell", "block", "query_block"]
    block = F.pmod(F.xxhash64("vec_id"), per_cell).cast("int").alias("block")
    wanted = asked.select([F.col(c).alias(c) for c in keys]).distinct()
    # A vector goes only to the blocks of queries that ask for its own.
    data = grouped.select("vec_id", "vector", "cell", block).join(wanted, keys[:2])

    def solve(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        ids, right = rows["vec_id"].to_numpy(), _matrix(list(rows["vector"]), width)
        left = _matrix(list(queries["vector"]), width)
        if len(ids) and len(left) and np.abs(left).max() * np.abs(right).max() * width >= EXACT:
            left, right = left.astype(np.int64), right.astype(np.int64)
        found = []
        for start in range(0, len(left), 256):
            scores = left[start : start + 256] @ right.T
            for query, row in zip(queries["query_id"].to_numpy()[start : start + 256], scores, strict=True):
                own = ids != query
                others, row = ids[own], row[own]
                if len(row) > k:
                    best = np.flatnonzero(row >= np.partition(row, -k)[-k])
                else:
                    best = np.arange(len(row))
                # Rows are in id order, so a stable sort leaves the smaller id first.
                best = best[np.argsort(-row[best], kind="stable")[:k]]
                found += [(int(query), int(others[j]), int(row[j])) for j in best]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    local = asked.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInPandas(solve, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return local.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches among all embeddings for every one whose id is divisible by 50."""
    vectors = scaled_vectors(read_input(spark, base, "embeddings"))
    return top_scores(vectors, F.col("vec_id") % 50 == 0, k=5)
