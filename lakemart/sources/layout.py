"""Physical layout of stored tables: distribution, clustering, compression,
file statistics and compaction.

Layout choices are recorded as table properties (``lakemart.dist_style``,
``lakemart.sort_key``) next to what Spark records itself (bucket spec), so
readers and the table-info report can see how a table was written.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.sources import catalog

DIST_PROPERTY = "lakemart.dist_style"
SORT_PROPERTY = "lakemart.sort_key"


def _set_properties(spark: SparkSession, table: str, props: dict[str, str]) -> None:
    assignments = ", ".join(f"'{k}' = :v{i}" for i, k in enumerate(props))
    args = {f"v{i}": v for i, v in enumerate(props.values())}
    spark.sql(f"ALTER TABLE IDENTIFIER(:t) SET TBLPROPERTIES ({assignments})", args={**args, "t": table})


def table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    rows = spark.sql("SHOW TBLPROPERTIES IDENTIFIER(:t)", args={"t": table}).collect()
    return {r.key: r.value for r in rows}


def write_distributed(
    df: DataFrame,
    table: str,
    path: str,
    key: str,
    buckets: int,
    sort_by: list[str] | None = None,
    spread: int | None = None,
) -> None:
    """Store ``df`` hash-distributed on ``key`` into ``buckets`` buckets.

    Rows are first shuffled on ``(bucket of key, salt)``: each task then holds
    rows of few buckets and writes few files, while a bucket (and a hot key in
    it) is spread over ``spread`` tasks instead of one. By default ``spread``
    follows the input size: about one input split's worth of rows per task.
    """
    spark = df.sparkSession
    if spread is None:
        spread = max(1, -(-df.rdd.getNumPartitions() // buckets))
    bucket = F.pmod(F.hash(F.col(key)), F.lit(buckets))
    salt = F.pmod(F.hash(*[F.col(c) for c in df.columns]), F.lit(spread))
    writer = (
        df.repartition(buckets * spread, bucket, salt)
        .write.mode("overwrite")
        .option("path", path)
        .bucketBy(buckets, key)
    )
    if sort_by:
        writer = writer.sortBy(*sort_by)
    writer.saveAsTable(table)
    _set_properties(
        spark,
        table,
        {DIST_PROPERTY: f"KEY({key})", SORT_PROPERTY: ",".join(sort_by or [key])},
    )


def write_replicated(df: DataFrame, table: str, path: str, sort_by: list[str]) -> None:
    """Store a small table marked for replication to every worker (broadcast joins)."""
    spark = df.sparkSession
    df.sortWithinPartitions(*sort_by).write.mode("overwrite").option("path", path).saveAsTable(table)
    _set_properties(spark, table, {DIST_PROPERTY: "ALL", SORT_PROPERTY: ",".join(sort_by)})
    analyze(spark, table)


def write_clustered(df: DataFrame, table: str, path: str, sort_by: list[str], dist: str = "EVEN") -> None:
    """Store ``df`` globally ordered by ``sort_by`` so that range filters on the
    leading column skip files and row groups (Parquet min/max statistics)."""
    spark = df.sparkSession
    keys = [F.col(c) for c in sort_by]
    df.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode("errorifexists").parquet(path)
    catalog.create_table(
        spark, table, df.schema, path, properties={DIST_PROPERTY: dist, SORT_PROPERTY: ",".join(sort_by)}
    )


def analyze(spark: SparkSession, table: str) -> None:
    """Refresh the table's size and row-count statistics in the catalog."""
    spark.sql("ANALYZE TABLE IDENTIFIER(:t) COMPUTE STATISTICS", args={"t": table})


def table_statistics(spark: SparkSession, table: str) -> tuple[int | None, int | None]:
    """``(size_bytes, rows)`` as last recorded by ``analyze``."""
    rows = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:t)", args={"t": table}).collect()
    for r in rows:
        if r.col_name == "Statistics":
            parts = [p.strip() for p in r.data_type.split(",")]
            size = int(parts[0].split()[0])
            count = int(parts[1].split()[0]) if len(parts) > 1 else None
            return size, count
    return None, None


def replicated(spark: SparkSession, table: str, max_bytes: int) -> DataFrame:
    """A stored table, hinted for broadcast only when it is marked for replication
    and its analyzed size is at most ``max_bytes``; otherwise the planner chooses
    the join (bucketed or shuffled)."""
    df = spark.table(table)
    size, _ = table_statistics(spark, table)
    if table_properties(spark, table).get(DIST_PROPERTY) == "ALL" and size is not None and size <= max_bytes:
        return F.broadcast(df)
    return df


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """``(path, length)`` of the Parquet data files below ``path``; file contents are not read."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length")
    )


def stored_bytes(spark: SparkSession, path: str) -> DataFrame:
    """One row ``bytes``: total size of the data files below ``path``."""
    return data_files(spark, path).agg(F.sum("length").cast("bigint").alias("bytes"))


def _arrow_uri(path: str) -> str:
    """A Hadoop-style object-store URI (``s3a://``, ``s3n://``) in the form Arrow reads."""
    for scheme in ("s3a://", "s3n://"):
        if path.startswith(scheme):
            return "s3://" + path[len(scheme):]
    return path


def _footer_encodings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pyarrow.parquet as pq
    from pyarrow import fs

    for batch in batches:
        found = set()
        for path in batch["path"]:
            filesystem, local = fs.FileSystem.from_uri(_arrow_uri(path))
            with filesystem.open_input_file(local) as handle:
                meta = pq.ParquetFile(handle).metadata
            for g in range(meta.num_row_groups):
                group = meta.row_group(g)
                for c in range(group.num_columns):
                    chunk = group.column(c)
                    for encoding in chunk.encodings:
                        found.add((chunk.path_in_schema, str(encoding)))
        yield pd.DataFrame(sorted(found), columns=["column_name", "encoding"])


def column_encodings(spark: SparkSession, path: str) -> DataFrame:
    """``(column_name, encodings)``: distinct Parquet encodings per column across all
    data files below ``path``, sorted. Footers are read on the executors, one
    task per group of files; only the small per-column lists are combined."""
    files = data_files(spark, path).select("path")
    found = files.mapInPandas(_footer_encodings, "column_name string, encoding string")
    return found.groupBy("column_name").agg(
        F.array_sort(F.collect_set("encoding")).alias("encodings")
    )


def compact(spark: SparkSession, table: str, sort_by: list[str], path: str, files: int | None = None) -> None:
    """Rewrite ``table`` into fewer files sorted by ``sort_by``, switch to them in
    one step and refresh statistics. Readers see the old or the new files,
    never a partial rewrite; the rows are unchanged."""
    rows = spark.table(table)
    keys = [F.col(c) for c in sort_by]
    spec = catalog.bucket_spec(spark, table)
    if spec is None:
        arranged = rows.repartitionByRange(files, *keys) if files else rows.repartitionByRange(*keys)
        arranged.sortWithinPartitions(*keys).write.mode("errorifexists").parquet(path)
        catalog.switch_location(spark, table, path)
    else:
        # A bucketed table keeps its buckets. Its scan is kept bucketed for this
        # rewrite, so each task reads one bucket's files and writes one sorted
        # file for it, with no shuffle; otherwise Spark drops the repartition
        # as redundant with the bucketing and then drops the bucketed scan.
        buckets, columns, _ = spec
        setting = "spark.sql.sources.bucketing.autoBucketedScan.enabled"
        previous = spark.conf.get(setting, None)
        spark.conf.set(setting, "false")
        try:
            arranged = spark.table(table).repartition(buckets, *columns).sortWithinPartitions(*keys)
            catalog.replace_table_state(spark, table, arranged, path)
        finally:
            if previous is None:
                spark.conf.unset(setting)
            else:
                spark.conf.set(setting, previous)
    _set_properties(spark, table, {SORT_PROPERTY: ",".join(sort_by)})
    analyze(spark, table)
