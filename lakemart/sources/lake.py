"""Lake folders: landing tables as CSV, partitioned Parquet exports, external tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakemart.functions.dates import day_of, year_month
from lakemart.sources import catalog

# CSV options for writing and reading landed tables: quote fields that hold
# commas, quotes or line breaks, double inner quotes, keep surrounding spaces.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def table_folder(root: str, database: str, schema: str, table: str) -> str:
    """The fixed ``<root>/<database>/<schema>/<table>/`` layout of the lake."""
    return f"{root.rstrip('/')}/{database}/{schema}/{table}"


def land_table(df: DataFrame, root: str, database: str, schema: str, table: str) -> str:
    """Write ``df`` as headed CSV files into its lake folder, replacing earlier contents."""
    path = table_folder(root, database, schema, table)
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def inventory_files(spark: SparkSession, root: str) -> DataFrame:
    """Files and bytes per folder below ``root``, from file listings only.

    The ``binaryFile`` source with only ``path`` and ``length`` selected lists
    the files without reading their contents.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length")
    )
    return files.groupBy(F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("folder")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").cast("bigint").alias("bytes")
    )


def read_landed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a landed CSV folder with a known schema.

    ``multiLine`` lets quoted fields span lines; each file is then read by one
    task, so parallelism comes from the number of files written.
    """
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )


def export_partitioned(
    df: DataFrame, path: str, column: str, value: Column, order: str, max_rows_per_file: int = 5_000_000
) -> None:
    """Write ``df`` as Parquet below ``path`` with one ``column=value`` folder per value.

    Rows are range-partitioned on ``(value, order)`` first: each task then
    writes into one or two folders, and a large folder is still split over
    many tasks instead of landing in a single one. Dynamic partition overwrite
    replaces exactly the folders written, so a rerun replaces instead of
    appending; folders of other values are untouched.
    """
    out = df.withColumn(column, value)
    (
        out.repartitionByRange(F.col(column), F.col(order))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_rows_per_file)
        .partitionBy(column)
        .parquet(path)
    )


def export_by_month(df: DataFrame, path: str, ts: str, column: str = "sale_month") -> None:
    """Export with ``sale_month=yyyy-MM`` folders from the UTC month of ``ts``."""
    export_partitioned(df, path, column, year_month(F.col(ts)), ts)


def export_by_day(df: DataFrame, path: str, ts: str, column: str = "dt") -> None:
    """Export with ``dt=yyyy-MM-dd`` folders from the UTC date of ``ts``."""
    export_partitioned(df, path, column, day_of(F.col(ts)), ts)


def attach_external(
    spark: SparkSession, table: str, path: str, schema: StructType, partition_by: list[str]
) -> None:
    """Expose partitioned lake files as a catalog table and register all their partitions."""
    catalog.create_table(spark, table, schema, path, partition_by)
    spark.sql("ALTER TABLE IDENTIFIER(:t) RECOVER PARTITIONS", args={"t": table})
    spark.catalog.refreshTable(table)


def scan_months(spark: SparkSession, table: str, months: list[str], column: str = "sale_month") -> DataFrame:
    """Rows of the requested months only; the filter on the partition column prunes folders."""
    return spark.table(table).where(F.col(column).isin(months))
