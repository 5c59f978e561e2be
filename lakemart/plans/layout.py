"""Table layout jobs: distribute, cluster, compress and compact the warehouse
tables, report what is stored, and check that tuning keeps results equal."""

from __future__ import annotations

import statistics
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from lakemart.functions.dates import in_year
from lakemart.plans.report_store import ReportStore
from lakemart.plans.reports import monthly_sales
from lakemart.session import Workspace
from lakemart.sources.layout import (
    DIST_PROPERTY,
    SORT_PROPERTY,
    analyze,
    column_encodings,
    replicated,
    stored_bytes,
    table_properties,
    table_statistics,
    write_clustered,
    write_distributed,
    write_replicated,
)
from lakemart.sources.tables import FACT_COLUMNS, read_input

FACT_BUCKETS = 64
FACT_SORT = ["order_ts", "client_id"]
CODECS = ["none", "default", "snappy", "zstd"]
# Largest stored size of a dimension that is still broadcast to every task; in memory it takes several times that.
REPLICATE_MAX_BYTES = 32 * 1024 * 1024


class Warehouse:
    """The three warehouse tables of one workspace in a chosen layout."""

    def __init__(self, spark: SparkSession, ws: Workspace):
        self.spark = spark
        self.ws = ws

    def name(self, table: str) -> str:
        return self.ws.table(table)

    def store_tuned(self, fact: DataFrame, client: DataFrame, item: DataFrame, buckets: int = FACT_BUCKETS) -> None:
        """Fact distributed on ``client_id`` and sorted by time; dimensions replicated."""
        write_distributed(
            fact, self.name("fct_order"), self.ws.path("fct_order"), "client_id", buckets, FACT_SORT
        )
        write_replicated(client, self.name("dim_client"), self.ws.path("dim_client"), ["client_id"])
        write_replicated(item, self.name("dim_item"), self.ws.path("dim_item"), ["item_id"])

    def store_plain(self, fact: DataFrame, client: DataFrame, item: DataFrame) -> None:
        """All three tables as written, with no distribution or sort."""
        for table, df in (("fct_order", fact), ("dim_client", client), ("dim_item", item)):
            df.write.mode("overwrite").option("path", self.ws.path(table)).saveAsTable(self.name(table))
            self.spark.sql(
                "ALTER TABLE IDENTIFIER(:t) SET TBLPROPERTIES ('lakemart.dist_style' = 'AUTO')",
                args={"t": self.name(table)},
            )

    def dimension(self, table: str) -> DataFrame:
        """A stored dimension, broadcast when marked for replication and within
        ``REPLICATE_MAX_BYTES``."""
        return replicated(self.spark, self.name(table), REPLICATE_MAX_BYTES)

    def report(self, year: int) -> DataFrame:
        return monthly_sales(
            self.spark.table(self.name("fct_order")),
            self.dimension("dim_client"),
            self.dimension("dim_item"),
            year,
        )


def same_multiset(a: DataFrame, b: DataFrame) -> bool:
    """Whether two results hold the same rows with the same multiplicities."""
    copies = a.withColumn("_copies", F.lit(1)).unionAll(b.withColumn("_copies", F.lit(-1)))
    return copies.groupBy(*a.columns).agg(F.sum("_copies").alias("_more")).where("_more <> 0").isEmpty()


def timed_runs(df_factory, path: str, runs: int = 5) -> tuple[DataFrame, float, str]:
    """The result, median seconds of ``runs`` evaluations after a first one, and the plan.

    The first run is not timed; it stores the result at ``path``, from where it is
    returned. Each timed run rebuilds the DataFrame and writes it to the ``noop`` sink,
    which evaluates every column (``count()`` would let Spark skip columns).
    """
    first = df_factory()
    first.write.parquet(path)
    result = first.sparkSession.read.schema(first.schema).parquet(path)
    seconds = []
    plan = ""
    for _ in range(runs):
        df = df_factory()
        start = time.perf_counter()
        df.write.format("noop").mode("overwrite").save()
        seconds.append(time.perf_counter() - start)
        plan = plan or physical_plan(df)
    return result, statistics.median(seconds), plan


def physical_plan(df: DataFrame) -> str:
    """The formatted physical plan of ``df``, as ``explain`` prints it."""
    import contextlib
    import io

    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain(mode="formatted")
    return text.getvalue()


def compression_sizes(spark: SparkSession, df: DataFrame, root: str, codecs: list[str] = CODECS) -> DataFrame:
    """Store a copy of ``df`` per codec and rank the copies by stored bytes."""
    parts = []
    for codec in codecs:
        path = f"{root.rstrip('/')}/{codec}"
        writer = df.write.mode("errorifexists")
        if codec != "default":
            writer = writer.option("compression", codec)
        writer.parquet(path)
        parts.append(stored_bytes(spark, path).select(F.lit(codec).alias("codec"), "bytes"))
    sizes = parts[0]
    for p in parts[1:]:
        sizes = sizes.unionByName(p)
    ranked = sizes.withColumn("rank", F.rank().over(Window.orderBy("bytes")).cast("int"))
    return ranked.withColumn("recommended", F.col("rank") == 1)


def table_info(spark: SparkSession, tables: list[str]) -> DataFrame:
    """``(schema_name, table_name, row_count, size_bytes, dist_style, sort_key1)`` per
    table in name order, from freshly analyzed catalog statistics."""
    rows = []
    for table in tables:
        analyze(spark, table)
        size, count = table_statistics(spark, table)
        props = table_properties(spark, table)
        schema, name = table.split(".", 1)
        rows.append(
            (
                schema,
                name,
                count,
                size,
                props.get(DIST_PROPERTY, "AUTO"),
                props.get(SORT_PROPERTY, "").split(",")[0] or None,
            )
        )
    # One row per table: catalog metadata, not table data.
    return spark.createDataFrame(
        sorted(rows, key=lambda r: r[1]),
        "schema_name string, table_name string, row_count bigint, size_bytes bigint, "
        "dist_style string, sort_key1 string",
    )


def _inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_input(spark, base, "order_lines").select(*FACT_COLUMNS),
        read_input(spark, base, "client_dim"),
        read_input(spark, base, "item_dim"),
    )


# Jobs over the input tables under ``base``.


def layout_distribute(spark: SparkSession, base: str) -> DataFrame:
    """Store the fact table in buckets on client_id with replicated dimensions; read it back."""
    wh = Warehouse(spark, Workspace.create(spark, "distribute"))
    wh.store_tuned(*_inputs(spark, base))
    return spark.table(wh.name("fct_order")).select(*FACT_COLUMNS)


def layout_sort(spark: SparkSession, base: str, year: int = 2025) -> DataFrame:
    """Store the fact table clustered by time and client; read one year."""
    ws = Workspace.create(spark, "sort")
    fact, _, _ = _inputs(spark, base)
    table = ws.table("fct_order")
    write_clustered(fact, table, ws.path("fct_order"), FACT_SORT)
    return spark.table(table).where(in_year(F.col("order_ts"), year))


def layout_compression(spark: SparkSession, base: str) -> DataFrame:
    """Stored size of the fact table per compression codec, ranked."""
    ws = Workspace.create(spark, "compression")
    fact, _, _ = _inputs(spark, base)
    return compression_sizes(spark, fact, ws.path("copies"))


def layout_column_info(spark: SparkSession, base: str) -> DataFrame:
    """Each stored fact column with its type and Parquet encodings."""
    ws = Workspace.create(spark, "columns")
    fact, _, _ = _inputs(spark, base)
    path = ws.path("fct_order")
    write_clustered(fact, ws.table("fct_order"), path, FACT_SORT)
    schema = spark.table(ws.table("fct_order")).schema
    columns = spark.createDataFrame(
        [(i, f.name, f.dataType.simpleString().upper()) for i, f in enumerate(schema.fields, start=1)],
        "position int, column_name string, data_type string",
    )
    return (
        columns.join(column_encodings(spark, path), "column_name", "left")
        .select("position", "column_name", "data_type", "encodings")
        .orderBy("position")
    )


def layout_table_info(spark: SparkSession, base: str) -> DataFrame:
    """Rows, size, distribution style and first sort key of the warehouse tables."""
    ws = Workspace.create(spark, "tableinfo")
    fact, client, item = _inputs(spark, base)
    wh = Warehouse(spark, ws)
    wh.store_tuned(fact, client, item)
    store = ReportStore(spark, ws.table("rpt_monthly_sales"), ws.path("rpt_monthly_sales"))
    for year in (2024, 2025, 2025):
        store.refresh(year, fact, client, item)
    return table_info(
        spark,
        [ws.table(t) for t in ("dim_client", "dim_item", "fct_order", "rpt_monthly_sales")],
    )


def layout_before_after(spark: SparkSession, base: str, year: int = 2025) -> DataFrame:
    """The 2025 report on plain and tuned layouts: row counts and equality; timings are stored."""
    inputs = _inputs(spark, base)
    plain = Warehouse(spark, Workspace.create(spark, "plain"))
    plain.store_plain(*inputs)
    tuned = Warehouse(spark, Workspace.create(spark, "tuned"))
    tuned.store_tuned(*inputs)
    a, plain_seconds, plain_plan = timed_runs(lambda: plain.report(year), plain.ws.path("report"))
    b, tuned_seconds, tuned_plan = timed_runs(lambda: tuned.report(year), tuned.ws.path("report"))
    result = spark.createDataFrame(
        [(a.count(), b.count(), same_multiset(a, b))],
        StructType(
            [
                StructField("plain_rows", LongType()),
                StructField("tuned_rows", LongType()),
                StructField("same", BooleanType()),
            ]
        ),
    )
    timings = spark.createDataFrame(
        [("plain", plain_seconds, plain_plan), ("tuned", tuned_seconds, tuned_plan)],
        "layout string, median_seconds double, physical_plan string",
    )
    timings.write.mode("overwrite").option("path", tuned.ws.path("layout_timings")).saveAsTable(
        tuned.ws.table("layout_timings")
    )
    return result


FACT_TABLE_SQL = """
SELECT order_id, client_id, item_id, order_ts, quantity, gross_amount, discount_amount, net_amount
FROM order_lines
"""

FACT_2025_SQL = FACT_TABLE_SQL + """
WHERE order_ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND order_ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'
"""
