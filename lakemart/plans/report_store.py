"""The stored monthly sales report: refreshed one year at a time, backfilled
for every year, and read by month and largest total.

The table is partitioned by a helper column ``report_year``. A refresh writes
the year's new rows to a fresh folder and then points the year's partition at
it: readers see the old year or the new one, never a mix, and a refresh that
fails before the switch leaves the old year readable. A year whose new result
is empty ends with an empty partition, so months that had rows disappear.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from lakemart.functions.dates import in_year
from lakemart.plans.reports import REPORT_COLUMNS, monthly_sales, read_top
from lakemart.session import Workspace
from lakemart.sources import catalog
from lakemart.sources.tables import read_input

REPORT_SCHEMA = StructType(
    [
        StructField("report_month", DateType()),
        StructField("client_city", StringType()),
        StructField("item_category", StringType()),
        StructField("order_count", IntegerType()),
        StructField("total_net_amount", DecimalType(18, 2)),
        StructField("avg_order_amount", DecimalType(18, 2)),
        StructField("report_year", IntegerType()),
    ]
)


class ReportStore:
    """The ``rpt_monthly_sales`` table of one database, stored below ``root``."""

    def __init__(self, spark: SparkSession, table: str, root: str):
        self.spark = spark
        self.table = table
        self.root = root.rstrip("/")

    def create(self) -> None:
        """Create the report table if absent; existing years are kept."""
        catalog.create_table(
            self.spark,
            self.table,
            REPORT_SCHEMA,
            self.root,
            ["report_year"],
            properties={"lakemart.dist_style": "AUTO", "lakemart.sort_key": "report_month,item_category"},
        )

    def stored_years(self) -> set[int]:
        return {int(p["report_year"]) for p in catalog.partition_values(self.spark, self.table)}

    def _write_year(self, rows: DataFrame, year: int) -> str:
        path = f"{self.root}/report_year={year}/v-{_token()}"
        (
            rows.select(*REPORT_COLUMNS)
            .sortWithinPartitions("report_month", "item_category")
            .write.mode("errorifexists")
            .parquet(path)
        )
        return path

    def refresh(self, year: int, fact: DataFrame, client: DataFrame, item: DataFrame) -> None:
        """Replace ``year`` with freshly computed rows; other years are untouched."""
        self.create()
        path = self._write_year(monthly_sales(fact, client, item, year), year)
        catalog.switch_partition(self.spark, self.table, {"report_year": year}, path)

    def procedure(self, fact: DataFrame, client: DataFrame, item: DataFrame):
        """The refresh bound to its source tables: a routine whose only argument is the year."""

        def refresh_monthly_sales(year: int) -> None:
            self.refresh(year, fact, client, item)

        return refresh_monthly_sales

    def backfill(self, fact: DataFrame, client: DataFrame, item: DataFrame) -> list[int]:
        """Store every calendar year present in ``fact`` that is not stored yet.

        All missing years are computed in one pass over the facts and staged
        per year; each year is then committed by its own partition switch, so
        a restart after a stop redoes only the years not yet committed.
        """
        self.create()
        done = self.stored_years()
        # One row per calendar year: bounded by the time span, not the data.
        years = sorted(
            r[0] for r in fact.select(F.year("order_ts").alias("y")).distinct().collect()
            if r[0] is not None
        )
        todo = [y for y in years if y not in done]
        if not todo:
            return []
        staged = f"{self.root}/_staged/v-{_token()}"
        # Ranges of the order time, so that a restart skips the stored years in the scan.
        missing = functools.reduce(operator.or_, [in_year(F.col("order_ts"), y) for y in todo])
        rows = monthly_sales(fact.where(missing), client, item).withColumn("report_year", F.year("report_month"))
        # The aggregate's output is already spread over tasks by group key; each
        # task writes a file per year it holds, so no year funnels into one task.
        rows.write.partitionBy("report_year").parquet(staged)
        written = _partition_years(self.spark.read.schema(REPORT_SCHEMA).parquet(staged).inputFiles())
        for year in todo:
            path = f"{staged}/report_year={year}"
            if year not in written:
                path = self._write_year(self.spark.createDataFrame([], REPORT_SCHEMA), year)
            catalog.switch_partition(self.spark, self.table, {"report_year": year}, path)
        return todo

    def read(self, year: int | None = None) -> DataFrame:
        rows = self.spark.table(self.table)
        if year is not None:
            rows = rows.where(F.col("report_year") == year)
        return rows.select(*REPORT_COLUMNS)


def _token() -> str:
    import uuid

    return uuid.uuid4().hex[:12]


def _partition_years(files: list[str]) -> set[int]:
    """Years named by ``report_year=`` folders in a list of data file paths."""
    years = set()
    for f in files:
        for part in f.split("/"):
            if part.startswith("report_year="):
                years.add(int(part.split("=", 1)[1]))
    return years


def _inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_input(spark, base, "order_lines"),
        read_input(spark, base, "client_dim"),
        read_input(spark, base, "item_dim"),
    )


def report_store(spark: SparkSession, ws: Workspace) -> ReportStore:
    return ReportStore(spark, ws.table("rpt_monthly_sales"), ws.path("rpt_monthly_sales"))


# Jobs over the input tables under ``base``.


def monthly_sales_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Refresh 2024, then 2025 twice, into a new report table and read it back."""
    store = report_store(spark, Workspace.create(spark, "refresh"))
    refresh_monthly_sales = store.procedure(*_inputs(spark, base))
    for year in (2024, 2025, 2025):
        refresh_monthly_sales(year)
    return store.read()


def monthly_sales_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Store the report for every year present in the facts and read it back."""
    store = report_store(spark, Workspace.create(spark, "backfill"))
    store.backfill(*_inputs(spark, base))
    return store.read()


def report_read_top(spark: SparkSession, base: str) -> DataFrame:
    """Store the 2025 report and read its first hundred rows by month and largest total."""
    store = report_store(spark, Workspace.create(spark, "readtop"))
    store.refresh(2025, *_inputs(spark, base))
    return read_top(store.read(2025), 100)


MONTHLY_SALES_BACKFILL_SQL = """
SELECT CAST(date_trunc('month', f.order_ts AT TIME ZONE 'UTC') AS DATE) AS report_month,
       c.client_city,
       i.item_category,
       CAST(COUNT(DISTINCT f.order_id) AS INTEGER) AS order_count,
       CAST(SUM(f.net_amount) AS DECIMAL(18,2)) AS total_net_amount,
       CAST(CAST((CAST(SUM(f.net_amount) * 100 AS HUGEINT)) // NULLIF(COUNT(f.net_amount), 0)
            AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS avg_order_amount
FROM order_lines f
JOIN client_dim c ON f.client_id = c.client_id
JOIN item_dim i ON f.item_id = i.item_id
GROUP BY ALL
"""

MONTHLY_SALES_REFRESH_SQL = MONTHLY_SALES_BACKFILL_SQL.replace(
    "GROUP BY ALL",
    "WHERE f.order_ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00'\n"
    "  AND f.order_ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'\nGROUP BY ALL",
)
