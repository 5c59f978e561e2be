"""The monthly sales report kept current while order lines stream in.

A distinct order count cannot be updated from per-group totals alone, so the
job keeps two tables. The state table lists the orders seen in each ``(month,
city, category)``. A micro-batch adds its own orders as new partitions and
leaves the stored ones alone; an order that is listed again (by a later line, or
a replay after a failure) still counts once. The totals table has one row per
group with the sum and count of its net amounts. Every month there records
the last batch merged into it (``applied_through``) and its stream: batch
numbers start anew with a new checkpoint, whose lines are new ones. A
micro-batch skips months that already hold it, and then recomputes the report
rows of the months it touches and switches them in. The cost of a batch depends on the
months it touches, not on how many batches came before: now and then, a month's
partitions are folded into one.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from lakemart.functions.dates import month_start
from lakemart.operators.joins import star_join
from lakemart.plans.reports import REPORT_COLUMNS
from lakemart.sources import catalog
from lakemart.streaming.merge import partition_of, rewrite_partitions

GROUP = ["month", "client_city", "item_category"]
# Partitions of one month's orders after which they are folded into one.
MERGE_AFTER = 50

STATE_SCHEMA = StructType(
    [
        StructField("client_city", StringType()),
        StructField("item_category", StringType()),
        StructField("order_id", LongType()),
        StructField("month", StringType()),
        StructField("batch", StringType()),
    ]
)

BATCH_SCHEMA = StructType(
    [
        StructField("client_city", StringType()),
        StructField("item_category", StringType()),
        StructField("order_id", LongType()),
        StructField("net_sum", DecimalType(24, 2)),
        StructField("net_count", LongType()),
        StructField("month", StringType()),
    ]
)

TOTALS_SCHEMA = StructType(
    [
        StructField("client_city", StringType()),
        StructField("item_category", StringType()),
        StructField("net_sum", DecimalType(24, 2)),
        StructField("net_count", LongType()),
        StructField("applied_through", LongType()),
        StructField("stream_id", StringType()),
        StructField("month", StringType()),
    ]
)

REPORT_TABLE_SCHEMA = StructType(
    [
        StructField("report_month", DateType()),
        StructField("client_city", StringType()),
        StructField("item_category", StringType()),
        StructField("order_count", IntegerType()),
        StructField("total_net_amount", DecimalType(18, 2)),
        StructField("avg_order_amount", DecimalType(18, 2)),
        StructField("month", StringType()),
    ]
)


def contributions(lines: DataFrame, client: DataFrame, item: DataFrame) -> DataFrame:
    """One batch's joined lines reduced to ``(month, city, category, order_id)`` sums."""
    facts = lines.select("order_id", "client_id", "item_id", "order_ts", "net_amount").where(F.col("order_ts").isNotNull())
    joined = star_join(
        facts,
        [
            (client.select("client_id", "client_city"), "client_id"),
            (item.select("item_id", "item_category"), "item_id"),
        ],
    )
    return joined.groupBy(
        F.date_format(month_start(F.col("order_ts")), "yyyy-MM-dd").alias("month"),
        "client_city",
        "item_category",
        "order_id",
    ).agg(
        F.sum("net_amount").cast("decimal(24,2)").alias("net_sum"),
        F.count("net_amount").alias("net_count"),
    )


def merge_totals(current: DataFrame, batch: DataFrame, batch_id: int, stream_id: str = "") -> DataFrame:
    """Stored sums of each group plus one batch's contributions."""
    columns = [*GROUP, "net_sum", "net_count"]
    both = current.select(*columns).unionByName(batch.select(*columns))
    return both.groupBy(*GROUP).agg(
        F.sum("net_sum").cast("decimal(24,2)").alias("net_sum"),
        F.sum("net_count").cast("bigint").alias("net_count"),
        F.lit(batch_id).cast("bigint").alias("applied_through"),
        F.lit(stream_id).alias("stream_id"),
    )


def report_from_state(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Report rows from the listed orders and the group totals (mean truncated to cents)."""
    counted = orders.select(*GROUP, "order_id").distinct().groupBy(*GROUP).agg(F.count("order_id").alias("orders"))
    # A union, as cities and categories may be null.
    both = counted.unionByName(totals.select(*GROUP, "net_sum", "net_count"), allowMissingColumns=True)
    groups = both.groupBy(*GROUP).agg(
        F.coalesce(F.sum("orders"), F.lit(0)).cast("int").alias("order_count"),
        F.sum("net_sum").alias("total"),
        F.sum("net_count").alias("n"),
    )
    exact_cents = F.col("total") * 100 / F.col("n")
    cents = F.when(exact_cents >= 0, F.floor(exact_cents)).otherwise(F.ceil(exact_cents))
    return groups.select(
        F.col("month").cast("date").alias("report_month"),
        "client_city",
        "item_category",
        "order_count",
        F.col("total").cast("decimal(18,2)").alias("total_net_amount"),
        F.when(F.col("n") > 0, cents / 100).cast("decimal(18,2)").alias("avg_order_amount"),
        "month",
    )


class SalesReportStream:
    """Report, state and totals tables of one database, stored below ``root``."""

    def __init__(self, spark: SparkSession, database: str, root: str):
        self.spark = spark
        self.report_table = f"{database}.rpt_monthly_sales"
        self.state_table = f"{database}.rpt_monthly_sales_state"
        self.totals_table = f"{database}.rpt_monthly_sales_totals"
        self.root = root.rstrip("/")

    def create(self) -> None:
        catalog.create_table(self.spark, self.state_table, STATE_SCHEMA, f"{self.root}/state", ["month", "batch"])
        catalog.create_table(self.spark, self.totals_table, TOTALS_SCHEMA, f"{self.root}/totals", ["month"])
        catalog.create_table(
            self.spark, self.report_table, REPORT_TABLE_SCHEMA, f"{self.root}/report", ["month"]
        )

    def apply_batch(
        self, lines: DataFrame, client: DataFrame, item: DataFrame, batch_id: int, stream_id: str = ""
    ) -> None:
        staged = f"{self.root}/batches/batch_id={batch_id}/v-{uuid.uuid4().hex[:12]}"
        contributions(lines, client, item).write.partitionBy("month").parquet(staged)
        batch = self.spark.read.schema(BATCH_SCHEMA).parquet(staged)
        months = sorted({partition_of(f, "month") for f in batch.inputFiles()})
        if not months:
            return
        totals = self._months(self.totals_table, months)
        # Months already holding this batch (a replay) keep their totals.
        # One row per touched month: a small list.
        applied = {
            r[0]
            for r in totals.where(F.col("stream_id") == stream_id).groupBy("month").agg(F.max("applied_through").alias("t"))
            .where(F.col("t") >= batch_id)
            .collect()
        }
        todo = [m for m in months if m not in applied]
        if todo:
            # Orders first: if the batch stops here, its replay lists them again and then adds the totals.
            self._add_orders(staged, todo)
            new = batch.where(F.col("month").isin(todo))
            merged = merge_totals(self._months(self.totals_table, todo), new, batch_id, stream_id)
            rewrite_partitions(self.spark, self.totals_table, f"{self.root}/totals", "month", todo, merged)
        rewrite_partitions(
            self.spark, self.report_table, f"{self.root}/report", "month", months,
            report_from_state(self._months(self.state_table, months), self._months(self.totals_table, months)),
        )

    def _months(self, table: str, months: list[str]) -> DataFrame:
        return self.spark.table(table).where(F.col("month").isin(months))

    def _add_orders(self, folder: str, months: list[str]) -> None:
        """Add the orders below ``folder`` to the state; fold months that lie in many partitions."""
        name = uuid.uuid4().hex[:12]
        catalog.add_partitions(
            self.spark, self.state_table, [({"month": m, "batch": name}, f"{folder}/month={m}") for m in months]
        )
        stored = catalog.partition_values(self.spark, self.state_table)
        parts = Counter(p["month"] for p in stored)
        crowded = [m for m in months if parts[m] > MERGE_AFTER]
        if not crowded:
            return
        folded = f"{self.root}/state/_folded/v-{uuid.uuid4().hex[:12]}"
        orders = self._months(self.state_table, crowded).select(*GROUP, "order_id").distinct()
        orders.write.partitionBy("month").parquet(folded)
        # The folded partition comes first: until the others leave, its orders are only listed twice.
        catalog.add_partitions(
            self.spark, self.state_table,
            [({"month": m, "batch": f"{name}-folded"}, f"{folded}/month={m}") for m in crowded],
        )
        for partition in stored:
            if partition["month"] in crowded:
                catalog.drop_partition(self.spark, self.state_table, partition)

    def run(self, lines: DataFrame, client: DataFrame, item: DataFrame, checkpoint: str, trigger: dict | None = None):
        """Start the stream of order ``lines`` against the static dimensions."""
        self.create()

        def merge(batch: DataFrame, batch_id: int) -> None:
            # Spark keeps the stream's identity in its checkpoint folder.
            known = self.spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()
            self.apply_batch(batch, client, item, batch_id, json.loads(known.value)["id"])

        return (
            lines.writeStream.foreachBatch(merge)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def report(self) -> DataFrame:
        return self.spark.table(self.report_table).select(*REPORT_COLUMNS)
