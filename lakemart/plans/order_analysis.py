"""Analyses of the order lines: client retention, items ordered together and item demand."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.functions.dates import in_year, month_start
from lakemart.sources.tables import read_input


def _month_number(month: Column) -> Column:
    return F.year(month) * 12 + F.month(month)


def retention(fact: DataFrame) -> DataFrame:
    """Per month of first order, the clients active in it and in each later month.

    A client's distinct months are gathered before the shuffle and are as few as
    the calendar has, so a client with very many lines costs no more than others.
    Months in which nobody of a cohort is active have no row.
    """
    months = (
        fact.where("client_id IS NOT NULL")
        .groupBy("client_id")
        .agg(F.collect_set(month_start(F.col("order_ts"))).alias("months"))
    )
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = (_month_number(F.col("month")) - _month_number(F.col("cohort_month"))).cast("int")
    counts = active.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active_clients"))
    # All clients of a cohort are active in its first month.
    size = F.first("active_clients").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_clients",
        (F.col("active_clients") / F.col("cohort_size")).alias("retention"),
    )


def companions(fact: DataFrame, k: int = 5) -> DataFrame:
    """For every item, the ``k`` items that most orders hold together with it.

    An order's distinct items are gathered once; each pair is counted in the
    task that made it before anything moves. An item paired with itself counts
    its own orders. Equal counts go to the smaller ``companion_id``.
    """
    orders = (
        fact.where("order_id IS NOT NULL AND item_id IS NOT NULL")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    firsts = orders.select("items", F.posexplode("items").alias("at", "a"))
    pairs = firsts.select("a", F.explode(F.slice("items", F.col("at") + 1, F.size("items"))).alias("b"))
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders"))
    both_ways = counts.select(
        F.explode(
            F.when(F.col("a") == F.col("b"), F.array(F.struct("a", "b", "orders"))).otherwise(
                F.array(F.struct("a", "b", "orders"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "orders"))
            )
        ).alias("pair")
    ).select("pair.*")
    # The item itself comes first, so its companions have the ranks after it.
    order = Window.partitionBy("a").orderBy(F.col("a") != F.col("b"), F.desc("orders"), "b")
    ranked = both_ways.withColumn("rank", F.row_number().over(order)).withColumn(
        "item_orders", F.first("orders").over(order)
    )
    return ranked.where((F.col("rank") > 1) & (F.col("rank") <= k + 1)).select(
        F.col("a").alias("item_id"),
        F.col("b").alias("companion_id"),
        (F.col("rank") - 1).cast("int").alias("position"),
        F.col("orders").alias("orders_together"),
        "item_orders",
    )


def month_factors(totals: dict[tuple[int, int], int], year: int) -> list[float]:
    """How the months of ``year`` should compare with the average month of the two years before.

    ``totals`` has the quantity of all items per (year, month). The growth between
    the two years goes on, and each month keeps its share of the latest one.
    """
    latest = [float(totals.get((year - 1, m), 0)) for m in range(1, 13)]
    earlier = sum(float(totals.get((year - 2, m), 0)) for m in range(1, 13))
    growth = sum(latest) / earlier if earlier > 0 and sum(latest) > 0 else 1.0
    return [growth * (12 * q / sum(latest) if min(latest) > 0 else 1.0) for q in latest]


def demand_forecast(fact: DataFrame, year: int) -> DataFrame:
    """Expected quantity of every item in each month of ``year``, from earlier lines only.

    An item sells too little in a single month to repeat that month; its average
    over two years is steadier. Growth and season come from all items together.
    Items without a line in those two years are expected to sell nothing.
    """
    past = fact.where((F.col("order_ts") < F.lit(f"{year}-01-01").cast("timestamp")) & F.col("item_id").isNotNull())
    recent = in_year(F.col("order_ts"), year - 2) | in_year(F.col("order_ts"), year - 1)
    # At most 24 rows.
    by_month = past.where(recent).groupBy(F.year("order_ts"), F.month("order_ts")).agg(F.sum("quantity")).collect()
    totals = {(y, m): quantity for y, m, quantity in by_month}
    span = 24 if any(y == year - 2 for y, _ in totals) else 12
    months = F.array(
        *[
            F.struct(F.lit(datetime.date(year, m, 1)).alias("month"), F.lit(factor).alias("factor"))
            for m, factor in enumerate(month_factors(totals, year), 1)
        ]
    )
    level = F.coalesce(F.sum(F.when(recent, F.col("quantity"))), F.lit(0)) / F.lit(float(span))
    items = past.groupBy("item_id").agg(level.alias("level"))
    return items.select("item_id", "level", F.explode(months).alias("m")).select(
        "item_id", "m.month", (F.col("level") * F.col("m.factor")).alias("quantity")
    )


# Jobs over the input tables under ``base``.


def client_retention(spark: SparkSession, base: str) -> DataFrame:
    """How many clients keep ordering, by month of first order."""
    return retention(read_input(spark, base, "order_lines"))


def item_companions(spark: SparkSession, base: str) -> DataFrame:
    """The five items most often ordered together with each item."""
    return companions(read_input(spark, base, "order_lines"))


def item_demand_forecast(spark: SparkSession, base: str, year: int = 2025) -> DataFrame:
    """Every item's expected monthly sales quantity in ``year``."""
    return demand_forecast(read_input(spark, base, "order_lines"), year)


CLIENT_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT client_id, CAST(date_trunc('month', order_ts AT TIME ZONE 'UTC') AS DATE) AS month
  FROM order_lines WHERE client_id IS NOT NULL
), cohorts AS (
  SELECT client_id, min(month) AS cohort_month FROM active GROUP BY 1
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       cohort_size, count(*) AS active_clients, count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (client_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
"""

ITEM_COMPANIONS_SQL = """
WITH held AS (
  SELECT DISTINCT order_id, item_id FROM order_lines WHERE order_id IS NOT NULL AND item_id IS NOT NULL
), sizes AS (
  SELECT item_id, count(*) AS item_orders FROM held GROUP BY 1
), pairs AS (
  SELECT x.item_id, y.item_id AS companion_id, count(*) AS orders_together
  FROM held x JOIN held y ON x.order_id = y.order_id AND x.item_id <> y.item_id
  GROUP BY 1, 2
)
SELECT item_id, companion_id,
       CAST(row_number() OVER (PARTITION BY item_id ORDER BY orders_together DESC, companion_id) AS INTEGER) AS position,
       orders_together, item_orders
FROM pairs JOIN sizes USING (item_id)
QUALIFY position <= 5
"""
