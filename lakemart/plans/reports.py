"""Sales and rental-shop reports.

The monthly sales report is the flagship: order lines joined to their client
and item, grouped by month, client city and item category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.functions.dates import in_year, month_start, year_month
from lakemart.functions.numbers import money_mean, money_sum
from lakemart.functions.text import full_name
from lakemart.operators.joins import star_join
from lakemart.operators.topk import top_k
from lakemart.sources.tables import read_input

REPORT_COLUMNS = [
    "report_month",
    "client_city",
    "item_category",
    "order_count",
    "total_net_amount",
    "avg_order_amount",
]


def enrich_order_lines(fact: DataFrame, client: DataFrame, item: DataFrame) -> DataFrame:
    """Each order line with every matching client and item row (the star join)."""
    joined = star_join(fact, [(client, "client_id"), (item, "item_id")])
    return joined.select(
        "order_id",
        "client_id",
        "item_id",
        "order_ts",
        "quantity",
        "gross_amount",
        "discount_amount",
        "net_amount",
        "client_name",
        "client_city",
        "client_segment",
        "item_name",
        "item_category",
        "unit_price",
    )


def monthly_sales(
    fact: DataFrame,
    client: DataFrame,
    item: DataFrame,
    year: int | None = None,
    mean_mode: str = "truncate",
) -> DataFrame:
    """Orders, net total and mean line amount per month, client city and item category.

    ``year`` keeps only order lines of that calendar year (all years when
    None), as a range filter that reaches the Parquet scan. ``order_count``
    counts distinct non-null order ids and is not additive across groups;
    ``avg_order_amount`` is the mean over joined lines, in cents, truncated
    (``mean_mode='truncate'``) or rounded half up (``'half_up'``).
    """
    facts = fact.select("order_id", "client_id", "item_id", "order_ts", "net_amount")
    if year is not None:
        facts = facts.where(in_year(F.col("order_ts"), year))
    joined = star_join(
        facts,
        [
            (client.select("client_id", "client_city"), "client_id"),
            (item.select("item_id", "item_category"), "item_id"),
        ],
    )
    return joined.groupBy(
        month_start(F.col("order_ts")).alias("report_month"), "client_city", "item_category"
    ).agg(
        F.count_distinct("order_id").cast("int").alias("order_count"),
        money_sum(F.col("net_amount")).alias("total_net_amount"),
        money_mean(F.col("net_amount"), mean_mode).alias("avg_order_amount"),
    )


def year_over_year(fact: DataFrame, client: DataFrame, item: DataFrame, year: int) -> DataFrame:
    """Net totals of ``year`` against ``year - 1`` per month of year, client city and
    item category, with the change (null when either year has no total).

    Both years come from one scan (a two-year range filter) and one
    aggregation that pivots the year into two columns, so no join is needed
    and null cities or categories stay their own groups.
    """
    facts = fact.select("client_id", "item_id", "order_ts", "net_amount").where(
        in_year(F.col("order_ts"), year - 1) | in_year(F.col("order_ts"), year)
    )
    joined = star_join(
        facts,
        [
            (client.select("client_id", "client_city"), "client_id"),
            (item.select("item_id", "item_category"), "item_id"),
        ],
    )
    current = F.year("order_ts") == year
    totals = joined.groupBy(
        F.month("order_ts").alias("month_of_year"), "client_city", "item_category"
    ).agg(
        F.sum(F.when(~current, F.col("net_amount"))).cast("decimal(18,2)").alias("net_previous"),
        F.sum(F.when(current, F.col("net_amount"))).cast("decimal(18,2)").alias("net_current"),
    )
    return totals.withColumn(
        "net_change", (F.col("net_current") - F.col("net_previous")).cast("decimal(18,2)")
    )


def read_top(report: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` report rows overall: month ascending, then largest total first.

    Null totals sort first among a month's rows. City and category break the
    remaining ties so the cut is deterministic. Only ``n`` rows reach the
    final numbering window.
    """
    order = [
        F.col("report_month").asc(),
        F.col("total_net_amount").desc_nulls_first(),
        F.col("client_city").asc_nulls_first(),
        F.col("item_category").asc_nulls_first(),
    ]
    top = report.orderBy(*order).limit(n)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select("position", *REPORT_COLUMNS)


def top_cities(payments: DataFrame, renters: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customer cities with the largest payment totals, with payment counts.

    Payments are first reduced to one row per customer, so the join and the
    city grouping move per-customer totals instead of single payments.
    """
    per_customer = payments.groupBy("customer_id").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("payments")
    )
    by_city = (
        per_customer.join(renters.select("customer_id", "city"), "customer_id", "inner")
        .groupBy("city")
        .agg(
            F.sum("amount").cast("decimal(24,2)").alias("total_amount"),
            F.sum("payments").cast("bigint").alias("payment_count"),
        )
    )
    return top_k(by_city, [F.col("total_amount").desc()], n, [F.col("city").asc_nulls_first()])


def monthly_revenue(payments: DataFrame) -> DataFrame:
    """Revenue per ``yyyy-MM`` month of payment, in month order; empty months are absent."""
    return (
        payments.groupBy(year_month(F.col("payment_ts")).alias("ym"))
        .agg(F.sum("amount").cast("decimal(24,2)").alias("revenue"))
        .orderBy("ym")
    )


def frequent_customers(renters: DataFrame, rentals: DataFrame, minimum: int = 20) -> DataFrame:
    """Customers with at least ``minimum`` rentals, most rentals first."""
    counts = rentals.groupBy("customer_id").agg(F.count("rental_id").alias("rentals"))
    joined = renters.select("customer_id", "first_name", "last_name").join(counts, "customer_id")
    return (
        joined.where(F.col("rentals") >= minimum)
        .select(
            "customer_id",
            full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
            F.col("rentals").cast("bigint").alias("rentals"),
        )
        .orderBy(F.col("rentals").desc(), F.col("customer_id").asc())
    )


def payment_gaps(rentals: DataFrame, payments: DataFrame) -> DataFrame:
    """Rentals and payments that do not agree, one row each, with the kind of gap in ``issue``.

    ``unpaid_rental``: no payment names the rental. ``payment_without_rental``: the
    payment names none, or an unknown one. ``customer_differs``: the rental
    belongs to another customer, or to none.
    """
    details = ["rental_id", "payment_id", "customer_id", "amount"]
    unnamed = payments.where("rental_id IS NULL").select(F.lit("payment_without_rental").alias("issue"), *details)
    known = rentals.select("rental_id", F.col("customer_id").alias("renter"), F.lit(True).alias("known"))
    issue = F.when(F.col("known").isNull(), "payment_without_rental").when(
        ~F.col("renter").eqNullSafe(F.col("customer_id")), "customer_differs"
    )
    named = payments.where("rental_id IS NOT NULL").join(known, "rental_id", "left")
    judged = named.select(issue.alias("issue"), *details).where("issue IS NOT NULL")
    paid = payments.where("rental_id IS NOT NULL").select("rental_id").distinct()
    unpaid = rentals.join(paid, "rental_id", "left_anti").select(
        F.lit("unpaid_rental").alias("issue"),
        "rental_id",
        F.lit(None).cast("bigint").alias("payment_id"),
        "customer_id",
        F.lit(None).cast("decimal(14,2)").alias("amount"),
    )
    return unnamed.unionByName(judged).unionByName(unpaid)


# Jobs over the input tables under ``base``.


def order_lines_enriched(spark: SparkSession, base: str) -> DataFrame:
    """Order lines with their client and item attributes: the star join behind the reports."""
    return enrich_order_lines(
        read_input(spark, base, "order_lines"),
        read_input(spark, base, "client_dim"),
        read_input(spark, base, "item_dim"),
    )


def monthly_sales_report(spark: SparkSession, base: str, year: int = 2025) -> DataFrame:
    """The monthly sales report for ``year`` (orders, net total, mean line amount)."""
    return monthly_sales(
        read_input(spark, base, "order_lines"),
        read_input(spark, base, "client_dim"),
        read_input(spark, base, "item_dim"),
        year,
    )


def sales_year_over_year(spark: SparkSession, base: str, year: int = 2025) -> DataFrame:
    """Net totals of ``year`` against the previous year per month, city and category."""
    return year_over_year(
        read_input(spark, base, "order_lines"),
        read_input(spark, base, "client_dim"),
        read_input(spark, base, "item_dim"),
        year,
    )


def shop_top_cities(spark: SparkSession, base: str) -> DataFrame:
    """The ten customer cities with the largest payment totals."""
    return top_cities(read_input(spark, base, "payments"), read_input(spark, base, "renters"))


def shop_monthly_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Rental-shop revenue per month, in month order."""
    return monthly_revenue(read_input(spark, base, "payments"))


def shop_frequent_customers(spark: SparkSession, base: str) -> DataFrame:
    """Customers with at least twenty rentals, most rentals first."""
    return frequent_customers(read_input(spark, base, "renters"), read_input(spark, base, "rentals"))


def shop_payment_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Unpaid rentals, payments without a rental, and payments by another customer."""
    return payment_gaps(read_input(spark, base, "rentals"), read_input(spark, base, "payments"))


# SQL in the DuckDB dialect, over views named after the input tables, that
# states what the jobs above return.

MONTHLY_SALES_2025_SQL = """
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
WHERE f.order_ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND f.order_ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'
GROUP BY ALL
"""

ORDER_LINES_ENRICHED_SQL = """
SELECT f.order_id, f.client_id, f.item_id, f.order_ts, f.quantity, f.gross_amount,
       f.discount_amount, f.net_amount, c.client_name, c.client_city, c.client_segment,
       i.item_name, i.item_category, i.unit_price
FROM order_lines f
JOIN client_dim c ON f.client_id = c.client_id
JOIN item_dim i ON f.item_id = i.item_id
"""

SHOP_MONTHLY_REVENUE_SQL = """
SELECT strftime(payment_ts AT TIME ZONE 'UTC', '%Y-%m') AS ym,
       CAST(SUM(amount) AS DECIMAL(24,2)) AS revenue
FROM payments
GROUP BY 1
ORDER BY 1
"""

SHOP_FREQUENT_CUSTOMERS_SQL = """
SELECT r.customer_id,
       r.first_name || ' ' || r.last_name AS full_name,
       CAST(COUNT(x.rental_id) AS BIGINT) AS rentals
FROM renters r
JOIN rentals x ON r.customer_id = x.customer_id
GROUP BY r.customer_id, r.first_name, r.last_name
HAVING COUNT(x.rental_id) >= 20
ORDER BY rentals DESC, r.customer_id
"""

SALES_YEAR_OVER_YEAR_SQL = """
SELECT CAST(month(f.order_ts AT TIME ZONE 'UTC') AS INTEGER) AS month_of_year,
       c.client_city,
       i.item_category,
       CAST(SUM(f.net_amount) FILTER (WHERE year(f.order_ts AT TIME ZONE 'UTC') = 2024) AS DECIMAL(18,2))
         AS net_previous,
       CAST(SUM(f.net_amount) FILTER (WHERE year(f.order_ts AT TIME ZONE 'UTC') = 2025) AS DECIMAL(18,2))
         AS net_current,
       CAST(CAST(SUM(f.net_amount) FILTER (WHERE year(f.order_ts AT TIME ZONE 'UTC') = 2025) AS DECIMAL(18,2))
          - CAST(SUM(f.net_amount) FILTER (WHERE year(f.order_ts AT TIME ZONE 'UTC') = 2024) AS DECIMAL(18,2))
          AS DECIMAL(18,2)) AS net_change
FROM order_lines f
JOIN client_dim c ON f.client_id = c.client_id
JOIN item_dim i ON f.item_id = i.item_id
WHERE f.order_ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND f.order_ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'
GROUP BY 1, 2, 3
"""

SHOP_PAYMENT_GAPS_SQL = """
SELECT 'unpaid_rental' AS issue, rental_id, NULL AS payment_id, customer_id, NULL AS amount
FROM rentals r
WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.rental_id = r.rental_id)
UNION ALL
SELECT CASE WHEN r.rental_id IS NULL THEN 'payment_without_rental' ELSE 'customer_differs' END,
       p.rental_id, p.payment_id, p.customer_id, p.amount
FROM payments p LEFT JOIN rentals r ON p.rental_id = r.rental_id
WHERE r.rental_id IS NULL OR r.customer_id IS DISTINCT FROM p.customer_id
"""
