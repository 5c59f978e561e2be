"""Monthly sales report and the rental-shop reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from conftest import rows_of, sql_rows
from pyspark.sql import functions as F

from lakemart.plans import report_store, reports
from lakemart.plans.layout import physical_plan

FACT_SCHEMA = (
    "order_id bigint, client_id bigint, item_id bigint, order_ts timestamp, quantity int, "
    "gross_amount decimal(14,2), discount_amount decimal(14,2), net_amount decimal(14,2)"
)


def ts(text):
    return dt.datetime.fromisoformat(text)


def edge_case_tables(spark):
    """Hand-made star with the report's edge cases (null city, duplicate
    dimension key, unknown and null keys, year boundaries)."""
    clients = spark.createDataFrame(
        [(1, "a", "Oslo", "x", None), (2, "b", None, "x", None), (3, "c", "Rome", "x", None),
         (3, "c", "Rome", "x", None)],
        "client_id bigint, client_name string, client_city string, client_segment string, signup_date date",
    )
    items = spark.createDataFrame(
        [(10, "i", "Tools", None), (11, "j", "Tools", None), (12, "k", "Toys", None)],
        "item_id bigint, item_name string, item_category string, unit_price decimal(12,2)",
    )
    rows = [
        (100, 1, 10, "2025-01-01 00:00:00", "10.00"),
        (100, 1, 11, "2025-01-01 00:00:00", "10.01"),
        (101, 2, 12, "2025-01-15 12:00:00", "5.00"),
        (102, 2, 12, "2025-01-20 12:00:00", None),
        (103, 3, 10, "2025-02-10 08:00:00", "7.00"),
        (104, 9, 10, "2025-02-11 08:00:00", "99.00"),
        (105, None, 10, "2025-03-01 00:00:00", "2.00"),
        (106, 1, 10, "2025-04-01 00:00:00", None),
        (None, 1, 12, "2025-12-05 00:00:00", "-0.02"),
        (107, 1, 12, "2025-12-31 23:59:59.999999", "-0.01"),
        (108, 1, 10, "2026-01-01 00:00:00", "1.00"),
    ]
    fact = spark.createDataFrame(
        [(o, c, i, ts(t), 1, D("1.00"), D("0.00"), D(n) if n else None) for o, c, i, t, n in rows],
        FACT_SCHEMA,
    )
    return fact, clients, items


def test_flagship_edge_cases_truncated_mean(spark):
    fact, clients, items = edge_case_tables(spark)
    got = rows_of(reports.monthly_sales(fact, clients, items, 2025))
    expected = sorted(
        [
            (dt.date(2025, 1, 1), "Oslo", "Tools", 1, D("20.01"), D("10.00")),
            (dt.date(2025, 1, 1), None, "Toys", 2, D("5.00"), D("5.00")),
            (dt.date(2025, 2, 1), "Rome", "Tools", 1, D("14.00"), D("7.00")),
            (dt.date(2025, 4, 1), "Oslo", "Tools", 1, None, None),
            (dt.date(2025, 12, 1), "Oslo", "Toys", 1, D("-0.03"), D("-0.01")),
        ],
        key=repr,
    )
    assert got == expected


def test_flagship_half_up_mean(spark):
    fact, clients, items = edge_case_tables(spark)
    got = {
        (r.report_month, r.client_city, r.item_category): r.avg_order_amount
        for r in reports.monthly_sales(fact, clients, items, 2025, "half_up").collect()
    }
    assert got[(dt.date(2025, 1, 1), "Oslo", "Tools")] == D("10.01")
    assert got[(dt.date(2025, 12, 1), "Oslo", "Toys")] == D("-0.02")


def test_flagship_matches_sql(spark, sf001, duck):
    got = rows_of(reports.monthly_sales_report(spark, sf001))
    assert got == sql_rows(duck, reports.MONTHLY_SALES_2025_SQL)
    assert len(got) > 100


def test_year_filter_reaches_scan(spark, sf001):
    plan = physical_plan(reports.monthly_sales_report(spark, sf001))
    assert "GreaterThanOrEqual(order_ts," in plan.split("PushedFilters")[1]


def test_shop_reports_match_sql(spark, sf001, duck):
    assert rows_of(reports.shop_monthly_revenue(spark, sf001)) == sql_rows(
        duck, reports.SHOP_MONTHLY_REVENUE_SQL
    )
    assert rows_of(reports.shop_frequent_customers(spark, sf001)) == sql_rows(
        duck, reports.SHOP_FREQUENT_CUSTOMERS_SQL
    )


def test_top_cities_against_brute_force(spark, sf001, duck):
    got = reports.shop_top_cities(spark, sf001).collect()
    full = duck.execute(
        "SELECT r.city, CAST(SUM(p.amount) AS DECIMAL(24,2)), COUNT(*) FROM payments p "
        "JOIN renters r USING (customer_id) GROUP BY r.city ORDER BY 2 DESC"
    ).fetchall()
    assert len(got) == min(10, len(full))
    tenth = full[len(got) - 1][1]
    by_city = {c: (t, n) for c, t, n in full}
    for row in got:
        assert by_city[row.city] == (row.total_amount, row.payment_count)
        assert row.total_amount >= tenth
    assert [r.total_amount for r in got] == sorted((r.total_amount for r in got), reverse=True)


def test_frequent_customers_inclusive_minimum(spark):
    renters = spark.createDataFrame(
        [(1, "Ann", "Lee"), (2, "Bo", None), (3, "Cy", "Ng")],
        "customer_id bigint, first_name string, last_name string",
    )
    rentals = spark.createDataFrame(
        [(i, 1) for i in range(20)] + [(100 + i, 2) for i in range(20)] + [(200 + i, 3) for i in range(19)]
        + [(None, 1)],
        "rental_id bigint, customer_id bigint",
    )
    got = {r.customer_id: (r.full_name, r.rentals) for r in reports.frequent_customers(renters, rentals).collect()}
    assert got == {1: ("Ann Lee", 20), 2: (None, 20)}


def test_read_top_orders_nulls_first(spark):
    rows = [
        (dt.date(2025, 1, 1), "A", "x", 1, D("5.00"), D("5.00")),
        (dt.date(2025, 1, 1), "B", "x", 1, None, None),
        (dt.date(2025, 2, 1), "C", "x", 1, D("9.00"), D("9.00")),
        (dt.date(2025, 1, 1), "D", "x", 1, D("7.00"), D("7.00")),
    ]
    report = spark.createDataFrame(
        rows,
        "report_month date, client_city string, item_category string, order_count int, "
        "total_net_amount decimal(18,2), avg_order_amount decimal(18,2)",
    )
    got = [(r.position, r.client_city) for r in reports.read_top(report, 3).orderBy("position").collect()]
    assert got == [(1, "B"), (2, "D"), (3, "A")]


def test_refresh_replaces_a_year_and_keeps_others(spark, sf001, duck):
    from lakemart.session import Workspace

    fact, clients, items = edge_case_tables(spark)
    ws = Workspace.create(spark, "test-refresh")
    store = report_store.report_store(spark, ws)
    store.refresh(2025, fact, clients, items)
    store.refresh(2026, fact, clients, items)
    assert store.read(2025).count() == 5
    # The year loses its December rows; months with no rows must disappear.
    store.refresh(2025, fact.where(F.month("order_ts") != 12), clients, items)
    assert store.read(2025).count() == 4
    assert store.read(2026).count() == 1
    # A year whose new result is empty keeps no rows.
    store.refresh(2025, fact.where(F.lit(False)), clients, items)
    assert store.read(2025).count() == 0
    assert store.read(2026).count() == 1


def test_failed_refresh_keeps_old_year(spark):
    from lakemart.session import Workspace

    fact, clients, items = edge_case_tables(spark)
    store = report_store.report_store(spark, Workspace.create(spark, "test-fail"))
    store.refresh(2025, fact, clients, items)
    broken = fact.withColumn("net_amount", F.raise_error(F.lit("load failed")).cast("decimal(14,2)"))
    try:
        store.refresh(2025, broken, clients, items)
    except Exception:
        pass
    assert store.read(2025).count() == 5


def test_refresh_and_backfill_match_sql(spark, sf001, duck):
    assert rows_of(report_store.monthly_sales_refresh(spark, sf001)) == sql_rows(
        duck, report_store.MONTHLY_SALES_REFRESH_SQL
    )
    assert rows_of(report_store.monthly_sales_backfill(spark, sf001)) == sql_rows(
        duck, report_store.MONTHLY_SALES_BACKFILL_SQL
    )


def test_backfill_restart_redoes_only_missing_years(spark):
    from lakemart.session import Workspace

    fact, clients, items = edge_case_tables(spark)
    store = report_store.report_store(spark, Workspace.create(spark, "test-backfill"))
    store.refresh(2025, fact, clients, items)
    assert store.backfill(fact, clients, items) == [2026]
    assert store.backfill(fact, clients, items) == []
    assert store.read().count() == 6


def test_year_over_year_matches_sql(spark, sf001, duck):
    assert rows_of(reports.sales_year_over_year(spark, sf001)) == sql_rows(duck, reports.SALES_YEAR_OVER_YEAR_SQL)


def test_hot_client_join_is_split(spark):
    from pyspark.sql import Row

    # Made-up facts: one client holds a third of all lines.
    n = 30000
    fact = spark.range(n).select(
        F.col("id").alias("order_id"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 5000).alias("client_id"),
        (F.col("id") % 20).alias("item_id"),
        F.lit("2025-03-01 00:00:00").cast("timestamp").alias("order_ts"),
        F.lit(1.5).cast("decimal(14,2)").alias("net_amount"),
    )
    clients = spark.range(5000).select(
        F.col("id").alias("client_id"), F.concat(F.lit("city"), (F.col("id") % 50).cast("string")).alias("client_city")
    )
    items = spark.createDataFrame([Row(item_id=i, item_category=f"c{i % 4}") for i in range(20)])
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        report = reports.monthly_sales(fact, clients, items, 2025)
        total = sum(r.total_net_amount for r in report.collect())
        plan = physical_plan(report)
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "skew=true" in plan
    assert total == D("1.50") * n
