"""Lake landing, partitioned exports, external tables, month scans and count
reconciliation; fact-table checks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from conftest import rows_of, sql_rows
from pyspark.sql import functions as F

from lakemart.plans import facts, lake_jobs
from lakemart.plans.layout import physical_plan
from lakemart.session import Workspace
from lakemart.sources import lake

CLIENT_SCHEMA = "client_id bigint, client_name string, client_city string, client_segment string, signup_date date"


def test_land_table_round_trip_with_odd_text(spark):
    # Made-up client rows: quotes, commas, a line break, padding, non-ASCII, empty text.
    rows = [
        (1, 'Smith "Big" Ltd, Inc', "Oslo", "smb", dt.date(2025, 1, 1)),
        (2, "two\nlines", "  Åre  ", None, None),
        (3, "", "São Paulo", "x", dt.date(2020, 2, 29)),
        (3, "", "São Paulo", "x", dt.date(2020, 2, 29)),
    ]
    df = spark.createDataFrame(rows, CLIENT_SCHEMA)
    ws = Workspace.create(spark, "test-land")
    root = ws.path("lake")
    path = lake.land_table(df, root, "lake_db", "bl_dm", "client_dim")
    assert path.endswith("/lake_db/bl_dm/client_dim")
    lake.land_table(df, root, "lake_db", "bl_dm", "client_dim")
    back = rows_of(lake.read_landed(spark, path, df.schema))
    expected = sorted([tuple(None if v == "" else v for v in r) for r in rows], key=repr)
    assert back == expected


def test_land_matches_sql(spark, sf001, duck):
    assert rows_of(lake_jobs.lake_land_table(spark, sf001)) == sql_rows(duck, lake_jobs.LAKE_LAND_TABLE_SQL)


def test_month_export_scan_and_reconcile(spark, sf001, duck):
    assert rows_of(lake_jobs.fact_export_by_month(spark, sf001)) == sql_rows(
        duck, lake_jobs.FACT_EXPORT_BY_MONTH_SQL
    )
    scan = lake_jobs.exported_months_scan(spark, sf001)
    assert rows_of(scan) == sql_rows(duck, lake_jobs.EXPORTED_MONTHS_SCAN_SQL)
    plan = physical_plan(scan)
    assert "PartitionFilters: [sale_month" in plan and "IN (2025-01,2025-02,2025-03)" in plan
    assert rows_of(lake_jobs.fact_reconcile_counts(spark, sf001)) == sql_rows(
        duck, lake_jobs.FACT_RECONCILE_COUNTS_SQL
    )


def test_export_rerun_replaces_months(spark, sf001):
    ws = Workspace.create(spark, "test-export")
    fact = spark.read.parquet(f"{sf001}/order_lines.parquet")
    path = ws.path("by_month")
    lake.export_by_month(fact, path, "order_ts")
    lake.export_by_month(fact.where(F.year("order_ts") == 2025), path, "order_ts")
    assert spark.read.parquet(path).count() == fact.count()


def test_reconcile_reports_a_difference(spark):
    a = spark.range(5)
    b = spark.range(3)
    row = lake_jobs.reconcile(a, b).first()
    assert tuple(row) == (5, 3, 2, "CHECK_REQUIRED")


def test_export_by_day_matches_sql(spark, sf001, duck):
    assert rows_of(lake_jobs.export_by_day_job(spark, sf001)) == sql_rows(duck, lake_jobs.EXPORT_BY_DAY_SQL)


def test_fact_checks_match_sql(spark, sf001, duck):
    for job, sql in (
        (facts.fact_filter_and_in, facts.FACT_FILTER_AND_IN_SQL),
        (facts.fact_delete_where, facts.FACT_DELETE_WHERE_SQL),
        (facts.order_line_repeats, facts.ORDER_LINE_REPEATS_SQL),
        (facts.dq_null_rates, facts.DQ_NULL_RATES_SQL),
        (facts.dq_duplicate_keys, facts.DQ_DUPLICATE_KEYS_SQL),
        (facts.fact_orphan_keys, facts.FACT_ORPHAN_KEYS_SQL),
    ):
        assert rows_of(job(spark, sf001)) == sql_rows(duck, sql), job.__name__


def test_delete_keeps_unknown_and_failed_delete_keeps_table(spark):
    rows = [(1, D("-1.00")), (2, None), (3, D("2.00"))]
    df = spark.createDataFrame(rows, "order_id bigint, net_amount decimal(14,2)")
    assert sorted(r.order_id for r in facts.delete_where(df, F.col("net_amount") < 0).collect()) == [2, 3]
    ws = Workspace.create(spark, "test-delete")
    table = facts.store_fact_table(spark, ws, df)
    bad = F.raise_error(F.lit("boom")).cast("boolean")
    try:
        facts.delete_from_table(spark, table, bad, ws.fresh_path("fct_order"))
    except Exception:
        pass
    assert spark.table(table).count() == 3


def test_preview_is_a_sub_multiset(spark, sf001):
    fact = spark.read.parquet(f"{sf001}/order_lines.parquet")
    sample = facts.preview_rows(spark, sf001)
    assert sample.count() == 100
    assert sample.exceptAll(fact).isEmpty()


def test_null_rates_of_empty_table(spark):
    from lakemart.operators.quality import null_rates

    got = null_rates(spark.createDataFrame([], "a int, b string")).collect()
    assert {(r.column_name, r.nulls, r.rows, r.rate) for r in got} == {("a", 0, 0, None), ("b", 0, 0, None)}


def test_append_casts_to_table_types_and_file_inventory(spark):
    from lakemart.sources import catalog

    ws = Workspace.create(spark, "test-append")
    table = ws.table("t")
    catalog.create_table(spark, table, spark.createDataFrame([], "id bigint, amount decimal(14,2)").schema, ws.path("t"))
    catalog.append(spark, table, spark.createDataFrame([("2.5", 7)], "amount string, id int"))
    catalog.append(spark, table, spark.createDataFrame([("1", 8)], "amount string, id int"))
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [(7, D("2.50")), (8, D("1.00"))]
    listing = {r.folder.rsplit("/", 1)[-1]: (r.files, r.bytes) for r in lake.inventory_files(spark, ws.path("t")).collect()}
    assert listing["t"][0] >= 2 and listing["t"][1] > 0


def test_city_variants(spark, sf001, duck):
    got = rows_of(facts.dq_city_variants(spark, sf001))
    assert got == sql_rows(duck, facts.DQ_CITY_VARIANTS_SQL)
    assert all(r[1] > 1 and r[1] == len(r[2]) for r in got)
