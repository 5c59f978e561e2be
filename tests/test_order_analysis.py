"""Retention, companions, demand, profile purchases, payment gaps and the run from lake to report."""

from __future__ import annotations

import collections
import datetime as dt
from decimal import Decimal as D

import pytest
from conftest import rows_of, sql_rows
from pyspark.sql import functions as F

from lakemart.plans import lake_to_report, order_analysis, profiles, reports
from lakemart.session import Workspace
from lakemart.sources.tables import read_input

LINES = "order_id bigint, client_id bigint, item_id bigint, order_ts timestamp, quantity int, net_amount decimal(14,2)"


def order_lines(spark, rows):
    return spark.createDataFrame(
        [(o, c, i, dt.datetime.fromisoformat(t), q, D("1.50")) for o, c, i, t, q in rows], LINES
    )


@pytest.mark.parametrize(
    "job, sql",
    [
        (order_analysis.client_retention, order_analysis.CLIENT_RETENTION_SQL),
        (order_analysis.item_companions, order_analysis.ITEM_COMPANIONS_SQL),
        (reports.shop_payment_gaps, reports.SHOP_PAYMENT_GAPS_SQL),
    ],
)
def test_job_equals_its_sql(spark, duck, sf001, job, sql):
    assert rows_of(job(spark, sf001)) == sql_rows(duck, sql)


def test_companions_ignore_repeats_and_missing_keys(spark):
    day = "2024-01-01"
    fact = order_lines(
        spark,
        [(1, 1, 10, day, 1), (1, 1, 10, day, 1), (1, 1, 11, day, 1), (2, 1, 10, day, -1), (2, 1, 12, day, 1),
         (3, 1, 10, day, 1), (None, 1, 10, day, 1), (None, 1, 13, day, 1), (4, 1, None, day, 1), (4, 1, 14, day, 1)],
    )
    assert rows_of(order_analysis.companions(fact, k=1)) == [(10, 11, 1, 1, 3), (11, 10, 1, 1, 1), (12, 10, 1, 1, 1)]
    assert order_analysis.companions(fact.limit(0)).count() == 0


def test_forecast_beats_repeating_last_year_and_ignores_later_lines(spark, sf001):
    fact = read_input(spark, sf001, "order_lines").where("item_id IS NOT NULL")
    forecast = {(r.item_id, r.month): r.quantity for r in order_analysis.demand_forecast(fact, 2025).collect()}
    before = order_analysis.demand_forecast(fact.where(F.col("order_ts") < "2025-01-01"), 2025)
    assert forecast == {(r.item_id, r.month): r.quantity for r in before.collect()}
    sold = collections.Counter()
    month = F.trunc("order_ts", "month").alias("month")
    for item, first, quantity in fact.groupBy("item_id", month).agg(F.sum("quantity")).collect():
        sold[item, first] = quantity
    error = sum((q - sold[key]) ** 2 for key, q in forecast.items())
    repeated = sum((sold[i, m.replace(year=2024)] - sold[i, m]) ** 2 for i, m in forecast)
    assert error <= 0.9 * repeated


def test_forecast_of_short_and_empty_histories(spark):
    fact = order_lines(spark, [(1, 1, 10, "2024-06-01", 12), (2, 1, 11, "2020-01-01", 5), (3, 1, 12, "2025-01-01", 5)])
    rows = order_analysis.demand_forecast(fact, 2025).collect()
    assert {(r.item_id, r.quantity) for r in rows} == {(10, 1.0), (11, 0.0)}
    assert len(rows) == 24
    assert order_analysis.demand_forecast(fact.limit(0), 2025).count() == 0


def test_purchases_match_keys_exactly(spark):
    # Requests made up for the test.
    requests = spark.createDataFrame(
        [(1, "f", dt.datetime(2024, 1, 1), "batch_write",
          '{"profile_store":[{"PutRequest":{"Item":{"customer_id":{"S":"1"},"customer_name":{"S":"Ann"}}}},'
          '{"PutRequest":{"Item":{"customer_id":{"S":"01"},"city":{"N":"5"}}}}]}')],
        "request_id bigint, file_name string, sent_at timestamp, op string, body string",
    )
    stores = profiles.ProfileStores(spark, Workspace.create(spark, "purchases"), buckets=2)
    stores.load(requests)
    fact = order_lines(spark, [(7, 1, 1, "2024-01-01", 1), (7, 1, 1, "2024-01-01", 1), (None, 1, 1, "2024-01-01", 1)])
    assert rows_of(profiles.purchases(stores.store(), fact)) == [
        ("01", None, None, 0, 0, None), ("1", "Ann", None, 3, 1, D("4.50"))
    ]


def test_rebuild_keeps_nothing_of_the_run_before(spark, sf001):
    ws = Workspace.create(spark, "rebuild")
    lines = read_input(spark, sf001, "csv_landing")
    table = lake_to_report.rebuild(spark, ws, lines, 2025)
    first = rows_of(spark.table(table))
    assert first
    assert rows_of(spark.table(lake_to_report.rebuild(spark, ws, lines, 2025))) == first
    with pytest.raises(Exception, match="no_such_column"):
        lake_to_report.rebuild(spark, ws, lines.where("no_such_column = 1"), 2025)
    assert rows_of(spark.table(table)) == first
    lake_to_report.rebuild(spark, ws, lines.limit(0), 2025)
    assert spark.table(table).count() == spark.table(ws.table("fct_order")).count() == 0
