"""How joins are planned where a key is hot or a table exceeds the broadcast limit."""

from __future__ import annotations

import contextlib

from pyspark.sql import functions as F

from lakemart.plans.layout import physical_plan
from lakemart.plans.profiles import ProfileStores
from lakemart.plans.warehouse_load import reject_lines
from lakemart.session import Workspace
from lakemart.sources.landing import data_lines, headers, store_headers
from lakemart.sources.tables import read_input


@contextlib.contextmanager
def settings(spark, **values):
    names = {f"spark.sql.{k.replace('_', '.')}": v for k, v in values.items()}
    before = {name: spark.conf.get(name, None) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def test_headers_reach_the_lines_without_moving_them(spark):
    ws = Workspace.create(spark, "headers")
    line = F.when(F.col("id") == 0, "a,b").otherwise(F.concat(F.sha2(F.col("id").cast("string"), 256), F.lit(",1")))
    lines = spark.range(50_000).select(
        F.lit("warehouse/x/a.csv").alias("file_path"), (F.col("id") + 1).cast("int").alias("line_no"), line.alias("line")
    )
    lines.write.parquet(ws.path("lines"))
    lines = spark.read.parquet(ws.path("lines"))
    headers(lines).write.parquet(ws.path("first"))
    with settings(spark, autoBroadcastJoinThreshold="200k"):
        rows = data_lines(lines, spark.read.parquet(ws.path("first")))
        plan = physical_plan(rows)
        assert rows.count() == 49_999
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_rejects_of_all_tables_take_one_scan_of_the_lines(spark, sf001):
    lines = read_input(spark, sf001, "csv_landing")
    ws = Workspace.create(spark, "rejects")
    with settings(spark, autoBroadcastJoinThreshold="-1", adaptive_autoBroadcastJoinThreshold="-1"):
        rejects = reject_lines(lines, store_headers(headers(lines), ws.path("first")))
        plan = physical_plan(rejects)
        assert plan.count("csv_landing.parquet") == 1
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
        assert {r.table_name for r in rejects.collect()} == {"fct_order", "dim_client"}


def test_a_hot_requested_key_is_split(spark, sf001):
    stores = ProfileStores(spark, Workspace.create(spark, "hotkey"), buckets=8)
    stores.load(read_input(spark, sf001, "item_requests"))
    key = F.when(F.col("id") % 3 == 0, "1").otherwise(F.concat(F.lit("none-"), F.col("id").cast("string")))
    keys = spark.range(0, 200_000, 1, 8).select(F.col("id").alias("request_id"), key.alias("customer_id"))
    with settings(
        spark,
        autoBroadcastJoinThreshold="-1",
        adaptive_autoBroadcastJoinThreshold="-1",
        adaptive_skewJoin_skewedPartitionThresholdInBytes="10k",
        adaptive_skewJoin_skewedPartitionFactor="1.2",
        adaptive_advisoryPartitionSizeInBytes="20k",
    ):
        answers = stores.hit_miss(keys)
        assert sum(r.found for r in answers.collect()) == 66_667 * stores.get("1").count()
        assert "skew=true" in answers._jdf.queryExecution().executedPlan().toString()
