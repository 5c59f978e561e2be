"""Landed files in several parts, very long fields, and updates that do not arrive."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakemart.functions.csv import split_fields, without_line_end
from lakemart.plans.lake_jobs import register_crawled
from lakemart.plans.warehouse_load import WarehouseLoader
from lakemart.session import Workspace
from lakemart.sources import catalog
from lakemart.sources.landing import crawl, land_lines, read_landed_lines
from lakemart.streaming.sales_stream import SalesReportStream

LINES = "file_path string, line_no int, line string"


def test_crawled_table_over_many_parts_keeps_every_row(spark):
    ws = Workspace.create(spark, "parts")
    rows = [("db/s/t/a.csv", 1, "id,name")] + [("db/s/t/a.csv", i, f"{i},n{i}") for i in range(2, 402)]
    rows += [("db/s/t/b.csv", 1, "id,name"), ("db/s/t/b.csv", 2, "7,seven"), ("db/s/t/b.csv", 3, "id,name")]
    lines = spark.createDataFrame(rows, LINES)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        land_lines(lines, ws.path("lake"))
    finally:
        spark.conf.set(setting, before)
    assert len(spark.read.text(ws.path("lake", "db/s/t")).inputFiles()) > 3
    register_crawled(spark, ws.database, ws.path("tables"), read_landed_lines(spark, ws.path("lake")), crawl(lines).collect())
    table = spark.table(ws.table("t"))
    assert table.dtypes == [("id", "bigint"), ("name", "string")]
    assert table.count() == 401 and table.where("id = 7").count() == 2


def test_very_long_quoted_field_is_rejected_not_fatal(spark):
    ws = Workspace.create(spark, "longfield")
    header = "client_id,client_name,client_city,client_segment,signup_date"
    name = '"' + 'x""' * 50_000 + '"'
    rows = [("warehouse/dim_client/a.csv", 1, header), ("warehouse/dim_client/a.csv", 2, f"1,{name},C,S,2025-01-01"),
            ("warehouse/dim_client/a.csv", 3, "2,ok,C,S,2025-01-01")]
    loader = WarehouseLoader(spark, ws.database, ws.path("warehouse"))
    loader.load(spark.createDataFrame(rows, LINES))
    assert [r.client_id for r in loader.table("dim_client").collect()] == [2]
    assert [r.line_no for r in loader.table("load_rejects").collect()] == [2]


def test_fields_and_line_ends(spark):
    df = spark.createDataFrame([('a,"b,""c""",,\r\r',), ('a"b',), ('"open',), ("",)], "line string")
    got = [tuple(r) for r in df.select(split_fields(F.col("line")), without_line_end(F.col("line"))).collect()]
    assert got == [(["a", 'b,"c"', "", "\r\r"], 'a,"b,""c""",,\r'), (None, 'a"b'), (None, '"open'), ([""], "")]


def test_new_checkpoint_adds_its_lines(spark):
    ws = Workspace.create(spark, "newstream")
    job = SalesReportStream(spark, ws.database, ws.path("report"))
    job.create()
    clients = spark.createDataFrame([(1, "C")], "client_id long, client_city string")
    items = spark.createDataFrame([(1, "K")], "item_id long, item_category string")

    def line(order):
        row = spark.createDataFrame([(order, 1, 1, "2025-03-01 10:00:00", "5.00")], "order_id long, client_id long, item_id long, t string, n string")
        return row.select("order_id", "client_id", "item_id", F.col("t").cast("timestamp").alias("order_ts"), F.col("n").cast("decimal(14,2)").alias("net_amount"))

    for order, stream in ((1, "first"), (1, "first"), (2, "second")):
        job.apply_batch(line(order), clients, items, 0, stream)
    assert [(r.order_count, float(r.total_net_amount)) for r in job.report().collect()] == [(2, 10.0)]
