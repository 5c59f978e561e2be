"""Landed CSV: field splitting, bulk-load validation, crawling and drift,
checked against the plain-Python model in ``csv_model``."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import csv_model as M
import pytest
from conftest import rows_of
from pyspark.sql import functions as F

from lakemart.functions.csv import split_fields
from lakemart.plans import lake_jobs, warehouse_load
from lakemart.sources import landing
from lakemart.sources.tables import read_input

# Made-up landed files with odd lines: doubled quotes, quoted commas, short and
# long rows, bad integers, every timestamp format, impossible dates, CR line
# ends, a repeated header, a blank line.
ODD_ORDERS = [
    "order_id,client_id,item_id,order_ts,quantity,gross_amount,discount_amount,net_amount",
    "1,2,3,2025-01-02 03:04:05,1,10.00,0.00,10.00",
    "2,2,3,2025-01-02T03:04:05.1,1,10.5,0,10.5\r",
    "3,2,3,2025-01-02T03:04:05.123456,1,10,0,10",
    "4,2,3,20250102,1,1,0,1",
    "5,2,3,1/2/2025 03:04,1,1,0,1",
    "6,2,3,12/31/2024,1,1,0,1",
    "7,2,3,2025-02-30 10:00:00,1,1,0,1",
    "8, 2,3,2025-01-02 03:04:05,1,1,0,1",
    "9,2,3,250102,1,1,0,1",
    "10,2,3,2025-01-02 03:04:05,1,1.001,0,1",
    "99999999999999999999,2,3,,1,1,0,1",
    "11,2,3,2025-01-02 03:04:05,1,1,0",
    "12,2,3,2025-01-02 03:04:05,1,1,0,1,extra",
    "order_id,client_id,item_id,order_ts,quantity,gross_amount,discount_amount,net_amount",
    "13,,,,,,,",
    "14,2,3,2025-01-02 03:04:05,2147483648,1,0,1",
    "",
    "15,2,3,2025-01-02 24:00:00,1,1,0,1",
    "16,2,3,2025-01-02T03:04:05,1,1,0,1",
    "1,2,3,2025-01-02 03:04:05,1,10.00,0.00,10.00",
]
ODD_CLIENTS = [
    "client_id,client_name,client_city,client_segment,signup_date",
    '1,"Smith, ""Ltd""",Oslo,SMB,2025-01-01',
    "2," + "n" * 121 + ",Oslo,SMB,20250101",
    "3,Ann,Oslo,SMB,2/30/2025",
    "4,Ann, Oslo ,SMB,2/28/2025",
]


def odd_lines(spark):
    rows = [("warehouse/fct_order/a.csv", i + 1, line) for i, line in enumerate(ODD_ORDERS)]
    rows += [("warehouse/dim_client/b.csv", i + 1, line) for i, line in enumerate(ODD_CLIENTS)]
    return rows, spark.createDataFrame(rows, "file_path string, line_no int, line string")


def test_split_fields_matches_csv_module(spark):
    lines = ['a,"b,c",d', '"x""y",,', ",a,", '""', "plain", '"",""', 'é,"ü ""q"""']
    df = spark.createDataFrame([(t,) for t in lines], "line string")
    got = [r.f for r in df.select(split_fields(F.col("line")).alias("f")).collect()]
    assert got == [M.split(t) for t in lines]


def test_split_fields_marks_malformed_lines(spark):
    df = spark.createDataFrame([('a,"b',), ('a"b,c',)], "line string")
    assert [r.f for r in df.select(split_fields(F.col("line")).alias("f")).collect()] == [None, None]


def _check_load(spark, rows, df):
    for table, kinds in ((warehouse_load.ORDERS, M.ORDER_KINDS), (warehouse_load.CLIENTS, M.CLIENT_KINDS),
                         (warehouse_load.ITEMS, M.ITEM_KINDS)):
        model = M.validate(rows, table.folder, kinds)
        checked = warehouse_load.validate(df, table)
        loaded = {
            (r.file_path, r.line_no): tuple(r)[2:]
            for r in warehouse_load.loaded_rows(checked, table).collect()
        }
        rejected = {(r.file_path, r.line_no) for r in warehouse_load.rejected_rows(checked, table).collect()}
        assert set(loaded) == {k for k, (ok, _) in model.items() if ok}
        assert rejected == {k for k, (ok, _) in model.items() if not ok}
        for key, values in loaded.items():
            assert values == model[key][1], key


def test_validation_on_odd_lines(spark):
    rows, df = odd_lines(spark)
    _check_load(spark, rows, df)
    loaded = {r.line_no for r in warehouse_load.loaded_rows(
        warehouse_load.validate(df, warehouse_load.ORDERS), warehouse_load.ORDERS).collect()}
    assert loaded == {2, 3, 4, 5, 6, 7, 16, 21}


def test_validation_matches_model_on_landed_files(spark, tables):
    df = read_input(spark, tables, "csv_landing")
    rows = [tuple(r) for r in df.collect()]
    _check_load(spark, rows, df)


def test_mixed_timestamps_match_model(spark, tables):
    df = read_input(spark, tables, "csv_landing")
    rows = [tuple(r) for r in df.collect()]
    expected = []
    for path, no, _, fields, _ in M.data_lines([r for r in rows if r[0].startswith("warehouse/fct_order/")]):
        if len(fields) == 8:
            raw = fields[3]
            parsed = M.timestamp(raw) if raw else None
            expected.append((path, no, raw, parsed, raw != "" and parsed is None))
    assert rows_of(warehouse_load.parse_mixed_timestamps(spark, tables)) == sorted(expected, key=repr)


def test_bulk_load_is_restartable_and_exactly_once(spark):
    from lakemart.session import Workspace

    rows, df = odd_lines(spark)
    ws = Workspace.create(spark, "test-load")
    loader = warehouse_load.WarehouseLoader(spark, ws.database, ws.path("wh"))
    assert loader.load(df) is not None
    first = loader.table("fct_order").count()
    assert loader.load(df) is None
    assert loader.table("fct_order").count() == first
    more = spark.createDataFrame(
        [("warehouse/fct_order/c.csv", 1, ODD_ORDERS[0]), ("warehouse/fct_order/c.csv", 2, ODD_ORDERS[1])],
        "file_path string, line_no int, line string",
    )
    loader.load(df.unionByName(more))
    assert loader.table("fct_order").count() == first + 1
    assert loader.table("load_rejects").where("table_name = 'dim_client'").count() == 2
    runs = sorted(tuple(r) for r in loader.run_report().drop("loaded_at").collect())
    assert [r[:2] for r in runs] == [(1, df.select("file_path").distinct().count()), (2, 1)]
    assert runs[1][2:] == (1, 0)


def test_rejects_name_the_reason(spark):
    _, df = odd_lines(spark)
    reasons = {r.line_no: r.reason for r in warehouse_load.reject_lines(df).collect()
               if r.table_name == "fct_order"}
    assert "order_ts" in reasons[8]
    assert "client_id" in reasons[9]
    assert "fields" in reasons[13]


def _model_types(values):
    for t in ("BIGINT", "DOUBLE", "TIMESTAMP", "DATE"):
        if values and all(_fits(t, v) for v in values):
            return t
    return "STRING"


def _fits(t, v):
    import re

    if t == "BIGINT":
        return M.integer(v) is not None
    if t == "DOUBLE":
        return re.fullmatch(r"-?([0-9]+(\.[0-9]+)?|\.[0-9]+)", v) is not None
    if t == "TIMESTAMP":
        return re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", v) is not None and M._strptime(
            v, "%Y-%m-%d %H:%M:%S") is not None
    return re.fullmatch(r"\d{4}-\d{2}-\d{2}", v) is not None and M._strptime(v, "%Y-%m-%d") is not None


def crawl_model(rows):
    files = M.files_of(rows)
    order, values = defaultdict(list), defaultdict(list)
    for path in sorted(files):
        table = path.rsplit("/", 2)[-2]
        for name in M.split(M.clean(files[path][0][1])):
            if name not in order[table]:
                order[table].append(name)
    for path, _, _, fields, header in M.data_lines(rows):
        if len(fields) == len(header):
            table = path.rsplit("/", 2)[-2]
            for name, v in zip(header, fields):
                if v != "":
                    values[(table, name)].append(v)
    return sorted(
        (table, name, pos, _model_types(values[(table, name)]))
        for table, names in order.items()
        for pos, name in enumerate(names, start=1)
    )


def test_crawl_matches_model(spark, tables):
    df = read_input(spark, tables, "csv_landing")
    rows = [tuple(r) for r in df.collect()]
    got = sorted(tuple(r)[:4] for r in landing.crawl(df).collect())
    assert got == crawl_model(rows)


def test_crawl_job_registers_tables(spark, sf001):
    schema = lake_jobs.lake_crawl_schema(spark, sf001).collect()
    assert {r.table_name for r in schema} == {"fct_order", "dim_client", "dim_item", "dim_customers"}
    database = [d.name for d in spark.catalog.listDatabases() if d.name.startswith("lm_crawl_")]
    tables = {t.name for db in database for t in spark.catalog.listTables(db)}
    assert {"fct_order", "dim_client", "dim_item", "dim_customers"} <= tables


def test_schema_drift_and_country_counts_match_model(spark, sf001):
    df = read_input(spark, sf001, "csv_landing")
    rows = [tuple(r) for r in df.collect()]
    customers = [r for r in rows if r[0].startswith("bl_dm/dim_customers/")]
    expected_cols = dict(lake_jobs.EXPECTED_CUSTOMER_COLUMNS)
    want = []
    for path, lines in M.files_of(customers).items():
        header = M.split(M.clean(lines[0][1]))
        per_file = [r for r in customers if r[0] == path]
        types = {t[1]: t[3] for t in crawl_model(per_file)}
        for name in header:
            if name not in expected_cols:
                want.append((path, name, "added", None, types[name]))
            elif types[name] != expected_cols[name]:
                want.append((path, name, "retyped", expected_cols[name], types[name]))
        for name, t in expected_cols.items():
            if name not in header:
                want.append((path, name, "missing", t, None))
    assert rows_of(lake_jobs.dq_schema_drift(spark, sf001)) == sorted(want, key=repr)

    counts = Counter()
    for _, _, _, fields, header in M.data_lines(customers):
        if len(fields) == len(header) and "country" in header:
            counts[fields[header.index("country")] or None] += 1
    got = lake_jobs.customers_by_country(spark, sf001).collect()
    assert len(got) == min(50, len(counts))
    for r in got:
        assert counts[r.country] == r.customer_count


def test_inventory_counts_bytes(spark):
    rows, df = odd_lines(spark)
    got = {r.folder: (r.files, r.lines, r.bytes) for r in landing.inventory(df).collect()}
    size = sum(len(line.encode()) + 1 for path, _, line in rows if path.startswith("warehouse/fct_order"))
    assert got["warehouse/fct_order"] == (1, len(ODD_ORDERS), size)


def test_lines_round_trip_through_files(spark):
    from lakemart.session import Workspace

    rows, df = odd_lines(spark)
    ws = Workspace.create(spark, "test-lines")
    root = ws.path("lake")
    landing.land_lines(df, root)
    back = landing.read_landed_lines(spark, root)
    assert rows_of(back) == sorted(rows, key=repr)


def test_large_file_is_written_and_read_in_parallel_with_exact_line_numbers(spark):
    from lakemart.session import Workspace

    # Made-up file of many lines, some ending in a carriage return, some blank.
    n = 60000
    big = spark.range(n).select(
        F.lit("warehouse/fct_order/big.csv").alias("file_path"),
        (F.col("id") + 1).cast("int").alias("line_no"),
        F.when(F.col("id") % 11 == 0, F.lit(""))
        .otherwise(F.concat(F.lit("x,"), F.col("id").cast("string"), F.when(F.col("id") % 7 == 0, F.lit("\r")).otherwise(F.lit(""))))
        .alias("line"),
    )
    ws = Workspace.create(spark, "test-bigfile")
    root = ws.path("lake")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        landing.land_lines(big.repartition(5), root)
        back = landing.read_landed_lines(spark, root)
        assert back.rdd.getNumPartitions() > 4
        assert back.exceptAll(big).isEmpty() and big.exceptAll(back).isEmpty()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    parts = [f for f in spark.read.text(f"{root}/warehouse/fct_order").inputFiles() if "big.csv" in f]
    assert len(parts) > 1


@pytest.mark.parametrize("text", ["2025-02-29 00:00:00", "2024-13-01 00:00:00", "20250230", "13/1/2025"])
def test_impossible_instants_are_rejected(spark, text):
    from lakemart.functions.dates import parse_timestamp

    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_timestamp(F.col("t"))).first()[0] is None


def test_valid_instants_read_in_utc(spark):
    from lakemart.functions.dates import parse_timestamp

    df = spark.createDataFrame([("2024-02-29T23:59:59.5",), ("7/4/2025 09:30",)], "t string")
    got = [r[0] for r in df.select(parse_timestamp(F.col("t"))).collect()]
    assert got == [dt.datetime(2024, 2, 29, 23, 59, 59, 500000), dt.datetime(2025, 7, 4, 9, 30)]


def test_bulk_load_summary_matches_model(spark, sf001):
    df = read_input(spark, sf001, "csv_landing")
    rows = [tuple(r) for r in df.collect()]
    got = {r.table_name: (r.files, r.loaded_rows, r.rejected_lines)
           for r in warehouse_load.bulk_load_summary(spark, sf001).collect()}
    for table, kinds in ((warehouse_load.ORDERS, M.ORDER_KINDS), (warehouse_load.CLIENTS, M.CLIENT_KINDS),
                         (warehouse_load.ITEMS, M.ITEM_KINDS)):
        model = M.validate(rows, table.folder, kinds)
        files = {r[0] for r in rows if r[0].startswith(table.folder + "/")}
        ok = sum(1 for good, _ in model.values() if good)
        assert got[table.name] == (len(files), ok, len(model) - ok)
