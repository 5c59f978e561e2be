"""Crawled tables whose files have different headers."""

from __future__ import annotations

import csv_model as M
from conftest import rows_of

from lakemart.plans import lake_jobs
from lakemart.session import Workspace
from lakemart.sources.tables import read_input

LINES = "file_path string, line_no int, line string"
CUSTOMERS = ["customer_id", "customer_name", "country", "segment", "email"]


def lines_of(spark, files):
    rows = [(path, i, line) for path, lines in files.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, LINES)


def test_every_value_lands_in_its_own_column(spark):
    ws = Workspace.create(spark, "own-columns")
    files = {
        "db/s/t/a.csv": ["id,name", "1,one", "2,two"],
        "db/s/t/b.csv": ["name,id", "three,3", "name,id", "four,4\r"],
        "db/s/t/c.csv": ["id,city,name", '5,"Å, x",five', "6,only"],
        "db/s/t/d.csv": ["city", "Oslo", ""],
        "db/s/other/a.csv": ["id", "9"],
    }
    found = lake_jobs.crawl_landed(spark, ws, lines_of(spark, files))
    assert sorted((r.table_name, r.column_name, r.position, r.data_type) for r in found) == [
        ("other", "id", 1, "BIGINT"), ("t", "city", 3, "STRING"), ("t", "id", 1, "BIGINT"), ("t", "name", 2, "STRING"),
    ]
    assert rows_of(spark.table(ws.table("t"))) == sorted(
        [(1, "one", None), (2, "two", None), (3, "three", None), (4, "four", None), (5, "five", "Å, x"), (None, None, "Oslo")], key=repr
    )
    assert rows_of(spark.table(ws.table("other"))) == [(9,)]


def test_odd_header_names(spark):
    ws = Workspace.create(spark, "odd-names")
    files = {"x/t/a.csv": ["Id,id,id,,a `b`", "1,2,3,4,5"], "x/t/b.csv": ["_line_no,id", "6,7"]}
    lake_jobs.crawl_landed(spark, ws, lines_of(spark, files))
    table = spark.table(ws.table("t"))
    assert table.columns == ["Id", "id_2", "column_3", "a `b`", "_line_no_5"]
    assert rows_of(table) == sorted([(1, 2, 4, 5, None), (None, 7, None, None, 6)], key=repr)


def test_customers_match_a_plain_reading(spark, tables):
    rows = [tuple(r) for r in read_input(spark, tables, "csv_landing").collect()]
    mine = [r for r in rows if r[0].startswith("bl_dm/dim_customers/")]
    expected = []
    for path, no, _, fields, header in M.data_lines(mine):
        if fields is not None and len(fields) == len(header):
            values = [fields[header.index(c)] if c in header else "" for c in CUSTOMERS]
            expected.append((path, no, *[v or None for v in values]))
    assert rows_of(lake_jobs.lake_customers(spark, tables)) == sorted(expected, key=repr)


def test_customers_without_files_or_columns(spark):
    ws = Workspace.create(spark, "no-customers")
    files = {"warehouse/x/a.csv": ["customer_id", "1"], "bl_dm/dim_customers/a.csv": ["country,customer_id,country", "NO,,SE"]}
    got = lake_jobs.landed_customers(spark, ws, lines_of(spark, files))
    assert rows_of(got) == [("bl_dm/dim_customers/a.csv", 2, None, None, "NO", None, None)]
    none = lake_jobs.landed_customers(spark, Workspace.create(spark, "none"), lines_of(spark, files).limit(0))
    assert none.collect() == [] and none.columns == got.columns
