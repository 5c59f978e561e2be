"""People table: constraint checks, upserts, serial ids, the adults view and
age-change requests with their verified application."""

from __future__ import annotations

import datetime as dt
import json
import re

from lakemart.operators.quality import verdict
from lakemart.session import Workspace
from lakemart.sources import catalog

PEOPLE_SCHEMA = "person_id bigint, full_name string, age int, city string, created_at timestamp"
CALL_SCHEMA = "call_id bigint, called_at timestamp, person_id bigint, full_name string, age int, city string"
T0 = dt.datetime(2024, 1, 1)


def people_df(spark):
    return spark.createDataFrame(
        [(1, "Ann", 36, "Oslo", T0), (2, "Bo", 41, "Rome", T0), (3, "Cy", 85, None, T0)], PEOPLE_SCHEMA
    )


def call(i, pid, name, age, city, minute=0):
    return (i, T0 + dt.timedelta(minutes=minute), pid, name, age, city)


def test_replacing_a_table_starts_empty(spark):
    ws = Workspace.create(spark, "test-replace")
    table = ws.table("t")
    first = spark.createDataFrame([(1,)], "a int")
    catalog.create_table(spark, table, first.schema, ws.fresh_path("t"))
    catalog.append(spark, table, first)
    catalog.create_table(spark, table, first.schema, ws.fresh_path("t"))
    assert spark.table(table).count() == 1
    wider = spark.createDataFrame([], "a int, b string").schema
    catalog.create_table(spark, table, wider, ws.fresh_path("t"), replace=True)
    assert spark.table(table).columns == ["a", "b"] and spark.table(table).isEmpty()


def model_int(value, bits):
    """What an integer constructor gives for a parsed JSON value, or None."""
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, int):
        out = value
    elif isinstance(value, float):
        out = int(value)
    elif isinstance(value, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", value):
        out = int(value)
    else:
        return None
    return out if -(2 ** (bits - 1)) <= out < 2 ** (bits - 1) else None


# Request bodies made up for the test: fractions, padded text, explicit nulls,
# booleans, non-objects and broken JSON.
ODD_BODIES = [
    '{"table_name": "lake_db.people_ice", "target_id": 5, "new_age": 45.9}',
    '{"target_id": " 7 ", "new_age": "-3"}',
    '{"target_id": null}',
    '{"table_name": null}',
    '{"new_age": true}',
    '{"new_age": "45.9"}',
    '{"new_age": 99999999999}',
    '{"target_id": -12.7}',
    "{}",
    "[1, 2]",
    '{"target_id": 5',
    '"text"',
]


def test_verdict_combinations(spark):
    results = spark.createDataFrame(
        [(1, "OK", "SUCCESS"), (2, "OK", "FAIL"), (3, "ERROR", "SUCCESS"), (4, None, "SUCCESS"),
         (5, "OK", None), (6, "ok", "SUCCESS")],
        "request_id bigint, first_status string, final_status string",
    )
    got = {r.run_id: (r.verdict, r.cause) for r in verdict(results, "request_id", "first_status", "final_status").collect()}
    assert got == {
        1: ("Success", None),
        2: ("Fail", "final_status_not_success"),
        3: ("Fail", "first_status_not_ok"),
        4: ("Fail", "first_status_not_ok"),
        5: ("Fail", "final_status_not_success"),
        6: ("Fail", "first_status_not_ok"),
    }
