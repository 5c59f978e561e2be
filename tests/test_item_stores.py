"""Item stores changed batch by batch."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakemart.plans.item_stores import ItemStores
from lakemart.plans.layout import physical_plan
from lakemart.session import Workspace
from lakemart.sources import catalog
from lakemart.sources.items import number_at_least

SCHEMA = "request_id long, file_name string, sent_at timestamp, op string, body string"


def put(key, **attributes):
    item = {k: {"S": v} for k, v in attributes.items()}
    return {"PutRequest": {"Item": item | ({"customer_id": {"S": key}} if key else {})}}


def delete(key):
    return {"DeleteRequest": {"Key": {"customer_id": {"S": key}}}}


def requests_of(spark, rows):
    """Made-up batch-write requests: (request id, table, entries)."""
    return spark.createDataFrame(
        [(i, f"f{i}.json", None, "batch_write", json.dumps({t: e})) for i, t, e in rows], SCHEMA
    )


ROWS = [
    (1, "profile_store", [put("1", city="A"), put("01", city="B"), put(None, city="C")]),
    (2, "profile_archive", [put("1", city="D")]),
    (3, "profile_store", [delete("01"), delete("absent"), put("1", name="N")]),
    (4, "profile_store", [put("2", city="E"), delete("2"), put("2", city="F")]),
]


def state(stores):
    rows = stores.table().collect()
    return {(r.table_name, r.customer_id): (sorted(r.item), r.request_id) for r in rows}


def test_batches_equal_one_load_and_repeat_safely(spark):
    whole = ItemStores(spark, Workspace.create(spark, "stores"), 4)
    rejects = whole.apply(requests_of(spark, ROWS))
    assert [r.reason for r in rejects.collect()] == ["entry without a key"]
    parts = ItemStores(spark, Workspace.create(spark, "stores"), 4)
    for batch in (ROWS[:2], ROWS[2:3], ROWS[3:], ROWS[3:]):
        parts.apply(requests_of(spark, batch))
    assert state(parts) == state(whole) == {
        ("profile_store", "1"): (["customer_id", "name"], 3),
        ("profile_store", "2"): (["city", "customer_id"], 4),
        ("profile_archive", "1"): (["city", "customer_id"], 2),
    }


def test_failed_batch_keeps_the_stores(spark, monkeypatch):
    stores = ItemStores(spark, Workspace.create(spark, "stores"), 4)
    stores.apply(requests_of(spark, ROWS[:2]))
    before = state(stores)

    def fail(*args):
        raise OSError("made-up failure before the switch")

    monkeypatch.setattr(catalog, "switch_partition", fail)
    with pytest.raises(OSError):
        stores.apply(requests_of(spark, ROWS[2:]))
    assert state(stores) == before


def files_of(stores):
    return set(stores.items.changes().inputFiles())


def test_a_small_batch_leaves_all_other_files_alone(spark):
    stores = ItemStores(spark, Workspace.create(spark, "stores"), 4)
    stores.apply(requests_of(spark, [(1, "profile_store", [put(str(i), city="A") for i in range(40)])]))
    before = files_of(stores)
    stores.apply(requests_of(spark, [(2, "profile_store", [put("7", city="B")])]))
    assert before < files_of(stores) and len(files_of(stores)) == len(before) + 1
    # The newest change per key is found bucket by bucket, and a lookup reads one bucket.
    assert "Exchange" not in physical_plan(stores.table())
    assert "SelectedBucketsCount: 1 out of 4" in physical_plan(stores.table().where("customer_id = '7'"))
    assert stores.table().where("customer_id = '7'").first().item["city"]["S"] == "B"


def test_merged_batches_give_the_same_stores(spark):
    stores = ItemStores(spark, Workspace.create(spark, "stores"), 4)
    for row in ROWS:
        stores.apply(requests_of(spark, [row]))
    before, files = state(stores), files_of(stores)
    stores.merge()
    assert state(stores) == before and not files & files_of(stores)
    # A put from before a deletion doesn't bring its key back.
    stores.apply(requests_of(spark, ROWS[:1]))
    assert state(stores) == before


def test_numbers_compare_exactly(spark):
    texts = {
        "1e30": 1, "25": 1, "25.0000000000000000000000000000000000000001": 1, "250E-1": 1, "+0025.": 1, "1e99999999": 1,
        "24.9": 0, "24.99999999999999999999999999999999999999999": 0, "-1e40": 0, "0": 0, "2.5": 0, "0.00025e4": 0, "": 0,
        "x": 0, "NaN": 0, "Infinity": 0, "30d": 0, "30f": 0, "0x99": 0, ".": 0, "1e": 0, None: 0,
    }
    df = spark.createDataFrame([(t,) for t in texts], "n string")
    assert {r[0]: r[1] for r in df.select("n", number_at_least(F.col("n"), 25)).collect()} == {t: bool(v) for t, v in texts.items()}
    values = ["-3", "-2.50", "-2.5000001", "-0.0", "0", "1e-9", "-1e-9", "2.5", "2.49", "-25e-1", "1000"]
    numbers = spark.createDataFrame([(t,) for t in values], "n string")
    for least in ("-2.5", "0", "2.5", "-1e3"):
        got = {r[0] for r in numbers.where(number_at_least(F.col("n"), least)).collect()}
        assert got == {t for t in values if Decimal(t) >= Decimal(least)}, least
