"""Keyed profile store: the put/get/scan/delete/count lifecycle and the store
built from request files, checked against a plain-Python replay."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from lakemart.plans import profiles as PR
from lakemart.session import Workspace
from lakemart.sources.items import final_items, requested_keys, write_entries

REQUEST_SCHEMA = "request_id bigint, file_name string, sent_at timestamp, op string, body string"

# Made-up customers: ids "1".."20", ages 20..26, twenty different cities.
CITIES = [f"City{i:02d}" for i in range(1, 21)]


def item(cid, age, city, age_tag="N"):
    out = {"customer_id": {"S": str(cid)}, "customer_name": {"S": f"Name {cid}"}, "age": {age_tag: str(age)}}
    if city is not None:
        out["city"] = {"S": city}
    return out


def put_body(table, items):
    return json.dumps({table: [{"PutRequest": {"Item": it}} for it in items]})


def delete_body(table, keys):
    return json.dumps({table: [{"DeleteRequest": {"Key": {"customer_id": {"S": k}}}} for k in keys]})


def get_body(table, keys):
    return json.dumps({table: {"Keys": [{"customer_id": {"S": k}} for k in keys]}})


def scenario_requests(spark):
    ages = [20, 21, 22, 25, 23, 24, 20, 26, 21, 22, 23, 24, 25, 20, 21, 22, 26, 23, 25, 24]
    items = [item(i, ages[i - 1], CITIES[i - 1]) for i in range(1, 21)]
    rows = [
        (1, "a.json", None, "batch_write", put_body("profile_store", items[:10])),
        (2, "b.json", None, "batch_write", put_body("profile_store", items[10:])),
        (3, "c.json", None, "batch_get", get_body("profile_store", ["1", "2", "3", "4", "5", "77"])),
        (4, "d.json", None, "batch_write", delete_body("profile_store", ["19", "20", "404"])),
        (5, "e.json", None, "batch_write", '{"profile_store": [{"PutRequest": '),
    ]
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def test_lifecycle(spark):
    stores = PR.ProfileStores(spark, Workspace.create(spark, "test-items"), buckets=4)
    requests = scenario_requests(spark)
    rejects = stores.load(requests.where("request_id <= 2"))
    assert rejects.count() == 0
    assert stores.store().count() == 20
    keys = requested_keys(requests, "profile_store")
    assert {r.customer_id for r in stores.batch_get(keys).collect()} == {"1", "2", "3", "4", "5"}
    assert {(r.customer_id, r.found) for r in stores.hit_miss(keys).collect()} >= {("77", False), ("1", True)}
    assert [r.customer_id for r in stores.scan(PR.city_is(F.col("item"), "City01")).collect()] == ["1"]
    assert sorted(r.customer_id for r in stores.scan(PR.age_at_least(F.col("item"), 25)).collect()) == [
        "13", "17", "19", "4", "8"]
    assert [r.customer_id for r in stores.get("1").collect()] == ["1"]
    assert stores.get("01").count() == 0
    rejects = stores.load(requests)
    assert [r.request_id for r in rejects.collect()] == [5]
    assert stores.count(PR.age_at_least(F.col("item"), 25)).first() == (18, 4)


def test_put_replaces_whole_item_and_numbers_compare_as_numbers(spark):
    rows = [
        (1, "a", None, "batch_write", put_body("profile_store", [item(1, 9, "X"), item(2, 100, "Y"), item(3, 30, "Z", "S")])),
        (2, "b", None, "batch_write", put_body("profile_store", [item(1, 40, None)])),
    ]
    entries, _ = write_entries(spark.createDataFrame(rows, REQUEST_SCHEMA))
    store = final_items(entries)
    got = {r.customer_id: r.item for r in store.collect()}
    assert "city" not in got["1"]
    matching = {r.customer_id for r in store.where(PR.age_at_least(F.col("item"), 25)).collect()}
    assert matching == {"1", "2"}


def replay(requests):
    """The store after applying batch writes in (request_id, position) order."""
    stores = {}
    for rid, _, _, op, body in sorted(requests, key=lambda r: r[0]):
        if op != "batch_write":
            continue
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        for table, entries in doc.items():
            store = stores.setdefault(table, {})
            for e in entries:
                if "PutRequest" in e:
                    key = e["PutRequest"]["Item"].get("customer_id", {}).get("S")
                    if key is not None:
                        store[key] = e["PutRequest"]["Item"]
                else:
                    key = e["DeleteRequest"]["Key"].get("customer_id", {}).get("S")
                    if key is not None:
                        store.pop(key, None)
    return stores


def _as_python(item_map):
    return {k: {t: v for t, v in (("S", tag.S), ("N", tag.N)) if v is not None} for k, tag in item_map.items()}


def test_store_matches_replay_of_request_files(spark, tables):
    frame = spark.read.parquet(f"{tables}/item_requests.parquet")
    requests = [tuple(r) for r in frame.collect()]
    expected = replay(requests)
    stores = PR.ProfileStores(spark, Workspace.create(spark, "test-replay"))
    stores.load(frame)
    for name in PR.STORE_TABLES:
        got = {r.customer_id: _as_python(r.item) for r in stores.store(name).collect()}
        assert got == expected.get(name, {})


def test_read_requests_positions_and_kinds(spark):
    entries, rejects = write_entries(scenario_requests(spark))
    rows = entries.where("request_id = 4").orderBy("position").collect()
    assert [(r.position, r.kind, r.customer_id, r.item) for r in rows] == [
        (0, "delete", "19", None), (1, "delete", "20", None), (2, "delete", "404", None)]
    assert [r.request_id for r in rejects.collect()] == [5]


def test_flatten_types(spark):
    rows = [(1, "a", None, "batch_write", json.dumps({"profile_store": [{"PutRequest": {"Item": {
        "customer_id": {"S": "7"}, "age": {"N": "30"}, "city": {"N": "5"},
        "signup_ts": {"S": "2024-03-01T10:00:00Z"}, "score": {"N": "1.5"}}}},
        {"PutRequest": {"Item": {"customer_id": {"S": "8"}, "age": {"S": "30"},
                                 "signup_ts": {"S": "01.03.2024"}}}}]}))]
    entries, _ = write_entries(spark.createDataFrame(rows, REQUEST_SCHEMA))
    got = {r.customer_id: tuple(r)[1:] for r in PR.flatten(final_items(entries)).collect()}
    import datetime as dt

    assert got["7"] == (None, 30, None, dt.datetime(2024, 3, 1, 10), 1.5)
    assert got["8"] == (None, None, None, None, None)


def test_key_lookup_reads_one_bucket(spark):
    from lakemart.plans.layout import physical_plan

    stores = PR.ProfileStores(spark, Workspace.create(spark, "test-bucket"), buckets=8)
    stores.load(scenario_requests(spark))
    plan = physical_plan(stores.get("3"))
    assert "SelectedBucketsCount: 1 out of 8" in plan


def test_city_lookup_through_index_equals_scan(spark, sf001):
    stores = PR.ProfileStores(spark, Workspace.create(spark, "test-index"))
    stores.load(spark.read.parquet(f"{sf001}/item_requests.parquet"))
    stores.city_index()
    for city in ("Varnholm", "Brakkefeld", "Nowhere"):
        via_index = sorted(r.customer_id for r in stores.lookup_by_city(city).collect())
        via_scan = sorted(r.customer_id for r in stores.scan(PR.city_is(F.col("item"), city)).collect())
        assert via_index == via_scan


def test_reads_match_replay_model(spark, tables):
    import datetime as dt
    import re
    from decimal import Decimal, InvalidOperation

    frame = spark.read.parquet(f"{tables}/item_requests.parquet")
    requests = [tuple(r) for r in frame.collect()]
    store = replay(requests).get("profile_store", {})
    stores = PR.ProfileStores(spark, Workspace.create(spark, "test-reads"))
    stores.load(frame)

    wanted = set()
    for rid, _, _, op, body in requests:
        if op != "batch_get":
            continue
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        for key in doc.get("profile_store", {}).get("Keys", []):
            if "S" in key.get("customer_id", {}):
                wanted.add((rid, key["customer_id"]["S"]))
    keys = requested_keys(frame, "profile_store")
    assert {(r.request_id, r.customer_id, r.found) for r in stores.hit_miss(keys).collect()} == {
        (rid, k, k in store) for rid, k in wanted
    }
    assert {(r.request_id, r.customer_id) for r in stores.batch_get(keys).collect()} == {
        (rid, k) for rid, k in wanted if k in store
    }

    def number(text):
        try:
            return Decimal(text)
        except (InvalidOperation, TypeError):
            return None

    def old_enough(item):
        n = number(item.get("age", {}).get("N"))
        return n is not None and n >= 25

    assert stores.count(PR.age_at_least(F.col("item"), 25)).first() == (
        len(store), sum(1 for it in store.values() if old_enough(it)))
    assert {r.customer_id for r in stores.scan(PR.city_is(F.col("item"), "Varnholm")).collect()} == {
        k for k, it in store.items() if it.get("city", {}).get("S") == "Varnholm"}

    def signup(item):
        text = item.get("signup_ts", {}).get("S")
        if text and re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z", text):
            try:
                return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ")
            except ValueError:
                return None
        return None

    in_window = {k: signup(it) for k, it in store.items()
                 if signup(it) and dt.datetime(2024, 1, 1) <= signup(it) < dt.datetime(2025, 1, 1)}
    got = {r.customer_id: r.signup_ts for r in PR.profile_signup_window(spark, tables).collect()}
    assert got == in_window
