"""Table layout: plans of distributed and replicated tables, clustering for
range skipping, compression ranking, footer encodings, table info, compaction."""

from __future__ import annotations

from decimal import Decimal

from conftest import rows_of, sql_rows
from pyspark.sql import functions as F

from lakemart.operators.topk import numbered
from lakemart.plans import layout
from lakemart.plans.layout import physical_plan
from lakemart.session import Workspace
from lakemart.sources import layout as L


def test_distributed_fact_joins_without_moving_fact_rows(spark, sf001, duck):
    wh = layout.Warehouse(spark, Workspace.create(spark, "test-dist"))
    wh.store_tuned(*layout._inputs(spark, sf001), buckets=8)
    fact = spark.table(wh.name("fct_order"))
    assert rows_of(fact) == sql_rows(duck, layout.FACT_TABLE_SQL)
    joined = fact.join(wh.dimension("dim_client"), "client_id")
    plan = physical_plan(joined)
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan
    props = L.table_properties(spark, wh.name("fct_order"))
    assert props[L.DIST_PROPERTY] == "KEY(client_id)"
    bucketed = spark.sql(f"DESCRIBE TABLE EXTENDED {wh.name('fct_order')}").collect()
    assert any(r.col_name == "Num Buckets" and r.data_type == "8" for r in bucketed)


def test_bucketed_tables_join_without_exchange(spark, sf001):
    ws = Workspace.create(spark, "test-buckets")
    fact, client, _ = layout._inputs(spark, sf001)
    L.write_distributed(fact, ws.table("f"), ws.path("f"), "client_id", 8)
    L.write_distributed(client, ws.table("c"), ws.path("c"), "client_id", 8)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = physical_plan(spark.table(ws.table("f")).join(spark.table(ws.table("c")), "client_id"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_clustered_year_read_skips_data(spark, sf001, duck):
    got = layout.layout_sort(spark, sf001)
    assert rows_of(got) == sql_rows(duck, layout.FACT_2025_SQL)
    assert "GreaterThanOrEqual(order_ts" in physical_plan(got).split("PushedFilters")[1]


def test_compression_ranks_agree_with_bytes(spark, sf001):
    rows = layout.layout_compression(spark, sf001).collect()
    assert {r.codec for r in rows} == set(layout.CODECS)
    smallest = min(r.bytes for r in rows)
    for r in rows:
        assert r.rank == 1 + sum(1 for o in rows if o.bytes < r.bytes)
        assert r.recommended == (r.bytes == smallest)
    by_codec = {r.codec: r.bytes for r in rows}
    assert by_codec["none"] == max(by_codec.values())


def test_column_info_lists_encodings(spark, sf001):
    rows = layout.layout_column_info(spark, sf001).collect()
    assert [r.column_name for r in rows][:3] == ["order_id", "client_id", "item_id"]
    types = {r.column_name: r.data_type for r in rows}
    assert types["gross_amount"] == "DECIMAL(14,2)" and types["order_ts"] == "TIMESTAMP"
    for r in rows:
        assert r.encodings and r.encodings == sorted(set(r.encodings))


def test_table_info(spark, sf001, duck):
    rows = layout.layout_table_info(spark, sf001).collect()
    assert [r.table_name for r in rows] == ["dim_client", "dim_item", "fct_order", "rpt_monthly_sales"]
    styles = {r.table_name: (r.dist_style, r.sort_key1) for r in rows}
    assert styles == {
        "dim_client": ("ALL", "client_id"),
        "dim_item": ("ALL", "item_id"),
        "fct_order": ("KEY(client_id)", "order_ts"),
        "rpt_monthly_sales": ("AUTO", "report_month"),
    }
    counts = {r.table_name: r.row_count for r in rows}
    assert counts["fct_order"] == duck.execute("SELECT COUNT(*) FROM order_lines").fetchone()[0]
    assert all(r.size_bytes > 0 for r in rows)


def test_before_after_same_results(spark, sf001):
    row = layout.layout_before_after(spark, sf001).first()
    assert row.same and row.plain_rows == row.tuned_rows > 0


def test_before_after_compares_results_of_its_first_runs(spark, sf001, monkeypatch):
    made = []
    report = layout.Warehouse.report
    monkeypatch.setattr(layout.Warehouse, "report", lambda self, year: made.append(year) or report(self, year))
    assert layout.layout_before_after(spark, sf001).first().same
    assert len(made) == 2 * (1 + 5)


def test_same_multiset_counts_repeats_and_nulls(spark):
    def rows(*values):
        return spark.createDataFrame(values, "k string, v decimal(9,2)")

    a = [("x", None), (None, None), ("x", None), ("y", Decimal("1.50"))]
    assert layout.same_multiset(rows(*a), rows(*reversed(a)))
    assert layout.same_multiset(rows(), rows())
    assert not layout.same_multiset(rows(*a), rows(*a[1:]))
    assert not layout.same_multiset(rows(*a[1:]), rows(*a))
    assert not layout.same_multiset(rows(*a), rows(*a[1:], (None, None)))


def test_compaction_keeps_rows_and_reduces_files(spark, sf001, duck):
    from lakemart.sources import catalog

    ws = Workspace.create(spark, "test-compact")
    fact, _, _ = layout._inputs(spark, sf001)
    table = ws.table("f")
    catalog.create_table(spark, table, fact.schema, ws.path("f", "loads"))
    slot = F.pmod(F.hash(*[F.col(c) for c in fact.columns]), F.lit(10))
    for i in range(10):
        fact.where(slot == i).write.insertInto(table)
    before = len(spark.table(table).inputFiles())
    L.compact(spark, table, layout.FACT_SORT, ws.fresh_path("f"), files=2)
    after = spark.table(table).inputFiles()
    assert len(after) < before
    assert rows_of(spark.table(table)) == sql_rows(duck, layout.FACT_TABLE_SQL)
    first = spark.read.parquet(after[0]).select("order_ts").collect()
    assert [r.order_ts for r in first] == sorted(r.order_ts for r in first)


def test_numbering_is_dense_over_many_partitions(spark):
    df = spark.range(0, 1000, 1, 13).withColumn("k", (F.col("id") * 7919) % 1000)
    got = numbered(df, ["k"], partitions=5).collect()
    assert [r.position for r in got] == list(range(1, 1001))
    assert [r.k for r in got] == list(range(1000))


def test_compaction_of_a_bucketed_table_keeps_its_buckets(spark, sf001, duck):
    from lakemart.sources import catalog

    ws = Workspace.create(spark, "test-compact-buckets")
    fact, _, _ = layout._inputs(spark, sf001)
    table = ws.table("f")
    L.write_distributed(fact, table, ws.path("f", "v1"), "client_id", 4, spread=3)
    before = len(spark.table(table).inputFiles())
    L.compact(spark, table, layout.FACT_SORT, ws.fresh_path("f"))
    after = spark.table(table).inputFiles()
    assert catalog.bucket_spec(spark, table)[:2] == (4, ["client_id"])
    assert len(after) <= 4 < before
    assert rows_of(spark.table(table)) == sql_rows(duck, layout.FACT_TABLE_SQL)
    # Each file holds one bucket: its client ids all hash to the file's bucket.
    for f in after:
        ids = spark.read.parquet(f).select(F.pmod(F.hash("client_id"), F.lit(4)).alias("b")).distinct()
        assert ids.count() == 1
