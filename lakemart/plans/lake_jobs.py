"""Lake jobs: land, inventory and crawl files; export facts by month or day;
query and reconcile the exported copy; check landed customer files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from lakemart.functions.text import diff_status
from lakemart.operators.topk import top_k
from lakemart.session import Workspace
from lakemart.sources import catalog
from lakemart.sources.lake import (
    attach_external,
    export_by_day,
    export_by_month,
    land_table,
    read_landed,
    scan_months,
)
from lakemart.sources.landing import (
    column_values,
    crawl,
    data_lines,
    header_columns,
    headers,
    infer_types,
    inventory,
    store_headers,
    table_of,
    under,
)
from lakemart.sources.tables import read_input

CUSTOMER_FOLDER = "bl_dm/dim_customers"

CUSTOMER_COLUMNS = ["customer_id", "customer_name", "country", "segment", "email"]

# Where a crawled table's row came from.
FILE_COLUMN, LINE_COLUMN = "_file_path", "_line_no"

# The columns and types a landed customer file is expected to have.
EXPECTED_CUSTOMER_COLUMNS = [
    ("customer_id", "BIGINT"),
    ("customer_name", "STRING"),
    ("country", "STRING"),
    ("segment", "STRING"),
]


def text_table(table: str) -> str:
    """The catalog table that holds a crawled table's fields as text."""
    return f"{table}__text"


def register_crawled(
    spark: SparkSession, database: str, root: str, lines: DataFrame, schema_rows: list, first_lines: DataFrame | None = None
) -> list[str]:
    """Register one catalog table per crawled folder with the inferred columns.

    ``schema_rows`` are those of ``crawl``. A field belongs to the column that its own
    file's header names at that place, so files may order their columns differently, lack
    some or have more. The fields are stored below ``root`` as text, with their file and line
    number (``text_table``, null for an empty field); the table itself is a view over them
    with converted types, null where a value doesn't convert. Lines with another number of
    fields than their header are left out. Names that differ only in case can't share a
    table, so a later one takes its position as a suffix.
    """
    tables: dict[str, list] = {}
    for row in schema_rows:
        tables.setdefault(row.table_name, []).append(row)
    names = []
    for table, cols in sorted(tables.items()):
        cols = sorted(cols, key=lambda r: r.position)
        folders = sorted({f for c in cols for f in c.folders})
        here = reduce(Column.__or__, [under(F.col("file_path"), f) for f in folders])
        mine = lines.where(here & (table_of(F.col("file_path")) == table))
        rows = data_lines(mine, first_lines).where(F.col("n_fields") == F.size("header_fields"))
        columns = _distinct_names([c.column_name for c in cols])
        cells = [
            F.nullif(F.get("fields", F.array_position("header_fields", c.column_name).cast("int") - 1), F.lit("")).alias(name)
            for c, name in zip(cols, columns, strict=True)
        ]
        place = [F.col("file_path").alias(FILE_COLUMN), F.col("line_no").cast("int").alias(LINE_COLUMN)]
        stored = rows.select(*place, *cells)
        path, name = f"{root.rstrip('/')}/{table}", f"{database}.{table}"
        stored.write.mode("errorifexists").parquet(path)
        catalog.create_table(spark, text_table(name), stored.schema, path)
        values = ", ".join(
            f"try_cast({catalog.quoted(n)} AS {c.data_type}) AS {catalog.quoted(n)}" for c, n in zip(cols, columns, strict=True)
        )
        view, text = ('.'.join(map(catalog.quoted, n.split("."))) for n in (name, text_table(name)))
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {values} FROM {text}")
        names.append(name)
    return names


def _distinct_names(names: list[str]) -> list[str]:
    """The names, those taken before in any case with their position added."""
    taken, result = {FILE_COLUMN, LINE_COLUMN}, []
    for position, name in enumerate(names, 1):
        chosen = name or f"column_{position}"
        while chosen.lower() in taken:
            chosen = f"{chosen}_{position}"
        taken.add(chosen.lower())
        result.append(chosen)
    return result


def crawl_landed(spark: SparkSession, ws: Workspace, lines: DataFrame) -> list:
    """Infer and register one table per folder of landed files; returns the rows of ``crawl``.

    The rows, one per table column, are bounded by the width of the tables.
    """
    first_lines = store_headers(headers(lines), ws.fresh_path("headers"))
    found = crawl(lines, first_lines).collect()
    register_crawled(spark, ws.database, ws.fresh_path("crawled"), lines, found, first_lines)
    return found


def landed_customers(spark: SparkSession, ws: Workspace, lines: DataFrame) -> DataFrame:
    """The landed customer files as one table: file, line number and five columns as text.

    A column that no file has is null everywhere.
    """
    mine = lines.where(under(F.col("file_path"), CUSTOMER_FOLDER))
    found = crawl_landed(spark, ws, mine)
    if not found:
        return spark.createDataFrame([], f"file_path string, line_no int, {', '.join(c + ' string' for c in CUSTOMER_COLUMNS)}")
    parts = []
    for table in sorted({r.table_name for r in found}):
        cols = [r.column_name for r in sorted(found, key=lambda r: r.position) if r.table_name == table]
        names = dict(zip(cols, _distinct_names(cols), strict=True))
        columns = [(F.col(catalog.quoted(names[c])) if c in names else F.lit(None).cast("string")).alias(c) for c in CUSTOMER_COLUMNS]
        rows = spark.table(text_table(ws.table(table)))
        parts.append(rows.select(F.col(FILE_COLUMN).alias("file_path"), F.col(LINE_COLUMN).alias("line_no"), *columns))
    return reduce(DataFrame.unionByName, parts)


def schema_drift(
    lines: DataFrame, folder: str, expected: list[tuple[str, str]], first_lines: DataFrame | None = None
) -> DataFrame:
    """Added, missing and retyped columns per landed file below ``folder``.

    A file's header is its first line; a present column's type is inferred
    from that file alone. Files matching ``expected`` exactly have no rows.
    """
    mine = lines.where(under(F.col("file_path"), folder))
    mine_first = (headers(lines) if first_lines is None else first_lines).where(under(F.col("file_path"), folder))
    landed = header_columns(mine_first).select("file_path", "column_name")
    types = infer_types(column_values(mine, first_lines), ["file_path", "column_name"])
    landed = landed.join(types, ["file_path", "column_name"], "left").select(
        "file_path",
        "column_name",
        F.coalesce(F.col("data_type"), F.lit("STRING")).alias("landed_type"),
    )
    wanted = F.array(*[F.struct(F.lit(c).alias("c"), F.lit(t).alias("t")) for c, t in expected])
    expect = mine_first.select("file_path", F.explode(wanted).alias("e")).select(
        "file_path", F.col("e.c").alias("column_name"), F.col("e.t").alias("expected_type")
    )
    both = landed.join(expect, ["file_path", "column_name"], "full_outer")
    change = (
        F.when(F.col("expected_type").isNull(), F.lit("added"))
        .when(F.col("landed_type").isNull(), F.lit("missing"))
        .when(F.col("landed_type") != F.col("expected_type"), F.lit("retyped"))
    )
    return both.select(
        "file_path", "column_name", change.alias("change"), "expected_type", "landed_type"
    ).where(F.col("change").isNotNull())


def count_by_country(
    lines: DataFrame, folder: str = CUSTOMER_FOLDER, n: int = 50, first_lines: DataFrame | None = None
) -> DataFrame:
    """Landed customers per country (the field under the header name ``country``),
    largest first, at most ``n`` countries."""
    rows = data_lines(lines.where(under(F.col("file_path"), folder)), first_lines)
    rows = rows.where(F.col("n_fields") == F.size("header_fields"))
    position = F.array_position(F.col("header_fields"), "country")
    country = F.nullif(F.get(F.col("fields"), position - 1), F.lit(""))
    counts = (
        rows.where(position > 0)
        .groupBy(country.alias("country"))
        .agg(F.count(F.lit(1)).alias("customer_count"))
    )
    return top_k(counts, [F.col("customer_count").desc()], n, [F.col("country").asc_nulls_first()])


def reconcile(internal: DataFrame, external: DataFrame) -> DataFrame:
    """Row counts of two tables side by side with their difference and a status.

    Both counts come from one aggregation over the two tables' rows, tagged
    by side, so the two scans run in one job without any join.
    """
    tagged = internal.select(F.lit(True).alias("_internal")).unionByName(
        external.select(F.lit(False).alias("_internal"))
    )
    counts = tagged.agg(
        F.count_if(F.col("_internal")).alias("internal_rows"),
        F.count_if(~F.col("_internal")).alias("external_rows"),
    )
    return counts.select(
        "internal_rows",
        "external_rows",
        (F.col("internal_rows") - F.col("external_rows")).alias("diff"),
        diff_status(F.col("internal_rows"), F.col("external_rows")).alias("status"),
    )


def month_summary(rows: DataFrame) -> DataFrame:
    return rows.groupBy("sale_month").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("net_amount").cast("decimal(24,2)").alias("net_total"),
    )


def _export_facts(spark: SparkSession, base: str, ws: Workspace) -> tuple[DataFrame, str]:
    facts = read_input(spark, base, "order_lines")
    path = ws.path("lake", "fct_order_by_month")
    export_by_month(facts, path, "order_ts")
    table = ws.table("ext_fct_order_partitioned")
    schema = StructType(facts.schema.fields + [StructField("sale_month", StringType())])
    attach_external(spark, table, path, schema, ["sale_month"])
    return facts, table


# Jobs over the input tables under ``base``.


def lake_land_table(spark: SparkSession, base: str) -> DataFrame:
    """Land the client dimension as headed CSV in the lake and read it back."""
    clients = read_input(spark, base, "client_dim")
    ws = Workspace.create(spark, "land")
    path = land_table(clients, ws.path("lake"), "lake_db", "bl_dm", "client_dim")
    return read_landed(spark, path, clients.schema)


def lake_file_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Files, lines and bytes per landed folder."""
    return inventory(read_input(spark, base, "csv_landing"))


def lake_crawl_schema(spark: SparkSession, base: str) -> DataFrame:
    """Infer one table per folder of landed CSV files and register it in the catalog."""
    found = crawl_landed(spark, Workspace.create(spark, "crawl"), read_input(spark, base, "csv_landing"))
    return spark.createDataFrame(
        [(r.table_name, r.column_name, r.position, r.data_type) for r in found],
        "table_name string, column_name string, position int, data_type string",
    )


def lake_customers(spark: SparkSession, base: str) -> DataFrame:
    """The landed customer files as one crawled table, each value in its own column."""
    return landed_customers(spark, Workspace.create(spark, "customers"), read_input(spark, base, "csv_landing"))


def _customer_lines(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Lines of the landed customer files, and the files' stored headers."""
    lines = read_input(spark, base, "csv_landing").where(under(F.col("file_path"), CUSTOMER_FOLDER))
    return lines, store_headers(headers(lines), Workspace.create(spark, "headers").path("headers"))


def dq_schema_drift(spark: SparkSession, base: str) -> DataFrame:
    """Added, missing and retyped columns of each landed customer file."""
    lines, first_lines = _customer_lines(spark, base)
    return schema_drift(lines, CUSTOMER_FOLDER, EXPECTED_CUSTOMER_COLUMNS, first_lines)


def customers_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Landed customers per country, the fifty largest countries."""
    lines, first_lines = _customer_lines(spark, base)
    return count_by_country(lines, first_lines=first_lines)


def export_by_day_job(spark: SparkSession, base: str) -> DataFrame:
    """Export host metric samples in day folders and read them back."""
    samples = read_input(spark, base, "cpu_samples")
    ws = Workspace.create(spark, "byday")
    path = ws.path("lake", "cpu_samples_by_day")
    export_by_day(samples, path, "ts")
    schema = StructType(samples.schema.fields + [StructField("dt", DateType())])
    return spark.read.schema(schema).parquet(path)


def fact_export_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Export the facts in month folders, expose them as an external table, read it."""
    ws = Workspace.create(spark, "bymonth")
    _, table = _export_facts(spark, base, ws)
    return spark.table(table)


def exported_months_scan(
    spark: SparkSession, base: str, months: tuple[str, ...] = ("2025-01", "2025-02", "2025-03")
) -> DataFrame:
    """Per-month summary of the exported facts, reading only the requested months."""
    ws = Workspace.create(spark, "scan")
    _, table = _export_facts(spark, base, ws)
    return month_summary(scan_months(spark, table, list(months)))


def fact_reconcile_counts(spark: SparkSession, base: str) -> DataFrame:
    """Compare row counts of the facts and their exported copy."""
    ws = Workspace.create(spark, "reconcile")
    facts, table = _export_facts(spark, base, ws)
    return reconcile(facts, spark.table(table))


FACT_RECONCILE_COUNTS_SQL = """
SELECT COUNT(*) AS internal_rows, COUNT(*) AS external_rows, CAST(0 AS BIGINT) AS diff,
       'SUCCESS' AS status
FROM order_lines
"""

LAKE_FILE_INVENTORY_SQL = """
SELECT regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder,
       COUNT(DISTINCT file_path) AS files,
       COUNT(*) AS lines,
       CAST(SUM(octet_length(encode(line)) + 1) AS BIGINT) AS bytes
FROM csv_landing
GROUP BY 1
"""

EXPORTED_MONTHS_SCAN_SQL = """
SELECT strftime(order_ts AT TIME ZONE 'UTC', '%Y-%m') AS sale_month,
       COUNT(*) AS line_count,
       COUNT(DISTINCT order_id) AS order_count,
       CAST(SUM(net_amount) AS DECIMAL(24,2)) AS net_total
FROM order_lines
WHERE strftime(order_ts AT TIME ZONE 'UTC', '%Y-%m') IN ('2025-01', '2025-02', '2025-03')
GROUP BY 1
"""

FACT_EXPORT_BY_MONTH_SQL = """
SELECT *, strftime(order_ts AT TIME ZONE 'UTC', '%Y-%m') AS sale_month FROM order_lines
"""

EXPORT_BY_DAY_SQL = """
SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS dt FROM cpu_samples
"""

LAKE_LAND_TABLE_SQL = """
SELECT client_id,
       NULLIF(client_name, '') AS client_name,
       NULLIF(client_city, '') AS client_city,
       NULLIF(client_segment, '') AS client_segment,
       signup_date
FROM client_dim
"""
