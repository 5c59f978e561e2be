"""Bulk load of landed warehouse CSV files into typed tables, with a quarantine.

Lines are validated column by column in the JVM. A valid line becomes one
typed row; an invalid one goes to the quarantine table with its file, line
number, text and the first reason it failed. Each line is read once per run
and written once: a table's checked lines go to one folder split by outcome,
and the table and quarantine partitions of the run point at those folders.
Loads are restartable: every run writes one new ``load_batch`` partition per
table and commits it by adding a partition to the load log last, so a rerun
skips files already committed and drops any partition a failed run left
uncommitted.
"""

from __future__ import annotations

import datetime
import re
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lakemart.functions.csv import field
from lakemart.functions.dates import parse_date, parse_timestamp
from lakemart.functions.numbers import strict_integer, strict_money
from lakemart.session import Workspace
from lakemart.sources import catalog
from lakemart.sources.landing import data_lines, headers, store_headers, table_of, under
from lakemart.sources.tables import read_input


@dataclass(frozen=True)
class CsvColumn:
    """One column of a landed CSV table: how its text converts and its type.

    ``kind`` is ``integer``, ``money``, ``timestamp``, ``date`` or ``string``;
    ``max_length`` limits text in characters.
    """

    name: str
    kind: str
    type_name: str
    max_length: int | None = None


@dataclass(frozen=True)
class CsvTable:
    """A warehouse table loaded from the CSV files of one lake folder."""

    name: str
    folder: str
    columns: tuple[CsvColumn, ...]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c.name, _spark_type(c.type_name)) for c in self.columns])


def _spark_type(type_name: str):
    from pyspark.sql.types import _parse_datatype_string

    return _parse_datatype_string(type_name)


ORDERS = CsvTable(
    "fct_order",
    "warehouse/fct_order",
    (
        CsvColumn("order_id", "integer", "bigint"),
        CsvColumn("client_id", "integer", "bigint"),
        CsvColumn("item_id", "integer", "bigint"),
        CsvColumn("order_ts", "timestamp", "timestamp"),
        CsvColumn("quantity", "integer", "int"),
        CsvColumn("gross_amount", "money", "decimal(14,2)"),
        CsvColumn("discount_amount", "money", "decimal(14,2)"),
        CsvColumn("net_amount", "money", "decimal(14,2)"),
    ),
)

CLIENTS = CsvTable(
    "dim_client",
    "warehouse/dim_client",
    (
        CsvColumn("client_id", "integer", "bigint"),
        CsvColumn("client_name", "string", "string", 120),
        CsvColumn("client_city", "string", "string", 80),
        CsvColumn("client_segment", "string", "string", 40),
        CsvColumn("signup_date", "date", "date"),
    ),
)

ITEMS = CsvTable(
    "dim_item",
    "warehouse/dim_item",
    (
        CsvColumn("item_id", "integer", "bigint"),
        CsvColumn("item_name", "string", "string", 140),
        CsvColumn("item_category", "string", "string", 60),
        CsvColumn("unit_price", "money", "decimal(12,2)"),
    ),
)

WAREHOUSE_TABLES = (ORDERS, CLIENTS, ITEMS)

REJECT_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("file_path", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
        StructField("reason", StringType()),
    ]
)


def _convert(col: CsvColumn, text: Column) -> tuple[Column, Column]:
    """The typed value of ``text`` and whether a non-empty ``text`` failed to convert."""
    if col.kind == "integer":
        value = strict_integer(text, col.type_name)
    elif col.kind == "money":
        value = strict_money(text, col.type_name)
    elif col.kind == "timestamp":
        value = parse_timestamp(text)
    elif col.kind == "date":
        value = parse_date(text)
    elif col.kind == "string":
        value = text
    else:
        raise ValueError(col.kind)
    bad = text.isNotNull() & value.isNull()
    if col.max_length is not None:
        bad = bad | (F.char_length(text) > col.max_length)
    return value, bad


def validate(lines: DataFrame, table: CsvTable, first_lines: DataFrame | None = None) -> DataFrame:
    """Data lines of ``table``'s files with typed columns and a ``reason`` (null when valid).

    Skips empty lines and lines equal to their file's header; removes a
    trailing carriage return. A line must have exactly the header's field
    count (which must be the table's column count) and every field must
    convert, an empty field meaning null.
    """
    return validate_rows(data_lines(lines.where(under(F.col("file_path"), table.folder)), first_lines), table)


def validate_rows(rows: DataFrame, table: CsvTable) -> DataFrame:
    """``validate`` for lines already split by ``data_lines``."""
    rows = rows.where(under(F.col("file_path"), table.folder))
    values, reason = _checked_fields(table)
    return rows.select(
        "file_path",
        "line_no",
        F.col("text").alias("line"),
        *values,
        reason.alias("reason"),
    )


def _checked_fields(table: CsvTable) -> tuple[list[Column], Column]:
    """A split line's typed values, and why the line is refused (null if it is not)."""
    expected = len(table.columns)
    reason = F.when(F.col("n_fields") < 0, F.lit("malformed quoting")).when(
        (F.col("n_fields") != F.size("header_fields")) | (F.col("n_fields") != expected),
        F.concat(
            F.lit(f"expected {expected} fields, found "), F.col("n_fields").cast("string")
        ),
    )
    values = []
    for i, col in enumerate(table.columns, start=1):
        text = field(F.col("fields"), i)
        value, bad = _convert(col, text)
        values.append(value.alias(col.name))
        reason = reason.when(bad, F.concat(F.lit(f"bad {col.name}: "), F.coalesce(text, F.lit(""))))
    return values, reason


def loaded_rows(checked: DataFrame, table: CsvTable) -> DataFrame:
    return checked.where(F.col("reason").isNull()).select(
        "file_path", F.col("line_no").cast("int").alias("line_no"), *[c.name for c in table.columns]
    )


def rejected_rows(checked: DataFrame, table: CsvTable) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select(
        F.lit(table.name).alias("table_name"),
        "file_path",
        F.col("line_no").cast("int").alias("line_no"),
        "line",
        "reason",
    )


def outcomes(checked: DataFrame, table: CsvTable) -> DataFrame:
    """Checked lines in one shape for a single write partitioned by ``outcome``.

    A ``loaded`` row carries the typed columns and a null ``line``; a
    ``rejected`` row carries the raw ``line`` and its ``reason`` with null
    typed columns. Readers of either folder select their own columns.
    """
    ok = F.col("reason").isNull()
    return checked.select(
        "file_path",
        F.col("line_no").cast("int").alias("line_no"),
        *[F.when(ok, F.col(c.name)).alias(c.name) for c in table.columns],
        F.when(~ok, F.col("line")).alias("line"),
        "reason",
        F.when(ok, F.lit("loaded")).otherwise(F.lit("rejected")).alias("outcome"),
    )


def outcome_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """The ``outcome=`` folders a write partitioned by outcome made below ``path``,
    from its file listing (no job runs)."""
    schema = StructType([StructField("file_path", StringType()), StructField("outcome", StringType())])
    found = {}
    for f in spark.read.schema(schema).parquet(path).inputFiles():
        m = re.search(r"/outcome=([^/]+)/[^/]*$", f)
        if m:
            found[m.group(1)] = f"{path}/outcome={m.group(1)}"
    return found


def warehouse_lines(lines: DataFrame) -> DataFrame:
    """Lines of the files of all warehouse tables."""
    return lines.where(reduce(Column.__or__, [under(F.col("file_path"), t.folder) for t in WAREHOUSE_TABLES]))


def reject_lines(lines: DataFrame, first_lines: DataFrame | None = None) -> DataFrame:
    """Every warehouse line the load rejects, with table, file, line number, text and reason.

    Lines are read and split once for all tables; each is checked by its own table's rules.
    """
    reason, table_name = F.lit(None).cast("string"), F.lit(None).cast("string")
    for table in WAREHOUSE_TABLES:
        mine = under(F.col("file_path"), table.folder)
        reason = F.when(mine, _checked_fields(table)[1]).otherwise(reason)
        table_name = F.when(mine, F.lit(table.name)).otherwise(table_name)
    checked = data_lines(warehouse_lines(lines), first_lines).select(
        table_name.alias("table_name"), "file_path", F.col("line_no").cast("int").alias("line_no"), F.col("text").alias("line"), reason.alias("reason")
    )
    return checked.where(F.col("reason").isNotNull())


class WarehouseLoader:
    """Restartable loader of landed warehouse files into ``<database>.fct_order``,
    ``dim_client``, ``dim_item`` and the ``load_rejects`` quarantine."""

    # One row per loaded file; ``run_no`` numbers committed runs from 1 and
    # ``loaded_at`` is the time the run started.
    LOG_SCHEMA = StructType(
        [
            StructField("file_path", StringType()),
            StructField("table_name", StringType()),
            StructField("run_no", IntegerType()),
            StructField("loaded_at", TimestampType()),
        ]
    )

    def __init__(self, spark: SparkSession, database: str, root: str):
        self.spark = spark
        self.database = database
        self.root = root.rstrip("/")

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def create_tables(self) -> None:
        """Create the schema and tables if absent; existing rows are kept."""
        self.spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:db)", args={"db": self.database})
        batch = StructField("load_batch", StringType())
        for t in WAREHOUSE_TABLES:
            schema = StructType(
                [StructField("file_path", StringType()), StructField("line_no", IntegerType())]
                + t.schema.fields
                + [batch]
            )
            catalog.create_table(
                self.spark, self.name(t.name), schema, f"{self.root}/{t.name}", ["load_batch"]
            )
        catalog.create_table(
            self.spark,
            self.name("load_rejects"),
            StructType(
                [f for f in REJECT_SCHEMA.fields if f.name != "table_name"]
                + [batch, StructField("table_name", StringType())]
            ),
            f"{self.root}/load_rejects",
            ["load_batch", "table_name"],
        )
        catalog.create_table(
            self.spark,
            self.name("load_log"),
            StructType(self.LOG_SCHEMA.fields + [batch]),
            f"{self.root}/load_log",
            ["load_batch"],
        )

    def _committed_batches(self) -> set[str]:
        return {p["load_batch"] for p in catalog.partition_values(self.spark, self.name("load_log"))}

    def recover(self) -> None:
        """Drop partitions of a run that stopped before committing its log entry."""
        committed = self._committed_batches()
        for t in [*(w.name for w in WAREHOUSE_TABLES), "load_rejects"]:
            for p in catalog.partition_values(self.spark, self.name(t)):
                if p["load_batch"] not in committed:
                    catalog.drop_partition(self.spark, self.name(t), p)

    def load(self, lines: DataFrame) -> str | None:
        """Load every warehouse file of ``lines`` not loaded before; returns the batch id."""
        started = datetime.datetime.now(datetime.timezone.utc)
        self.create_tables()
        self.recover()
        run_no = len(self._committed_batches()) + 1
        done = self.spark.table(self.name("load_log")).select("file_path")
        warehouse = warehouse_lines(lines)
        fresh = warehouse.join(done, "file_path", "left_anti")
        fresh_files = fresh.select("file_path").distinct()
        if fresh_files.isEmpty():
            return None
        batch = uuid.uuid4().hex[:16]
        # The run's file list is written first and fixes what it loads, even
        # if more files land while it runs; it becomes the log entry at commit.
        log_path = f"{self.root}/load_log/load_batch={batch}"
        fresh_files.select(
            "file_path",
            table_of(F.col("file_path")).alias("table_name"),
            F.lit(run_no).alias("run_no"),
            F.lit(started).cast("timestamp").alias("loaded_at"),
        ).write.mode("errorifexists").parquet(log_path)
        files = self.spark.read.schema(
            StructType(self.LOG_SCHEMA.fields)
        ).parquet(log_path).select("file_path")
        headers_path = f"{self.root}/_headers/load_batch={batch}"
        first_lines = store_headers(headers(warehouse).join(files, "file_path", "left_semi"), headers_path)
        staged: list[tuple[str, dict, str]] = []
        for t in WAREHOUSE_TABLES:
            # One validation pass per table, written once: valid rows and
            # rejected lines land in sibling folders that become the table's
            # and the quarantine's partitions for this run.
            mine = lines.where(under(F.col("file_path"), t.folder)).join(files, "file_path", "left_semi")
            path = f"{self.root}/_checked/load_batch={batch}/{t.name}"
            outcomes(validate(mine, t, first_lines), t).write.partitionBy("outcome").mode("errorifexists").parquet(path)
            present = outcome_folders(self.spark, path)
            if "loaded" in present:
                staged.append((t.name, {"load_batch": batch}, present["loaded"]))
            if "rejected" in present:
                staged.append(("load_rejects", {"load_batch": batch, "table_name": t.name}, present["rejected"]))
        for table, values, path in staged:
            catalog.switch_partition(self.spark, self.name(table), values, path)
        # Adding the log partition is the commit point of the run.
        catalog.switch_partition(self.spark, self.name("load_log"), {"load_batch": batch}, log_path)
        return batch

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.name(name)).drop("load_batch")

    def summary(self) -> DataFrame:
        """Per warehouse table: files loaded, rows loaded and lines rejected.

        The three counts come from one aggregation over tagged rows of the load
        log, the loaded tables and the quarantine, without joins.
        """
        def tagged(df: DataFrame, table: Column, kind: str) -> DataFrame:
            return df.select(table.alias("table_name"), "file_path", F.lit(kind).alias("kind"))

        parts = [tagged(self.table("load_log"), F.col("table_name"), "file")]
        parts += [tagged(self.table(t.name), F.lit(t.name), "row") for t in WAREHOUSE_TABLES]
        parts.append(tagged(self.table("load_rejects"), F.col("table_name"), "reject"))
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        return rows.groupBy("table_name").agg(
            F.count_if(F.col("kind") == "file").alias("files"),
            F.count_if(F.col("kind") == "row").alias("loaded_rows"),
            F.count_if(F.col("kind") == "reject").alias("rejected_lines"),
        )


    def run_report(self) -> DataFrame:
        """Per committed run: its number, start time, files loaded, rows loaded
        and lines rejected.

        Every table is partitioned by run, so the counts are one aggregation
        over tagged rows of the log, the loaded tables and the quarantine.
        Runs that found no new file commit nothing and have no row.
        """
        def tagged(table: str, kind: str) -> DataFrame:
            df = self.spark.table(self.name(table))
            run = [F.col("run_no"), F.col("loaded_at")] if kind == "file" else [
                F.lit(None).cast("int").alias("run_no"),
                F.lit(None).cast("timestamp").alias("loaded_at"),
            ]
            return df.select("load_batch", *run, F.lit(kind).alias("kind"))

        rows = tagged("load_log", "file")
        for t in WAREHOUSE_TABLES:
            rows = rows.unionByName(tagged(t.name, "row"))
        rows = rows.unionByName(tagged("load_rejects", "reject"))
        per_run = rows.groupBy("load_batch").agg(
            F.max("run_no").alias("run_no"),
            F.max("loaded_at").alias("loaded_at"),
            F.count_if(F.col("kind") == "file").alias("files"),
            F.count_if(F.col("kind") == "row").alias("loaded_rows"),
            F.count_if(F.col("kind") == "reject").alias("rejected_lines"),
        )
        # Partitions of an uncommitted run have no log rows and are left out.
        return per_run.where(F.col("run_no").isNotNull()).select(
            "run_no", "loaded_at", "files", "loaded_rows", "rejected_lines"
        )


def mixed_timestamps(lines: DataFrame, first_lines: DataFrame | None = None) -> DataFrame:
    """The fourth field of order lines with eight fields, parsed by the accepted formats.

    ``is_error`` marks non-empty text that fits no format or names an
    impossible date or time.
    """
    rows = data_lines(lines.where(under(F.col("file_path"), ORDERS.folder)), first_lines)
    eight = rows.where(F.col("n_fields") == 8)
    raw = F.get(F.col("fields"), 3)
    parsed = eight.select(
        "file_path", F.col("line_no").cast("int").alias("line_no"), raw.alias("raw_text")
    ).withColumn("order_ts", parse_timestamp(F.col("raw_text")))
    return parsed.withColumn(
        "is_error", (F.col("raw_text") != "") & F.col("order_ts").isNull()
    )


# Jobs over the input tables under ``base``.


def _with_headers(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """The landed lines, and the warehouse files' stored headers."""
    lines = read_input(spark, base, "csv_landing")
    path = Workspace.create(spark, "headers").path("headers")
    return lines, store_headers(headers(warehouse_lines(lines)), path)


def warehouse_csv_load(spark: SparkSession, base: str) -> DataFrame:
    """Bulk-load the landed warehouse CSV files; returns the loaded order rows."""
    ws = Workspace.create(spark, "csvload")
    loader = WarehouseLoader(spark, ws.database, ws.path("warehouse"))
    loader.load(read_input(spark, base, "csv_landing"))
    return loader.table("fct_order")


def bulk_load_summary(spark: SparkSession, base: str) -> DataFrame:
    """Bulk-load the landed warehouse CSV files; returns files, rows and rejects per table."""
    ws = Workspace.create(spark, "loadsummary")
    loader = WarehouseLoader(spark, ws.database, ws.path("warehouse"))
    loader.load(read_input(spark, base, "csv_landing"))
    return loader.summary()


def csv_load_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Every landed warehouse line the bulk load rejects, with a reason."""
    return reject_lines(*_with_headers(spark, base))


def parse_mixed_timestamps(spark: SparkSession, base: str) -> DataFrame:
    """Order timestamps of landed order files parsed from their mixed text formats."""
    return mixed_timestamps(*_with_headers(spark, base))
