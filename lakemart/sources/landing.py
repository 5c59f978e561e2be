"""Landed CSV files as lines: inventory, headers, crawling and file I/O.

A landed file is represented by its lines: ``(file_path, line_no, line)`` with
``file_path`` relative to the lake root (``<folder>/<file name>``) and
``line_no`` counting from 1. ``read_lines`` builds that shape from real files;
``land_lines`` writes it back out as files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.functions.csv import (
    INFERRED_TYPES,
    field_count,
    fits_type,
    split_fields,
    without_line_end,
)


# Headers of all files up to this size are sent to every executor.
BROADCAST_HEADER_BYTES = 256 << 20


def folder_of(path: F.Column) -> F.Column:
    """The folder part of a path, such as ``warehouse/fct_order``."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def file_name_of(path: F.Column) -> F.Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def table_of(path: F.Column) -> F.Column:
    """The table a landed file belongs to: the last segment of its folder."""
    return F.regexp_extract(path, r"([^/]*)/[^/]*$", 1)


def under(path: F.Column, folder: str) -> F.Column:
    """Files directly or indirectly below ``folder``."""
    return path.startswith(folder.rstrip("/") + "/")


def inventory(lines: DataFrame) -> DataFrame:
    """Files, lines and bytes per lake folder (bytes count UTF-8 text plus one line end)."""
    return lines.groupBy(folder_of(F.col("file_path")).alias("folder")).agg(
        F.count_distinct("file_path").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes"),
    )


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its first line (``header``) and header field names.

    The filter on the line number reaches the scan, and as no aggregate is
    involved, a join with the result can split a very large file's lines.
    """
    first = lines.where("line_no = 1").select("file_path", without_line_end(F.col("line")).alias("header"))
    return first.withColumn("header_fields", split_fields(F.col("header")))


def store_headers(first_lines: DataFrame, path: str) -> DataFrame:
    """Write files' ``headers`` to the new folder ``path`` and read them back.

    While all of them together are small, they are marked for broadcast, so a join leaves
    the lines where they are. There is one row per file, whatever the files' sizes.
    """
    first_lines.write.mode("errorifexists").parquet(path)
    stored = first_lines.sparkSession.read.schema(first_lines.schema).parquet(path)
    size = stored.agg(F.sum(F.octet_length("file_path") + 3 * F.octet_length("header") + 100)).first()[0]
    return F.broadcast(stored) if (size or 0) <= BROADCAST_HEADER_BYTES else stored


def data_lines(lines: DataFrame, first_lines: DataFrame | None = None) -> DataFrame:
    """Non-empty, non-header lines with their fields and their file's header.

    ``first_lines`` are the stored ``headers`` of the files, if there are any: with their size
    known, the planner can broadcast them and leave the lines where they are.

    Adds ``text`` (the line without a trailing carriage return), ``fields``
    (null when malformed), ``n_fields`` (-1 when malformed), ``header`` and
    ``header_fields``.
    """
    cleaned = lines.withColumn("text", without_line_end(F.col("line")))
    joined = cleaned.join(headers(lines) if first_lines is None else first_lines, "file_path")
    body = joined.where((F.col("text") != "") & (F.col("text") != F.col("header")))
    fields = body.withColumn("fields", split_fields(F.col("text")))
    return fields.withColumn("n_fields", field_count(F.col("fields")))


def header_columns(first_lines: DataFrame) -> DataFrame:
    """``(file_path, table_name, pos, column_name)`` for every field of the ``headers`` (pos from 1)."""
    return first_lines.select(
        "file_path",
        table_of(F.col("file_path")).alias("table_name"),
        F.posexplode("header_fields").alias("pos", "column_name"),
    ).withColumn("pos", F.col("pos") + 1)


def column_values(lines: DataFrame, first_lines: DataFrame | None = None) -> DataFrame:
    """``(file_path, table_name, column_name, value)`` for each non-empty field of each
    data line whose field count equals its own file's header count."""
    rows = data_lines(lines, first_lines).where(F.col("n_fields") == F.size("header_fields"))
    cells = rows.select(
        "file_path",
        table_of(F.col("file_path")).alias("table_name"),
        F.posexplode("fields").alias("pos", "value"),
        "header_fields",
    )
    named = cells.select(
        "file_path",
        "table_name",
        F.get(F.col("header_fields"), F.col("pos")).alias("column_name"),
        "value",
    )
    return named.where(F.col("value") != "")


def infer_types(values: DataFrame, keys: list[str]) -> DataFrame:
    """The inferred type per ``keys`` group of ``value``: the first of
    BIGINT, DOUBLE, TIMESTAMP, DATE, STRING that fits every value.

    Each test is a partial (map-side) boolean aggregate, so only one small row
    per group and task crosses the shuffle, however many values a column has.
    """
    checks = [
        F.bool_and(fits_type(F.col("value"), t)).alias(f"fits_{t}") for t in INFERRED_TYPES[:-1]
    ]
    agg = values.groupBy(*keys).agg(*checks)
    chosen = F.lit("STRING")
    for t in reversed(INFERRED_TYPES[:-1]):
        chosen = F.when(F.col(f"fits_{t}"), F.lit(t)).otherwise(chosen)
    return agg.select(*keys, chosen.alias("data_type"))


def crawl(lines: DataFrame, first_lines: DataFrame | None = None) -> DataFrame:
    """One row per table and column: the union of its files' header names, ordered
    by first appearance (files in path order), with the inferred type.

    Returns ``(table_name, column_name, position, data_type, folders)``.
    """
    first_lines = headers(lines) if first_lines is None else first_lines
    cols = header_columns(first_lines)
    first_seen = cols.groupBy("table_name", "column_name").agg(
        F.min(F.struct("file_path", "pos")).alias("first_seen"),
        F.collect_set(folder_of(F.col("file_path"))).alias("folders"),
    )
    ordered = first_seen.withColumn(
        "position",
        F.row_number().over(Window.partitionBy("table_name").orderBy("first_seen")).cast("int"),
    )
    types = infer_types(column_values(lines, first_lines), ["table_name", "column_name"])
    return (
        ordered.join(types, ["table_name", "column_name"], "left")
        .select(
            "table_name",
            "column_name",
            "position",
            F.coalesce(F.col("data_type"), F.lit("STRING")).alias("data_type"),
            "folders",
        )
    )


def land_lines(lines: DataFrame, root: str) -> list[str]:
    """Write landed lines back out as text files below their lake folders.

    Each source file ``<folder>/<name>`` becomes the folder
    ``<root>/<folder>/file_name=<name>/`` of one or more part files that hold
    its lines in order. Lines are range-partitioned on ``(file, line_no)`` and
    sorted within each task, so a very large file is written by several tasks
    (part files numbered in line order) instead of one. Files already landed
    under other names are kept, so files can arrive over several calls.
    Returns the folders written.
    """
    with_folder = lines.withColumn("_folder", folder_of(F.col("file_path")))
    # One entry per lake folder (table): bounded by the number of tables.
    folders = sorted(r[0] for r in with_folder.select("_folder").distinct().collect())
    for folder in folders:
        out = with_folder.where(F.col("_folder") == folder).select(
            file_name_of(F.col("file_path")).alias("file_name"), "line_no", "line"
        )
        (
            out.repartitionByRange("file_name", "line_no")
            .sortWithinPartitions("file_name", "line_no")
            .select("file_name", "line")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("file_name")
            .text(f"{root.rstrip('/')}/{folder}")
        )
    return folders


def landed_path(path: F.Column, root: str) -> F.Column:
    """The ``<folder>/<name>`` of a part file written by ``land_lines`` below ``root``."""
    root_uri = root.rstrip("/")
    relative = F.regexp_extract(path, r"^(?:file:)?" + _escape(root_uri) + r"/(.*)$", 1)
    return F.regexp_replace(relative, r"file_name=([^/]*)/[^/]*$", "$1")


def _escape(text: str) -> str:
    import re

    return re.escape(text.removeprefix("file:"))


def raw_lines(reader_output: DataFrame) -> DataFrame:
    """Lines as read by the text source (``lineSep`` ``\\n``), with the part file,
    the split they came from and their position in the task's input."""
    return reader_output.select(
        F.col("_metadata.file_path").alias("part_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )


def number_lines(raw: DataFrame, source: F.Column) -> DataFrame:
    """Exact 1-based line numbers per source file for lines read in parallel splits.

    ``raw`` comes from ``raw_lines``; ``source`` names the source file of a
    part file. Within a split, lines keep their order and consecutive
    positions, so a line's number is its offset in the split plus the line
    count of all earlier splits of the same source (part files in name
    order, then split start). The per-split table has one row per file split,
    so it is small next to the lines; no single task ever holds a whole file.
    """
    tagged = raw.withColumn("_source", source)
    splits = tagged.groupBy("_source", "part_path", "block").agg(
        F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("_source").orderBy("part_path", "block")
    offsets = splits.withColumn("_offset", F.sum("_n").over(earlier) - F.col("_n")).drop("_n")
    numbered = tagged.join(offsets, ["_source", "part_path", "block"])
    return numbered.select(
        F.col("_source").alias("file_path"),
        (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("int").alias("line_no"),
        "line",
    )


def text_reader(spark: SparkSession):
    """A text reader that splits lines on ``\\n`` only, so carriage returns stay in the text."""
    return spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").format("text")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files below ``path`` as ``(file_path, line_no, line)``."""
    raw = raw_lines(text_reader(spark).load(path))
    return number_lines(raw, F.col("part_path"))


def read_landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of files written by ``land_lines`` below ``root``, as
    ``(file_path, line_no, line)`` with ``file_path`` the original ``<folder>/<name>``."""
    raw = raw_lines(text_reader(spark).load(root))
    return number_lines(raw, landed_path(F.col("part_path"), root))
