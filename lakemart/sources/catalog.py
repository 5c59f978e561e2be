"""Catalog tables over Parquet folders, with atomic state switches.

Plain Parquet tables cannot be updated in place, and overwriting a table that
a job also reads is refused. Every change here therefore writes the next state
to a new folder and then points the catalog entry (or one partition of it) at
that folder. Readers see either the old or the new state, and a job that fails
before the switch leaves the old state readable.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """A name for use in SQL text."""
    return "`" + name.replace("`", "``") + "`"


def quoted_table(name: str) -> str:
    """A table's name, with its database, for use in SQL text."""
    return ".".join(map(quoted, name.split(".")))


def _column_ddl(schema: StructType, skip: Iterable[str] = ()) -> str:
    skipped = set(skip)
    return ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in schema.fields if f.name not in skipped)


def create_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    path: str,
    partition_by: list[str] | None = None,
    properties: Mapping[str, str] | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    replace: bool = False,
    bucketed_by: tuple[list[str], int] | None = None,
) -> None:
    """Create an external table at ``path`` unless it exists (restartable setup).

    Partition columns go last in the table schema, as Spark requires.
    ``bucketed_by`` gives columns and the number of buckets. With
    ``replace``, a table of that name gives way to the new one. Its files stay
    where they are, so ``path`` should then be a new folder.
    """
    partition_by = partition_by or []
    parts = [f for f in schema.fields if f.name in partition_by]
    body = _column_ddl(schema, partition_by)
    if parts:
        body += ", " + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in parts)
    ddl = f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:t) ({body}) USING {fmt}"
    if options:
        ddl += " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    if parts:
        ddl += " PARTITIONED BY (" + ", ".join(f"`{p}`" for p in partition_by) + ")"
    if bucketed_by:
        columns = ", ".join(map(quoted, bucketed_by[0]))
        ddl += f" CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {bucketed_by[1]} BUCKETS"
    ddl += " LOCATION :p"
    if properties:
        ddl += " TBLPROPERTIES (" + ", ".join(f"'{k}' = '{v}'" for k, v in properties.items()) + ")"
    if replace:
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:t)", args={"t": table})
    spark.sql(ddl, args={"t": table, "p": path})


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:t)", args={"t": table}).collect()
    for row in rows:
        if row.col_name == "Location":
            return row.data_type
    raise ValueError(f"table {table} has no location")


def switch_location(spark: SparkSession, table: str, path: str) -> None:
    """Point ``table`` at the folder ``path`` in one catalog operation."""
    spark.sql("ALTER TABLE IDENTIFIER(:t) SET LOCATION :p", args={"t": table, "p": path})
    spark.catalog.refreshTable(table)


def bucket_spec(spark: SparkSession, table: str) -> tuple[int, list[str], list[str]] | None:
    """``(buckets, bucket_columns, sort_columns)`` of a bucketed table, else None."""
    rows = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:t)", args={"t": table}).collect()
    info = {r.col_name: r.data_type for r in rows}
    if "Num Buckets" not in info:
        return None

    def names(text: str | None) -> list[str]:
        inner = (text or "").strip().strip("[]")
        return [c.strip().strip("`") for c in inner.split(",") if c.strip()]

    return int(info["Num Buckets"]), names(info.get("Bucket Columns")), names(info.get("Sort Columns"))


def write_bucketed(
    df: DataFrame, staging: str, path: str, buckets: int, columns: list[str], sort: list[str]
) -> None:
    """Write ``df`` in buckets to the unused folder ``path``.

    Spark writes buckets only for a catalog table, so ``staging`` is one while the files are written.
    """
    writer = df.write.mode("errorifexists").option("path", path).bucketBy(buckets, *columns)
    if sort:
        writer = writer.sortBy(*sort)
    writer.saveAsTable(staging)
    df.sparkSession.sql("DROP TABLE IF EXISTS IDENTIFIER(:t)", args={"t": staging})


def replace_table_state(spark: SparkSession, table: str, next_state: DataFrame, path: str) -> None:
    """Write ``next_state`` to the unused folder ``path``, then switch ``table`` to it.

    A bucketed table's next state is written with the same bucket spec, by way
    of a staging catalog entry over ``path`` that is dropped after the switch
    (its files stay, as they are the table's).
    """
    spec = bucket_spec(spark, table)
    if spec is None:
        next_state.write.mode("errorifexists").parquet(path)
    else:
        write_bucketed(next_state, f"{table}__next_{uuid.uuid4().hex[:12]}", path, *spec)
    switch_location(spark, table, path)


def append(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Append ``rows`` to ``table``, matched by column name and cast to the table's types."""
    target = spark.table(table).schema
    shaped = rows.select(*[rows[f.name].cast(f.dataType).alias(f.name) for f in target.fields])
    shaped.write.insertInto(table)


def _partition_spec(values: Mapping[str, object]) -> tuple[str, dict[str, object]]:
    spec = ", ".join(f"`{k}` = :v{i}" for i, k in enumerate(values))
    args = {f"v{i}": v for i, v in enumerate(values.values())}
    return spec, args


def partition_values(spark: SparkSession, table: str) -> list[dict[str, str]]:
    rows = spark.sql("SHOW PARTITIONS IDENTIFIER(:t)", args={"t": table}).collect()
    result = []
    for row in rows:
        result.append(dict(part.split("=", 1) for part in row.partition.split("/")))
    return result


def partition_exists(spark: SparkSession, table: str, values: Mapping[str, object]) -> bool:
    """Whether ``table`` has the partition ``values`` (asks for that partition only)."""
    spec, args = _partition_spec(values)
    shown = spark.sql(
        f"SHOW PARTITIONS IDENTIFIER(:t) PARTITION ({spec})", args={**args, "t": table}
    ).collect()
    return len(shown) > 0


def switch_partition(spark: SparkSession, table: str, values: Mapping[str, object], path: str) -> None:
    """Point one partition of ``table`` at ``path``, adding it the first time."""
    spec, args = _partition_spec(values)
    args = {**args, "t": table, "p": path}
    if partition_exists(spark, table, values):
        spark.sql(f"ALTER TABLE IDENTIFIER(:t) PARTITION ({spec}) SET LOCATION :p", args=args)
    else:
        spark.sql(f"ALTER TABLE IDENTIFIER(:t) ADD PARTITION ({spec}) LOCATION :p", args=args)
    spark.catalog.refreshTable(table)


def switch_partitions(spark: SparkSession, table: str, column: str, locations: Mapping[object, str]) -> None:
    """Point several partitions of a table partitioned by ``column`` at new folders.

    One listing of the present partitions, one statement adding all new ones,
    one ``SET LOCATION`` per existing one and a single refresh, so a batch
    touching many partitions costs few catalog calls.
    """
    if not locations:
        return
    present = {p[column] for p in partition_values(spark, table)}
    new = [(v, path) for v, path in locations.items() if str(v) not in present]
    if new:
        clauses = " ".join(
            f"PARTITION (`{column}` = :v{i}) LOCATION :p{i}" for i in range(len(new))
        )
        args = {"t": table}
        for i, (v, path) in enumerate(new):
            args[f"v{i}"] = v
            args[f"p{i}"] = path
        spark.sql(f"ALTER TABLE IDENTIFIER(:t) ADD {clauses}", args=args)
    for v, path in locations.items():
        if str(v) in present:
            spark.sql(
                f"ALTER TABLE IDENTIFIER(:t) PARTITION (`{column}` = :v) SET LOCATION :p",
                args={"t": table, "v": v, "p": path},
            )
    spark.catalog.refreshTable(table)


def add_partitions(spark: SparkSession, table: str, locations: list[tuple[Mapping[str, object], str]]) -> None:
    """Add new partitions of ``table``, given as ``(values, folder)``, in one catalog operation."""
    if not locations:
        return
    clauses, args = [], {"t": table}
    for i, (values, path) in enumerate(locations):
        spec = ", ".join(f"{quoted(k)} = :v{i}_{j}" for j, k in enumerate(values))
        clauses.append(f"PARTITION ({spec}) LOCATION :p{i}")
        args |= {f"v{i}_{j}": v for j, v in enumerate(values.values())} | {f"p{i}": path}
    spark.sql(f"ALTER TABLE IDENTIFIER(:t) ADD {' '.join(clauses)}", args=args)
    spark.catalog.refreshTable(table)


def drop_partition(spark: SparkSession, table: str, values: Mapping[str, object]) -> None:
    """Remove one partition from the catalog; its files are left in place."""
    spec, args = _partition_spec(values)
    spark.sql(
        f"ALTER TABLE IDENTIFIER(:t) DROP IF EXISTS PARTITION ({spec})", args={**args, "t": table}
    )
    spark.catalog.refreshTable(table)
