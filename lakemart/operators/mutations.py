"""Table mutations as pure transforms: each returns the table's next state.

Storing the state is a separate step (see ``lakemart.sources.catalog``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakemart.operators.topk import numbered


def rule_violations(rows: DataFrame, id_col: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """One ``(id_col, rule)`` row per row and broken rule; ``rules`` holds
    ``(name, broken)`` pairs. Rows breaking no rule are absent."""
    broken = F.array_compact(
        F.array(*[F.when(test, F.lit(name)) for name, test in rules])
    )
    return rows.select(id_col, F.explode(broken).alias("rule"))


def accepted(rows: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Rows breaking none of ``rules``."""
    ok = F.lit(True)
    for _, test in rules:
        ok = ok & ~F.coalesce(test, F.lit(False))
    return rows.where(ok)


def with_defaults(rows: DataFrame, schema: StructType, defaults: dict[str, Column]) -> DataFrame:
    """``rows`` with the columns of ``schema``: one that ``rows`` lacks takes its default, or null.

    A null that is given stays null.
    """
    out = []
    for field in schema.fields:
        value = F.col(field.name) if field.name in rows.columns else defaults.get(field.name, F.lit(None))
        out.append(value.cast(field.dataType).alias(field.name))
    return rows.select(*out)


def new_keys(rows: DataFrame, stored: DataFrame, key: str, order: str) -> DataFrame:
    """``(key, order)`` of each key's first row, for keys that ``stored`` lacks.

    All other rows would break the key's uniqueness. ``order`` is unique.
    """
    first = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(order).alias(order))
    return first.join(stored.select(key), key, "left_anti")


def latest_per_key(changes: DataFrame, key: str, sequence: str, columns: list[str]) -> DataFrame:
    """The change with the highest ``sequence`` per ``key``, as ``(key, last)``.

    ``last`` is a struct of ``columns`` plus ``sequence``. ``max_by`` is a
    partial aggregate, so a hot key is reduced inside each task before the
    shuffle.
    """
    return changes.groupBy(key).agg(
        F.max_by(F.struct(*columns, sequence), F.col(sequence)).alias("last")
    )


def upsert(
    target: DataFrame,
    latest: DataFrame,
    key: str,
    update_cols: list[str],
    insert_values: dict[str, Column] | None = None,
) -> DataFrame:
    """Insert new keys and overwrite ``update_cols`` of existing ones.

    ``latest`` is the output of ``latest_per_key`` (one row per key, extra
    columns allowed for inserts). A key present in ``latest`` takes the new
    values exactly, nulls included; other target columns are kept.
    ``insert_values`` gives the values of the remaining columns for new keys.
    """
    insert_values = insert_values or {}
    merged = target.alias("t").join(latest.alias("s"), key, "full_outer")
    changed = F.col("s.last").isNotNull()
    out = []
    for field in target.schema.fields:
        name = field.name
        if name == key:
            out.append(F.col(key))
        elif name in update_cols:
            out.append(F.when(changed, F.col(f"s.last.{name}")).otherwise(F.col(f"t.{name}")).alias(name))
        elif name in insert_values:
            out.append(F.coalesce(F.col(f"t.{name}"), insert_values[name]).cast(field.dataType).alias(name))
        else:
            out.append(F.col(f"t.{name}"))
    return merged.select(*out)


def update_by_key(target: DataFrame, latest: DataFrame, key: str, update_cols: list[str]) -> DataFrame:
    """Change ``update_cols`` of target rows whose key has a change; unknown keys add nothing."""
    merged = target.alias("t").join(latest.alias("s"), key, "left")
    changed = F.col("s.last").isNotNull()
    out = []
    for name in target.columns:
        if name in update_cols:
            out.append(F.when(changed, F.col(f"s.last.{name}")).otherwise(F.col(f"t.{name}")).alias(name))
        elif name == key:
            out.append(F.col(key))
        else:
            out.append(F.col(f"t.{name}"))
    return merged.select(*out)


def with_serial_ids(rows: DataFrame, id_col: str, order_by: list[str], start_after: int) -> DataFrame:
    """``rows`` numbered ``start_after + 1, + 2 ...`` in ``order_by`` order, without gaps.

    Numbering is distributed (see ``numbered``), so no single task sees all rows.
    """
    ranked = numbered(rows, order_by, "_serial")
    return ranked.withColumn(id_col, F.col("_serial") + F.lit(start_after)).drop("_serial")
