"""Jobs over the order fact table: filters, deletes, previews and quality checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.operators.quality import (
    duplicate_keys,
    spelling_variants,
    exact_repeats,
    not_true,
    null_rates,
    orphan_keys,
)
from lakemart.operators.topk import preview
from lakemart.session import Workspace
from lakemart.sources import catalog
from lakemart.sources.tables import FACT_COLUMNS, read_input

# Lookup values of the example filter: client 1 and these items.
EXAMPLE_CLIENT = 1
EXAMPLE_ITEMS = (1, 2, 3, 5, 8, 13, 21, 34, 55, 89)


def filter_rows(df: DataFrame, equals: dict[str, object], one_of: dict[str, tuple]) -> DataFrame:
    """Rows where every ``column == value`` and every ``column IN values`` holds.

    Both kinds of test reach the Parquet scan as pushed filters; a null never
    matches.
    """
    condition: Column = F.lit(True)
    for column, value in equals.items():
        condition = condition & (F.col(column) == F.lit(value))
    for column, values in one_of.items():
        condition = condition & F.col(column).isin(list(values))
    return df.where(condition)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """The table without rows where ``predicate`` is true; unknown keeps the row."""
    return df.where(not_true(predicate))


def store_fact_table(spark: SparkSession, ws: Workspace, facts: DataFrame, name: str = "fct_order") -> str:
    """Create ``name`` in the workspace database holding ``facts``."""
    table = ws.table(name)
    path = ws.fresh_path(name)
    facts.write.mode("errorifexists").parquet(path)
    catalog.create_table(spark, table, facts.schema, path)
    return table


def delete_from_table(spark: SparkSession, table: str, predicate: Column, path: str) -> None:
    """Delete rows from a stored table: the next state is written to ``path`` and
    the table is switched to it in one step, so a failed run keeps the old rows."""
    next_state = delete_where(spark.table(table), predicate)
    catalog.replace_table_state(spark, table, next_state, path)


# Jobs over the input tables under ``base``.


def fact_filter_and_in(spark: SparkSession, base: str) -> DataFrame:
    """Order lines of client 1 and a list of items."""
    return filter_rows(
        read_input(spark, base, "order_lines"),
        {"client_id": EXAMPLE_CLIENT},
        {"item_id": EXAMPLE_ITEMS},
    )


def fact_delete_where(spark: SparkSession, base: str) -> DataFrame:
    """Store the facts, delete lines with a negative net amount, read the table back."""
    ws = Workspace.create(spark, "delete")
    table = store_fact_table(spark, ws, read_input(spark, base, "order_lines"))
    delete_from_table(spark, table, F.col("net_amount") < 0, ws.fresh_path("fct_order"))
    return spark.table(table)


def preview_rows(spark: SparkSession, base: str) -> DataFrame:
    """A hundred order lines, to check that the table is readable."""
    return preview(read_input(spark, base, "order_lines"), 100)


def order_line_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Order lines loaded more than once, with their number of copies."""
    return exact_repeats(read_input(spark, base, "order_lines").select(*FACT_COLUMNS))


def dq_null_rates(spark: SparkSession, base: str) -> DataFrame:
    """Null count and rate of every fact column."""
    return null_rates(read_input(spark, base, "order_lines").select(*FACT_COLUMNS))


def dq_duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Client keys present more than once in the client dimension."""
    return duplicate_keys(read_input(spark, base, "client_dim"), "client_id")


def dq_city_variants(spark: SparkSession, base: str) -> DataFrame:
    """Client cities written in more than one way."""
    return spelling_variants(read_input(spark, base, "client_dim"), "client_city")


def fact_orphan_keys(spark: SparkSession, base: str) -> DataFrame:
    """Order lines the star join drops, per dimension and key value."""
    return orphan_keys(
        read_input(spark, base, "order_lines"),
        [
            ("client", read_input(spark, base, "client_dim"), "client_id"),
            ("item", read_input(spark, base, "item_dim"), "item_id"),
        ],
    )


FACT_FILTER_AND_IN_SQL = """
SELECT * FROM order_lines
WHERE client_id = 1 AND item_id IN (1, 2, 3, 5, 8, 13, 21, 34, 55, 89)
"""

FACT_DELETE_WHERE_SQL = """
SELECT * FROM order_lines WHERE NOT coalesce(net_amount < 0, false)
"""

ORDER_LINE_REPEATS_SQL = """
SELECT order_id, client_id, item_id, order_ts, quantity, gross_amount, discount_amount,
       net_amount, COUNT(*) AS copies
FROM order_lines
GROUP BY ALL
HAVING COUNT(*) > 1
"""

DQ_NULL_RATES_SQL = """
WITH c AS (
  SELECT COUNT(*) AS n,
         COUNT(*) - COUNT(order_id) AS order_id,
         COUNT(*) - COUNT(client_id) AS client_id,
         COUNT(*) - COUNT(item_id) AS item_id,
         COUNT(*) - COUNT(order_ts) AS order_ts,
         COUNT(*) - COUNT(quantity) AS quantity,
         COUNT(*) - COUNT(gross_amount) AS gross_amount,
         COUNT(*) - COUNT(discount_amount) AS discount_amount,
         COUNT(*) - COUNT(net_amount) AS net_amount
  FROM order_lines
)
SELECT column_name, CAST(nulls AS BIGINT) AS nulls, CAST(n AS BIGINT) AS rows,
       CASE WHEN n > 0 THEN CAST(nulls AS DOUBLE) / n END AS rate
FROM c UNPIVOT (nulls FOR column_name IN
  (order_id, client_id, item_id, order_ts, quantity, gross_amount, discount_amount, net_amount))
"""

DQ_DUPLICATE_KEYS_SQL = """
SELECT client_id, CAST(COUNT(*) AS BIGINT) AS copies,
       CAST(COUNT(DISTINCT (client_id, client_name, client_city, client_segment, signup_date)) AS BIGINT)
         AS distinct_versions
FROM client_dim
GROUP BY client_id
HAVING COUNT(*) > 1
"""

FACT_ORPHAN_KEYS_SQL = """
SELECT 'client' AS dimension, client_id AS key_value, COUNT(*) AS line_count
FROM order_lines f
WHERE client_id IS NULL OR NOT EXISTS (SELECT 1 FROM client_dim c WHERE c.client_id = f.client_id)
GROUP BY client_id
UNION ALL
SELECT 'item' AS dimension, item_id AS key_value, COUNT(*) AS line_count
FROM order_lines f
WHERE item_id IS NULL OR NOT EXISTS (SELECT 1 FROM item_dim i WHERE i.item_id = f.item_id)
GROUP BY item_id
"""

DQ_CITY_VARIANTS_SQL = """
WITH raw AS (
  SELECT client_city, COUNT(*) AS n FROM client_dim WHERE client_city IS NOT NULL GROUP BY client_city
)
SELECT lower(trim(client_city)) AS normalized_value,
       COUNT(*) AS spellings,
       list_sort(list(client_city)) AS variants,
       CAST(SUM(n) AS BIGINT) AS rows
FROM raw
GROUP BY 1
HAVING COUNT(*) > 1
"""
