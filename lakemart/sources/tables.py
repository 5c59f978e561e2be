"""Input tables: one Parquet file or folder per table under a base path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemart.session import configure


def read_input(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the input table ``name`` stored as ``<base>/<name>.parquet``."""
    configure(spark)
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


FACT_COLUMNS = [
    "order_id",
    "client_id",
    "item_id",
    "order_ts",
    "quantity",
    "gross_amount",
    "discount_amount",
    "net_amount",
]
