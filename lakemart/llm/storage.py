"""Writes intermediate tables to the cluster's shared folder, so that later
steps read files instead of repeating work when an executor is lost."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lakemart.session import shared_dir


def new_folder(spark: SparkSession, label: str) -> str:
    """The path of a folder below the shared one that does not exist yet."""
    return f"{shared_dir(spark)}/lakemart/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared one and read it back."""
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
