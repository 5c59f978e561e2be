"""Keyed item stores changed batch by batch.

All stores live in one table with one row per store and key. A batch of write
requests is reduced to the last entry per key and added to the table's log of
changes in one catalog step. So it costs as much as the batch holds, one that fails
leaves every store as it was, and applying one twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.session import Workspace
from lakemart.sources.change_log import DELETED, ChangeLog
from lakemart.sources.items import KEY, write_entries

STORE_KEY = ["table_name", KEY]
ORDER = ["request_id", "position"]
COLUMNS = [*STORE_KEY, "item", "request_id"]


class ItemStores:
    """The stores of one workspace."""

    def __init__(self, spark: SparkSession, ws: Workspace, buckets: int = 16):
        self.spark = spark
        self.ws = ws
        self.items = ChangeLog(spark, ws.table("item_stores"), ws.fresh_path("items"), STORE_KEY, ORDER, buckets)

    def table(self) -> DataFrame:
        """``table_name``, ``customer_id``, ``item`` and the ``request_id`` whose put wrote it."""
        return self.items.table().select(*COLUMNS)

    def merge(self) -> None:
        """Fold the batches applied so far into one, to keep reads fast after very many of them."""
        self.items.merge()

    def apply(self, requests: DataFrame) -> DataFrame:
        """Apply one batch of whole batch-write requests; returns the entries and requests refused.

        Entries take effect in the order of request and position: a put
        replaces the key's whole item, a delete removes it. Entries without a
        key and unreadable requests are written to a rejects folder.
        """
        entries, unreadable = write_entries(requests)
        staged = self.ws.fresh_path("entries")
        entries.write.parquet(staged)
        entries = self.spark.read.parquet(staged)
        usable = F.col(KEY).isNotNull() & F.col("kind").isNotNull()
        no_key = entries.where(~usable).select("request_id", "file_name", F.lit("entry without a key").alias("reason"))
        rejects = self.ws.fresh_path("rejects")
        no_key.unionByName(unreadable).write.parquet(rejects)

        last = F.max_by(F.struct("kind", "item", *ORDER), F.struct(*ORDER)).alias("last")
        changes = entries.where(usable).groupBy(*STORE_KEY).agg(last).select(*STORE_KEY, "last.*")
        rows = changes.select(*COLUMNS, "position", (F.col("kind") != "put").alias(DELETED))
        self.items.create(rows.drop(DELETED).schema)
        self.items.append(rows.repartition(self.items.buckets, KEY))
        return self.spark.read.parquet(rejects)
