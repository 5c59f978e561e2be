"""Landed order CSV files loaded continuously as they arrive.

New files under the watched folder are read as lines in parallel splits and
numbered exactly per source file (a file arrives whole within one
micro-batch), then validated by the bulk load's rules. Each micro-batch is
validated and written once, split into valid rows and rejected lines; those
folders become the partitions, named by the batch id, of the order and
quarantine tables. The stream checkpoint records which files each batch
covered. A restart therefore neither skips a file nor loads one twice: a
replayed batch rewrites its own partitions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from lakemart.plans.warehouse_load import ORDERS, REJECT_SCHEMA, outcome_folders, outcomes, validate
from lakemart.sources import catalog
from lakemart.sources.landing import landed_path, number_lines


def raw_lines_of_batch(batch: DataFrame) -> DataFrame:
    """A micro-batch of streamed lines in the shape ``number_lines`` expects."""
    return batch.select(
        "part_path", "block", F.monotonically_increasing_id().alias("_seq"), F.col("value").alias("line")
    )


class CsvAutoloader:
    """Order and quarantine tables fed by a file stream, stored below ``root``."""

    def __init__(self, spark: SparkSession, database: str, root: str):
        self.spark = spark
        self.orders_table = f"{database}.fct_order_stream"
        self.rejects_table = f"{database}.fct_order_stream_rejects"
        self.root = root.rstrip("/")

    def create(self) -> None:
        batch = StructField("batch_id", LongType())
        orders = StructType(
            [StructField("file_path", StringType()), StructField("line_no", IntegerType())]
            + ORDERS.schema.fields
            + [batch]
        )
        catalog.create_table(self.spark, self.orders_table, orders, f"{self.root}/orders", ["batch_id"])
        catalog.create_table(
            self.spark,
            self.rejects_table,
            StructType(REJECT_SCHEMA.fields + [batch]),
            f"{self.root}/rejects",
            ["batch_id"],
        )

    def apply_batch(self, raw: DataFrame, batch_id: int, lake_root: str) -> None:
        lines = number_lines(raw, landed_path(F.col("part_path"), lake_root))
        checked = outcomes(validate(lines, ORDERS), ORDERS).withColumn("table_name", F.lit(ORDERS.name))
        path = f"{self.root}/staged/batch_id={batch_id}/v-{uuid.uuid4().hex[:12]}"
        checked.write.partitionBy("outcome").parquet(path)
        present = outcome_folders(self.spark, path)
        for table, outcome in ((self.orders_table, "loaded"), (self.rejects_table, "rejected")):
            if outcome in present:
                catalog.switch_partition(self.spark, table, {"batch_id": batch_id}, present[outcome])
            else:
                # A replayed batch without such rows must not keep an earlier attempt's.
                catalog.drop_partition(self.spark, table, {"batch_id": batch_id})

    def run(self, lake_root: str, folder: str, checkpoint: str, trigger: dict | None = None):
        """Watch ``<lake_root>/<folder>`` (files written by ``land_lines``).

        A source file may have several part files, and its lines are numbered
        over all of them, so a micro-batch takes everything that has arrived.
        """
        self.create()
        reader = self.spark.readStream.format("text").option("lineSep", "\n")
        lines = reader.load(f"{lake_root.rstrip('/')}/{folder}").select(
            F.col("_metadata.file_path").alias("part_path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("value"),
        )

        def merge(batch: DataFrame, batch_id: int) -> None:
            self.apply_batch(raw_lines_of_batch(batch), batch_id, lake_root)

        return (
            lines.writeStream.foreachBatch(merge)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def orders(self) -> DataFrame:
        return self.spark.table(self.orders_table).drop("batch_id")

    def rejects(self) -> DataFrame:
        return self.spark.table(self.rejects_table).drop("batch_id")
