"""Tables kept as a log of changes and read as the newest change of each key.

A batch of changes becomes one new partition of the log, added in a single catalog
step. Readers see the table before or after the batch, the files of earlier
batches are left alone, and a batch costs as much as it holds, however large the
table is. The log is bucketed by key, so finding each key's newest change needs no
shuffle, and a lookup of one key reads one bucket.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from lakemart.sources import catalog

BATCH = "batch"
DELETED = "deleted"


class ChangeLog:
    """The table ``name``, whose changes lie below ``root``.

    ``keys`` name a row, and ``order`` (whole numbers) tells which of its changes is the newest.
    Equal order must mean equal changes, so that applying a batch again changes nothing.
    Columns named in ``first`` keep the value of a row's oldest change.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        root: str,
        keys: list[str],
        order: list[str],
        buckets: int = 16,
        first: Sequence[str] = (),
    ):
        self.spark = spark
        self.name = name
        self.log = f"{name}__log"
        self.root = root.rstrip("/")
        self.keys = keys
        self.order = order
        self.buckets = buckets
        self.first = list(first)

    def create(self, schema: StructType) -> None:
        """Set the table up with the columns ``schema``, keys and order included, unless it exists."""
        columns = [*schema.fields, StructField(DELETED, BooleanType())]
        bucketed = ([self.keys[-1]], self.buckets)
        stored = StructType([*columns, StructField(BATCH, StringType())])
        catalog.create_table(self.spark, self.log, stored, self.root, [BATCH], bucketed_by=bucketed)
        keys, order = (", ".join(map(catalog.quoted, names)) for names in (self.keys, self.order))
        values = [catalog.quoted(f.name) for f in columns if f.name not in self.keys]
        first = [catalog.quoted(name) for name in self.first]
        chosen = [f"max_by(struct({', '.join(values)}), struct({order})) AS newest"]
        chosen += [f"min_by({name}, struct({order})) AS {name}" for name in first]
        shown = [name if name in first else f"newest.{name}" for name in values if name != catalog.quoted(DELETED)]
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {catalog.quoted_table(self.name)} AS SELECT {keys}, {', '.join(shown)} FROM "
            f"(SELECT {keys}, {', '.join(chosen)} FROM {catalog.quoted_table(self.log)} GROUP BY {keys}) "
            f"WHERE NOT newest.{DELETED}"
        )

    def exists(self) -> bool:
        return catalog.table_exists(self.spark, self.name)

    def table(self) -> DataFrame:
        """The newest row of every key that is not deleted."""
        return self.spark.table(self.name)

    def changes(self) -> DataFrame:
        """Every stored change."""
        return self.spark.table(self.log).drop(BATCH)

    def append(self, changes: DataFrame) -> None:
        """Store a batch of changes; rows whose ``deleted`` is true remove their key."""
        if DELETED not in changes.columns:
            changes = changes.withColumn(DELETED, F.lit(False))
        self._add(changes, uuid.uuid4().hex[:16])

    def reduced(self, changes: DataFrame) -> DataFrame:
        """The changes that count: each key's newest, and its oldest where columns keep first values."""
        order, rest = F.struct(*self.order), F.struct(*[c for c in changes.columns if c not in self.keys])
        ends = [F.max_by(rest, order)] + ([F.min_by(rest, order)] if self.first else [])
        kept = changes.groupBy(*self.keys).agg(F.array(*ends).alias("kept"))
        return kept.select(*self.keys, F.explode("kept").alias("change")).select(*self.keys, "change.*").select(*changes.columns)

    def batches(self) -> int:
        """Partitions that the log has now."""
        return len(catalog.partition_values(self.spark, self.log))

    def merge(self) -> None:
        """Fold the log into one partition with the changes that count.

        The new partition is added first. The ones it replaces hold nothing newer, so it does
        not matter to readers when they leave, or whether a failure keeps some. Deletions
        are kept, or else an old put that is applied again would bring its key back.
        """
        before = catalog.partition_values(self.spark, self.log)
        if len(before) < 2:
            return
        rows = self.spark.table(self.log).where(F.col(BATCH).isin([p[BATCH] for p in before])).drop(BATCH)
        self._add(self.reduced(rows), uuid.uuid4().hex[:16])
        for partition in before:
            catalog.drop_partition(self.spark, self.log, partition)

    def _add(self, changes: DataFrame, batch: str) -> None:
        path = f"{self.root}/{BATCH}={batch}"
        columns = [f.name for f in self.spark.table(self.log).schema.fields if f.name != BATCH]
        catalog.write_bucketed(changes.select(*columns), f"{self.log}_{batch}", path, self.buckets, [self.keys[-1]], [self.keys[-1]])
        catalog.switch_partition(self.spark, self.log, {BATCH: batch}, path)
