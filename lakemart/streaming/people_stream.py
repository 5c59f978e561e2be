"""Add-or-update calls applied to the people table as they stream in.

The table is kept as a log of changes (``lakemart.sources.change_log``): each
micro-batch adds its accepted calls as one partition, and readers see the call with the
highest ``call_id`` per person, whatever the batching. Persons keep the
``created_at`` they had before the stream, or else the time of their earliest
accepted call. A batch that is replayed after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.operators.mutations import accepted
from lakemart.plans.people import FIRST_VERSION, PEOPLE_COLUMNS, call_rules
from lakemart.sources.change_log import ChangeLog

BUCKETS = 32
# Batches after which the log is folded into one partition.
MERGE_AFTER = 50


def _log(spark: SparkSession, table: str, root: str) -> ChangeLog:
    return ChangeLog(
        spark, table, f"{root.rstrip('/')}/people", ["person_id"], ["call_id"], BUCKETS, first=["created_at"]
    )


def create_people_state(spark: SparkSession, table: str, root: str, people: DataFrame) -> None:
    """Store the starting people table; its rows are older than any call."""
    rows = people.select(*PEOPLE_COLUMNS, F.lit(FIRST_VERSION).alias("call_id"))
    log = _log(spark, table, root)
    log.create(rows.schema)
    log.append(rows)


def run_people_stream(
    spark: SparkSession, calls: DataFrame, table: str, root: str, checkpoint: str, trigger: dict | None = None
):
    """Start applying the streaming DataFrame ``calls`` to the stored ``table``."""
    log = _log(spark, table, root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        ok = accepted(batch, call_rules()).withColumnRenamed("called_at", "created_at")
        log.append(log.reduced(ok.select(*PEOPLE_COLUMNS, "call_id")))
        if log.batches() > MERGE_AFTER:
            log.merge()

    return (
        calls.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def people_state(spark: SparkSession, table: str) -> DataFrame:
    """The people table as the stream has left it."""
    return spark.table(table).select(*PEOPLE_COLUMNS)
