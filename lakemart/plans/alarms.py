"""Host metric alarms: five-minute windows whose mean CPU utilization is at
least 70, the moments the alarm starts, and approximate percentiles."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.functions.dates import month_start
from lakemart.session import Workspace
from lakemart.sources import catalog
from lakemart.sources.tables import read_input

CPU_METRIC = "CPUUtilization"
PERIOD = "5 minutes"
THRESHOLD = 70


def cpu_series(samples: DataFrame, metric: str = CPU_METRIC) -> DataFrame:
    """Samples of exactly ``metric`` with a value; other spellings are other series."""
    return samples.where((F.col("metric_name") == metric) & F.col("value").isNotNull())


def window_stats(samples: DataFrame, period: str = PERIOD) -> DataFrame:
    """Per host and ``[start, start + period)`` window: sample count, exact sum and mean.

    A sample on a boundary belongs to the later window. Repeated samples
    count each time.
    """
    return (
        samples.groupBy("host_id", F.window("ts", period).alias("w"))
        .agg(F.count(F.lit(1)).alias("samples"), F.sum("value").alias("total"))
        .select(
            "host_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "samples",
            "total",
            (F.col("total").cast("double") / F.col("samples")).alias("mean_value"),
        )
    )


def breaching(stats: DataFrame, threshold: int = THRESHOLD) -> Column:
    """Mean at least ``threshold``, tested exactly as ``sum >= threshold * count``."""
    return stats["total"] >= F.lit(threshold) * stats["samples"]


def breaches(samples: DataFrame, period: str = PERIOD, threshold: int = THRESHOLD) -> DataFrame:
    """``(host_id, window_start, window_end, samples, mean_value)`` of alarm windows."""
    stats = window_stats(cpu_series(samples), period)
    return stats.where(breaching(stats, threshold)).select(
        "host_id", "window_start", "window_end", "samples", "mean_value"
    )


def alarm_transitions(samples: DataFrame, period: str = PERIOD, threshold: int = THRESHOLD) -> DataFrame:
    """Windows where a host's alarm starts: ALARM after a window that was not ALARM.

    A window with samples is ALARM or OK; a window without samples between a
    host's first and last window is INSUFFICIENT_DATA. Only windows with
    samples become rows, so the previous window's state is read from the
    previous row with samples: adjacent means OK or ALARM, a gap means
    INSUFFICIENT_DATA, none means the host's first window. The ordering
    window runs over per-window aggregates, a few hundred rows per host and
    day, never over raw samples.
    """
    stats = window_stats(cpu_series(samples), period)
    states = stats.withColumn(
        "state", F.when(breaching(stats, threshold), F.lit("ALARM")).otherwise(F.lit("OK"))
    )
    by_host = Window.partitionBy("host_id").orderBy("window_start")
    prior = states.withColumn("prev_end", F.lag("window_end").over(by_host)).withColumn(
        "prev_state", F.lag("state").over(by_host)
    )
    previous_state = (
        F.when(F.col("prev_end").isNull(), F.lit(None).cast("string"))
        .when(F.col("prev_end") == F.col("window_start"), F.col("prev_state"))
        .otherwise(F.lit("INSUFFICIENT_DATA"))
    )
    marked = prior.withColumn("previous_state", previous_state)
    starts = (F.col("state") == "ALARM") & (
        F.col("previous_state").isNull() | (F.col("previous_state") != "ALARM")
    )
    return marked.where(starts).select("host_id", "window_start", "previous_state", "mean_value")


def notify_once(spark: SparkSession, transitions: DataFrame, outbox: str, path: str) -> DataFrame:
    """Append one notification per alarm transition to the ``outbox`` table.

    Transitions already in the outbox (same host and window) are skipped, so a
    rerun sends nothing twice. Returns the notifications added by this call.
    """
    notes = transitions.select(
        "host_id",
        "window_start",
        F.concat(
            F.lit("CPU alarm on "), F.col("host_id"), F.lit(" at "),
            F.date_format("window_start", "yyyy-MM-dd HH:mm"), F.lit(" UTC"),
        ).alias("message"),
    )
    if catalog.table_exists(spark, outbox):
        notes = notes.join(spark.table(outbox).select("host_id", "window_start"),
                           ["host_id", "window_start"], "left_anti")
    staged = f"{path.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    notes.write.mode("errorifexists").parquet(staged)
    added = spark.read.parquet(staged)
    if not catalog.table_exists(spark, outbox):
        catalog.create_table(spark, outbox, added.schema, f"{path.rstrip('/')}/outbox")
    added.write.insertInto(outbox)
    return added


def hourly_percentiles(samples: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile per host and UTC hour.

    ``percentile_approx`` keeps a bounded sketch per group and task (rank
    error about ``1 / accuracy``), so a host with a third of all samples
    still merges small sketches instead of sorting its values.
    """
    value = F.col("value").cast("double")
    return cpu_series(samples).groupBy(
        "host_id", F.date_trunc("hour", F.col("ts")).alias("hour_start")
    ).agg(
        F.count(F.lit(1)).alias("samples"),
        F.percentile_approx(value, 0.5, accuracy).alias("p50"),
        F.percentile_approx(value, 0.95, accuracy).alias("p95"),
    )


def monthly_distinct_orders(fact: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Exact line count and HyperLogLog++ estimate of distinct orders per month."""
    return fact.groupBy(month_start(F.col("order_ts")).alias("report_month")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.approx_count_distinct("order_id", relative_error).alias("approx_orders"),
    )


# Jobs over the input tables under ``base``.


def cpu_alarm(spark: SparkSession, base: str) -> DataFrame:
    """Five-minute windows whose mean CPU utilization is at least 70."""
    return breaches(read_input(spark, base, "cpu_samples"))


def cpu_alarm_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Moments each host enters the alarm state; one notification is stored per transition."""
    ws = Workspace.create(spark, "transitions")
    path = ws.fresh_path("alarm_transitions")
    alarm_transitions(read_input(spark, base, "cpu_samples")).write.parquet(path)
    transitions = spark.read.parquet(path)
    notify_once(spark, transitions, ws.table("alarm_notifications"), ws.path("notifications"))
    return transitions


def cpu_percentiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 95th percentile of CPU utilization per host and hour."""
    return hourly_percentiles(read_input(spark, base, "cpu_samples"))


def monthly_orders_approx(spark: SparkSession, base: str) -> DataFrame:
    """Line count and approximate distinct orders per month."""
    return monthly_distinct_orders(read_input(spark, base, "order_lines"))


CPU_ALARM_SQL = """
SELECT host_id,
       time_bucket(INTERVAL 5 MINUTE, ts AT TIME ZONE 'UTC') AS window_start,
       time_bucket(INTERVAL 5 MINUTE, ts AT TIME ZONE 'UTC') + INTERVAL 5 MINUTE AS window_end,
       COUNT(*) AS samples,
       CAST(SUM(value) AS DOUBLE) / COUNT(*) AS mean_value
FROM cpu_samples
WHERE metric_name = 'CPUUtilization' AND value IS NOT NULL
GROUP BY 1, 2, 3
HAVING SUM(value) >= 70 * COUNT(*)
"""
