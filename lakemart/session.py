"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job needs: UTC calendar arithmetic, microsecond timestamps
# in written Parquet (so min/max statistics allow row-group skipping on time
# ranges) and adaptive execution for runtime re-planning and skew splitting.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the library depends on and return ``spark``."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Every executor must be able to read what the jobs write, so job output
    goes below this folder and never to a machine-local temporary path.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    context = _context(spark)
    if not path and context is not None:
        path = context.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach before running lakemart jobs"
        )
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(path)
    return path.rstrip("/")


def _context(spark: SparkSession):
    """The session's SparkContext, or None where the session has no local handle to it."""
    try:
        return spark.sparkContext
    except Exception:
        return None


class Workspace:
    """A fresh folder and catalog database for one job run.

    Each run gets its own location and database name, so runs never collide
    and the lazily evaluated results they return stay readable afterwards.
    """

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database

    @classmethod
    def create(cls, spark: SparkSession, label: str = "run") -> "Workspace":
        configure(spark)
        token = uuid.uuid4().hex[:12]
        root = f"{shared_dir(spark)}/lakemart/{label}-{token}"
        database = f"lm_{label}_{token}".replace("-", "_")
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:db)", args={"db": database})
        return cls(spark, root, database)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def fresh_path(self, *parts: str) -> str:
        """A new, never used folder below ``parts`` (for staged writes)."""
        return self.path(*parts, f"v-{uuid.uuid4().hex[:12]}")
