"""From landed files to the sales report in one run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lakemart.plans.report_store import ReportStore
from lakemart.plans.reports import REPORT_COLUMNS
from lakemart.plans.warehouse_load import WAREHOUSE_TABLES, WarehouseLoader
from lakemart.session import Workspace
from lakemart.sources.tables import read_input

REPORT_TABLE = "rpt_monthly_sales"


def rebuild(spark: SparkSession, ws: Workspace, lines: DataFrame, year: int) -> str:
    """Load all landed warehouse files anew and store the report of ``year``; returns its table.

    Each run fills a database of its own. Only when all its tables are complete
    are the workspace's names (the three warehouse tables, ``load_rejects`` and
    the report) pointed at them as views, so a failed run leaves the earlier
    tables readable and no earlier row remains after a good one.
    """
    run = f"{ws.database}_{uuid.uuid4().hex[:12]}"
    root = ws.fresh_path("warehouse")
    loader = WarehouseLoader(spark, run, root)
    loader.load(lines)
    fact, client, item = (loader.table(name) for name in ("fct_order", "dim_client", "dim_item"))
    ReportStore(spark, loader.name(REPORT_TABLE), f"{root}/{REPORT_TABLE}").refresh(year, fact, client, item)
    for name in [*(t.name for t in WAREHOUSE_TABLES), "load_rejects", REPORT_TABLE]:
        spark.sql(f"CREATE OR REPLACE VIEW {ws.table(name)} AS SELECT * FROM {loader.name(name)}")
    return ws.table(REPORT_TABLE)


def landed_sales_report(spark: SparkSession, base: str, year: int = 2025) -> DataFrame:
    """Rebuild the warehouse from the landed CSV lines and return the stored report."""
    ws = Workspace.create(spark, "laketoreport")
    return spark.table(rebuild(spark, ws, read_input(spark, base, "csv_landing"), year)).select(*REPORT_COLUMNS)
