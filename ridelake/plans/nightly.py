"""The nightly run: raw lines -> silver table and CSV export -> star -> KPI row.

Each stage validates its output before writing and reads what the previous
stage wrote; a failing stage raises, so later stages never run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators.quality import require_no_violations, silver_constraint_report
from ridelake.plans import gold, reports
from ridelake.plans.silver import raw_to_silver
from ridelake.schemas import SILVER_SCHEMA
from ridelake.sources.csv_export import read_silver_with_fallback, write_silver_csv
from ridelake.sources.warehouse import Warehouse

SILVER_TABLE = "silver"
SILVER_EXPORT = "silver_csv"
SILVER_AUDIT = "silver_audit"


def load_silver_table(
    silver_rows: DataFrame,
    wh: Warehouse,
    name: str = SILVER_TABLE,
    audit: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Replace the silver table with validated rows and return it read back.

    The rows are written once beside the current table and checked there
    (duplicate or NULL keys, over-long text); only a clean result becomes the
    table.  A load that fails at any point leaves the earlier table in place.
    ``audit`` makes a report from the stored rows, which is kept beside them.
    """
    load = wh.begin()
    stored = load.replace(name, silver_rows, SILVER_SCHEMA)
    require_no_violations(silver_constraint_report(stored), "silver")
    if audit:
        load.replace(SILVER_AUDIT, audit(stored))
    load.publish()
    return stored


def export_silver_csv(silver_table: DataFrame, wh: Warehouse, name: str = SILVER_EXPORT) -> str:
    """Write the silver table as a CSV export folder in the warehouse; return its path."""
    path = wh.path(name)
    write_silver_csv(silver_table, path)
    return path


@dataclass
class NightlyResult:
    silver: DataFrame
    export_path: str
    star: gold.Star
    kpis: DataFrame


def nightly_refresh(spark: SparkSession, raw: DataFrame, wh: Warehouse) -> NightlyResult:
    """Run every stage in order and return the fresh star with its KPI row."""
    stored = load_silver_table(raw_to_silver(raw), wh)
    export = export_silver_csv(stored, wh)
    silver_in = read_silver_with_fallback(spark, wh.path(SILVER_TABLE), export)
    star = gold.silver_to_gold(silver_in, wh)
    return NightlyResult(silver=stored, export_path=export, star=star, kpis=reports.executive_kpis(star))
