"""Combined profile and validation reports in one long table.

Each report stacks small result tables into rows of
(section, item, metric, value): easy to store, diff between runs and chart.
Every part is itself a bounded aggregate, so the union stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.numeric import pct
from ridelake.operators import profiling as P
from ridelake.operators import topk
from ridelake.operators.quality import check_constraints
from ridelake.operators.ranking import reliable_checkpoint
from ridelake.plans import validation as V
from ridelake.plans.gold import Star
from ridelake.plans.silver import raw_view


def stack(df: DataFrame, section: str, item: str | None, metrics: Sequence[str]) -> DataFrame:
    """Rows (section, item, metric, value) from the numeric ``metrics`` of ``df``."""
    label = F.col(item).cast("string") if item else F.lit(None).cast("string")
    arr = F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
    )
    return df.select(F.lit(section).alias("section"), label.alias("item"), F.explode(arr).alias("m")).select(
        "section", "item", "m.metric", "m.value"
    )


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_profile_report(raw: DataFrame) -> DataFrame:
    """Schema, gaps, duplicates, demand, distributions, tails and top lists of raw lines.

    Reads the lines four times: for the columns, the booking IDs, all counts and all measures.
    """
    view = raw_view(raw)
    columns = reliable_checkpoint(P.schema_profile(raw))
    missing = columns.withColumn("missing", F.col("rows") - F.col("present")).withColumn("pct", pct(F.col("missing"), F.col("rows")))
    days, vehicles, pickups, routes = P.grouped_counts(
        view,
        [["date", "booking_status"], ["vehicle_type"], ["pickup_location", "hour", "booking_status"], ["pickup_location", "drop_location"]],
    )
    measures = reliable_checkpoint(P.measure_profile(view))
    fare_and_wait = measures.where(F.col("measure").isin("booking_value", "avg_vtat"))
    return _union(
        [
            stack(columns, "schema", "column_name", ["rows", "present"]),
            stack(missing, "missing", "column_name", ["missing", "pct"]),
            stack(P.duplicate_key_count(raw), "duplicates", None, ["rows", "duplicates_raw", "duplicates_clean"]),
            stack(P.demand_by_hour(pickups), "demand_by_hour", "hour", ["rides", "completed"]),
            stack(P.demand_by_weekday(days), "demand_by_weekday", "weekday_name", ["completed"]),
            stack(P.status_distribution(days), "status", "booking_status", ["rides", "pct_known", "pct_all"]),
            stack(P.vehicle_distribution(vehicles), "vehicle", "vehicle_type", ["rides"]),
            stack(P.route_concentration(routes), "routes", None, ["routes", "routes_seen_once", "top10_pct"]),
            stack(fare_and_wait, "numeric_summary", "measure", ["n", "min", "max", "mean", "median", "stddev", "p99", "p999"]),
            stack(measures, "boxplot", "measure", ["q1", "median", "q3", "lower_whisker", "upper_whisker"]),
            stack(measures, "iqr_outliers", "measure", ["n", "lower_fence", "upper_fence", "outliers"]),
            stack(fare_and_wait, "extreme_tail", "measure", ["threshold", "above", "max"]),
            stack(topk.top_pickups(pickups), "top_pickups", "pickup_location", ["completed"]),
            stack(topk.top_routes_by_count(routes), "top_routes", "route", ["rides"]),
            stack(topk.peak_hour_by_pickup(pickups), "peak_hour", "pickup_location", ["peak_hour", "rides"]),
            stack(topk.busiest_weekday(days), "busiest_weekday", "weekday_name", ["rides"]),
        ]
    )


def silver_validation_report(raw: DataFrame, silver: DataFrame, star: Star, audit: DataFrame) -> DataFrame:
    """Raw against silver, the cleaning audit, distribution shift and every constraint.

    ``audit`` is the row that the run which cleaned ``silver`` left.
    """
    view = raw_view(raw)
    audit_cols = [
        "raw_rows", "deduplicated", "duplicates_removed", "threshold", "outliers_removed",
        "max_value_before", "max_vtat_after", "silver_rows", "pct_trimmed",
    ]
    return _union(
        [
            stack(V.reconcile_layers(view, silver), "reconcile", "metric", ["raw", "silver", "difference", "pct"]),
            stack(V.silver_summary(view, silver), "silver_summary", None,
                  ["raw_rows", "silver_rows", "removed", "completed", "completed_pct", "premium",
                   "mean_value", "mean_distance"]),
            stack(audit, "cleaning_audit", None, audit_cols),
            stack(V.compare_distributions(view, silver), "fare_shift", "statistic", ["raw", "silver", "change_pct"]),
            stack(check_constraints(silver, star), "constraints", "rule", ["violations"]),
        ]
    )
