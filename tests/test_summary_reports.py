"""The combined reports hold the same figures as the single profiles and checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ridelake import queries as Q
from ridelake.operators import profiling as P
from ridelake.operators import topk
from ridelake.plans.silver import cleaning_audit, raw_view
from ridelake.plans.summary_reports import raw_profile_report, stack


def figures(*parts):
    rows = [r for part in parts for r in part.collect()]
    found = {(r.section, r.item, r.metric): r.value for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("lines_kept", ["true", "false", "line_no = 1"])
def test_shared_passes_give_the_figures_of_single_profiles(spark, data_root, lines_kept):
    raw = Q.bookings(spark, str(data_root / "odd")).where(lines_kept)
    view = raw_view(raw)
    expected = figures(
        stack(P.null_counts(raw), "missing", "column_name", ["missing", "pct"]),
        stack(P.demand_by_hour(view), "demand_by_hour", "hour", ["rides", "completed"]),
        stack(P.demand_by_weekday(view), "demand_by_weekday", "weekday_name", ["completed"]),
        stack(P.status_distribution(view), "status", "booking_status", ["rides", "pct_known", "pct_all"]),
        stack(P.vehicle_distribution(view), "vehicle", "vehicle_type", ["rides"]),
        stack(P.route_concentration(view), "routes", None, ["routes", "routes_seen_once", "top10_pct"]),
        stack(P.numeric_summary(view), "numeric_summary", "measure", ["n", "min", "max", "mean", "median", "stddev", "p99", "p999"]),
        stack(P.boxplot_stats(view), "boxplot", "measure", ["q1", "median", "q3", "lower_whisker", "upper_whisker"]),
        stack(P.iqr_outliers(view), "iqr_outliers", "measure", ["n", "lower_fence", "upper_fence", "outliers"]),
        stack(P.extreme_tail(view), "extreme_tail", "measure", ["threshold", "above", "max"]),
        stack(topk.top_pickups(view), "top_pickups", "pickup_location", ["completed"]),
        stack(topk.top_routes_by_count(view), "top_routes", "route", ["rides"]),
        stack(topk.peak_hour_by_pickup(view), "peak_hour", "pickup_location", ["peak_hour", "rides"]),
        stack(topk.busiest_weekday(view), "busiest_weekday", "weekday_name", ["rides"]),
    )
    found = figures(raw_profile_report(raw))
    assert {k: v for k, v in found.items() if k[0] not in ("schema", "duplicates")} == pytest.approx(expected, nan_ok=True)
    assert found["duplicates", None, "rows"] == raw.count()


def test_validation_reports_the_audit_that_the_cleaning_left(spark, data_root):
    folder = str(data_root / "odd")
    report = figures(Q.silver_validation_report(spark, folder).where(F.col("section") == "cleaning_audit"))
    audit = cleaning_audit(Q.bookings(spark, folder)).first().asDict()
    assert {metric: value for (_, _, metric), value in report.items()} == pytest.approx(audit)
