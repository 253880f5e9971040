"""Reports from stored totals equal reports over the facts, load after load."""

from __future__ import annotations

import pytest

from ridelake import queries as Q
from ridelake.plans import gold, reports
from ridelake.plans.ride_totals import TOTALS, update_totals
from ridelake.plans.silver import raw_to_silver
from ridelake.sources.warehouse import Warehouse

REPORTS = (
    reports.monthly_performance, reports.hourly_revenue, reports.weekday_performance, reports.top_routes_by_revenue,
    reports.top_routes_unrounded, reports.vehicle_performance, reports.payment_mix, reports.opportunity_matrix,
)


def assert_equal_reports(totals, star):
    for report in REPORTS:
        found, expected = report(totals).collect(), report(star).collect()
        assert [tuple(r) for r in found] == [pytest.approx(tuple(r), abs=1e-6) for r in expected], report.__name__


def test_totals_give_the_reports_of_the_facts(spark, data_root, tmp_path):
    lines = Q.bookings(spark, str(data_root / "odd"))
    wh = Warehouse(spark, str(tmp_path / "lake"))
    star = Q.build_layers(spark, lines.where("received_at < '2024-07-01'"), wh).star
    first = update_totals(wh).rows.count()
    star = gold.extend_star(raw_to_silver(lines), wh)
    totals = update_totals(wh)
    assert totals.rows.count() > first and totals.rows.select("facts").distinct().count() == 2
    assert_equal_reports(totals, star)
    stored = wh.folders(TOTALS)
    assert update_totals(wh).rows.count() == totals.rows.count() and wh.folders(TOTALS) == stored
    # Facts that were replaced take their totals with them.
    gold.silver_to_gold(raw_to_silver(lines.limit(0)), wh)
    assert update_totals(wh).rows.count() == 0
