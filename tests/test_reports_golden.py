"""Star reports on the hand-built booking lines of test_cleaning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ridelake.plans import gold, reports
from ridelake.plans.nightly import load_silver_table
from ridelake.plans.silver import raw_to_silver
from ridelake.sources.warehouse import Warehouse
from tests.test_cleaning import golden_lines


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("golden") / "wh"))
    stored = load_silver_table(raw_to_silver(golden_lines(spark)), wh)
    return gold.silver_to_gold(stored, wh)


def test_executive_kpis(star):
    r = reports.executive_kpis(star).first()
    assert (r.rides, r.completed, r.not_completed) == (6, 3, 3)
    assert (r.completion_pct, r.revenue, r.avg_ticket, r.total_km) == (50.0, 550.0, 183.33, 25.0)
    assert (r.avg_km, r.avg_rating, r.revenue_per_km) == (8.33, 4.0, 22.0)


def test_cancellation_impact(star):
    rows = reports.cancellation_impact(star).collect()
    assert len(rows) == 3
    assert all(r.rides == 1 and r.share_pct == 33.33 and r.estimated_loss == 150.0 for r in rows)


def test_opportunity_scores(star):
    got = {(r.weekday_name, r.day_period): r.score for r in reports.opportunity_matrix(star).collect()}
    assert got == {
        ("Monday", "Evening (18-23h)"): 100.0,
        ("Thursday", "Afternoon (12-17h)"): 21.43,
        ("Saturday", "Night (0-5h)"): 14.29,
    }
    frac = {(r.weekday_name, r.day_period): r.score for r in reports.opportunity_matrix(star, True).collect()}
    assert sorted(frac.values()) == [39.29, 46.43, 100.0]


def test_dimensions(star):
    dt = {r.minute_key: r.time for r in star.dim_datetime.collect()}
    assert len(dt) == 5 and dt[202401081830] == "18:30:10"
    cust = {r.customer_id: str(r.first_ride_date) for r in star.dim_customer.collect()}
    assert cust["C1"] == "2024-01-08" and cust["C2"] == "2024-01-06" and cust["C4"] == "2024-02-29"
    assert star.dim_location.count() == 3  # A, B, C
    assert star.fact_rides.filter(F.col("ride_sk").isNull()).count() == 0


def test_amount_per_km_and_flags(star):
    f = {r.booking_id: r for r in star.fact_rides.collect()}
    assert f["B2"].amount_per_km is None
    assert float(f["B1"].amount_per_km) == 10.0 and float(f["B5"].amount_per_km) == 20.0
    assert sum(r.is_complete == "Yes" for r in f.values()) == 4
    assert sum(r.is_cancelled == "Yes" for r in f.values()) == 1


def test_rating_band_edges(spark):
    # Made-up ratings on the band edges.
    df = spark.createDataFrame([(0.9,), (1.0,), (4.49,), (4.5,)], "r double")
    got = [r.b for r in df.select(reports.rating_band(F.col("r")).alias("b")).collect()]
    assert got == ["Unrated", "1 star (1.0-1.9)", "4 stars (4.0-4.4)", "5 stars (4.5-5.0)"]


def test_empty_star_gives_one_kpi_row(spark, star):
    empty = gold.Star(**{k: v.limit(0) for k, v in star.tables().items()})
    r = reports.executive_kpis(empty).collect()
    assert len(r) == 1 and r[0].rides == 0 and r[0].revenue == 0.0 and r[0].avg_ticket is None
