"""Loads switch all tables at once, number rows safely and refuse broken input."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ridelake import queries as Q
from ridelake.operators.quality import ConstraintViolation, surrogate_key_report
from ridelake.operators.ranking import with_row_index
from ridelake.plans import gold, nightly
from ridelake.plans import reports as gold_reports
from ridelake.plans.silver import raw_to_silver
from ridelake.schemas import GOLD_TABLES
from ridelake.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def lines(spark, data_root):
    return Q.bookings(spark, str(data_root / "odd"))


@pytest.fixture
def wh(spark, lines, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "lake"))
    Q.build_layers(spark, lines, wh)
    return wh


def _content(wh):
    return {name: sorted(map(str, wh.read(name).collect())) for name in ("silver", *GOLD_TABLES)}


def test_failed_loads_leave_all_tables_as_they_were(wh):
    before = _content(wh)
    silver = wh.read("silver")
    # A made-up fare that no stored amount can hold.
    huge = silver.withColumn("booking_value", F.when(F.col("booking_id").isNotNull(), F.lit("123456789012.00")))
    with pytest.raises(Exception, match="(?i)overflow|out_of_range|cannot be represented"):
        nightly.load_silver_table(huge, wh)
    star = gold.Star.from_warehouse(wh)
    twice = replace(star, dim_ride=star.dim_ride.unionByName(star.dim_ride))
    with pytest.raises(ConstraintViolation):
        gold.refresh_tables(wh, twice)
    assert _content(wh) == before


def test_keys_do_not_depend_on_how_files_are_split(spark, wh):
    star = gold.Star.from_warehouse(wh)
    numbered = with_row_index(star.fact_rides.select("booking_id").repartition(5), "n")
    first = {r.booking_id: r.n for r in numbered.collect()}
    facts = {r.booking_id: r.booking_sk for r in star.fact_rides.collect()}
    default = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        assert {r.booking_id: r.n for r in numbered.select("*").collect()} == first
        assert {r.booking_id: r.booking_sk for r in gold.Star.from_warehouse(wh).fact_rides.collect()} == facts
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", default)
    assert sorted(first.values()) == list(range(1, len(first) + 1))
    assert len(set(facts.values())) == len(facts)


def test_later_bookings_join_a_stored_star(spark, lines, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "lake"))
    early = Q.build_layers(spark, lines.where("received_at < '2024-07-01'"), wh)
    old_silver, old = early.silver.collect(), {r.booking_id: r for r in early.star.fact_rides.collect()}
    old_customers = {r.customer_id: r.customer_sk for r in early.star.dim_customer.collect()}
    silver = nightly.load_silver_table(raw_to_silver(lines), wh)
    star = gold.extend_star(silver, wh)
    known = ("customer_id", "pickup_location", "drop_location", "vehicle_type", "booking_status", "payment_method")
    expected = {r.booking_id: [r[c] for c in known] for r in [*silver.collect(), *old_silver]}
    got = gold.natural_values(star).collect()
    assert {r.booking_id: [r[c] for c in known] for r in got} == expected and len(got) == len(expected) > len(old)
    facts = {r.booking_id: r for r in star.fact_rides.collect()}
    assert all(facts[b] == row for b, row in old.items())
    customers = {r.customer_id: r.customer_sk for r in star.dim_customer.collect()}
    assert old_customers.items() <= customers.items()
    assert all(r.missing_keys == r.repeated_keys == 0 for r in surrogate_key_report(star).collect())
    sizes = {name: rows.count() for name, rows in star.tables().items()}
    assert {name: rows.count() for name, rows in gold.extend_star(silver, wh).tables().items()} == sizes


def test_delivered_csv_becomes_silver(spark, tmp_path):
    # Made-up deliveries; the second repeats no booking of the first.
    header = ("Date,Time,Booking ID,Booking Status,Customer ID,Vehicle Type,Pickup Location,Drop Location,Avg VTAT,Avg CTAT,"
              "Cancelled Rides by Customer,Reason for cancelling by Customer,Cancelled Rides by Driver,Driver Cancellation Reason,"
              "Incomplete Rides,Incomplete Rides Reason,Booking Value,Ride Distance,Driver Ratings,Customer Rating,Payment Method\n")
    (tmp_path / "b").mkdir()
    (tmp_path / "b" / "1.csv").write_text(
        header + '2024-01-01,7:05:09,"""B1""",Completed,C1,Auto," Gate ""North"",\nRoad",Şehir,1,2,,,,,,,100,5,4,4,UPI\n'
    )
    (tmp_path / "b" / "2.csv").write_text(header + '2024-01-02,08:00:00,B1,Incomplete,C1,Auto,A,B,1,2,,,,,,,90,5,4,4,Cash\n')
    (tmp_path / "c.csv").write_text(header + '2024-01-02,08:00:00,B7,Incomplete,C1,Auto,A,B,1,2,,,,,,,90,5,4,4,Cash\n')
    places = [str(tmp_path / n) for n in ("a", "b", "c.csv")]
    rows = Q.load_delivery(places, Warehouse(spark, str(tmp_path / "lake"))).collect()
    assert [(r.booking_id, r.time, r.pickup_location, r.drop_location, float(r.booking_value)) for r in rows] == [
        ("B1", "07:05:09", ' Gate "North",\nRoad', "Şehir", 100.0)
    ]
    with pytest.raises(FileNotFoundError):
        Q.load_delivery(places[:1], Warehouse(spark, str(tmp_path / "lake")))


def test_reports_join_the_ride_dimension_once(spark, data_root, monkeypatch):
    star = Q.layers(spark, str(data_root / "odd")).star
    calls = []
    monkeypatch.setattr(gold.Star, "rides", lambda self, plain=gold.Star.rides: calls.append(1) or plain(self))
    for report in (gold_reports.payment_mix, gold_reports.cancellation_impact):
        calls.clear()
        plan = report(star)._jdf.queryExecution().optimizedPlan().toString()
        assert len(calls) == 1 and "Join" not in plan
