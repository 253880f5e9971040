"""Invariants: partition-count independence, idempotent reloads, helper semantics."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ridelake.operators import cleaning as C
from ridelake.operators.topk import preview
from ridelake.plans import gold
from ridelake.plans.nightly import load_silver_table
from ridelake.plans.silver import cleaning_audit, raw_to_silver
from ridelake.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def odd_lines(spark, data_root):
    return spark.read.parquet(str(data_root / "odd" / "ride_bookings.parquet"))


def test_silver_does_not_depend_on_partitioning(spark, odd_lines):
    a = raw_to_silver(odd_lines)
    b = raw_to_silver(odd_lines.repartition(13, "source_file"))
    # Imputed means may differ in the last bits with the summation order.
    def rounded(df):
        return df.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])
    assert rounded(a).exceptAll(rounded(b)).count() == 0
    assert a.count() == b.count()


def test_audit_adds_up(spark, odd_lines):
    r = cleaning_audit(odd_lines).first()
    assert r.raw_rows == r.silver_rows + r.duplicates_removed + r.outliers_removed


def test_reload_gives_the_same_star(spark, odd_lines, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    stored = load_silver_table(raw_to_silver(odd_lines), wh)
    first = gold.star_roundtrip(gold.silver_to_gold(stored, wh))
    first_rows = sorted(first.collect())
    again = gold.silver_to_gold(wh.read("silver"), wh)
    assert sorted(gold.star_roundtrip(again).collect()) == first_rows
    assert again.fact_rides.count() == stored.count()


def test_column_helpers(spark):
    # Made-up headers and values in the shape of a delivered file.
    df = spark.createDataFrame([(1, "x", 1, 2, 3, 4, 5)],
                               'index int, `Booking ID` string, cancelled_rides_by_customer int, '
                               'cancelled_rides_by_driver int, incomplete_rides int, value_is_outlier int, `"Avg VTAT"` int')
    std = C.standardize_columns(df)
    assert std.columns == ["index", "booking_id", "cancelled_rides_by_customer", "cancelled_rides_by_driver",
                           "incomplete_rides", "value_is_outlier", "avg_vtat"]
    assert C.drop_redundant_columns(std).columns == ["booking_id", "avg_vtat"]
    assert C.standardize_columns(df, {"Booking ID": "id"}).columns[1] == "id"


def test_status_filters_and_preview(spark):
    # Made-up bookings covering case variants and a NULL status.
    df = spark.createDataFrame([("Completed", 1500.0), ("Completed", 1400.0), ("Cancelled by Driver", None),
                                ("completed", 2000.0), (None, 9000.0), ("No Driver Found", None)],
                               "booking_status string, booking_value double")
    assert C.filter_by_status(df, "completed").count() == 2
    assert C.filter_by_status(df, "not_completed").count() == 3  # NULL status matches neither
    assert C.filter_by_status(df, "cancelled").count() == 1
    assert [r.booking_value for r in C.premium_rides(df).collect()] == [1500.0]
    assert [r.booking_value for r in preview(df, [F.desc_nulls_last("booking_value")], 2).collect()] == [9000.0, 2000.0]
    with pytest.raises(ValueError):
        C.filter_by_status(df, "unknown")
