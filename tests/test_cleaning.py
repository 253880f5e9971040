"""Cleaning steps on small hand-built booking lines (made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridelake.functions import parse
from ridelake.operators import cleaning as C
from ridelake.plans.silver import build_silver, raw_view
from ridelake.schemas import RAW_TEXT_COLUMNS

COLS = ["_ord", "date", "time", "booking_id", "booking_status", "customer_id", "vehicle_type",
        "pickup_location", "drop_location", "avg_vtat", "booking_value", "ride_distance", "driver_ratings",
        "payment_method"]

# Invented booking lines; _ord stands for the position in the delivered files.
GOLDEN = [
    (1, "2024-01-06", "05:59:59", '"B1"', "Completed", '"C2"', "Auto", "A", "B", "4", "100", "10", "4.5", "Cash"),
    (2, "2024-01-01", "06:00:00", "B1", "Completed", "C9", "Auto", "A", "B", "4", "999", "10", "5.0", "Wallet"),
    (3, "2024-01-08", "18:30:40", "B2", "Completed", "C1", "Auto", "A", "B", "6", "300", "0", "4.0", "Wallet"),
    (4, "2024-01-08", "18:30:10", "B3", "Incomplete", "C1", "Bike", "B", "C", "8", "50", "5", None, "Cash"),
    (5, "2024-01-09", "12:00:00", "B4", "Completed", "C3", "XL", "D", "A", "2", "5000", "40", "3.0", "Wallet"),
    (6, "2024-04-07", "11:59:59", "B5", "Cancelled by Driver", "C2", "Auto", "A", "C", "10", None, None, None, None),
    (7, "2024-04-07", "23:00:00", "B6", "No Driver Found", "C4", "Bike", "C", "A", None, None, None, None, None),
    (8, "2024-02-29", "17:59:59", "B7", "Completed", "C4", "Auto", "B", "A", "abc", None, "15", "3.5", "Wallet"),
]


def golden_lines(spark):
    df = spark.createDataFrame(GOLDEN, ",".join(f"{c} {'long' if c == '_ord' else 'string'}" for c in COLS))
    df = df.withColumnsRenamed({"date": "booking_date", "time": "booking_time"})
    for c in RAW_TEXT_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    return df.select(
        *RAW_TEXT_COLUMNS,
        F.lit("feed/day.csv").alias("source_file"),
        F.col("_ord").alias("line_no"),
        F.lit("2024-12-31 01:00:00").cast("timestamp_ntz").alias("received_at"),
    )


def test_parsers_on_odd_text(spark):
    # Made-up field texts, malformed on purpose.
    rows = [("NA", "12,5", "2024-02-30", "7:05:09"), ('""', "1e400", "2024/03/05", "25:00:00"),
            ("-nan", "-3.50", "05-03-2024", "7 pm"), (None, "1d", "2024-03-01", "23:59:59")]
    df = spark.createDataFrame(rows, "t string, n string, d string, h string")
    out = df.select(
        parse.missing_to_null("t").alias("t"),
        parse.plain_decimal("n").alias("n"),
        parse.iso_date("d").alias("d"),
        parse.clock_time("h").alias("h"),
        parse.clean_id("t").alias("id"),
    ).collect()
    assert [r.t for r in out] == [None, '""', None, None]
    assert [r.n for r in out] == [None, None, -3.5, None]
    assert [r.d for r in out] == [None, None, None, dt.date(2024, 3, 1)]
    assert [r.h for r in out] == ["07:05:09", None, None, "23:59:59"]
    assert [r.id for r in out] == ["nan", "", "nan", "nan"]


def test_dedup_keeps_first_in_file_order(spark):
    dedup = C.dedup_keep_first(C.strip_id_quotes(golden_lines(spark)), ["booking_id"])
    b1 = dedup.filter("booking_id = 'B1'").collect()
    assert len(b1) == 1 and b1[0].line_no == 1 and b1[0].customer_id == "C2"


def test_rows_with_a_key_of_their_own_are_not_shuffled(spark):
    lines = spark.range(0, 300, 1, 3).select(
        F.when(F.col("id") % 100 < 90, F.col("id")).alias("k"), F.col("id").alias("line_no"), F.spark_partition_id().alias("part")
    )
    kept = C.dedup_keep_first(lines, ["k"], ["line_no"]).withColumn("now", F.spark_partition_id()).collect()
    assert len(kept) == 271 and [r.line_no for r in kept if r.k is None] == [90]
    assert all(r.part == r.now for r in kept if r.k is not None)


def test_silver_golden_rows(spark):
    build = build_silver(golden_lines(spark))
    t = build.threshold.first()
    assert t.n == 3 and t.threshold == pytest.approx(4990.6)  # three completed fares, one NULL
    silver = {r.booking_id: r for r in build.silver.collect()}
    assert set(silver) == {"B1", "B2", "B3", "B5", "B6", "B7"}  # B4 trimmed, second B1 line dropped
    assert silver["B7"].booking_value == pytest.approx(150)  # NULL value stays, then gets the mean
    assert silver["B6"].avg_vtat == pytest.approx(7)
    assert silver["B6"].ride_distance == pytest.approx(7.5)
    assert silver["B3"].driver_ratings == pytest.approx(4)
    assert silver["B6"].avg_ctat is None and silver["B6"].customer_rating is None
    assert silver["B5"].payment_method == "Cash"  # 2-2 tie with Wallet goes to the smallest
    assert silver["B1"].reason_for_cancelling_by_customer == "Reason Unknown"
    assert silver["B1"].date == dt.date(2024, 1, 6)


def test_status_flags_default_and_strict(spark):
    # Made-up statuses, including case and spacing variants.
    df = spark.createDataFrame(
        [("Completed",), ("Incomplete",), ("Cancelled by Driver",), ("No Driver Found",), (None,), ("completed ",)],
        "booking_status string",
    )
    loose = C.add_status_flags(df).collect()
    strict = C.add_status_flags(df, strict=True).collect()
    assert [r.is_complete for r in loose] == ["Yes", "Yes", "No", "No", "No", "Yes"]
    assert [r.is_incomplete for r in loose] == ["No", "Yes", "No", "No", "No", "No"]
    assert [r.is_complete for r in strict] == ["Yes", "No", "No", "No", "No", "No"]
    assert [r.is_cancelled for r in strict] == ["No", "No", "Yes", "No", "No", "No"]


def test_amount_per_km(spark):
    # Made-up fares and distances, including zero and missing distance.
    df = spark.createDataFrame([(100.0, 10.0), (300.0, 0.0), (50.0, None), (10.0, 3.0)], "a double, d double")
    df = df.select(F.col("a").cast("decimal(12,2)").alias("amount"), F.col("d").alias("distance_km"))
    got = [r.amount_per_km for r in C.add_amount_per_km(df).collect()]
    assert [None if g is None else float(g) for g in got] == [10.0, None, None, 3.33]


def test_trim_keeps_null_values_and_other_statuses(spark):
    build = build_silver(golden_lines(spark))
    kept = {r.booking_id for r in build.trimmed.collect()}
    assert "B7" in kept and "B5" in kept and "B4" not in kept


def test_empty_input_gives_empty_silver(spark):
    empty = golden_lines(spark).limit(0)
    assert build_silver(empty).silver.count() == 0


def test_raw_view_keeps_every_line(spark):
    lines = golden_lines(spark)
    view = raw_view(lines)
    assert view.count() == lines.count()
    assert view.filter("booking_id = '\"B1\"'").count() == 1


def test_time_features_keep_null_for_invalid_values(spark):
    # Made-up dates and times, two of them impossible on purpose.
    df = spark.createDataFrame([(None, None), ("2024-01-01", "7:05:09"), ("2024-02-30", "25:00:00")],
                               "booking_date string, booking_time string")
    out = C.add_time_features(C.parse_date_time(df)).collect()
    assert [(r.hour, r.weekday_name) for r in out] == [(None, None), (7, "Monday"), (None, None)]


def test_numbers_dates_and_times_end_where_the_text_ends(spark):
    from ridelake.functions.parse import CLOCK_TIME, ISO_DATE, PLAIN_DECIMAL

    for pattern, text in ((PLAIN_DECIMAL, "12.5"), (ISO_DATE, "2024-03-05"), (CLOCK_TIME, "7:05:09")):
        rows = spark.createDataFrame([(text,), (text + "\n",)], "v string")
        assert [r[0] for r in rows.select(F.col("v").rlike(pattern)).collect()] == [True, False]
