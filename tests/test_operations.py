"""Changed bookings and the demand forecast on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ridelake.plans.operations import duplicate_conflicts, pickup_demand_forecast
from ridelake.schemas import RAW_TEXT_COLUMNS


def test_duplicate_conflicts(spark):
    # Made-up lines: booking, status, fare, line.
    lines = [('"B1"', "Completed", "250", 1), ("B1", "Completed", "250.0", 2), ("B2", "Completed", "250", 3),
             ("B2", "Incomplete", "250", 4), ("B2", "Completed", "250", 5), ("B2", "Completed", "250", 5),
             ("B3", "Completed", "x", 6), ("B3", "Completed", "90", 7), (None, "Completed", "1", 8), ("NA", "Completed", "2", 9)]
    df = spark.createDataFrame(lines, "booking_id string, booking_status string, booking_value string, line_no long")
    rest = {c: F.lit(None).cast("string") for c in RAW_TEXT_COLUMNS if c not in df.columns}
    df = df.withColumns(rest).withColumns({"source_file": F.lit("f"), "received_at": F.lit("2024-01-02").cast("timestamp_ntz")})
    out = {r.booking_id: tuple(r)[1:] for r in duplicate_conflicts(df).collect()}
    assert out == {"B2": (3, "Completed", 250.0, "Completed", 250.0), "B3": (2, "Completed", None, "Completed", 90.0)}


def test_forecast_follows_the_week_and_ignores_later_days(spark):
    # Made-up bookings: place A at 08:00 each Monday, place B at 20:00 each day.
    days = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(35)]
    rows = [("A", d, "08:10:00") for d in days if d.weekday() == 0] + [("B", d, "20:00:00") for d in days]
    rows += [(None, days[0], "08:00:00"), ("A", None, "08:00:00"), ("A", days[0], None)]
    df = spark.createDataFrame(rows, "pickup_location string, date date, time string")
    span = (days[0], days[28], days[34])
    out = {(r.pickup_location, r.date, r.hour): (r.actual, r.forecast) for r in pickup_demand_forecast(df, *span).collect()}
    assert len(out) == 2 * 7 * 24
    assert out["A", days[28], 8][0] == 1 and out["A", days[28], 8][1] > 0 == out["A", days[29], 8][1]
    later = df.unionByName(spark.createDataFrame([("B", days[30], "05:00:00")] * 9, df.schema))
    again = {(r.pickup_location, r.date, r.hour): r.forecast for r in pickup_demand_forecast(later, *span).collect()}
    assert again == {k: f for k, (_, f) in out.items()}
