"""Ordered previews and top-k lists.

Every list has a total order (ties broken by name, hour or file order) so the
result is deterministic; ``orderBy(...).limit(k)`` plans as a bounded
top-k per partition plus a final merge, never a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions import calendar as cal
from ridelake.operators.cleaning import completed
from ridelake.operators.lookups import keep_top_keys
from ridelake.operators.profiling import count_lines, top_pickups_by_rows
from ridelake.operators.ranking import with_row_index
from ridelake.settings import FILE_ORDER


def preview(df: DataFrame, order_by: Sequence[str | Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows in the given order."""
    return df.orderBy(*order_by).limit(n)


def sort_chronologically(silver: DataFrame) -> DataFrame:
    """Silver bookings with their 1-based position by date, time (NULLs last), then ID."""
    order = [F.asc_nulls_last("date"), F.asc_nulls_last("time"), F.asc_nulls_last("booking_id")]
    return with_row_index(silver.select("booking_id", "date", "time"), "position", order)


def top_pickups(view: DataFrame, n: int = 10) -> DataFrame:
    """Pickups with the most completed rides (ties by name)."""
    return (
        view.filter(completed() & F.col("pickup_location").isNotNull())
        .groupBy("pickup_location")
        .agg(count_lines(view).cast("long").alias("completed"))
        .orderBy(F.desc("completed"), "pickup_location")
        .limit(n)
    )


ARROW = " → "  # pickup, space, right arrow, space, drop


def top_routes_by_count(view: DataFrame, n: int = 20) -> DataFrame:
    """Most frequent ``pickup → drop`` labels over all rows (ties by label)."""
    route = F.concat(F.col("pickup_location"), F.lit(ARROW), F.col("drop_location"))
    return (
        view.withColumn("route", route)
        .filter(F.col("route").isNotNull())
        .groupBy("route")
        .agg(count_lines(view).cast("long").alias("rides"))
        .orderBy(F.desc("rides"), "route")
        .limit(n)
    )


def top_rides_by_value(view: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` completed rides with the highest fare, places cut to 20 characters."""
    top = view.filter(completed() & F.col("booking_value").isNotNull()).orderBy(
        F.desc("booking_value"), *FILE_ORDER
    ).limit(n)
    return top.select(
        "source_file",
        F.col("line_no").cast("long"),
        F.col("booking_value").cast("double"),
        F.col("ride_distance").cast("double"),
        F.substring("pickup_location", 1, 20).alias("pickup_20"),
        F.substring("drop_location", 1, 20).alias("drop_20"),
        "received_at",
    ).orderBy(F.desc("booking_value"), *FILE_ORDER).drop("received_at")


def top_rides_by_vtat(view: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` completed rides with the longest vehicle wait, pickup cut to 30 characters."""
    top = view.filter(completed() & F.col("avg_vtat").isNotNull()).orderBy(F.desc("avg_vtat"), *FILE_ORDER).limit(n)
    return top.select(
        "source_file",
        F.col("line_no").cast("long"),
        F.col("avg_vtat").cast("double"),
        F.col("booking_value").cast("double"),
        F.col("ride_distance").cast("double"),
        F.substring("pickup_location", 1, 30).alias("pickup_30"),
        "received_at",
    ).orderBy(F.desc("avg_vtat"), *FILE_ORDER).drop("received_at")


def peak_hour_by_pickup(view: DataFrame, n: int = 5) -> DataFrame:
    """Busiest hour (ties: earliest) and its rows for each of the ``n`` busiest pickups."""
    top = top_pickups_by_rows(view, n)
    counts = (
        keep_top_keys(view.filter(F.col("hour").isNotNull()), top, "pickup_location")
        .groupBy("pickup_location", "hour")
        .agg(count_lines(view).alias("rides"))
    )
    best = F.max(F.struct(F.col("rides"), (-F.col("hour")).alias("neg_hour")))
    return (
        counts.groupBy("pickup_location")
        .agg(best.alias("b"))
        .select(
            "pickup_location",
            (-F.col("b.neg_hour")).cast("int").alias("peak_hour"),
            F.col("b.rides").cast("long").alias("rides"),
        )
        .orderBy("pickup_location")
    )


def busiest_weekday(view: DataFrame) -> DataFrame:
    """The weekday with the most rows (valid dates, all statuses); ties: earlier weekday."""
    counts = (
        view.filter(F.col("date").isNotNull())
        .groupBy(cal.iso_weekday(F.col("date")).alias("d"))
        .agg(count_lines(view).alias("rides"))
    )
    return (
        counts.orderBy(F.desc("rides"), "d")
        .limit(1)
        .select(cal.weekday_name(F.col("d")).alias("weekday_name"), F.col("rides").cast("long"))
    )
