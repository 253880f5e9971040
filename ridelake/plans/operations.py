"""Reports for running the fleet: drivers, changed bookings, regional flows and demand ahead."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.calendar import iso_weekday
from ridelake.functions.numeric import pct, ratio
from ridelake.functions.parse import hour_of
from ridelake.operators.cleaning import completed, strip_id_quotes
from ridelake.operators.lookups import star_join
from ridelake.operators.ranking import reliable_checkpoint
from ridelake.plans.silver import raw_view
from ridelake.settings import FILE_ORDER, MISSING_ID


def driver_scorecard(silver: DataFrame, offers: DataFrame) -> DataFrame:
    """Per driver: offers, acceptance, rides, cancellations, revenue and rating.

    Repeated offer rows count once.  A booking belongs to the last driver who accepted
    it.  Offers and rides are stacked and summed in one aggregate, so a login that
    many drivers share shrinks to one row per input partition before the shuffle.
    """
    offers = offers.groupBy("booking_id", "offer_no").agg(F.min(F.struct("driver_id", "answer")).alias("o"))
    took = F.coalesce(F.lower("o.answer") == "accepted", F.lit(False))
    offers = offers.select("booking_id", "offer_no", "o.driver_id", took.alias("took"))
    holder = offers.filter("took").groupBy("booking_id").agg(F.max_by("driver_id", "offer_no").alias("driver_id"))
    rides = silver.join(holder, "booking_id").select(
        "driver_id",
        F.lit(1).alias("ride"),
        completed().cast("int").alias("done"),
        F.coalesce(F.col("booking_status") == "Cancelled by Driver", F.lit(False)).cast("int").alias("dropped"),
        F.when(completed(), F.col("booking_value")).alias("fare"),
        F.when(completed(), F.col("driver_ratings")).alias("rating"),
    )
    made = offers.select("driver_id", F.lit(1).alias("offer"), F.col("took").cast("int").alias("took"))

    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0))

    sums = made.unionByName(rides, allowMissingColumns=True).groupBy("driver_id").agg(
        total("offer").alias("offers"), total("took").alias("accepted"), total("ride").alias("rides"),
        total("done").alias("completed"), total("dropped").alias("cancelled"),
        total("fare").cast("double").alias("revenue"), F.avg("rating").alias("avg_rating"),
    )
    return sums.select(
        "driver_id", "offers", "accepted", pct(F.col("accepted"), F.col("offers")).alias("acceptance_pct"),
        "rides", "completed", "cancelled", pct(F.col("cancelled"), F.col("rides")).alias("cancelled_pct"),
        "revenue", "avg_rating",
    )


def duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Bookings whose repeated lines disagree on status or fare, with their first and last line.

    Cleaning keeps the first line, so these are the changes it drops.  Lines without
    a booking ID are left out, and copies of one line count once.
    """
    lines = (
        raw_view(raw).transform(strip_id_quotes, ["booking_id"]).filter(F.col("booking_id") != MISSING_ID)
        .select("booking_id", *FILE_ORDER, "booking_status", "booking_value")
        .dropDuplicates(["booking_id", "source_file", "line_no"])
    )

    def differs(c: str) -> Column:
        some_missing = (F.count(c) > 0) & (F.count(c) < F.count(F.lit(1)))
        return some_missing | F.coalesce(F.min(c) != F.max(c), F.lit(False))

    line = F.struct(*FILE_ORDER, "booking_status", "booking_value")
    found = lines.groupBy("booking_id").agg(
        F.count(F.lit(1)).alias("lines"), F.min(line).alias("first"), F.max(line).alias("last"),
        (differs("booking_status") | differs("booking_value")).alias("conflict"),
    )
    return found.filter("conflict").select(
        "booking_id", "lines",
        F.col("first.booking_status").alias("first_status"), F.col("first.booking_value").alias("first_value"),
        F.col("last.booking_status").alias("last_status"), F.col("last.booking_value").alias("last_value"),
    )


def region_flows(facts: DataFrame, places: DataFrame) -> DataFrame:
    """Flagged rides and revenue from region to region.

    ``places`` is the location dimension with its regions filled in.  Region names are
    trimmed and lower-cased; a ride without a known place or region counts as 'unknown'.
    """
    region = F.nullif(F.lower(F.trim("region")), F.lit(""))
    out = facts.filter(F.col("is_complete") == "Yes").select("pickup_sk", "drop_sk", "amount", "distance_km")
    for end in ("pickup", "drop"):
        named = places.select(F.col("location_sk").alias(f"{end}_sk"), region.alias(f"{end}_region"))
        out = star_join(out, named, f"{end}_sk", how="left")
    ends = [F.coalesce(c, F.lit("unknown")).alias(c) for c in ("pickup_region", "drop_region")]
    g = reliable_checkpoint(
        out.groupBy(*ends).agg(
            F.count(F.lit(1)).alias("rides"),
            F.coalesce(F.sum("amount").cast("double"), F.lit(0.0)).alias("revenue"),
            F.coalesce(F.sum("distance_km"), F.lit(0.0)).alias("total_km"),
        )
    )
    return g.select(
        "*", ratio(F.col("revenue"), F.col("total_km")).alias("revenue_per_km"),
        pct(F.col("rides"), g.agg(F.sum("rides")).scalar()).alias("rides_pct"),
    )


def pickup_demand_forecast(bookings: DataFrame, learn_from: dt.date, start: dt.date, end: dt.date) -> DataFrame:
    """Expected and actual bookings per pickup place, date and hour from ``start`` to ``end``.

    Learns from the days since ``learn_from`` and before ``start``.  A place's share of all
    bookings is multiplied by the city's mean demand in that hour of that weekday: single
    places are too sparse to show their own weekly rhythm.
    """
    hourly = reliable_checkpoint(
        bookings.select("pickup_location", "date", hour_of("time").cast("int").alias("hour"))
        .filter(F.col("date").between(learn_from, end)).dropna()
        .groupBy("pickup_location", "date", "hour").agg(F.count(F.lit(1)).alias("actual"))
    )
    past = hourly.filter(F.col("date") < F.lit(start))
    days = [learn_from + dt.timedelta(i) for i in range((start - learn_from).days)]
    per_weekday = F.array(*[F.lit(sum(d.isoweekday() == w for d in days)) for w in range(1, 8)])
    rhythm = past.groupBy(iso_weekday(F.col("date")).alias("weekday"), "hour").agg(F.sum("actual").alias("n"))
    rhythm = rhythm.select("weekday", "hour", (F.col("n") / F.element_at(per_weekday, F.col("weekday"))).alias("city"))
    share = past.groupBy("pickup_location").agg(F.sum("actual").alias("n"))
    share = share.select("pickup_location", (F.col("n") / past.agg(F.sum("actual")).scalar()).alias("share"))
    ahead = (
        share.withColumn("date", F.explode(F.sequence(F.lit(start), F.lit(end))))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumn("weekday", iso_weekday(F.col("date")))
    )
    # The city's rhythm has at most 7 x 24 rows.
    joined = ahead.join(F.broadcast(rhythm), ["weekday", "hour"], "left").join(hourly, ["pickup_location", "date", "hour"], "left")
    return joined.select(
        "pickup_location", "date", "hour", F.coalesce("actual", F.lit(0)).cast("long").alias("actual"),
        F.coalesce(F.col("share") * F.col("city"), F.lit(0.0)).alias("forecast"),
    )
