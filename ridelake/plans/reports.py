"""Business reports over the star schema.

Conventions shared by every report:

* "flagged" rides have ``is_complete = 'Yes'`` (an incomplete ride is flagged
  too, because the flag tests for the text 'complete');
* non-count measures are rounded half away from zero to two places; money is
  summed as decimal and averaged as sum / count before that single rounding;
* shares of a total use the total as a scalar subquery, so no report needs a
  window over all rows;
* a report that needs no ride attribute does not join the ride dimension: every
  fact carries a ride key by construction, so ``ride_sk IS NOT NULL`` is the
  same filter without the join;
* reports by month, hour, weekday, route, vehicle and payment take stored totals
  in place of the star, and then read no facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions import calendar as cal
from ridelake.functions.numeric import exact_avg, pct, ratio, round2
from ridelake.functions.parse import hour_of
from ridelake.operators.lookups import star_join
from ridelake.operators.ranking import reliable_checkpoint
from ridelake.operators.shares import ratio_to_max
from ridelake.plans.gold import Star
from ridelake.plans.ride_totals import RideTotals, ride_figures
from ridelake.settings import COMPLETED, MISSING_ID

def flagged() -> Column:
    """The fact's completion flag is 'Yes' (incomplete rides included)."""
    return F.col("is_complete") == F.lit("Yes")


def _facts(star: Star) -> DataFrame:
    return star.fact_rides.filter(F.col("ride_sk").isNotNull())


def _with_time(star: Star, facts: DataFrame) -> DataFrame:
    dt = star.dim_datetime.select("datetime_sk", "time", "iso_weekday", "year", "quarter", "month")
    return star_join(facts, dt, "datetime_sk").withColumn("hour", hour_of("time"))


def _with_route(star: Star, facts: DataFrame) -> DataFrame:
    loc = star.dim_location
    pk = loc.select(F.col("location_sk").alias("pickup_sk"), F.col("location_name").alias("origin"))
    dr = loc.select(F.col("location_sk").alias("drop_sk"), F.col("location_name").alias("destination"))
    return star_join(star_join(facts, pk, "pickup_sk"), dr, "drop_sk")


def _timed(source: Star | RideTotals) -> DataFrame:
    """Flagged rides with their hour, weekday and month."""
    rides = source.timed() if isinstance(source, RideTotals) else _with_time(source, _facts(source).filter(flagged()))
    return rides.filter(flagged())


def _money(c: Column) -> Column:
    return round2(c).cast("double")


def executive_kpis(star: Star) -> DataFrame:
    """One row: rides, completion, and revenue, distance and rating of completed rides.

    "Completed" here is the exact status, not the flag.
    """
    r = star.rides()
    done = F.col("booking_status") == F.lit(COMPLETED)
    amount = F.when(done, F.col("amount"))
    dist = F.when(done, F.col("distance_km"))
    agg = r.agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_if(F.coalesce(done, F.lit(False))).alias("completed"),
        F.count_if(F.coalesce(~done, F.lit(False))).alias("not_completed"),
        F.sum(amount).alias("_rev"),
        exact_avg(amount).alias("_ticket"),
        F.sum(dist).alias("_km"),
        F.avg(dist).alias("_avg_km"),
        F.avg(F.when(done, F.col("driver_rating"))).alias("_rating"),
    )
    return agg.select(
        F.col("rides").cast("long"),
        F.col("completed").cast("long"),
        F.col("not_completed").cast("long"),
        round2(pct(F.col("completed"), F.col("rides"))).alias("completion_pct"),
        _money(F.coalesce(F.col("_rev"), F.lit(0))).alias("revenue"),
        _money(F.col("_ticket")).alias("avg_ticket"),
        _money(F.coalesce(F.col("_km"), F.lit(0.0))).alias("total_km"),
        _money(F.col("_avg_km")).alias("avg_km"),
        _money(F.col("_rating")).alias("avg_rating"),
        _money(ratio(F.col("_rev").cast("double"), F.col("_km"))).alias("revenue_per_km"),
    )


def monthly_performance(star: Star | RideTotals) -> DataFrame:
    """Flagged rides per calendar month: volume, revenue, distance and rating."""
    t = _timed(star)
    g = t.groupBy("year", "quarter", "month").agg(*ride_figures(t))
    return g.select(
        F.col("year").cast("int"),
        F.col("quarter").cast("int"),
        F.col("month").cast("int"),
        cal.month_name(F.col("month")).alias("month_name"),
        F.col("rides").cast("long"),
        F.col("rides").cast("long").alias("completed"),
        _money(F.col("_rev")).alias("revenue"),
        _money(F.col("_ticket")).alias("avg_ticket"),
        _money(F.col("_km")).alias("total_km"),
        _money(F.col("_rating")).alias("avg_rating"),
    ).orderBy("year", "month")


def hourly_revenue(star: Star | RideTotals) -> DataFrame:
    """Flagged rides per hour of day with its day period."""
    t = _timed(star)
    g = t.groupBy("hour").agg(*ride_figures(t))
    return g.select(
        F.col("hour").cast("int"),
        cal.day_period(F.col("hour")).alias("day_period"),
        F.col("rides").cast("long"),
        _money(F.col("_rev")).alias("revenue"),
        _money(F.col("_ticket")).alias("avg_ticket"),
        _money(F.col("_km")).alias("total_km"),
        _money(F.col("_rating")).alias("avg_rating"),
    ).orderBy(F.desc("revenue"), "hour")


def weekday_performance(star: Star | RideTotals) -> DataFrame:
    """Flagged rides per ISO weekday, Monday first."""
    t = _timed(star)
    g = t.groupBy("iso_weekday").agg(*ride_figures(t))
    d = F.col("iso_weekday").cast("int")
    return g.select(
        d.alias("iso_weekday"),
        cal.weekday_name(d).alias("weekday_name"),
        cal.is_weekend(d).alias("is_weekend"),
        F.col("rides").cast("long"),
        _money(F.col("_rev")).alias("revenue"),
        _money(F.col("_ticket")).alias("avg_ticket"),
        _money(F.col("_avg_km")).alias("avg_km"),
        _money(F.col("_rating")).alias("avg_rating"),
    ).orderBy("iso_weekday")


def _route_groups(star: Star | RideTotals) -> DataFrame:
    if isinstance(star, RideTotals):
        t = star.routed().filter(flagged())
    else:
        t = _with_route(star, _facts(star).filter(flagged()))
    return t.groupBy("origin", "destination").agg(*ride_figures(t))


def top_routes_by_revenue(star: Star | RideTotals, n: int = 20) -> DataFrame:
    """The ``n`` directed routes with the highest flagged revenue (ties by name)."""
    top = _route_groups(star).orderBy(F.desc("_rev"), "origin", "destination").limit(n)
    return top.select(
        "origin",
        "destination",
        F.col("rides").cast("long"),
        _money(F.col("_rev")).alias("revenue"),
        _money(F.col("_ticket")).alias("avg_ticket"),
        _money(F.col("_avg_km")).alias("avg_km"),
        _money(ratio(F.col("_rev").cast("double"), F.col("_km"))).alias("revenue_per_km"),
        _money(F.col("_rating")).alias("avg_rating"),
        F.col("_rev").alias("_order"),
    ).orderBy(F.desc("_order"), "origin", "destination").drop("_order")


def top_routes_unrounded(star: Star | RideTotals, n: int = 10) -> DataFrame:
    """The ``n`` directed routes with the highest flagged revenue, unrounded."""
    top = _route_groups(star).orderBy(F.desc("_rev"), "origin", "destination").limit(n)
    return top.select(
        "origin",
        "destination",
        F.col("rides").cast("long"),
        F.col("_rev").cast("double").alias("revenue"),
        F.col("_ticket").cast("double").alias("avg_ticket"),
        F.col("_avg_km").cast("double").alias("avg_km"),
    ).orderBy(F.desc("revenue"), "origin", "destination")


def cancellation_impact(star: Star) -> DataFrame:
    """Non-completed rides by status and reasons with wait times and estimated loss.

    The loss multiplies a group's rides by the mean amount of all flagged rides.
    """
    mean_flagged = _facts(star).filter(flagged()).agg(exact_avg("amount")).scalar()
    g = star.rides().filter(F.col("booking_status") != F.lit(COMPLETED)).groupBy(
        F.col("booking_status").alias("status"),
        F.coalesce(F.col("driver_cancellation_reason"), F.lit("N/A")).alias("driver_reason"),
        F.coalesce(F.col("reason_for_cancelling_by_customer"), F.lit("N/A")).alias("customer_reason"),
    ).agg(
        F.count(F.lit(1)).alias("rides"),
        F.avg("avg_vtat").alias("_vtat"),
        F.avg("avg_ctat").alias("_ctat"),
    )
    # Stored, so that the total is taken from the groups and not from a second join.
    g = reliable_checkpoint(g)
    total = g.agg(F.sum("rides")).scalar()
    return g.select(
        "status",
        "driver_reason",
        "customer_reason",
        F.col("rides").cast("long"),
        round2(pct(F.col("rides"), total)).alias("share_pct"),
        _money(F.col("_vtat")).alias("avg_vtat"),
        _money(F.col("_ctat")).alias("avg_ctat"),
        _money(F.col("rides") * mean_flagged).alias("estimated_loss"),
    ).orderBy(F.desc("rides"), "status", "driver_reason", "customer_reason")


def vehicle_performance(star: Star | RideTotals) -> DataFrame:
    """Per vehicle type: volume, completion, flagged revenue and distance, rating of all rides."""
    r = star.rides()
    flag = F.coalesce(flagged(), F.lit(False))
    stands_for = F.col("rides") if isinstance(star, RideTotals) else F.lit(1)
    completed = F.sum(F.when(flag, stands_for).otherwise(0)).alias("completed")
    g = r.groupBy("vehicle_type").agg(*ride_figures(r, where=flag), completed)
    return g.select(
        "vehicle_type",
        F.col("rides").cast("long"),
        F.col("completed").cast("long"),
        round2(pct(F.col("completed"), F.col("rides"))).alias("completion_pct"),
        _money(F.coalesce(F.col("_rev"), F.lit(0))).alias("revenue"),
        _money(F.col("_ticket")).alias("avg_ticket"),
        _money(F.col("_avg_km")).alias("avg_km"),
        _money(F.col("_rating")).alias("avg_rating"),
        _money(ratio(F.coalesce(F.col("_rev"), F.lit(0)).cast("double"), F.col("_km"))).alias("revenue_per_km"),
    ).orderBy(F.desc("revenue"), "vehicle_type")


def payment_mix(star: Star | RideTotals) -> DataFrame:
    """Flagged rides and revenue per payment method with shares of the totals."""
    r = star.rides().filter(flagged())
    g = r.groupBy("payment_method").agg(*ride_figures(r))
    # Stored, so that the totals are taken from the groups and not from a second join.
    g = reliable_checkpoint(g)
    all_rides, all_rev = g.agg(F.sum("rides")).scalar(), g.agg(F.sum("_rev")).scalar()
    return g.select(
        "payment_method",
        F.col("rides").cast("long"),
        round2(pct(F.col("rides"), all_rides)).alias("rides_pct"),
        _money(F.col("_rev")).alias("revenue"),
        _money(F.try_divide(F.col("_rev") * 100, F.nullif(all_rev, F.lit(0)))).alias("revenue_pct"),
        _money(F.col("_ticket")).alias("avg_ticket"),
        _money(F.col("_rating")).alias("avg_rating"),
    ).orderBy(F.desc("revenue"), "payment_method")


def rating_band(rating: Column) -> Column:
    """Star band of a driver rating; below 1 is 'Unrated'."""
    return (
        F.when(rating >= 4.5, F.lit("5 stars (4.5-5.0)"))
        .when(rating >= 4, F.lit("4 stars (4.0-4.4)"))
        .when(rating >= 3, F.lit("3 stars (3.0-3.9)"))
        .when(rating >= 2, F.lit("2 stars (2.0-2.9)"))
        .when(rating >= 1, F.lit("1 star (1.0-1.9)"))
        .otherwise(F.lit("Unrated"))
    )


def rating_bands(star: Star) -> DataFrame:
    """Flagged rated rides per driver-rating band with share, ticket and distance."""
    rated = _facts(star).filter(flagged() & F.col("driver_rating").isNotNull())
    total = rated.agg(F.count(F.lit(1))).scalar()
    g = rated.groupBy(rating_band(F.col("driver_rating")).alias("rating_band")).agg(
        F.count(F.lit(1)).alias("rides"),
        exact_avg("amount").alias("_ticket"),
        F.avg("distance_km").alias("_avg_km"),
    )
    return g.select(
        "rating_band",
        F.col("rides").cast("long"),
        round2(pct(F.col("rides"), total)).alias("share_pct"),
        _money(F.col("_ticket")).alias("avg_ticket"),
        _money(F.col("_avg_km")).alias("avg_km"),
    ).orderBy("rating_band")


def opportunity_matrix(star: Star | RideTotals, fractional_volume: bool = False) -> DataFrame:
    """Weekday x day-period grid of flagged rides and revenue with an opportunity score.

    score = 50 * volume term + 50 * revenue / largest cell revenue.  The volume
    term is rides integer-divided by the largest cell's rides (so 1 only for the
    busiest cells) unless ``fractional_volume`` asks for the plain ratio.
    """
    t = _timed(star)
    g = t.groupBy(
        F.col("iso_weekday"),
        cal.day_period_long(F.col("hour")).alias("day_period"),
    ).agg(*ride_figures(t))
    g = ratio_to_max(g, "rides", integer=not fractional_volume, name="_volume")
    g = ratio_to_max(g, "_rev", name="_value")
    volume, value = F.col("_volume"), F.col("_value")
    score = volume * 50.0 + value * 50.0
    period_rank = (
        F.when(F.col("day_period").startswith("Night"), 1)
        .when(F.col("day_period").startswith("Morning"), 2)
        .when(F.col("day_period").startswith("Afternoon"), 3)
        .otherwise(4)
    )
    return g.select(
        cal.weekday_name(F.col("iso_weekday")).alias("weekday_name"),
        "day_period",
        F.col("rides").cast("long"),
        _money(F.col("_rev")).alias("revenue"),
        _money(F.col("_ticket")).alias("avg_ticket"),
        _money(F.col("_rating")).alias("avg_rating"),
        _money(score).alias("score"),
        F.col("iso_weekday").alias("_d"),
        period_rank.alias("_p"),
    ).orderBy("_d", "_p").drop("_d", "_p")


def cancellation_rate_by_pickup(star: Star) -> DataFrame:
    """Per pickup place: bookings, cancellations, no-driver bookings and their shares.

    Places with many cancellations or unserved requests point at thin driver
    supply.  Every booking counts; facts without a pickup place drop out.
    """
    loc = star.dim_location.select(F.col("location_sk").alias("pickup_sk"), F.col("location_name").alias("pickup_location"))
    r = star_join(star.rides(), loc, "pickup_sk")
    cancelled = F.coalesce(F.col("is_cancelled") == F.lit("Yes"), F.lit(False))
    no_driver = F.coalesce(F.col("booking_status") == F.lit("No Driver Found"), F.lit(False))
    g = r.groupBy("pickup_location").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(cancelled).alias("cancelled"),
        F.count_if(no_driver).alias("no_driver"),
    )
    return g.select(
        "pickup_location",
        F.col("bookings").cast("long"),
        F.col("cancelled").cast("long"),
        F.col("no_driver").cast("long"),
        round2(pct(F.col("cancelled"), F.col("bookings"))).alias("cancelled_pct"),
        round2(pct(F.col("no_driver"), F.col("bookings"))).alias("no_driver_pct"),
    ).orderBy(F.desc("cancelled_pct"), "pickup_location")


def customer_repeat_rate(star: Star) -> DataFrame:
    """Per month: customers with a flagged ride, and how many ride again the next month.

    Rides without a customer ID are left out.  The last month has no following
    month yet, so its ``returning`` and ``returning_pct`` are NULL.  Monthly
    activity is one row per customer and month, and the next active month is read
    within a customer's few rows, so the work grows with customer-months.
    """
    known = star.dim_customer.filter(F.col("customer_id") != F.lit(MISSING_ID)).select("customer_sk")
    t = _with_time(star, _facts(star).filter(flagged()))
    active = t.select("customer_sk", (F.col("year") * 12 + F.col("month") - 1).alias("m")).distinct()
    active = active.join(known, "customer_sk", "left_semi")
    following = F.lead("m").over(Window.partitionBy("customer_sk").orderBy("m"))
    g = reliable_checkpoint(
        active.withColumn("_next", following)
        .groupBy("m")
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("_next") == F.col("m") + 1).alias("returning"))
    )
    returning = F.when(F.col("m") < g.agg(F.max("m")).scalar(), F.col("returning"))
    return g.select(
        (F.floor(F.col("m") / 12)).cast("int").alias("year"),
        (F.col("m") % 12 + 1).cast("int").alias("month"),
        F.col("customers").cast("long"),
        returning.cast("long").alias("returning"),
        round2(pct(returning, F.col("customers"))).alias("returning_pct"),
    ).orderBy("year", "month")


def demand_by_route_hour(star: Star) -> DataFrame:
    """Flagged rides and revenue per directed route and hour of day.

    Shows when each route is busy, to position drivers ahead of peaks.  Facts
    without a booked minute or without both places drop out.
    """
    t = _with_route(star, _with_time(star, _facts(star).filter(flagged())))
    g = t.groupBy("origin", "destination", "hour").agg(
        F.count(F.lit(1)).alias("rides"), F.sum("amount").alias("_rev")
    )
    return g.select(
        "origin", "destination", F.col("hour").cast("int"), F.col("rides").cast("long"),
        _money(F.col("_rev")).alias("revenue"),
    ).orderBy("origin", "destination", "hour")
