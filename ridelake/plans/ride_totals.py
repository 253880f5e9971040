"""Totals of the stored facts, so that reports need not read the facts again.

Facts never change once they are stored.  So each load of facts is summed once: per day
and hour, per route, and per vehicle and payment method.  A report adds up these few rows
and gives the same result as over the facts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions import calendar as cal
from ridelake.functions.numeric import exact_avg
from ridelake.functions.parse import hour_of
from ridelake.operators.lookups import star_join
from ridelake.plans.gold import Star
from ridelake.schemas import FACT_RIDES_SCHEMA
from ridelake.sources.warehouse import Warehouse

TOTALS = "ride_totals"
TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("part", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("is_complete", T.StringType()),
        T.StructField("rides", T.LongType()),
        T.StructField("amount", T.DecimalType(22, 2)),
        T.StructField("amount_n", T.LongType()),
        T.StructField("distance_km", T.DoubleType()),
        T.StructField("distance_km_n", T.LongType()),
        T.StructField("driver_rating", T.DoubleType()),
        T.StructField("driver_rating_n", T.LongType()),
        T.StructField("facts", T.StringType()),
    ]
)


@dataclass
class RideTotals:
    """Stored totals, for the reports to read in place of a star."""

    rows: DataFrame

    def timed(self) -> DataFrame:
        """Totals per booked day and hour."""
        date = F.col("date")
        return self.rows.where("part = 'time' AND date IS NOT NULL").withColumns(
            {"year": F.year(date), "quarter": F.quarter(date), "month": F.month(date), "iso_weekday": cal.iso_weekday(date)}
        )

    def routed(self) -> DataFrame:
        """Totals per directed route."""
        return self.rows.where("part = 'route' AND origin IS NOT NULL AND destination IS NOT NULL")

    def rides(self) -> DataFrame:
        """Totals per vehicle type and payment method."""
        return self.rows.where("part = 'ride'")


def ride_figures(rows: DataFrame, where: Column | None = None) -> list[Column]:
    """Aggregates over facts or over their totals.

    ``rides``; sum and mean of the fare, ``_rev`` and ``_ticket``, and of the distance,
    ``_km`` and ``_avg_km``; and the mean driver ``_rating``.  ``where`` says whose
    fares and distances count.
    """

    def picked(name: str) -> Column:
        return F.col(name) if where is None else F.when(where, F.col(name))

    if "rides" not in rows.columns:
        money, km = picked("amount"), picked("distance_km")
        return [
            F.count(F.lit(1)).alias("rides"), F.sum(money).alias("_rev"), exact_avg(money).alias("_ticket"),
            F.sum(km).alias("_km"), F.avg(km).alias("_avg_km"), F.avg("driver_rating").alias("_rating"),
        ]
    # The type of a sum over facts, so that means keep as many digits.
    money, km = F.sum(picked("amount")).cast("decimal(22,2)"), F.sum(picked("distance_km"))
    return [
        F.sum("rides").alias("rides"),
        money.alias("_rev"),
        F.try_divide(money, F.sum(picked("amount_n")).cast("decimal(20,0)")).alias("_ticket"),
        km.alias("_km"),
        F.try_divide(km, F.sum(picked("distance_km_n"))).alias("_avg_km"),
        F.try_divide(F.sum("driver_rating"), F.sum("driver_rating_n")).alias("_rating"),
    ]


def _totals(star: Star, facts: DataFrame) -> DataFrame:
    """Totals of ``facts`` for every part, in one pass."""
    places = star.dim_location
    minutes = star.dim_datetime.select("datetime_sk", "date", hour_of("time").cast("int").alias("hour"))
    rides = star.dim_ride.select("ride_sk", "vehicle_type", "payment_method")
    rows = star_join(facts, rides, "ride_sk")
    rows = star_join(rows, minutes, "datetime_sk", how="left")
    for key, name in (("pickup_sk", "origin"), ("drop_sk", "destination")):
        place = places.select(F.col("location_sk").alias(key), F.col("location_name").alias(name))
        rows = star_join(rows, place, key, how="left")
    parts = {"time": ["date", "hour"], "route": ["origin", "destination"], "ride": ["vehicle_type", "payment_method"]}
    columns = [c for part in parts.values() for c in part]
    part = F.when(F.grouping("date") == 0, "time").when(F.grouping("origin") == 0, "route").otherwise("ride")
    measures = ("amount", "distance_km", "driver_rating")
    return rows.groupingSets([[F.col(c) for c in (*p, "is_complete")] for p in parts.values()], *columns, "is_complete").agg(
        part.alias("part"),
        F.count(F.lit(1)).alias("rides"),
        *[F.sum(m).alias(m) for m in measures],
        *[F.count(m).alias(f"{m}_n") for m in measures],
    )


def update_totals(wh: Warehouse) -> RideTotals:
    """Sum the loads of facts that have no totals yet, and return all totals.

    After a load that replaced the facts, all totals are made anew.
    """
    load = wh.begin()
    folders = wh.folders("fact_rides")
    summed = {r.facts for r in wh.read(TOTALS, TOTALS_SCHEMA).select("facts").distinct().collect()} if wh.exists(TOTALS) else None
    changed = summed is None or not summed <= set(folders)
    if changed:
        summed = set()
        load.replace(TOTALS, wh.spark.createDataFrame([], TOTALS_SCHEMA), TOTALS_SCHEMA)
    star = Star.from_warehouse(wh)
    for folder in folders:
        facts = wh.read_folders("fact_rides", [folder], FACT_RIDES_SCHEMA)
        if folder not in summed and not facts.isEmpty():
            load.append(TOTALS, _totals(star, facts).withColumn("facts", F.lit(folder)), TOTALS_SCHEMA)
            changed = True
    if changed:
        load.publish()
    return RideTotals(wh.read(TOTALS, TOTALS_SCHEMA))
