"""Dimensions and the fact of the ride star schema, built from silver rows.

Every dimension is an aggregate (map-side combined before its shuffle), so a
key that dominates the input shrinks to one row per input partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions import calendar as cal
from ridelake.functions.parse import minute_key
from ridelake.operators.cleaning import add_amount_per_km, add_status_flags
from ridelake.operators.lookups import DERIVED_KEYS_UPTO, derived_key
from ridelake.schemas import RIDE_ATTRIBUTES


def with_minute_key(silver: DataFrame) -> DataFrame:
    """Add ``minute_key`` (yyyyMMddHHmm; NULL when date or time is NULL)."""
    return silver.withColumn("minute_key", minute_key(F.col("date"), F.col("time")))


def build_dim_datetime(silver: DataFrame) -> DataFrame:
    """One row per booked minute with calendar attributes.

    ``time`` is the earliest time booked within the minute.  Calendar parts
    come from the date itself, so no session time zone can shift them.
    """
    g = (
        with_minute_key(silver)
        .filter(F.col("minute_key").isNotNull())
        .groupBy("minute_key")
        .agg(F.min("date").alias("date"), F.min("time").alias("time"))
    )
    dow = cal.iso_weekday(F.col("date"))
    return g.select(
        "minute_key",
        "date",
        "time",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        dow.alias("iso_weekday"),
        cal.is_weekend(dow).alias("is_weekend"),
    )


def build_dim_customer(silver: DataFrame) -> DataFrame:
    """One row per customer ID with the earliest booking date of any status."""
    return silver.groupBy("customer_id").agg(F.min("date").alias("first_ride_date"))


def build_dim_location(silver: DataFrame) -> DataFrame:
    """Every non-NULL place seen as pickup or drop (exact text); region and zone NULL."""
    names = silver.select(F.explode(F.array("pickup_location", "drop_location")).alias("location_name"))
    return (
        names.filter(F.col("location_name").isNotNull())
        .distinct()
        .select(
            "location_name",
            F.lit(None).cast("string").alias("region"),
            F.lit(None).cast("string").alias("zone"),
        )
    )


def build_dim_ride(silver: DataFrame) -> DataFrame:
    """Distinct combinations of the eight ride attributes (NULL equals NULL)."""
    return silver.select(*RIDE_ATTRIBUTES).distinct()


def assign_surrogate_keys(df: DataFrame, sk: str) -> DataFrame:
    """Give every row a unique positive long ``sk``; the keys carry no other meaning.

    Store the result before using it: a row's key is fixed by the write that
    stores the row, so nothing may shuffle or join in between.
    """
    return df.withColumn(sk, F.monotonically_increasing_id() + 1)


def store_with_derived_keys(
    df: DataFrame, natural: Sequence[str], sk: str, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Store ``df`` with a unique ``sk`` that follows from its natural value, one row for each.

    Facts can then name a row without a join.  Rows that would share a key are very rare;
    they get other keys, and all rows are stored again for them.
    """
    stored = store(df.withColumn(sk, derived_key(natural)))
    shared = stored.groupBy(sk).count().where("count > 1").select(sk, F.lit(True).alias("_shared"))
    if shared.isEmpty():
        return stored
    apart = F.monotonically_increasing_id() + F.lit(DERIVED_KEYS_UPTO + 1)
    marked = stored.join(shared, sk, "left")
    return store(marked.withColumn(sk, F.when(F.col("_shared"), apart).otherwise(F.col(sk))).drop("_shared"))


def fact_measures(keyed: DataFrame, strict: bool = False) -> DataFrame:
    """Fact measures and flags from silver columns (after the key lookups)."""
    return (
        keyed.withColumns(
            {
                "amount": F.col("booking_value"),
                "distance_km": F.col("ride_distance"),
                "driver_rating": F.col("driver_ratings"),
            }
        )
        .transform(add_amount_per_km)
        .transform(add_status_flags, strict)
    )
