"""The warehouse job: silver rows -> star schema (four dimensions, one fact).

Dimensions are aggregates of silver.  Their surrogate keys follow from the natural
values, so facts need no shuffle to find them in a large dimension.  The fact resolves its
five foreign keys by natural value (a NULL natural value gives a NULL key), adds the fare
per kilometre and the three status flags, and is checked against every key
and foreign-key rule before the five tables are switched together.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators import dimensions as D
from ridelake.operators.lookups import lookup_composite_key, lookup_key, lookup_role_keys, star_join
from ridelake.operators.merge import insert_if_absent, upsert_scd1
from ridelake.operators.quality import (
    require_no_violations,
    require_surrogate_keys,
    star_constraint_report,
    surrogate_key_report,
)
from ridelake.operators.ranking import reliable_checkpoint
from ridelake.schemas import FACT_RIDES_SCHEMA, GOLD_PARTITIONS, GOLD_SCHEMAS, GOLD_TABLES, RIDE_ATTRIBUTES
from ridelake.sources.keyed_table import KeyedTable
from ridelake.sources.warehouse import Load, Warehouse


@dataclass
class Star:
    """The five gold tables."""

    dim_datetime: DataFrame
    dim_customer: DataFrame
    dim_location: DataFrame
    dim_ride: DataFrame
    fact_rides: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in GOLD_TABLES}

    def rides(self) -> DataFrame:
        """Facts with their ride attributes (inner join through ``ride_sk``)."""
        return star_join(self.fact_rides, self.dim_ride, "ride_sk")

    @classmethod
    def from_warehouse(cls, wh: Warehouse) -> "Star":
        return cls(**{name: wh.read(name, GOLD_SCHEMAS[name]) for name in GOLD_TABLES})


# How each dimension is made from silver, its natural key and its surrogate key.
DIMENSIONS = {
    "dim_datetime": (D.build_dim_datetime, ["minute_key"], "datetime_sk"),
    "dim_customer": (D.build_dim_customer, ["customer_id"], "customer_sk"),
    "dim_location": (D.build_dim_location, ["location_name"], "location_sk"),
    "dim_ride": (D.build_dim_ride, list(RIDE_ATTRIBUTES), "ride_sk"),
}


def build_fact(silver: DataFrame, dims: dict[str, DataFrame], strict: bool = False, last_key: int = 0) -> DataFrame:
    """One fact row per silver row with resolved foreign keys, measures and flags.

    ``dims`` must hold every value of ``silver``; publishing a star checks that.
    ``booking_sk`` is numbered above ``last_key`` in the last step, so the write
    that stores a row also fixes its key; store the result before using it.
    """
    sizes = {name: df.count() for name, df in dims.items()}
    rows = D.with_minute_key(silver)
    keyed = lookup_key(rows, dims["dim_datetime"], ["minute_key"], "datetime_sk", sizes["dim_datetime"], complete=True)
    # Small dimensions first: a lookup that shuffles then moves rows whose texts are keys already.
    keyed = lookup_role_keys(
        keyed,
        dims["dim_location"],
        "location_name",
        "location_sk",
        {"pickup_location": "pickup_sk", "drop_location": "drop_sk"},
        sizes["dim_location"],
        probe=rows,
        complete=True,
    )
    keyed = lookup_composite_key(
        keyed, dims["dim_ride"], list(RIDE_ATTRIBUTES), "ride_sk", sizes["dim_ride"], probe=rows, complete=True
    )
    keyed = lookup_key(
        keyed, dims["dim_customer"], ["customer_id"], "customer_sk", sizes["dim_customer"], probe=rows, complete=True
    )
    fact = D.fact_measures(keyed, strict).withColumn("loaded_at", F.localtimestamp())
    fact = D.assign_surrogate_keys(fact, "booking_sk").withColumn("booking_sk", F.col("booking_sk") + F.lit(last_key))
    return fact.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT_RIDES_SCHEMA.fields])


def _store_aside(_name: str, rows: DataFrame) -> DataFrame:
    return reliable_checkpoint(rows)


def build_star(silver: DataFrame, strict: bool = False, store: Callable[[str, DataFrame], DataFrame] = _store_aside) -> Star:
    """Build all five tables; ``store`` writes each by name and returns it read back."""
    dims = {
        name: D.store_with_derived_keys(build(silver), natural, sk, partial(store, name))
        for name, (build, natural, sk) in DIMENSIONS.items()
    }
    return Star(fact_rides=store("fact_rides", build_fact(silver, dims, strict)), **dims)


def create_warehouse(wh: Warehouse) -> list[str]:
    """Create the five gold tables if absent; return their names."""
    for name, schema in GOLD_SCHEMAS.items():
        wh.create_if_absent(name, schema, GOLD_PARTITIONS.get(name))
    return list(GOLD_TABLES)


def _replacer(load: Load) -> Callable[[str, DataFrame], DataFrame]:
    return lambda name, rows: load.replace(name, rows, GOLD_SCHEMAS[name], GOLD_PARTITIONS.get(name))


def _publish_checked(load: Load) -> Star:
    """Switch to the load's star if it keeps every rule; raise and leave the earlier star if not."""
    star = Star(**{name: load.read(name, GOLD_SCHEMAS[name]) for name in GOLD_TABLES})
    require_surrogate_keys(surrogate_key_report(star))
    require_no_violations(star_constraint_report(star), "gold star")
    load.publish()
    return star


def refresh_tables(wh: Warehouse, star: Star) -> Star:
    """Replace the gold tables with the given star, all five at once.

    A star with missing or repeated keys, or with foreign keys that lead nowhere,
    is refused and the stored tables stay.
    """
    load = wh.begin()
    for name, rows in star.tables().items():
        _replacer(load)(name, rows)
    return _publish_checked(load)


def silver_to_gold(silver: DataFrame, wh: Warehouse, strict: bool = False) -> Star:
    """Build the star beside the stored one, check it, then switch to it."""
    create_warehouse(wh)
    load = wh.begin()
    build_star(silver, strict, _replacer(load))
    return _publish_checked(load)


def extend_star(silver: DataFrame, wh: Warehouse) -> Star:
    """Merge later silver rows into the stored star.

    Customers take their new first ride date; other dimensions gain the rows they
    lack; all stored rows keep their surrogate keys.  Facts are added for
    unseen bookings only, linked through the merged dimensions, and stored facts
    never change.  All tables switch together.

    The cost follows the new rows: stored bookings are asked for through the
    filters that earlier loads left, and only new facts are checked.
    """
    stored = Star.from_warehouse(wh)
    load = wh.begin()
    customers = upsert_scd1(stored.dim_customer, D.build_dim_customer(silver), "customer_id", "customer_sk", ["first_ride_date"])
    dims = {"dim_customer": load.replace("dim_customer", customers, GOLD_SCHEMAS["dim_customer"])}
    for name in ("dim_datetime", "dim_location", "dim_ride"):
        build, natural, sk = DIMENSIONS[name]
        dims[name] = load.append(name, insert_if_absent(getattr(stored, name), build(silver), natural, sk), GOLD_SCHEMAS[name])
    facts = KeyedTable(load, "fact_rides", "booking_id", FACT_RIDES_SCHEMA, "booking_sk", GOLD_PARTITIONS["fact_rides"])
    last_key = facts.last_number()
    added = facts.append(build_fact(reliable_checkpoint(facts.unseen(silver)), dims, last_key=last_key))
    require_sound_extension(Star(fact_rides=added, **dims), stored, last_key)
    load.publish()
    return Star(fact_rides=load.read("fact_rides", FACT_RIDES_SCHEMA), **dims)


def require_sound_extension(extension: Star, stored: Star, last_key: int) -> None:
    """Refuse new facts or merged dimensions that would break the stored star.

    ``extension`` holds the new facts alone, with the merged dimensions.  Stored facts were
    checked when they were added; they stay right as long as every stored customer keeps its
    key (the other dimensions only grow) and new facts are numbered above ``last_key``.
    """
    require_surrogate_keys(surrogate_key_report(extension))
    kept = extension.dim_customer.select("customer_id", "customer_sk")
    lost = stored.dim_customer.join(kept, ["customer_id", "customer_sk"], "left_anti").agg(F.count(F.lit(1)).alias("violations"))
    low = extension.fact_rides.agg(F.count_if(F.col("booking_sk") <= last_key).alias("violations"))
    rules = star_constraint_report(extension).union(lost.select(F.lit("customer_kept"), "violations"))
    require_no_violations(rules.union(low.select(F.lit("fact_number"), "violations")), "extended star")


def last_booking_key(star: Star) -> int:
    """The largest ``booking_sk``; later loads number their facts above it."""
    return star.fact_rides.agg(F.coalesce(F.max("booking_sk"), F.lit(0))).first()[0]


def natural_values(star: Star, ride: bool = True) -> DataFrame:
    """Facts with the dimension values that their keys lead to (NULL for a NULL key).

    ``ride`` adds the vehicle, status and payment of the ride dimension.
    """
    loc = star.dim_location
    pickup = loc.select(F.col("location_sk").alias("pickup_sk"), F.col("location_name").alias("pickup_location"))
    drop = loc.select(F.col("location_sk").alias("drop_sk"), F.col("location_name").alias("drop_location"))
    out = star_join(star.fact_rides, star.dim_datetime.select("datetime_sk", "minute_key"), "datetime_sk", how="left")
    out = star_join(out, star.dim_customer, "customer_sk", how="left")
    out = star_join(star_join(out, pickup, "pickup_sk", how="left"), drop, "drop_sk", how="left")
    if ride:
        attributes = star.dim_ride.select("ride_sk", "vehicle_type", "booking_status", "payment_method")
        out = star_join(out, attributes, "ride_sk", how="left")
    return out


def fact_with_natural_keys(star: Star) -> DataFrame:
    """The fact with its natural values: booking, minute, customer and places."""
    return natural_values(star, ride=False).select(
        "booking_id", "minute_key", "customer_id", "pickup_location", "drop_location", "amount",
        "distance_km", "driver_rating", "customer_rating", "amount_per_km", "is_complete",
        "is_cancelled", "is_incomplete",
    )


def star_roundtrip(star: Star) -> DataFrame:
    """Recover each booking's natural values through the star's keys (left joins)."""
    return natural_values(star).select(
        "booking_id", "customer_id", "pickup_location", "drop_location", "vehicle_type",
        "booking_status", "payment_method", "minute_key",
    )
