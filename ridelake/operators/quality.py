"""Constraint checks and reconciliation figures for silver and the star.

Every check is a count of offending rows computed with one aggregate, so a
report costs a scan (plus an anti-join per foreign key), never a collect.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.schemas import SILVER_TEXT_LIMITS


class ConstraintViolation(RuntimeError):
    """Raised by a loader when a table would break a declared rule."""


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """One row, ``violations``: rows whose key is NULL or shared with another row."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("cnt"))
    bad = F.when(F.col(key).isNull() | (F.col("cnt") > 1), F.col("cnt")).otherwise(F.lit(0))
    return counts.agg(F.coalesce(F.sum(bad), F.lit(0)).cast("long").alias("violations"))


def length_violations(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """One row, ``violations``: rows with any text longer than its limit (characters)."""
    cond = F.lit(False)
    for c, n in limits.items():
        cond = cond | F.coalesce(F.char_length(c) > n, F.lit(False))
    return df.agg(F.count_if(cond).cast("long").alias("violations"))


def orphan_violations(fact: DataFrame, fk: str, dim: DataFrame, sk: str) -> DataFrame:
    """One row, ``violations``: rows with a non-NULL foreign key that has no dimension row.

    Facts are counted per key first, so a key that many facts share is one row in the join.
    """
    used = fact.filter(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("cnt"))
    orphans = used.join(dim.select(F.col(sk).alias(fk)), fk, "left_anti")
    return orphans.agg(F.coalesce(F.sum("cnt"), F.lit(0)).cast("long").alias("violations"))


SURROGATE_KEYS = {
    "dim_datetime": "datetime_sk",
    "dim_customer": "customer_sk",
    "dim_location": "location_sk",
    "dim_ride": "ride_sk",
    "fact_rides": "booking_sk",
}


def surrogate_key_report(star) -> DataFrame:
    """Per gold table: its rows, rows without a surrogate key, and rows that share theirs."""
    parts = []
    for name, sk in SURROGATE_KEYS.items():
        counts = getattr(star, name).groupBy(sk).agg(F.count(F.lit(1)).alias("cnt"))
        missing = F.when(F.col(sk).isNull(), F.col("cnt"))
        repeated = F.when(F.col(sk).isNotNull() & (F.col("cnt") > 1), F.col("cnt"))
        parts.append(
            counts.agg(
                F.coalesce(F.sum("cnt"), F.lit(0)).cast("long").alias("rows"),
                F.coalesce(F.sum(missing), F.lit(0)).cast("long").alias("missing_keys"),
                F.coalesce(F.sum(repeated), F.lit(0)).cast("long").alias("repeated_keys"),
            ).select(F.lit(name).alias("table_name"), "rows", "missing_keys", "repeated_keys")
        )
    return reduce(DataFrame.unionByName, parts)


def require_surrogate_keys(report: DataFrame) -> None:
    """Raise :class:`ConstraintViolation` when a table has missing or repeated surrogate keys."""
    bad = report.filter((F.col("missing_keys") > 0) | (F.col("repeated_keys") > 0)).collect()  # one row per table
    if bad:
        detail = ", ".join(f"{r.table_name}: {r.missing_keys} missing, {r.repeated_keys} repeated" for r in bad)
        raise ConstraintViolation(f"surrogate keys are not unique and filled: {detail}")


def _rule(name: str, one_row: DataFrame) -> DataFrame:
    return one_row.select(F.lit(name).alias("rule"), "violations")


def silver_constraint_report(silver: DataFrame, limits: Mapping[str, int] = SILVER_TEXT_LIMITS) -> DataFrame:
    """Rules 'silver_key' and 'silver_length'."""
    present = {c: n for c, n in limits.items() if c in silver.columns}
    return _rule("silver_key", key_violations(silver, "booking_id")).unionByName(
        _rule("silver_length", length_violations(silver, present))
    )


def star_constraint_report(star) -> DataFrame:
    """Natural-key and foreign-key rules of the five gold tables."""
    parts = [
        _rule("datetime_key", key_violations(star.dim_datetime, "minute_key")),
        _rule("customer_key", key_violations(star.dim_customer, "customer_id")),
        _rule("location_key", key_violations(star.dim_location, "location_name")),
        _rule("fact_key", key_violations(star.fact_rides, "booking_id")),
        _rule("fk_datetime", orphan_violations(star.fact_rides, "datetime_sk", star.dim_datetime, "datetime_sk")),
        _rule("fk_customer", orphan_violations(star.fact_rides, "customer_sk", star.dim_customer, "customer_sk")),
        _rule("fk_ride", orphan_violations(star.fact_rides, "ride_sk", star.dim_ride, "ride_sk")),
        _rule("fk_pickup", orphan_violations(star.fact_rides, "pickup_sk", star.dim_location, "location_sk")),
        _rule("fk_drop", orphan_violations(star.fact_rides, "drop_sk", star.dim_location, "location_sk")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_constraints(silver: DataFrame, star) -> DataFrame:
    """One row per rule with the number of offending rows."""
    return silver_constraint_report(silver).unionByName(star_constraint_report(star))


def require_no_violations(report: DataFrame, what: str) -> None:
    """Raise :class:`ConstraintViolation` when any rule has offending rows."""
    bad = report.filter(F.col("violations") > 0).collect()  # at most one row per rule
    if bad:
        detail = ", ".join(f"{r['rule']}={r['violations']}" for r in bad)
        raise ConstraintViolation(f"{what} breaks its constraints: {detail}")


def dictionary_violations(silver: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Check silver rows against a data dictionary (one row per column and rule).

    Rules: 'required' (NULL values), 'max_length' (longer text), 'numeric'
    (absolute value, rounded half-up to the scale, of at least
    ``10^(precision - scale)``) and 'key' (NULL or shared values).  The
    dictionary is a small, fixed-size table, so its rules are read on the
    driver and turned into one aggregate over silver.
    """
    rules = dictionary.select(
        "column_name", "data_type", "max_length", "num_precision", "num_scale", "required", "is_key"
    ).collect()  # one row per silver column: bounded by the schema, not the data
    exprs, keys, names = [], [], []
    for r in rules:
        c = r["column_name"]
        if c not in silver.columns:
            raise ValueError(f"the data dictionary describes {c}, which the table lacks")
        col = F.col(c)
        if r["required"]:
            names.append((c, "required"))
            exprs.append(F.count_if(col.isNull()))
        if r["data_type"] == "VARCHAR" and r["max_length"] is not None:
            names.append((c, "max_length"))
            exprs.append(F.count_if(F.coalesce(F.char_length(col.cast("string")) > r["max_length"], F.lit(False))))
        if r["data_type"] == "NUMERIC" and r["num_precision"] is not None:
            p, s = int(r["num_precision"]), int(r["num_scale"] or 0)
            rounded = F.abs(F.round(col, s))
            names.append((c, "numeric"))
            exprs.append(F.count_if(F.coalesce(rounded >= F.lit(10 ** (p - s)), F.lit(False))))
        if r["is_key"]:
            keys.append(c)
    spark = silver.sparkSession
    parts = []
    if exprs:
        agg = silver.agg(*[e.cast("long").alias(f"v{i}") for i, e in enumerate(exprs)])
        stack = F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"v{i}").alias("violations"))
                    for i, (c, rule) in enumerate(names)
                ]
            )
        )
        parts.append(agg.select(stack.alias("r")).select("r.*"))
    for k in keys:
        parts.append(
            key_violations(silver, k).select(
                F.lit(k).alias("column_name"), F.lit("key").alias("rule"), "violations"
            )
        )
    if not parts:
        return spark.createDataFrame([], "column_name string, rule string, violations bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
