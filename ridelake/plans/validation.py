"""Reconciliation of the layers and post-load metrics of the star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.numeric import pct
from ridelake.functions.parse import missing_to_null
from ridelake.operators.cleaning import completed
from ridelake.operators.profiling import distinct_with_null
from ridelake.operators.ranking import exact_quantiles
from ridelake.plans.gold import Star


def _layer_counts(df: DataFrame, key) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        distinct_with_null(key).alias("_d"),
        F.count_distinct("booking_status").alias("distinct_statuses"),
        F.count_if(F.coalesce(F.col("booking_status").contains("Cancel"), F.lit(False))).alias("cancellations"),
    ).select(
        "rows",
        (F.col("rows") - F.coalesce("_d", F.lit(0))).alias("duplicate_ids"),
        "distinct_statuses",
        "cancellations",
    )


def reconcile_layers(view: DataFrame, silver: DataFrame) -> DataFrame:
    """Rows, duplicate IDs, distinct statuses and cancellations per layer, with differences.

    Raw IDs are compared as stored (quotes kept, every missing value one key).
    """
    raw_c = _layer_counts(view, missing_to_null("booking_id"))
    sil_c = _layer_counts(silver, F.col("booking_id"))
    metrics = ["rows", "duplicate_ids", "distinct_statuses", "cancellations"]

    def longify(df: DataFrame, name: str) -> DataFrame:
        arr = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("long").alias(name)) for m in metrics])
        return df.select(F.explode(arr).alias("r")).select("r.*")

    j = longify(raw_c, "raw").join(longify(sil_c, "silver"), "metric")
    order = F.array_position(F.array(*[F.lit(m) for m in metrics]), F.col("metric"))
    return j.select(
        "metric",
        "raw",
        "silver",
        (F.col("raw") - F.col("silver")).alias("difference"),
        pct(F.col("raw") - F.col("silver"), F.col("raw")).alias("pct"),
    ).orderBy(order)


def silver_summary(view: DataFrame, silver: DataFrame, premium_threshold: float = 1400) -> DataFrame:
    """Size, completion, premium rides and mean fare and distance of completed silver rides."""
    raw_rows = view.agg(F.count(F.lit(1))).scalar()
    done = completed()
    s = silver.agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_if(done).alias("completed"),
        F.count_if(done & (F.col("booking_value") > premium_threshold)).alias("premium"),
        F.avg(F.when(done, F.col("booking_value").cast("double"))).alias("mean_value"),
        F.avg(F.when(done, F.col("ride_distance"))).alias("mean_distance"),
    )
    return s.select(
        raw_rows.cast("long").alias("raw_rows"),
        F.col("silver_rows").cast("long"),
        (raw_rows - F.col("silver_rows")).cast("long").alias("removed"),
        F.col("completed").cast("long"),
        pct(F.col("completed"), F.col("silver_rows")).alias("completed_pct"),
        F.col("premium").cast("long"),
        "mean_value",
        "mean_distance",
    )


def _fare_stats(df: DataFrame) -> DataFrame:
    done = df.filter(completed()).select(F.col("booking_value").cast("double").alias("booking_value"))
    med = exact_quantiles(done, ["booking_value"], [0.5], ["median"]).select("median")
    mom = done.agg(
        F.max("booking_value").alias("max"),
        F.avg("booking_value").alias("mean"),
        F.stddev_samp("booking_value").alias("stddev"),
    )
    return mom.select("max", "mean", med.select("median").scalar().alias("median"), "stddev")


def compare_distributions(view: DataFrame, silver: DataFrame) -> DataFrame:
    """Max, mean, median and sample stddev of completed fares before and after cleaning."""
    stats = ["max", "mean", "median", "stddev"]
    r, s = _fare_stats(view), _fare_stats(silver)
    rows = []
    for i, st in enumerate(stats):
        rv, sv = r.select(st).scalar(), s.select(st).scalar()
        rows.append((i, st, rv, sv))
    spark = view.sparkSession
    base = spark.range(1)
    parts = [
        base.select(
            F.lit(i).alias("_i"),
            F.lit(st).alias("statistic"),
            rv.cast("double").alias("raw"),
            sv.cast("double").alias("silver"),
        )
        for i, st, rv, sv in rows
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "statistic",
        "raw",
        "silver",
        F.try_divide((F.col("silver") - F.col("raw")) * 100.0, F.nullif(F.col("raw"), F.lit(0.0))).alias("change_pct"),
        "_i",
    ).orderBy("_i").drop("_i")


def datetime_coverage(dim_datetime: DataFrame) -> DataFrame:
    """Rows, first and last date, distinct and duplicate minute keys."""
    return dim_datetime.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("minute_key").alias("distinct_keys"),
    ).select(
        F.col("rows").cast("long"),
        "first_date",
        "last_date",
        F.col("distinct_keys").cast("long"),
        (F.col("rows") - F.col("distinct_keys")).cast("long").alias("duplicate_keys"),
    )


def table_row_counts(star: Star) -> DataFrame:
    """Row count of each of the five gold tables."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in star.tables().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_metrics(star: Star) -> DataFrame:
    """Twelve metrics: fact rows, flag counts, dimension sizes, totals and mean ratings.

    All fact metrics come from one pass over the fact.
    """
    f = star.fact_rides.agg(
        F.count(F.lit(1)).cast("double").alias("fact_rows"),
        F.count_if(F.col("is_complete") == "Yes").cast("double").alias("flag_complete"),
        F.count_if(F.col("is_cancelled") == "Yes").cast("double").alias("flag_cancelled"),
        F.count_if(F.col("is_incomplete") == "Yes").cast("double").alias("flag_incomplete"),
        F.sum("amount").cast("double").alias("total_amount"),
        F.sum("distance_km").cast("double").alias("total_distance"),
        F.avg("driver_rating").cast("double").alias("avg_driver_rating"),
        F.avg("customer_rating").cast("double").alias("avg_customer_rating"),
    )
    dims = {
        name: star.tables()[name].agg(F.count(F.lit(1))).scalar().cast("double")
        for name in ("dim_datetime", "dim_customer", "dim_location", "dim_ride")
    }
    order = [
        "fact_rows", "flag_complete", "flag_cancelled", "flag_incomplete",
        "dim_datetime_rows", "dim_customer_rows", "dim_location_rows", "dim_ride_rows",
        "total_amount", "total_distance", "avg_driver_rating", "avg_customer_rating",
    ]
    cols = {m: F.col(m) for m in order if not m.startswith("dim_")}
    for name, val in dims.items():
        cols[f"{name}_rows"] = val
    arr = F.array(*[F.struct(F.lit(m).alias("metric"), cols[m].alias("value")) for m in order])
    return f.select(F.explode(arr).alias("r")).select("r.*")
