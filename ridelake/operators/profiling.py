"""Profiles of booking lines: shape, gaps, duplicates, demand and distributions.

These read the raw view (every line, duplicates included, tokens as NULL,
measures and dates parsed) or silver.  Each is a single aggregate, a grouped
count, or a count joined to a small fixed spine (hours, weekdays, bins).

Several counts of one large table need a single pass: :func:`grouped_counts` stores
the lines per group, and the counting functions take these groups in place of lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions import calendar as cal
from ridelake.functions.numeric import pct
from ridelake.functions.parse import clean_id, is_missing, missing_to_null
from ridelake.operators.cleaning import completed
from ridelake.operators.lookups import keep_top_keys
from ridelake.operators.ranking import (
    approx_quantiles,
    equal_width_histogram,
    exact_quantiles,
    measures_long,
    quantiles_of_counts,
    reliable_checkpoint,
)


# In a table of groups: the booking lines that a row stands for.
N_LINES = "n_lines"


def count_lines(df: DataFrame, where: Column | None = None) -> Column:
    """Aggregate: the booking lines of ``df``, whether its rows are lines or groups of them."""
    if N_LINES not in df.columns:
        return F.count(F.lit(1)) if where is None else F.count_if(where)
    lines = F.col(N_LINES) if where is None else F.when(where, F.col(N_LINES))
    return F.coalesce(F.sum(lines), F.lit(0))


def grouped_counts(view: DataFrame, groupings: Sequence[Sequence[str]]) -> list[DataFrame]:
    """For each list of columns in ``groupings``, its groups with their number of lines, ``n_lines``.

    All are counted in one pass over ``view`` and stored together.
    """
    columns = list(dict.fromkeys(c for g in groupings for c in g))
    # Spark numbers a grouping by the columns it leaves out, the first as the highest bit.
    ids = [sum(1 << i for i, c in enumerate(reversed(columns)) if c not in g) for g in groupings]
    counts = view.groupingSets([[F.col(c) for c in g] for g in groupings], *columns).agg(
        F.grouping_id().alias("_grouping"), F.count(F.lit(1)).alias(N_LINES)
    )
    stored = reliable_checkpoint(counts)
    return [stored.where(F.col("_grouping") == i).select(*g, N_LINES) for i, g in zip(ids, groupings)]


def schema_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark type name, total rows, and values present (not NULL, not a missing token)."""
    fields = df.schema.fields
    exprs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        present = ~is_missing(f.name) if f.dataType.typeName() == "string" else F.col(f.name).isNotNull()
        exprs.append(F.count_if(present).alias(f"_p{i}"))
    agg = df.agg(*exprs)
    arr = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col("_rows").cast("long").alias("rows"),
                F.col(f"_p{i}").cast("long").alias("present"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return agg.select(F.explode(arr).alias("r")).select("r.*")


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: values that are NULL or a missing token, and their share of rows."""
    fields = df.schema.fields
    exprs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        miss = is_missing(f.name) if f.dataType.typeName() == "string" else F.col(f.name).isNull()
        exprs.append(F.count_if(miss).alias(f"_m{i}"))
    agg = df.agg(*exprs)
    arr = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"_m{i}").cast("long").alias("missing"),
                pct(F.col(f"_m{i}"), F.col("_rows")).alias("pct"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return agg.select(F.explode(arr).alias("r")).select("r.*")


def distinct_with_null(c) -> F.Column:
    """Distinct values, counting NULL as one more value when present."""
    return F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))


def duplicate_key_count(df: DataFrame, key: str = "booking_id") -> DataFrame:
    """Rows beyond the first per key: as stored (quotes kept), and with quotes removed.

    Every missing value (NULL or token) is one key in both counts.
    """
    stored = missing_to_null(key)
    cleaned = clean_id(key)
    keys = df.select(stored.alias("k_raw"), cleaned.alias("k_clean"))
    agg = keys.agg(
        F.count(F.lit(1)).alias("rows"),
        distinct_with_null(F.col("k_raw")).alias("d_raw"),
        F.count_distinct("k_clean").alias("d_clean"),
    )
    return agg.select(
        F.col("rows").cast("long"),
        (F.col("rows") - F.coalesce("d_raw", F.lit(0))).cast("long").alias("duplicates_raw"),
        (F.col("rows") - F.col("d_clean")).cast("long").alias("duplicates_clean"),
    )


def demand_by_hour(view: DataFrame) -> DataFrame:
    """Per hour with at least one valid time: all rows and completed rows."""
    return (
        view.filter(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(count_lines(view).cast("long").alias("rides"), count_lines(view, completed()).cast("long").alias("completed"))
        .select(F.col("hour").cast("int"), "rides", "completed")
        .orderBy("hour")
    )


def weekday_spine(spark) -> DataFrame:
    """Seven rows: ISO weekday 1..7 with its English name."""
    return spark.range(1, 8).select(
        F.col("id").cast("int").alias("iso_weekday"), cal.weekday_name(F.col("id").cast("int")).alias("weekday_name")
    )


def demand_by_weekday(view: DataFrame) -> DataFrame:
    """Completed rides for each weekday Monday..Sunday (zero when none)."""
    counts = (
        view.filter(completed() & F.col("date").isNotNull())
        .groupBy(cal.iso_weekday(F.col("date")).alias("iso_weekday"))
        .agg(count_lines(view).alias("completed"))
    )
    return (
        weekday_spine(view.sparkSession)
        .join(counts, "iso_weekday", "left")
        .select("iso_weekday", "weekday_name", F.coalesce("completed", F.lit(0)).cast("long").alias("completed"))
        .orderBy("iso_weekday")
    )


def status_distribution(view: DataFrame, status: str = "booking_status") -> DataFrame:
    """Count per non-NULL status with its share of known statuses and of all rows."""
    totals = view.agg(count_lines(view).alias("all"), count_lines(view, F.col(status).isNotNull()).alias("known"))
    all_rows, known = totals.select("all").scalar(), totals.select("known").scalar()
    g = view.filter(F.col(status).isNotNull()).groupBy(status).agg(count_lines(view).alias("rides"))
    return g.select(
        F.col(status).alias("booking_status"),
        F.col("rides").cast("long"),
        pct(F.col("rides"), known).alias("pct_known"),
        pct(F.col("rides"), all_rows).alias("pct_all"),
    ).orderBy(F.desc("rides"), "booking_status")


def vehicle_distribution(view: DataFrame) -> DataFrame:
    """Rows per non-NULL vehicle type."""
    return (
        view.filter(F.col("vehicle_type").isNotNull())
        .groupBy("vehicle_type")
        .agg(count_lines(view).cast("long").alias("rides"))
        .orderBy(F.desc("rides"), "vehicle_type")
    )


def route_counts(view: DataFrame) -> DataFrame:
    """Rows per directed route (pickup and drop both present)."""
    return (
        view.filter(F.col("pickup_location").isNotNull() & F.col("drop_location").isNotNull())
        .groupBy("pickup_location", "drop_location")
        .agg(count_lines(view).alias("rides"))
    )


def route_concentration(view: DataFrame, top: int = 10) -> DataFrame:
    """Distinct routes, routes seen once, and the top routes' share of all rows."""
    counts = route_counts(view)
    all_rows = view.agg(count_lines(view)).scalar()
    top_sum = counts.orderBy(F.desc("rides")).limit(top).agg(F.sum("rides")).scalar()
    stats = counts.agg(F.count(F.lit(1)).alias("routes"), F.count_if(F.col("rides") == 1).alias("once"))
    return stats.select(
        F.col("routes").cast("long"),
        F.col("once").cast("long").alias("routes_seen_once"),
        pct(F.coalesce(top_sum, F.lit(0)), all_rows).alias(f"top{top}_pct"),
    )


def top_pickups_by_rows(view: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` non-NULL pickups with the most rows (all statuses), ties by name."""
    return (
        view.filter(F.col("pickup_location").isNotNull())
        .groupBy("pickup_location")
        .agg(count_lines(view).alias("rows"))
        .orderBy(F.desc("rows"), "pickup_location")
        .limit(n)
    )


def hourly_profile_by_pickup(view: DataFrame, n: int = 5) -> DataFrame:
    """For each of the ``n`` busiest pickups, rows per hour 0..23 (zero-filled)."""
    top = top_pickups_by_rows(view, n)
    counts = (
        keep_top_keys(view.filter(F.col("hour").isNotNull()), top, "pickup_location")
        .groupBy("pickup_location", "hour")
        .agg(count_lines(view).alias("rides"))
    )
    spine = top.select("pickup_location", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return (
        spine.join(counts, ["pickup_location", "hour"], "left")
        .select("pickup_location", F.col("hour").cast("int"), F.coalesce("rides", F.lit(0)).cast("long").alias("rides"))
        .orderBy("pickup_location", "hour")
    )


def _moments(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    long = measures_long(df, measures)
    return long.groupBy("measure").agg(
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
    )


def numeric_summary(view: DataFrame, measures: Sequence[str] = ("booking_value", "avg_vtat"),
                    exact: bool = True) -> DataFrame:
    """Per measure over completed rows: n, min, max, mean, median, sample stddev, p99, p999."""
    done = view.filter(completed())
    qfn = exact_quantiles if exact else approx_quantiles
    qs = qfn(done, measures, [0.5, 0.99, 0.999], ["median", "p99", "p999"])
    return qs.join(_moments(done, measures), "measure", "left").select(
        "measure", "n", "min", "max", "mean", "median", "stddev", "p99", "p999"
    )


BOX_MEASURES = ("avg_vtat", "avg_ctat", "booking_value", "ride_distance")


def boxplot_stats(view: DataFrame, measures: Sequence[str] = BOX_MEASURES, k: float = 1.5) -> DataFrame:
    """Quartiles and whiskers (extreme values inside the ``k``-IQR fences) on completed rows."""
    done = view.filter(completed())
    qs = exact_quantiles(done, measures, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    fences = qs.select("measure", "q1", "median", "q3",
                       (F.col("q1") - k * iqr).alias("lf"), (F.col("q3") + k * iqr).alias("uf"))
    whiskers = (
        measures_long(done, measures)
        .join(F.broadcast(fences.select("measure", "lf", "uf")), "measure")
        .groupBy("measure")
        .agg(
            F.min(F.when(F.col("value") >= F.col("lf"), F.col("value"))).alias("lower_whisker"),
            F.max(F.when(F.col("value") <= F.col("uf"), F.col("value"))).alias("upper_whisker"),
        )
    )
    return fences.join(whiskers, "measure", "left").select(
        "measure", "q1", "median", "q3", "lower_whisker", "upper_whisker"
    )


def iqr_outliers(view: DataFrame, measures: Sequence[str] = BOX_MEASURES, k: float = 1.5) -> DataFrame:
    """Per measure on completed rows: n, the fences, and values strictly outside them."""
    done = view.filter(completed())
    qs = exact_quantiles(done, measures, [0.25, 0.75], ["q1", "q3"])
    iqr = F.col("q3") - F.col("q1")
    fences = qs.select("measure", "n", (F.col("q1") - k * iqr).alias("lower_fence"),
                       (F.col("q3") + k * iqr).alias("upper_fence"))
    out = (
        measures_long(done, measures)
        .join(F.broadcast(fences.select("measure", "lower_fence", "upper_fence")), "measure")
        .groupBy("measure")
        .agg(F.count_if((F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence"))).alias("outliers"))
    )
    return fences.join(out, "measure", "left").select(
        "measure", "n", "lower_fence", "upper_fence", F.coalesce("outliers", F.lit(0)).cast("long").alias("outliers")
    )


def extreme_tail(view: DataFrame, measures: Sequence[str] = ("booking_value", "avg_vtat"), q: float = 0.999) -> DataFrame:
    """Per measure on completed rows: the ``q`` quantile, values strictly above it, and the maximum."""
    done = view.filter(completed())
    qs = exact_quantiles(done, measures, [q], ["threshold"])
    tail = (
        measures_long(done, measures)
        .join(F.broadcast(qs.select("measure", "threshold")), "measure")
        .groupBy("measure")
        .agg(F.count_if(F.col("value") > F.col("threshold")).alias("above"), F.max("value").alias("max"))
    )
    return qs.join(tail, "measure", "left").select(
        "measure", "threshold", F.coalesce("above", F.lit(0)).cast("long").alias("above"), "max"
    )


def measure_profile(view: DataFrame, measures: Sequence[str] = BOX_MEASURES, k: float = 1.5) -> DataFrame:
    """All figures of :func:`numeric_summary`, :func:`boxplot_stats`, :func:`iqr_outliers` and :func:`extreme_tail`.

    One row per measure.  The table is read once, to count how often each value
    occurs on completed rows; every figure follows from these counts.
    """
    values = measures_long(view.filter(completed()), measures).groupBy("measure", "value")
    counts = reliable_checkpoint(values.agg(F.count(F.lit(1)).alias("cnt")))
    qs = quantiles_of_counts(counts, measures, [0.25, 0.5, 0.75, 0.99, 0.999], ["q1", "median", "q3", "p99", "p999"])
    means = counts.groupBy("measure").agg((F.sum(F.col("value") * F.col("cnt")) / F.sum("cnt")).alias("mean"))
    iqr = F.col("q3") - F.col("q1")
    limits = qs.join(means, "measure", "left").withColumns(
        {"lower_fence": F.col("q1") - k * iqr, "upper_fence": F.col("q3") + k * iqr, "threshold": F.col("p999")}
    )
    value, cnt = F.col("value"), F.col("cnt")
    low, high = value < F.col("lower_fence"), value > F.col("upper_fence")
    spread = F.try_divide(F.sum(cnt * F.pow(value - F.col("mean"), 2)), F.sum(cnt) - 1)
    figures = (
        counts.join(F.broadcast(limits), "measure")  # one row for each measure
        .groupBy("measure")
        .agg(
            F.min("value").alias("min"),
            F.max("value").alias("max"),
            F.sqrt(spread).alias("stddev"),
            F.min(F.when(~low, value)).alias("lower_whisker"),
            F.max(F.when(~high, value)).alias("upper_whisker"),
            F.sum(F.when(low | high, cnt)).alias("outliers"),
            F.sum(F.when(value > F.col("threshold"), cnt)).alias("above"),
        )
    )
    return limits.join(figures, "measure", "left").fillna(0, ["outliers", "above"])


def histogram(view: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width histogram of ``col`` on completed rows."""
    return equal_width_histogram(view.filter(completed()), col, bins)
