"""Global ranks, exact quantiles and histograms without a single-task bottleneck.

Spark's ``percentile`` keeps every distinct value of a column in one task's
memory, and an unpartitioned window sorts every row in one task.  Both break
on a large table.  The helpers here instead range-partition the data, write a
reliable checkpoint that pins each partition's content, and combine
per-partition counts (one small row per partition) into global positions.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.settings import checkpoint_dir

_PID = "_rl_pid"
_LOCAL = "_rl_local"
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet in the session's shared checkpoint folder.

    Cuts the lineage so later stages (and recomputation after an executor is
    lost) read exactly the same rows.  A Parquet write computes the plan once
    and stores it column-wise; ``Dataset.checkpoint`` would run the plan a
    second time to write its files.  Code that needs a row's partition
    stores it as a column before materialising.  The rows are read back with the
    columns they were written with, so no job has to look them up in the files.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/ridelake-stages/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _partition_offsets(tagged: DataFrame, weight: Column | None, group: Sequence[str] = ()) -> DataFrame:
    """Rows before each partition (optionally per group), one row per partition."""
    w = F.lit(1).cast("long") if weight is None else weight.cast("long")
    per_part = tagged.groupBy(*group, _PID).agg(F.sum(w).alias("_rl_ptot"))
    order = Window.partitionBy(*group).orderBy(_PID)
    return per_part.select(
        *group,
        _PID,
        F.coalesce(
            F.sum("_rl_ptot").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_rl_off"),
        F.sum("_rl_ptot").over(Window.partitionBy(*group)).alias("_rl_total"),
    )


def with_row_index(df: DataFrame, name: str, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """Add a 1-based consecutive long ``name``, unique across the whole table.

    With ``order_by`` the index follows that order (ties broken by the order
    Spark's range partitioning leaves them, so give a total order for a
    deterministic result).  Without it, rows are numbered as they come, which
    needs no sort.

    Each row is stored with its partition and its place in it, and the rows before
    each partition are stored too, so an index never changes when a partition
    is computed or read again.
    """
    base = df.orderBy(*order_by) if order_by else df
    local = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    tagged = reliable_checkpoint(base.withColumn(_PID, F.spark_partition_id()).withColumn(_LOCAL, local))
    offsets = reliable_checkpoint(_partition_offsets(tagged, None).select(_PID, "_rl_off"))
    # One small row per partition, whatever the size of the table.
    numbered = tagged.join(F.broadcast(offsets), _PID)
    return numbered.withColumn(name, F.col("_rl_off") + F.col(_LOCAL) + 1).drop(_PID, _LOCAL, "_rl_off")


def measures_long(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """(measure, value) rows for the non-NULL values of several numeric columns."""
    pairs = F.array(
        *[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]
    )
    return (
        df.select(F.explode(pairs).alias("_kv"))
        .select("_kv.measure", "_kv.value")
        .filter(F.col("value").isNotNull() & ~F.isnan("value"))
    )


def measure_spine(spark, measures: Sequence[str]) -> DataFrame:
    """One row per measure name, so empty measures still get a result row."""
    return spark.range(1).select(F.explode(F.array(*[F.lit(m) for m in measures])).alias("measure"))


def exact_quantiles(
    df: DataFrame,
    measures: Sequence[str],
    probs: Sequence[float],
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Linearly interpolated quantiles of each measure, computed exactly.

    The quantile at ``q`` sits at position ``q * (n - 1)`` of the sorted
    non-NULL values, interpolated between its two neighbours.  Returns one row
    per measure with ``measure``, ``n`` and one double column per probability
    (named by ``names``, default ``q0``, ``q1``, ...).  Measures without values
    have ``n = 0`` and NULL quantiles.

    Values are first reduced to (value, count) pairs with a map-side combine,
    then ranked with range partitions, so no task ever holds more than one
    partition of distinct values.
    """
    counts = measures_long(df, measures).groupBy("measure", "value").agg(F.count(F.lit(1)).alias("cnt"))
    return quantiles_of_counts(counts, measures, probs, names)


def quantiles_of_counts(
    counts: DataFrame, measures: Sequence[str], probs: Sequence[float], names: Sequence[str] | None = None
) -> DataFrame:
    """As :func:`exact_quantiles` for ``measure``, ``value`` and how often it occurs, ``cnt``; each value once."""
    names = list(names) if names else [f"q{i}" for i in range(len(probs))]
    spark = counts.sparkSession
    tagged = reliable_checkpoint(counts.orderBy("measure", "value").withColumn(_PID, F.spark_partition_id()))
    offsets = _partition_offsets(tagged, F.col("cnt"), ["measure"])
    within = Window.partitionBy("measure", _PID).orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        tagged.join(F.broadcast(offsets), ["measure", _PID])
        .withColumn("start", F.col("_rl_off") + F.coalesce(F.sum("cnt").over(within), F.lit(0)))
        .withColumnRenamed("_rl_total", "n")
    )
    covers, picks = [], []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("n") - 1)
        for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = (F.col("start") <= rank) & (rank < F.col("start") + F.col("cnt"))
            covers.append(hit)
            picks.append(F.max(F.when(hit, F.col("value"))).alias(f"_{side}{i}"))
    any_hit = covers[0]
    for c in covers[1:]:
        any_hit = any_hit | c
    picked = ranked.filter(any_hit).groupBy("measure", "n").agg(*picks)
    outs = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("n") - 1)
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        outs.append((lo + (pos - F.floor(pos)) * (hi - lo)).alias(names[i]))
    result = picked.select("measure", "n", *outs)
    # One row per measure: stored once so every later use reads a tiny table.
    return reliable_checkpoint(
        measure_spine(spark, measures)
        .join(result, "measure", "left")
        .select("measure", F.coalesce("n", F.lit(0)).cast("long").alias("n"), *names)
    )


def approx_quantiles(
    df: DataFrame,
    measures: Sequence[str],
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    accuracy: int = 100_000,
) -> DataFrame:
    """As :func:`exact_quantiles` but with Spark's sketch (``percentile_approx``).

    Each answer is an observed value whose rank is within ``n / accuracy`` of
    the exact rank; memory per task is bounded by ``accuracy``.
    """
    names = list(names) if names else [f"q{i}" for i in range(len(probs))]
    long = measures_long(df, measures)
    agg = long.groupBy("measure").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [float(p) for p in probs], accuracy).alias("_qs"),
    )
    result = agg.select("measure", "n", *[F.col("_qs")[i].alias(nm) for i, nm in enumerate(names)])
    return (
        measure_spine(df.sparkSession, measures)
        .join(result, "measure", "left")
        .select("measure", F.coalesce("n", F.lit(0)).cast("long").alias("n"), *names)
    )


def equal_width_histogram(df: DataFrame, value: str, bins: int) -> DataFrame:
    """Equal-width counts over [min, max] of the non-NULL values of ``value``.

    Bin ``b`` (1-based) covers ``[min + (b-1)w, min + bw)``; the last bin also
    holds the maximum.  A constant column is widened to ``[v - 0.5, v + 0.5]``.
    Exactly ``bins`` rows, zero-filled; no rows when there are no values.
    """
    vals = df.select(F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
    bounds = vals.agg(F.min("v").alias("mn"), F.max("v").alias("mx")).filter(F.col("mn").isNotNull())
    bounds = bounds.select(
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    )
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    # Multiply before dividing so integer-valued data lands on exact bin edges.
    raw_bin = F.floor((F.col("v") - lo) * F.lit(bins) / (hi - lo)).cast("int") + 1
    counts = vals.select(F.least(raw_bin, F.lit(bins)).alias("bin")).groupBy("bin").agg(
        F.count(F.lit(1)).alias("rides")
    )
    spine = bounds.select("lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    return spine.join(counts, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("lo") + F.col("bin") * width).alias("upper"),
        F.coalesce("rides", F.lit(0)).cast("long").alias("rides"),
    )
