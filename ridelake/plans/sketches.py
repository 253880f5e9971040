"""Quantiles that new lines update without a second look at the old ones.

Each batch of lines leaves one small sketch per measure.  Merged, the sketches answer as
one sketch of all lines would: the rank of a quantile is right within about 0.1 % of the
lines, however many batches there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.operators.cleaning import completed
from ridelake.operators.profiling import BOX_MEASURES
from ridelake.operators.ranking import measures_long
from ridelake.sources.warehouse import Warehouse

SKETCHES = "measure_sketches"
SKETCHES_SCHEMA = (
    T.StructType()
    .add("batch", T.StringType())
    .add("measure", T.StringType())
    .add("min", T.DoubleType())
    .add("max", T.DoubleType())
    .add("sketch", T.BinaryType())
)
# Values that a sketch keeps per level; the error falls nearly in proportion.
SKETCH_SIZE = 8192


def add_sketches(view: DataFrame, wh: Warehouse, batch: str, measures: Sequence[str] = BOX_MEASURES) -> None:
    """Store the sketches of a batch's completed lines; a batch that is stored already stays as it is."""
    load = wh.begin()
    if wh.exists(SKETCHES) and not wh.read(SKETCHES, SKETCHES_SCHEMA).where(F.col("batch") == batch).isEmpty():
        return
    rows = measures_long(view.filter(completed()), measures).groupBy("measure").agg(
        F.min("value").alias("min"), F.max("value").alias("max"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch")
    )
    load.append(SKETCHES, rows.withColumn("batch", F.lit(batch)), SKETCHES_SCHEMA)
    load.publish()


def sketched_quantiles(wh: Warehouse) -> DataFrame:
    """Per measure over all batches: ``n``, ``min``, ``q1``, ``median``, ``q3``, ``p99``, ``p999`` and ``max``.

    A measure without values has no row.
    """
    merged = wh.read(SKETCHES, SKETCHES_SCHEMA).groupBy("measure").agg(
        F.min("min").alias("min"), F.max("max").alias("max"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    )

    def quantile(share: float):
        return F.kll_sketch_get_quantile_double("sketch", F.lit(share))

    return merged.select(
        "measure", F.kll_sketch_get_n_double("sketch").alias("n"), "min", quantile(0.25).alias("q1"), quantile(0.5).alias("median"),
        quantile(0.75).alias("q3"), quantile(0.99).alias("p99"), quantile(0.999).alias("p999"), "max",
    )
