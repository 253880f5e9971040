"""The cleaning job: raw booking lines -> one typed silver row per booking.

Order of work (each step feeds the next):

1. missing tokens -> NULL, quotes stripped from IDs (a missing ID is 'nan');
2. keep the first line per booking in file order (received_at, source_file, line_no);
3. parse the six measures strictly, the date and the time;
4. drop completed rides whose fare is above the 0.999 quantile of completed fares;
5. fill reasons with 'Reason Unknown', measures with their means, payment with its mode;
6. cast to the silver types (fare rounded half-up to cents).

The deduplicated rows are checkpointed once, because the quantile, the means
and the final projection all read them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators import cleaning as C
from ridelake.operators.ranking import reliable_checkpoint
from ridelake.schemas import MEASURES, RAW_TEXT_COLUMNS, SILVER_SCHEMA, STATUS_FLAG_COLUMNS


def raw_view(raw: DataFrame) -> DataFrame:
    """Every raw line, uncleaned: tokens as NULL, measures parsed, date and time parsed.

    Text keeps its stored form (IDs with their quotes).  Adds ``date``,
    ``time`` and ``hour``; keeps the delivery columns.
    """
    present = [c for c in RAW_TEXT_COLUMNS if c in raw.columns]
    return (
        raw.transform(C.normalize_missing, present)
        .transform(C.coerce_numeric)
        .transform(C.parse_date_time)
        .withColumn("hour", F.substring("time", 1, 2).try_cast("int"))
    )


def deduplicated_lines(raw: DataFrame) -> DataFrame:
    """Steps 1-3: one parsed row per booking, the first in file order."""
    present = [c for c in RAW_TEXT_COLUMNS if c in raw.columns]
    keep = [c for c in raw.columns if c not in STATUS_FLAG_COLUMNS]
    return (
        raw.select(*keep)
        .transform(C.normalize_missing, [c for c in present if c in keep])
        .transform(C.strip_id_quotes)
        .transform(C.dedup_keep_first, ["booking_id"])
        .transform(C.coerce_numeric)
        .transform(C.parse_date_time)
    )


def to_silver_types(df: DataFrame) -> DataFrame:
    """Project onto the silver layout; fares round half-up to cents."""
    cols = []
    for f in SILVER_SCHEMA.fields:
        c = F.col(f.name)
        if f.name == "booking_value":
            # A fare that does not fit NUMERIC(12,2) fails the job instead of turning NULL.
            too_big = F.abs(F.round(c.cast("double"), 2)) >= F.lit(1e10)
            c = F.when(too_big, F.raise_error(F.lit("booking_value does not fit decimal(12,2)"))).otherwise(
                c
            ).cast("decimal(12,2)")
        elif f.dataType.typeName() == "double":
            c = F.nanvl(c.cast("double"), F.lit(None).cast("double"))
        else:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


@dataclass
class SilverBuild:
    """The silver rows plus the intermediate figures the audit reports."""

    silver: DataFrame
    deduplicated: DataFrame
    threshold: DataFrame  # one row: n, threshold
    trimmed: DataFrame


def build_silver(raw: DataFrame, q: float = 0.999, exact: bool = True) -> SilverBuild:
    """Run the cleaning steps and keep the intermediate tables for auditing."""
    dedup = reliable_checkpoint(deduplicated_lines(raw))
    threshold = C.upper_quantile_threshold(dedup, "booking_value", q, exact)
    trimmed = C.trim_upper_quantile(dedup, "booking_value", q, threshold=threshold)
    silver = (
        trimmed.transform(C.fill_reasons)
        .transform(C.impute_mean, MEASURES)
        .transform(C.impute_mode, "payment_method")
        .transform(to_silver_types)
    )
    return SilverBuild(silver=silver, deduplicated=dedup, threshold=threshold, trimmed=trimmed)


def raw_to_silver(raw: DataFrame, q: float = 0.999, exact: bool = True) -> DataFrame:
    """Clean raw booking lines into the typed silver table (one row per booking)."""
    return build_silver(raw, q, exact).silver


def cleaning_audit(raw: DataFrame, build: SilverBuild | None = None) -> DataFrame:
    """One row: what the cleaning removed and where it cut the fare tail."""
    b = build or build_silver(raw)
    raw_rows = raw.agg(F.count(F.lit(1))).scalar()
    dedup_stats = b.deduplicated.agg(
        F.count(F.lit(1)).alias("deduplicated"), F.max("booking_value").alias("max_value_before")
    )
    trimmed_stats = b.trimmed.agg(F.count(F.lit(1)).alias("kept"), F.max("avg_vtat").alias("max_vtat_after"))
    silver_rows = b.silver.agg(F.count(F.lit(1))).scalar()
    dedup_n = dedup_stats.select("deduplicated").scalar()
    kept = trimmed_stats.select("kept").scalar()
    removed = dedup_n - kept
    spark = raw.sparkSession
    return spark.range(1).select(
        raw_rows.cast("long").alias("raw_rows"),
        dedup_n.cast("long").alias("deduplicated"),
        (raw_rows - dedup_n).cast("long").alias("duplicates_removed"),
        b.threshold.select("threshold").scalar().alias("threshold"),
        removed.cast("long").alias("outliers_removed"),
        dedup_stats.select("max_value_before").scalar().cast("double").alias("max_value_before"),
        trimmed_stats.select("max_vtat_after").scalar().cast("double").alias("max_vtat_after"),
        silver_rows.cast("long").alias("silver_rows"),
        F.try_divide(removed.cast("double") * 100.0, F.nullif(dedup_n.cast("double"), F.lit(0.0))).alias("pct_trimmed"),
    )
