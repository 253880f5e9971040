"""Cleaning steps that take raw booking lines to the silver layout.

Each step is a ``DataFrame -> DataFrame`` function so they chain with
``DataFrame.transform``.  Statistics a step needs (a quantile, means, a mode)
are computed as one-row aggregates and used as scalar subqueries: Spark runs
them once and ships a single value to every task.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions import parse
from ridelake.functions.calendar import weekday_name, iso_weekday
from ridelake.operators.lookups import fits_broadcast
from ridelake.operators.ranking import approx_quantiles, exact_quantiles, reliable_checkpoint
from ridelake.schemas import MEASURES, REASON_COLUMNS, STATUS_FLAG_COLUMNS
from ridelake.settings import COMPLETED, FILE_ORDER, REASON_UNKNOWN


def standardize_columns(df: DataFrame, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Rename columns by ``mapping``, or by rule: lower case, spaces to ``_``, quotes removed."""
    if mapping is not None:
        return df.withColumnsRenamed(dict(mapping))
    rule = {c: re.sub(r"\s+", "_", c.replace('"', "").strip().lower()) for c in df.columns}
    return df.withColumnsRenamed({k: v for k, v in rule.items() if k != v})


def drop_redundant_columns(
    df: DataFrame, names: Iterable[str] = STATUS_FLAG_COLUMNS, containing: str = "_is_outlier"
) -> DataFrame:
    """Drop the status flag columns, any column whose name has ``containing``, and ``index``."""
    drop = set(names) | {"index"} | {c for c in df.columns if containing and containing in c}
    return df.drop(*[c for c in df.columns if c in drop])


def normalize_missing(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Turn missing tokens into NULL in the given (default: all text) columns."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    return df.withColumns({c: parse.missing_to_null(c) for c in cols})


def strip_id_quotes(df: DataFrame, cols: Sequence[str] = ("booking_id", "customer_id")) -> DataFrame:
    """Remove every double quote from the IDs; a missing ID becomes the text 'nan'."""
    return df.withColumns({c: parse.clean_id(F.col(c).cast("string")) for c in cols})


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Keep the first row per key in ``order_by`` order.

    Most keys come once, and their rows need neither a shuffle nor a sort.  So the hashes
    that occur more than once are found and stored first, which runs a job, and only rows
    with one of them are compared with each other.  When these hashes are too many to
    send to every task, all rows are compared.
    """
    hashed = F.xxhash64(*keys)
    repeated = reliable_checkpoint(df.groupBy(hashed.alias("_hash")).count().where("count > 1").select("_hash"))
    if not fits_broadcast(repeated, repeated.count()):
        return _first_per_key(df, keys, order_by)
    several, on = F.broadcast(repeated), hashed == F.col("_hash")
    first = _first_per_key(df.join(several, on, "left_semi"), keys, order_by)
    return df.join(several, on, "left_anti").select(first.columns).union(first)


def _first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """The first row per key as an aggregate of ``min(struct(order..., rest...))``.

    Spark combines map-side before the shuffle, so a key that holds a large share of
    the rows (a missing ID, a chatty customer) collapses to one row per input
    partition instead of landing whole on one task.  Rows that tie on the
    whole order are identical copies, so the choice among them is irrelevant.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    first = F.min(F.struct(*[F.col(c) for c in (*order_by, *rest)])).alias("_first")
    return df.groupBy(*keys).agg(first).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in (*order_by, *rest)])


def coerce_numeric(df: DataFrame, cols: Sequence[str] = MEASURES) -> DataFrame:
    """Parse the measures as plain decimals; junk, exponents and ``NaN`` become NULL."""
    return df.withColumns({c: parse.plain_decimal(F.col(c).cast("string")) for c in cols})


def parse_date_time(df: DataFrame, date_col: str = "booking_date", time_col: str = "booking_time",
                    date_out: str = "date", time_out: str = "time") -> DataFrame:
    """ISO date (else NULL) and ``HH:mm:ss`` time (from ``H:m:s``, else NULL)."""
    return df.withColumns({date_out: parse.iso_date(date_col), time_out: parse.clock_time(time_col)})


def add_time_features(df: DataFrame, date_col: str = "date", time_col: str = "time") -> DataFrame:
    """Add ``hour`` (from the time) and ``weekday_name`` (full English name of the date)."""
    return df.withColumns(
        {
            "hour": parse.hour_of(time_col),
            "weekday_name": weekday_name(iso_weekday(F.col(date_col))),
        }
    )


def completed(status: str = "booking_status"):
    """Status is exactly 'Completed' (NULL is not)."""
    return F.coalesce(F.col(status) == F.lit(COMPLETED), F.lit(False))


def filter_by_status(df: DataFrame, kind: str, status: str = "booking_status") -> DataFrame:
    """``completed`` (exact), ``not_completed`` (non-NULL, other text) or ``cancelled`` (contains 'Cancel')."""
    s = F.col(status)
    if kind == "completed":
        return df.filter(s == F.lit(COMPLETED))
    if kind == "not_completed":
        return df.filter(s != F.lit(COMPLETED))
    if kind == "cancelled":
        return df.filter(s.contains("Cancel"))
    raise ValueError(f"unknown status kind: {kind}")


def premium_rides(df: DataFrame, threshold: float = 1400, value: str = "booking_value") -> DataFrame:
    """Completed rides with a fare strictly above ``threshold``."""
    return filter_by_status(df, "completed").filter(F.col(value) > F.lit(threshold))


def upper_quantile_threshold(df: DataFrame, col: str = "booking_value", q: float = 0.999,
                             exact: bool = True, accuracy: int = 100_000) -> DataFrame:
    """One row (n, threshold): the quantile of ``col`` over completed rows."""
    scope = df.filter(completed()).select(col)
    fn = exact_quantiles if exact else (lambda d, m, p, names: approx_quantiles(d, m, p, names, accuracy))
    return fn(scope, [col], [q], ["threshold"]).select("n", "threshold")


def trim_upper_quantile(df: DataFrame, col: str = "booking_value", q: float = 0.999,
                        exact: bool = True, threshold: DataFrame | None = None) -> DataFrame:
    """Drop completed rows whose ``col`` is strictly above the quantile ``q``.

    The quantile is taken over completed rows only.  Rows of other statuses
    and rows with a NULL value always stay.
    """
    if threshold is None:
        threshold = upper_quantile_threshold(df, col, q, exact)
    t = threshold.select("threshold").scalar()
    return df.filter(~F.coalesce(completed() & (F.col(col) > t), F.lit(False)))


def fill_reasons(df: DataFrame, cols: Sequence[str] = REASON_COLUMNS, value: str = REASON_UNKNOWN) -> DataFrame:
    """Fill missing reason texts on every row, whatever the status."""
    return df.fillna(value, subset=list(cols))


def impute_mean(df: DataFrame, cols: Sequence[str] = MEASURES) -> DataFrame:
    """Fill each measure's NULLs with its mean over all rows (one pass for all means)."""
    means = df.agg(F.struct(*[F.avg(c).alias(c) for c in cols])).scalar()  # one subquery for all
    return df.withColumns({c: F.coalesce(F.col(c), means.getField(c)) for c in cols})


def mode_of(df: DataFrame, col: str) -> DataFrame:
    """One row, column ``mode``: most frequent non-NULL value, smallest on ties.

    Counts per value are combined map-side; the final pick keeps a single
    running candidate, so memory stays constant however many values exist.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("cnt"))
    best = F.min(F.struct((-F.col("cnt")).alias("neg"), F.col(col).alias("v")))
    return counts.agg(best.alias("b")).select(F.col("b.v").alias("mode"))


def impute_mode(df: DataFrame, col: str = "payment_method") -> DataFrame:
    """Fill NULLs with the most frequent value (ties: smallest); all-NULL stays NULL."""
    return df.withColumn(col, F.coalesce(F.col(col), mode_of(df, col).scalar()))


def add_amount_per_km(df: DataFrame, amount: str = "amount", distance: str = "distance_km",
                      out: str = "amount_per_km") -> DataFrame:
    """amount / distance rounded half-even to cents; NULL unless distance > 0."""
    q = F.try_divide(F.col(amount).cast("double"), F.col(distance))
    return df.withColumn(
        out, F.when(F.col(distance) > 0, F.bround(q, 2).try_cast("decimal(12,2)"))
    )


def add_status_flags(df: DataFrame, strict: bool = False, status: str = "booking_status") -> DataFrame:
    """Add ``is_complete``, ``is_cancelled``, ``is_incomplete`` as 'Yes'/'No'.

    By default a flag is set when the lower-cased status contains 'complete',
    'cancel' or 'incomplete', so an incomplete ride is also flagged complete.
    ``strict=True`` compares exact statuses instead.
    """
    s = F.col(status)

    def yes(cond):
        return F.when(F.coalesce(cond, F.lit(False)), F.lit("Yes")).otherwise(F.lit("No"))

    if strict:
        return df.withColumns(
            {
                "is_complete": yes(s == F.lit(COMPLETED)),
                "is_cancelled": yes(s.isin("Cancelled by Driver", "Cancelled by Customer")),
                "is_incomplete": yes(s == F.lit("Incomplete")),
            }
        )
    low = F.lower(s)
    return df.withColumns(
        {
            "is_complete": yes(low.contains("complete")),
            "is_cancelled": yes(low.contains("cancel")),
            "is_incomplete": yes(low.contains("incomplete")),
        }
    )


def iqr_fences(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Per measure: q1, q3 and the fences ``q1 - k*iqr`` and ``q3 + k*iqr`` over completed rows."""
    qs = exact_quantiles(df.filter(completed()), cols, [0.25, 0.75], ["q1", "q3"])
    iqr = F.col("q3") - F.col("q1")
    return qs.select(
        "measure", "n", "q1", "q3",
        (F.col("q1") - F.lit(k) * iqr).alias("lower_fence"),
        (F.col("q3") + F.lit(k) * iqr).alias("upper_fence"),
    )


def trim_iqr(df: DataFrame, cols: Sequence[str] = ("avg_vtat", "avg_ctat", "booking_value", "ride_distance"),
             k: float = 1.5) -> DataFrame:
    """Drop rows (any status) with a non-NULL measure outside its IQR fences.

    Fences come once from completed rows; NULL values never cause removal.
    """
    fences = iqr_fences(df, cols, k)
    cond = F.lit(True)
    for c in cols:
        f = fences.filter(F.col("measure") == c)
        lo, hi = f.select("lower_fence").scalar(), f.select("upper_fence").scalar()
        inside = (F.col(c) >= lo) & (F.col(c) <= hi)
        cond = cond & F.coalesce(inside, F.col(c).isNull() | lo.isNull())
    return df.filter(cond)
