"""Shares of a total and ratios to the largest group, over grouped rows.

The total (or maximum) is a one-row aggregate used as a scalar subquery, so
the number of groups never matters: no task has to see all groups at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def share_of_total(grouped: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """Add ``col`` * 100 / the sum of ``col`` over all rows (NULL when that sum is 0)."""
    total = grouped.agg(F.sum(col)).scalar()
    pct = F.try_divide(F.col(col).cast("double") * 100.0, F.nullif(total.cast("double"), F.lit(0.0)))
    return grouped.withColumn(name or f"{col}_pct", pct)


def ratio_to_max(grouped: DataFrame, col: str, integer: bool = False, name: str | None = None) -> DataFrame:
    """Add ``col`` / the largest ``col`` (integer division if asked; NULL when the largest is 0)."""
    top = grouped.agg(F.max(col)).scalar()
    if integer:
        ratio: Column = F.try_divide(F.col(col), F.nullif(top, F.lit(0))).cast("long")
    else:
        ratio = F.try_divide(F.col(col).cast("double"), F.nullif(top, F.lit(0)).cast("double"))
    return grouped.withColumn(name or f"{col}_ratio", ratio.cast("double"))


def attach_scalar(df: DataFrame, one_row: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row (as scalar subqueries)."""
    cols = cols or one_row.columns
    packed = one_row.select(F.struct(*cols).alias("s")).scalar()
    return df.withColumns({c: packed.getField(c) for c in cols})
