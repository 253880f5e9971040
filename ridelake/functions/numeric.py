"""Exact money arithmetic and rounding.

Fares are decimals; sums stay decimal and averages are taken as sum / count
in decimal before one half-up rounding, so a result never rounds twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(c: str | Column) -> Column:
    """Round half away from zero to two places."""
    return F.round(_col(c), 2)


def exact_avg(c: str | Column) -> Column:
    """Mean of a decimal column as a high-scale decimal (NULL when no values)."""
    c = _col(c)
    return F.try_divide(F.sum(c), F.count(c).cast("decimal(20,0)"))


def ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.try_divide(num, F.nullif(den, F.lit(0)))


def pct(part: Column, whole: Column) -> Column:
    """part * 100 / whole as double, NULL when whole is 0 or NULL."""
    return F.try_divide(part.cast("double") * 100.0, F.nullif(whole.cast("double"), F.lit(0.0)))
