"""Calendar labels used by the reports, independent of session locale and zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first (ISO weekday 1..7).
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# English month names, January first.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)


def iso_weekday(date_col: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(date_col) + 1).cast("int")


def _pick(names: tuple[str, ...], index: Column) -> Column:
    """names[index - 1], NULL for a NULL index.

    The explicit NULL guard matters: generated code for ``element_at`` on a
    literal array can return the last element for a NULL index.
    """
    return F.when(index.isNotNull(), F.element_at(F.array(*[F.lit(n) for n in names]), index))


def weekday_name(iso_day: Column) -> Column:
    """English weekday name of an ISO weekday number (NULL stays NULL)."""
    return _pick(WEEKDAY_NAMES, iso_day)


def month_name(month: Column) -> Column:
    """English month name of a month number (NULL stays NULL)."""
    return _pick(MONTH_NAMES, month)


def is_weekend(iso_day: Column) -> Column:
    return F.when(iso_day >= 6, F.lit("Yes")).otherwise(F.lit("No"))


def day_period(hour: Column) -> Column:
    """Morning 6-11, Afternoon 12-17, Evening 18-23, Night otherwise."""
    return (
        F.when(hour.between(6, 11), F.lit("Morning"))
        .when(hour.between(12, 17), F.lit("Afternoon"))
        .when(hour.between(18, 23), F.lit("Evening"))
        .otherwise(F.lit("Night"))
    )


def day_period_long(hour: Column) -> Column:
    """The day period with its hour range, as the opportunity grid labels it."""
    return (
        F.when(hour.between(6, 11), F.lit("Morning (6-11h)"))
        .when(hour.between(12, 17), F.lit("Afternoon (12-17h)"))
        .when(hour.between(18, 23), F.lit("Evening (18-23h)"))
        .otherwise(F.lit("Night (0-5h)"))
    )
