"""Parsing of the text fields of a booking line.

Every raw field arrives as text.  These expressions turn missing tokens into
NULL and parse numbers, dates and clock times strictly, giving NULL for
anything malformed instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelake.settings import MISSING_ID, MISSING_TOKENS

# Optional minus, digits, optional fraction: the only accepted number form.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
CLOCK_TIME = r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when the value is NULL or one of the missing tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def missing_to_null(c: str | Column) -> Column:
    """The text, or NULL when it is a missing token."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def clean_id(c: str | Column) -> Column:
    """An ID with every double quote removed; a missing ID becomes 'nan'."""
    c = _col(c)
    return F.coalesce(F.translate(missing_to_null(c), '"', ""), F.lit(MISSING_ID))


def plain_decimal(c: str | Column) -> Column:
    """Parse a plain decimal (``-12.5``) as double; anything else is NULL.

    Spark's own cast accepts ``1d``, ``NaN`` and exponents, which the feed
    must treat as junk, so the text is matched against a strict pattern first.
    """
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))


def iso_date(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd``; impossible dates and other layouts give NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def clock_time(c: str | Column) -> Column:
    """Normalise ``H:m:s`` (one or two digits each) to ``HH:mm:ss``; else NULL."""
    c = _col(c)
    h = F.regexp_extract(c, CLOCK_TIME, 1).try_cast("int")
    m = F.regexp_extract(c, CLOCK_TIME, 2).try_cast("int")
    s = F.regexp_extract(c, CLOCK_TIME, 3).try_cast("int")
    valid = c.rlike(CLOCK_TIME) & (h < 24) & (m < 60) & (s < 60)
    return F.when(
        valid,
        F.concat_ws(
            ":",
            F.lpad(h.cast("string"), 2, "0"),
            F.lpad(m.cast("string"), 2, "0"),
            F.lpad(s.cast("string"), 2, "0"),
        ),
    )


def hour_of(time_text: str | Column) -> Column:
    """Hour of a normalised ``HH:mm:ss`` time, as int."""
    return F.substring(_col(time_text), 1, 2).try_cast("int")


def minute_key(date_col: str | Column, time_text: str | Column) -> Column:
    """``yyyyMMddHHmm`` as a long, built from parts so no time zone applies."""
    d, t = _col(date_col), _col(time_text)
    hhmm = F.substring(t, 1, 2).try_cast("long") * 100 + F.substring(t, 4, 2).try_cast("long")
    ymd = F.year(d).cast("long") * 10000 + F.month(d) * 100 + F.dayofmonth(d)
    return F.when(d.isNotNull() & t.isNotNull(), ymd * 10000 + hhmm)
