"""Date and time expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted payment-time layouts, tried in this order (month first when ambiguous).
PAYMENT_DATE_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd",
    "M/d/yyyy H:mm",
    "M/d/yyyy",
)


def _utc_wall_clock(instant: Column) -> Column:
    """The UTC wall-clock time of an instant, as ``timestamp_ntz``: the Unix
    epoch plus the instant's microseconds, in zone-free arithmetic."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def parse_payment_date(text: Column, formats: tuple[str, ...] = PAYMENT_DATE_FORMATS) -> Column:
    """Parse a payment time given as text into ``timestamp_ntz``.

    Surrounding spaces are trimmed.  Each layout is tried strictly, so
    impossible days (month 25, 30 February) fit none; such values, like
    text that fits no layout, give null.  Use :func:`payment_date_unparseable`
    to tell them from missing values.  The text is parsed with an explicit
    UTC offset, so a wall-clock time that a session zone skips or repeats at
    a daylight-saving change is read as written.
    """
    t = F.concat(F.trim(text), F.lit(" +0000"))
    instant = F.coalesce(*[F.try_to_timestamp(t, F.lit(f + " Z")) for f in formats])
    return _utc_wall_clock(instant)


def payment_date_missing(text: Column) -> Column:
    """True for null, empty or blank text."""
    return F.coalesce(F.trim(text) == F.lit(""), F.lit(True))


def payment_date_unparseable(text: Column, formats: tuple[str, ...] = PAYMENT_DATE_FORMATS) -> Column:
    """True when non-blank text fits none of the layouts."""
    return (~payment_date_missing(text)) & parse_payment_date(text, formats).isNull()


def as_of_date(as_of: str | dt.date | None) -> Column:
    """The as-of date of a report: the given day, or today's date."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of).cast("date") if isinstance(as_of, str) else F.lit(as_of)


def whole_years_between(start: Column, end: Column) -> Column:
    """Signed number of completed years from date ``start`` to date ``end``,
    truncated toward zero (someone born 29 February is 0 on 28 February a
    year later and 1 on 1 March).

    Counted on the calendar fields alone: whole months between the two
    dates, less one when the end day falls before the start day (more one
    going backwards), then whole years of those months.  No time zone is
    involved.
    """
    months = (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))
    days = F.dayofmonth(end) - F.dayofmonth(start)
    months = (F.when((months > 0) & (days < 0), months - 1)
              .when((months < 0) & (days > 0), months + 1).otherwise(months))
    return ((months - months % 12) / 12).cast("int")
