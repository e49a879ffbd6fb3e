"""Calendar arithmetic: local wall time, month buckets, request ranges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone the staging table reports wall times in.
LOCAL_ZONE = "America/Chicago"


def utc_to_local(ts: Column, zone: str = LOCAL_ZONE) -> Column:
    """Read a zone-less timestamp as UTC and return ``zone`` wall time.

    Works on ``timestamp_ntz`` values, so the result never depends on the
    session time zone.
    """
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts)


def day_of(ts: Column) -> Column:
    """Calendar date of a timestamp."""
    return ts.cast("date")


def month_start(ts: Column) -> Column:
    """First day of the calendar month, as a date (NULL stays NULL)."""
    return F.trunc(ts.cast("date"), "month")


def month_number(ts: Column) -> Column:
    """Month of the year, 1 to 12."""
    return F.month(ts)


def one_month_before(day: Column) -> Column:
    """The same day one calendar month earlier, clamped to that month's end."""
    return F.add_months(day, -1)


def one_month_after(day: Column) -> Column:
    """The same day one calendar month later, clamped to that month's end."""
    return F.add_months(day, 1)


def month_spine(start: Column, end: Column) -> Column:
    """Array of first-of-month dates from ``start``'s month through ``end``.

    Empty when that first day lies after ``end`` (a reversed range never
    raises); NULL bounds give an empty array.
    """
    first = F.trunc(start, "month")
    return F.when(first <= end,
                  F.sequence(first, end, F.expr("interval 1 month"))
                  ).otherwise(F.array().cast("array<date>"))


def slice_end(month_first: Column, as_of: Column) -> Column:
    """Last day of the month, or ``as_of`` when that comes earlier."""
    return F.least(F.last_day(month_first), as_of)


def iso_day_text(day: Column) -> Column:
    """``yyyy-MM-dd`` label of a date."""
    return F.date_format(day, "yyyy-MM-dd")


def month_label(day: Column) -> Column:
    """``yyyy-MM`` label of a date."""
    return F.date_format(day, "yyyy-MM")
