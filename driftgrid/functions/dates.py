"""Calendar helpers: UTC months, request date parsing and month windows.

All helpers are independent of the session time zone: a timestamp's day is
its UTC day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftgrid.functions.text import trim_ws

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def month_start(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def month_name(d: Column) -> Column:
    """English month name (January…December) of a date."""
    return F.date_format(d, "MMMM")


def month_name_of_number(m: Column) -> Column:
    """English month name of a month number 1–12."""
    return F.date_format(F.make_date(F.lit(2000), m, F.lit(1)), "MMMM")


def parse_iso_date(c: Column) -> Column:
    """A ``yyyy-MM-dd`` date after trimming white space; anything else is NULL."""
    t = trim_ws(c)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def months_spanned(lo: Column, hi: Column) -> Column:
    """Names of each calendar month from ``lo``'s to ``hi``'s, each once, in order."""
    seq = F.sequence(F.trunc(lo, "month"), F.trunc(hi, "month"), F.expr("INTERVAL 1 MONTH"))
    return F.when(lo.isNotNull() & hi.isNotNull(), F.array_distinct(F.transform(seq, month_name)))


def midpoint_date(lo: Column, hi: Column) -> Column:
    """``lo`` plus half the days to ``hi``, rounded down."""
    return F.date_add(lo, F.floor(F.datediff(hi, lo) / F.lit(2)).cast("int"))


def lagged_month_number(d: Column, lag_days: int = 28) -> Column:
    """Month number of the day ``lag_days`` before ``d``."""
    return F.month(F.date_sub(d, lag_days))


def neighbour_months(m: Column) -> Column:
    """``[m, m - 1, m + 1]`` as month numbers, wrapping at the year end."""
    prev_m = F.pmod(m - F.lit(2), F.lit(12)) + F.lit(1)
    next_m = F.pmod(m, F.lit(12)) + F.lit(1)
    return F.array(m, prev_m, next_m)


def month_bounds(year: Column, month: Column) -> tuple[Column, Column]:
    """First and last day of a month."""
    first = F.make_date(year, month, F.lit(1))
    return first, F.last_day(first)
