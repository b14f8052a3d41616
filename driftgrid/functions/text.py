"""Text cleaning and escaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftgrid.functions.grid import DECIMAL_PATTERN


def trim_ws(c: Column) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; other values are unchanged."""
    return F.when(~F.isnan(c), c)


def parse_decimal(c: Column) -> Column:
    """Lenient number parse: trimmed decimal text with optional sign, fraction and
    exponent; anything else (``NA``, empty, ``n/a``, ``1,204``, ``NaN``) is NULL."""
    t = trim_ws(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def ical_escape(c: Column) -> Column:
    """Escape text for an iCalendar value: backslash, newline, comma, semicolon."""
    out = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit("\n"), F.lit("\\n"))
    out = F.replace(out, F.lit(","), F.lit("\\,"))
    return F.replace(out, F.lit(";"), F.lit("\\;"))
