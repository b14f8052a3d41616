"""Score classes, percentages and clamps used by the forecasts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class presets: a score strictly above each threshold takes that label, checked
# in order; otherwise the last label applies.
THRESHOLD_PRESETS: dict[str, tuple[tuple[tuple[float, str], ...], str]] = {
    "pass_a": (((0.7, "high"), (0.4, "medium")), "low"),
    "pass_b": (((0.6, "high"), (0.3, "medium")), "low"),
    "insights": (((0.75, "High"), (0.6, "Medium")), "Low"),
    "forecast": (((0.62, "high"), (0.35, "moderate")), "low"),
    "tile": (((0.6, "High"), (0.35, "Moderate")), "Low"),
}

# Five-class rating: a score below each bound takes that class, else class 5.
FIVE_CLASS_BOUNDS = (0.3, 0.5, 0.7, 0.85)


def threshold_label(v: Column, preset: str) -> Column:
    """Class text for a score by a named preset; NULL score gives NULL."""
    rules, default = THRESHOLD_PRESETS[preset]
    out = None
    for bound, label in rules:
        out = F.when(v > F.lit(bound), F.lit(label)) if out is None else out.when(v > F.lit(bound), F.lit(label))
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(out.otherwise(F.lit(default)))


def five_class(v: Column) -> Column:
    """Class 1–5 by the five-class bounds; NULL score gives NULL."""
    out = None
    for i, bound in enumerate(FIVE_CLASS_BOUNDS, start=1):
        out = F.when(v < F.lit(bound), F.lit(i)) if out is None else out.when(v < F.lit(bound), F.lit(i))
    return F.when(v.isNotNull(), out.otherwise(F.lit(len(FIVE_CLASS_BOUNDS) + 1)))


def normalize_yield(text: Column) -> Column:
    """``High`` when the text contains ``high`` (any case), else ``Medium`` when it
    contains ``med``, else ``Low`` (NULL and ``moderate`` included)."""
    t = F.coalesce(F.lower(text), F.lit(""))
    return (F.when(t.contains("high"), F.lit("High"))
            .when(t.contains("med"), F.lit("Medium"))
            .otherwise(F.lit("Low")))


def pct_half_even(v: Column) -> Column:
    """``v × 100`` rounded half to even, as an integer."""
    return F.bround(v * F.lit(100.0), 0).cast("int")


def pct_half_up(v: Column) -> Column:
    """``v × 100`` rounded half up, as an integer."""
    return F.round(v * F.lit(100.0), 0).cast("int")


def clamp(v: Column, lo: float, hi: float) -> Column:
    """Limit to ``[lo, hi]``; NULL stays NULL."""
    return F.when(v.isNotNull(), F.least(F.greatest(v, F.lit(lo)), F.lit(hi)))


def clamp01(v: Column) -> Column:
    return clamp(v, 0.0, 1.0)
