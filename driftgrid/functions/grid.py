"""Grid binning and cell keys.

Observations are binned into latitude/longitude cells. Two grids are used:
a quarter-degree grid whose bins are rounded to the nearest cell centre
(halves away from zero) and a half-degree grid whose bins are floored to the
cell's south-west corner. A cell is keyed as ``"<lat>_<lon>"`` with each
part written as the shortest decimal text that keeps one fractional digit,
e.g. ``32.75_-117.25``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent: 12, -3.5, .5, 3e1.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

QUARTER_DEGREE = 0.25
HALF_DEGREE = 0.5


def grid_round(c: Column, size: float = QUARTER_DEGREE) -> Column:
    """Snap a coordinate to the nearest multiple of ``size``, halves away from zero."""
    return F.round(c / F.lit(float(size)), 0) * F.lit(float(size)) + F.lit(0.0)


def grid_floor(c: Column, size: float = HALF_DEGREE) -> Column:
    """Snap a coordinate down to a multiple of ``size`` (towards minus infinity)."""
    return F.floor(c / F.lit(float(size))).cast("double") * F.lit(float(size)) + F.lit(0.0)


def grid_bin(c: Column, grid: str) -> Column:
    """Bin a coordinate on the named grid: ``"round"`` (0.25°) or ``"floor"`` (0.5°)."""
    if grid == "round":
        return grid_round(c)
    if grid == "floor":
        return grid_floor(c)
    raise ValueError(f"unknown grid {grid!r}")


def decimal_text(c: Column) -> Column:
    """Shortest decimal text of a double, with at least one fractional digit."""
    return (c + F.lit(0.0)).cast("string")


def cell_key(lat_bin: Column, lon_bin: Column) -> Column:
    """Key ``"<lat>_<lon>"``; NULL when either part is NULL."""
    return F.concat(decimal_text(lat_bin), F.lit("_"), decimal_text(lon_bin))


def parse_cell_key(key: Column) -> tuple[Column, Column]:
    """Latitude and longitude parts of a key as doubles (NULL when malformed)."""
    parts = F.split(key, "_", -1)
    ok = F.size(parts) == 2
    lat = F.when(ok, F.get(parts, 0).try_cast("double"))
    lon = F.when(ok, F.get(parts, 1).try_cast("double"))
    return lat, lon


def normalize_cell_key(key: Column, decimals: int = 2) -> tuple[Column, Column, Column]:
    """Round both parts of a well-formed key to ``decimals`` places.

    Returns ``(normalized_key, key_lat, key_lon)``. A key that is not exactly two
    decimal numbers joined by one ``_`` is returned unchanged with NULL parts.
    """
    parts = F.split(key, "_", -1)
    a = F.get(parts, 0)
    b = F.get(parts, 1)
    valid = (F.size(parts) == 2) & a.rlike(DECIMAL_PATTERN) & b.rlike(DECIMAL_PATTERN)
    lat = F.when(valid, F.round(a.try_cast("double"), decimals) + F.lit(0.0))
    lon = F.when(valid, F.round(b.try_cast("double"), decimals) + F.lit(0.0))
    norm = F.when(valid, cell_key(lat, lon)).otherwise(key)
    return norm, lat, lon
