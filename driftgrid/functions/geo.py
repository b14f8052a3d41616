"""Distances on the sphere and in plain degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance by the haversine formula, the ``asin`` argument
    capped at 1. Any NULL input gives NULL."""
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    root = F.sqrt(a)
    capped = F.when(root > F.lit(1.0), F.lit(1.0)).otherwise(root)
    return F.lit(2.0 * radius_km) * F.asin(capped)


def earth_xyz(lat: Column, lon: Column, radius_km: float = EARTH_RADIUS_KM) -> tuple[Column, Column, Column]:
    """Earth-centred cartesian position in kilometres."""
    p = F.radians(lat)
    q = F.radians(lon)
    r = F.lit(radius_km)
    return r * F.cos(p) * F.cos(q), r * F.cos(p) * F.sin(q), r * F.sin(p)


def squared_degrees(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Squared Euclidean distance in degrees, not a great-circle distance."""
    return F.pow(lat1 - lat2, 2) + F.pow(lon1 - lon2, 2)
