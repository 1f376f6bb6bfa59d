"""Great-circle distance from built-in math functions (no geography library)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius in metres and metres per statute mile.
EARTH_RADIUS_M = 6371008.8
METRES_PER_MILE = 1609.344


def in_range_lat(col: Column) -> Column:
    return F.when(col.between(-90.0, 90.0), col)


def in_range_lon(col: Column) -> Column:
    return F.when(col.between(-180.0, 180.0), col)


def distance_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column, decimals: int = 3) -> Column:
    """Haversine distance in miles, rounded; NULL if a coordinate is NULL."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    central = 2 * F.asin(F.sqrt(F.least(F.lit(1.0), a)))
    return F.round(central * F.lit(EARTH_RADIUS_M) / F.lit(METRES_PER_MILE), decimals)
