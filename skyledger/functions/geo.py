"""Geometry on a spherical Earth. Coordinates are in degrees, distances in kilometres."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_half_dlon = F.sin(F.radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * sin_half_dlon
        * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def position_km(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred Cartesian coordinates, which are continuous at the antimeridian and poles."""
    xy_radius = EARTH_RADIUS_KM * F.cos(F.radians(lat))
    return (
        xy_radius * F.cos(F.radians(lon)),
        xy_radius * F.sin(F.radians(lon)),
        EARTH_RADIUS_KM * F.sin(F.radians(lat)),
    )
