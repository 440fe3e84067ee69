"""Coordinate and distance functions using a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, radians, sin, sqrt, when

from tremorlake.functions.values import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates() -> Column:
    """Check that `longitude` and `latitude` are both in range."""
    return col("longitude").between(-180, 180) & col("latitude").between(-90, 90)


def unit_vector() -> tuple[Column, Column, Column]:
    """Convert `longitude` and `latitude` to a 3D unit vector, avoiding edge cases at the antimeridian and poles."""
    longitude = radians("longitude")
    latitude = radians("latitude")
    return cos(latitude) * cos(longitude), cos(latitude) * sin(longitude), sin(latitude)


def chord_length(distance_km: float) -> float:
    """Convert a great-circle distance in km to a chord length on the unit sphere."""
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)


def distance_km(
    lon_a: ColumnOrName, lat_a: ColumnOrName, lon_b: ColumnOrName, lat_b: ColumnOrName
) -> Column:
    """Compute the great-circle (haversine) distance in km between two points given in degrees."""
    lon_a, lat_a, lon_b, lat_b = (
        radians(as_column(angle)) for angle in (lon_a, lat_a, lon_b, lat_b)
    )
    haversine = (
        sin((lat_b - lat_a) / 2) ** 2
        + cos(lat_a) * cos(lat_b) * sin((lon_b - lon_a) / 2) ** 2
    )
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )
