"""Geospatial expressions for a spherical Earth. A site is a struct of longitude and latitude in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt, struct

EARTH_RADIUS_KM = 6371.0


def has_valid_position() -> Column:
    """Return whether a row's ``longitude`` and ``latitude`` are in range. Null and NaN do not pass."""
    return (F.abs("longitude") <= 180) & (F.abs("latitude") <= 90)


def site() -> Column:
    """Build a site struct from a row's ``longitude`` and ``latitude``."""
    return struct("longitude", "latitude")


def distance_km(a: Column, b: Column) -> Column:
    """Return the great-circle distance between two sites using the haversine formula."""
    sin_half_dlat = sin(radians(b.latitude - a.latitude) / 2)
    sin_half_dlon = sin(radians(b.longitude - a.longitude) / 2)
    cos_lat_product = cos(radians(a.latitude)) * cos(radians(b.latitude))
    haversine = (
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def to_cartesian(point: Column) -> dict[str, Column]:
    """Convert a site to Earth-centred x, y and z coordinates in km.

    A grid over these coordinates needs no special handling at the poles or the antimeridian.
    """
    longitude = radians(point.longitude)
    latitude = radians(point.latitude)
    xy_radius = EARTH_RADIUS_KM * cos(latitude)
    return {
        "x": xy_radius * cos(longitude),
        "y": xy_radius * sin(longitude),
        "z": EARTH_RADIUS_KM * sin(latitude),
    }


def chord_km(distance: float) -> float:
    """Convert a great-circle distance to its chord length."""
    return (
        2
        * EARTH_RADIUS_KM
        * math.sin(min(distance / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )
