"""Geospatial functions on a spherical Earth model, with coordinates in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the great-circle distance in kilometres, or null if any coordinate is null.

    Deltas are computed in degrees along the shorter arc, so that equidistant points get exactly equal
    distances, including across the antimeridian and from a pole.
    """
    delta_lon = F.abs(lon2 - lon1)
    sin_half_dlat = F.sin(F.radians(F.abs(lat2 - lat1)) / 2)
    sin_half_dlon = F.sin(F.radians(F.least(delta_lon, 360 - delta_lon)) / 2)
    haversine = sin_half_dlat * sin_half_dlat + _cos_lat(lat1) * _cos_lat(lat2) * (
        sin_half_dlon * sin_half_dlon
    )
    # For antipodal points, floating-point error can push the sine above 1, making asin return NaN.
    return (
        2
        * EARTH_RADIUS_KM
        * F.nanvl(F.asin(F.sqrt(haversine)), F.signum(haversine) * (math.pi / 2))
    )


def unit_vector(lat: Column, lon: Column) -> list[Column]:
    """Convert latitude and longitude to Cartesian x, y and z on the unit sphere."""
    cos_lat = _cos_lat(lat)
    return [
        cos_lat * F.cos(F.radians(lon)),
        cos_lat * F.sin(F.radians(lon)),
        F.sin(F.radians(lat)),
    ]


def spherical_centroid(lat: Column, lon: Column) -> tuple[Column, Column]:
    """Return aggregate expressions for the latitude and longitude of a group's mean unit vector."""
    x, y, z = map(F.sum, unit_vector(lat, lon))
    return F.degrees(F.atan2(z, F.hypot(x, y))), F.degrees(F.atan2(y, x))


def chord_length(distance_km: float) -> float:
    """Convert a great-circle distance to a chord length on the unit sphere."""
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)


def z_order(lat: Column, lon: Column, bits: int = 24) -> Column:
    """Return the Z-order (Morton) index of a point. Rows with nearby indices tend to be geographically close."""
    max_cell = (1 << bits) - 1
    lat_cell = F.floor((lat + 90) / 180 * max_cell)
    lon_cell = F.floor((lon + 180) / 360 * max_cell)
    # Parsing the binary digits as base 4 inserts a zero between adjacent bits, so the two values can be interleaved.
    odd_bits, even_bits = (
        F.conv(F.bin(cell), 4, 10).cast("long") for cell in (lat_cell, lon_cell)
    )
    return 2 * odd_bits + even_bits


def _cos_lat(lat: Column) -> Column:
    """Return the cosine of a latitude, computed so that it is exactly 0 at the poles."""
    return F.sin(F.radians(90 - F.abs(lat)))
