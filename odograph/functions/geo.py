"""Distances and grid cells on a spherical Earth. Coordinates are in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from odograph.thresholds import CELL_DECIMAL_PLACES

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def haversine_km(
    lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str
) -> Column:
    """Return the great-circle distance between two points, or null if any coordinate is null."""
    lat1_rad, lon1_rad, lat2_rad, lon2_rad = map(F.radians, (lat1, lon1, lat2, lon2))
    cos_product = F.cos(lat1_rad) * F.cos(lat2_rad)
    haversine = (
        F.sin((lat2_rad - lat1_rad) / 2) ** 2
        + cos_product * F.sin((lon2_rad - lon1_rad) / 2) ** 2
    )
    # Floating-point error can push the haversine of antipodes past 1, where the arcsine is NaN.
    half_angle = F.nanvl(F.asin(F.sqrt(F.abs(haversine))), F.lit(math.pi / 2))
    return half_angle * (2 * EARTH_RADIUS_KM)


def distance_from_km(origin_col: str) -> Column:
    """Return the distance from the position in the `origin_col` struct to the row's position."""
    return haversine_km(
        f"{origin_col}.latitude", f"{origin_col}.longitude", "latitude", "longitude"
    )


def distance_between_km(a: str, b: str) -> Column:
    """Return the distance between the positions in the struct columns `a` and `b`."""
    return haversine_km(
        f"{a}.latitude", f"{a}.longitude", f"{b}.latitude", f"{b}.longitude"
    )


def grid_cell(decimal_places: int = CELL_DECIMAL_PLACES) -> list[Column]:
    """Return `zone_lat` and `zone_lon`, rounding the coordinates half away from zero."""
    return [
        F.round("latitude", decimal_places).alias("zone_lat"),
        F.round("longitude", decimal_places).alias("zone_lon"),
    ]


def cartesian_km(lat: str = "latitude", lon: str = "longitude") -> dict[str, Column]:
    """Convert a position to Earth-centred Cartesian coordinates, keyed by `AXES`.

    Spatial indexing uses these to avoid special cases at the poles and the antimeridian.
    """
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    xy_radius = F.cos(lat_rad) * EARTH_RADIUS_KM
    return {
        "x": xy_radius * F.cos(lon_rad),
        "y": xy_radius * F.sin(lon_rad),
        "z": F.sin(lat_rad) * EARTH_RADIUS_KM,
    }


def chord_km(surface_km: float) -> float:
    """Convert a great-circle distance to the corresponding straight-line chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(surface_km / (2 * EARTH_RADIUS_KM))
