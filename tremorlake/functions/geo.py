"""Geospatial functions. Coordinates default to the `latitude` and `longitude` columns."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, floor, radians, sin, sqrt, when

from tremorlake.functions import ColumnOrName, as_column
from tremorlake.schemas import INT

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def is_valid_coordinate(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Check that latitude and longitude are both in range."""
    return as_column(latitude).between(-90, 90) & as_column(longitude).between(
        -180, 180
    )


def distance_km(origin: Column, destination: Column) -> Column:
    """Return the great-circle distance between two structs with `latitude` and `longitude`."""
    sin_half_dlat = sin(radians(destination.latitude - origin.latitude) / 2)
    sin_half_dlon = sin(radians(destination.longitude - origin.longitude) / 2)
    cos_lat_product = cos(radians(origin.latitude)) * cos(radians(destination.latitude))
    haversine = (
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon
    )
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def unit_vector(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> dict[str, Column]:
    """Return unit-sphere `x`, `y` and `z`, which are continuous at the antimeridian and poles."""
    lat = radians(latitude)
    lon = radians(longitude)
    return {"x": cos(lat) * cos(lon), "y": cos(lat) * sin(lon), "z": sin(lat)}


def chord_length(kilometers: float) -> float:
    """Convert a great-circle distance to a chord length on the unit sphere."""
    return 2 * math.sin(min(kilometers / EARTH_RADIUS_KM, math.pi) / 2)


def grid_cell(
    degrees: float,
    latitude: ColumnOrName = "latitude",
    longitude: ColumnOrName = "longitude",
) -> dict[str, Column]:
    """Return the grid indices `cell_x` and `cell_y`. Longitude 180 wraps to -180."""
    lon = as_column(longitude)
    lon = when(lon == 180, -180.0).otherwise(lon)
    return {
        "cell_x": floor(lon / degrees).cast(INT),
        "cell_y": floor(as_column(latitude) / degrees).cast(INT),
    }
