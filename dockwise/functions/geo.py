"""Spherical geometry helpers. A location is a struct of `latitude` and `longitude` in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asin, cos, floor, radians, sin, sqrt, struct

from dockwise.functions.columns import clip_upper

EARTH_RADIUS_M = 6_371_000
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)

COORDINATES = ("latitude", "longitude")


def location_from_columns() -> Column:
    """Build a location struct from the `latitude` and `longitude` columns."""
    return struct(*COORDINATES)


def is_mappable() -> Column:
    """Return false outside Web Mercator bounds or at (0, 0), which feeds use for no location."""
    latitude, longitude = map(F.abs, COORDINATES)
    return (latitude + longitude > 0) & (latitude <= 85) & (longitude <= 180)


def distance_m(origin: Column, destination: Column) -> Column:
    """Return the great-circle (haversine) distance between two locations, in metres."""
    lat1 = origin["latitude"]
    lat2 = destination["latitude"]
    lat_term = sin(radians(lat2 - lat1) / 2)
    lon_term = sin(radians(destination["longitude"] - origin["longitude"]) / 2)
    haversine = lat_term * lat_term + cos(radians(lat1)) * cos(radians(lat2)) * (
        lon_term * lon_term
    )
    return 2 * EARTH_RADIUS_M * asin(clip_upper(sqrt(haversine), 1))


def to_cartesian(location: Column) -> tuple[Column, Column, Column]:
    """Convert a location to Earth-centred Cartesian coordinates, in metres.

    Grid cells in this space have a uniform size and no discontinuity at the antimeridian, and the
    distance between two locations along any axis never exceeds their great-circle distance.
    """
    lat, lon = (radians(location[name]) for name in COORDINATES)
    xy_radius = EARTH_RADIUS_M * cos(lat)
    return xy_radius * cos(lon), xy_radius * sin(lon), EARTH_RADIUS_M * sin(lat)


def grid_cell(location: Column, cell_size_m: float) -> Column:
    """Return the integer [x, y, z] indices of the cubic grid cell containing a location."""
    return array(
        *(floor(coordinate / cell_size_m) for coordinate in to_cartesian(location))
    )
