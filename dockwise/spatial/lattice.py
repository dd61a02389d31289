"""A regular grid of sample points for estimating areas without polygons."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    ceil,
    col,
    cos,
    degrees,
    explode,
    floor,
    pmod,
    radians,
    sequence,
    struct,
)

from dockwise.functions import geo
from dockwise.functions.columns import clip_upper
from dockwise.runtime import ensure_parallelism

# A grid point's integer indices along latitude and longitude.
POINT_COLUMNS = ("grid_y", "grid_x")


@dataclass(frozen=True)
class Lattice:
    """A regular grid with `per_degree` points per degree of latitude and longitude."""

    per_degree: int

    def coordinates(self) -> list[Column]:
        """Return the `latitude` and `longitude` of a row's grid point."""
        column_pairs = zip(POINT_COLUMNS, geo.COORDINATES, strict=True)
        return [
            (col(grid_column) / self.per_degree).alias(name)
            for grid_column, name in column_pairs
        ]

    def area_km2(self) -> Column:
        """Return the area represented by a row's grid point, which shrinks toward the poles."""
        side_km = round(geo.METRES_PER_DEGREE) / 1000 / self.per_degree
        return side_km**2 * cos(radians(col("grid_y") / self.per_degree))

    def around(self, locations: DataFrame, radius_m: float) -> DataFrame:
        """Explode each location into one row per grid point within the radius, with `distance_m`."""

        def grid_indices(centre_column: str, radius_deg: Column | float) -> Column:
            low = col(centre_column) - radius_deg
            high = col(centre_column) + radius_deg
            return sequence(floor(low * self.per_degree), ceil(high * self.per_degree))

        angle = radius_m / geo.EARTH_RADIUS_M
        wrap_offset = 180 * self.per_degree
        lon_radius_deg = degrees(
            asin(clip_upper(math.sin(angle) / cos(radians("latitude")), 1))
        )
        distance = geo.distance_m(
            geo.location_from_columns(), struct(*self.coordinates())
        )
        return (
            locations.withColumn(
                "grid_y", explode(grid_indices("latitude", math.degrees(angle)))
            )
            .withColumn("grid_x", explode(grid_indices("longitude", lon_radius_deg)))
            .withColumn(
                "grid_x",
                pmod(col("grid_x") + wrap_offset, 2 * wrap_offset) - wrap_offset,
            )
            .withColumn("distance_m", distance)
            .where(col("distance_m") <= radius_m)
        )

    def nearest_stations(self, stations: DataFrame, radius_m: float) -> DataFrame:
        """Return the nearest station per network for each grid point within the radius of one.

        Each station expands to a bounded number of grid points, which avoids a station self-join.
        """
        return (
            self.around(ensure_parallelism(stations), radius_m)
            .groupBy("network", *POINT_COLUMNS)
            .agg(F.min(struct("distance_m", "station_id")).alias("nearest"))
            .select("network", *POINT_COLUMNS, "nearest.*")
        )
