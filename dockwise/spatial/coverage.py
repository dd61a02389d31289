"""Service coverage: nearest available bikes, station catchments and shortages by grid cell."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, struct

from dockwise.config import LOCAL_ZONE
from dockwise.functions import clock, geo
from dockwise.functions.availability import no_bikes, no_docks, has_rentable_bike
from dockwise.spatial.index import SpatialIndex
from dockwise.spatial.lattice import Lattice
from dockwise.spatial.search import with_nearest

_CATCHMENT_LATTICE = Lattice(per_degree=1000)
_CELLS_PER_DEGREE = 100


def catchments(stations: DataFrame, radius_m: float = 500) -> DataFrame:
    """Return the area within the radius for which each station is the nearest in its network."""
    mappable = stations.where(geo.is_mappable())
    area = F.sum(_CATCHMENT_LATTICE.area_km2())
    catchment_areas = (
        _CATCHMENT_LATTICE.nearest_stations(mappable, radius_m)
        .groupBy("station_id")
        .agg(count("*").alias("grid_points"), area.alias("area_km2"))
    )
    return (
        mappable.select("station_id", "network")
        .join(catchment_areas, "station_id", "left")
        .fillna(0)
    )


def nearest_bikes(live_readings: DataFrame, radius_m: float = 1000) -> DataFrame:
    """For each live station with no rentable bike, return the nearest station that has one."""
    mappable = live_readings.where(geo.is_mappable())
    label = struct("station_id", "available_bikes")
    rentable_index = SpatialIndex(
        mappable.where(has_rentable_bike()), ["network"], radius_m, label
    )
    return with_nearest(mappable.where(~has_rentable_bike()), rentable_index).select(
        "network",
        "station_id",
        col("nearest.station_id").alias("nearest_station_id"),
        "distance_m",
        col("nearest.available_bikes").alias("nearest_bikes"),
    )


def shortage_cells(
    readings: DataFrame, stations: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return availability by local hour and 0.01-degree grid cell.

    Readings are pre-aggregated to 24 rows per station, so a row count gives the station count.
    """
    hour = clock.hour_of_day("snapshot_at", zone).alias("hour")
    by_station = readings.groupBy("station_id", hour).agg(
        count("*").alias("readings"),
        F.sum("available_bikes").alias("bikes"),
        count_if(no_bikes()).alias("no_bikes"),
        count_if(no_docks()).alias("no_docks"),
    )
    cells = stations.where(geo.is_mappable()).select(
        "station_id",
        floor(col("latitude") * _CELLS_PER_DEGREE).cast("int").alias("cell_y"),
        floor(col("longitude") * _CELLS_PER_DEGREE).cast("int").alias("cell_x"),
    )
    total_readings = F.sum("readings")
    return (
        by_station.join(cells, "station_id")
        .groupBy("cell_y", "cell_x", "hour")
        .agg(
            count("*").alias("stations"),
            total_readings.alias("readings"),
            (F.sum("bikes") / total_readings).alias("avg_bikes"),
            (F.sum("no_bikes") / total_readings).alias("empty_share"),
            (F.sum("no_docks") / total_readings).alias("full_share"),
        )
    )
