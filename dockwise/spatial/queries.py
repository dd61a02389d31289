"""Spatial queries over the stations in a data folder.

All distances are great-circle distances. Stations without valid coordinates are excluded.
"""

from pyspark.sql import DataFrame, SparkSession

from dockwise.analytics.live import get_live_readings
from dockwise.sources.tables import read_table, read_tables
from dockwise.spatial import clusters, coverage
from dockwise.spatial.rebalancing import plan_moves
from dockwise.spatial.siting import propose_sites
from dockwise.transforms.stations import FLAG_COLUMNS


def nearest_available_station(
    spark: SparkSession, data_dir: str, radius_m: float = 1000
) -> DataFrame:
    """For each live station with no rentable bike, return the nearest station that has one.

    Only the same network is searched. Nulls mean there is no match within the radius.
    """
    readings, stations = read_tables(spark, data_dir, "station_status", "stations")
    live_readings = get_live_readings(
        readings, stations, "available_bikes", "is_renting"
    )
    return coverage.nearest_bikes(live_readings, radius_m)


def station_catchment(
    spark: SparkSession, data_dir: str, radius_m: float = 500
) -> DataFrame:
    """Return the area within walking distance that each station serves in its network.

    The area is sampled on a 0.001-degree grid, with each point assigned to its nearest station.
    """
    return coverage.catchments(read_table(spark, data_dir, "stations"), radius_m)


def availability_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bike and dock shortages by grid cell and local hour."""
    return coverage.shortage_cells(
        *read_tables(spark, data_dir, "station_status", "stations")
    )


def station_walk_clusters(
    spark: SparkSession, data_dir: str, radius_m: float = 300
) -> DataFrame:
    """Cluster each city's stations by walking-distance connectivity to reveal isolated groups."""
    return clusters.walk_clusters(read_table(spark, data_dir, "stations"), radius_m)


def shortage_zones(
    spark: SparkSession, data_dir: str, radius_m: float = 500
) -> DataFrame:
    """Return zones of adjacent stations that had no bikes in the same poll.

    A rider can walk from one empty station to the next, but an empty zone means a lost trip.
    """
    readings, stations = read_tables(spark, data_dir, "station_status", "stations")
    return clusters.empty_zones(readings, stations, radius_m)


def station_lineage(
    spark: SparkSession, data_dir: str, radius_m: float = 25
) -> DataFrame:
    """Link the ids of each physical station so its history can be tracked across id changes.

    An id succeeds another if it appears at nearly the same location after the other's last reading.
    """
    readings, stations = read_tables(spark, data_dir, "station_status", "stations")
    return clusters.resolve_station_lineages(stations, readings, radius_m)


def rebalancing_plan(
    spark: SparkSession, data_dir: str, radius_m: float = 1000
) -> DataFrame:
    """Plan short bike moves from live stations with a surplus to those with a deficit.

    The target is half of capacity, and shorter moves are assigned first: all up to a ninth of the
    radius, then all up to a third. The plan is maximal: afterwards, no surplus bike remains within
    the radius of a station with a deficit.
    """
    readings, stations = read_tables(spark, data_dir, "station_status", "stations")
    live_readings = get_live_readings(
        readings, stations, "available_bikes", "capacity", *FLAG_COLUMNS
    )
    return plan_moves(live_readings, radius_m)


def new_station_sites(
    spark: SparkSession, data_dir: str, per_network: int = 5
) -> DataFrame:
    """Propose sites that best extend each network's coverage and relieve frequently empty stations.

    Sites are selected greedily and scored by marginal gain: `new_area_km2` that had no station
    within walking distance, and `relief_km2` near stations that run empty.
    """
    readings, stations = read_tables(spark, data_dir, "station_status", "stations")
    return propose_sites(stations, readings, per_network)
