"""Precompute small dashboard tables so that the dashboard never has to scan the history."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from dockwise.analytics import live
from dockwise.analytics.marts import get_demand_series
from dockwise.config import DASHBOARD_CITY
from dockwise.runtime import run_concurrently
from dockwise.warehouse.catalog import STATION_STATUS, STATIONS, Warehouse
from dockwise.warehouse.table import TableSpec

MAP_POINTS = TableSpec(
    "dashboard_map_points",
    {
        "network": "string",
        "station_id": "string",
        "snapshot_at": "timestamp",
        "station_name": "string",
        "latitude": "double",
        "longitude": "double",
        "available_bikes": "int",
        "available_docks": "int",
        "occupancy_pct": "double",
        "availability_state": "string",
    },
    key=("station_id",),
)
FEWEST_BIKES = TableSpec(
    "dashboard_fewest_bikes",
    {
        "position": "int",
        "network": "string",
        "station_id": "string",
        "station_name": "string",
        "available_bikes": "int",
        "availability_state": "string",
    },
    key=("position",),
    order=("position",),
)
DEMAND_SERIES = TableSpec(
    "dashboard_demand_series",
    {"observed_at": "timestamp_ntz", "estimated_mobility_demand": "double"},
    key=("observed_at",),
    order=("observed_at",),
)


def read_recent_readings(warehouse: Warehouse) -> DataFrame:
    """Read the latest day of readings, or the full history if that day has no known stations."""
    history = warehouse[STATION_STATUS]
    last_day = history.read(history.days()[-1:])
    has_known_stations = not last_day.join(
        warehouse[STATIONS].read(), "station_id", "left_semi"
    ).isEmpty()
    return last_day if has_known_stations else history.read()


def refresh_dashboard(
    warehouse: Warehouse,
    weather: DataFrame,
    readings: DataFrame,
    stations: DataFrame,
    city: str = DASHBOARD_CITY,
) -> DataFrame:
    """Overwrite the latest-poll tables and the city's demand series, and return labelled KPIs."""
    latest_readings = live.get_latest_poll_readings(readings, stations)
    datasets = [
        (MAP_POINTS, live.select_map_points(latest_readings)),
        (
            FEWEST_BIKES,
            live.get_low_availability_stations(latest_readings, live.GLOBAL_POLL_KEY),
        ),
        (DEMAND_SERIES, get_demand_series(weather, city).orderBy("observed_at")),
    ]
    run_concurrently(
        warehouse.spark,
        *(partial(warehouse[spec].overwrite, df) for spec, df in datasets)
    )
    forecast_hours = warehouse[DEMAND_SERIES].read().count()
    kpis = live.with_kpi_labels(
        live.compute_kpis(latest_readings, live.GLOBAL_POLL_KEY)
    )
    return kpis.withColumn("forecast_hours", lit(forecast_hours).cast("bigint"))
