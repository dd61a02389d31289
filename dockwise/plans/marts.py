"""Publish the staging views, and fully rebuild or incrementally refresh the two marts."""

from pyspark.sql import DataFrame

from dockwise import schemas
from dockwise.analytics import marts
from dockwise.quality.constraints import null_counts, require_passed
from dockwise.runtime import run_concurrently
from dockwise.transforms.weather import HOUR_KEY
from dockwise.warehouse.catalog import (
    STATION_STATUS,
    STATIONS,
    WEATHER_HOURS,
    Warehouse,
)
from dockwise.warehouse.table import Days, TableSpec

CITY_DAILY_DEMAND = TableSpec(
    "city_daily_demand",
    {
        "city": "string",
        "forecast_date": "date",
        "avg_demand_signal": "double",
        "precipitation_mm": "double",
        "rainy_hours": "bigint",
        "hours": "bigint",
    },
    key=("city", "forecast_date"),
    dated_by="forecast_date",
    nullable=("precipitation_mm",),
)
STATION_LATEST_STATUS = TableSpec(
    "station_latest_status",
    {
        "station_id": "string",
        "station_name": "string",
        "city": "string",
        "snapshot_at": "timestamp",
        "available_bikes": "int",
        "available_ebikes": "int",
        "available_docks": "int",
        "occupancy_pct": "double",
        "availability_state": "string",
    },
    key=("station_id",),
)
# The latest reading per station ID, including IDs not yet in the dimension. Incremental refreshes
# use this table as state to avoid rescanning the full history.
NEWEST_READINGS = TableSpec(
    "newest_readings",
    {name: schemas.STATION_STATUS[name] for name in marts.STATUS_COLUMNS},
    key=("station_id",),
)
# One row for each of the two tracked source tables: the version processed by the last refresh.
MART_PROGRESS = TableSpec(
    "mart_progress", {"source": "string", "version": "int"}, key=("source",)
)

SOURCES = ("weather_hours", "station_status", "stations")
VIEWS = ("stg_weather", "stg_station_status")
MARTS = (CITY_DAILY_DEMAND, STATION_LATEST_STATUS)


def publish_views(weather: DataFrame, readings: DataFrame, stations: DataFrame) -> None:
    """Register both staging DataFrames as temporary views in the current session."""
    staging_dfs = (
        marts.stage_weather(weather),
        marts.stage_readings(readings, stations),
    )
    for name, df in zip(VIEWS, staging_dfs, strict=True):
        df.createOrReplaceTempView(name)


def build_daily_demand(warehouse: Warehouse, weather: DataFrame) -> None:
    """Fully rebuild the daily demand mart."""
    warehouse[CITY_DAILY_DEMAND].overwrite(marts.aggregate_daily_demand(weather))


def build_latest_status(
    warehouse: Warehouse, readings: DataFrame, stations: DataFrame
) -> None:
    """Fully rebuild the latest status mart."""
    warehouse[NEWEST_READINGS].overwrite(marts.get_latest_readings(readings))
    _publish_latest_status(warehouse, stations)


def build_marts(
    warehouse: Warehouse, weather: DataFrame, readings: DataFrame, stations: DataFrame
) -> None:
    """Check the weather keys for nulls, publish the staging views, then rebuild the marts."""
    require_passed(null_counts(weather, WEATHER_HOURS.name, HOUR_KEY), "not null")
    publish_views(weather, readings, stations)
    run_concurrently(
        warehouse.spark,
        lambda: build_daily_demand(warehouse, weather),
        lambda: build_latest_status(warehouse, readings, stations),
    )


def refresh_daily_demand(warehouse: Warehouse, city_days: DataFrame) -> None:
    """Recompute the mart for the given `city` and `forecast_date` keys, reading only those days."""
    mart = warehouse[CITY_DAILY_DEMAND]
    days = mart.days_of(city_days)
    recomputed = marts.aggregate_daily_demand(warehouse[WEATHER_HOURS].read(days))
    mart.upsert(
        recomputed.join(city_days, list(CITY_DAILY_DEMAND.key), "left_semi"), days=days
    )


def refresh_latest_status(warehouse: Warehouse, days: Days) -> None:
    """Refresh the latest status mart, reading only the given date partitions of the history."""
    readings = warehouse[STATION_STATUS].read(days)
    update_latest_status(warehouse, readings, warehouse[STATIONS].read())


def update_latest_status(
    warehouse: Warehouse, readings: DataFrame, stations: DataFrame
) -> None:
    """Upsert readings into the latest status mart. Older readings never overwrite newer ones."""
    warehouse[NEWEST_READINGS].upsert(
        marts.get_latest_readings(readings), version="snapshot_at"
    )
    _publish_latest_status(warehouse, stations)


def refresh_marts(warehouse: Warehouse) -> None:
    """Incrementally refresh both marts from the partitions changed since the last refresh.

    Source versions are captured at the start and saved at the end, so a concurrent load or a
    failed refresh only causes the next refresh to reprocess those partitions.
    """
    progress, weather, history = (
        warehouse[spec] for spec in (MART_PROGRESS, WEATHER_HOURS, STATION_STATUS)
    )
    progress.create()
    processed = dict(progress.read().collect())
    versions = [(table.spec.name, table.version()) for table in (weather, history)]
    weather_days, history_days = (
        table.days_changed_since(processed.get(table.spec.name, 0))
        for table in (weather, history)
    )
    demand = marts.aggregate_daily_demand(weather.read(weather_days))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse[CITY_DAILY_DEMAND].overwrite(demand, weather_days),
        lambda: refresh_latest_status(warehouse, history_days),
    )
    progress.overwrite(
        warehouse.spark.createDataFrame(versions, MART_PROGRESS.struct_type)
    )


def _publish_latest_status(warehouse: Warehouse, stations: DataFrame) -> None:
    enriched = marts.stage_readings(warehouse[NEWEST_READINGS].read(), stations)
    warehouse[STATION_LATEST_STATUS].overwrite(enriched)
