"""Registry of all tables that jobs can write to a warehouse, with temp views for ad hoc SQL."""

from dockwise.plans import dashboard, marts
from dockwise.streaming import aggregates, alerts
from dockwise.warehouse.catalog import SPECS, Warehouse
from dockwise.warehouse.quarantine import Quarantine

TABLES = (
    *SPECS.values(),
    *marts.MARTS,
    marts.NEWEST_READINGS,
    marts.MART_PROGRESS,
    dashboard.MAP_POINTS,
    dashboard.FEWEST_BIKES,
    dashboard.DEMAND_SERIES,
    aggregates.NETWORK_HOURLY,
    aggregates.WEATHER_AVAILABILITY,
    aggregates.LIVE_DAILY_DEMAND,
    aggregates.WINNING_FORECASTS,
    aggregates.POLL_VERDICTS,
    aggregates.POLLED_STATIONS,
    alerts.EMPTY_ALERTS,
    alerts.OPEN_RUNS,
)


def register_views(warehouse: Warehouse) -> None:
    """Register temp views for all existing tables and the staging relations.

    Date-partitioned tables expose an extra `day` column. Filtering on it prunes partitions.
    """
    existing_tables = {
        spec.name: warehouse[spec] for spec in TABLES if warehouse[spec].exists()
    }
    dfs_by_name = {
        name: table.read(with_day=True) for name, table in existing_tables.items()
    }
    dfs_by_name["quarantine"] = Quarantine(warehouse).read()
    for name, df in dfs_by_name.items():
        df.createOrReplaceTempView(name)
    if dfs_by_name.keys() >= set(marts.SOURCES):
        marts.publish_views(*(dfs_by_name[name] for name in marts.SOURCES))
