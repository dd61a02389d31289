"""End-to-end ETL: validate landed forecasts and station polls and load them into the warehouse."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from dockwise import schemas
from dockwise.config import DEFAULT_LIMITS, GateLimits
from dockwise.plans.station_load import StationReport, load_stations
from dockwise.plans.weather_load import WeatherReport, load_weather
from dockwise.runtime import run_concurrently
from dockwise.sources.landing import read_landing
from dockwise.warehouse.catalog import SPECS, STORED_TABLES, Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Load metrics for one ETL run."""

    weather: WeatherReport
    stations: StationReport

    @property
    def rows_loaded(self) -> int:
        """Total number of weather hours and station readings loaded."""
        return self.weather.rows_loaded + self.stations.rows_loaded


def run_etl(
    warehouse: Warehouse,
    weather_landing: str,
    station_landing: str,
    cities: DataFrame,
    run_time: datetime | None = None,
    limits: GateLimits = DEFAULT_LIMITS,
    strict: bool = False,
) -> RunReport:
    """Load both landing directories. Weather commits first and is kept if the station load fails."""
    spark = warehouse.spark
    warehouse.create()
    forecasts = read_landing(spark, weather_landing, schemas.WEATHER_FEEDS)
    weather_report = load_weather(warehouse, forecasts, cities, strict=strict)
    polls = read_landing(spark, station_landing, schemas.STATION_FEEDS)
    report = RunReport(
        weather_report, load_stations(warehouse, polls, run_time, limits, strict)
    )
    logger.info("Loaded %d rows: %s", report.rows_loaded, report)
    return report


def get_table_versions(warehouse: Warehouse) -> dict[str, int]:
    """Return the current version of each of the four tables that a run writes to."""
    version_getters = (warehouse[SPECS[name]].version for name in STORED_TABLES)
    return dict(
        zip(
            STORED_TABLES,
            run_concurrently(warehouse.spark, *version_getters),
            strict=True,
        )
    )


def build_table_report(
    warehouse: Warehouse,
    runs: Sequence[RunReport],
    table_versions: Sequence[dict[str, int]],
) -> DataFrame:
    """Report each table's row count before and after each run, with loaded and rejected counts.

    `table_versions` holds the result of `get_table_versions` before the first run and after every
    run. Each table is scanned once, regardless of the number of runs.
    """

    def build_report_row(name: str, run_number: int, run: RunReport) -> Column:
        loaded, rejected = _load_counts_by_table(run)[name]
        return struct(
            lit(run_number).alias("run_number"),
            lit(name).alias("table_name"),
            col("rows")[run_number - 1].alias("rows_before"),
            lit(loaded).cast("bigint").alias("rows_loaded"),
            col("rows")[run_number].alias("rows_after"),
            lit(rejected).cast("bigint").alias("documents_rejected"),
        )

    def build_report(name: str) -> DataFrame:
        row_counts = warehouse[SPECS[name]].row_counts(
            [versions[name] for versions in table_versions]
        )
        report_rows = (
            build_report_row(name, run_number, run)
            for run_number, run in enumerate(runs, 1)
        )
        return row_counts.select(inline(array(*report_rows)))

    return reduce(DataFrame.union, map(build_report, STORED_TABLES))


def _load_counts_by_table(run: RunReport) -> dict[str, tuple[int, int]]:
    """Return a run's (rows submitted, documents rejected) counts for each table."""
    weather_report = run.weather
    station_report = run.stations
    return {
        "weather_hours": (weather_report.rows_loaded, weather_report.rejected),
        "stations": (station_report.rows_loaded, station_report.rejected),
        "station_status": (station_report.rows_loaded, station_report.rejected),
        "payload_archive": (
            station_report.documents - station_report.rejected,
            station_report.rejected,
        ),
    }
