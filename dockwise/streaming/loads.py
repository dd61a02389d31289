"""Incremental weather and station loads that process only documents landed since the last run."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dockwise import schemas
from dockwise.config import DEFAULT_LIMITS, GateLimits
from dockwise.errors import DockwiseError
from dockwise.plans.etl import RunReport
from dockwise.plans.reports import Report
from dockwise.plans.station_load import StationLoad, StationReport
from dockwise.plans.weather_load import WeatherLoad, WeatherReport
from dockwise.sources.landing import read_landing_stream
from dockwise.streaming.runner import start
from dockwise.warehouse.catalog import STATION_STATUS, WEATHER_HOURS, Warehouse
from dockwise.warehouse.table import Table


def start_weather_load(
    warehouse: Warehouse,
    documents: DataFrame,
    cities: DataFrame,
    every: timedelta | None = None,
    strict: bool = False,
) -> StreamingQuery:
    """Maintain the weather table. Unless `strict`, an invalid forecast never blocks the stream."""
    load = _weather_loader(warehouse, cities, strict)
    return start(
        documents, warehouse[WEATHER_HOURS], lambda batch, _: load(batch), every
    )


def start_station_load(
    warehouse: Warehouse,
    documents: DataFrame,
    limits: GateLimits = DEFAULT_LIMITS,
    run_time: datetime | None = None,
    every: timedelta | None = None,
    strict: bool = False,
) -> StreamingQuery:
    """Validate, archive, load and audit polls. `run_time` defaults to the current time per batch."""
    load = _station_loader(warehouse, run_time, limits, strict)
    return start(
        documents, warehouse[STATION_STATUS], lambda batch, _: load(batch), every
    )


def run_incremental(
    warehouse: Warehouse,
    weather_landing: str,
    station_landing: str,
    cities: DataFrame,
    run_time: datetime | None = None,
    limits: GateLimits = DEFAULT_LIMITS,
    strict: bool = False,
    max_files: int | None = None,
) -> RunReport:
    """Load unprocessed weather files, then station files, and report on those files only.

    Landed files stay in place and are not read again. A run with no new files is not an error. A
    failed batch is retried on the next run.
    """
    spark = warehouse.spark
    warehouse.create()
    forecasts = read_landing_stream(
        spark, weather_landing, schemas.WEATHER_FEEDS, max_files
    )
    load_forecasts = _weather_loader(warehouse, cities, strict)
    weather_report = sum(
        _load_available_batches(forecasts, warehouse[WEATHER_HOURS], load_forecasts),
        WeatherReport(),
    )
    polls = read_landing_stream(
        spark, station_landing, schemas.STATION_FEEDS, max_files
    )
    load_polls = _station_loader(warehouse, run_time, limits, strict)
    station_report = sum(
        _load_available_batches(polls, warehouse[STATION_STATUS], load_polls),
        StationReport(),
    )
    return RunReport(weather_report, station_report)


def _weather_loader(
    warehouse: Warehouse, cities: DataFrame, strict: bool
) -> Callable[[DataFrame], WeatherReport]:
    def load(batch: DataFrame) -> WeatherReport:
        with WeatherLoad(warehouse, batch, cities) as job:
            return job.run(strict)

    return load


def _station_loader(
    warehouse: Warehouse, run_time: datetime | None, limits: GateLimits, strict: bool
) -> Callable[[DataFrame], StationReport]:
    def load(batch: DataFrame) -> StationReport:
        with StationLoad(warehouse, batch, run_time, limits) as job:
            return job.run(strict, allow_empty=True)

    return load


def _load_available_batches(
    documents: DataFrame, table: Table, load: Callable[[DataFrame], Report]
) -> list[Report]:
    """Load all available batches and return their reports. Re-raise a `DockwiseError` unwrapped."""
    reports, errors = [], []

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        try:
            reports.append(load(batch))
        except DockwiseError as error:
            errors.append(error)
            raise

    try:
        start(documents, table, process_batch).awaitTermination()
    except StreamingQueryException:
        if errors:
            raise errors[0] from None
        raise
    return reports
