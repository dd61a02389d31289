"""CLI command handlers. Each handler's docstring is used as its help text."""

import inspect
import json
from argparse import Namespace
from collections.abc import Callable
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dockwise import schemas
from dockwise.config import GateLimits
from dockwise.models import scoring
from dockwise.models.linear import Model
from dockwise.plans import records
from dockwise.plans.dashboard import read_recent_readings, refresh_dashboard
from dockwise.plans.etl import run_etl
from dockwise.plans.marts import SOURCES, build_marts, refresh_marts
from dockwise.plans.station_load import replay_archive
from dockwise.registry import QUERIES
from dockwise.sources import fetching
from dockwise.sources.landing import write_landing, read_landing_stream
from dockwise.sources.tables import (
    only_days,
    read_cities,
    read_files,
    read_table,
    read_tables,
)
from dockwise.streaming.catalog import STREAMS
from dockwise.streaming.loads import (
    run_incremental,
    start_station_load,
    start_weather_load,
)
from dockwise.streaming.runner import read_parquet_stream
from dockwise.views import TABLES, register_views
from dockwise.warehouse.catalog import STORED_TABLES, Warehouse
from dockwise.warehouse.importing import import_history
from dockwise.warehouse.quarantine import Quarantine


def init(spark: SparkSession, arguments: Namespace) -> None:
    """Create missing warehouse tables and import historical data that meets their constraints."""
    warehouse = Warehouse(spark, arguments.warehouse)
    warehouse.create()
    if arguments.history:
        tables = {
            name: read_table(spark, arguments.history, name) for name in STORED_TABLES
        }
        for report in import_history(
            warehouse, tables, arguments.strict, arguments.keep_orphans
        ):
            print(json.dumps(asdict(report)))
    warehouse.inventory().show(truncate=False)


def fetch(spark: SparkSession, arguments: Namespace) -> None:
    """Fetch each city forecast and station feed once and write them to the landing directories."""
    cities = read_cities(spark, arguments.cities)
    forecast_requests = fetching.build_forecast_requests(cities, arguments.forecast_url)
    feeds = read_files(spark, arguments.feeds, schemas.FEED_LIST)
    fetch_payloads = partial(fetching.fetch, schemes=arguments.schemes)
    write_landing(
        fetch_payloads(forecast_requests, schemas.WEATHER_FEEDS),
        arguments.weather_landing,
    )
    write_landing(
        fetch_payloads(feeds, schemas.STATION_FEEDS), arguments.station_landing
    )


def load(spark: SparkSession, arguments: Namespace) -> None:
    """Run a full or incremental load of landed forecasts and station polls, and print a report."""
    run_load = (
        partial(run_incremental, max_files=arguments.max_files)
        if arguments.new
        else run_etl
    )
    report = run_load(
        Warehouse(spark, arguments.warehouse),
        arguments.weather_landing,
        arguments.station_landing,
        read_cities(spark, arguments.cities),
        arguments.run_time,
        _build_gate_limits(arguments),
        arguments.strict,
    )
    print(json.dumps({"rows_loaded": report.rows_loaded, **asdict(report)}))


def stream(spark: SparkSession, arguments: Namespace) -> None:
    """Stream new files from both feeds concurrently. Checkpoints are shared with load --new."""
    warehouse = Warehouse(spark, arguments.warehouse)
    cities = read_cities(spark, arguments.cities)
    max_files = arguments.max_files
    interval = arguments.every
    strict = arguments.strict
    forecasts = read_landing_stream(
        spark, arguments.weather_landing, schemas.WEATHER_FEEDS, max_files
    )
    polls = read_landing_stream(
        spark, arguments.station_landing, schemas.STATION_FEEDS, max_files
    )
    warehouse.create()
    streaming_queries = [
        start_weather_load(warehouse, forecasts, cities, interval, strict),
        start_station_load(
            warehouse,
            polls,
            _build_gate_limits(arguments),
            arguments.run_time,
            interval,
            strict,
        ),
    ]
    if interval:
        spark.streams.awaitAnyTermination()
    for streaming_query in streaming_queries:
        streaming_query.awaitTermination()


def merge(spark: SparkSession, arguments: Namespace) -> None:
    """Load flat weather or station record files instead of raw landing payloads."""
    warehouse = Warehouse(spark, arguments.warehouse)
    strict = arguments.strict
    row_counts = {}
    warehouse.create()
    if arguments.weather_records:
        batch = read_files(spark, arguments.weather_records, schemas.WEATHER_RECORDS)
        row_counts["hours"] = records.upsert_weather_records(
            warehouse, batch, strict=strict
        ).offered
    if arguments.station_records:
        batch = read_files(spark, arguments.station_records, schemas.STATION_RECORDS)
        options = (arguments.run_time, _build_gate_limits(arguments), strict)
        row_counts["readings"] = records.load_station_records(
            warehouse, batch, *options
        ).offered
    print(json.dumps(row_counts))


def watch(spark: SparkSession, arguments: Namespace) -> None:
    """Update a metrics or alerts table by streaming new Parquet files from a directory."""
    job = STREAMS[arguments.table]
    input_df = read_parquet_stream(
        spark, arguments.input, schemas.BY_NAME[job.reads], arguments.max_files
    )
    warehouse = Warehouse(spark, arguments.warehouse)
    lookup_args = [warehouse.root] if job.looks_up else []
    job.start(
        warehouse, input_df, *lookup_args, every=arguments.every
    ).awaitTermination()


def replay(spark: SparkSession, arguments: Namespace) -> None:
    """Rebuild the station dimension and history from an archive of raw payloads."""
    archive = read_table(spark, arguments.archive, "payload_archive")
    warehouse = Warehouse(spark, arguments.warehouse)
    report = replay_archive(
        warehouse, archive, arguments.run_time, _build_gate_limits(arguments)
    )
    print(json.dumps(asdict(report)))


def marts(spark: SparkSession, arguments: Namespace) -> None:
    """Validate the sources and rebuild both marts, or refresh them incrementally."""
    warehouse = Warehouse(spark, arguments.warehouse)
    if arguments.incremental:
        refresh_marts(warehouse)
    else:
        build_marts(warehouse, *read_tables(spark, warehouse.root, *SOURCES))


def dashboard(spark: SparkSession, arguments: Namespace) -> None:
    """Write the dashboard datasets and show the headline metrics."""
    warehouse = Warehouse(spark, arguments.warehouse)
    weather, stations = read_tables(spark, warehouse.root, "weather_hours", "stations")
    readings = read_recent_readings(warehouse)
    metrics = refresh_dashboard(warehouse, weather, readings, stations, arguments.city)
    metrics.show(truncate=False, vertical=True)


def compact(spark: SparkSession, arguments: Namespace) -> None:
    """Compact the small files left by frequent loads and list unused directories."""
    warehouse = Warehouse(spark, arguments.warehouse)
    for table in [warehouse[spec] for spec in TABLES] + Quarantine(warehouse).tables():
        table.compact()
        for folder in table.unused_folders():
            print(folder)


def sql(spark: SparkSession, arguments: Namespace) -> None:
    """Run a Spark SQL statement on the warehouse's tables, staging views and marts."""
    register_views(Warehouse(spark, arguments.warehouse))
    _write_or_show(spark.sql(arguments.statement), arguments)


def predict(spark: SparkSession, arguments: Namespace) -> None:
    """Score the latest polls or the stored forecasts with a saved model, without retraining."""
    tables = read_tables(
        spark, arguments.warehouse, "station_status", "stations", "weather_hours"
    )
    _write_or_show(
        scoring.predict(Model.load(spark, arguments.model), *tables), arguments
    )


def query(spark: SparkSession, arguments: Namespace) -> None:
    """Run a named query on a warehouse or a directory of Parquet tables."""
    query_fn = QUERIES[arguments.name]
    options = {
        param.name: getattr(arguments, param.name)
        for param in get_query_parameters(query_fn)
    }
    with only_days(spark, arguments.since, arguments.until):
        _write_or_show(query_fn(spark, arguments.data, **options), arguments)


def get_query_parameters(query_fn: Callable) -> list[inspect.Parameter]:
    """Return a query's parameters, excluding the leading session and data directory."""
    return list(inspect.signature(query_fn).parameters.values())[2:]


def _build_gate_limits(arguments: Namespace) -> GateLimits:
    return GateLimits(arguments.min_stations, arguments.max_staleness_minutes)


def _write_or_show(df: DataFrame, arguments: Namespace) -> None:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show(truncate=40)
