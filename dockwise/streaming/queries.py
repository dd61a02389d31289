"""Trial runs of the streaming jobs against a data directory.

Each writes a source table to a scratch directory in two chunks, restarts its stream in between, and
returns the resulting target table from a new warehouse.
"""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, element_at, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from dockwise import schemas
from dockwise.config import DEFAULT_LIMITS, GateLimits
from dockwise.functions import clock
from dockwise.plans.etl import get_table_versions, build_table_report
from dockwise.plans.marts import STATION_LATEST_STATUS
from dockwise.plans.queries import TRIAL_RUN_TIME
from dockwise.quality.gates import VERDICT_COLUMNS
from dockwise.runtime import new_scratch_dir
from dockwise.sources.landing import write_landing, read_landing_stream
from dockwise.sources.tables import read_table, trial_warehouse
from dockwise.streaming import aggregates, alerts, loads
from dockwise.streaming.runner import backfill, read_parquet_stream
from dockwise.transforms.stations import READING_COLUMNS
from dockwise.transforms.weather import HOUR_COLUMNS
from dockwise.warehouse.catalog import (
    STATION_STATUS,
    STATION_TABLES,
    STATIONS,
    STORED_TABLES,
    WEATHER_HOURS,
    Warehouse,
)

FIRST_RUN_TIME = datetime(2025, 10, 29, tzinfo=UTC)

_Starter = Callable[[DataFrame], StreamingQuery]


def _stream_documents(
    spark: SparkSession, data_dir: str, feed: str, start: _Starter
) -> None:
    landing_dir = new_scratch_dir(spark, feed)
    backfill(
        read_table(spark, data_dir, feed),
        col("landing_id"),
        deliver=lambda documents: write_landing(documents, landing_dir),
        start_stream=lambda: start(
            read_landing_stream(spark, landing_dir, schemas.BY_NAME[feed])
        ),
    )


def _stream_rows(
    spark: SparkSession, data_dir: str, table: str, start: _Starter
) -> None:
    source_dir = new_scratch_dir(spark, table)
    schema = schemas.BY_NAME[table]
    backfill(
        read_table(spark, data_dir, table),
        col("ingest_seq") if "ingest_seq" in schema else unix_micros("snapshot_at"),
        deliver=lambda df: df.write.parquet(source_dir, mode="append"),
        start_stream=lambda: start(read_parquet_stream(spark, source_dir, schema)),
    )


def _split_feed_at(
    documents: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split a feed at the first `landing_id` extracted at or after `cutoff`."""
    later_documents = documents.where(
        col("extracted_at") >= clock.timestamp_lit(cutoff)
    )
    split_id = later_documents.agg(F.min("landing_id")).first()[0]
    is_later = (col("landing_id") >= split_id).eqNullSafe(True)
    return documents.where(~is_later), documents.where(is_later)


def etl_incremental(
    spark: SparkSession, data_dir: str, first_run: datetime = FIRST_RUN_TIME
) -> DataFrame:
    """Simulate three daily ETL runs, each loading and reporting only newly landed documents.

    The first processes what landed before its run time, the second the rest, and the third nothing.
    `rows_stamped` counts the stations whose final `updated_at` is that run's time.
    """
    warehouse = trial_warehouse(spark, data_dir, *STORED_TABLES)
    cities = read_table(spark, data_dir, "cities")
    chunks_by_dir = {
        new_scratch_dir(spark, feed): _split_feed_at(
            read_table(spark, data_dir, feed), first_run
        )
        for feed in ("weather_feeds", "station_feeds")
    }
    run_times = [first_run + days * clock.DAY for days in range(3)]
    run_reports = []
    table_versions = [get_table_versions(warehouse)]
    for run_index, run_time in enumerate(run_times):
        for landing_dir, chunks in chunks_by_dir.items():
            if run_index < len(chunks):
                write_landing(chunks[run_index], landing_dir)
        run_reports.append(
            loads.run_incremental(warehouse, *chunks_by_dir, cities, run_time)
        )
        table_versions.append(get_table_versions(warehouse))

    count_exprs = (
        count_if(col("updated_at") == clock.timestamp_lit(time)) for time in run_times
    )
    updated_counts = warehouse[STATIONS].read().agg(*count_exprs).first()
    is_dimension = col("table_name") == STATIONS.name
    run_updated_count = element_at(lit(list(updated_counts)), col("run_number")).cast(
        "bigint"
    )
    report = build_table_report(warehouse, run_reports, table_versions)
    return report.withColumn("rows_stamped", when(is_dimension, run_updated_count))


def stream_weather_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert forecast documents as they land and return the weather table."""
    warehouse = trial_warehouse(spark, data_dir, "weather_hours")
    cities = read_table(spark, data_dir, "cities")
    start = partial(loads.start_weather_load, warehouse, cities=cities)
    _stream_documents(spark, data_dir, "weather_feeds", start)
    return warehouse[WEATHER_HOURS].read().select(*HOUR_COLUMNS)


def stream_station_append(
    spark: SparkSession, data_dir: str, run_time: datetime = TRIAL_RUN_TIME
) -> DataFrame:
    """Validate, archive and load polls as they land, and return the station status history.

    A rejected poll is quarantined and audited without stopping the stream.
    """
    warehouse = trial_warehouse(spark, data_dir, *STATION_TABLES)
    start = partial(loads.start_station_load, warehouse, run_time=run_time)
    _stream_documents(spark, data_dir, "station_feeds", start)
    return warehouse[STATION_STATUS].read().select(*READING_COLUMNS)


def stream_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings and return each station's latest status.

    A late reading never replaces a newer one.
    """
    warehouse = Warehouse.in_scratch(spark)
    start = partial(aggregates.start_latest_status, warehouse, lookup_dir=data_dir)
    _stream_rows(spark, data_dir, "station_status", start)
    return warehouse[STATION_LATEST_STATUS].read()


def stream_network_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings and return each network's hourly availability."""
    warehouse = Warehouse.in_scratch(spark)
    start = partial(aggregates.start_network_hourly, warehouse)
    _stream_rows(spark, data_dir, "station_status", start)
    return warehouse[aggregates.NETWORK_HOURLY].read().drop("total_bikes", "batch_id")


def stream_weather_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings and return daily availability per city and weather category."""
    warehouse = Warehouse.in_scratch(spark)
    start = partial(
        aggregates.start_weather_availability, warehouse, lookup_dir=data_dir
    )
    _stream_rows(spark, data_dir, "station_status", start)
    return (
        warehouse[aggregates.WEATHER_AVAILABILITY]
        .read()
        .drop("total_bikes", "batch_id")
    )


def stream_empty_alerts(
    spark: SparkSession, data_dir: str, min_readings: int = 3
) -> DataFrame:
    """Stream readings and return one alert per run of empty readings, cleared when bikes return.

    A run alerts once, on reaching `min_readings` readings, even if it spans batches or a restart.
    """
    warehouse = Warehouse.in_scratch(spark)
    start = partial(alerts.start_empty_alerts, warehouse, min_readings=min_readings)
    _stream_rows(spark, data_dir, "station_status", start)
    return warehouse[alerts.EMPTY_ALERTS].read()


def stream_city_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream forecast revisions and return the daily demand mart.

    A revision replaces the earlier record for its hour, so the hour is not double-counted.
    """
    warehouse = Warehouse.in_scratch(spark)
    start = partial(aggregates.start_daily_demand, warehouse)
    _stream_rows(spark, data_dir, "weather_records", start)
    return warehouse[aggregates.LIVE_DAILY_DEMAND].read()


def stream_poll_gates(
    spark: SparkSession, data_dir: str, min_stations: int = DEFAULT_LIMITS.min_stations
) -> DataFrame:
    """Stream station records and return quality gate verdicts for polls that may span batches.

    A poll that has too few stations after one batch may pass after the next.
    """
    warehouse = Warehouse.in_scratch(spark)
    start = partial(
        aggregates.start_poll_gates, warehouse, limits=GateLimits(min_stations)
    )
    _stream_rows(spark, data_dir, "station_records", start)
    return warehouse[aggregates.POLL_VERDICTS].read().select(*VERDICT_COLUMNS)
