"""Aggregate tables maintained incrementally from streams of readings and records."""

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    timestamp_micros,
    to_date,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from dockwise import schemas
from dockwise.analytics.marts import aggregate_daily_demand
from dockwise.analytics.weather import with_city_hour_key
from dockwise.config import DEFAULT_LIMITS, GateLimits
from dockwise.functions import clock
from dockwise.functions.availability import in_service, is_negative, no_bikes, no_docks
from dockwise.operators.dedup import keep_last
from dockwise.plans.marts import (
    CITY_DAILY_DEMAND,
    STATION_LATEST_STATUS,
    update_latest_status,
)
from dockwise.quality.gates import first_failed_gate
from dockwise.runtime import cached
from dockwise.sources.tables import read_table
from dockwise.streaming.runner import is_batch_applied, start
from dockwise.transforms.stations import POLL_KEY, judged_readings
from dockwise.transforms.weather import HOUR_KEY, judged_forecasts
from dockwise.warehouse.catalog import Warehouse
from dockwise.warehouse.quarantine import Quarantine
from dockwise.warehouse.table import Days, Table, TableSpec, collect_partition_dates

NETWORK_HOURLY = TableSpec(
    "network_hourly",
    {
        "network": "string",
        "window_start": "timestamp",
        "readings": "bigint",
        "avg_bikes": "double",
        "empty_readings": "bigint",
        "full_readings": "bigint",
        "unavailable_readings": "bigint",
        "total_bikes": "bigint",
        "batch_id": "bigint",
    },
    key=("network", "window_start"),
    dated_by="window_start",
)
WEATHER_AVAILABILITY = TableSpec(
    "weather_availability",
    {
        "city": "string",
        "local_date": "date",
        "weather": "string",
        "readings": "bigint",
        "empty_readings": "bigint",
        "avg_bikes": "double",
        "total_bikes": "bigint",
        "batch_id": "bigint",
    },
    key=("city", "local_date", "weather"),
    dated_by="local_date",
)
# Daily demand mart for streamed records, separate from the one built from the stored weather table.
LIVE_DAILY_DEMAND = replace(CITY_DAILY_DEMAND, name="live_daily_demand")
WINNING_FORECASTS = TableSpec(
    "winning_forecasts",
    {**schemas.WEATHER_HOURS, "ingest_seq": "bigint"},
    key=HOUR_KEY,
    dated_by="observed_at",
    nullable=("temperature_c", "precipitation_mm", "weather_code"),
)
# Station IDs seen so far in each poll, with the batch in which each first appeared.
POLLED_STATIONS = TableSpec(
    "polled_stations",
    {
        "network": "string",
        "snapshot_at": "timestamp",
        "station_id": "string",
        "batch_id": "bigint",
    },
    key=(*POLL_KEY, "station_id"),
    dated_by="snapshot_at",
    nullable=("station_id",),
)
POLL_VERDICTS = TableSpec(
    "poll_verdicts",
    {
        "network": "string",
        "snapshot_at": "timestamp",
        "row_count": "bigint",
        "negative_rows": "bigint",
        "duplicate_rows": "bigint",
        "verdict": "string",
        "newest_source_at": "timestamp",
        "batch_id": "bigint",
    },
    key=POLL_KEY,
    dated_by="snapshot_at",
    nullable=("newest_source_at",),
)


def start_latest_status(
    warehouse: Warehouse,
    readings: DataFrame,
    lookup_dir: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain the latest status mart. Each batch reloads `stations` from `lookup_dir`.

    The latest reading for an unknown station ID is retained and appears once the station is known.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        update_latest_status(
            warehouse, batch, read_table(warehouse.spark, lookup_dir, "stations")
        )

    return start(readings, warehouse[STATION_LATEST_STATUS], process_batch, every)


def start_network_hourly(
    warehouse: Warehouse, readings: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain metrics per network and UTC hour by merging in each batch's totals."""
    table = warehouse[NETWORK_HOURLY]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_totals = batch.groupBy(
            "network", clock.utc_hour("snapshot_at").alias("window_start")
        ).agg(
            count("*").alias("readings"),
            F.sum("available_bikes").alias("total_bikes"),
            count_if(no_bikes()).alias("empty_readings"),
            count_if(no_docks()).alias("full_readings"),
            count_if(~in_service()).alias("unavailable_readings"),
        )
        with cached(batch_totals):
            _merge_batch_totals(
                table,
                batch_totals,
                table.days_of(batch_totals),
                batch_id,
                _with_mean_bikes,
            )

    return start(readings, table, process_batch, every)


def start_weather_availability(
    warehouse: Warehouse,
    readings: DataFrame,
    lookup_dir: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain availability metrics per city, local date and weather category.

    Each batch reloads `stations` and the relevant date range of `weather_hours` from `lookup_dir`,
    and is pre-aggregated by city and hour before the forecast join. Readings with unknown station
    IDs are quarantined.
    """
    spark = warehouse.spark
    table = warehouse[WEATHER_AVAILABILITY]
    precipitation = col("precipitation_mm")
    local_date = to_date("observed_at").alias("local_date")
    category = (
        when(precipitation > 0, "rainy")
        .when(precipitation <= 0, "dry")
        .otherwise("unknown")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        stations = read_table(spark, lookup_dir, "stations")
        orphans = batch.join(stations, "station_id", "left_anti")
        Quarantine(warehouse).take(
            table.spec.name, orphans.withColumn("reason", lit("orphan"))
        )
        batch_totals = (
            with_city_hour_key(batch, stations)
            .groupBy(*HOUR_KEY, local_date)
            .agg(
                count("*").alias("readings"),
                count_if(no_bikes()).alias("empty_readings"),
                F.sum("available_bikes").alias("total_bikes"),
            )
        )
        with cached(batch_totals):
            if days := table.days_of(batch_totals):
                weather = read_table(
                    spark, lookup_dir, "weather_hours", days[0], days[-1]
                )
                joined = batch_totals.join(
                    weather.select(*HOUR_KEY, precipitation), list(HOUR_KEY), "left"
                )
                classified = joined.withColumn("weather", category).drop(
                    "observed_at", precipitation
                )
                _merge_batch_totals(table, classified, days, batch_id, _with_mean_bikes)

    return start(readings, table, process_batch, every)


def start_daily_demand(
    warehouse: Warehouse, records: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain the daily demand mart from flat hourly forecast records and their revisions.

    A revision replaces an hour's contribution and may remove a day, so the latest record for each
    hour is upserted into a state table and the days affected by a batch are recomputed from it.
    """
    latest_forecasts = warehouse[WINNING_FORECASTS]
    mart = warehouse[LIVE_DAILY_DEMAND]

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with Quarantine(warehouse).sifting(
            "weather_records", batch, judged_forecasts
        ) as valid_forecasts:
            days = latest_forecasts.days_of(valid_forecasts)
            revisions = keep_last(valid_forecasts, HOUR_KEY, "ingest_seq")
            latest_forecasts.upsert(revisions, version="ingest_seq", days=days)
        mart.overwrite(
            aggregate_daily_demand(
                latest_forecasts.read(days).where("precipitation_mm IS NOT NULL")
            ),
            days,
        )

    return start(records, mart, process_batch, every)


def start_poll_gates(
    warehouse: Warehouse,
    records: DataFrame,
    limits: GateLimits = DEFAULT_LIMITS,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain quality gate verdicts from per-poll counters that accumulate across batches.

    Previously seen station IDs are looked up only if a batch continues a poll from an earlier one.
    """
    listed = warehouse[POLLED_STATIONS]
    verdicts = warehouse[POLL_VERDICTS]
    listed.create()

    def with_verdict(totals: DataFrame) -> DataFrame:
        age = clock.minutes_between("newest_source_at", "snapshot_at")
        with_age = totals.withColumn("age_minutes", age)
        return with_age.withColumn("verdict", first_failed_gate(limits).otherwise("ok"))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with Quarantine(warehouse).sifting(
            "station_records", batch, judged_readings
        ) as readings:
            days = verdicts.days_of(readings)
            station_stats = _with_first_seen_flag(
                readings, verdicts.read(days), listed, batch_id
            )
            with cached(station_stats):
                # If the batch fails after this append and is retried, an ID may be stored twice.
                first_seen = station_stats.where("is_first").withColumn(
                    "batch_id", lit(batch_id)
                )
                listed.prepare_append(lambda _stored: first_seen, days=()).publish()
                counters = station_stats.groupBy(*POLL_KEY).agg(
                    F.sum("rows").alias("row_count"),
                    F.sum("negative_rows").alias("negative_rows"),
                    (F.sum("rows") - count_if("is_first")).alias("duplicate_rows"),
                    F.max("newest_source_at").alias("newest_source_at"),
                )
                _merge_batch_totals(verdicts, counters, days, batch_id, with_verdict)

    return start(records, verdicts, process_batch, every)


def _with_first_seen_flag(
    readings: DataFrame, known_polls: DataFrame, listed: Table, batch_id: int
) -> DataFrame:
    """Aggregate readings by poll and station, setting `is_first` on keys new in this batch."""
    key = POLLED_STATIONS.key
    station_stats = readings.groupBy(*key).agg(
        count("*").alias("rows"),
        count_if(is_negative()).alias("negative_rows"),
        F.max("source_updated_at").alias("newest_source_at"),
    )
    continued_polls = known_polls.join(
        readings.select(*POLL_KEY).distinct(), list(POLL_KEY), "left_semi"
    )
    scan_bounds = collect_partition_dates(listed.spec.day()), F.min(
        unix_micros("snapshot_at")
    )
    days, min_micros = continued_polls.agg(*scan_bounds).first()
    in_time_range = col("snapshot_at") >= timestamp_micros(lit(min_micros or 0))
    previously_seen = listed.read(days).where(
        in_time_range & (col("batch_id") < batch_id)
    )
    seen_keys = previously_seen.select(struct(*key).alias("entry")).distinct()
    joined = station_stats.join(seen_keys, struct(*key) == col("entry"), "left")
    return joined.withColumn("is_first", isnull("entry")).drop("entry")


def _merge_batch_totals(
    table: Table,
    batch_totals: DataFrame,
    days: Days,
    batch_id: int,
    add_derived_columns: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge batch totals into their date partitions, summing counters and keeping max timestamps.

    Each row stores the ID of the last batch it includes, so replaying a batch is a no-op.
    """
    stored, key = table.read(days), table.spec.key
    if is_batch_applied(stored, batch_id):
        return
    metric_dtypes = batch_totals.drop(*key).dtypes
    agg_exprs = (
        (F.max if dtype == "timestamp" else F.sum)(name).alias(name)
        for name, dtype in metric_dtypes
    )
    totals = (
        stored.select(*batch_totals.columns)
        .union(batch_totals)
        .groupBy(*key)
        .agg(*agg_exprs)
    )
    table.overwrite(
        add_derived_columns(totals).withColumn("batch_id", lit(batch_id)), days
    )


def _with_mean_bikes(totals: DataFrame) -> DataFrame:
    return totals.withColumn("avg_bikes", col("total_bikes") / col("readings"))
