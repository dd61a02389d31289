"""Trial runs of the batch jobs against a data directory.

Each run copies the tables that its job modifies into a scratch warehouse on the cluster's shared
storage, runs the job there and returns the output. The data directory is never modified.
"""

from dataclasses import asdict, astuple
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, from_json, lit

from dockwise import schemas
from dockwise.config import RECOMMENDED_STALENESS_MINUTES, QUERY_CITY
from dockwise.functions import clock
from dockwise.plans import marts
from dockwise.plans.dashboard import refresh_dashboard
from dockwise.plans.etl import run_etl, get_table_versions, build_table_report
from dockwise.plans.records import (
    append_station_records,
    load_station_records,
    transform_dimension,
    transform_readings,
    transform_weather,
    upsert_station_records,
    upsert_weather_records,
)
from dockwise.plans.station_load import (
    AUDIT_DETAILS,
    StationLoad,
    load_stations,
    replay_archive,
)
from dockwise.plans.weather_load import WeatherLoad, load_weather
from dockwise.quality.acceptance import validate_polls
from dockwise.quality.gates import SUMMARY_COLUMNS
from dockwise.quality.health import source_health
from dockwise.runtime import (
    run_concurrently,
    reliable_checkpoint,
    new_scratch_dir,
    ensure_parallelism,
)
from dockwise.sources.landing import write_landing, read_landing
from dockwise.sources.polls import with_poll_metadata
from dockwise.sources.tables import read_table, read_tables, trial_warehouse
from dockwise.transforms.stations import READING_COLUMNS, parse_poll_times
from dockwise.transforms.weather import HOUR_COLUMNS, HOUR_KEY
from dockwise.warehouse import importing
from dockwise.warehouse.catalog import (
    PAYLOAD_ARCHIVE,
    RUN_AUDIT,
    SPECS,
    STATION_STATUS,
    STATION_TABLES,
    STATIONS,
    STORED_TABLES,
    WEATHER_HOURS,
    Warehouse,
)
from dockwise.warehouse.quarantine import Quarantine

# Trial runs use this fixed timestamp instead of the system clock so that results are reproducible.
TRIAL_RUN_TIME = datetime(2025, 10, 30, tzinfo=UTC)


def _create_landing_folder(spark: SparkSession, data_dir: str, feed: str) -> str:
    """Write the feed's documents to a new landing folder and return its path."""
    landing_dir = new_scratch_dir(spark, feed)
    write_landing(read_table(spark, data_dir, feed), landing_dir)
    return landing_dir


def _set_up_feed_trial(
    spark: SparkSession, data_dir: str, table: str, feed: str
) -> tuple[Warehouse, DataFrame]:
    """Return a warehouse seeded with the table, and the feed read from a new landing folder."""
    warehouse, landing_dir = run_concurrently(
        spark,
        partial(trial_warehouse, spark, data_dir, table),
        partial(_create_landing_folder, spark, data_dir, feed),
    )
    return warehouse, read_landing(spark, landing_dir, schemas.BY_NAME[feed])


def _set_up_records_trial(
    spark: SparkSession, data_dir: str, *tables: str
) -> tuple[Warehouse, DataFrame]:
    """Return a warehouse seeded with `tables` and affected history partitions, and the records."""
    warehouse = trial_warehouse(spark, data_dir, *tables)
    records, history = read_tables(spark, data_dir, "station_records", "station_status")
    days = warehouse[STATION_STATUS].days_of(parse_poll_times(records))
    warehouse.copy_in(
        station_status=history.where(STATION_STATUS.day().cast("string").isin(days))
    )
    return warehouse, records


def etl_run(
    spark: SparkSession, data_dir: str, run_time: datetime = TRIAL_RUN_TIME
) -> DataFrame:
    """Run the full ETL and return each table's initial, incoming and final row counts.

    Forecasts are loaded first. Each station poll is then validated independently, and valid polls
    are written to the archive, dimension and history. Rejected documents are quarantined and
    counted.
    """
    warehouse, weather_landing, station_landing = run_concurrently(
        spark,
        partial(trial_warehouse, spark, data_dir, *STORED_TABLES),
        partial(_create_landing_folder, spark, data_dir, "weather_feeds"),
        partial(_create_landing_folder, spark, data_dir, "station_feeds"),
    )
    before = get_table_versions(warehouse)
    cities = read_table(spark, data_dir, "cities")
    run = run_etl(warehouse, weather_landing, station_landing, cities, run_time)
    return build_table_report(
        warehouse, [run], [before, get_table_versions(warehouse)]
    ).drop("run_number")


def warehouse_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and seed a warehouse twice to exercise idempotency, and return its table inventory.

    All stored rows are copied, including readings whose station is missing from the dimension.
    """
    warehouse = Warehouse.in_scratch(spark)
    tables = dict(
        zip(STORED_TABLES, read_tables(spark, data_dir, *STORED_TABLES), strict=True)
    )
    for _ in range(2):
        warehouse.create()
        warehouse.copy_in(**tables)
    return warehouse.inventory()


def constrained_import(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = TRIAL_RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Import with constraints enforced and return the stored and rejected row counts per table.

    Each batch is a table's existing rows followed by its new input, which has passed no quality
    gate other than document validation. Rows with a null, an unknown station or a duplicate key
    are rejected.
    """
    warehouse = Warehouse.in_scratch(spark)
    quarantine = Quarantine(warehouse, strict)
    source_names = "station_records", "weather_records", "station_feeds"
    records, forecasts, polls = read_tables(spark, data_dir, *source_names)
    updated_at = clock.timestamp_lit(run_time)
    incoming = [
        (
            STATIONS,
            transform_dimension(records).withColumn("updated_at", updated_at),
            lit(0),
        ),
        (STATION_STATUS, transform_readings(records, quarantine), col("ingest_seq")),
        (WEATHER_HOURS, transform_weather(forecasts, quarantine), lit(0)),
        (
            PAYLOAD_ARCHIVE,
            validate_polls(ensure_parallelism(polls)).where("reason IS NULL"),
            col("landing_id"),
        ),
    ]

    def build_batch(name: str, new_rows: DataFrame, order: Column) -> DataFrame:
        # Existing rows get a null import order, so they sort before the new rows.
        tagged = new_rows.select(
            *schemas.BY_NAME[name], order.alias(importing.IMPORT_ORDER_COLUMN)
        )
        return read_table(spark, data_dir, name).unionByName(
            tagged, allowMissingColumns=True
        )

    batches = {spec.name: build_batch(spec.name, *args) for spec, *args in incoming}
    summaries = []
    for report in importing.import_history(warehouse, batches, strict):
        name, *counts = (lit(value) for value in astuple(report))
        stored = warehouse[SPECS[report.table_name]].read()
        metrics = stored.agg(
            name, *(count.cast("bigint") for count in counts), F.count("*")
        )
        summaries.append(metrics.toDF(*asdict(report), "rows_stored"))
    return reduce(DataFrame.union, summaries)


def weather_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed forecasts for the configured cities and return the weather table.

    One unparseable timestamp or value quarantines the entire forecast. Each hour comes from the
    valid forecast that landed last, and only the affected date partitions are rewritten.
    """
    warehouse, documents = _set_up_feed_trial(
        spark, data_dir, "weather_hours", "weather_feeds"
    )
    load_weather(warehouse, documents, read_table(spark, data_dir, "cities"))
    return warehouse[WEATHER_HOURS].read().select(*HOUR_COLUMNS)


def station_status_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed polls that pass the quality gates and return the status history.

    Existing readings are never updated, so a redelivered poll is a no-op.
    """
    warehouse, documents = _set_up_feed_trial(
        spark, data_dir, "station_status", "station_feeds"
    )
    with StationLoad(warehouse, documents) as load:
        load.gate()
        load.write(STATION_STATUS)
    return warehouse[STATION_STATUS].read().select(*READING_COLUMNS)


def station_dimension_load(
    spark: SparkSession, data_dir: str, run_time: datetime = TRIAL_RUN_TIME
) -> DataFrame:
    """Upsert stations from the polls that pass the quality gates and return the dimension.

    Each station gets its attributes from the last landed poll that contains it, with `updated_at`
    set to the run time. Stations absent from all polls are unchanged.
    """
    warehouse = trial_warehouse(spark, data_dir, "stations")
    with StationLoad(
        warehouse, read_table(spark, data_dir, "station_feeds"), run_time
    ) as load:
        load.gate(allow_empty=True)
        load.write(STATIONS)
    return warehouse[STATIONS].read().select(*schemas.STATIONS)


def raw_payload_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the valid polls and return each archived document's metadata and station count.

    Payloads are stored byte for byte, once per feed and fetch, so that they can be replayed.
    """
    warehouse = trial_warehouse(spark, data_dir, "payload_archive")
    with StationLoad(warehouse, read_table(spark, data_dir, "station_feeds")) as load:
        load.gate(allow_empty=True)
        load.write(PAYLOAD_ARCHIVE)
    archived = with_poll_metadata(warehouse[PAYLOAD_ARCHIVE].read())
    return archived.select(
        *PAYLOAD_ARCHIVE.key, "network", "city", "landing_id", "station_count"
    )


def replay_raw_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history and dimension from the archive alone and return them joined.

    A replay recovers a lost table, or backfills it after a type conversion rule changes.
    """
    warehouse = Warehouse.in_scratch(spark)
    replay_archive(warehouse, read_table(spark, data_dir, "payload_archive"))
    stations = (
        warehouse[STATIONS].read().select("station_id", "station_name", "capacity")
    )
    return (
        warehouse[STATION_STATUS]
        .read()
        .select(*READING_COLUMNS)
        .join(stations, "station_id")
    )


def _build_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse.in_scratch(spark)
    with StationLoad(warehouse, read_table(spark, data_dir, "station_feeds")) as load:
        load.write(RUN_AUDIT)
    return warehouse[RUN_AUDIT].read()


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one audit row per landed poll, with its outcome, counts and quality summary."""
    audit = _build_run_audit(spark, data_dir).withColumn(
        "details", from_json("details", AUDIT_DETAILS)
    )
    outcome_cols = ("status", "reason", "rows_loaded", "source_station_count")
    summary_cols = (f"details.{name}" for name in SUMMARY_COLUMNS)
    return audit.select(
        "landing_id", "run_id", "source", "started_at", *outcome_cols, *summary_cols
    )


def feed_health(
    spark: SparkSession,
    data_dir: str,
    max_silent_minutes: float = RECOMMENDED_STALENESS_MINUTES,
) -> DataFrame:
    """Report which station feeds have never loaded, are currently failing or are stale.

    Uses the audit table in `data_dir` if it exists; otherwise builds one from the landed polls.
    """
    audit = Warehouse(spark, data_dir)[RUN_AUDIT]
    runs = audit.read() if audit.exists() else _build_run_audit(spark, data_dir)
    return source_health(runs, max_silent_minutes)


def etl_resume(
    spark: SparkSession, data_dir: str, run_time: datetime = TRIAL_RUN_TIME
) -> DataFrame:
    """Simulate an interrupted station load, rerun it and return the totals per network.

    This exercises failure recovery: the totals must match those of an uninterrupted load.
    """
    warehouse = trial_warehouse(spark, data_dir, *STATION_TABLES)
    documents = read_table(spark, data_dir, "station_feeds")
    with StationLoad(warehouse, documents, run_time) as interrupted_load:
        interrupted_load.gate()
        interrupted_load.write(PAYLOAD_ARCHIVE, STATIONS)
    load_stations(warehouse, documents, run_time)
    return warehouse.network_totals()


def weather_upsert(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Upsert the flat records and return the weather table with each row's merge action.

    `action` is 'inserted', 'updated' or 'kept'. `stale_overwrite` flags updates where an older
    fetch overwrote a newer one.
    """
    warehouse = trial_warehouse(spark, data_dir, "weather_hours")
    records = read_table(spark, data_dir, "weather_records")
    changes = upsert_weather_records(warehouse, records, strict=strict).changes
    weather = warehouse[WEATHER_HOURS].read().select(*HOUR_COLUMNS)
    unchanged_defaults = {"action": "kept", "stale_overwrite": False}
    return weather.join(changes, list(HOUR_KEY), "left").fillna(unchanged_defaults)


def station_dim_upsert(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = TRIAL_RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Upsert stations from the flat records and return the station dimension."""
    warehouse = trial_warehouse(spark, data_dir, "stations")
    records = read_table(spark, data_dir, "station_records")
    upsert_station_records(warehouse, records, run_time, strict)
    return warehouse[STATIONS].read().select(*schemas.STATIONS)


def snapshot_append(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Append flat records with new keys to the history and return the appended rows."""
    warehouse, records = _set_up_records_trial(spark, data_dir)
    return append_station_records(warehouse, records, strict).changes.select(
        *READING_COLUMNS
    )


def records_ingest(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = TRIAL_RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Validate and load the flat records, and return the appended readings with station names.

    This is the full station load for a source that sends records instead of documents.
    """
    warehouse, records = _set_up_records_trial(spark, data_dir, "stations")
    appended = load_station_records(warehouse, records, run_time, strict=strict).changes
    station_names = warehouse[STATIONS].read().select("station_id", "station_name")
    return appended.select(*READING_COLUMNS).join(station_names, "station_id", "left")


def marts_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run source checks, build the staging views and marts, and return row and city counts."""
    warehouse = Warehouse.in_scratch(spark)
    marts.build_marts(warehouse, *read_tables(spark, data_dir, *marts.SOURCES))
    relations = [(name, "view", spark.table(name)) for name in marts.VIEWS]
    relations += [(spec.name, "table", warehouse[spec].read()) for spec in marts.MARTS]
    counts = (
        F.count("*").alias("row_count"),
        count_distinct("city").alias("city_count"),
    )
    summaries = (
        df.agg(lit(name).alias("relation"), lit(kind).alias("kind"), *counts)
        for name, kind, df in relations
    )
    return reduce(DataFrame.union, summaries)


def city_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the mart of demand signal, rainfall and rainy hours per city and day."""
    warehouse = Warehouse.in_scratch(spark)
    marts.build_daily_demand(warehouse, read_table(spark, data_dir, "weather_hours"))
    return warehouse[marts.CITY_DAILY_DEMAND].read().drop("hours")


def station_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the latest status mart, including stations missing from later polls."""
    warehouse = Warehouse.in_scratch(spark)
    readings, stations = read_tables(spark, data_dir, "station_status", "stations")
    marts.build_latest_status(warehouse, readings, stations)
    return warehouse[marts.STATION_LATEST_STATUS].read()


def daily_demand_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a weather load, refresh only the affected days and return the daily demand mart."""
    warehouse = trial_warehouse(spark, data_dir, "weather_hours")
    marts.build_daily_demand(warehouse, warehouse[WEATHER_HOURS].read())
    with WeatherLoad(
        warehouse, *read_tables(spark, data_dir, "weather_feeds", "cities")
    ) as load:
        load.run()
        affected_keys = reliable_checkpoint(load.city_days())
    marts.refresh_daily_demand(warehouse, affected_keys)
    mart = warehouse[marts.CITY_DAILY_DEMAND].read().drop("hours")
    refresh_flags = affected_keys.withColumn("refreshed", lit(True))
    return mart.join(refresh_flags, affected_keys.columns, "left").fillna(
        {"refreshed": False}
    )


def latest_status_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a station load and return the latest status mart, refreshed from only affected days."""
    warehouse = trial_warehouse(spark, data_dir, "stations", "station_status")
    history = warehouse[STATION_STATUS]
    stations = warehouse[STATIONS]
    marts.build_latest_status(warehouse, history.read(), stations.read())
    with StationLoad(warehouse, read_table(spark, data_dir, "station_feeds")) as load:
        report = load.gate(allow_empty=True)
        load.write(STATIONS, STATION_STATUS)
    marts.refresh_latest_status(warehouse, report.days)
    return warehouse[marts.STATION_LATEST_STATUS].read()


def dashboard_refresh(
    spark: SparkSession, data_dir: str, city: str = QUERY_CITY
) -> DataFrame:
    """Write the dashboard datasets and return the headline metrics and labels.

    The datasets are the latest poll's map points, its stations with the fewest bikes, and the
    demand time series for `city`.
    """
    sources = read_tables(spark, data_dir, *marts.SOURCES)
    return refresh_dashboard(Warehouse.in_scratch(spark), *sources, city)
