"""Data quality queries over a data directory's tables. With `strict`, violations raise an error."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from dockwise.config import RECOMMENDED_STALENESS_MINUTES, DEFAULT_LIMITS, GateLimits
from dockwise.functions.clock import MINUTE
from dockwise.quality import constraints, feeds, gates, history, repairs
from dockwise.sources.tables import read_documents, read_table, read_tables
from dockwise.transforms.stations import READING_KEY, typed_readings
from dockwise.transforms.weather import HOUR_KEY, MEASURES
from dockwise.warehouse.catalog import (
    PAYLOAD_ARCHIVE,
    STATION_STATUS,
    STATIONS,
    WEATHER_HOURS,
)

_REQUIRED_COLUMNS = {
    "weather_records": (*HOUR_KEY, *MEASURES, "extracted_at"),
    "station_records": (
        "network",
        "city",
        *READING_KEY,
        "station_name",
        "latitude",
        "longitude",
    ),
    "weather_hours": HOUR_KEY,
}
_STORED_KEYS = {
    spec.name: spec.key
    for spec in (STATIONS, STATION_STATUS, WEATHER_HOURS, PAYLOAD_ARCHIVE)
}
_INCOMING_KEYS = {
    "station_records": STATION_STATUS.key,
    "weather_records": WEATHER_HOURS.key,
    "station_feeds": PAYLOAD_ARCHIVE.key,
}


def _incoming_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_readings(read_table(spark, data_dir, "station_records"))


def gate_payload_shape(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate the structure of every landed forecast and station document.

    The verdict is 'ok' or the reason the document cannot be flattened: 'bad_json', 'missing_key',
    'uneven' (array lengths differ), 'empty' (no entries), 'missing_field' (in a station entry) or
    'too_large' (valid JSON that exceeds Spark's size limit).
    """
    report = feeds.validate_payload_structure(
        read_documents(spark, data_dir, "weather_feeds"),
        read_documents(spark, data_dir, "station_feeds"),
    )
    if strict:
        constraints.require_no_violations(
            report.where("verdict != 'ok'"), "payload shape"
        )
    return report


def gate_station_polls(
    spark: SparkSession,
    data_dir: str,
    min_stations: int = DEFAULT_LIMITS.min_stations,
    strict: bool = False,
) -> DataFrame:
    """Check each poll of flat records for row count, negative values and duplicate stations.

    A poll is one network at one instant, regardless of timestamp format. The verdict is the first
    failed gate, in the order 'too_few', 'negative', 'duplicate', or 'ok' if all pass.
    """
    readings = _incoming_readings(spark, data_dir)
    return gates.poll_verdicts(readings, GateLimits(min_stations), strict)


def gate_freshness(
    spark: SparkSession,
    data_dir: str,
    max_minutes: float = RECOMMENDED_STALENESS_MINUTES,
    strict: bool = False,
) -> DataFrame:
    """Check that each poll's latest source report is within the staleness limit.

    This only detects a feed that has stopped entirely: a poll passes if any station is fresh or if
    it has no source timestamps. A limit of 0 or less disables the gate.
    """
    return gates.poll_freshness(
        _incoming_readings(spark, data_dir), max_minutes, strict
    )


def quality_summary(
    spark: SparkSession, data_dir: str, min_stations: int = DEFAULT_LIMITS.min_stations
) -> DataFrame:
    """Return total, empty and full station counts and mean occupancy for each valid poll."""
    return gates.poll_summaries(
        _incoming_readings(spark, data_dir), GateLimits(min_stations)
    )


def check_not_null(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count null and NaN values in each column that the warehouse requires."""
    counts = (
        constraints.null_counts(read_table(spark, data_dir, name), name, columns)
        for name, columns in _REQUIRED_COLUMNS.items()
    )
    report = reduce(DataFrame.union, counts)
    if strict:
        constraints.require_passed(report, "not null")
    return report


def check_primary_key(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count duplicate keys in each stored table and each input.

    Duplicates are violations only in stored tables. In inputs they show what a merge must resolve.
    """

    def build_report(keys: dict[str, tuple[str, ...]]) -> DataFrame:
        tables = read_tables(spark, data_dir, *keys)
        return reduce(
            DataFrame.union, map(constraints.key_counts, tables, keys, keys.values())
        )

    stored_report = build_report(_STORED_KEYS)
    if strict:
        constraints.require_passed(stored_report, "primary key")
    return stored_report.union(build_report(_INCOMING_KEYS))


def check_foreign_key(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find station ids that have readings but no row in the station dimension.

    In the stored history these are violations, and reports that join to the dimension drop their
    readings. In the input they are usually new stations.
    """
    stations, readings, records = read_tables(
        spark, data_dir, "stations", "station_status", "station_records"
    )
    stored_orphans = constraints.find_orphan_ids(readings, "station_status", stations)
    if strict:
        constraints.require_no_violations(stored_orphans, "foreign key")
    return stored_orphans.union(
        constraints.find_orphan_ids(records, "station_records", stations)
    )


def archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile archived polls with the stored history to find missing or altered readings."""
    archive = read_documents(spark, data_dir, "payload_archive")
    return feeds.reconcile_archive(
        archive, read_table(spark, data_dir, "station_status")
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each station feed's fields and JSON types, with when each was first and last seen.

    Includes keys that no job reads. A renamed field shows up as one field disappearing and another
    appearing.
    """
    return feeds.detect_schema_drift(read_table(spark, data_dir, "station_feeds"))


def weather_all_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast counts and time coverage per configured city, including cities with none."""
    forecasts = read_documents(spark, data_dir, "weather_feeds")
    return feeds.forecast_coverage(forecasts, read_table(spark, data_dir, "cities"))


def coerce_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often type coercion defaulted or truncated each network's counts."""
    return repairs.count_repairs(read_table(spark, data_dir, "station_records"))


def source_time_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each feed's source timestamps come from, to assess its freshness gate."""
    return repairs.source_time_origins(read_table(spark, data_dir, "station_feeds"))


def late_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late, redelivered and changed documents per forecast city and station feed.

    Loads run in arrival order, so a late document overwrites newer weather and attributes.
    """
    forecasts, polls = read_tables(spark, data_dir, "weather_feeds", "station_feeds")
    return feeds.landing_delays(forecasts, "weather", "city").union(
        feeds.landing_delays(polls, "station", "source")
    )


def poll_gaps(spark: SparkSession, data_dir: str, max_minutes: float = 90) -> DataFrame:
    """Find gaps in each network's hourly polls, with the polls before and after each gap."""
    return history.missed_polls(
        read_table(spark, data_dir, "station_status"), max_minutes * MINUTE
    )


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each station was first and last seen, and how many polls it missed in between.

    Its status is 'live' if it was in its network's last poll, 'never' if in none, else 'absent'.
    """
    return history.coverage(*read_tables(spark, data_dir, "station_status", "stations"))


def frozen_stations(
    spark: SparkSession, data_dir: str, min_readings: int = 6
) -> DataFrame:
    """Find stations whose source timestamp stopped advancing, which the poll-level gate misses."""
    return history.find_stale_runs(
        read_table(spark, data_dir, "station_status"), min_readings
    )


def capacity_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations whose available bikes and docks do not sum to their capacity.

    A persistent shortfall suggests broken docks; an excess suggests an incorrect capacity.
    """
    return history.capacity_shortfalls(read_table(spark, data_dir, "station_status"))
