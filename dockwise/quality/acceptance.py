"""Validate landed documents before loading. Each document is accepted or rejected as a whole.

Validation runs within each document's row, so it needs no shuffle or join. The large expressions
take thousands of JVM calls to build, so they are cached and reused across batches.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    array_size,
    col,
    exists,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from dockwise.config import DEFAULT_LIMITS, GateLimits
from dockwise.functions import availability, clock, parsing
from dockwise.functions.columns import FieldGetter, alias_columns, any_null
from dockwise.quality import gates
from dockwise.sources.forecasts import flatten_hour, parse_forecasts
from dockwise.sources.polls import flatten_station, parse_polls
from dockwise.transforms.stations import typed_values
from dockwise.transforms.weather import MEASURES


def validate_forecasts(documents: DataFrame) -> DataFrame:
    """Add each forecast's typed `hours` and rejection `reason` (null if valid)."""
    reason = (
        _malformed_reason(documents)
        .when(exists("hours.observed_at", isnull), "bad_time")
        .when(
            exists("hours", lambda hour: any_null(map(hour.getField, MEASURES))),
            "bad_value",
        )
    )
    return (
        parse_forecasts(documents)
        .withColumn("hours", _typed_hours())
        .select(*documents.columns, "hours", reason.alias("reason"))
    )


def validate_polls(
    documents: DataFrame, limits: GateLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Add each poll's typed `readings`, quality summary and rejection `reason` (null if valid)."""
    reason = _malformed_reason(documents).otherwise(gates.first_failed_gate(limits))
    avg_occupancy = gates.mean_occupancy(col("occupancy_tenths"), col("entries"))
    summary_columns = (*gates.SUMMARY_COLUMNS, "occupancy_tenths")
    return (
        parse_polls(documents)
        .withColumn("readings", _typed_readings())
        .withColumns(_poll_metrics())
        .withColumns({"avg_occupancy_pct": avg_occupancy, "reason": reason})
        .select(*documents.columns, "entries", "readings", *summary_columns, "reason")
    )


def _malformed_reason(documents: DataFrame) -> Column:
    """Return a chainable `when` for envelope and structure errors, which precede value checks."""
    envelope_columns = (name for name in documents.columns if name != "payload")
    verdict = col("verdict")
    return when(any_null(envelope_columns), "bad_envelope").when(
        verdict != "ok", verdict
    )


@cache
def _typed_hours() -> Column:
    def parse_observed_at(hour: Column) -> Column:
        return hour.withField(
            "observed_at", parsing.parse_local_time(hour["observed_at"])
        )

    flattened = transform(
        "hours", lambda raw: struct(*alias_columns(flatten_hour(raw)))
    )
    return transform(flattened, parse_observed_at)


@cache
def _typed_readings() -> Column:
    return transform(transform("stations", _flatten_entry), _cast_record)


def _flatten_entry(entry: Column) -> Column:
    return struct(*alias_columns(flatten_station(entry)))


def _cast_record(record: Column) -> Column:
    passthrough = {
        name: record[name]
        for name in ("station_id", "station_name", "latitude", "longitude")
    }
    return struct(*alias_columns(passthrough | typed_values(record.getField)))


@cache
def _poll_metrics() -> dict[str, Column]:
    """Return the equivalents of `gates.compute_poll_metrics` over the `readings` array."""
    entries = col("entries")
    distinct_ids = array_distinct("readings.station_id")
    latest_report_at = array_max("readings.source_updated_at")
    total_tenths = aggregate(
        "readings",
        lit(0.0),
        lambda acc, x: acc + availability.occupancy_tenths(x.getField),
    )
    return {
        "row_count": entries,
        "negative_rows": _count_readings(availability.is_negative),
        "duplicate_rows": entries - array_size(distinct_ids),
        "age_minutes": clock.minutes_between(latest_report_at, "extracted_at"),
        "empty_stations": _count_readings(availability.no_bikes),
        "full_stations": _count_readings(availability.no_docks),
        "occupancy_tenths": total_tenths,
    }


def _count_readings(predicate: Callable[[FieldGetter], Column]) -> Column:
    return array_size(F.filter("readings", lambda reading: predicate(reading.getField)))
