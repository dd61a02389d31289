"""Parse station documents: one per feed poll, with an entry per station in `network.stations`."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    forall,
    isnull,
    lit,
    octet_length,
    when,
)

from dockwise.functions import variants
from dockwise.functions.columns import alias_columns, with_columns_no_pushdown
from dockwise.schemas import RAW_RECORD_COLUMN
from dockwise.sources.documents import explode_items, when_unparsed, with_parsed_body

# Schema of the fields to parse. Every value is a variant to tolerate type drift in the feeds.
_FIELDS = """network: struct<
    name: variant,
    stations: array<struct<
        id: variant, name: variant, latitude: variant, longitude: variant,
        timestamp: variant, free_bikes: variant, empty_slots: variant,
        extra: struct<
            slots: variant, ebikes: variant, renting: variant, returning: variant,
            last_updated: variant>>>>"""
_METADATA_FIELDS = "network: struct<name: variant, stations: array<struct<>>>"


def parse_polls(documents: DataFrame) -> DataFrame:
    """Add each document's schema validation `verdict`, number of `entries` and raw `stations`.

    `stations` is null unless `verdict` is 'ok'.
    """
    stations = col("body.network.stations")
    validation_status = (
        when_unparsed()
        .when(isnull(stations), "missing_key")
        .when(array_size(stations) == 0, "empty")
        .when(forall(stations, _is_complete), "ok")
        .otherwise("missing_field")
    )
    output_columns = {
        "entries": array_size(stations),
        "stations": when(col("verdict") == "ok", stations),
    }
    validated = with_columns_no_pushdown(
        with_parsed_body(documents, _FIELDS), {"verdict": validation_status}
    )
    return validated.withColumns(output_columns).drop("body")


def flatten_station(entry: Column) -> dict[str, Column]:
    """Flatten one raw entry, applying the feed's defaults. Counts and timestamps stay strings."""
    extra, zero = entry["extra"], lit("0")
    reported_at = when(is_missing_report_time(entry), entry["timestamp"]).otherwise(
        extra["last_updated"]
    )
    return {
        "station_id": entry["id"].cast("string"),
        "station_name": entry["name"].cast("string"),
        "latitude": entry["latitude"].cast("double"),
        "longitude": entry["longitude"].cast("double"),
        "capacity": variants.text(extra["slots"]),
        "available_bikes": variants.text(entry["free_bikes"], if_absent=zero),
        "available_ebikes": variants.text(extra["ebikes"], if_absent=zero),
        "available_docks": variants.text(entry["empty_slots"], if_absent=zero),
        "is_renting": variants.flag(extra["renting"]),
        "is_returning": variants.flag(extra["returning"]),
        "source_updated_at": variants.text(reported_at),
    }


def is_missing_report_time(entry: Column) -> Column:
    """True if a raw entry has no station report time and falls back to the feed's timestamp."""
    return variants.is_falsy(entry["extra"]["last_updated"])


def poll_records(documents: DataFrame) -> DataFrame:
    """Explode each document into one flat record per station entry.

    A malformed document produces a single row with `reason` and `RAW_RECORD_COLUMN` set.
    """
    entries = explode_items(parse_polls(documents), "stations")
    return entries.select(
        "landing_id",
        "position",
        "network",
        "city",
        *_item_columns(),
        col("extracted_at").alias("snapshot_at"),
        "reason",
        RAW_RECORD_COLUMN,
    )


def with_poll_metadata(documents: DataFrame) -> DataFrame:
    """Add the published `network_name` and `station_count` (null if there is no station list)."""
    metadata_columns = {
        "network_name": variants.text(
            col("body.network.name"), if_absent=col("network")
        ),
        "station_count": array_size("body.network.stations"),
    }
    return (
        with_parsed_body(documents, _METADATA_FIELDS)
        .withColumns(metadata_columns)
        .drop("body")
    )


def describe_polls(documents: DataFrame) -> DataFrame:
    """Return the network name, station count and size of each document with a station list."""
    payload_bytes = octet_length("payload").cast("bigint").alias("payload_bytes")
    return (
        with_poll_metadata(documents)
        .where("station_count IS NOT NULL")
        .select(
            "landing_id",
            "source",
            "extracted_at",
            "network_name",
            "station_count",
            payload_bytes,
        )
        .distinct()
    )


@cache
def _item_columns() -> list[Column]:
    return alias_columns(flatten_station(col("item")))


def _is_complete(entry: Column) -> Column:
    has_id_and_name = variants.is_string(entry["id"]) & variants.is_string(
        entry["name"]
    )
    return (
        has_id_and_name
        & variants.is_number(entry["latitude"])
        & variants.is_number(entry["longitude"])
    )
