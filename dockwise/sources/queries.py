"""Queries that parse the landed documents in a data folder. Repeated landings are deduplicated."""

from pyspark.sql import DataFrame, SparkSession

from dockwise.plans.records import flatten_forecasts, flatten_polls
from dockwise.sources.polls import describe_polls
from dockwise.sources.tables import read_documents, read_table, read_tables
from dockwise.warehouse.catalog import Warehouse
from dockwise.warehouse.quarantine import Quarantine


def weather_flatten(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Flatten the forecast documents of the configured cities into hourly records.

    A document with missing or unequal-length arrays produces no records, since its hours cannot be
    aligned. It is quarantined, or fails the query if `strict` is set.
    """
    documents, cities = read_tables(spark, data_dir, "weather_feeds", "cities")
    return flatten_forecasts(
        documents, cities, Quarantine(Warehouse.in_scratch(spark), strict)
    )


def station_flatten(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Flatten station documents into records, applying the feed's defaults.

    Counts and report times stay strings, to be validated when they are cast. If a station lacks its
    id, name or coordinates, the whole document is quarantined, or fails the query if `strict` is set.
    """
    documents = read_table(spark, data_dir, "station_feeds")
    return flatten_polls(documents, Quarantine(Warehouse.in_scratch(spark), strict))


def feed_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station document's published network name, station count and size in bytes."""
    return describe_polls(read_documents(spark, data_dir, "station_feeds"))
