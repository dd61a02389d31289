"""Queries that parse the flat records in a data directory into typed DataFrames.

All queries fail on empty input. Invalid records are quarantined, or fail the query if `strict`.
"""

from pyspark.sql import DataFrame, SparkSession

from dockwise.operators.ranking import with_global_row_number
from dockwise.plans.records import (
    transform_dimension,
    transform_readings,
    transform_weather,
)
from dockwise.sources.tables import read_table
from dockwise.transforms.stations import READING_COLUMNS
from dockwise.transforms.weather import HOUR_KEY
from dockwise.warehouse.catalog import Warehouse
from dockwise.warehouse.quarantine import Quarantine


def weather_transform(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the last record per city and hour, parsed, scored and numbered by city and time.

    "Last" refers to ingestion order rather than extraction time, which matches loading the records
    sequentially. The demand score is null for hours without precipitation data.
    """
    records = read_table(spark, data_dir, "weather_records")
    hourly_df = transform_weather(
        records, Quarantine(Warehouse.in_scratch(spark), strict)
    )
    return with_global_row_number(hourly_df, *HOUR_KEY)


def station_snapshots(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return each station record as a typed reading with its occupancy and availability state.

    Malformed or missing counts default to 0. Negative counts and duplicate records are retained so
    that the data quality checks can detect them.
    """
    records = read_table(spark, data_dir, "station_records")
    readings = transform_readings(
        records, Quarantine(Warehouse.in_scratch(spark), strict)
    )
    return readings.select("ingest_seq", *READING_COLUMNS)


def station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's name, location and capacity from its first input record."""
    return transform_dimension(read_table(spark, data_dir, "station_records"))
