"""Staging models and the data marts built on them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    rint,
    to_date,
    try_sum,
    when,
)

from dockwise.config import DEFAULT_RULE, DemandRule
from dockwise.functions import demand
from dockwise.operators.dedup import keep_last
from dockwise.operators.ranking import with_global_row_number
from dockwise.transforms.stations import (
    COUNT_COLUMNS,
    FLAG_COLUMNS,
    READING_COLUMNS,
    READING_KEY,
    with_availability,
)
from dockwise.transforms.weather import HOUR_KEY, with_indicators

# Reading columns required by `stage_readings`.
STATUS_COLUMNS = (*READING_KEY, *COUNT_COLUMNS, *FLAG_COLUMNS)


def stage_weather(weather: DataFrame, rule: DemandRule = DEFAULT_RULE) -> DataFrame:
    """Return hourly weather with a rain flag and demand score."""
    return with_indicators(weather, rule).select(
        *HOUR_KEY,
        "temperature_c",
        "precipitation_mm",
        "is_rainy",
        "estimated_mobility_demand",
    )


def get_demand_score_components(
    weather: DataFrame, rule: DemandRule = DEFAULT_RULE
) -> DataFrame:
    """Return the hourly demand score and its components."""
    return with_indicators(weather, rule).select(
        *HOUR_KEY,
        "day_of_week",
        "hour",
        "is_rainy",
        demand.commute_bonus("hour", rule).alias("commute_bonus"),
        demand.rain_penalty("precipitation_mm", rule).alias("rain_penalty"),
        "estimated_mobility_demand",
    )


def stage_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return readings for known stations, enriched with the current station name and city."""
    enriched = readings.join(
        stations.select("station_id", "station_name", "city"), "station_id"
    )
    return with_availability(enriched).select(
        "station_id",
        "station_name",
        "city",
        "snapshot_at",
        "available_bikes",
        "available_ebikes",
        "available_docks",
        "occupancy_pct",
        "availability_state",
    )


def history(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Number known stations' readings newest first and join current name, location and capacity.

    The sort runs before the attribute join to keep the sorted rows narrow. Occupancy is also
    computed before that join, so capacity changes do not affect historical occupancy.
    """
    attribute_columns = ("station_name", "latitude", "longitude", "capacity")
    matched_readings = readings.join(stations, "station_id", "left_semi")
    numbered = with_availability(
        with_global_row_number(matched_readings, desc("snapshot_at"), "station_id")
    )
    current_attributes = stations.select("station_id", *attribute_columns)
    enriched = numbered.select(*READING_COLUMNS, "position").join(
        current_attributes, "station_id"
    )
    return enriched.select(*READING_COLUMNS, *attribute_columns, "position")


def aggregate_daily_demand(
    weather: DataFrame, rule: DemandRule = DEFAULT_RULE
) -> DataFrame:
    """Return mean demand, total rainfall, rainy hours and hours with data per city and local day.

    Rainfall is null for any day with a value beyond 1e32, such as a feed's fill value.
    """
    # Sum as decimals so that rounding does not depend on row order.
    precipitation_decimal = col("precipitation_mm").try_cast("decimal(38, 6)")
    rainfall = when(
        count(precipitation_decimal) == count("precipitation_mm"),
        try_sum(precipitation_decimal),
    )
    return (
        stage_weather(weather, rule)
        .groupBy("city", to_date("observed_at").alias("forecast_date"))
        .agg(
            rint(avg("estimated_mobility_demand")).alias("avg_demand_signal"),
            F.round(rainfall, 1).cast("double").alias("precipitation_mm"),
            count_if("is_rainy").alias("rainy_hours"),
            count("*").alias("hours"),
        )
    )


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each station id, regardless of age.

    Staging the result produces the latest status mart. The history is reduced before any join, so
    each task shuffles only one row per station.
    """
    return keep_last(readings.select(*STATUS_COLUMNS), ["station_id"], "snapshot_at")


def get_demand_series(
    weather: DataFrame, city: str, rule: DemandRule = DEFAULT_RULE
) -> DataFrame:
    """Return a city's demand score for every stored hour, including past hours."""
    city_weather = stage_weather(weather.where(col("city") == city), rule)
    return city_weather.select("observed_at", "estimated_mobility_demand")
