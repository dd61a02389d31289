"""Approximate quantiles and distinct counts over the full history, in bounded memory per group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from dockwise.config import RECOMMENDED_STALENESS_MINUTES, LOCAL_ZONE
from dockwise.functions import clock
from dockwise.functions.availability import no_bikes
from dockwise.operators.groups import with_group_aggregates

# 2^14 registers give a standard error of 0.8 percent.
_HLL_PRECISION = 14


def _approx_percentiles(
    column: Column, percents: tuple[int, ...], rank_error: float
) -> list[Column]:
    """Return `p<percent>` aggregates that share one sketch, sized for half of `rank_error`."""
    fractions = [percent / 100 for percent in percents]
    quantiles = percentile_approx(column, fractions, accuracy=round(2 / rank_error))
    return [
        quantiles[index].alias(f"p{percent}") for index, percent in enumerate(percents)
    ]


def estimate_occupancy_quantiles(
    readings: DataFrame, rank_error: float = 0.01, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of occupancy per network and local hour."""
    occupancy = col("available_bikes") / col("capacity") * 100
    return (
        readings.where("capacity > 0")
        .groupBy("network", clock.hour_of_day("snapshot_at", zone).alias("hour"))
        .agg(
            count("*").alias("readings"),
            *_approx_percentiles(occupancy, (10, 50, 90), rank_error),
        )
    )


def estimate_source_age_quantiles(
    readings: DataFrame,
    stale_minutes: float = RECOMMENDED_STALENESS_MINUTES,
    rank_error: float = 0.005,
) -> DataFrame:
    """Estimate percentiles of the minutes from source update to poll, per network and UTC day."""
    age_minutes = clock.minutes_between("source_updated_at", "snapshot_at")
    return readings.groupBy(
        "network", clock.utc_date("snapshot_at").alias("snapshot_date")
    ).agg(
        count("*").alias("readings"),
        count(age_minutes).alias("timed_readings"),
        count_if(age_minutes > stale_minutes).alias("stale_readings"),
        *_approx_percentiles(age_minutes, (50, 95, 99), rank_error),
    )


def estimate_weekly_station_counts(readings: DataFrame) -> DataFrame:
    """Estimate distinct counts of reporting and empty stations over a rolling 7-day window.

    Readings are aggregated into daily HyperLogLog sketches, so only the sketches are replicated
    across the seven overlapping windows.
    """
    # Hash the ids first because HLL sketches ignore empty strings.
    station_hash = xxhash64("station_id")
    daily_sketches = (
        readings.groupBy(
            "network", "station_id", clock.utc_date("snapshot_at").alias("date")
        )
        .agg(count("*").alias("readings"), bool_or(no_bikes()).alias("emptied"))
        .groupBy("network", "date")
        .agg(
            F.sum("readings").alias("readings"),
            hll_sketch_agg(station_hash, _HLL_PRECISION).alias("active"),
            hll_sketch_agg(when(col("emptied"), station_hash), _HLL_PRECISION).alias(
                "emptied"
            ),
        )
    )
    return (
        daily_sketches.withColumn("days_later", explode(lit(list(range(7)))))
        .groupBy("network", date_add("date", "days_later").alias("snapshot_date"))
        .agg(
            bool_or(col("days_later") == 0).alias("was_polled"),
            F.sum("readings").alias("readings_7d"),
            hll_sketch_estimate(hll_union_agg("active")).alias("active_stations_7d"),
            hll_sketch_estimate(hll_union_agg("emptied")).alias("emptied_stations_7d"),
        )
        .where("was_polled")
        .drop("was_polled")
    )


def find_most_often_empty_stations(readings: DataFrame, min_pct: int = 2) -> DataFrame:
    """Return stations with at least `min_pct` percent of their network's empty readings.

    The filter is pushed down to the scan and the aggregation needs one counter per station, so
    exact counts cost no more than a sketch.
    """
    counts = (
        readings.where(no_bikes())
        .groupBy("network", "station_id")
        .agg(count("*").alias("empty_readings"))
    )
    counts_with_totals = with_group_aggregates(
        counts, ["network"], network_empty_readings=F.sum("empty_readings")
    )
    return counts_with_totals.where(
        col("empty_readings") * 100 >= col("network_empty_readings") * min_pct
    )
