"""Station and network time series: resampling, flows, anomaly detection and attribute history."""

from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from dockwise.config import LOCAL_ZONE, MAX_POLL_GAP, MIN_POLL_GAP
from dockwise.functions import availability, clock
from dockwise.functions.columns import clip_lower
from dockwise.operators.dedup import keep_first
from dockwise.operators.ranking import rank_by_count
from dockwise.operators.sequences import (
    find_runs,
    with_preceding_aggregates,
    with_next,
    with_previous,
    with_trailing_max,
)
from dockwise.runtime import reliable_checkpoint
from dockwise.transforms.stations import POLL_KEY, READING_KEY

_VERSIONED_COLUMNS = ("station_name", "latitude", "longitude", "capacity")


def with_previous_reading(
    readings: DataFrame, columns: Sequence[str] = ("available_bikes",)
) -> DataFrame:
    """Add the station's previous values and `is_step`, true if they are one poll interval old."""
    gap_micros = clock.micros_between("previous_snapshot_at", "snapshot_at")
    lagged = with_previous(
        readings, ["station_id"], "snapshot_at", columns, within=MAX_POLL_GAP
    )
    return lagged.withColumn(
        "is_step", (gap_micros >= clock.to_micros(MIN_POLL_GAP)).eqNullSafe(True)
    )


def bike_change() -> Column:
    """Return the net change in bikes since the previous reading. Requires the lagged bike count."""
    return col("available_bikes").cast("bigint") - col("previous_available_bikes")


def resample_hourly(
    readings: DataFrame, max_age: timedelta = timedelta(hours=3)
) -> DataFrame:
    """Resample each station hourly, forward-filling its latest reading until it is `max_age` old.

    Each reading is exploded into the hours it covers, which avoids building and joining a grid.
    """
    hour_micros = clock.to_micros(clock.HOUR)
    snapshot_micros = unix_micros("snapshot_at")
    first_hour = snapshot_micros + pmod(-snapshot_micros, hour_micros)
    valid_to = coalesce(
        unix_micros("next_snapshot_at"), snapshot_micros + clock.to_micros(max_age)
    )
    return (
        with_next(readings, ["station_id"], "snapshot_at", within=max_age)
        .where(first_hour < valid_to)
        .withColumn(
            "hour", explode(sequence(first_hour, valid_to - 1, lit(hour_micros)))
        )
        .select(
            "station_id",
            timestamp_micros("hour").alias("hour_at"),
            "snapshot_at",
            "available_bikes",
            "available_docks",
            (col("hour") - snapshot_micros >= hour_micros).alias("carried"),
        )
    )


def build_poll_timeline(readings: DataFrame) -> DataFrame:
    """Return totals per poll, the change in bikes since the previous poll and the 24-hour peak."""
    poll_totals = readings.groupBy(*POLL_KEY).agg(
        count("*").alias("stations"),
        F.sum("available_bikes").alias("bikes"),
        F.sum("available_ebikes").alias("ebikes"),
        F.sum("available_docks").alias("docks"),
        count_if(availability.no_bikes()).alias("empty_stations"),
    )
    changes = with_previous(poll_totals, ["network"], "snapshot_at", ["bikes"]).select(
        *poll_totals.columns,
        (col("bikes") - col("previous_bikes")).alias("bikes_change"),
    )
    return with_trailing_max(
        changes, ["network"], "snapshot_at", "bikes", clock.DAY, name="peak_bikes_24h"
    )


def compute_daily_flows(
    readings: DataFrame, max_gap: timedelta = MAX_POLL_GAP, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return daily bike inflow and outflow per station, ranked by turnover within each network.

    These are lower bounds because trips that cancel out between two polls are not observed.
    """
    change = bike_change()
    flows = (
        with_previous(
            readings, ["station_id"], "snapshot_at", ["available_bikes"], within=max_gap
        )
        .where("previous_snapshot_at IS NOT NULL")
        .groupBy(
            "network",
            "station_id",
            clock.local_date("snapshot_at", zone).alias("flow_date"),
        )
        .agg(
            F.sum(clip_lower(change, 0)).alias("bikes_in"),
            F.sum(clip_lower(-change, 0)).alias("bikes_out"),
            F.max(F.abs(change)).alias("largest_change"),
        )
    )
    turnover = col("bikes_in") + col("bikes_out")
    return rank_by_count(
        reliable_checkpoint(flows), ["network", "flow_date"], turnover, name="busy_rank"
    )


def find_anomalous_readings(
    readings: DataFrame,
    min_baseline: int = 5,
    min_difference: float = 5,
    z_threshold: float = 3,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Return outliers relative to the station's earlier readings for the same hour and day type.

    The z-score test uses integer arithmetic, scaled by the baseline size `n`, so rounding errors
    cannot trigger an alert for a reading exactly at the threshold.
    """
    slotted_readings = readings.select(
        *READING_KEY,
        "available_bikes",
        clock.hour_of_day("snapshot_at", zone).alias("hour"),
        clock.is_weekend("snapshot_at", zone).alias("weekend"),
    )
    # Sum the high and low bits of the squares separately to avoid overflow for any bike count.
    bikes = col("available_bikes").cast("bigint")
    split_bits = 31
    moments = {
        "n": lit(1),
        "total": bikes,
        "high": shiftright(bikes * bikes, split_bits),
        "low": bikes * bikes % 2**split_bits,
    }
    time_bucket = clock.periods_since_epoch("snapshot_at", 4 * clock.WEEK)
    partition_keys = ["station_id", "hour", "weekend"]
    baselines = with_preceding_aggregates(
        slotted_readings, partition_keys, ["snapshot_at"], time_bucket, sums=moments
    )

    def to_decimal(column: Column) -> Column:
        return column.cast("decimal(38, 0)")

    n, total, sum_sq_high, sum_sq_low = map(col, moments)
    scaled_deviation = n * bikes - total
    z_squared = Fraction(str(z_threshold)) ** 2
    scaled_variance = (
        n * (to_decimal(sum_sq_high) * 2**split_bits + sum_sq_low)
        - to_decimal(total) * total
    )
    return (
        baselines.where(
            (n >= max(min_baseline, 1))
            & (F.abs(scaled_deviation) >= n * min_difference)
        )
        .where(
            to_decimal(scaled_deviation) * scaled_deviation * z_squared.denominator
            > scaled_variance * z_squared.numerator
        )
        .select(
            *READING_KEY,
            "available_bikes",
            n.alias("baseline_count"),
            (total / n).alias("baseline_mean"),
            when(scaled_deviation < 0, "low").otherwise("high").alias("direction"),
        )
    )


def build_attribute_history(typed_records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of station name, location and capacity, with validity ranges."""
    records_with_id = typed_records.where("station_id IS NOT NULL")
    deduplicated = keep_first(
        records_with_id.select("ingest_seq", *READING_KEY, *_VERSIONED_COLUMNS),
        READING_KEY,
        "ingest_seq",
    )
    versions = reliable_checkpoint(
        find_runs(
            deduplicated, ["station_id"], "snapshot_at", struct(*_VERSIONED_COLUMNS)
        )
    )
    day_bucket = clock.periods_since_epoch("first_at", clock.DAY)
    return with_preceding_aggregates(
        versions, ["station_id"], ["first_at"], day_bucket, {"older": lit(1)}
    ).select(
        "station_id",
        (col("older") + 1).cast("int").alias("version"),
        "value.*",
        col("first_at").alias("valid_from"),
        col("next_at").alias("valid_to"),
    )
