"""Service-level metrics: frequency, timing and duration of station outages."""

from datetime import time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_from_unix_date,
    explode,
    greatest,
    grouping_id,
    isnull,
    least,
    lit,
    median,
    pmod,
    sequence,
    unix_date,
    when,
)

from dockwise.analytics.timeseries import with_previous_reading
from dockwise.config import LOCAL_ZONE, MAX_POLL_GAP
from dockwise.functions import availability, clock
from dockwise.functions.availability import STATES, no_bikes, no_docks
from dockwise.functions.columns import alias_columns, fraction_where
from dockwise.operators.sequences import find_runs, with_next


def _with_state(readings: DataFrame) -> DataFrame:
    return readings.withColumn("state", availability.state())


def find_stations_with_empty_days(
    readings: DataFrame, min_days: int, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return stations that reported no bikes on at least `min_days` local days."""
    return (
        readings.groupBy(
            "station_id", clock.local_date("snapshot_at", zone).alias("date")
        )
        .agg(bool_or(no_bikes()).alias("was_empty"))
        .groupBy("station_id")
        .agg(
            count("*").alias("days_observed"),
            count_if("was_empty").alias("empty_days"),
            F.max(when(col("was_empty"), col("date"))).alias("last_empty_date"),
        )
        .where(col("empty_days") >= min_days)
    )


def find_stations_empty_in_slot(
    readings: DataFrame,
    stations: DataFrame,
    slot: tuple[time, time] = (time(8), time(9)),
    min_days: int = 3,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Return stations that reported no bikes during a daily time slot on at least `min_days` days.

    The slot is the half-open interval [start, end) and may span midnight.
    """
    start, end = (
        bound.hour * 3600 + bound.minute * 60 + bound.second for bound in slot
    )
    slot_seconds = (end - start) % clock.SECONDS_PER_DAY or clock.SECONDS_PER_DAY
    offset_seconds = pmod(
        clock.second_of_day("snapshot_at", zone) - start, clock.SECONDS_PER_DAY
    )
    counts = find_stations_with_empty_days(
        readings.where(offset_seconds < slot_seconds), min_days, zone
    )
    return stations.select("station_id", "station_name", "city").join(
        counts, "station_id"
    )


def sum_minutes_by_state(
    readings: DataFrame, max_age: timedelta = MAX_POLL_GAP, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return the minutes each station spent in each state per local day.

    A reading is valid until the next one, up to `max_age`. A station's final reading contributes
    no time.
    """
    valid_to = coalesce("next_snapshot_at", clock.add_duration("snapshot_at", max_age))
    days = sequence(
        *(
            unix_date(clock.local_date(bound, zone))
            for bound in ("snapshot_at", valid_to)
        )
    )
    duration_micros = clock.micros_between(
        greatest("snapshot_at", clock.local_midnight("service_date", zone)),
        least(valid_to, clock.local_midnight(date_add("service_date", 1), zone)),
    )
    micros_by_state = {
        state: F.sum(when(col("state") == state, col("held")).otherwise(0))
        for state in STATES
    }
    # Group readings with no successor within `max_age` separately, by `open_at`, so the final one
    # can be dropped. They are more than `max_age` apart, so the date range bounds the number of
    # rows per station in `daily_durations`.
    open_at = when(isnull("next_snapshot_at"), col("snapshot_at"))
    intervals = with_next(
        _with_state(readings), ["station_id"], "snapshot_at", within=max_age
    )
    daily_durations = (
        intervals.withColumn("day", explode(days))
        .withColumn("service_date", date_from_unix_date("day"))
        .withColumn("held", duration_micros)
        .groupBy("station_id", "service_date", open_at.alias("open_at"))
        .agg(*alias_columns(micros_by_state))
    )
    minutes_by_state = {
        f"{state}_minutes": F.sum(state) / clock.to_micros(clock.MINUTE)
        for state in STATES
    }
    return (
        daily_durations.withColumn(
            "last_at", F.max("open_at").over(Window.partitionBy("station_id"))
        )
        .where("open_at IS NULL OR open_at < last_at")
        .where(greatest(*STATES) > 0)
        .groupBy("station_id", "service_date")
        .agg(*alias_columns(minutes_by_state))
    )


def compute_hourly_profile(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return bike count statistics and empty/full rates by station, day type and local hour."""
    day_type = when(clock.is_weekend("snapshot_at", zone), "weekend").otherwise(
        "weekday"
    )
    hour = clock.hour_of_day("snapshot_at", zone)
    return readings.groupBy(
        "station_id", day_type.alias("day_type"), hour.alias("hour")
    ).agg(
        count("*").alias("readings"),
        avg("available_bikes").alias("avg_bikes"),
        # The exact median stores one counter per distinct bike count rather than every reading.
        median("available_bikes").alias("median_bikes"),
        fraction_where(no_bikes()).alias("empty_share"),
        fraction_where(no_docks()).alias("full_share"),
    )


def compute_service_levels(
    readings: DataFrame, stations: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Count readings by state per city, network and week, with subtotals and a grand total.

    Readings are pre-aggregated by station and week to reduce the input to the join and rollup.
    """
    state_counts = {
        f"{state}_readings": count_if(col("state") == state) for state in STATES
    }
    station_weeks = (
        _with_state(readings)
        .groupBy(
            "station_id",
            "network",
            clock.week_start("snapshot_at", zone).alias("week_start"),
        )
        .agg(count("*").alias("readings"), *alias_columns(state_counts))
    )
    group_keys = ("city", "network", "week_start")
    level = lit(["week", "network", "city", "all"])[bit_count(grouping_id())]
    return (
        station_weeks.join(stations.select("station_id", "city"), "station_id")
        .rollup(*group_keys)
        .agg(
            level.alias("level"),
            F.sum("readings").alias("readings"),
            count_distinct("station_id").alias("stations"),
            *(F.sum(name).alias(name) for name in state_counts),
        )
        .select("level", *group_keys, "readings", "stations", *state_counts)
    )


def find_outages(readings: DataFrame, max_gap: timedelta = MAX_POLL_GAP) -> DataFrame:
    """Return each run of readings in the same unhealthy state, with its end time if observed."""
    is_outage = col("value") != "healthy"
    outages = find_runs(
        readings,
        ["station_id"],
        "snapshot_at",
        availability.state(),
        is_outage,
        max_gap,
    )
    has_observed_end = clock.micros_between("last_at", "next_at") <= clock.to_micros(
        max_gap
    )
    return outages.select(
        "station_id",
        col("first_at").alias("started_at"),
        col("value").alias("availability_state"),
        col("last_at").alias("last_seen_at"),
        col("length").alias("readings"),
        when(has_observed_end, col("next_at")).alias("ended_at"),
        when(has_observed_end, col("next_value")).alias("next_state"),
    )


def count_state_transitions(readings: DataFrame) -> DataFrame:
    """Return state transition counts and probabilities between consecutive polls, per network."""
    from_state_total = F.sum("steps").over(Window.partitionBy("network", "from_state"))
    return (
        with_previous_reading(_with_state(readings), ["state"])
        .where("is_step")
        .withColumnsRenamed({"previous_state": "from_state", "state": "to_state"})
        .groupBy("network", "from_state", "to_state")
        .agg(count("*").alias("steps"))
        .withColumn("share", col("steps") / from_state_total)
    )
