"""Quality checks on historical readings: missed polls, stale stations and capacity mismatches."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
)

from dockwise.config import MAX_POLL_GAP
from dockwise.functions import clock
from dockwise.functions.columns import null_to_zero
from dockwise.operators.sequences import (
    find_runs,
    with_preceding_aggregates,
    with_previous,
)
from dockwise.runtime import reliable_checkpoint
from dockwise.transforms.stations import POLL_KEY


def missed_polls(readings: DataFrame, max_gap: timedelta = MAX_POLL_GAP) -> DataFrame:
    """Return gaps longer than `max_gap` between each network's consecutive polls."""
    polls = readings.groupBy(*POLL_KEY).count()
    gap_bounds = ("previous_snapshot_at", "snapshot_at")
    return (
        with_previous(polls, ["network"], "snapshot_at", ["count"])
        .where(clock.micros_between(*gap_bounds) > clock.to_micros(max_gap))
        .select(
            "network",
            col("previous_snapshot_at").alias("gap_start"),
            col("snapshot_at").alias("gap_end"),
            clock.minutes_between(*gap_bounds).alias("gap_minutes"),
            col("previous_count").alias("stations_before"),
            col("count").alias("stations_after"),
        )
    )


def coverage(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return when each station was first and last seen in its feed, and how many polls it missed.

    Each poll carries a count of later polls, so the number of polls between two timestamps comes
    from a subtraction instead of a range join.
    """
    polls = with_preceding_aggregates(
        reliable_checkpoint(readings.select(*POLL_KEY).distinct()),
        ["network"],
        order=[desc("snapshot_at")],
        block=-clock.periods_since_epoch("snapshot_at", clock.DAY),
        sums={"later": lit(1)},
    )
    spans = readings.groupBy("station_id", "network").agg(
        count("*").alias("readings"),
        F.min("snapshot_at").alias("first_seen"),
        F.max("snapshot_at").alias("last_seen"),
    )
    for bound in ("first", "last"):
        boundary_polls = polls.withColumnsRenamed(
            {"snapshot_at": f"{bound}_seen", "later": f"after_{bound}"}
        )
        spans = spans.join(boundary_polls, ["network", f"{bound}_seen"])

    after_last = col("after_last")
    missed_count = col("after_first") - after_last + 1 - col("readings")
    status = (
        when(after_last == 0, "live").when(after_last > 0, "absent").otherwise("never")
    )
    return stations.join(spans, ["station_id", "network"], "left").select(
        "station_id",
        "network",
        null_to_zero("readings").alias("readings"),
        "first_seen",
        "last_seen",
        null_to_zero(missed_count).alias("polls_missed"),
        status.alias("status"),
    )


def find_stale_runs(readings: DataFrame, min_readings: int = 6) -> DataFrame:
    """Return runs of consecutive readings in which a station's source timestamp did not change."""
    is_stale = isnotnull("value") & (col("length") >= min_readings)
    return find_runs(
        readings, ["station_id"], "snapshot_at", "source_updated_at", is_stale
    ).select(
        "station_id",
        col("first_at").alias("first_snapshot_at"),
        col("last_at").alias("last_snapshot_at"),
        col("value").alias("source_updated_at"),
        col("length").alias("readings"),
        isnull("next_at").alias("ongoing"),
    )


def capacity_shortfalls(readings: DataFrame) -> DataFrame:
    """Return stations where available bikes plus docks ever differed from a known capacity."""
    total_available = col("available_bikes").cast("bigint") + col("available_docks")
    shortfall = col("capacity") - total_available
    return (
        readings.where("capacity > 0")
        .groupBy("station_id")
        .agg(
            count("*").alias("readings"),
            count_if(shortfall > 0).alias("short_readings"),
            count_if(shortfall < 0).alias("over_readings"),
            F.max(shortfall).alias("max_shortfall"),
            max_by(shortfall, "snapshot_at").alias("latest_shortfall"),
        )
        .where("short_readings + over_readings > 0")
    )
