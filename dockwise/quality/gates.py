"""Quality gates for polls: minimum station count, no negative values, unique ids and freshness.

This module validates polls that arrive as flat records; `acceptance` applies the same rules to
whole documents.
"""

from datetime import UTC

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    rint,
    when,
)

from dockwise.config import DEFAULT_LIMITS, GateLimits
from dockwise.errors import EmptyInputError, QualityError
from dockwise.functions import availability, clock
from dockwise.transforms.stations import POLL_KEY

VERDICT_COLUMNS = (*POLL_KEY, "row_count", "negative_rows", "duplicate_rows", "verdict")
SUMMARY_COLUMNS = ("empty_stations", "full_stations", "avg_occupancy_pct")

_FAILURE_MESSAGES = {
    "too_few": "Expected at least {min_stations} stations, found {row_count}.",
    "negative": "{negative_rows} readings have a negative count or occupancy.",
    "duplicate": "{duplicate_rows} readings repeat a station.",
    "stale": "Its newest source report is {age_minutes:.1f} minutes old.",
}


def require_rows(df: DataFrame, description: str) -> None:
    """Raise on empty input, since a silent no-op would hide a failed delivery."""
    if df.isEmpty():
        raise EmptyInputError(description)


def is_stale(limits: GateLimits) -> Column:
    """Return whether `age_minutes` exceeds the limit; false for a null age or a disabled limit."""
    limit = limits.max_staleness_minutes
    return (col("age_minutes") > limit).eqNullSafe(True) if limit > 0 else lit(False)


def first_failed_gate(limits: GateLimits) -> Column:
    """Return the first gate that a poll's metrics fail, or null if all gates pass."""
    return (
        when(col("row_count") < limits.min_stations, "too_few")
        .when(col("negative_rows") > 0, "negative")
        .when(col("duplicate_rows") > 0, "duplicate")
        .when(is_stale(limits), "stale")
    )


def mean_occupancy(total_tenths: Column, reading_count: Column) -> Column:
    """Return the exact mean of one-decimal occupancies, rounded half-even to one decimal place."""
    return rint(total_tenths / reading_count) / 10


def compute_poll_metrics(readings: DataFrame) -> DataFrame:
    """Aggregate per-poll metrics for the gates and the quality summary in a single pass.

    Catalyst prunes any metrics that the caller does not select.
    """
    row_count = count("*")
    distinct_id_count = count_distinct("station_id") + bool_or(
        isnull("station_id")
    ).cast("int")
    metrics = readings.groupBy(*POLL_KEY).agg(
        row_count.alias("row_count"),
        count_if(availability.is_negative()).alias("negative_rows"),
        (row_count - distinct_id_count).alias("duplicate_rows"),
        F.max("source_updated_at").alias("newest_source_at"),
        count_if(availability.no_bikes()).alias("empty_stations"),
        count_if(availability.no_docks()).alias("full_stations"),
        mean_occupancy(F.sum(availability.occupancy_tenths()), row_count).alias(
            "avg_occupancy_pct"
        ),
    )
    age = clock.minutes_between("newest_source_at", "snapshot_at")
    return metrics.withColumn("age_minutes", age)


def poll_verdicts(
    readings: DataFrame, limits: GateLimits = DEFAULT_LIMITS, strict: bool = False
) -> DataFrame:
    """Return each poll's counts and verdict. If `strict`, raise on the earliest failed poll."""
    results = compute_poll_metrics(readings).withColumn(
        "verdict", first_failed_gate(limits).otherwise("ok")
    )
    if strict:
        _raise_on_earliest_failure(results.where("verdict != 'ok'"), limits)
    return results.select(*VERDICT_COLUMNS)


def poll_freshness(
    readings: DataFrame, max_minutes: float, strict: bool = False
) -> DataFrame:
    """Return the age of each poll's latest source report, relative to its snapshot time.

    Backfills therefore get the same result as live runs. If `strict`, raise on the earliest stale
    poll.
    """
    limits = GateLimits(max_staleness_minutes=max_minutes)
    freshness = compute_poll_metrics(readings).select(
        *POLL_KEY,
        "newest_source_at",
        "age_minutes",
        (~is_stale(limits)).alias("passed"),
    )
    if strict:
        _raise_on_earliest_failure(
            freshness.where("NOT passed").withColumn("verdict", lit("stale")), limits
        )
    return freshness


def poll_summaries(
    readings: DataFrame, limits: GateLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the station counts and mean occupancy of each poll that passes the gates."""
    valid_polls = compute_poll_metrics(readings).where(
        first_failed_gate(limits).isNull()
    )
    return valid_polls.select(
        *POLL_KEY, col("row_count").alias("stations"), *SUMMARY_COLUMNS
    )


def _raise_on_earliest_failure(failed_polls: DataFrame, limits: GateLimits) -> None:
    poll = failed_polls.orderBy("snapshot_at", "network").first()
    if poll is not None:
        message = _FAILURE_MESSAGES[poll.verdict].format(
            min_stations=limits.min_stations, **poll.asDict()
        )
        raise QualityError(
            f"The poll of {poll.network} at {poll.snapshot_at.astimezone(UTC).isoformat()} "
            f"broke the gate '{poll.verdict}'. {message}"
        )
