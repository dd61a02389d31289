"""Health status of each station feed, derived from the load audit log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    max_by,
    timestamp_micros,
    unix_micros,
    when,
)

from dockwise.functions import clock
from dockwise.operators.groups import with_group_aggregates


def source_health(audit: DataFrame, max_silent_minutes: float) -> DataFrame:
    """Return each source's poll and failure counts, time since its last poll, and `health`.

    A redelivered poll counts once. It succeeds if any landing succeeded; otherwise it takes the
    last landing's failure reason. Inactivity is measured against the latest poll across all
    sources, so a system-wide outage does not mark every feed as silent.
    """
    started_at = col("started_at")
    is_failed = isnotnull("reason")
    reason = when(bool_and(is_failed), max_by("reason", "landing_id"))
    polls = audit.groupBy("source", "started_at").agg(reason.alias("reason"))
    last_success = col("last_success_at")
    as_of = timestamp_micros(
        lit(audit.agg(F.max(unix_micros(started_at))).first()[0] or 0)
    )
    health = (
        when(last_success.isNull(), "never_loaded")
        .when(col("failure_streak") > 0, "failing")
        .when(col("silent_minutes") > max_silent_minutes, "silent")
        .otherwise("ok")
    )
    return (
        with_group_aggregates(
            polls, ["source"], last_success_at=F.max(when(~is_failed, started_at))
        )
        .groupBy("source")
        .agg(
            count("*").alias("polls"),
            count_if(is_failed).alias("failed_polls"),
            F.max(last_success).alias("last_success_at"),
            count_if(last_success.isNull() | (started_at > last_success)).alias(
                "failure_streak"
            ),
            max_by("reason", started_at).alias("last_reason"),
            clock.minutes_between(F.max(started_at), as_of).alias("silent_minutes"),
        )
        .withColumn("health", health)
    )
