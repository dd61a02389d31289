"""Outage impact estimates: lost rentals at empty stations and time to recovery."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnull,
    product,
    try_divide,
    when,
)

from dockwise.analytics.service import find_outages
from dockwise.analytics.timeseries import bike_change, with_previous_reading
from dockwise.config import LOCAL_ZONE, MAX_POLL_GAP
from dockwise.functions import clock
from dockwise.functions.availability import has_rentable_bike
from dockwise.functions.columns import clip_lower, null_to_zero


def estimate_lost_rentals(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Estimate the rentals each station lost while it had no rentable bikes.

    Demand is unobserved in those periods, so it is imputed from the station's average rentals for
    the same hour and day type. Polls in hours when the station never had a bike cannot be imputed
    and are counted in `unpriced_polls`.
    """
    had_rentable_bike = col("previous_offering")
    slot_columns = (
        clock.is_weekend("previous_snapshot_at", zone).alias("weekend"),
        clock.hour_of_day("previous_snapshot_at", zone).alias("hour"),
    )
    slot_stats = (
        with_previous_reading(
            readings.withColumn("offering", has_rentable_bike()),
            ["available_bikes", "offering"],
        )
        .where("is_step")
        .groupBy("station_id", *slot_columns)
        .agg(
            count_if(had_rentable_bike).alias("offering"),
            count_if(~had_rentable_bike).alias("lacking"),
            F.sum(when(had_rentable_bike, clip_lower(-bike_change(), 0))).alias(
                "taken"
            ),
        )
    )
    polls_without_bike = col("lacking")
    rentals_per_poll = try_divide("taken", "offering")
    return (
        slot_stats.groupBy("station_id")
        .agg(
            F.sum(polls_without_bike).alias("polls_without_bike"),
            F.sum(
                when(isnull(rentals_per_poll), polls_without_bike).otherwise(0)
            ).alias("unpriced_polls"),
            null_to_zero(F.sum("taken")).alias("rentals_seen"),
            null_to_zero(F.sum(polls_without_bike * rentals_per_poll)).alias(
                "rentals_lost"
            ),
        )
        .where("polls_without_bike > 0")
    )


def estimate_outage_survival(
    readings: DataFrame, stations: DataFrame, max_gap: timedelta = MAX_POLL_GAP
) -> DataFrame:
    """Estimate the probability that an outage lasts more than k polls, per network and state.

    Uses the Kaplan-Meier estimator. Outages with no observed end are right-censored; dropping them
    would bias the estimate against the longest outages. An outage censored after k polls is only
    known to last more than k - 1, so the risk set (`watched`) counts only outages whose next poll
    was also observed. If the risk set is empty, the previous estimate carries forward.

    Window partitions have one row per distinct duration: fewer than sqrt(2n) rows for n readings.
    """
    group_keys = ("network", "availability_state")
    counts_by_duration = (
        find_outages(readings, max_gap)
        .join(stations.select("station_id", "network"), "station_id")
        .groupBy(*group_keys, col("readings").alias("polls"))
        .agg(count("*").alias("spells"), count("ended_at").alias("ended"))
    )
    window = Window.partitionBy(*group_keys)
    outages_reaching_duration = F.sum("spells").over(window.orderBy(desc("polls")))
    conditional_survival = 1 - null_to_zero(try_divide("ended", "watched"))
    return (
        counts_by_duration.withColumn(
            "watched", outages_reaching_duration - col("spells") + col("ended")
        )
        .withColumn(
            "still_out_share",
            product(conditional_survival).over(window.orderBy("polls")),
        )
        .select(*group_keys, "polls", "watched", "ended", "still_out_share")
    )
