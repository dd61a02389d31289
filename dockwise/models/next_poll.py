"""Predict a station's bike count and its risk of being empty at the next hourly poll.

Both models use the station's mean level and change for the hour and day type as a baseline. Weights
for that baseline and for the damping effect of rain are fitted across all stations. Scoring needs
only the current reading, not its history. Unseen stations fall back to their current counts.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    collect_list,
    exp,
    floor,
    greatest,
    hour,
    least,
    ln,
    log1p,
    map_from_entries,
    sqrt,
    struct,
    to_date,
    try_element_at,
    unix_date,
    weekday,
    when,
)

from dockwise.config import LOCAL_ZONE, MAX_POLL_GAP, MIN_POLL_GAP
from dockwise.functions import clock, demand
from dockwise.functions.availability import in_service
from dockwise.functions.columns import clip_lower, null_to_zero
from dockwise.models.linear import (
    Features,
    Model,
    fit_least_squares,
    fit_log_odds,
    build_profile,
    with_leave_one_out_profile_no_shuffle,
    with_profile_no_shuffle,
)
from dockwise.operators.narrowing import prefilter_by_keys
from dockwise.operators.sequences import with_next
from dockwise.runtime import cached, repartition_by_key, checkpoint_to_parquet
from dockwise.transforms.stations import FLAG_COLUMNS
from dockwise.transforms.weather import HOUR_KEY

# Reading columns used as inputs by both models.
INPUTS = ("available_bikes", "available_docks", *FLAG_COLUMNS)

_SLOT_KEY = ("station_id", "weekend", "hour")


def with_context(
    readings: DataFrame, stations: DataFrame, weather: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Add calendar features and `rain`, which defaults to 0 for unknown stations and missing hours.

    Rain is joined as a map per station, so readings partitioned by station are not reshuffled.
    """
    calendar = {
        "weekend": weekday(to_date("observed_at")) >= 5,
        "hour": hour("observed_at"),
    }
    city_rain = _rainy_hours_by_city(
        prefilter_by_keys(weather, stations.select("city"))
    )
    station_rain = stations.select("station_id", "city").join(city_rain, "city", "left")
    rain = try_element_at(try_element_at("_rains", _week()), "observed_at")
    return (
        readings.withColumn("observed_at", clock.local_hour("snapshot_at", zone))
        # Spark estimates a map's size as one entry, so it could choose an oversized broadcast.
        .join(station_rain.hint("merge"), "station_id", "left")
        .withColumns(calendar | {"rain": null_to_zero(rain)})
        .drop("_rains")
    )


def _week() -> Column:
    return floor(unix_date(to_date("observed_at")) / 7)


def _rainy_hours_by_city(weather: DataFrame) -> DataFrame:
    """Build a week -> hour -> rain map per city. Nesting keeps the scan for each lookup short."""

    def collect_map(key: str, value: str) -> Column:
        return map_from_entries(collect_list(struct(key, value)))

    return (
        weather.where("precipitation_mm > 0 AND observed_at IS NOT NULL")
        .groupBy(*HOUR_KEY)
        .agg(F.max(demand.capped_rain("precipitation_mm")).alias("rain"))
        .groupBy("city", _week().alias("week"))
        .agg(collect_map("observed_at", "rain").alias("hours"))
        .groupBy("city")
        .agg(collect_map("week", "hours").alias("_rains"))
    )


def poll_pairs(
    readings: DataFrame, stations: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return readings followed by a regular poll, with context features and its `next_bikes`.

    The readings are shuffled once, and the result is partitioned by station.
    """
    gap = clock.micros_between("snapshot_at", "next_snapshot_at")
    partitioned = repartition_by_key(readings, "station_id")
    pairs = (
        with_next(
            partitioned,
            ["station_id"],
            "snapshot_at",
            ["available_bikes"],
            within=MAX_POLL_GAP,
        )
        .where(gap >= clock.to_micros(MIN_POLL_GAP))
        .withColumnRenamed("next_available_bikes", "next_bikes")
    )
    return with_context(pairs, stations, weather)


def split_at(readings: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split readings into a training set before `cutoff` and a test set at or after it."""
    before_cutoff = col("snapshot_at") < clock.timestamp_lit(cutoff)
    return readings.where(before_cutoff), readings.where(~before_cutoff)


def train_bikes(pairs: DataFrame) -> Model:
    """Fit a linear regression on poll pairs to predict the change in bike count."""
    with _profile_pairs(pairs) as (profile, examples):
        formula = fit_least_squares(
            examples, _bikes_features(), _bike_change_label(), cache=False
        )
    return Model("predicted_bikes", profile, formula)


def predict_bikes(model: Model, readings: DataFrame) -> DataFrame:
    """Add `predicted_bikes` to readings that already have context features."""
    prediction = clip_lower(
        col("available_bikes") + model.formula.of(_bikes_features()), 0
    )
    profiled = with_profile_no_shuffle(readings, model.profile, _SLOT_KEY)
    return profiled.select(*readings.columns, prediction.alias("predicted_bikes"))


def train_empty_risk(pairs: DataFrame) -> Model:
    """Fit a logistic regression on poll pairs to predict whether a station with bikes runs out."""
    with _profile_pairs(pairs) as (profile, examples):
        formula = fit_log_odds(
            examples.where("available_bikes > 0"), _risk_features(), _next_empty_label()
        )
    return Model("risk", profile, formula)


def predict_empty_risk(model: Model, readings: DataFrame) -> DataFrame:
    """Keep readings with bikes and add the `risk` of running out. Requires context features."""
    risk = 1 / (1 + exp(-model.formula.of(_risk_features())))
    profiled = with_profile_no_shuffle(
        readings.where("available_bikes > 0"), model.profile, _SLOT_KEY
    )
    return profiled.select(*readings.columns, risk.alias("risk"))


def _bike_change_label() -> Column:
    return col("next_bikes").cast("double") - col("available_bikes")


def _next_empty_label() -> Column:
    return (col("next_bikes") == 0).cast("int")


@contextmanager
def _profile_pairs(pairs: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the totals per station and time slot, and the pairs with their leave-one-out totals."""
    measures = {
        "bikes": col("available_bikes"),
        "change": _bike_change_label(),
        "square": _bike_change_label() ** 2,
        "emptied": _next_empty_label(),
    }
    sorted_pairs = pairs.select(
        *_SLOT_KEY, *INPUTS, "rain", "next_bikes"
    ).sortWithinPartitions(*_SLOT_KEY)
    with cached(sorted_pairs) as cached_pairs:
        # Materialize the cache so the planner can see its partitioning and sort order.
        cached_pairs.count()
        profile = checkpoint_to_parquet(
            build_profile(cached_pairs, _SLOT_KEY, measures)
        )
        yield profile, with_leave_one_out_profile_no_shuffle(
            cached_pairs, _SLOT_KEY, measures
        )


class _ProfileEstimates(NamedTuple):
    """A reading's `bikes` and `docks`, plus estimates derived from its station's profile.

    `drift` is the mean change, `pull` is the mean level minus the current one (mean reversion), and
    `spread` is the standard deviation of the change. All three are smoothed.
    """

    bikes: Column
    docks: Column
    drift: Column
    pull: Column
    spread: Column


def _profile_estimates() -> _ProfileEstimates:
    samples = col("samples")
    total_change = col("total_change")
    # A pseudocount of 1 in each denominator shrinks sparse profiles toward zero change.
    smoothed_count = samples + 1
    drift = total_change / smoothed_count
    return _ProfileEstimates(
        bikes=clip_lower("available_bikes", 0.0),
        docks=clip_lower("available_docks", 0.0),
        drift=drift,
        pull=(col("total_bikes") - samples * col("available_bikes")) / smoothed_count,
        spread=sqrt(
            (clip_lower(col("total_square") - total_change * drift, 0) + 2)
            / smoothed_count
        ),
    )


def _bikes_features() -> Features:
    bikes, docks, drift, reversion, stddev = _profile_estimates()
    clipped_drift = least(greatest(drift, -bikes), docks)
    return {
        "drift": drift,
        "possible_drift": clipped_drift,
        "drift_in_rain": clipped_drift * col("rain"),
        "drift_out_of_service": when(in_service(), 0).otherwise(clipped_drift),
        "pull": reversion,
        "pull_when_busy": reversion * ln(stddev),
        "near_empty": stddev * exp(-bikes / stddev),
        "near_full": stddev * exp(-docks / stddev),
    }


def _risk_features() -> Features:
    bikes, _, drift, reversion, stddev = _profile_estimates()
    return {
        "bikes": log1p(bikes),
        "margin": asinh((bikes + drift) / stddev),
        "usual_next_bikes": log1p(clip_lower(bikes + reversion + drift, 0)),
        "usually_empties": ln((col("total_emptied") + 0.1) / (col("samples") + 2)),
        "spread": ln(stddev),
        "rain": col("rain"),
        "out_of_service": (~in_service()).cast("int"),
    }
