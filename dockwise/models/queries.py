"""Queries that train models on the historical data in a data directory.

Forecasts train on data before `cut` and score the rest. Before scoring, the model is saved to and
reloaded from `model_dir`, which defaults to a new directory in the cluster's shared scratch space.
"""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dockwise.analytics.weather import aggregate_hourly_activity
from dockwise.functions import clock
from dockwise.models import anomalies, demand, next_poll, usage
from dockwise.models.linear import Model
from dockwise.runtime import reliable_checkpoint, new_scratch_dir
from dockwise.sources.tables import read_table, read_tables
from dockwise.transforms.stations import READING_KEY
from dockwise.transforms.weather import HOUR_KEY

logger = logging.getLogger(__name__)

LOCAL_CUT = datetime(2025, 10, 23)
UTC_CUT = datetime(2025, 10, 23, tzinfo=UTC)

_INPUTS = ("station_status", "stations", "weather_hours")


def _save_and_reload(spark: SparkSession, model: Model, model_dir: str | None) -> Model:
    model_path = model_dir or new_scratch_dir(spark, "model")
    model.save(model_path)
    logger.info("Saved the model in %s", model_path)
    return Model.load(spark, model_path)


def _train_test_pairs(
    spark: SparkSession, data_dir: str, cut: datetime
) -> list[DataFrame]:
    readings, *context_tables = read_tables(spark, data_dir, *_INPUTS)
    return [
        next_poll.poll_pairs(split, *context_tables)
        for split in next_poll.split_at(readings, cut)
    ]


def demand_weights_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's commute bonus and rain penalty from observed bike movement.

    Effects are in bikes per station per poll. They are null where a city's data cannot identify
    them separately, for example if it never rained.
    """
    readings, stations, weather = read_tables(spark, data_dir, *_INPUTS)
    return demand.fit_demand_weights(
        aggregate_hourly_activity(readings, stations), weather
    )


def city_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    cut: datetime = LOCAL_CUT,
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast hourly bike movement per city from calendar and weather features.

    Returns every stored forecast hour at or after `cut` (local time), with the observed
    `turnover` where available.
    """
    readings, stations, weather = read_tables(spark, data_dir, *_INPUTS)
    activity = aggregate_hourly_activity(readings, stations)
    activity = reliable_checkpoint(activity.select(*HOUR_KEY, "steps", "turnover"))
    before_cutoff = col("observed_at") < clock.timestamp_ntz_lit(cut)
    model = _save_and_reload(
        spark, demand.train_turnover(activity.where(before_cutoff), weather), model_dir
    )
    return (
        demand.predict_turnover(model, weather.where(~before_cutoff))
        .join(activity, list(HOUR_KEY), "left")
        .select(*HOUR_KEY, "turnover", "predicted_turnover")
    )


def station_bikes_forecast(
    spark: SparkSession,
    data_dir: str,
    cut: datetime = UTC_CUT,
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast each station's bike count at the next hourly poll.

    Returns every reading at or after `cut` that has a next poll, with the actual `next_bikes`.
    """
    train_pairs, test_pairs = _train_test_pairs(spark, data_dir, cut)
    model = _save_and_reload(spark, next_poll.train_bikes(train_pairs), model_dir)
    return next_poll.predict_bikes(model, test_pairs).select(
        *READING_KEY, "available_bikes", "next_bikes", "predicted_bikes"
    )


def empty_risk_model(
    spark: SparkSession,
    data_dir: str,
    cut: datetime = UTC_CUT,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the probability that a station with bikes is empty at the next hourly poll.

    Returns every eligible reading at or after `cut`, with the actual outcome in `became_empty`.
    """
    train_pairs, test_pairs = _train_test_pairs(spark, data_dir, cut)
    model = _save_and_reload(spark, next_poll.train_empty_risk(train_pairs), model_dir)
    return next_poll.predict_empty_risk(model, test_pairs).selectExpr(
        *READING_KEY, "available_bikes", "next_bikes = 0 AS became_empty", "risk"
    )


def station_usage_types(
    spark: SparkSession, data_dir: str, groups: int = 4
) -> DataFrame:
    """Cluster stations by their weekday occupancy profile.

    Residential stations empty in the morning, while those near workplaces fill up. A large
    `distance` means the station is a poor fit for its cluster.
    """
    profiles = usage.weekday_profiles(read_table(spark, data_dir, "station_status"))
    return usage.cluster_usage_profiles(profiles, groups)


def learned_station_anomalies(
    spark: SparkSession, data_dir: str, min_score: float = 3, min_days: int = 7
) -> DataFrame:
    """Find station-days not explained by typical usage, weather or neighbours, most anomalous first.

    `finding` is 'out_of_order' (hours without service or updates), 'too_still' (e.g. jammed docks),
    'surge' or 'too_busy' (e.g. an event), 'too_empty' or 'too_full'. `score` is measured in
    standard deviations of the station's other days. If it has fewer than `min_days` other days,
    they are supplemented with data pooled across all stations.
    """
    readings, stations, weather = read_tables(spark, data_dir, *_INPUTS)
    pairs = next_poll.poll_pairs(readings, stations, weather)
    return anomalies.detect_anomalous_days(pairs, stations, min_score, min_days)
