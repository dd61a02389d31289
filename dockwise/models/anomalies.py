"""Detect station-days that are not explained by the calendar, the weather or nearby stations.

Four signals are modelled per day: fill ratio, movement between polls, downtime, and the largest
surge to empty or full. A day is anomalous if any signal's residual is large for that station.
Rain that reduces activity across a district, or a feed-wide outage, raises no alert, while a single
inactive station among busy ones does.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    sqrt,
    struct,
    to_date,
    try_divide,
    when,
    xxhash64,
)

from dockwise.config import MAX_POLL_GAP
from dockwise.functions import clock, geo
from dockwise.functions.availability import in_service
from dockwise.functions.columns import alias_columns, clip_lower, null_to_zero
from dockwise.models.linear import (
    fit_least_squares,
    with_leave_one_out_profile_no_shuffle,
    with_leave_one_out_profile,
)
from dockwise.operators.ranking import with_global_row_number
from dockwise.runtime import run_concurrently, checkpoint_to_parquet

_DISTRICT_M = 1500


class _Signal(NamedTuple):
    """A signal's labels for low and high anomalies, and its daily aggregation function.

    `min_spread` is a floor on the standard deviation of a station's daily residuals. It keeps very
    regular stations from alerting on small deviations.
    """

    too_low: str | None
    too_high: str
    min_spread: float
    per_day: Callable[[Column], Column] = avg


_SIGNALS = {
    "fill": _Signal("too_empty", "too_full", min_spread=0.6),
    "movement": _Signal("too_still", "too_busy", min_spread=0.1),
    "downtime": _Signal(None, "out_of_order", min_spread=0.3),
    "surge": _Signal(None, "surge", min_spread=0.7, per_day=F.max),
}

# Groups of stations whose same-day residuals may explain a station's own residual.
_PEER_GROUPS = ("district", "network")

_DAY_KEY = ("station_id", "local_date")


def detect_anomalous_days(
    pairs: DataFrame, stations: DataFrame, min_score: float = 3, min_days: int = 7
) -> DataFrame:
    """Rank station-days at least `min_score` standard deviations from the station's other days.

    `pairs` comes from `next_poll.poll_pairs`. If a station has fewer than `min_days` other days,
    the pooled variance of all stations is used for the missing days.
    """
    daily_residuals = checkpoint_to_parquet(
        _with_district(_compute_daily_residuals(pairs), stations)
    )
    daily_df = checkpoint_to_parquet(_with_peer_residuals(daily_residuals))

    def make_fit_task(signal: str) -> Callable[[], Column]:
        feature_cols = (
            "rain",
            *(f"{prefix}_{signal}" for prefix in ("usual", "rained_on", *_PEER_GROUPS)),
        )
        features = {name: col(name) for name in feature_cols}
        label = col(signal)
        return lambda: label - fit_least_squares(daily_df, features, label).of(features)

    residuals = run_concurrently(daily_df.sparkSession, *map(make_fit_task, _SIGNALS))
    # Scale by the square root of the step count so that partial and full days are comparable.
    scaled = {
        signal: residual * sqrt("steps")
        for signal, residual in zip(_SIGNALS, residuals)
    }
    scored_df = _with_scores(
        daily_df.select(*_DAY_KEY, "steps", *alias_columns(scaled)), min_days
    )
    return with_global_row_number(
        scored_df.where(col("score") >= min_score), desc("score"), *_DAY_KEY
    )


def _step_signals() -> dict[str, Column]:
    bikes = col("available_bikes").cast("double")
    next_bikes = col("next_bikes")
    capacity = clip_lower(bikes + col("available_docks"), 1)
    change = F.abs(next_bikes - bikes)
    staleness = clock.micros_between("source_updated_at", "snapshot_at")
    is_down = ~in_service() | (staleness > clock.to_micros(MAX_POLL_GAP)).eqNullSafe(
        True
    )
    return {
        "fill": bikes / capacity,
        # The square root keeps a single rebalancing van visit from dominating the day.
        "movement": sqrt(change),
        "downtime": is_down.cast("double"),
        # Unlike rebalancing, a demand surge leaves the station completely empty or full.
        "surge": when(
            (next_bikes <= 0) | (next_bikes >= capacity),
            least(change, capacity) / capacity,
        ),
    }


def _compute_daily_residuals(pairs: DataFrame) -> DataFrame:
    """Return each signal's daily residual against the station's hourly baseline.

    If an hourly slot has no other samples, the baseline falls back to the station's overall mean.
    """
    slot_keys = ["station_id", "weekend", "hour"]
    date = to_date("observed_at").alias("local_date")
    aggs = {"network": F.max("network"), "steps": count("*"), "rain": avg("rain")}
    for name, signal in _SIGNALS.items():
        baseline = coalesce(try_divide(f"total_{name}", "samples"), f"overall_{name}")
        aggs[name] = signal.per_day(col(name) - baseline)
        aggs[f"usual_{name}"] = avg(baseline)
        aggs[f"rained_on_{name}"] = avg(baseline * col("rain"))
    signal_cols = (
        null_to_zero(value).alias(name) for name, value in _step_signals().items()
    )
    network = xxhash64("network").alias("network")
    values = {name: col(name) for name in _SIGNALS}
    window = Window.partitionBy("station_id")
    station_means = {f"overall_{name}": avg(name).over(window) for name in _SIGNALS}
    steps = pairs.select(*slot_keys, network, "rain", date, *signal_cols).withColumns(
        station_means
    )
    return (
        with_leave_one_out_profile_no_shuffle(steps, slot_keys, values)
        .groupBy(*_DAY_KEY)
        .agg(*alias_columns(aggs))
    )


def _with_district(daily_df: DataFrame, stations: DataFrame) -> DataFrame:
    district = xxhash64(geo.grid_cell(geo.location_from_columns(), _DISTRICT_M)).alias(
        "district"
    )
    districts = stations.where(geo.is_mappable()).select("station_id", district)
    district_or_station = coalesce("district", xxhash64("station_id"))
    return daily_df.join(districts, "station_id", "left").withColumn(
        "district", district_or_station
    )


def _with_peer_residuals(daily_df: DataFrame) -> DataFrame:
    """Add the smoothed mean same-day residuals of the other stations in each peer group."""
    residuals = {name: col(name) for name in _SIGNALS}
    smoothed_count = col("samples") + 1
    for group in _PEER_GROUPS:
        means = {
            f"{group}_{name}": col(f"total_{name}") / smoothed_count
            for name in _SIGNALS
        }
        peer_totals_df = with_leave_one_out_profile(
            daily_df, [group, "local_date"], residuals
        )
        daily_df = peer_totals_df.select(*daily_df.columns, *alias_columns(means))
    return daily_df


def _with_scores(residuals: DataFrame, min_days: int) -> DataFrame:
    """Add z-scores against the station's other days, plus the highest score and its finding."""
    squares = {name: col(name) ** 2 for name in _SIGNALS}
    pooled_variances = residuals.agg(
        *(null_to_zero(avg(square)).alias(s) for s, square in squares.items())
    ).first()
    num_days = clip_lower("samples", max(min_days, 1))
    z_scores, findings = {}, []
    for name, signal in _SIGNALS.items():
        sum_squares = (
            col(f"total_{name}") + (num_days - col("samples")) * pooled_variances[name]
        )
        stddev = sqrt(clip_lower(sum_squares / num_days, signal.min_spread**2))
        z_score = z_scores[f"{name}_deviations"] = col(name) / stddev
        score = F.abs(z_score) if signal.too_low else z_score
        finding = when(z_score < 0, signal.too_low).otherwise(signal.too_high)
        findings.append(struct(score.alias("score"), finding.alias("finding")))
    top_finding = greatest(*findings)
    return (
        with_leave_one_out_profile(residuals, ["station_id"], squares)
        .withColumns(
            z_scores
            | {"finding": top_finding["finding"], "score": top_finding["score"]}
        )
        .select(*_DAY_KEY, "steps", *z_scores, "finding", "score")
    )
