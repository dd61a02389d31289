"""Demand models based on station turnover: fitted rule weights and a forecast to replace the rule."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    hour,
    lit,
    max_by,
    regr_sxx,
    regr_sxy,
    sequence,
    sqrt,
    to_date,
    try_divide,
    weekday,
    when,
)

from dockwise.analytics.weather import join_turnover_with_weather
from dockwise.config import DEFAULT_RULE, DemandRule
from dockwise.functions import demand
from dockwise.functions.columns import clip_lower, clip_upper
from dockwise.models.linear import (
    Features,
    Model,
    fit_least_squares,
    build_profile,
    with_profile,
    with_leave_one_out_profile,
)
from dockwise.runtime import reliable_checkpoint

# Slots 0 to 23 are weekday hours, and slots 24 to 47 are weekend hours.
_SLOTS = 48
_CITY_SLOT_KEY = ["city", "slot"]


def fit_demand_weights(
    activity: DataFrame, weather: DataFrame, rule: DemandRule = DEFAULT_RULE
) -> DataFrame:
    """Fit a least-squares regression of turnover on the rule's two inputs for each city.

    Because one input is binary, the fit has a closed form: the rain slope is pooled over commute
    and non-commute hours, and each group gets its own intercept. The solution is unique if and only
    if both groups are present and rain varies within at least one, so no numerical tolerance is
    needed.
    """
    group_stats = (
        join_turnover_with_weather(activity, weather)
        .withColumn("rain", demand.capped_rain("precipitation_mm", rule))
        .groupBy("city", demand.is_commute(hour("observed_at"), rule).alias("commute"))
        .agg(
            count("*").alias("hours"),
            avg("rain").alias("mean_rain"),
            avg("turnover").alias("mean_turnover"),
            regr_sxx("turnover", "rain").alias("sxx"),
            regr_sxy("turnover", "rain").alias("sxy"),
            (F.min("rain") < F.max("rain")).alias("rain_varies"),
        )
    )
    has_unique_solution = (count("*") == 2) & bool_or("rain_varies")
    slope = when(has_unique_solution, try_divide(F.sum("sxy"), F.sum("sxx")))

    def compute_intercept(in_group: Column) -> Column:
        turnover, rain = (
            max_by(name, in_group) for name in ("mean_turnover", "mean_rain")
        )
        return turnover - slope * rain

    base = compute_intercept(~col("commute"))
    return group_stats.groupBy("city").agg(
        F.sum("hours").alias("hours"),
        base.alias("base"),
        (compute_intercept(col("commute")) - base).alias("commute_effect"),
        slope.alias("rain_effect"),
    )


def train_turnover(activity: DataFrame, weather: DataFrame) -> Model:
    """Train a turnover model with per-city weekly seasonality and a global weather correction."""
    hourly_df = activity.where("steps > 0")
    turnover = col("turnover")
    profile = reliable_checkpoint(_build_weekly_profiles(_with_slot(hourly_df)))
    examples = with_leave_one_out_profile(
        _with_slot(join_turnover_with_weather(hourly_df, weather)),
        _CITY_SLOT_KEY,
        {"turnover": turnover},
        profile,
    )
    features = _features()
    correction = fit_least_squares(examples, features, turnover - features["expected"])
    return Model("predicted_turnover", profile, correction)


def predict_turnover(model: Model, weather: DataFrame) -> DataFrame:
    """Add `predicted_turnover` to the hourly forecast, dropping cities not seen in training."""
    features = _features()
    prediction = clip_lower(features["expected"] + model.formula.of(features), 0)
    joined_df = _with_slot(weather).join(model.profile, _CITY_SLOT_KEY)
    return joined_df.select(*weather.columns, prediction.alias("predicted_turnover"))


def _features() -> Features:
    prior = col("shared")
    # Smooth the city's slot mean towards the cross-city prior, which is weighted as two samples.
    expected = (col("total_turnover") + 2 * prior) / (col("samples") + 2)
    rain = clip_lower(demand.capped_rain("precipitation_mm"), 0)
    return {
        "expected": expected,
        "shared": prior,
        "in_rain": expected * rain,
        "in_drizzle": expected * sqrt(rain),
        "in_warmth": expected * clip_upper(clip_lower("temperature_c", -20), 40),
    }


def _with_slot(hourly_df: DataFrame) -> DataFrame:
    is_weekend = weekday(to_date("observed_at")) >= 5
    return hourly_df.withColumn(
        "slot", hour("observed_at") + 24 * is_weekend.cast("int")
    )


def _build_weekly_profiles(hourly_df: DataFrame) -> DataFrame:
    """Return turnover totals and the `shared` prior for every city and slot.

    The prior is the slot's cross-city seasonal factor multiplied by the city's mean turnover.
    """
    city_profiles = build_profile(
        hourly_df, _CITY_SLOT_KEY, {"turnover": col("turnover")}
    )
    level = col("level")
    total = F.sum("total_turnover")
    city_levels = city_profiles.groupBy("city").agg(
        (total / F.sum("samples")).alias("level")
    )
    seasonality = (
        city_profiles.join(city_levels, "city")
        .groupBy("slot")
        .agg(try_divide(total, F.sum(col("samples") * level)).alias("factor"))
    )
    priors = (
        city_levels.withColumn("slot", explode(sequence(lit(0), lit(_SLOTS - 1))))
        # Safe to broadcast: at most one row for each of the 48 slots.
        .join(broadcast(seasonality), "slot", "left").select(
            *_CITY_SLOT_KEY, (level * coalesce("factor", lit(1))).alias("shared")
        )
    )
    return with_profile(priors, city_profiles, _CITY_SLOT_KEY)
