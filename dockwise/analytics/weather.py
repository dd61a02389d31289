"""Weather analytics: the effect of weather on ridership, and forecast reliability."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    covar_pop,
    datediff,
    hour,
    inline_outer,
    isnull,
    map_from_entries,
    max_by,
    stddev_pop,
    struct,
    to_date,
    try_divide,
    try_element_at,
    when,
)

from dockwise.analytics.marts import stage_weather
from dockwise.analytics.timeseries import bike_change, with_previous_reading
from dockwise.config import DEFAULT_RULE, LOCAL_ZONE, DemandRule
from dockwise.functions import clock, demand
from dockwise.functions.availability import no_bikes, no_docks
from dockwise.operators.dedup import keep_last
from dockwise.operators.groups import join_totals, with_group_aggregates
from dockwise.operators.narrowing import prefilter_by_keys
from dockwise.operators.sequences import with_preceding_aggregates
from dockwise.runtime import reliable_checkpoint
from dockwise.transforms.weather import HOUR_KEY


def with_city_hour_key(
    readings: DataFrame, stations: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Add the forecast join key (`city`, local `observed_at`), dropping unknown stations."""
    with_city = readings.join(stations.select("station_id", "city"), "station_id")
    return with_city.withColumn("observed_at", clock.local_hour("snapshot_at", zone))


def with_weather(
    readings: DataFrame,
    stations: DataFrame,
    weather: DataFrame,
    rule: DemandRule = DEFAULT_RULE,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Left join hourly weather to the readings of known stations.

    Both lookups use shuffle hash joins to avoid sorting the readings. Weather is joined by day so
    that each city-day's readings share a shuffle partition, which compresses far better than
    partitioning by hour.
    """
    hourly_weather = stage_weather(
        prefilter_by_keys(weather, stations.select("city")), rule
    )
    weather_by_day = (
        hourly_weather.where("observed_at IS NOT NULL")
        .groupBy(*HOUR_KEY)
        .agg(
            collect_list(struct(*hourly_weather.drop(*HOUR_KEY).columns)).alias("rows")
        )
        .groupBy("city", to_date("observed_at").alias("_date"))
        .agg(
            map_from_entries(collect_list(struct("observed_at", "rows"))).alias(
                "_hours"
            )
        )
    )
    joined = (
        readings.join(
            stations.select("station_id", "city").hint("shuffle_hash"), "station_id"
        )
        .withColumn("_date", clock.local_date("snapshot_at", zone))
        .join(weather_by_day.hint("shuffle_hash"), ["city", "_date"], "left")
        .withColumn("observed_at", clock.local_hour("snapshot_at", zone))
        .withColumn("_hours", try_element_at("_hours", "observed_at"))
        .select("*", inline_outer("_hours"))
    )
    return joined.select(
        "station_id",
        "snapshot_at",
        "city",
        "available_bikes",
        col("observed_at").alias("local_hour"),
        *hourly_weather.drop(*HOUR_KEY).columns,
    )


def aggregate_hourly_activity(
    readings: DataFrame, stations: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return counts and `turnover` (mean absolute bike change per step) for each city-hour.

    Pre-aggregating lets weather be joined to this small result instead of the raw readings.
    """
    return (
        with_city_hour_key(with_previous_reading(readings), stations, zone)
        .groupBy(*HOUR_KEY)
        .agg(
            count("*").alias("readings"),
            count_if(no_bikes()).alias("empty_readings"),
            count_if(no_docks()).alias("full_readings"),
            count_if("is_step").alias("steps"),
            F.sum(when(col("is_step"), F.abs(bike_change())).otherwise(0)).alias(
                "moved"
            ),
        )
        .withColumn("turnover", try_divide("moved", "steps"))
    )


def join_turnover_with_weather(activity: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the city-hours that have both a turnover and a forecast."""
    return weather.join(
        activity.where("steps > 0").select(*HOUR_KEY, "turnover"), list(HOUR_KEY)
    )


def compare_rainy_and_dry_hours(
    activity: DataFrame, weather: DataFrame, rule: DemandRule = DEFAULT_RULE
) -> DataFrame:
    """Return empty/full rates and mean bike change by city, commute flag and rain flag."""
    total_readings = F.sum("readings")
    total_steps = F.sum("steps")
    return (
        activity.join(weather, list(HOUR_KEY))
        .groupBy(
            "city",
            demand.is_commute(hour("observed_at"), rule).alias("commute"),
            demand.is_rainy("precipitation_mm").alias("is_rainy"),
        )
        .agg(
            total_readings.alias("readings"),
            (F.sum("empty_readings") / total_readings).alias("empty_share"),
            (F.sum("full_readings") / total_readings).alias("full_share"),
            total_steps.alias("steps"),
            try_divide(F.sum("moved"), total_steps).alias("avg_bike_change"),
        )
    )


def correlate_score_with_turnover(
    activity: DataFrame, weather: DataFrame, rule: DemandRule = DEFAULT_RULE
) -> DataFrame:
    """Return each city's correlation between the demand score and the observed turnover."""

    def has_variance(column: str) -> Column:
        return F.min(column) < F.max(column)

    # Spark's built-in `corr` fails on a constant column in ANSI mode.
    pearson = try_divide(
        covar_pop("demand", "turnover"), stddev_pop("demand") * stddev_pop("turnover")
    )
    return (
        join_turnover_with_weather(activity, weather)
        .withColumn(
            "demand", demand.score(hour("observed_at"), "precipitation_mm", rule)
        )
        .groupBy("city")
        .agg(
            count("*").alias("hours"),
            avg("demand").alias("avg_demand"),
            avg("turnover").alias("avg_turnover"),
            when(has_variance("demand") & has_variance("turnover"), pearson).alias(
                "correlation"
            ),
        )
    )


def join_forecasts_as_of_poll(
    station_records: DataFrame, typed_forecasts: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """As-of join each poll to the latest forecast for its hour that was available at poll time.

    Polls and fetches are unioned into one timeline per city-hour, and the latest fetch is
    forward-filled. A regular join would pair every poll with every forecast revision.
    """
    polls = reliable_checkpoint(
        station_records.groupBy("network", "city", col("snapshot_at").alias("at"))
        .agg(count_distinct("station_id").alias("stations"))
        .withColumn("observed_at", clock.local_hour("at", zone))
    )
    valid_forecasts = typed_forecasts.where("precipitation_mm IS NOT NULL")
    fetches = (
        join_totals(
            valid_forecasts, polls.select(*HOUR_KEY).distinct(), HOUR_KEY, "left_semi"
        )
        .groupBy(*HOUR_KEY, col("extracted_at").alias("at"))
        .agg(max_by("precipitation_mm", "ingest_seq").alias("precipitation_mm"))
        .select(*HOUR_KEY, "at", struct("at", "precipitation_mm").alias("fetch"))
    )
    is_poll = isnull("fetch")
    timeline = with_preceding_aggregates(
        polls.unionByName(fetches, allowMissingColumns=True),
        HOUR_KEY,
        order=["at", is_poll],
        block=clock.periods_since_epoch("at", clock.HOUR),
        maxima={"known": "fetch"},
    )
    return timeline.where(is_poll).select(
        "network",
        "city",
        col("at").alias("snapshot_at"),
        "stations",
        col("known.at").alias("forecast_extracted_at"),
        "known.precipitation_mm",
    )


def compute_revision_drift(
    typed_forecasts: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return the drift between each hour's earlier and final forecasts, by city and lead days."""
    temperature = col("temperature_c")
    precipitation = col("precipitation_mm")
    valid_forecasts = typed_forecasts.where(
        temperature.isNotNull() & precipitation.isNotNull()
    )
    with_final_values = with_group_aggregates(
        keep_last(valid_forecasts, [*HOUR_KEY, "extracted_at"], "ingest_seq"),
        HOUR_KEY,
        final_at=F.max("extracted_at"),
        final_c=max_by(temperature, "extracted_at"),
        final_mm=max_by(precipitation, "extracted_at"),
    )
    lead_days = datediff(to_date("observed_at"), clock.local_date("extracted_at", zone))
    return (
        with_final_values.where("extracted_at < final_at")
        .groupBy("city", lead_days.alias("lead_days"))
        .agg(
            count("*").alias("comparisons"),
            avg(F.abs(temperature - col("final_c"))).alias("temperature_drift"),
            avg(F.abs(precipitation - col("final_mm"))).alias("precipitation_drift"),
            count_if(
                demand.is_rainy(precipitation) != demand.is_rainy("final_mm")
            ).alias("rain_flips"),
        )
    )
