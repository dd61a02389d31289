"""Report queries over the tables in a data directory.

Hours and dates are in local time unless marked as UTC. A station is "live" if it appears in both
the station dimension and its network's latest poll.
"""

from datetime import time

from pyspark.sql import DataFrame, SparkSession

from dockwise.analytics import harm, live, marts, service, sketches, timeseries, weather
from dockwise.config import (
    DEFAULT_RULE,
    LOCAL_ZONE,
    LOW_AVAILABILITY_SIZE,
    QUERY_CITY,
    DemandRule,
)
from dockwise.functions.clock import HOUR, MINUTE
from dockwise.operators.ranking import with_global_row_number
from dockwise.sources.tables import read_table, read_tables
from dockwise.transforms.stations import (
    FLAG_COLUMNS,
    READING_COLUMNS,
    parse_poll_times,
    typed_readings,
    with_availability,
)
from dockwise.transforms.weather import typed_forecasts


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_status")


def _load_readings_and_stations(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "station_status", "stations")


def _load_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_hours")


def _live(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return live.get_live_readings(
        *_load_readings_and_stations(spark, data_dir), "available_bikes", *columns
    )


def _load_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.aggregate_hourly_activity(
        *_load_readings_and_stations(spark, data_dir)
    )


def stg_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly weather with a rain flag and demand score, numbered chronologically."""
    return with_global_row_number(
        marts.stage_weather(_load_weather(spark, data_dir)), "observed_at", "city"
    )


def stg_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings enriched with the current station name and city."""
    return marts.stage_readings(*_load_readings_and_stations(spark, data_dir))


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full reading history with current station attributes, numbered newest first.

    Historical occupancy is preserved even if the station's capacity has since changed.
    """
    return marts.history(*_load_readings_and_stations(spark, data_dir))


def city_forecast(
    spark: SparkSession, data_dir: str, city: str = QUERY_CITY
) -> DataFrame:
    """Return a city's hourly demand scores, numbered chronologically."""
    return with_global_row_number(
        marts.get_demand_series(_load_weather(spark, data_dir), city), "observed_at"
    )


def demand_score(
    spark: SparkSession,
    data_dir: str,
    commute_bonus: float = DEFAULT_RULE.commute_bonus,
    penalty_per_mm: float = DEFAULT_RULE.penalty_per_mm,
) -> DataFrame:
    """Return the hourly demand score and its components, using configurable weights."""
    rule = DemandRule(commute_bonus=commute_bonus, penalty_per_mm=penalty_per_mm)
    return marts.get_demand_score_components(_load_weather(spark, data_dir), rule)


def live_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full readings from the latest poll across all networks, as shown on the dashboard."""
    view = live.get_latest_poll_readings(*_load_readings_and_stations(spark, data_dir))
    return with_availability(view).select(
        *READING_COLUMNS, "station_name", "latitude", "longitude"
    )


def station_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and availability of each station in its network's latest poll."""
    return live.select_map_points(
        _live(spark, data_dir, "available_docks", "capacity", *FLAG_COLUMNS)
    )


def live_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stations, bikes and empty stations in each network's latest poll."""
    return live.compute_kpis(_live(spark, data_dir))


def lowest_availability(
    spark: SparkSession, data_dir: str, size: int = LOW_AVAILABILITY_SIZE
) -> DataFrame:
    """Return the live stations with the fewest bikes in each network."""
    return live.get_low_availability_stations(
        _live(spark, data_dir, "available_docks", *FLAG_COLUMNS), size=size
    )


def shortage_watchlist(
    spark: SparkSession, data_dir: str, hours_ahead: int = 3
) -> DataFrame:
    """Return live stations with low occupancy and high forecast demand within `hours_ahead`.

    Low occupancy is under 20% of capacity, and high demand is above the base score. These stations
    should be refilled first.
    """
    stations = _live(spark, data_dir, "capacity", "is_renting")
    return live.predict_shortages(
        stations, _load_weather(spark, data_dir), hours_ahead=hours_ahead
    )


def repeatedly_empty(
    spark: SparkSession,
    data_dir: str,
    start: str = "08:00",
    end: str = "09:00",
    min_days: int = 3,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Return stations with no bikes in the same local time slot on at least `min_days` days.

    The default slot is 08:00-09:00, when empty stations affect commuters.
    """
    slot = (time.fromisoformat(start), time.fromisoformat(end))
    return service.find_stations_empty_in_slot(
        *_load_readings_and_stations(spark, data_dir), slot, min_days, zone
    )


def station_daily_service(
    spark: SparkSession, data_dir: str, max_minutes: float = 90
) -> DataFrame:
    """Return the minutes each station spent healthy, empty, full or unavailable per day.

    A reading is valid for at most `max_minutes`; the rest of a polling gap is not attributed to
    any state.
    """
    return service.sum_minutes_by_state(
        _readings(spark, data_dir), max_minutes * MINUTE
    )


def station_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's hourly availability profile for weekdays and weekends."""
    return service.compute_hourly_profile(_readings(spark, data_dir))


def service_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return service levels by city, network and week, with subtotals and a grand total."""
    return service.compute_service_levels(*_load_readings_and_stations(spark, data_dir))


def outage_episodes(
    spark: SparkSession, data_dir: str, max_minutes: float = 90
) -> DataFrame:
    """Return each continuous period in which a station was empty, full or unavailable.

    A polling gap longer than `max_minutes` splits the outage and leaves the earlier part's end
    time null.
    """
    return service.find_outages(_readings(spark, data_dir), max_minutes * MINUTE)


def outage_recovery(
    spark: SparkSession, data_dir: str, max_minutes: float = 90
) -> DataFrame:
    """Estimate the probability that an outage lasts more than k polls, per network and state.

    Shows operators when a station becomes unlikely to recover without manual rebalancing.
    """
    return harm.estimate_outage_survival(
        *_load_readings_and_stations(spark, data_dir), max_minutes * MINUTE
    )


def lost_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rentals each station lost while it had no rentable bikes.

    Unlike minutes spent empty, this metric weights rush-hour outages more than overnight ones.
    """
    return harm.estimate_lost_rentals(_readings(spark, data_dir))


def state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count station state transitions between consecutive polls, per network."""
    return service.count_state_transitions(_readings(spark, data_dir))


def station_hourly_series(
    spark: SparkSession, data_dir: str, max_hours: float = 3
) -> DataFrame:
    """Resample irregular polls to an hourly grid, forward-filling short gaps.

    Values are not interpolated. `carried` flags rows whose reading is at least an hour old.
    """
    return timeseries.resample_hourly(_readings(spark, data_dir), max_hours * HOUR)


def network_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return network totals per poll, with the change in bike count and its 24-hour peak."""
    return timeseries.build_poll_timeline(_readings(spark, data_dir))


def station_daily_flows(
    spark: SparkSession, data_dir: str, max_minutes: float = 90
) -> DataFrame:
    """Return bike inflow and outflow per station and day, with the busiest stations ranked first.

    Only the net change between polls is observable, so both values are lower bounds.
    """
    return timeseries.compute_daily_flows(
        _readings(spark, data_dir), max_minutes * MINUTE
    )


def station_anomaly_alerts(
    spark: SparkSession,
    data_dir: str,
    min_baseline: int = 5,
    min_difference: float = 5,
    deviations: float = 3,
) -> DataFrame:
    """Return readings whose bike count is an outlier for that station and time of day.

    The baseline uses only earlier readings, so later readings do not change existing alerts.
    """
    readings = _readings(spark, data_dir)
    return timeseries.find_anomalous_readings(
        readings, min_baseline, min_difference, deviations
    )


def station_attribute_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of station name, location and capacity, which the dimension overwrites."""
    records = read_table(spark, data_dir, "station_records")
    return timeseries.build_attribute_history(typed_readings(records))


def weather_at_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reading to its city's weather and demand score for the same local hour.

    Both occurrences of the repeated hour at the end of DST get the same forecast. Hours without
    weather data produce nulls.
    """
    return weather.with_weather(
        *_load_readings_and_stations(spark, data_dir), _load_weather(spark, data_dir)
    )


def rain_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare availability and bike turnover between rainy and dry hours, per city.

    Commute hours are grouped separately so that rush-hour demand does not confound the comparison.
    """
    return weather.compare_rainy_and_dry_hours(
        _load_hourly_activity(spark, data_dir), _load_weather(spark, data_dir)
    )


def demand_score_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the rule-based demand score with observed turnover in each city.

    Turnover is how much a station's bike count changes between consecutive hourly polls.
    """
    return weather.correlate_score_with_turnover(
        _load_hourly_activity(spark, data_dir), _load_weather(spark, data_dir)
    )


def forecast_known_at_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incoming poll to the forecast available at poll time, ignoring later revisions.

    This point-in-time join prevents future weather data from leaking into model evaluation.
    """
    polls, forecasts = read_tables(
        spark, data_dir, "station_records", "weather_records"
    )
    return weather.join_forecasts_as_of_poll(
        parse_poll_times(polls), typed_forecasts(forecasts)
    )


def forecast_revision_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much forecasts change before their final revision, by city and lead days."""
    return weather.compute_revision_drift(
        typed_forecasts(read_table(spark, data_dir, "weather_records"))
    )


def approx_occupancy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate occupancy percentiles per network and local hour."""
    return sketches.estimate_occupancy_quantiles(_readings(spark, data_dir))


def approx_source_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of source lag, for use in choosing a staleness threshold."""
    return sketches.estimate_source_age_quantiles(_readings(spark, data_dir))


def approx_stations_affected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of reporting and empty stations over a rolling 7-day window."""
    return sketches.estimate_weekly_station_counts(_readings(spark, data_dir))


def approx_most_empty(
    spark: SparkSession, data_dir: str, min_pct: int = 2
) -> DataFrame:
    """Return stations with at least `min_pct` percent of their network's empty readings."""
    return sketches.find_most_often_empty_stations(_readings(spark, data_dir), min_pct)
