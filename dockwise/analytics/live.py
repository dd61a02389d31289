"""Live views of current station availability, based on the latest poll."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    sequence,
    struct,
    timestamp_add,
    timestamp_micros,
    unix_micros,
)

from dockwise.analytics.marts import stage_weather
from dockwise.config import DEFAULT_RULE, LOCAL_ZONE, LOW_AVAILABILITY_SIZE, DemandRule
from dockwise.functions import availability, clock, labels
from dockwise.operators.dedup import keep_last
from dockwise.operators.groups import join_totals
from dockwise.operators.ranking import top_n_per_group
from dockwise.runtime import reliable_checkpoint
from dockwise.transforms.stations import POLL_KEY, with_availability

# Grouping key that treats a live view as a single poll instead of one poll per network.
GLOBAL_POLL_KEY = ("snapshot_at",)


def get_live_readings(
    readings: DataFrame, stations: DataFrame, *columns: str
) -> DataFrame:
    """Return the given reading columns for known stations in each network's latest poll.

    Unlike the latest status mart, this excludes stations missing from that poll. The history is
    scanned once and reduced to one row per station before any shuffle or join.
    """
    projected = readings.select("station_id", *POLL_KEY, *columns)
    latest_readings = keep_last(projected, ["network", "station_id"], "snapshot_at")
    enriched = reliable_checkpoint(_join_station_locations(latest_readings, stations))
    latest_polls = enriched.groupBy("network").agg(
        F.max("snapshot_at").alias("snapshot_at")
    )
    return enriched.join(latest_polls, list(POLL_KEY), "left_semi")


def get_latest_poll_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return known stations' readings at the latest timestamp across all networks.

    The timestamp is collected first with a single-column scan. It is then pushed down as a literal
    filter, so the main scan skips the rest of the history.
    """

    def get_readings_at_max_timestamp(candidates: DataFrame) -> DataFrame:
        latest_micros = candidates.agg(unix_micros(F.max("snapshot_at"))).first()[0]
        latest_timestamp = timestamp_micros(lit(latest_micros).cast("bigint"))
        return _join_station_locations(
            readings.where(col("snapshot_at") == latest_timestamp), stations
        )

    view = reliable_checkpoint(get_readings_at_max_timestamp(readings))
    if view.isEmpty():
        last_seen = readings.groupBy("station_id").agg(
            F.max("snapshot_at").alias("snapshot_at")
        )
        view = get_readings_at_max_timestamp(
            last_seen.join(stations, "station_id", "left_semi")
        )
    return view


def _join_station_locations(readings: DataFrame, stations: DataFrame) -> DataFrame:
    locations = stations.select(
        "station_id", "city", "station_name", "latitude", "longitude"
    )
    return readings.join(locations, "station_id")


def select_map_points(live_readings: DataFrame) -> DataFrame:
    """Select the location and availability columns used to plot live stations on a map."""
    return with_availability(live_readings).select(
        "network",
        "station_id",
        "snapshot_at",
        "station_name",
        "latitude",
        "longitude",
        "available_bikes",
        "available_docks",
        "occupancy_pct",
        "availability_state",
    )


def compute_kpis(
    live_readings: DataFrame, poll_key: Sequence[str] = POLL_KEY
) -> DataFrame:
    """Count live stations, available bikes and empty stations per poll."""
    return live_readings.groupBy(*poll_key).agg(
        count("*").alias("live_stations"),
        F.sum("available_bikes").alias("bikes_available"),
        count_if(availability.no_bikes()).alias("empty_stations"),
    )


def with_kpi_labels(kpis: DataFrame) -> DataFrame:
    """Add formatted display labels for the KPIs."""
    return kpis.withColumns(
        {
            "stations_label": labels.format_thousands("live_stations"),
            "bikes_label": labels.format_thousands("bikes_available"),
            "empty_label": labels.format_thousands("empty_stations"),
            "snapshot_label": labels.format_utc_minute("snapshot_at"),
        }
    )


def get_low_availability_stations(
    live_readings: DataFrame,
    poll_key: Sequence[str] = POLL_KEY,
    size: int = LOW_AVAILABILITY_SIZE,
) -> DataFrame:
    """Return each poll's stations with the fewest bikes, in service or not, breaking ties by id."""
    state = availability.state().alias("availability_state")
    return top_n_per_group(
        live_readings, poll_key, ["available_bikes", "station_id"], size
    ).select(
        "network", "position", "station_id", "station_name", "available_bikes", state
    )


def predict_shortages(
    live_readings: DataFrame,
    weather: DataFrame,
    low_occupancy_pct: int = 20,
    hours_ahead: int = 3,
    rule: DemandRule = DEFAULT_RULE,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Return renting stations below `low_occupancy_pct` with above-baseline demand forecast.

    Peak demand within `hours_ahead` is computed once per city and poll, using an equi-join on
    hourly buckets.
    """
    bikes, capacity = (
        col(name).cast("bigint") for name in ("available_bikes", "capacity")
    )
    low_stations = live_readings.where(
        col("is_renting")
        & (capacity > 0)
        & (bikes * 100 < capacity * low_occupancy_pct)
    )

    polled_at = clock.to_local_time("snapshot_at", zone)
    observed_at = col("observed_at")
    first_slot = clock.wall_hours_since_epoch(polled_at)
    lookahead_slots = (
        low_stations.select("city", "snapshot_at")
        .distinct()
        .withColumn("slot", explode(sequence(first_slot, first_slot + hours_ahead)))
    )
    score = col("estimated_mobility_demand")
    high_demand_hours = (
        stage_weather(weather, rule)
        .where(score > rule.base)
        .withColumn("slot", clock.wall_hours_since_epoch(observed_at))
    )
    horizon = timestamp_add("HOUR", lit(hours_ahead), polled_at)
    peaks = (
        lookahead_slots.join(high_demand_hours, ["city", "slot"])
        .where((observed_at > polled_at) & (observed_at <= horizon))
        .groupBy("city", "snapshot_at")
        .agg(
            F.max(score).alias("peak_demand"),
            min_by(observed_at, struct(-score, observed_at)).alias("peak_at"),
        )
    )
    return join_totals(low_stations, peaks, ["city", "snapshot_at"]).select(
        "network",
        "station_id",
        "city",
        "snapshot_at",
        "available_bikes",
        "peak_demand",
        "peak_at",
    )
