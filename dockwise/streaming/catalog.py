"""Registry of streaming jobs over readings and flat records, keyed by target table name."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql.streaming import StreamingQuery

from dockwise.plans.marts import STATION_LATEST_STATUS
from dockwise.streaming import aggregates, alerts
from dockwise.warehouse.table import TableSpec


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that maintains the target table `keeps`.

    `start` takes a warehouse and a stream with the schema of the source table `reads`. If
    `looks_up` is set, it also takes the directory of the station and forecast lookup tables.
    """

    keeps: TableSpec
    start: Callable[..., StreamingQuery]
    reads: str
    looks_up: bool = False


_JOBS = (
    StreamJob(
        STATION_LATEST_STATUS,
        aggregates.start_latest_status,
        "station_status",
        looks_up=True,
    ),
    StreamJob(
        aggregates.NETWORK_HOURLY, aggregates.start_network_hourly, "station_status"
    ),
    StreamJob(
        aggregates.WEATHER_AVAILABILITY,
        aggregates.start_weather_availability,
        "station_status",
        looks_up=True,
    ),
    StreamJob(alerts.EMPTY_ALERTS, alerts.start_empty_alerts, "station_status"),
    StreamJob(
        aggregates.LIVE_DAILY_DEMAND, aggregates.start_daily_demand, "weather_records"
    ),
    StreamJob(aggregates.POLL_VERDICTS, aggregates.start_poll_gates, "station_records"),
)

STREAMS = {job.keeps.name: job for job in _JOBS}
