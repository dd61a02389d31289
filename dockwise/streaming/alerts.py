"""Raise one alert per run of consecutive empty readings, and clear it when bikes return.

Between batches, a state table holds each station's latest timestamp and a summary of its open run.
That run is prepended to the next batch, so the batch operators can detect runs that span batches.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    isnull,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from dockwise.functions.availability import no_bikes
from dockwise.functions.columns import clip_upper
from dockwise.operators.sequences import find_runs
from dockwise.runtime import cached
from dockwise.streaming.runner import is_batch_applied, start
from dockwise.warehouse.catalog import Warehouse
from dockwise.warehouse.quarantine import Quarantine
from dockwise.warehouse.table import TableSpec

EMPTY_ALERTS = TableSpec(
    "empty_alerts",
    {
        "station_id": "string",
        "empty_since": "timestamp",
        "alert_at": "timestamp",
        "cleared_at": "timestamp",
    },
    key=("station_id", "empty_since"),
    dated_by="empty_since",
    nullable=("cleared_at",),
)
OPEN_RUNS = TableSpec(
    "open_empty_runs",
    {
        "station_id": "string",
        "first_at": "timestamp",
        "last_at": "timestamp",
        "empty_readings": "bigint",
        "alert_at": "timestamp",
        "batch_id": "bigint",
    },
    key=("station_id",),
    nullable=("alert_at",),
)

_STATION_KEY = ["station_id"]


def start_empty_alerts(
    warehouse: Warehouse,
    readings: DataFrame,
    min_readings: int = 3,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Raise an alert when a station reaches `min_readings` consecutive empty readings.

    A station's readings must arrive in event-time order across batches. A reading at or before its
    last processed timestamp can no longer affect an alert and is quarantined as 'late'.
    """
    alerts = warehouse[EMPTY_ALERTS]
    state_table = warehouse[OPEN_RUNS]
    state_table.create()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        open_runs = state_table.read()
        if is_batch_applied(open_runs, batch_id):
            return
        with_last_seen = batch.join(
            open_runs.select(*_STATION_KEY, "last_at"), _STATION_KEY, "left"
        )
        reason = when(col("snapshot_at") <= col("last_at"), "late").alias("reason")
        with (
            cached(with_last_seen.select(*batch.columns, reason)) as flagged,
            cached(
                _find_alerting_and_latest_runs(
                    _prepend_open_runs(flagged, open_runs), min_readings
                )
            ) as runs,
        ):
            Quarantine(warehouse).take(EMPTY_ALERTS.name, flagged)
            alert_updates = runs.where("alert_at IS NOT NULL").withColumnsRenamed(
                {"first_at": "empty_since", "next_at": "cleared_at"}
            )
            # Write the state last: once it records this batch ID, a replay of the batch is skipped.
            alerts.upsert(alert_updates)
            state_table.upsert(
                runs.where("next_at IS NULL").withColumn("batch_id", lit(batch_id))
            )

    return start(readings, alerts, process_batch, every)


def _prepend_open_runs(flagged: DataFrame, open_runs: DataFrame) -> DataFrame:
    """Union the batch's on-time readings with synthetic rows for their stations' open runs.

    Only a run's start and alert timestamps matter, so the others are spaced a microsecond apart.
    """
    on_time = flagged.where("reason IS NULL")
    position = col("number")
    run_length = col("empty_readings")
    placeholder_time = timestamp_micros(unix_micros("first_at") + position - 1)
    event_time = coalesce(
        when(position == run_length, col("alert_at")), placeholder_time
    )
    synthetic_readings = (
        open_runs.where(run_length > 0)
        .join(on_time.select(*_STATION_KEY).distinct(), _STATION_KEY, "left_semi")
        .withColumn("number", explode(sequence(lit(1), run_length)))
        .select(*_STATION_KEY, event_time, lit(True))
    )
    readings = on_time.select(*_STATION_KEY, "snapshot_at", no_bikes())
    return readings.union(synthetic_readings).toDF(*_STATION_KEY, "at", "is_empty")


def _find_alerting_and_latest_runs(readings: DataFrame, min_readings: int) -> DataFrame:
    """Return alerting runs and each station's latest run, with counts capped at `min_readings`."""
    is_empty = col("value")
    should_alert = is_empty & (col("length") >= min_readings)
    run_filter = should_alert | isnull("next_at")
    return find_runs(
        readings, _STATION_KEY, "at", "is_empty", run_filter, first_times=min_readings
    ).withColumns(
        {
            "alert_at": when(should_alert, get("first_times", min_readings - 1)),
            "empty_readings": when(
                is_empty, clip_upper("length", min_readings)
            ).otherwise(0),
        }
    )
