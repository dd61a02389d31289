"""Test that streaming results match batch results regardless of batching, order or restarts."""

from datetime import timedelta
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dockwise import schemas, sqlspec
from dockwise.config import GateLimits
from dockwise.plans.marts import STATION_LATEST_STATUS
from dockwise.plans.queries import TRIAL_RUN_TIME
from dockwise.sources.landing import write_landing, read_landing_stream
from dockwise.sources.tables import read_table, trial_warehouse
from dockwise.streaming import aggregates, alerts, loads, runner
from dockwise.warehouse.catalog import (
    PAYLOAD_ARCHIVE,
    RUN_AUDIT,
    STATION_STATUS,
    STATION_TABLES,
    STATIONS,
)
from dockwise.warehouse.quarantine import Quarantine
from tests import builders
from tests.builders import at, values
from tests.compare import assert_tables_equal, connect

# Maps each streaming output table to the reference query that defines its expected contents.
REFERENCE_QUERIES = {
    "station_latest_status": "stream_latest_status",
    "network_hourly": "stream_network_hourly",
    "weather_availability": "stream_weather_availability",
    "empty_alerts": "stream_empty_alerts",
    "live_daily_demand": "stream_city_daily_demand",
    "poll_verdicts": "stream_poll_gates",
}


def assert_matches_reference_sql(table, data_dir: str, query_name: str) -> None:
    """Assert that a table matches the reference SQL result on their common columns."""
    expected = connect(data_dir).sql(sqlspec.statement(query_name)).to_arrow_table()
    common_columns = [
        column for column in expected.column_names if column in table.spec.schema
    ]
    assert_tables_equal(
        table.read().select(*common_columns), expected.select(common_columns)
    )


@pytest.fixture
def run_despite_a_crash(monkeypatch):
    """Yield a stream runner that fails the second batch once after writing, forcing a replay."""
    failed_batch_ids = []

    def start_with_failure(stream_df, table, process_batch, *options):
        def process_and_fail_once(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1 and not failed_batch_ids:
                failed_batch_ids.append(batch_id)
                raise ConnectionError("lost the cluster")

        return runner.start(stream_df, table, process_and_fail_once, *options)

    def run_with_restart(start_stream) -> None:
        try:
            start_stream().awaitTermination()
        except StreamingQueryException as error:
            assert "lost the cluster" in str(error)
            start_stream().awaitTermination()

    for module in (aggregates, alerts, loads):
        monkeypatch.setattr(module, "start", start_with_failure)
    yield run_with_restart
    assert failed_batch_ids


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def deliver(spark, inbox):
    """Return a helper that writes a Parquet file to `inbox` and reads the directory as a stream."""

    def write_batch(table_name: str, rows: list[dict]):
        path = inbox / f"{len(list(inbox.iterdir()))}.parquet"
        pq.write_table(builders.arrow_table(table_name, rows), path)
        return runner.read_parquet_stream(
            spark, str(inbox), schemas.BY_NAME[table_name]
        )

    return write_batch


def test_station_load_matches_reference_sql_after_crash_and_duplicate_batch(
    spark, awkward_dir, inbox, run_despite_a_crash
):
    warehouse = trial_warehouse(spark, awkward_dir, *STATION_TABLES)
    feeds_df = read_table(spark, awkward_dir, "station_feeds")
    stream_df = read_landing_stream(spark, str(inbox), schemas.STATION_FEEDS)
    start_stream = partial(
        loads.start_station_load, warehouse, stream_df, run_time=TRIAL_RUN_TIME
    )
    for predicate in (
        "landing_id < 6000000",
        "landing_id >= 6000000",
        "landing_id < 6000000",
    ):
        write_landing(feeds_df.where(predicate), str(inbox))
        run_despite_a_crash(start_stream)

    assert_matches_reference_sql(
        warehouse[STATION_STATUS], awkward_dir, "station_status_load"
    )
    assert_matches_reference_sql(
        warehouse[STATIONS], awkward_dir, "station_dimension_load"
    )
    assert_matches_reference_sql(
        warehouse[PAYLOAD_ARCHIVE], awkward_dir, "raw_payload_archive"
    )
    assert_matches_reference_sql(warehouse[RUN_AUDIT], awkward_dir, "run_audit")

    idle_query = start_stream()
    idle_query.awaitTermination()
    assert sum(progress["numInputRows"] for progress in idle_query.recentProgress) == 0


def test_hourly_aggregation_is_stateless_and_rewrites_only_affected_day(
    warehouse, deliver
):
    def load_day_and_list_files(day: int) -> set[str]:
        readings = [
            builders.reading("a", at(days=day, hours=hour)) for hour in range(24)
        ]
        query = aggregates.start_network_hourly(
            warehouse, deliver("station_status", readings)
        )
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
        return set(warehouse[aggregates.NETWORK_HOURLY].read().inputFiles())

    files_before = load_day_and_list_files(0)
    files_after = load_day_and_list_files(1)
    assert (len(files_before), len(files_after - files_before)) == (
        1,
        1,
    ) and files_before < files_after


def test_running_streams_pick_up_new_stations_and_forecasts(table, warehouse, deliver):
    def add_inputs(station_id: str, hours: int, precipitation_mm: float):
        forecast = builders.weather_hour(
            f"2025-10-06T0{hours + 2}:00", precipitation_mm
        )
        warehouse.copy_in(
            stations=table("stations", [builders.station(station_id)]),
            weather_hours=table("weather_hours", [forecast]),
        )
        readings = [builders.reading(name, at(hours=hours)) for name in ("a", "new")]
        return deliver("station_status", readings)

    stream_df = add_inputs("a", hours=0, precipitation_mm=0.0)
    start_functions = (
        aggregates.start_weather_availability,
        aggregates.start_latest_status,
    )
    active_queries = [
        start(warehouse, stream_df, warehouse.root, timedelta(seconds=1))
        for start in start_functions
    ]
    try:
        for query in active_queries:
            query.processAllAvailable()
        add_inputs("new", hours=1, precipitation_mm=2.0)
        for query in active_queries:
            query.processAllAvailable()
    finally:
        for query in active_queries:
            query.stop()
    availability_df = warehouse[aggregates.WEATHER_AVAILABILITY].read()
    assert values(availability_df, "weather", "readings") == [("dry", 1), ("rainy", 2)]
    assert values(warehouse[STATION_LATEST_STATUS].read(), "station_id") == ["a", "new"]
    assert values(Quarantine(warehouse).read(), "reason") == ["orphan"]


def test_poll_gates_evaluate_rows_across_micro_batches(warehouse, deliver):
    def run_batch(*station_ids: str | None) -> list:
        stream_df = deliver(
            "station_records",
            [builders.station_record(0, station_id) for station_id in station_ids],
        )
        aggregates.start_poll_gates(
            warehouse, stream_df, GateLimits(3)
        ).awaitTermination()
        verdicts_df = warehouse[aggregates.POLL_VERDICTS].read()
        return values(verdicts_df, "row_count", "duplicate_rows", "verdict")

    assert run_batch("a", None) == [(2, 0, "too_few")]
    assert run_batch("b") == [(3, 0, "ok")]
    assert run_batch("a", None, "c", "c") == [(7, 3, "duplicate")]


def test_alert_is_written_in_triggering_micro_batch(warehouse, deliver):
    def run_batch(*polls: tuple[int, int]) -> list:
        rows = [builders.reading("a", at(hours=hour), bikes) for hour, bikes in polls]
        alerts.start_empty_alerts(
            warehouse, deliver("station_status", rows)
        ).awaitTermination()
        return values(warehouse[alerts.EMPTY_ALERTS].read().drop("station_id"))

    alert_times = (at(hours=1), at(hours=50))
    assert run_batch((0, 1), (1, 0), (2, 0)) == []
    assert run_batch((50, 0), (51, 0)) == [(*alert_times, None)]
    assert run_batch((52, 0)) == [(*alert_times, None)]
    assert run_batch((53, 2), (54, 0)) == [(*alert_times, at(hours=53))]
    assert run_batch((30, 5)) == [(*alert_times, at(hours=53))]
    assert values(Quarantine(warehouse).read(), "reason") == ["late"]


def test_update_with_null_precipitation_removes_day_from_mart(warehouse, deliver):
    def run_batch(record: dict) -> list:
        stream_df = deliver("weather_records", [record])
        aggregates.start_daily_demand(warehouse, stream_df).awaitTermination()
        return values(
            warehouse[aggregates.LIVE_DAILY_DEMAND].read(), "precipitation_mm"
        )

    assert run_batch(builders.weather_record(0, 9.97e36)) == [None]
    assert run_batch(builders.weather_record(1, 2.0)) == [2.0]
    assert run_batch(builders.weather_record(2, None)) == []
    assert run_batch(builders.weather_record(3, 1.0, extracted_at="pending")) == []
    assert values(Quarantine(warehouse).read(), "reason") == ["bad_extracted_at"]
