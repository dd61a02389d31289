"""Tests that batch jobs give the same results when rerun, resumed, split or replayed."""

import json
from functools import partial
from pathlib import Path
from uuid import UUID

import pytest

from dockwise import schemas
from dockwise.config import GateLimits
from dockwise.errors import EmptyInputError, QualityError
from dockwise.plans import dashboard, marts
from dockwise.plans.etl import run_etl
from dockwise.plans.station_load import StationReport, load_stations, replay_archive
from dockwise.plans.weather_load import WeatherReport, load_weather
from dockwise.sources.landing import write_landing, read_landing
from dockwise.streaming.loads import run_incremental
from dockwise.warehouse.catalog import (
    PAYLOAD_ARCHIVE,
    RUN_AUDIT,
    SPECS,
    STATION_STATUS,
    STATIONS,
    WEATHER_HOURS,
    Warehouse,
)
from dockwise.warehouse.files import Folder
from dockwise.warehouse.quarantine import Quarantine
from tests import builders
from tests.builders import at, entry, forecast, poll, values

LIMITS = GateLimits(min_stations=2)
RUN_TIME = at(days=30)

POLLS = [
    poll(
        1,
        [entry("a", free_bikes=0, surprise={"kept": 1.50}), entry("b", empty_slots=0)],
    ),
    poll(2, [entry("a", free_bikes=9), entry("c")]),
    poll(3, [entry("a"), entry("x", free_bikes=-1)], extracted_at=at(hours=1)),
    poll(
        4,
        [entry("a", name="Renamed"), entry("b")],
        extracted_at=at(days=-20, microseconds=1),
    ),
]


def read_all_tables(warehouse: Warehouse) -> dict[str, list]:
    specs = (PAYLOAD_ARCHIVE, STATIONS, STATION_STATUS, RUN_AUDIT)
    rejected = {"quarantine": values(Quarantine(warehouse).read())}
    return {spec.name: values(warehouse[spec].read()) for spec in specs} | rejected


@pytest.fixture(scope="module")
def polls(spark):
    return spark.createDataFrame(
        builders.arrow_table("station_feeds", POLLS + POLLS[:1])
    )


@pytest.fixture(scope="module")
def loaded(spark, polls):
    warehouse = Warehouse.in_scratch(spark)
    report = load_stations(warehouse, polls, RUN_TIME, LIMITS)
    assert report == StationReport(4, 1, 6, 1, 1, 2500, ["2025-09-16", "2025-10-06"])
    assert report.avg_occupancy_pct == 41.7
    return warehouse


@pytest.fixture
def landed(table, tmp_path):
    """Return a helper that writes feeds to the landing zone and returns `run_etl` arguments."""

    def write_feeds(forecasts: list[dict], polls: list[dict]) -> tuple:
        write_landing(table("weather_feeds", forecasts), str(tmp_path / "weather"))
        write_landing(table("station_feeds", polls), str(tmp_path / "stations"))
        cities = table("cities", [builders.city()])
        return (
            str(tmp_path / "weather"),
            str(tmp_path / "stations"),
            cities,
            RUN_TIME,
            LIMITS,
        )

    return write_feeds


def test_history_keeps_first_reading_and_dimension_keeps_latest_name(loaded):
    history = loaded[STATION_STATUS].read().where("station_id = 'a'")
    late_poll_at = POLLS[3]["extracted_at"]
    assert values(history, "snapshot_at", "available_bikes") == [
        (late_poll_at, 4),
        (at(), 0),
    ]
    assert values(loaded[STATIONS].read(), "station_name") == [
        "Renamed",
        "Station b",
        "Station c",
    ]


def test_payloads_are_archived_unchanged(loaded):
    archived = values(loaded[PAYLOAD_ARCHIVE].read(), "landing_id", "payload")
    assert archived == [(1, POLLS[0]["payload"]), (4, POLLS[3]["payload"])]


def test_rejected_poll_is_quarantined_and_audited(loaded):
    [(reason, record)] = values(Quarantine(loaded).read(), "reason", "record")
    assert (reason, json.loads(record)["payload"]) == ("negative", POLLS[2]["payload"])

    audit = loaded[RUN_AUDIT].read()
    assert values(audit.where("status = 'failed'"), "landing_id", "completed_at") == [
        (3, RUN_TIME)
    ]
    assert len({UUID(run_id) for run_id in values(audit, "run_id")}) == 4
    summary = {
        "stations": 2,
        "empty_stations": 1,
        "full_stations": 1,
        "avg_occupancy_pct": 20,
    }
    assert json.loads(*values(audit.where("landing_id = 1"), "details")) == summary


def test_split_and_repeated_loads_match_single_batch_load(table, warehouse, loaded):
    for document in POLLS + POLLS[:1]:
        load_stations(warehouse, table("station_feeds", [document]), RUN_TIME, LIMITS)
    assert read_all_tables(warehouse) == read_all_tables(loaded)


@pytest.mark.parametrize(
    "stop_at", ["payload_archive", "stations", "station_status", "run_audit"]
)
def test_load_resumes_after_write_failure(
    polls, warehouse, loaded, monkeypatch, stop_at
):
    original_create = Folder.create

    def create_or_fail(folder, *args):
        if folder.path.endswith(f"/{stop_at}"):
            raise ConnectionError
        return original_create(folder, *args)

    warehouse.create()
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "create", create_or_fail)
        load_stations(warehouse, polls, RUN_TIME, LIMITS)
    history = warehouse[STATION_STATUS].read()
    stations = warehouse[STATIONS].read()
    assert history.join(stations, "station_id", "left_anti").isEmpty()

    load_stations(warehouse, polls, RUN_TIME, LIMITS)
    assert read_all_tables(warehouse) == read_all_tables(loaded)


def test_duplicate_and_incomplete_polls_preserve_existing_readings(table, warehouse):
    warehouse.copy_in(
        stations=table(
            "stations", [builders.station(name, network="old") for name in "az"]
        ),
        station_status=table("station_status", [builders.reading("a", bikes=7)]),
    )
    invalid = [
        poll(2, extracted_at=None),
        poll(3, payload=None),
        poll(4, [entry(None), entry("z")]),
    ]
    documents = table(
        "station_feeds", [poll(1), poll(1), poll(None), poll(5, []), *invalid]
    )
    assert load_stations(warehouse, documents, RUN_TIME, LIMITS).rejected == 5
    history = warehouse[STATION_STATUS].read()
    stations = warehouse[STATIONS].read()
    assert values(history, "station_id", "available_bikes") == [("a", 7), ("b", 4)]
    assert values(stations, "station_id", "network") == [
        ("a", "net"),
        ("b", "net"),
        ("z", "old"),
    ]


def test_staleness_is_relative_to_poll_time(table, warehouse):
    def make_entries(time: str) -> list[dict]:
        return [entry("a", timestamp=f"2025-10-05T{time}:00Z"), entry("b")]

    documents = [
        poll(1, make_entries("21:00")),
        poll(2, make_entries("20:59")),
        poll(3),
    ]
    load_stations(
        warehouse, table("station_feeds", documents), limits=GateLimits(2, 180)
    )
    reasons = values(warehouse[RUN_AUDIT].read(), "landing_id", "reason")
    assert reasons == [(1, None), (2, "stale"), (3, None)]


def test_replay_rebuilds_history_from_archived_polls(warehouse, loaded):
    for _ in range(2):
        report = replay_archive(
            warehouse, loaded[PAYLOAD_ARCHIVE].read(), limits=LIMITS
        )
    assert (report.documents, report.rejected) == (2, 0)
    expected = loaded[STATION_STATUS].read().where("station_id != 'c'")
    assert values(warehouse[STATION_STATUS].read()) == values(expected)
    assert replay_archive(warehouse, loaded[PAYLOAD_ARCHIVE].read()).rejected == 2


def test_reloading_old_batch_preserves_last_landed_forecast(table, warehouse):
    cities = table("cities", [builders.city()])
    first = table(
        "weather_feeds", [forecast(1, 1.0), forecast(2, 2.0, city="Unlisted")]
    )
    second = table(
        "weather_feeds", [forecast(3, 3.0, extracted_at=at(days=-1)), forecast(4, None)]
    )
    reports = [
        load_weather(warehouse, batch, cities) for batch in (first, second, first)
    ]
    expected_counts = [(1, 0, 1), (2, 1, 1), (1, 0, 1)]
    assert reports == [
        WeatherReport(*counts, days=["2025-10-06"]) for counts in expected_counts
    ]
    assert values(warehouse[WEATHER_HOURS].read(), "precipitation_mm") == [3.0]
    assert values(Quarantine(warehouse).read(), "reason") == ["bad_value"]


def test_landing_round_trip_is_lossless(spark, awkward_dir, tmp_path):
    documents = spark.read.parquet(f"{awkward_dir}/station_feeds.parquet")
    write_landing(documents, str(tmp_path))
    assert values(read_landing(spark, str(tmp_path), schemas.STATION_FEEDS)) == values(
        documents
    )


def test_corrupt_records_are_quarantined(warehouse, landed):
    etl_args = landed([forecast(1)], POLLS[:1])
    for landing_dir in etl_args[:2]:
        # Synthetic corrupt records: one truncated line and one with no envelope fields.
        Path(landing_dir, "damaged.json").write_text(
            '{"landing_id": 9, "ci\n{"payload": "{}"}\n'
        )
    assert run_etl(warehouse, *etl_args).rows_loaded == 3
    assert values(Quarantine(warehouse).read(), "reason") == ["bad_envelope"] * 4


@pytest.mark.parametrize(
    ("documents", "error"), [(POLLS, QualityError), ([], EmptyInputError)]
)
def test_weather_stays_committed_when_station_load_fails(
    warehouse, landed, documents, error
):
    with pytest.raises(error):
        run_etl(warehouse, *landed([forecast(1)], documents), strict=True)
    non_empty_tables = warehouse.inventory().where(
        "row_count > 0 AND table_name != 'run_audit'"
    )
    assert values(non_empty_tables, "table_name") == ["weather_hours"]
    expected_audit = [(3, "failed")] if documents else []
    assert values(warehouse[RUN_AUDIT].read(), "landing_id", "status") == expected_audit


def test_missing_landing_directory_raises_empty_input_error(spark, tmp_path):
    with pytest.raises(EmptyInputError, match="nowhere"):
        read_landing(spark, str(tmp_path / "nowhere"), schemas.WEATHER_FEEDS)


def test_marts_are_overwritten_only_when_source_is_valid(spark, table, warehouse):
    readings = table("station_status", [builders.reading()])
    stations = table("stations", [builders.station()])

    def build_for_city(city):
        weather = table("weather_hours", [builders.weather_hour(city=city)])
        marts.build_marts(warehouse, weather, readings, stations)

    build_for_city("Aville")
    build_for_city("Beeton")
    with pytest.raises(QualityError, match="not null"):
        build_for_city(None)
    assert values(warehouse[marts.CITY_DAILY_DEMAND].read(), "city") == ["Beeton"]
    assert values(spark.sql("SELECT city FROM stg_weather")) == ["Beeton"]


def test_dashboard_shows_only_latest_poll_of_known_stations(table, warehouse):
    ids = [f"s{i:02d}" for i in range(20)]
    readings = [
        builders.reading(name, at(hours=1), bikes=int(name < "s18")) for name in ids
    ]
    readings += [
        builders.reading("missed", bikes=0),
        builders.reading("unknown", at(hours=2)),
    ]
    weather_rows = [
        builders.weather_hour(f"2025-10-06T{hour}:00") for hour in ("10", "06", "08")
    ]
    summary = dashboard.refresh_dashboard(
        warehouse,
        table("weather_hours", weather_rows),
        table("station_status", readings),
        table("stations", map(builders.station, [*ids, "missed"])),
        city="Aville",
    )
    assert values(summary, "stations_label", "empty_label", "forecast_hours") == [
        ("20", "2", 3)
    ]
    assert values(warehouse[dashboard.MAP_POINTS].read(), "station_id") == ids
    fewest_bikes = warehouse[dashboard.FEWEST_BIKES].read().collect()
    assert [row.station_id for row in fewest_bikes] == ids[18:] + ids[:13]
    demand_series = warehouse[dashboard.DEMAND_SERIES].read().collect()
    assert [row.observed_at.hour for row in demand_series] == [6, 8, 10]


def test_dashboard_reads_only_latest_day_unless_it_has_no_known_station(
    table, warehouse
):
    def load_and_count_recent(*readings: dict) -> int:
        warehouse.copy_in(station_status=table("station_status", readings))
        return dashboard.read_recent_readings(warehouse).count()

    warehouse.copy_in(stations=table("stations", [builders.station("a")]))
    assert (
        load_and_count_recent(builders.reading("a"), builders.reading("a", at(days=1)))
        == 1
    )
    assert load_and_count_recent(builders.reading("unknown", at(days=2))) == 3


def test_21_mb_poll_is_loaded_and_audited(warehouse, landed):
    large_poll = poll(1, [entry(name, remarks="x" * 10_500_000) for name in "ab"])
    assert (
        run_etl(warehouse, *landed([forecast(1)], [large_poll])).stations.rows_loaded
        == 2
    )
    assert values(warehouse[RUN_AUDIT].read(), "landing_id", "status") == [
        (1, "success")
    ]


def test_valid_json_over_spark_limit_is_rejected_as_too_large(table, warehouse):
    oversized_poll = poll(1, [entry("a", remarks="x" * 20_000_001), entry("b")])
    load_stations(warehouse, table("station_feeds", [oversized_poll]), RUN_TIME, LIMITS)
    assert values(warehouse[RUN_AUDIT].read(), "reason") == ["too_large"]


def test_completed_at_is_set_after_last_data_write(polls, warehouse):
    load_stations(warehouse, polls, limits=LIMITS)
    [version_file] = Path(warehouse.root, "station_status/_versions").glob(
        "[0-9]*.json"
    )
    completed_at = min(values(warehouse[RUN_AUDIT].read(), "completed_at"))
    assert completed_at.timestamp() >= version_file.stat().st_mtime


def test_reported_occupancy_avoids_intermediate_rounding(table, warehouse):
    def make_entries(*bikes: int) -> list[dict]:
        extra_fields = builders.extra(slots=1000)
        return [
            entry(name, free_bikes=n, extra=extra_fields)
            for name, n in zip("abcd", bikes)
        ]

    # Per-poll means of 0.05% and 0.075% round to 0.0 and 0.1; the overall mean is 0.0625%.
    documents = [poll(1, make_entries(0, 0, 1, 1)), poll(2, make_entries(0, 1, 1, 1))]
    report = load_stations(
        warehouse, table("station_feeds", documents), RUN_TIME, LIMITS
    )
    assert report.avg_occupancy_pct == 0.1


def test_poll_rewrites_only_affected_dimension_partitions(table, warehouse):
    existing_stations = [
        builders.station(f"s{i}", network=f"net {i}") for i in range(40)
    ]
    warehouse.copy_in(stations=table("stations", existing_stations))
    files_before = set(warehouse[STATIONS].read().inputFiles())
    network_change_poll = poll(1, [entry("s1"), entry("s2")], network="net 1")
    load_stations(
        warehouse, table("station_feeds", [network_change_poll]), RUN_TIME, LIMITS
    )

    stations = warehouse[STATIONS].read()
    assert len(files_before - set(stations.inputFiles())) <= 2 < len(files_before)
    assert stations.count() == 40
    assert values(stations.where("network = 'net 1'"), "station_id") == ["s1", "s2"]


def test_incremental_run_loads_and_timestamps_only_new_data(warehouse, landed):
    *landing_dirs, cities, _, _ = landed([forecast(1)], POLLS[:1])
    run = partial(
        run_incremental, warehouse, *landing_dirs, cities, limits=LIMITS, max_files=1
    )
    assert run(at(days=1)).rows_loaded == 3

    for document in POLLS[1:3]:
        landed([], [document])
    second_report = run(at(days=2))
    assert second_report.weather == WeatherReport()
    assert (second_report.stations.documents, second_report.rows_loaded) == (2, 2)
    expected_timestamps = [("a", at(days=2)), ("b", at(days=1)), ("c", at(days=2))]
    assert (
        values(warehouse[STATIONS].read(), "station_id", "updated_at")
        == expected_timestamps
    )

    versions = [warehouse[spec].version() for spec in SPECS.values()]
    assert run(at(days=3)).stations == StationReport()
    assert versions == [warehouse[spec].version() for spec in SPECS.values()]


def test_fill_value_affects_only_its_own_daily_precipitation_total(table, warehouse):
    rain_by_city = {"Aville": 1.0, "Beeton": 1e30, "Ceeburg": 9.97e36}
    rows = [
        builders.weather_hour(rain=rain, city=city)
        for city, rain in rain_by_city.items()
    ]
    rows += [
        builders.weather_hour("2025-10-06T09:00", 0.25, city=city)
        for city in rain_by_city
    ]
    marts.build_daily_demand(warehouse, table("weather_hours", rows))
    totals = values(
        warehouse[marts.CITY_DAILY_DEMAND].read(), "city", "precipitation_mm"
    )
    assert totals == [("Aville", 1.3), ("Beeton", 1e30), ("Ceeburg", None)]
