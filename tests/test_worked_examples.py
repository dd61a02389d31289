"""Tests that compare query results on small inputs with hand-calculated values."""

import pytest

from dockwise.plans.queries import TRIAL_RUN_TIME
from dockwise.registry import QUERIES
from tests import builders
from tests.builders import (
    at,
    entry,
    forecast,
    poll,
    reading,
    station,
    station_record,
    values,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](
        spark, builders.write_data_dir(tmp_path, **tables)
    )


def make_hourly_readings(station_id: str, *counts: int, day: int = 0) -> list[dict]:
    return [
        reading(station_id, at(days=day, hours=hour), n)
        for hour, n in enumerate(counts)
    ]


def test_outage_recovery_accounts_for_censored_outages(run):
    # Outages: a ends after one poll, b is censored after one, c ends after two, and d is
    # censored after three.
    outages = {"a": (0, 5), "b": (0,), "c": (0, 0, 5), "d": (0, 0, 0)}
    readings = [
        row
        for name, counts in outages.items()
        for row in make_hourly_readings(name, *counts)
    ]
    curve_df = run(
        "outage_recovery", stations=list(map(station, outages)), station_status=readings
    )
    assert values(curve_df, "polls", "watched", "ended", "still_out_share") == [
        (1, 3, 1, pytest.approx(2 / 3)),
        (2, 2, 1, pytest.approx(1 / 3)),
        (3, 0, 0, pytest.approx(1 / 3)),
    ]


def test_lost_rentals_are_estimated_from_average_hourly_outflow(run):
    # The first hour has an outflow of 3 bikes and then 1, so an estimated 2 rentals are lost on
    # the third day. The second hour has no baseline because it never had bikes available.
    daily_counts = [(5, 2), (4, 3), (0, 0, 0)]
    readings = [
        row
        for day, bikes in enumerate(daily_counts)
        for row in make_hourly_readings("a", *bikes, day=day)
    ]
    assert values(run("lost_rentals", station_status=readings)) == [("a", 2, 1, 4, 2.0)]


def test_coerce_count_reports_each_correction_type(run):
    raw_counts = ["4", None, "5+", "3.7", "-1.5", "1e12"]
    records = [
        station_record(seq, available_bikes=text) for seq, text in enumerate(raw_counts)
    ]
    stats_df = run("coerce_count", station_records=records).where(
        "column_name = 'available_bikes'"
    )
    assert values(stats_df, "records", "missing", "junk", "cut", "negative") == [
        (6, 1, 2, 2, 1)
    ]


def test_source_time_fallback_counts_each_timestamp_source_once(run):
    entries = [
        entry("own", extra=builders.extra(last_updated=1759708800)),
        entry(
            "fallback",
            extra=builders.extra(last_updated=0),
            timestamp="2025-10-06T00:00:00Z",
        ),
        entry("unreadable fallback", timestamp="soon"),
        entry("missing"),
    ]
    stats_df = run("source_time_fallback", station_feeds=[poll(1, entries)] * 2)
    assert values(stats_df, "entries", "fallbacks", "missing", "unreadable") == [
        (4, 2, 1, 1)
    ]


def test_weather_coverage_includes_cities_without_forecasts(run):
    later = forecast(2, payload=builders.hourly_payload(["2025-10-07T09:00"]))
    documents = [
        forecast(1),
        forecast(1),
        later,
        forecast(3, None),
        forecast(4, city="Unlisted"),
    ]
    cities = [builders.city("Aville"), builders.city("Beeton")]
    coverage_df = run("weather_all_cities", weather_feeds=documents, cities=cities)
    columns = "city", "documents", "rejected", "string(first_hour)", "string(last_hour)"
    assert values(coverage_df, *columns) == [
        ("Aville", 3, 1, "2025-10-06 08:00:00", "2025-10-07 09:00:00"),
        ("Beeton", 0, 0, None, None),
    ]


def test_dimension_upsert_uses_first_record_per_station(run):
    records = [
        station_record(0, "a", capacity="20"),
        station_record(1, "a", capacity="30"),
    ]
    records += [
        station_record(2, "new"),
        station_record(3, "nameless", station_name=None),
    ]
    existing = [station("a"), station("absent")]
    dimension_df = run("station_dim_upsert", stations=existing, station_records=records)
    assert values(dimension_df, "station_id", "capacity", "updated_at") == [
        ("a", 20, TRIAL_RUN_TIME),
        ("absent", 10, at()),
        ("new", 10, TRIAL_RUN_TIME),
    ]


def test_live_view_returns_latest_poll_of_known_stations(run):
    readings = (
        make_hourly_readings("a", 1, 2)
        + make_hourly_readings("missed", 3)
        + make_hourly_readings("x", 4, 5, 6)
    )
    live_df = run(
        "live_view", stations=[station("a"), station("missed")], station_status=readings
    )
    assert values(live_df, "station_id", "available_bikes", "occupancy_pct") == [
        ("a", 2, 20)
    ]


def test_demand_score_is_sum_of_components(run):
    hours = [
        builders.weather_hour(rain=1.0),
        builders.weather_hour("2025-10-06T12:00", rain=9.0),
    ]
    columns = "hour", "commute_bonus", "rain_penalty", "estimated_mobility_demand"
    scores = values(run("demand_score", weather_hours=hours), *columns)
    assert scores == [(8, 20, 12, 108), (12, 0, 55, 45)]


def test_refresh_applies_only_newer_readings_and_updates_all_names(run):
    entries = [
        entry(f"s{number}", name="Renamed", free_bikes=7) for number in range(100)
    ]
    mart_df = run(
        "latest_status_refresh",
        stations=[station("s0"), station("s1")],
        station_status=[reading("s0", at(days=-1), 1), reading("s1", at(days=1), 2)],
        station_feeds=[poll(1, entries)],
    )
    actual = values(
        mart_df.where("station_id IN ('s0', 's1')"), "station_name", "available_bikes"
    )
    assert (mart_df.count(), actual) == (100, [("Renamed", 2), ("Renamed", 7)])


def test_ingested_readings_use_station_name_from_latest_accepted_poll(run):
    polls = [("Old", 100), ("New", 100), ("Rejected", 99)]
    records = [
        station_record(
            100 * hour + n, f"s{n}", station_name=name, snapshot_at=str(at(hours=hour))
        )
        for hour, (name, size) in enumerate(polls)
        for n in range(size)
    ]
    appended_df = run(
        "records_ingest", station_records=records, station_status=[reading("s0")]
    )
    assert values(appended_df.groupBy("station_name").count()) == [("New", 199)]


def test_feed_health_reflects_latest_polls(run):
    valid = [entry(f"s{number}") for number in range(100)]
    too_few = [entry()]
    landings = [
        ("broken", 9, too_few),
        ("broken", 9, []),
        ("failing", 9, too_few),
        ("failing", 8, too_few),
        ("failing", 7, valid),
        ("failing", 6, too_few),
        ("recovered", 6, valid),
        ("recovered", 6, too_few),
        ("silent", 5, valid),
    ]
    documents = [
        poll(landing_id, entries, source=source, extracted_at=at(hours=hour))
        for landing_id, (source, hour, entries) in enumerate(landings)
    ]
    assert values(run("feed_health", station_feeds=documents)) == [
        ("broken", 1, 1, None, 1, "empty", 0, "never_loaded"),
        ("failing", 4, 3, at(hours=7), 2, "too_few", 0, "failing"),
        ("recovered", 1, 0, at(hours=6), 0, None, 180, "ok"),
        ("silent", 1, 0, at(hours=5), 0, None, 240, "silent"),
    ]
