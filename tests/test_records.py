"""Tests for flat record type casting, quarantine, quality gates and constraint checks."""

import json

import pytest

from dockwise.config import GateLimits
from dockwise.errors import QualityError
from dockwise.plans import records
from dockwise.quality import gates
from dockwise.quality import queries as checks
from dockwise.transforms.stations import typed_readings
from dockwise.warehouse.catalog import (
    STATION_STATUS,
    STATIONS,
    WEATHER_HOURS,
    Warehouse,
)
from dockwise.warehouse.quarantine import Quarantine
from tests import builders
from tests.builders import station_record, values, weather_record


@pytest.fixture
def quarantine(warehouse):
    return Quarantine(warehouse)


@pytest.fixture
def polled(table):
    """Return a factory for one poll's typed readings, with overrides applied to the first row."""

    def build(num_stations: int, **overrides):
        other_rows = [
            station_record(seq, f"s{seq}", source_updated_at=None)
            for seq in range(1, num_stations)
        ]
        return typed_readings(
            table("station_records", [station_record(0) | overrides, *other_rows])
        )

    return build


def test_weather_deduplication_keeps_last_ingested_record_even_if_extracted_earlier(
    table, quarantine
):
    rows = [
        weather_record(0, 0.0),
        weather_record(1, 1.0, extracted_at="2025-10-01T00:00:00Z"),
    ]
    hourly_df = records.transform_weather(table("weather_records", rows), quarantine)
    derived = values(hourly_df, "is_rainy", "estimated_mobility_demand", "day_of_week")
    assert derived == [(True, 108, "Monday")]


def test_empty_weather_input_raises(table, quarantine):
    with pytest.raises(ValueError, match="No weather"):
        records.transform_weather(table("weather_records", []), quarantine)


def test_station_records_split_into_dimension_and_readings(table, quarantine):
    rows = [
        station_record(0, available_bikes="0"),
        station_record(1, station_name="Later"),
    ]
    batch_df = table("station_records", rows)
    assert values(records.transform_dimension(batch_df), "station_name") == [
        "Station a"
    ]
    readings_df = records.transform_readings(batch_df, quarantine)
    assert values(readings_df, "ingest_seq", "availability_state") == [
        (0, "empty"),
        (1, "healthy"),
    ]


def test_flatten_quarantines_and_logs_malformed_documents(table, quarantine, caplog):
    uneven_payload = builders.hourly_payload(["2025-10-06T08:00"], weather_code=[])
    forecasts_df = table(
        "weather_feeds",
        [builders.forecast(1), builders.forecast(2, payload=uneven_payload)],
    )
    polls_df = table(
        "station_feeds", [builders.poll(3), builders.poll(4, [builders.entry(None)])]
    )
    cities_df = table("cities", [builders.city()])

    assert records.flatten_forecasts(forecasts_df, cities_df, quarantine).count() == 1
    assert records.flatten_polls(polls_df, quarantine).count() == 2
    quarantined = values(quarantine.read(), "reason", "record")
    assert [reason for reason, _ in quarantined] == ["missing_field", "uneven"]
    assert json.loads(quarantined[1][1])["payload"] == uneven_payload
    assert f"{quarantine.warehouse.root}/quarantine/weather_feeds" in caplog.text


def test_duplicate_json_key_uses_last_value(table, quarantine):
    poll = builders.poll(1)
    poll["payload"] = poll["payload"].replace(
        '"free_bikes": 4', '"free_bikes": 4, "free_bikes": 5'
    )
    flattened_df = records.flatten_polls(table("station_feeds", [poll]), quarantine)
    assert values(flattened_df, "available_bikes") == ["5", "5"]


def test_null_measure_is_rejected_without_fallback_to_earlier_record(
    table, warehouse, quarantine
):
    rows = [
        weather_record(0),
        weather_record(1, None),
        weather_record(2, observed_at="soon"),
    ]
    rows.append(weather_record(3, city="Beeton"))
    result = records.upsert_weather_records(warehouse, table("weather_records", rows))
    assert result.offered == 2
    assert values(warehouse[WEATHER_HOURS].read(), "city") == ["Beeton"]
    assert values(quarantine.read(), "reason") == ["bad_observed_at", "null_measure"]


def test_strict_upsert_fails_before_writing(table, warehouse):
    batch_df = table(
        "weather_records", [weather_record(0, None), weather_record(1, city="Beeton")]
    )
    with pytest.raises(QualityError, match="null_measure"):
        records.upsert_weather_records(warehouse, batch_df, strict=True)
    assert not warehouse[WEATHER_HOURS].exists()


def test_append_is_idempotent_and_reports_same_offered_count(
    table, warehouse, quarantine
):
    rows = [
        station_record(0),
        station_record(1, snapshot_at="2025-10-06T02:00:00+02:00"),
    ]
    rows += [station_record(2, None), station_record(3, snapshot_at="pending")]
    batch_df = table("station_records", rows)
    results = [records.append_station_records(warehouse, batch_df) for _ in range(2)]
    assert [(result.offered, result.changes.count()) for result in results] == [
        (2, 1),
        (2, 0),
    ]
    assert warehouse[STATION_STATUS].read().count() == 1
    assert values(quarantine.read(), "reason") == ["bad_snapshot_at", "no_station_id"]


def test_batch_and_incremental_loads_produce_same_station_dimension(spark, table):
    updates = {
        "snapshot_at": "2025-10-06T01:00:00Z",
        "station_name": "New",
        "capacity": "30",
    }
    polls = [station_record(0, station_name="Old"), station_record(1, **updates)]
    for batches in ([polls], [polls[:1], polls[1:]]):
        warehouse = Warehouse.in_scratch(spark)
        for batch in batches:
            batch_df = table("station_records", batch)
            records.load_station_records(warehouse, batch_df, limits=GateLimits(1))
        assert values(warehouse[STATIONS].read(), "station_name", "capacity") == [
            ("New", 30)
        ]


def test_rejected_record_is_quarantined_with_raw_values(table, warehouse, quarantine):
    batch_df = table("station_records", [station_record(0, available_bikes="5+")])
    records.load_station_records(warehouse, batch_df)
    [(reason, record)] = values(quarantine.read(), "reason", "record")
    assert (reason, json.loads(record)["available_bikes"]) == ("too_few", "5+")


def test_minimum_station_count_is_inclusive(polled):
    assert values(gates.poll_verdicts(polled(100), strict=True), "verdict") == ["ok"]
    with pytest.raises(ValueError, match="Expected at least 100 stations, found 99"):
        gates.poll_verdicts(polled(99), strict=True)


@pytest.mark.parametrize(
    ("changes", "gate"),
    [
        ({"station_id": "s1", "available_docks": "-1"}, "negative"),
        ({"station_id": "s1"}, "duplicate"),
        ({"source_updated_at": "2025-10-05T00:00:00Z"}, "stale"),
    ],
)
def test_strict_mode_reports_first_failed_gate(polled, changes, gate):
    with pytest.raises(QualityError, match=f"broke the gate '{gate}'"):
        gates.poll_verdicts(polled(2, **changes), GateLimits(2, 180), strict=True)


def test_poll_freshness(polled):
    at_limit_df = polled(2, source_updated_at="2025-10-05T21:00:00Z")
    stale_df = polled(2, source_updated_at="2025-10-05T20:59:00Z")
    assert values(gates.poll_freshness(at_limit_df, 180), "passed") == [True]
    assert values(gates.poll_freshness(stale_df, 0, strict=True), "passed") == [True]
    assert values(
        gates.poll_freshness(polled(2, source_updated_at=None), 180), "passed"
    ) == [True]
    with pytest.raises(QualityError, match="181.0 minutes old"):
        gates.poll_freshness(stale_df, 180, strict=True)


@pytest.mark.parametrize(
    ("check", "harmless", "faulty"),
    [
        (
            checks.check_not_null,
            {"station_records": [station_record(0, "")]},
            {"weather_records": [weather_record(0, float("nan"))]},
        ),
        (
            checks.check_primary_key,
            {"station_records": [station_record(0), station_record(1)]},
            {"stations": [builders.station()] * 2},
        ),
        (
            checks.check_foreign_key,
            {"station_records": [station_record(0)]},
            {"station_status": [builders.reading()]},
        ),
        (
            checks.gate_payload_shape,
            {"station_feeds": [builders.poll(1)]},
            {"station_feeds": [builders.poll(1, [])]},
        ),
    ],
)
def test_strict_checks_fail_only_on_invalid_data(
    spark, tmp_path, check, harmless, faulty
):
    check(
        spark, builders.write_data_dir(tmp_path / "harmless", **harmless), strict=True
    )
    with pytest.raises(QualityError):
        check(
            spark, builders.write_data_dir(tmp_path / "faulty", **faulty), strict=True
        )
