"""Example-based tests for the row-level column functions."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, parse_json, struct

from dockwise.analytics.marts import get_demand_series
from dockwise.config import DemandRule
from dockwise.functions import (
    availability,
    clock,
    demand,
    geo,
    labels,
    parsing,
    variants,
)
from tests.builders import weather_hour


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark, settings):
    """Return a helper that checks an expression against (*inputs, expected) cases."""
    settings({"spark.sql.ansi.enabled": request.param})

    def assert_cases(expression: Column, schema: str, cases: list[tuple]) -> None:
        input_df = spark.createDataFrame(
            [case[:-1] for case in cases], schema
        ).coalesce(1)
        results = (
            input_df.select(expression.alias("result")).toArrow()["result"].to_pylist()
        )
        assert [
            (*case[:-1], result) for case, result in zip(cases, results, strict=True)
        ] == cases

    return assert_cases


def test_demand_score(check):
    commute_bounds = [(6, 0.0, 100), (7, 0.0, 120), (18, 0.0, 120), (19, 0.0, 100)]
    half_even = [(12, 0.125, 98), (12, 0.375, 96)]
    capped = [(12, 4.5, 46), (12, 10.0, 45), (17, 10.0, 65)]
    others = [(8, 1.0, 108), (12, -1.0, 112), (12, None, None)]
    check(
        demand.score("h", "mm"),
        "h int, mm double",
        commute_bounds + half_even + capped + others,
    )


def test_demand_score_is_clamped_to_floor_with_high_max_penalty(check):
    rule = DemandRule(commute_hours=(), max_penalty=95)
    check(
        demand.score("h", "mm", rule),
        "h int, mm double",
        [(8, 10.0, 20), (8, 0.0, 100)],
    )


def test_rain_flag(check):
    check(
        demand.is_rainy("mm"), "mm double", [(0.1, True), (0.0, False), (None, False)]
    )


def test_occupancy(check):
    cases = [
        (1, 16, 6.2),
        (3, 16, 18.8),
        (23, 80, 28.7),
        (12, 10, 120),
        (5, 0, 0),
        (2, -10, -20),
    ]
    check(availability.occupancy_pct(), "available_bikes int, capacity int", cases)


def test_state_priority(check):
    cases = [
        (2, 8, True, True, "healthy"),
        (0, 10, True, True, "empty"),
        (10, 0, True, True, "full"),
        (0, 0, True, True, "full"),
        (0, 0, True, False, "unavailable"),
        (5, 5, None, None, "unavailable"),
    ]
    schema = "available_bikes int, available_docks int, is_renting boolean, is_returning boolean"
    check(availability.state(), schema, cases)


def test_count_parsing(check):
    valid = [
        ("7", 7),
        ("3.7", 3),
        ("-3.7", -3),
        (" 12", 12),
        ("2147483647.9", 2**31 - 1),
    ]
    invalid = [
        (text, 0)
        for text in (None, "", "n/a", "5+", "NaN", "12d", "2147483648", "1e999")
    ]
    check(parsing.count("text"), "text string", valid + invalid)


def test_local_time_parsing_is_strict_and_preserves_dst_gap_times(check):
    invalid = (
        "2025-03-30 02:00",
        "2025-03-30T02:00:00",
        "2025-02-30T02:00",
        "2025-03-30T24:00",
    )
    cases = [
        ("2025-03-30T02:00", datetime(2025, 3, 30, 2)),
        *((text, None) for text in invalid),
    ]
    check(parsing.parse_local_time("text"), "text string", cases)


def test_source_time_parsing(check):
    iso_strings = (
        "2025-10-26T01:00:00Z",
        "2025-10-26 01:00:00",
        "2025-10-26T03:00:00+0200",
    )
    cases = [
        (text, parse_utc("2025-10-26T01:00")) for text in (*iso_strings, "1761440400")
    ]
    cases += [
        (text, None) for text in ("1761440400000", "2025-10-26", "unknown", "", None)
    ]
    check(parsing.parse_source_time("text"), "text string", cases)


def test_json_values_as_text(check):
    cases = [
        ('"3.70"', "3.70"),
        ("3.70", "3.7"),
        ("12.0", "12"),
        ("100.0", "100"),
        ("1e3", "1000"),
    ]
    cases += [("1.5e-7", "0.00000015"), ("0.00000001", "0.00000001"), ("true", "true")]
    cases += [("[1, 2]", "[1,2]"), ("null", None), (None, "0")]
    check(variants.text(parse_json("text"), if_absent=lit("0")), "text string", cases)


def test_repeated_dst_hour_maps_to_same_local_hour(check):
    cases = [
        (parse_utc(f"2025-10-26T{time}"), datetime(2025, 10, 26, 2))
        for time in ("00:30", "01:30")
    ]
    cases.append((parse_utc("1969-12-31T22:59:59.5"), datetime(1969, 12, 31, 23)))
    check(clock.local_hour("t"), "t timestamp", cases)


def test_local_midnight_across_dst_transition(check):
    cases = [
        (date(2025, 10, 26), parse_utc("2025-10-25T22:00")),
        (date(2025, 10, 27), parse_utc("2025-10-26T23:00")),
    ]
    check(clock.local_midnight("d"), "d date", cases)


def test_labels(check):
    timestamp = parse_utc("2026-08-05T00:01:59")
    check(
        labels.format_utc_minute("t"),
        "t timestamp",
        [(timestamp, "05 Aug 2026, 00:01 UTC")],
    )
    check(labels.format_thousands("n"), "n bigint", [(0, "0"), (1234567, "1,234,567")])
    check(labels.day_name("t"), "t timestamp_ntz", [(datetime(2026, 8, 14), "Friday")])


def test_distance_across_antimeridian_and_between_antipodes(check):
    cases = [
        (0.0, 179.9995, 0.0, -179.9995, 111),
        (10.0, 20.0, -10.0, -160.0, 20015087),
    ]
    schema = "latitude double, longitude double, y double, x double"
    destination = struct(col("y").alias("latitude"), col("x").alias("longitude"))
    check(
        F.round(geo.distance_m(geo.location_from_columns(), destination)), schema, cases
    )


@pytest.mark.parametrize(
    "text", ["O'Hare", "back\\slash\\", "' OR '1' = '1", "${env:HOME}", "a\nb"]
)
def test_string_parameters_are_treated_as_literals(table, text):
    weather_df = table("weather_hours", [weather_hour(city=text), weather_hour()])
    assert get_demand_series(weather_df, text).count() == 1
