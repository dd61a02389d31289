"""Tests that query options have the same effect as equivalent edits to the reference SQL."""

import pytest

from dockwise import sqlspec
from dockwise.registry import QUERIES
from tests.compare import assert_tables_equal, connect

# Each case is (query name, options, equivalent replacements in the reference SQL).
CASES = [
    ("poll_gaps", {"max_minutes": 1440}, {"> 90": "> 1440"}),
    ("frozen_stations", {"min_readings": 1}, {">= 6": ">= 1"}),
    ("gate_freshness", {"max_minutes": 0.5}, {"<= 180": "<= 0.5"}),
    ("lowest_availability", {"size": 2}, {"<= 15": "<= 2"}),
    (
        "shortage_watchlist",
        {"hours_ahead": 30},
        {"INTERVAL 3 HOUR": "INTERVAL 30 HOUR"},
    ),
    (
        "repeatedly_empty",
        {"start": "23:30", "end": "01:00", "min_days": 2, "zone": "Asia/Kathmandu"},
        {
            "hour(local_at) = 8": "local_at::time >= '23:30:00' OR hour(local_at) = 0",
            ">= 3": ">= 2",
            "Europe/Brussels": "Asia/Kathmandu",
        },
    ),
    (
        "station_daily_service",
        {"max_minutes": 2400},
        {"5400000000": "144000000000", "+ 1])": "+ 1, local_at::date + 2])"},
    ),
    ("station_hourly_series", {"max_hours": 0.5}, {"< 10800000000": "< 1800000000"}),
    ("station_daily_flows", {"max_minutes": 30}, {"<= 90": "<= 30"}),
    (
        "outage_episodes",
        {"max_minutes": 3000},
        {"5400000000": "180000000000", "<= 90": "<= 3000"},
    ),
    (
        "station_anomaly_alerts",
        {"min_baseline": 2, "min_difference": 0.5, "deviations": 1.5},
        {"n >= 5": "n >= 2", ">= 5 * n": ">= 0.5 * n", "excess > 9": "excess * 4 > 9"},
    ),
    ("nearest_available_station", {"radius_m": 9e6}, {"<= 1000": "<= 9e6"}),
    ("station_walk_clusters", {"radius_m": 0.01}, {"<= 300": "<= 0.01"}),
    ("station_lineage", {"radius_m": 600}, {"<= 25": "<= 600"}),
    ("stream_empty_alerts", {"min_readings": 1}, {"[3]": "[1]", ">= 3": ">= 1"}),
    ("stream_empty_alerts", {"min_readings": 7}, {"[3]": "[7]", ">= 3": ">= 7"}),
]


@pytest.mark.parametrize(
    ("name", "options", "edits"), CASES, ids=[case[0] for case in CASES]
)
def test_options_match_edited_reference_sql(spark, awkward_dir, name, options, edits):
    reference_sql = sqlspec.statement(name)
    for old, new in edits.items():
        assert old in reference_sql
        reference_sql = reference_sql.replace(old, new)
    expected = connect(awkward_dir).sql(reference_sql).to_arrow_table()
    assert expected.num_rows > 0
    assert_tables_equal(QUERIES[name](spark, awkward_dir, **options), expected)
