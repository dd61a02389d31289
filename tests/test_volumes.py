"""Tests that jobs limit data movement by avoiding unnecessary shuffles and uncompressed copies."""

import gzip
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from dockwise.analytics.weather import with_weather
from dockwise.config import GateLimits
from dockwise.models.linear import with_profile_no_shuffle
from dockwise.models.next_poll import with_context
from dockwise.operators.dedup import keep_first
from dockwise.plans.station_load import StationLoad, load_stations
from dockwise.plans.weather_load import load_weather
from dockwise.registry import QUERIES
from dockwise.sources.landing import write_landing
from dockwise.warehouse.catalog import (
    PAYLOAD_ARCHIVE,
    STATION_STATUS,
    STORED_TABLES,
    WEATHER_HOURS,
)
from dockwise.warehouse.importing import ImportReport, import_history
from tests import builders
from tests.builders import at, forecast, poll, reading, station, values, weather_hour
from tests.compare import get_physical_plan

LIMITS = GateLimits(min_stations=2)


@pytest.fixture(autouse=True)
def as_if_large(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def cached_columns(spark, monkeypatch) -> set[str]:
    """Record the column names of every DataFrame persisted during the test."""
    df_class, columns = type(spark.range(0)), set()
    persist = df_class.persist

    def spy_persist(df, *args):
        columns.update(df.columns)
        return persist(df, *args)

    monkeypatch.setattr(df_class, "persist", spy_persist)
    return columns


def extract_shuffle_keys(plans: list[str]) -> list[str]:
    matches = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\), [A-Z]", "\n".join(plans)
    )
    return [re.sub(r"#\d+L?", "", keys) for keys in matches]


@pytest.fixture
def scans_in(settings):
    """Return a function that lists directories matching a pattern, once per Parquet scan."""
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    return lambda plans, pattern: re.findall(
        rf"FileScan parquet .*?/({pattern})", "\n".join(plans)
    )


def test_anomaly_detection_shuffles_readings_by_station_only(
    spark, awkward_dir, plans_of
):
    keys = extract_shuffle_keys(
        plans_of(QUERIES["learned_station_anomalies"], spark, awkward_dir)[1]
    )
    assert {key for key in keys if key.startswith("station_id")} == {"station_id"}


def test_with_context_joins_rain_by_city_and_hour(table):
    times = [at(hours=6), at(hours=7), at(days=9, hours=6)]
    readings = table(
        "station_status", [reading(name, time) for name in "ab" for time in times]
    )
    hours = [weather_hour(rain=1.5), weather_hour("2025-10-15T08:00", 2.0)]
    weather = table(
        "weather_hours", [*hours, weather_hour("2025-10-06T09:00", 3.0, city="Beeton")]
    )
    enriched_df = with_context(readings, table("stations", [station("a")]), weather)
    actual = values(enriched_df, "station_id", "snapshot_at", "rain")
    assert [rain for *_, rain in actual] == [1.5, 0, 2, 0, 0, 0]


def test_import_detects_duplicates_by_hash_without_caching(table, warehouse, plans_of):
    readings = [reading("a", at(hours=hour)) for hour in range(30)] + [
        reading("a", bikes=9)
    ]
    warehouse.copy_in(stations=table("stations", [station("a")]))
    batches = {"station_status": table("station_status", readings)}

    def run_job():
        assert import_history(warehouse, batches) == [
            ImportReport("station_status", 31, 0, 0, 1)
        ]
        return warehouse[STATION_STATUS].read()

    stored_df, plans = plans_of(run_job)
    assert values(stored_df, "available_bikes") == [4] * 30
    assert "_lot, _part" in extract_shuffle_keys(
        plans
    ) and "InMemoryRelation" not in "".join(plans)


def test_import_extracts_suspect_rows_in_one_scan(table, warehouse, plans_of, scans_in):
    readings = [
        reading("a"),
        reading("a", bikes=9),
        reading("a", at(hours=1)),
        reading("b"),
    ]
    warehouse.copy_in(stations=table("stations", [station("a")]))

    def run_job():
        import_history(warehouse, {"station_status": table("station_status", readings)})
        return warehouse[STATION_STATUS].read()

    scans = scans_in(plans_of(run_job)[1], r"batch-[\w-]+")
    # One scan each for station IDs, duplicates, suspect rows and the write.
    assert scans.count(scans[0]) == 4


@pytest.mark.parametrize("max_keys", [0, 1, 100])
def test_late_forecast_does_not_shuffle_other_cities(
    table, warehouse, plans_of, monkeypatch, max_keys
):
    monkeypatch.setattr("dockwise.warehouse.table._SMALL_BYTES", 0)
    monkeypatch.setattr("dockwise.warehouse.table.MAX_BROADCAST_KEYS", max_keys)
    times = ["2025-10-06T08:00", "2025-10-06T09:00", "2025-10-07T08:00"]
    existing = [
        weather_hour(time, city=city) for city in ("Aville", "Beeton") for time in times
    ]
    warehouse.copy_in(weather_hours=table("weather_hours", existing))
    late = forecast(
        1, payload=builders.hourly_payload([*times[1:], "2025-10-08T08:00"], 2.0)
    )

    def run_job():
        load_weather(
            warehouse,
            table("weather_feeds", [late]),
            table("cities", [builders.city()]),
        )
        return warehouse[WEATHER_HOURS].read()

    weather_df, plans = plans_of(run_job)
    actual = values(weather_df, "city", "observed_at", "precipitation_mm")
    assert [rain for *_, rain in actual] == [0, 2, 2, 2, 0, 0, 0]
    assert "day" not in extract_shuffle_keys(plans)


def test_bulk_load_filters_history_by_timestamp_and_writes_without_shuffle(
    table, warehouse, plans_of, monkeypatch
):
    monkeypatch.setattr("dockwise.plans.station_load._BULK_BYTES", 0)
    existing = [reading("a", bikes=7), reading("b", at(hours=1), bikes=8)]
    warehouse.copy_in(station_status=table("station_status", existing))

    def run_job():
        with StationLoad(
            warehouse, table("station_feeds", [poll(1)]), limits=LIMITS
        ) as load:
            load.write(PAYLOAD_ARCHIVE, STATION_STATUS)
        return warehouse[STATION_STATUS].read()

    history_df, plans = plans_of(run_job)
    assert values(history_df, "station_id", "available_bikes") == [
        ("a", 7),
        ("b", 4),
        ("b", 8),
    ]
    assert "day" not in extract_shuffle_keys(plans)
    assert re.search(
        r"BroadcastHashJoin \[xxhash64\(snapshot_at.*LeftSemi", "".join(plans)
    )


def test_bikes_forecast_reuses_station_partitioning(spark, awkward_dir, plans_of):
    profile_plans = plans_of(QUERIES["station_bikes_forecast"], spark, awkward_dir)[1][
        :-1
    ]
    assert {
        key for key in extract_shuffle_keys(profile_plans) if "station_id" in key
    } == {"station_id"}


def test_landing_files_are_compressed_and_bounded_in_size(spark, tmp_path):
    documents_df = spark.range(5001, numPartitions=1).withColumn(
        "payload", lit("{}" * 500)
    )
    write_landing(documents_df, str(tmp_path))
    files = list(tmp_path.glob("part-*"))
    assert sum(file.stat().st_size for file in files) < 500_000
    assert sorted(
        gzip.decompress(file.read_bytes()).count(b"\n") for file in files
    ) == [1, 5000]


def test_risk_model_reuses_station_partitioning(spark, awkward_dir, plans_of):
    profile_plans = plans_of(QUERIES["empty_risk_model"], spark, awkward_dir)[1][:-1]
    assert {
        key for key in extract_shuffle_keys(profile_plans) if "station_id" in key
    } == {"station_id"}


def test_with_weather_joins_by_city_and_date_without_sort(table):
    readings = table(
        "station_status", [reading("a", at(hours=hour)) for hour in (6, 7, 22, 99)]
    )
    weather = table(
        "weather_hours", [weather_hour(rain=1.0), weather_hour("2025-10-07T00:00")]
    )
    joined_df = with_weather(readings, table("stations", [station("a")]), weather)
    actual = values(joined_df, "snapshot_at", "is_rainy")
    assert [is_rainy for _, is_rainy in actual] == [True, None, False, None]
    assert "Sort" not in get_physical_plan(
        joined_df
    ) and "city, _date" in extract_shuffle_keys([get_physical_plan(joined_df)])


def test_records_ingest_does_not_cache(spark, awkward_dir, plans_of):
    plans = plans_of(QUERIES["records_ingest"], spark, awkward_dir)[1]
    assert "InMemoryRelation" not in "".join(plans)


def test_history_is_copied_without_a_shuffle(table, warehouse, plans_of):
    history_df = table(
        "station_status", [reading("a", at(days=day)) for day in range(40)]
    )

    def run_job():
        warehouse.copy_in(station_status=history_df)
        return warehouse[STATION_STATUS].read()

    stored_df, plans = plans_of(run_job)
    assert stored_df.count() == len(warehouse[STATION_STATUS].days()) == 40
    assert extract_shuffle_keys(plans) == []


def test_second_copy_joins_only_partitions_whose_keys_differ(
    table, warehouse, plans_of
):
    def copy_readings(*readings: dict):
        warehouse.copy_in(station_status=table("station_status", readings))
        return warehouse[STATION_STATUS].read()

    copy_readings(reading("a"), reading("b", at(days=1)))
    assert "Join" not in "".join(
        plans_of(copy_readings, reading("a", bikes=9), reading("c", at(days=2)))[1]
    )
    stored_df = copy_readings(
        reading("a", bikes=9), reading("d"), reading("e", at(days=1))
    )
    assert values(stored_df, "station_id", "available_bikes") == [
        (name, 4) for name in "abcde"
    ]


def test_incremental_etl_report_scans_each_table_once(spark, awkward_dir, scans_in):
    report_df = QUERIES["etl_incremental"](spark, awkward_dir)
    assert sorted(
        scans_in([get_physical_plan(report_df)], r"\w+(?=/data/write=)")
    ) == sorted(STORED_TABLES)


def test_resumed_load_does_not_cache_payloads(spark, awkward_dir, plans_of):
    plans = plans_of(QUERIES["etl_resume"], spark, awkward_dir)[1]
    assert "InMemoryRelation" not in "".join(plans)


def test_load_scans_history_and_deduplicates_stations_once(
    table, warehouse, plans_of, scans_in
):
    warehouse.copy_in(
        stations=table("stations", [station("a")]),
        station_status=table("station_status", [reading("a")]),
    )

    def run_job():
        load_stations(warehouse, table("station_feeds", [poll(1)]), limits=LIMITS)
        return warehouse[PAYLOAD_ARCHIVE].read()

    plans = plans_of(run_job)[1]
    assert len(scans_in(plans, "station_status/data")) == 1
    [dedup_plan] = [plan for plan in plans if "partial_max_by" in plan]
    assert "payload#" not in dedup_plan


def test_feed_health_parses_polls_in_one_step(spark, awkward_dir, plans_of):
    plans = plans_of(QUERIES["feed_health"], spark, awkward_dir)[1]
    assert sum("parseJson" in plan for plan in plans) == 1


def test_latest_status_refresh_does_not_cache_payloads(spark, awkward_dir, plans_of):
    plans = plans_of(QUERIES["latest_status_refresh"], spark, awkward_dir)[1]
    assert not re.search(r"InMemoryRelation \[[^\]]*payload", "".join(plans))


def test_load_removes_only_its_own_staged_batch_and_keeps_archive(
    spark, table, warehouse
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_batches = set(checkpoint_dir.glob("batch-*"))
    with StationLoad(warehouse, table("station_feeds", [poll(2)]), limits=LIMITS):
        [active_batch] = set(checkpoint_dir.glob("batch-*")) - existing_batches
        load_stations(warehouse, table("station_feeds", [poll(1)]), limits=LIMITS)
        assert set(checkpoint_dir.glob("batch-*")) - existing_batches == {active_batch}
    assert not active_batch.exists()
    assert values(warehouse[PAYLOAD_ARCHIVE].read(), "payload") == [poll(1)["payload"]]


def test_audit_does_not_reread_payloads(spark, awkward_dir, plans_of):
    _, *post_parse_plans = plans_of(QUERIES["run_audit"], spark, awkward_dir)[1]
    assert "payload#" not in "".join(post_parse_plans)


def test_dimension_merge_does_not_reread_payloads(spark, awkward_dir, plans_of):
    plans = plans_of(QUERIES["station_dimension_load"], spark, awkward_dir)[1]
    [merge_plan] = [plan for plan in plans if "FullOuter" in plan]
    assert "payload#" not in merge_plan


def test_bikes_forecast_scores_without_profile_shuffle_or_cached_features(
    spark, awkward_dir, cached_columns
):
    scoring_plan = get_physical_plan(
        QUERIES["station_bikes_forecast"](spark, awkward_dir)
    )
    assert not [key for key in extract_shuffle_keys([scoring_plan]) if "weekend" in key]
    assert "next_bikes" in cached_columns and "features" not in cached_columns


def test_with_profile_no_shuffle_matches_on_all_join_keys(spark):
    keys = ["station_id", "weekend", "hour"]
    schema = "station_id string, weekend boolean, hour int"
    slots = [
        ("a", False, 8),
        ("a", True, 8),
        ("a", False, 9),
        (None, False, 8),
        ("a", None, 8),
    ]
    lookups = [*slots, ("a", True, 9), ("b", False, 8), slots[0]]

    def make_indexed_df(rows: list[tuple], index_column: str):
        indexed_rows = [(*row, index) for index, row in enumerate(rows, 1)]
        return spark.createDataFrame(indexed_rows, f"{schema}, {index_column} int")

    joined_df = with_profile_no_shuffle(
        make_indexed_df(lookups, "position"), make_indexed_df(slots, "samples"), keys
    )
    assert joined_df.columns == [*keys, "position", "samples"]
    assert values(joined_df, "position", "samples") == [
        *enumerate([1, 2, 3, 0, 0, 0, 0, 1], 1)
    ]


def test_risk_model_scores_without_profile_shuffle_or_cached_features(
    spark, awkward_dir, cached_columns
):
    scoring_plan = get_physical_plan(QUERIES["empty_risk_model"](spark, awkward_dir))
    assert not [key for key in extract_shuffle_keys([scoring_plan]) if "weekend" in key]
    assert "next_bikes" in cached_columns and "features" not in cached_columns


@pytest.mark.parametrize("max_keys", [0, 100])
def test_deduplicates_only_readings_with_shared_timestamps(
    table, warehouse, monkeypatch, max_keys
):
    compared_landing_ids = []

    def spy_keep_first(readings, *args):
        compared_landing_ids.extend(values(readings, "landing_id"))
        return keep_first(readings, *args)

    monkeypatch.setattr("dockwise.plans.station_load.keep_first", spy_keep_first)
    monkeypatch.setattr("dockwise.operators.narrowing.MAX_BROADCAST_KEYS", max_keys)
    warehouse.copy_in(
        station_status=table("station_status", [reading("a") | {"network": "old"}])
    )
    polls = [
        poll(landing_id) | {"extracted_at": at(hours=hour), "network": str(landing_id)}
        for landing_id, hour in [(1, 0), (3, 1), (2, 1), (4, 2), (5, 3), (5, 3)]
    ]
    with StationLoad(warehouse, table("station_feeds", polls), limits=LIMITS) as load:
        load.write(STATION_STATUS)
    actual = values(
        warehouse[STATION_STATUS].read(), "snapshot_at", "station_id", "network"
    )
    assert [network for *_, network in actual] == ["old", *"1224455"]
    assert set(compared_landing_ids) == {1, 2, 3, 5}
