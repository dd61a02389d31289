"""End-to-end CLI tests, from an empty warehouse directory to the dashboard."""

import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dockwise.cli import main
from dockwise.plans.marts import CITY_DAILY_DEMAND, MARTS
from dockwise.registry import QUERIES
from dockwise.sources.landing import write_landing
from dockwise.warehouse.catalog import STATION_STATUS, STATIONS, Warehouse
from dockwise.warehouse.quarantine import Quarantine
from tests import builders
from tests.builders import at, values


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args: object, status: int = 0) -> str:
        assert main([str(arg) for arg in args], spark) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_cli


@pytest.fixture
def load_options(table, warehouse, tmp_path):
    write_landing(
        table("weather_feeds", [builders.forecast(1, rain=1.0)]),
        str(tmp_path / "weather"),
    )
    polls = [builders.poll(1), builders.poll(2, [builders.entry("alone")])]
    write_landing(table("station_feeds", polls), str(tmp_path / "stations"))
    (tmp_path / "cities.csv").write_text("city,latitude,longitude\nAville,50,4\n")
    return [
        f"--warehouse={warehouse.root}",
        f"--weather-landing={tmp_path / 'weather'}",
        f"--station-landing={tmp_path / 'stations'}",
        f"--cities={tmp_path / 'cities.csv'}",
        "--min-stations=2",
        "--run-time=2025-10-07T02:00+02:00",
    ]


def test_end_to_end_from_landing_to_reports(
    spark, run, load_options, warehouse, tmp_path
):
    warehouse_arg = f"--warehouse={warehouse.root}"
    assert "not loaded yet" in run("dashboard", warehouse_arg, status=1)
    assert "1 too_few" in run("load", *load_options, "--strict", status=1)

    report = json.loads(run("load", *load_options))
    assert (report["rows_loaded"], report["stations"]["rejected"]) == (3, 1)
    assert values(warehouse[STATIONS].read(), "updated_at") == [at(days=1)] * 2

    run("marts", warehouse_arg)
    assert "108.0" in run(
        "sql", warehouse_arg, "SELECT avg_demand_signal FROM city_daily_demand"
    )
    assert "06 Oct 2025, 00:00 UTC" in run("dashboard", warehouse_arg, "--city=Aville")
    assert "weather_hours/data" in run("compact", warehouse_arg)

    output = tmp_path / "lowest"
    run(
        "query",
        "lowest_availability",
        "--data",
        warehouse.root,
        "--size=1",
        "--output",
        output,
    )
    assert values(spark.read.parquet(str(output)), "station_id") == ["a"]

    rebuilt = Warehouse(spark, str(tmp_path / "rebuilt"))
    run(
        "replay",
        "--archive",
        warehouse.root,
        "--warehouse",
        rebuilt.root,
        "--min-stations=2",
    )
    assert values(rebuilt[STATION_STATUS].read()) == values(
        warehouse[STATION_STATUS].read()
    )


def test_stream_loads_and_quarantines_both_sources(
    run, table, load_options, warehouse, tmp_path
):
    existing = {
        "stations": [builders.station("old")],
        "station_status": [builders.reading("old")],
    }
    history_dir = builders.write_data_dir(tmp_path / "history", **existing)
    run("init", "--warehouse", warehouse.root, "--history", history_dir)
    write_landing(
        table("weather_feeds", [builders.forecast(2, rain=None)]),
        str(tmp_path / "weather"),
    )
    run("stream", *load_options)
    assert values(warehouse[STATION_STATUS].read(), "station_id") == ["a", "b", "old"]
    assert values(Quarantine(warehouse).read(), "reason") == ["bad_value", "too_few"]


def test_new_files_are_loaded_and_reported_once(run, load_options, warehouse):
    assert "1 too_few" in run("load", "--new", *load_options, "--strict", status=1)
    reports = [
        json.loads(run("load", "--new", *load_options))["stations"] for _ in range(2)
    ]
    assert [
        (report["documents"], report["avg_occupancy_pct"]) for report in reports
    ] == [
        (2, 40),
        (0, None),
    ]
    data_arg = f"--data={warehouse.root}"
    assert "ok" in run("query", "feed_health", data_arg)
    assert "Station a" not in run(
        "query", "stg_station_status", data_arg, "--since=2025-10-07"
    )
    assert "Station a" in run(
        "query", "stg_station_status", data_arg, "--until=2025-10-06"
    )


def test_incremental_marts_match_full_rebuild(
    run, table, load_options, warehouse, tmp_path
):
    run("load", *load_options)
    run("marts", "--warehouse", warehouse.root, "--incremental")
    first_day_files = warehouse[CITY_DAILY_DEMAND].read().inputFiles()
    next_day_forecast = builders.forecast(
        2, payload=builders.hourly_payload(["2025-10-07T08:00"])
    )
    changed_entries = [builders.entry("a", name="Renamed"), builders.entry("c")]
    write_landing(
        table("weather_feeds", [next_day_forecast]), str(tmp_path / "more weather")
    )
    late_poll = builders.poll(3, changed_entries, extracted_at=at(days=-3))
    write_landing(table("station_feeds", [late_poll]), str(tmp_path / "more stations"))
    landing_args = ["--weather-landing", tmp_path / "more weather"]
    landing_args += ["--station-landing", tmp_path / "more stations"]
    run("load", *load_options, *landing_args)
    run("marts", "--warehouse", warehouse.root, "--incremental")
    assert (
        warehouse[CITY_DAILY_DEMAND].read(["2025-10-06"]).inputFiles()
        == first_day_files
    )

    refreshed = [values(warehouse[mart].read()) for mart in MARTS]
    assert list(map(len, refreshed)) == [2, 3]
    run("marts", "--warehouse", warehouse.root)
    assert refreshed == [values(warehouse[mart].read()) for mart in MARTS]


def test_fetched_documents_can_be_loaded(run, warehouse, tmp_path):
    # Stub both services with local files. Query parameters appended after `#` are ignored.
    (tmp_path / "forecast").write_text(builders.forecast(1)["payload"])
    forecast_url = (tmp_path / "forecast").as_uri() + "#"
    (tmp_path / "feed").write_text(builders.poll(1)["payload"])
    feeds = tmp_path / "feeds.csv"
    feeds.write_text(
        f"source,network,city,url\nfeed,net,Ghent,{(tmp_path / 'feed').as_uri()}\n"
    )
    landing = [
        "--weather-landing",
        tmp_path / "weather",
        "--station-landing",
        tmp_path / "polls",
    ]

    run(
        "fetch",
        *landing,
        "--forecast-url",
        forecast_url,
        "--feeds",
        feeds,
        "--schemes",
        "file",
    )
    report = json.loads(
        run("load", *landing, "--warehouse", warehouse.root, "--min-stations=2")
    )
    assert (report["weather"]["rows_loaded"], report["stations"]["rows_loaded"]) == (
        5,
        2,
    )


def test_merges_flat_records_from_csv_and_jsonl(run, warehouse, tmp_path):
    csv_path = tmp_path / "hours.csv"
    jsonl_path = tmp_path / "readings.jsonl"
    builders.arrow_table(
        "weather_records", [builders.weather_record(0)]
    ).to_pandas().to_csv(csv_path, index=False)
    records = [
        builders.station_record(0, "a"),
        builders.station_record(1, "b", station_name=None),
    ]
    records.append(builders.station_record(2, "alone", network="tiny"))
    jsonl_path.write_text(
        "".join(json.dumps(row, default=str) + "\n" for row in records)
    )

    warehouse_arg = f"--warehouse={warehouse.root}"
    merge_args = [
        "--weather-records",
        csv_path,
        "--station-records",
        jsonl_path,
        "--min-stations=2",
    ]
    assert "too_few" in run("merge", warehouse_arg, *merge_args, "--strict", status=1)
    assert json.loads(run("merge", warehouse_arg, *merge_args)) == {
        "hours": 1,
        "readings": 1,
    }
    assert values(warehouse[STATIONS].read(), "station_id") == ["a"]
    assert values(Quarantine(warehouse).read(), "reason") == [
        "null_attribute",
        "too_few",
    ]


def test_watch_output_table_can_be_queried(run, warehouse, tmp_path):
    readings = [
        builders.reading("drained", at(hours=hour), bikes=0) for hour in range(3)
    ]
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        builders.arrow_table("station_status", readings), tmp_path / "inbox/1.parquet"
    )
    warehouse_arg = f"--warehouse={warehouse.root}"
    run("watch", "empty_alerts", warehouse_arg, "--input", tmp_path / "inbox")
    assert "drained" in run("sql", warehouse_arg, "SELECT station_id FROM empty_alerts")


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text and query.__doc__ for name, query in QUERIES.items())


def test_docs_list_every_query():
    docs = (Path(__file__).parents[1] / "docs/queries.md").read_text(encoding="utf-8")
    assert re.findall(r"^\| `(\w+)`", docs, re.MULTILINE) == list(QUERIES)
