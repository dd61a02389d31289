"""Tests for warehouse table keys, constraints and atomic writes."""

import re
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from dockwise.errors import ConcurrentWriteError, NotLoadedError, QualityError
from dockwise.sources.tables import read_table
from dockwise.warehouse.catalog import SPECS, STATION_STATUS, STATIONS, WEATHER_HOURS
from dockwise.warehouse.importing import ImportReport, import_history
from dockwise.warehouse.quarantine import Quarantine
from dockwise.warehouse.table import TableSpec
from tests.builders import at, reading, station, values, weather_hour
from tests.compare import get_physical_plan

NOTES = TableSpec(
    "notes",
    {"id": "int", "text": "string", "date": "date"},
    key=("id", "date"),
    dated_by="date",
)


def with_date_column(df: DataFrame) -> DataFrame:
    """Add a date column derived from the ID, with ten IDs per day starting at 1970-01-01."""
    return df.selectExpr("*", "date_from_unix_date(int(id DIV 10)) AS date")


@pytest.fixture
def rows(spark):
    return lambda *pairs: with_date_column(
        spark.createDataFrame(list(pairs), "id int, text string")
    )


@pytest.fixture
def notes(warehouse, rows):
    warehouse[NOTES].insert_new(rows((1, "old"), (2, "old"), (11, "old")))
    return warehouse[NOTES]


def test_missing_table_raises_not_loaded_error(spark, warehouse):
    for name in ("stations", "cities"):
        with pytest.raises(NotLoadedError, match="not loaded yet"):
            read_table(spark, warehouse.root, name)


def test_created_tables_are_empty_and_match_schema(warehouse):
    warehouse.create()
    for spec in SPECS.values():
        assert warehouse[spec].read().dtypes == list(spec.schema.items())
        assert warehouse[spec].read().isEmpty()


def test_partition_date_column_must_be_part_of_key():
    with pytest.raises(ValueError, match="not in its key"):
        replace(NOTES, key=("id",))


def test_create_preserves_existing_rows(notes):
    notes.create()
    assert notes.read().count() == 3


def test_copy_in_adds_derived_columns(warehouse, table):
    warehouse.copy_in(
        station_status=table("station_status", [reading(bikes=0)]),
        weather_hours=table("weather_hours", [weather_hour(rain=1.0)]),
    )
    assert values(warehouse[STATION_STATUS].read(), "availability_state") == ["empty"]
    assert values(warehouse[WEATHER_HOURS].read(), "estimated_mobility_demand") == [108]


def test_insert_skips_existing_keys_and_returns_new_rows(notes, rows):
    assert values(notes.insert_new(rows((1, "new"), (3, "new"))), "id", "text") == [
        (3, "new")
    ]
    assert values(notes.insert_new(rows((3, "newer")))) == []
    assert values(notes.read(), "id", "text") == [
        (1, "old"),
        (2, "old"),
        (3, "new"),
        (11, "old"),
    ]


def test_upsert_rewrites_only_affected_partitions(notes, rows):
    unaffected_files = notes.read(["1970-01-02"]).inputFiles()
    notes.upsert(rows((1, "new"), (21, "new")))
    assert values(notes.read(), "id", "text") == [
        (1, "new"),
        (2, "old"),
        (11, "old"),
        (21, "new"),
    ]
    assert notes.read(["1970-01-02"]).inputFiles() == unaffected_files


def test_empty_overwrite_removes_partition(notes, rows):
    notes.overwrite(rows(), days=["1970-01-01"])
    assert values(notes.read(), "id") == [11]


def test_days_changed_since_lists_written_and_removed_partitions(notes, rows):
    initial_version = notes.version()
    notes.insert_new(rows((11, "stored already"), (21, "new")))
    notes.overwrite(rows(), days=["1970-01-01"])
    assert notes.days_changed_since(initial_version) == ["1970-01-01", "1970-01-03"]
    assert notes.days_changed_since(notes.version()) == []
    assert notes.days_changed_since(0) == notes.days() == ["1970-01-02", "1970-01-03"]


def test_row_counts_match_each_version_snapshot(notes, rows):
    year_one_id = -7_191_620
    far_future_id = 40_000_000
    versions = [0, notes.version()]
    for apply_change in (
        lambda: notes.insert_new(
            rows((1, "again"), (3, ""), (year_one_id, ""), (far_future_id, ""))
        ),
        lambda: notes.upsert(rows((1, "new"), (4, "new"))),
        lambda: notes.insert_new(rows()),
        lambda: notes.overwrite(rows()),
    ):
        apply_change()
        versions.append(notes.version())
    assert values(notes.row_counts(versions)) == [[0, 3, 6, 7, 7, 0]]
    assert values(notes.row_counts([0, versions[-1]])) == [[0, 0]]


def test_rows_outside_target_partitions_are_rejected(notes, rows):
    with pytest.raises(ValueError, match="1970-01-02"):
        notes.overwrite(rows((12, "new")), days=["1970-01-01"])
    with pytest.raises(ValueError, match="1970-01-02"):
        notes.insert_new(rows((11, "new")), days=["1970-01-01"])
    assert values(notes.read(), "text") == ["old"] * 3


def test_reads_have_snapshot_isolation(notes, rows):
    snapshot_df = notes.read()
    notes.overwrite(rows((5, "new")))
    assert values(snapshot_df, "id") == [1, 2, 11]
    assert values(notes.read(), "id") == [5]


def test_failed_write_leaves_table_unchanged(spark, notes):
    failing_df = spark.range(40).selectExpr("id", "string(1 / (id - 39)) AS text")
    with pytest.raises(PySparkException):
        notes.overwrite(with_date_column(failing_df))
    assert values(notes.read(), "id") == [1, 2, 11]


def test_null_in_required_column_fails_entire_write(notes, rows):
    with pytest.raises(QualityError, match="text of notes must not be null"):
        notes.upsert(rows((1, "new"), (2, None)))
    assert values(notes.read(), "text") == ["old"] * 3


def test_upsert_fails_on_concurrent_write(warehouse, notes, rows, monkeypatch):
    original_days_of = notes.days_of

    def inject_concurrent_write(batch):
        warehouse[NOTES].insert_new(rows((3, "rival")))
        return original_days_of(batch)

    monkeypatch.setattr(notes, "days_of", inject_concurrent_write)
    with pytest.raises(ConcurrentWriteError):
        notes.upsert(rows((1, "new")))
    assert values(notes.read(), "text") == ["old", "old", "old", "rival"]


def test_compaction_merges_files_and_lists_superseded_folders(notes, rows):
    notes.insert_new(rows((3, "new")))
    rows_before = values(notes.read())
    assert notes.unused_folders() == []

    assert notes.compact() == ["1970-01-01"]
    assert values(notes.read()) == rows_before
    files = notes.read().inputFiles()
    unused_folders = notes.unused_folders()
    assert len(files) == len(unused_folders) == 2
    assert all(Path(folder).exists() for folder in unused_folders)
    assert not any(folder in file for folder in unused_folders for file in files)


def test_quarantine_deduplicates_rejected_rows(spark, warehouse):
    validated_df = spark.createDataFrame(
        [(1, None), (2, "odd"), (2, "odd")], "id int, reason string"
    )
    quarantine = Quarantine(warehouse)
    for _ in range(2):
        quarantine.take("notes", validated_df)
    assert values(quarantine.read(), "origin", "reason", "record") == [
        ("notes", "odd", '{"id":2}')
    ]
    with pytest.raises(QualityError, match="notes: 2 odd"):
        Quarantine(warehouse, strict=True).take("notes", validated_df)


def test_quarantine_partitions_by_record_date(table, warehouse):
    late_df = table(
        "station_status", [reading(snapshot_at=at(days=day)) for day in (0, 3)]
    )
    quarantine = Quarantine(warehouse)
    quarantine.take("readings", late_df.selectExpr("*", "'late' AS reason"))
    assert [quarantine_table.days() for quarantine_table in quarantine.tables()] == [
        ["2025-10-06", "2025-10-09"]
    ]


def test_version_returns_latest_version_number(warehouse):
    versions_dir = Path(warehouse.root, "notes/_versions")
    versions_dir.mkdir(parents=True)
    for version in range(1, 19):
        (versions_dir / f"{version:010d}.json").touch()
        assert warehouse[NOTES].version() == version


def test_single_day_read_prunes_partitions(spark, table, warehouse):
    readings = [reading(snapshot_at=at(days=day)) for day in range(3)]
    warehouse.copy_in(station_status=table("station_status", readings))
    day_df = read_table(
        spark, warehouse.root, "station_status", "2025-10-07", "2025-10-07"
    )
    assert (len(day_df.inputFiles()), values(day_df, "snapshot_at")) == (
        1,
        [at(days=1)],
    )

    filtered_df = (
        warehouse[STATION_STATUS].read(with_day=True).where("day = '2025-10-07'")
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*= 2025-10-07", get_physical_plan(filtered_df)
    )
    assert values(filtered_df, "snapshot_at") == [at(days=1)]


@pytest.fixture
def unchecked(table):
    stations = [
        station("a"),
        station("a", capacity=30),
        station("b", station_name=None),
    ]
    readings = [
        reading("a"),
        reading("a"),
        reading("a", bikes=9),
        reading("b"),
        reading(None),
    ]
    return {
        "station_status": table("station_status", readings),
        "stations": table("stations", stations).selectExpr(
            "*", "-capacity AS import_order"
        ),
    }


def test_import_rejects_nulls_orphans_and_duplicate_keys(warehouse, unchecked):
    reports = [
        ImportReport("stations", 3, 1, 0, 1),
        ImportReport("station_status", 5, 1, 1, 2),
    ]
    assert [import_history(warehouse, unchecked) for _ in range(2)] == [reports] * 2
    assert values(warehouse[STATIONS].read(), "station_id", "capacity") == [("a", 30)]
    assert values(
        warehouse[STATION_STATUS].read(), "station_id", "available_bikes"
    ) == [("a", 4)]
    assert values(Quarantine(warehouse).read(), "origin || ' ' || reason") == [
        "station_status null",
        "station_status orphan",
        "station_status repeated",
        "station_status repeated",
        "stations null",
        "stations repeated",
    ]


@pytest.mark.parametrize("max_keys", [0, 100])
def test_invalid_rows_are_counted_once_and_excluded_from_dedup(
    table, warehouse, monkeypatch, max_keys
):
    monkeypatch.setattr("dockwise.operators.narrowing.MAX_BROADCAST_KEYS", max_keys)
    warehouse.copy_in(stations=table("stations", [station("a"), station("b")]))
    later = at(hours=1)
    valid = [
        reading("a"),
        reading("a", bikes=9),
        reading("b"),
        reading("a", later, bikes=5),
    ]
    nulls = [
        reading(None),
        reading("a", None),
        reading("a", later, bikes=1, network=None),
        {},
    ]
    orphans = [reading("x"), reading("", later)]
    batches = {"station_status": table("station_status", valid + 2 * (nulls + orphans))}

    assert import_history(warehouse, batches) == [
        ImportReport("station_status", 16, 8, 4, 1)
    ]
    stored = values(warehouse[STATION_STATUS].read(), "station_id", "available_bikes")
    assert stored == [("a", 4), ("a", 5), ("b", 4)]
    reasons = values(Quarantine(warehouse).read(), "reason")
    assert reasons == ["null"] * 4 + ["orphan"] * 2 + ["repeated"]


@pytest.mark.parametrize("size", [0, 2])
def test_import_without_valid_rows_leaves_table_empty(table, warehouse, size):
    batches = {
        "weather_hours": table("weather_hours", [weather_hour(city=None)] * size)
    }
    assert import_history(warehouse, batches) == [
        ImportReport("weather_hours", size, size, 0, 0)
    ]
    assert warehouse[WEATHER_HOURS].read().isEmpty()


def test_failed_strict_import_leaves_table_unchanged(warehouse, unchecked):
    with pytest.raises(QualityError, match="stations: 1 null, 1 repeated"):
        import_history(warehouse, unchecked, strict=True)
    assert warehouse[STATIONS].read().isEmpty()
