"""Test row builders with sensible defaults. All locations, feeds and values are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from dockwise import schemas

# A Monday, 02:00 local time.
START = datetime(2025, 10, 6, tzinfo=UTC)

# Sentinel that omits a key from a JSON object, whereas None would write null.
ABSENT = object()

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(**elapsed: float) -> datetime:
    return START + timedelta(**elapsed)


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    fields = [
        (column, _ARROW_TYPES[data_type])
        for column, data_type in schemas.BY_NAME[name].items()
    ]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def write_data_dir(data_dir: Path, **tables: list[dict]) -> str:
    """Write one Parquet file per table to the directory. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in schemas.BY_NAME:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the columns as sorted tuples, or as scalars for a single column.

    TIMESTAMP values are returned as timezone-aware datetimes.
    """
    table = df.selectExpr(*columns or ["*"]).toArrow()
    rows = sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [row[0] for row in rows] if table.num_columns == 1 else rows


def city(name: str = "Aville") -> dict:
    return {"city": name, "latitude": 50.0, "longitude": 4.0}


def station(station_id: str = "a", **changes) -> dict:
    return {
        "station_id": station_id,
        "network": "net",
        "city": "Aville",
        "station_name": f"Station {station_id}",
        "latitude": 50.0,
        "longitude": 4.0,
        "capacity": 10,
        "updated_at": START,
    } | changes


def reading(
    station_id: str = "a", snapshot_at: datetime = START, bikes: int = 4, **changes
) -> dict:
    return {
        "station_id": station_id,
        "network": "net",
        "snapshot_at": snapshot_at,
        "source_updated_at": snapshot_at,
        "capacity": 10,
        "available_bikes": bikes,
        "available_ebikes": 0,
        "available_docks": 10 - bikes,
        "is_renting": True,
        "is_returning": True,
    } | changes


def weather_hour(
    observed_at: str = "2025-10-06T08:00", rain: float = 0.0, **changes
) -> dict:
    return {
        "city": "Aville",
        "observed_at": datetime.fromisoformat(observed_at),
        "temperature_c": 12.0,
        "precipitation_mm": rain,
        "weather_code": 3,
        "extracted_at": START,
    } | changes


def weather_record(ingest_seq: int, rain: float | None = 0.0, **changes) -> dict:
    timestamps = {
        "observed_at": "2025-10-06T08:00",
        "extracted_at": "2025-10-06T00:00:00Z",
    }
    return weather_hour(rain=rain, ingest_seq=ingest_seq) | timestamps | changes


def station_record(ingest_seq: int, station_id: str | None = "a", **changes) -> dict:
    status_fields = {
        "ingest_seq": ingest_seq,
        "capacity": "10",
        "available_bikes": "4",
        "available_ebikes": "0",
        "available_docks": "6",
        "is_renting": True,
        "is_returning": True,
        "source_updated_at": "2025-10-06T00:00:00Z",
        "snapshot_at": "2025-10-06T00:00:00Z",
    }
    return station(station_id) | status_fields | changes


def _drop_absent_fields(fields: dict) -> dict:
    return {key: value for key, value in fields.items() if value is not ABSENT}


def extra(**changes) -> dict:
    return _drop_absent_fields(
        {"slots": 10, "ebikes": 0, "renting": True, "returning": True} | changes
    )


def entry(station_id: object = "a", **changes) -> dict:
    fields = {
        "id": station_id,
        "name": f"Station {station_id}",
        "latitude": 50.0,
        "longitude": 4.0,
        "free_bikes": 4,
        "empty_slots": 6,
        "extra": extra(),
    }
    return _drop_absent_fields(fields | changes)


def poll(landing_id: int, entries: list | None = None, **changes) -> dict:
    stations = [entry("a"), entry("b")] if entries is None else entries
    return {
        "landing_id": landing_id,
        "source": "feed",
        "network": "net",
        "city": "Aville",
        "extracted_at": START,
        "payload": json.dumps({"network": {"name": "Net", "stations": stations}}),
    } | changes


def hourly_payload(times: list, rain: object = 0.0, **changes) -> str:
    arrays = {
        "time": times,
        "temperature_2m": [12.0] * len(times),
        "precipitation": [rain] * len(times),
        "weather_code": [3] * len(times),
    }
    return json.dumps({"hourly": _drop_absent_fields(arrays | changes)})


def forecast(landing_id: int, rain: object = 0.0, **changes) -> dict:
    return {
        "landing_id": landing_id,
        "city": "Aville",
        "extracted_at": START,
        "payload": hourly_payload(["2025-10-06T08:00"], rain),
    } | changes
