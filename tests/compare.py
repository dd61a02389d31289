"""Helpers for comparing Spark results with DuckDB results and inspecting Spark query plans."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from dockwise import schemas
from dockwise.functions.geo import EARTH_RADIUS_M


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for every table in the data directory."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in schemas.BY_NAME:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan once `df` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and with a tolerance for floats."""
    left, right = (_normalize_table(table) for table in (actual, expected))
    assert list(zip(left.column_names, left.schema.types, strict=True)) == list(
        zip(right.column_names, right.schema.types, strict=True)
    )
    assert left.num_rows == right.num_rows
    for name in left.column_names:
        if left[name].equals(right[name]):
            continue
        for index, pair in enumerate(
            zip(left[name].to_pylist(), right[name].to_pylist())
        ):
            if not _is_close(*pair):
                rows = [table.slice(index, 1).to_pylist()[0] for table in (left, right)]
                raise AssertionError(
                    f"{name} differs:\n  actual   {rows[0]}\n  expected {rows[1]}"
                )


def haversine_distance_m(
    origin: tuple[float, float], destination: tuple[float, float]
) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (*origin, *destination))
    sin_half_dlat = math.sin((lat2 - lat1) / 2)
    sin_half_dlon = math.sin((lon2 - lon1) / 2)
    haversine = sin_half_dlat**2 + math.cos(lat1) * math.cos(lat2) * sin_half_dlon**2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(haversine))


def root_mean_square(errors: pd.Series) -> float:
    return math.sqrt((errors**2).mean())


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    fields = [(field.name, _normalize_type(field.type)) for field in table.schema]
    doubles_last = sorted(fields, key=lambda field: pa.types.is_floating(field[1]))
    return table.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name, _ in doubles_last]
    )


def _normalize_type(dtype: pa.DataType) -> pa.DataType:
    return (
        pa.timestamp("us", "UTC")
        if pa.types.is_timestamp(dtype) and dtype.tz
        else dtype
    )


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
