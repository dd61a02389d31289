"""Read tables by name from a data folder."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from dockwise import schemas
from dockwise.config import DEFAULT_CITIES
from dockwise.errors import NotLoadedError
from dockwise.runtime import ensure_parallelism
from dockwise.session import prepare_session
from dockwise.warehouse.catalog import SPECS, Warehouse
from dockwise.warehouse.files import Folder

logger = logging.getLogger(__name__)

# Session config keys for the default date range of every read, as inclusive ISO dates.
_SINCE = "spark.dockwise.since"
_UNTIL = "spark.dockwise.until"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    since: str | None = None,
    until: str | None = None,
) -> DataFrame:
    """Read one table; see `read_tables`."""
    return read_tables(spark, data_dir, name, since=since, until=until)[0]


def read_tables(
    spark: SparkSession,
    data_dir: str,
    *names: str,
    since: str | None = None,
    until: str | None = None,
) -> list[DataFrame]:
    """Read tables with their declared schemas, from `<name>.parquet` or from a warehouse.

    The two history tables and the archive are filtered to the dates from `since` to `until`. In a
    warehouse, partitions outside that range are pruned without listing their files.
    """
    prepare_session(spark)
    folder = Folder(spark, data_dir)
    since = since or spark.conf.get(_SINCE, None)
    until = until or spark.conf.get(_UNTIL, None)
    date_range = (
        (since or "0001-01-01", until or "9999-12-31") if since or until else None
    )
    return [_read(spark, folder, name, date_range) for name in names]


@contextmanager
def only_days(
    spark: SparkSession, since: str | None, until: str | None
) -> Iterator[None]:
    """Temporarily set the session's date range for `read_tables`, e.g. to run a named query."""
    date_bounds = {key: day for key, day in ((_SINCE, since), (_UNTIL, until)) if day}
    for key, day in date_bounds.items():
        spark.conf.set(key, day)
    try:
        yield
    finally:
        for key in date_bounds:
            spark.conf.unset(key)


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of payloads with enough partitions to parse on all cores."""
    return ensure_parallelism(read_table(spark, data_dir, name))


def _read(
    spark: SparkSession, folder: Folder, name: str, date_range: tuple[str, str] | None
) -> DataFrame:
    schema = schemas.BY_NAME[name]
    spec = SPECS.get(name)
    has_date_filter = date_range and spec and spec.dated_by
    if folder.has(f"{name}.parquet"):
        df = spark.read.schema(schemas.to_ddl(schema)).parquet(
            f"{folder.path}/{name}.parquet"
        )
        return df.where(spec.day().between(*date_range)) if has_date_filter else df
    if not spec:
        raise NotLoadedError(name, folder.path)
    table = Warehouse(spark, folder.path)[spec]
    days = (
        [day for day in table.days() if date_range[0] <= day <= date_range[1]]
        if has_date_filter
        else None
    )
    return table.read(days).select(*schema)


def read_files(spark: SparkSession, path: str, schema: schemas.Schema) -> DataFrame:
    """Read CSV (with a header) or JSON Lines based on the file extension, defaulting to Parquet."""
    reader = spark.read.schema(schemas.to_ddl(schema)).option("mode", "FAILFAST")
    if path.endswith(".csv"):
        return reader.csv(path, header=True, enforceSchema=False, escape='"')
    return (
        reader.json(path)
        if path.endswith((".json", ".jsonl"))
        else reader.parquet(path)
    )


def read_cities(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the cities to fetch forecasts for, or return the defaults if `path` is None."""
    if path is None:
        return spark.createDataFrame(DEFAULT_CITIES, schemas.to_ddl(schemas.CITIES))
    return read_files(spark, path, schemas.CITIES)


def trial_warehouse(spark: SparkSession, data_dir: str, *names: str) -> Warehouse:
    """Copy tables into a scratch warehouse so a job can run without modifying the originals."""
    warehouse = Warehouse.in_scratch(spark)
    start_time = time.perf_counter()
    warehouse.copy_in(
        **dict(zip(names, read_tables(spark, data_dir, *names), strict=True))
    )
    logger.info(
        "Copying the tables for the trial took %.1f s.",
        time.perf_counter() - start_time,
    )
    return warehouse
