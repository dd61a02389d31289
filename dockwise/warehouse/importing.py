"""Import historical data from external sources while enforcing the warehouse's constraints."""

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from dockwise import schemas
from dockwise.functions.columns import any_null
from dockwise.operators.narrowing import (
    broadcast_if_small,
    split_duplicates,
    split_clean_and_suspect,
)
from dockwise.runtime import run_concurrently, reliable_checkpoint
from dockwise.warehouse.catalog import (
    SPECS,
    STATION_STATUS,
    STATIONS,
    WEATHER_HOURS,
    Warehouse,
)
from dockwise.warehouse.quarantine import Quarantine
from dockwise.warehouse.staging import staged
from dockwise.warehouse.table import TableSpec

# Optional batch column. Among rows with the same key, the one with the lowest value is kept.
IMPORT_ORDER_COLUMN = "import_order"


@dataclass(frozen=True)
class ImportReport:
    """Row counts for one table's batch. Rejected rows count under the first reason that applies."""

    table_name: str
    rows_offered: int
    null_rows: int
    orphan_rows: int
    repeated_rows: int


def import_history(
    warehouse: Warehouse,
    batches: Mapping[str, DataFrame],
    strict: bool = False,
    keep_orphans: bool = False,
) -> list[ImportReport]:
    """Import one batch per table, starting with the dimension. Existing keys are left unchanged.

    A row is rejected if a required column is null, if it is a reading whose station is missing from
    the dimension, or if it duplicates the key of an earlier accepted row. Without `import_order`,
    rows are ordered by their column values, ascending. Rejected rows are quarantined; with `strict`
    they fail the import before their table is modified.
    """
    load = partial(
        _import_table, warehouse, Quarantine(warehouse, strict), keep_orphans
    )
    warehouse[STATIONS].create()
    dimension_reports = [
        load(name, df) for name, df in batches.items() if name == STATIONS.name
    ]
    tasks = (
        partial(load, name, df) for name, df in batches.items() if name != STATIONS.name
    )
    return dimension_reports + run_concurrently(warehouse.spark, *tasks)


def _import_table(
    warehouse: Warehouse,
    quarantine: Quarantine,
    keep_orphans: bool,
    name: str,
    batch: DataFrame,
) -> ImportReport:
    spec, columns = SPECS[name], schemas.BY_NAME[name]
    reason = when(
        any_null(column for column in columns if column not in spec.nullable), "null"
    )
    order_by = [
        column for column in (IMPORT_ORDER_COLUMN, *columns) if column in batch.columns
    ]
    with ExitStack() as stack:
        flagged_df = stack.enter_context(
            staged(batch.select("*", reason.alias("reason")))
        )
        if spec is STATION_STATUS and not keep_orphans:
            joined_df = flagged_df.join(
                _find_unknown_stations(warehouse, flagged_df), "station_id", "left"
            )
            reason = coalesce("reason", when(col("is_unknown"), "orphan"))
            flagged_df = joined_df.select(*batch.columns, reason.alias("reason"))

        unique_df, candidates_df, invalid_df, valid_count = _classify_rows(
            spec, flagged_df
        )
        deduped_df = stack.enter_context(
            staged(_deduplicate_by_key(candidates_df, spec.key, order_by))
        )
        duplicates_df = candidates_df.exceptAll(deduped_df).withColumn(
            "reason", lit("repeated")
        )
        rejected_df = stack.enter_context(staged(invalid_df.union(duplicates_df)))
        counts = dict(rejected_df.groupBy("reason").count().collect())
        if counts:
            quarantine.take(name, rejected_df)
        warehouse.copy_in(**{name: unique_df.union(deduped_df)})
        nulls, orphans, duplicates = (
            counts.get(code, 0) for code in ("null", "orphan", "repeated")
        )
        return ImportReport(
            name, valid_count + nulls + orphans, nulls, orphans, duplicates
        )


def _classify_rows(
    spec: TableSpec, flagged_df: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame, int]:
    """Return the unique rows, duplicate candidates, invalid rows and the valid row count.

    Resolving duplicate candidates and invalid rows takes several passes, so for date-partitioned
    tables both are first extracted from the full history in a single pass.
    """
    is_valid = isnull("reason")
    if not spec.dated_by:
        valid_df = flagged_df.where(is_valid)
        unique_df, candidates_df = split_duplicates(valid_df, spec.key)
        return unique_df, candidates_df, flagged_df.where(~is_valid), valid_df.count()
    unique_df, suspect_df, valid_count = split_clean_and_suspect(
        flagged_df, spec.key, _delivery_key(spec), is_valid
    )
    # Checkpoint to preserve partitioning. Small staged files would be packed into few, large tasks.
    checkpointed_df = reliable_checkpoint(suspect_df)
    return (
        unique_df,
        checkpointed_df.where(is_valid),
        checkpointed_df.where(~is_valid),
        valid_count,
    )


def _delivery_key(spec: TableSpec) -> Column:
    """Return a hash grouping rows that arrive together: by forecast city and day, or poll time."""
    return (
        xxhash64("city", spec.day())
        if spec is WEATHER_HOURS
        else xxhash64(spec.dated_by)
    )


def _deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key. Unlike `keep_first`, avoid shuffling `order_by` per column."""
    value_columns = [
        name for name in dict.fromkeys((*order_by, *df.columns)) if name not in key
    ]
    first_row = min_by(
        struct(*value_columns), struct(*(name for name in order_by if name not in key))
    )
    return (
        df.groupBy(*key)
        .agg(first_row.alias("row"))
        .select(*key, "row.*")
        .select(*df.columns)
    )


def _find_unknown_stations(warehouse: Warehouse, readings: DataFrame) -> DataFrame:
    station_ids_df = readings.select("station_id").distinct()
    unknown_df = station_ids_df.join(
        warehouse[STATIONS].read(), "station_id", "left_anti"
    )
    return broadcast_if_small(unknown_df.withColumn("is_unknown", lit(True)))
