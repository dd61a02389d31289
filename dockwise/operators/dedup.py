"""Deterministic deduplication: keep one row per key according to an explicit ordering.

These use aggregations, so each task reduces the duplicates of a hot key before the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by

from dockwise.functions.columns import ColumnOrName


def keep_first(df: DataFrame, key: Sequence[str], order_by: ColumnOrName) -> DataFrame:
    """Keep the row with the lowest `order_by` value per key. Tied rows must be identical."""
    return _select_row_per_key(df, key, lambda name: min_by(name, order_by))


def keep_last(df: DataFrame, key: Sequence[str], order_by: ColumnOrName) -> DataFrame:
    """Keep the row with the highest `order_by` value per key. Tied rows must be identical."""
    return _select_row_per_key(df, key, lambda name: max_by(name, order_by))


def _select_row_per_key(
    df: DataFrame, key: Sequence[str], agg_fn: Callable[[str], Column]
) -> DataFrame:
    # One aggregate per column allows column pruning, and hash aggregation if all are fixed-width.
    aggregates = [agg_fn(name).alias(name) for name in df.columns if name not in key]
    if not aggregates:
        return df.distinct()
    return df.groupBy(*key).agg(*aggregates).select(*df.columns)
