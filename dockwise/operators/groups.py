"""Join group aggregates back to their rows, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from dockwise.functions.columns import alias_columns
from dockwise.session import prepare_session


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add aggregates over the rows with the same non-null keys.

    Uses a join because a window function would process a whole group in one task.
    """
    return join_totals(rows, rows.groupBy(*keys).agg(*alias_columns(aggregates)), keys)


def join_totals(
    rows: DataFrame, totals: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to aggregates grouped by the same keys, without sending a hot key to one task.

    Adaptive query execution broadcasts a side that turns out small, or else splits skewed
    partitions. Both require that side to come directly from a shuffle, which the rebalance ensures.
    """
    prepare_session(rows.sparkSession)
    # Partition by hash, not round-robin: a retried task must send each row to the same partition.
    shuffled = totals.withColumn("_hash", xxhash64(*keys)).hint("rebalance", "_hash")
    return rows.join(shuffled.drop("_hash"), list(keys), how)
