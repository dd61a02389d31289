"""Row numbering and ranking without sorting a whole table or group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    from_json,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from dockwise.functions.columns import ColumnOrName
from dockwise.runtime import reliable_checkpoint


def with_global_row_number(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Sort by a unique sort key and add `position`, a global row number starting at 1.

    The sorted partitions are checkpointed so that their counts and rows come from the same
    sort even if tasks are retried. Only one count per partition is collected to the driver.
    """
    id_columns = {"_part": spark_partition_id(), "_row": monotonically_increasing_id()}
    sorted_df = reliable_checkpoint(df.orderBy(*order_by).withColumns(id_columns))
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.min("_row"), count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1]["_part"] + 1 if partition_stats else 1)
    position = 1
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = position - first_row_id
        position += row_count
    # Pass the offsets as one JSON string; a list literal would need a JVM call per partition.
    offset = from_json(lit(str(offsets)), "array<bigint>")[col("_part")]
    return sorted_df.withColumn("position", col("_row") + offset).drop(*id_columns)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Keep the first `n` rows of each group by a unique sort key, with their `position`.

    Catalyst turns the filter into a limit that every task applies before the shuffle.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(col("position") <= n)


def rank_by_count(
    df: DataFrame, keys: Sequence[str], score: Column, name: str
) -> DataFrame:
    """Add each row's rank within its group by descending integer score. Ties share a rank.

    Only the distinct scores are sorted, and there are few of those regardless of group size.
    """
    scored = df.withColumn("_score", score)
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy(desc("_score"))
    )
    rank = (cumulative_count - col("count") + 1).cast("int")
    ranks = (
        scored.groupBy(*keys, "_score")
        .count()
        .select(*keys, "_score", rank.alias(name))
    )
    return scored.join(ranks, [*keys, "_score"]).select(*df.columns, name)
