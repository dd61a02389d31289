"""DataFrame helpers shared by the corpus operators, each with a bound on the data it collects."""

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    forall,
    lit,
    make_valid_utf8,
    pmod,
    when,
    xxhash64,
)

from dockwise.runtime import reliable_checkpoint, new_scratch_dir

# A key is hot if it has more than `_HOT_KEY_MIN_ROWS` rows and is among the `_MAX_HOT_KEYS` largest.
_HOT_KEY_MIN_ROWS = 100
_MAX_HOT_KEYS = 2_000


def sanitise_text(column: str) -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def is_finite(vector: Column) -> Column:
    """Test that an array is non-null and has no null, NaN or infinite elements."""
    all_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return coalesce(all_finite, lit(False))


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add fields of an expensive struct expression as columns, replacing any with the same names.

    The struct passes through a generator (`explode`), so a later filter cannot make Spark compute
    it twice.
    """
    temp_col = temp_column_name()
    exploded = df.withColumn(temp_col, explode(array(struct)))
    return exploded.withColumns(
        {name: col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def written(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame as Parquet to the shared scratch directory and read it back."""
    spark = df.sparkSession
    path = new_scratch_dir(spark, label)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_sized_like(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Coalesce and checkpoint `df`, using a similarly sized DataFrame's partition count.

    The target is at least one partition per core.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return reliable_checkpoint(
        df.coalesce(max(reference_df.rdd.getNumPartitions(), parallelism))
    )


def sample_rows(
    df: DataFrame, key: Column, max_rows: int, total_rows: int
) -> DataFrame:
    """Deterministically sample at most `max_rows` of a DataFrame's `total_rows` rows."""
    hash_fraction = pmod(xxhash64(key), lit(1 << 52)) / (1 << 52)
    return (
        df.where(hash_fraction * total_rows < 2 * max_rows)
        .orderBy(hash_fraction)
        .limit(max_rows)
    )


def keep_most_frequent(
    counts: DataFrame, max_rows: int, by: Sequence[str] = ()
) -> DataFrame:
    """Keep at most `max_rows` rows with the highest `count` per group, assuming few groups.

    Tied rows are kept or dropped together. Adds `total`, the group's sum before filtering. Only the
    distinct counts are sorted, and there are few of them regardless of the number of rows.
    """
    window = Window.partitionBy(*by, lit(0))
    histogram = counts.groupBy(*by, "count").agg(count("*").alias("rows"))
    ranked = histogram.withColumn(
        "rank", F.sum("rows").over(window.orderBy(desc("count")))
    )
    thresholds = ranked.groupBy(*by).agg(
        F.min(when(col("rank") <= max_rows, col("count"))).alias("floor"),
        F.sum(col("count") * col("rows")).alias("total"),
    )
    if by:
        with_thresholds = counts.join(broadcast(thresholds), list(by))
    else:
        with_thresholds = counts.withColumns(
            {k: lit(v) for k, v in thresholds.first().asDict().items()}
        )
    return with_thresholds.where(col("count") >= col("floor")).drop("floor")


def skew_join(
    df: DataFrame, key_stats: DataFrame, join_key: str, count_col: str
) -> DataFrame:
    """Join `df` to `key_stats`, which has one narrow row per key with its row count in `count_col`.

    Hot keys use a broadcast join, so their rows are not shuffled.
    """
    hot_keys = (
        key_stats.where(col(count_col) > _HOT_KEY_MIN_ROWS)
        .orderBy(desc(count_col), join_key)
        .limit(_MAX_HOT_KEYS)
    )
    hot_lookup = broadcast(hot_keys)
    non_skewed_rows = df.join(hot_lookup, join_key, "left_anti").join(
        key_stats, join_key
    )
    return df.join(hot_lookup, join_key).unionByName(non_skewed_rows)
