"""Filter and split rows using only their keys, to avoid shuffling wide rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    shiftrightunsigned,
    xxhash64,
)

from dockwise.functions.columns import null_to_zero
from dockwise.runtime import reliable_checkpoint

# With short keys, this limits a broadcast to tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame of short keys and add a broadcast hint if it is small enough."""
    keys_df = reliable_checkpoint(keys_df)
    return broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df


def split_duplicates(df: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split into rows whose key is unique or contains a null, and rows with a duplicate key."""
    duplicate_keys = broadcast_if_small(
        df.groupBy(*key).count().where("count > 1").select(*key)
    )
    unique_df, duplicates_df = (
        df.join(duplicate_keys, list(key), how) for how in ("left_anti", "left_semi")
    )
    return unique_df.select(*df.columns), duplicates_df.select(*df.columns)


def split_clean_and_suspect(
    df: DataFrame, key: Sequence[str], bucket: Column, is_valid: Column
) -> tuple[DataFrame, DataFrame, int]:
    """Return the valid rows of duplicate-free buckets, all other rows, and the total valid count.

    `bucket` must be determined by the key. Only the bucket and a short key hash are shuffled.
    Duplicates arrive in whole batches, so their buckets can be broadcast even when there are far
    too many keys to broadcast. Only valid rows are checked for duplicates.
    """
    valid_df = df.where(is_valid)
    short_hash = shiftrightunsigned(xxhash64(*key), 16)
    hashes = valid_df.select(bucket.alias("_lot"), short_hash.alias("_hash"))
    # Nearly all hashes are unique, so partial aggregation before the shuffle would only spill.
    partitioned = hashes.withColumn("_part", col("_hash") % 16).repartition(
        "_lot", "_part"
    )
    hash_counts = partitioned.groupBy(*partitioned.columns).count()
    # Unique hashes are only needed for the row count, so collapse them into one group.
    collapsed = hash_counts.selectExpr(
        "count > 1 AS repeats", "if(count > 1, _lot, 0) AS _lot", "count"
    )
    bucket_counts = reliable_checkpoint(
        collapsed.groupBy("repeats", "_lot").agg(F.sum("count").alias("rows"))
    )
    valid_count = bucket_counts.agg(null_to_zero(F.sum("rows"))).first()[0]

    suspect_buckets = broadcast_if_small(bucket_counts.where("repeats").select("_lot"))
    same_bucket = bucket == col("_lot")
    suspect_df = (
        df.join(suspect_buckets, same_bucket, "left")
        .where(~is_valid | isnotnull("_lot"))
        .drop("_lot")
    )
    return (
        valid_df.join(suspect_buckets, same_bucket, "left_anti"),
        suspect_df,
        valid_count,
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop rows with no match on the columns of `keys_df`, if it is small enough to broadcast.

    Unmatched rows may remain, so an exact join must follow.
    """
    key_hash = xxhash64(*keys_df.columns)
    hashes = reliable_checkpoint(keys_df.select(key_hash.alias("_hash")).distinct())
    if hashes.count() > MAX_BROADCAST_KEYS:
        return df
    return df.join(broadcast(hashes), key_hash == col("_hash"), "left_semi")
