"""Primary key semantics implemented with joins. Keys must be unique on both sides."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)


def unseen(existing: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the batch rows whose key is not in `existing`."""
    return batch.join(existing.select(*key), list(key), "left_anti")


def key_digest(key: Sequence[str]) -> Column:
    """Aggregate a set of keys into an order-independent digest: a count and a 128-bit hash."""
    hashes = (shiftright(xxhash64(lit(seed), *key), 32) for seed in range(4))
    return array(count("*"), *map(F.sum, hashes))


def upsert(
    existing: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    version: str | None = None,
) -> DataFrame:
    """Upsert the batch into the existing rows using a single full outer join.

    On a key match, the existing row is kept only if its `version` column is greater than the
    incoming one, so replaying an old batch is safe.
    """
    row = struct(*existing.columns)
    old = col("_old")
    new = col("_new")
    joined = existing.select(*key, row.alias("_old")).join(
        batch.select(*key, row.alias("_new")), list(key), "full"
    )
    keep_existing = (
        new.isNull() | (old[version] > new[version]) if version else new.isNull()
    )
    return joined.select(
        when(keep_existing, old).otherwise(new).alias("winner")
    ).select("winner.*")
