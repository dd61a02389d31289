"""Self-joins through search indexes: one index per shard, and one task per pair of shards.

Rows can only match inside their group. A group of any size is dealt into shards of bounded size, so
a task holds two shards, and returns one link per row at most, however many rows match.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from dockwise.llm.frames import skew_join
from dockwise.llm.workers import Columns, prepare_workers
from dockwise.operators.components import label_components
from dockwise.runtime import checkpoint_compacted
from dockwise.schemas import Schema, to_ddl

_SHARD_PAIR_KEY = ["group", "asking", "asked"]


def build_shards(
    rows: DataFrame, dealt_by: str, shard_size: int, build: Callable[[pa.Table], Any]
) -> DataFrame:
    """Deal each `group` into shards by a column that is distinct in it, and store the indexes."""
    prepare_workers(rows.sparkSession)
    sizes = rows.groupBy("group").agg(count("*").alias("members"))
    shards = ceil(col("members") / shard_size)
    dealt = skew_join(rows, sizes, "group", "members").withColumns(
        {"shard": pmod(xxhash64(dealt_by), shards), "shards": shards}
    )
    place = dealt.select("group", "shard", "shards").schema

    def index(members: pa.Table) -> pa.Table:
        stored = pa.array([pickle.dumps(build(members))], pa.binary())
        return members.select(place.names).slice(0, 1).append_column("index", stored)

    # Without this, the partitioning of the join would do, which keeps a group in one task.
    by_shard = dealt.repartition("group", "shard").groupBy("group", "shard")
    return checkpoint_compacted(
        by_shard.applyInArrow(index, f"{place.toDDL()}, index binary")
    )


def search_shards(
    shards: DataFrame,
    search: Callable[[Any, Any], Columns],
    schema: Schema,
    max_broadcast_bytes: int = 0,
) -> DataFrame:
    """Call `search(asking, asked)` once for every two shards of a group, and for each with itself.

    In the last case both arguments are the same object. The asked indexes are broadcast if they
    measure at most `max_broadcast_bytes` together; otherwise each is shuffled to those who ask it.
    """
    shard = col("shard")
    later = explode(sequence(shard, col("shards") - 1))
    earlier = explode(sequence(lit(0).cast("bigint"), shard))
    asking = shards.select("group", shard, later, "index").toDF(
        *_SHARD_PAIR_KEY, "queries"
    )
    asked = shards.select("group", earlier, shard, "index").toDF(
        *_SHARD_PAIR_KEY, "index"
    )
    size = asked.agg(coalesce(F.sum(length("index")), lit(0)))
    if max_broadcast_bytes and size.first()[0] <= max_broadcast_bytes:
        asked = broadcast(asked)

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (pair for batch in batches for pair in batch.to_pylist()):
            index = pickle.loads(pair["index"])
            queries = (
                index
                if pair["asking"] == pair["asked"]
                else pickle.loads(pair["queries"])
            )
            yield pa.record_batch(list(search(queries, index)), list(schema))

    return (
        asking.repartition(*_SHARD_PAIR_KEY)
        .join(asked, _SHARD_PAIR_KEY)
        .mapInArrow(results, to_ddl(schema))
    )


def compute_spanning_edges(
    asking: np.ndarray,
    asked: np.ndarray,
    matches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of both shards, each with one node that stands for all it is connected to.

    `matches` yields positions in `asking` and in `asked`, a bounded number at a time.
    """
    nodes = np.concatenate([asking, asked])
    roots = np.arange(len(nodes))
    for left, right in matches:
        if len(left):
            roots = label_components(
                roots[left], roots[right + len(asking)], len(nodes)
            )[roots]
    return nodes, nodes[roots]
