"""Near-duplicate text detection using SimHash fingerprints (Charikar, 2002) and BK-trees.

Fingerprints are deduplicated first. Two fingerprints within Hamming distance r agree on k of any
r + k bit blocks, so each is assigned to one group per combination of k blocks and queried only
against those groups' trees (Manku, Jain and Das Sarma, 2007). No match is missed for any k. Larger
corpora use a larger k to keep groups small, and oversized groups are sharded across several trees.
"""

import math
from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    isnull,
    lit,
    pmod,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from dockwise.llm.bk_tree import BKTree
from dockwise.llm.duplicates import with_component_ids
from dockwise.llm.frames import (
    checkpoint_sized_like,
    temp_column_name,
    skew_join,
    sanitise_text,
)
from dockwise.llm.shards import build_shards, search_shards, compute_spanning_edges
from dockwise.llm.workers import Columns, with_batch_results
from dockwise.operators.dedup import keep_first
from dockwise.operators.narrowing import broadcast_if_small
from dockwise.runtime import checkpoint_compacted

HASH_SEED = 42

# Broadcast threshold for the total size of the trees. Above it, they are shuffled.
MAX_BROADCAST_BYTES = 8 << 20

# Approximate minimum number of fingerprints per tree. Rare block values share a group to reach it.
_GROUP_SIZE = 1024
_SHINGLES_PER_BATCH = 1 << 15

# Searching a tree of n fingerprints visits roughly n ** _SEARCH_GROWTH nodes.
_SEARCH_GROWTH = 0.7


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 65_536,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of (`doc_id`, `text`).

    Text is lower-cased (A-Z only) and split on ASCII whitespace. The fingerprint is a signed 64-bit
    integer; each bit is set if it is set in more than half of the shingles' XXH64 hashes. Text with
    fewer than `shingle_words` words forms one shingle. Null or blank text has fingerprint 0 and is
    matched like any other.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the
    minimum id in the connected component. Rows with duplicate ids are clustered by their own text.
    Null ids are ignored in the minimum unless the component has no other id. Other columns are
    ignored, and empty input returns no rows.
    """
    return _classes(documents, shingle_words, max_distance, shard_size).drop("root")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 65_536,
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component, with all its columns.

    The row with the minimum id is kept, with ties broken by minimum fingerprint, then minimum text.
    Texts are not shuffled as long as the set of ids to drop is small enough to broadcast.
    """
    components = _classes(documents, shingle_words, max_distance, shard_size)
    is_min_id = col("doc_id").eqNullSafe(col("component_id"))
    by_id = components.groupBy("doc_id").agg(
        count("*").alias("rows"), F.max(is_min_id).alias("wins")
    )
    is_ambiguous = (col("rows") > 1) | isnull("doc_id")
    excluded = checkpoint_sized_like(
        by_id.where(is_ambiguous | ~col("wins")), components
    )

    join_key = temp_column_name()
    id_col = col("doc_id").alias(join_key)
    same_id = col("doc_id").eqNullSafe(col(join_key))
    deduplicated = documents.join(
        broadcast_if_small(excluded.select(id_col)), same_id, "left_anti"
    )
    ambiguous_ids = excluded.where(is_ambiguous & col("wins")).select(id_col)
    if not ambiguous_ids.count():
        return deduplicated

    # Duplicate or null ids do not identify a row, so recompute fingerprints to disambiguate.
    ambiguous_docs = documents.join(
        broadcast_if_small(ambiguous_ids), same_id, "left_semi"
    )
    nested = ambiguous_docs.select("doc_id", "text", struct("*").alias("row"))
    fingerprinted = _with_fingerprints(nested, shingle_words)
    candidates = keep_first(fingerprinted, ["doc_id", "node"], sanitise_text("text"))
    min_keys = (
        components.where(is_min_id)
        .groupBy("root", id_col)
        .agg(F.min("fingerprint").alias("least"))
    )
    resolved = candidates.join(
        min_keys, same_id & (col("node") == col("least")), "left_semi"
    )
    return deduplicated.union(resolved.select("row.*"))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the unsigned SimHash of UTF-8 encoded text."""
    words = text.lower().split()
    length = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(length)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)))


def group_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return unsigned bit masks such that fingerprints within `max_distance` agree on at least one.

    Wider masks give smaller groups, but more masks are needed. The width is chosen to minimise the
    estimated number of tree nodes visited.
    """

    def estimate_visits(num_blocks: int) -> float:
        group_size = num_fingerprints / 2 ** (
            64 * (num_blocks - max_distance) / num_blocks
        )
        return (
            math.comb(num_blocks, max_distance)
            * max(group_size, _GROUP_SIZE) ** _SEARCH_GROWTH
        )

    best_num_blocks = min(range(max_distance + 1, 65), key=estimate_visits)
    block_bounds = pairwise(
        64 * i // best_num_blocks for i in range(best_num_blocks + 1)
    )
    block_masks = [(1 << high) - (1 << low) for low, high in block_bounds]
    return list(map(sum, combinations(block_masks, best_num_blocks - max_distance)))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> Columns:
    unsigned = [
        fingerprint(text, shingle_words) for text in texts.cast(pa.binary()).to_pylist()
    ]
    return [np.array(unsigned, np.uint64).view(np.int64)]


def _with_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint_fn = partial(_compute_fingerprints, shingle_words)
    return with_batch_results(
        documents, sanitise_text("text"), fingerprint_fn, {"node": "bigint"}
    )


def _build_tree(members: pa.Table) -> BKTree:
    return BKTree.of(members["node"].to_numpy().view(np.uint64))


def _search_tree(radius: int, asking: BKTree, asked: BKTree) -> Columns:
    matches = asked.within(asking.fingerprints, radius)
    nodes, roots = compute_spanning_edges(
        asking.fingerprints, asked.fingerprints, matches
    )
    return nodes[nodes != roots].view(np.int64), roots[nodes != roots].view(np.int64)


def _classes(
    documents: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "A shingle needs a word, and the distance must be from 0 to 63."
        )
    texts = documents.select("doc_id", "text")
    fingerprints = checkpoint_compacted(
        _with_fingerprints(texts, shingle_words).drop("text")
    )
    aggregations = F.min("doc_id").alias("first_id"), count("*").alias("copies")
    nodes = checkpoint_sized_like(
        fingerprints.groupBy("node").agg(*aggregations), fingerprints
    )

    trees = build_shards(
        _assign_groups(nodes, max_distance), "node", shard_size, _build_tree
    )
    search_fn = partial(_search_tree, max_distance)
    schema = {"node": "bigint", "other": "bigint"}
    edges = search_shards(trees, search_fn, schema, MAX_BROADCAST_BYTES)

    labels = with_component_ids(
        nodes, edges.withColumn("locality", shiftright("other", 52))
    )
    labelled = skew_join(
        fingerprints, checkpoint_sized_like(labels, fingerprints), "node", "copies"
    )
    columns = "doc_id", col("node").alias("fingerprint"), "component_id", "root"
    return checkpoint_sized_like(labelled.select(*columns), fingerprints)


def _assign_groups(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return one (`node`, `group`) row for each distinct fingerprint and group it belongs to."""
    num_nodes = nodes.count()
    masks = np.array(group_masks(num_nodes, max_distance), np.uint64).view(np.int64)
    num_groups = lit(len(masks) * num_nodes // _GROUP_SIZE + 1)
    group_ids = transform(
        lit(masks),
        lambda mask: pmod(xxhash64(mask, mask.bitwiseAND(col("node"))), num_groups),
    )
    return nodes.select("node", explode(array_distinct(group_ids)).alias("group"))
