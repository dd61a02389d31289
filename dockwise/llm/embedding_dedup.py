"""Near-duplicate vector detection with one HNSW graph per shard.

Identical vectors are deduplicated, and the distinct vectors of each label are split into shards.
Each vector is searched against every shard of its label. The beam is widened until it passes a
recall audit against brute force, and candidate pairs are verified in double precision. Matches are
counted within each task, so a large cluster of near-duplicates is never written out pair by pair.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    exists,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    xxhash64,
)

from dockwise.functions.columns import null_to_zero
from dockwise.llm.duplicates import with_component_ids
from dockwise.llm.frames import checkpoint_sized_like, is_finite, skew_join
from dockwise.llm.hnsw import HNSWGraph, paired_inner_products
from dockwise.llm.ragged import Ragged
from dockwise.llm.shards import build_shards, search_shards, compute_spanning_edges
from dockwise.llm.workers import Columns
from dockwise.runtime import checkpoint_compacted

logger = logging.getLogger(__name__)

INITIAL_BEAM_WIDTH = 16

# A recall audit uses this many real queries, plus as many synthetic ones at the similarity threshold.
AUDIT_QUERIES = 128

# The graph uses single precision, so it is searched with a slightly lower threshold.
_MARGIN = 1e-4
_QUERIES_PER_BATCH = 512

_SEARCH_RESULT_SCHEMA = dict.fromkeys(("node", "other", "links", "beam"), "bigint") | {
    "recall": "double"
}


@dataclass(frozen=True)
class _Shard:
    nodes: np.ndarray
    copies: np.ndarray
    units: np.ndarray
    layers: list[np.ndarray]


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float,
    min_recall: float = 0.99,
    shard_size: int = 8192,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each row.

    Rows of `embeddings` (`vec_id`, `embedding`, `label`) match if they have the same label and
    dimension and a cosine similarity of at least `min_cosine`. There are no false positives, and
    recall is audited against `min_recall`. `component_id` is the minimum id in the connected
    component, and the row with that id is `kept`. Identical vectors and duplicate rows always match.

    A row has no matches if its label is null, or its vector is null, empty, all zeros or contains a
    null or non-finite value. A null id is the minimum only if the component has no other id.
    Other columns are ignored, and empty input returns no rows.

    Each task holds two shards. The cost per label scales with its vector count times its shard count.
    """
    vector = transform("embedding", lambda x: x.cast("double") + 0.0)
    is_valid = (
        col("label").isNotNull() & is_finite(vector) & exists(vector, lambda x: x != 0)
    )
    content_hash = struct(
        *(xxhash64(lit(seed), "label", "vector") for seed in range(2))
    )
    valid_rows = embeddings.where(is_valid).select(
        "vec_id", "label", vector.alias("vector")
    )
    hashed_rows = valid_rows.withColumn("content", content_hash)
    distinct_vectors = hashed_rows.groupBy("content", "label", "vector").agg(
        F.min("vec_id").alias("first_id"), count("*").alias("copies")
    )
    nodes = checkpoint_compacted(
        distinct_vectors.withColumn("node", monotonically_increasing_id())
    )

    group_key = struct("label", size("vector").alias("length")).alias("group")
    members = nodes.select(
        group_key, "node", xxhash64("content").alias("draw"), "copies", "vector"
    )
    shards = build_shards(members, "draw", shard_size, _build_shard)
    search = partial(_search_shard, min_cosine, min_recall)
    matches = checkpoint_compacted(search_shards(shards, search, _SEARCH_RESULT_SCHEMA))
    if logger.isEnabledFor(logging.INFO):
        audit_stats = matches.agg(F.min("recall"), F.max("beam")).first()
        logger.info(
            "The audits measured a recall of %s or more, with beams up to %s.",
            *audit_stats,
        )

    node_metadata = nodes.select("node", "content", "first_id", "copies")
    components = with_component_ids(
        node_metadata, matches.withColumn("locality", col("other"))
    )
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    node_stats = checkpoint_sized_like(
        components.join(link_counts, "node", "left"), nodes
    )
    valid_results = skew_join(
        hashed_rows.select("vec_id", "content"), node_stats, "content", "copies"
    ).select(
        "vec_id",
        (null_to_zero("links") + col("copies") - 1).alias("n_links"),
        "component_id",
    )
    invalid_results = embeddings.where(~is_valid).select("vec_id", lit(0), "vec_id")
    return valid_results.union(invalid_results).withColumn(
        "kept", equal_null("vec_id", "component_id")
    )


def _build_shard(members: pa.Table) -> _Shard:
    members = members.sort_by("draw")
    vectors = Ragged.of_lists(members["vector"]).values.reshape(len(members), -1)
    unit_vectors = _l2_normalise(vectors / np.abs(vectors).max(axis=1, keepdims=True))
    layers = HNSWGraph.of(unit_vectors.astype(np.float32)).layers
    return _Shard(
        members["node"].to_numpy(), members["copies"].to_numpy(), unit_vectors, layers
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)


def tune_beam_width(
    graph: HNSWGraph, queries: np.ndarray, cosine: float, min_recall: float
) -> tuple[int, float]:
    """Double the beam width until recall against brute force reaches `min_recall` on a sample.

    Real queries may have no matches, so the sample also includes worst-case synthetic queries: graph
    vectors rotated as far as the threshold allows. Both micro-averaged (per-match) and macro-averaged
    (per-query) recall must pass, so that neither large clusters nor isolated pairs mask the other.
    Return the beam width and its recall.
    """
    rng = np.random.default_rng(0)
    targets = graph.units[rng.integers(len(graph.units), size=AUDIT_QUERIES)]
    noise = rng.standard_normal(targets.shape)
    orthogonal_noise = _l2_normalise(
        noise - targets * (noise * targets).sum(axis=1, keepdims=True)
    )
    target_cosine = min(cosine + _MARGIN, 1)
    synthetic_queries = _l2_normalise(
        target_cosine * targets + np.sqrt(1 - target_cosine**2) * orthogonal_noise
    )
    sample = np.vstack([queries[:AUDIT_QUERIES], synthetic_queries.astype(np.float32)])
    ground_truth = sample @ graph.units.T >= cosine
    sample = sample[ground_truth.any(axis=1)]
    ground_truth = ground_truth[ground_truth.any(axis=1)]

    beam_width = INITIAL_BEAM_WIDTH
    while beam_width < len(graph.units) and len(sample):
        hits = (graph.within(sample, cosine - _MARGIN, beam_width) & ground_truth).sum(
            axis=1
        )
        recall = min(
            hits.sum() / ground_truth.sum(), (hits / ground_truth.sum(axis=1)).mean()
        )
        if recall >= min_recall:
            return beam_width, recall
        beam_width *= 2
    return len(graph.units), 1.0


def _search_shard(
    cosine: float, min_recall: float, asking: _Shard, asked: _Shard
) -> Columns:
    """Return each matched node, its local component representative and its count of matching rows.

    Every row also carries the audit metrics, so one node is returned even if there are no matches.
    """
    graph = HNSWGraph(asked.units.astype(np.float32), asked.layers)
    queries = asking.units.astype(np.float32)
    beam_width, recall = tune_beam_width(graph, queries, cosine, min_recall)
    link_counts = np.zeros(len(asking.nodes) + len(asked.nodes), np.int64)

    def iter_verified_pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            is_candidate = graph.within(
                queries[start : start + _QUERIES_PER_BATCH],
                cosine - _MARGIN,
                beam_width,
            )
            left, right = np.nonzero(
                np.triu(is_candidate, start + 1) if asking is asked else is_candidate
            )
            left += start
            is_match = (
                paired_inner_products(asking.units, asked.units, left, right) >= cosine
            )
            left, right = left[is_match], right[is_match]
            np.add.at(link_counts, left, asked.copies[right])
            np.add.at(link_counts, right + len(asking.nodes), asking.copies[left])
            yield left, right

    nodes, representatives = compute_spanning_edges(
        asking.nodes, asked.nodes, iter_verified_pairs()
    )
    rows = np.union1d([0], np.flatnonzero(link_counts))
    audit_columns = np.full(len(rows), beam_width), np.full(len(rows), recall)
    return nodes[rows], representatives[rows], link_counts[rows], *audit_columns
