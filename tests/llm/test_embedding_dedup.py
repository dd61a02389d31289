"""Test near-duplicate vector detection and HNSW search against a brute-force all-pairs baseline."""

import math

import numpy as np
import pytest

from dockwise.llm.embedding_dedup import (
    INITIAL_BEAM_WIDTH,
    tune_beam_width,
    find_near_duplicate_vectors,
)
from dockwise.llm.hnsw import HNSWGraph
from tests.builders import values
from tests.llm.corpus import find_connected_components, with_conflicting_columns


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_vectors_with_duplicates(size: int, dim: int) -> np.ndarray:
    """Generate singletons, pairs on both sides of the threshold, a chain, a dense cluster and
    exact duplicates.
    """
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.standard_normal((size, dim)))
    neighbors = base[:200] + 0.35 * l2_normalize(rng.standard_normal((200, dim)))
    chain = [
        math.cos(step / 4) * base[-1] + math.sin(step / 4) * base[-2]
        for step in range(12)
    ]
    cluster = base[-3] + 0.1 * l2_normalize(rng.standard_normal((size // 2, dim)))
    vectors = np.vstack(
        [base, neighbors, chain, cluster, [base[0]] * 150, 3 * base[:5]]
    )
    return rng.permutation(vectors).astype(np.float32)


def dedup(spark, rows, **options):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    conflicting_df = with_conflicting_columns(df, "vector", "content", "kept")
    return values(find_near_duplicate_vectors(conflicting_df, 0.93, **options))


@pytest.mark.parametrize("shard_size", [8192, 300])
def test_link_counts_and_components_match_brute_force(spark, caplog, shard_size):
    caplog.set_level("INFO", "dockwise")
    vectors = generate_vectors_with_duplicates(1000, 24)
    labels = np.arange(len(vectors)) % 5 // 4
    unit_vectors = l2_normalize(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)

    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    ids, n_links, components, is_kept = map(
        np.array, zip(*dedup(spark, rows, shard_size=shard_size))
    )
    assert (
        ids.tolist() == list(range(len(vectors)))
        and (is_kept == (ids == components)).all()
    )
    assert (n_links <= adjacency.sum(axis=1) - 1).all()
    assert (n_links == adjacency.sum(axis=1) - 1).mean() > 0.99
    assert (components == find_connected_components(adjacency)).mean() > 0.99
    assert "The audits measured a recall" in caplog.text


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (12, [1.0, 0.0], None),
        (13, [1.0, 0.0], None),
        (14, [1.0], 1),
        (15, [1.0, 0.0], 2),
    ]
    singletons = [(n, 0, n, True) for n in range(16)]
    rows += [(20, [1.0, 0.0], 1)] * 2 + [(21, [3e38, -0.0], 1), (None, [1e-45, 0.0], 1)]
    duplicates = [(20, 3, 20, True)] * 2 + [(21, 3, 20, False)]
    assert dedup(spark, rows) == [(None, 3, 20, False), *singletons, *duplicates]


def test_threshold_is_applied_in_double_precision(spark):
    def make_vector_with_cosine(cosine: float) -> list[float]:
        return [cosine, math.sqrt(1 - cosine**2)]

    rows = [(0, [1.0, 0.0], 0), (1, make_vector_with_cosine(0.930001), 0)]
    rows += [(2, [1.0, 0.0], 1), (3, make_vector_with_cosine(0.929999), 1)]
    assert [row[1:3] for row in dedup(spark, rows)] == [(1, 0), (1, 0), (0, 2), (0, 3)]


def test_empty_input_returns_no_rows(spark):
    assert dedup(spark, []) == []


def test_hnsw_reaches_audited_recall_without_full_scan():
    unit_vectors = l2_normalize(generate_vectors_with_duplicates(4000, 64))
    graph = HNSWGraph.of(unit_vectors)
    ground_truth = unit_vectors @ unit_vectors.T >= 0.93
    beam_width, recall = tune_beam_width(graph, unit_vectors, 0.93, min_recall=0.99)
    assert len(graph.layers) >= 3 and beam_width <= 128 and recall >= 0.99
    matches = np.vstack(
        [
            graph.within(batch, 0.93, beam_width)
            for batch in np.array_split(unit_vectors, 10)
        ]
    )
    assert (
        (matches & ground_truth).sum(axis=1) / ground_truth.sum(axis=1)
    ).mean() > 0.97


def test_tuning_increases_beam_width_for_degraded_graph():
    unit_vectors = l2_normalize(generate_vectors_with_duplicates(1000, 64))
    graph = HNSWGraph.of(unit_vectors)
    baseline_width, _ = tune_beam_width(graph, unit_vectors, 0.93, min_recall=0.99)
    for layer in graph.layers:
        layer[:, 3:] = -1
    assert (
        INITIAL_BEAM_WIDTH
        <= baseline_width
        < tune_beam_width(
            HNSWGraph(unit_vectors, graph.layers), unit_vectors, 0.93, 0.99
        )[0]
    )
