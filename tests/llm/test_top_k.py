"""Top-k search against sorting all inner products."""

import math
from random import Random

import pytest

from dockwise.llm.top_k import MAX_SCORE, block_count, quantise_vectors, top_k
from tests.builders import values
from tests.llm.corpus import with_conflicting_columns


def search(spark, rows, k, **options):
    df = with_conflicting_columns(
        spark.createDataFrame(rows, "n long, v array<double>"), "id"
    )
    sparse_df = with_conflicting_columns(quantise_vectors(df, "n", "v", scale=4))
    return values(top_k(sparse_df.where("id % 10 = 0"), sparse_df, k, **options))


def brute_force_top_k(rows, k):
    quantised = [(n, [math.floor(4 * x) for x in vector]) for n, vector in rows]
    result = []
    for query_id, query_vec in quantised:
        candidates = [
            (-math.sumprod(query_vec, vec), n) for n, vec in quantised if n != query_id
        ]
        top = sorted(candidates)[:k] if query_id % 10 == 0 else []
        result += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(top, 1)
        ]
    return sorted(result)


@pytest.mark.parametrize(("density", "block_rows"), [(1, 4096), (1, 16), (0.1, 100)])
def test_matches_brute_force_across_block_sizes_sparsity_and_ties(
    spark, density, block_rows
):
    rng = Random(1)
    rows = [
        (n, [rng.uniform(-0.6, 0.6) * (rng.random() < density) for _ in range(12)])
        for n in range(-100, 300)
    ]
    assert search(spark, rows, 7, block_rows=block_rows) == brute_force_top_k(rows, 7)


@pytest.mark.parametrize(("width", "blocks"), [(0, 3), (64, 3), (4096, 10)])
def test_block_count_increases_for_wide_rows(spark, width, blocks):
    df = spark.range(2500).selectExpr(f"array_repeat(id, {width}) AS weights")
    assert block_count(df, block_rows=1000) == blocks


def test_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf], [-math.inf]]
    rows = [(10 * n, vector) for n, vector in enumerate(invalid_vectors, 1)] + [
        (None, [9.0])
    ]
    rows += [
        (0, [1.0, 1.0]),
        (1, []),
        (2, [0.0, 0.0]),
        (3, [-0.1]),
        (4, [0.0, 1.0, 5.0]),
    ]
    assert search(spark, rows, 10) == [
        (0, 1, 4, 16),
        (0, 2, 1, 0),
        (0, 3, 2, 0),
        (0, 4, 3, -4),
    ]


def test_duplicate_rows(spark):
    rows = [(0, [1.0])] * 2 + [(1, [2.0])] * 2 + [(2, [1.0])] * 5000
    assert search(spark, rows, 3, block_rows=2) == [
        (0, 1, 1, 32),
        (0, 2, 1, 32),
        (0, 3, 2, 16),
    ]


def test_large_scores_are_exact_up_to_max_score(spark):
    rows = [
        (0, [2.0**40, 2.0**40, 0.25]),
        (1, [2.0**40, -(2.0**40), 0.75]),
        (2, [1e300]),
    ]
    assert search(spark, rows, 2) == [(0, 1, 2, MAX_SCORE), (0, 2, 1, 3)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert search(spark, rows, 3) == []
