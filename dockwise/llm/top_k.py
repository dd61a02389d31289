"""Exact top-k inner product search with term-at-a-time scoring.

Queries and candidates are hash-partitioned into blocks, and each task processes one block pair. It
builds an inverted index of the candidates, accumulates weighted postings into a dense score array
per query, and selects the top k with a partial sort. Spark then merges the per-block results.
Nothing is broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from dockwise.functions.columns import null_to_zero
from dockwise.llm.frames import is_finite
from dockwise.llm.ragged import Ragged, group_by_row
from dockwise.llm.workers import prepare_workers
from dockwise.operators.ranking import top_n_per_group
from dockwise.runtime import checkpoint_compacted

MAX_SCORE = np.iinfo(np.int64).max

# Approximate maximum number of weights per block. Bounds task memory regardless of row width.
BLOCK_WEIGHTS = 1 << 20

# Query-candidate pairs scored per batch, sized so that the score arrays fit in the CPU cache.
_SCORES_PER_BATCH = 1 << 16

_EXCLUDED_SCORE = -MAX_SCORE - 1
_HIT_SCHEMA = pa.schema(dict.fromkeys(("query_id", "query", "id", "score"), pa.int64()))


def quantise_vectors(
    df: DataFrame, id_col: str, vector_col: str, scale: int
) -> DataFrame:
    """Convert dense vectors to sparse rows, quantising each component to floor(scale * x).

    Null vectors and vectors containing null or non-finite values are dropped. Weights are clamped
    to the 64-bit integer range.
    """

    def to_entry(component: Column, position: Column) -> Column:
        weight = floor(component.cast("double") * scale)
        return struct(position.cast("bigint").alias("term"), weight.alias("weight"))

    entries = F.filter(
        transform(vector_col, to_entry), lambda entry: entry["weight"] != 0
    )
    sparse_df = (
        df.where(is_finite(col(vector_col)))
        .select(id_col, entries)
        .toDF("id", "entries")
    )
    return sparse_df.select("id", "entries.term", "entries.weight").toDF(
        "id", "terms", "weights"
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 16_384
) -> DataFrame:
    """Return `query_id`, `rank`, `id` and `score` for each query's top `k` candidates.

    Both inputs have an integer `id`, distinct integer `terms` and matching integer `weights`.
    Candidates with the same id as the query are excluded. Ties go to the smaller id, and all
    candidates are returned if there are fewer than `k`. A row without terms scores 0. Scores are
    exact, except that they are clamped to [-`MAX_SCORE`, `MAX_SCORE`].

    Rows with a null anywhere in these columns are dropped. Duplicate candidates take one rank each.
    Identical queries are deduplicated, while different queries that share an id are ranked
    separately. Other columns are ignored, and the result is empty if either input is empty.
    """
    prepare_workers(queries.sparkSession)
    queries, candidates = _distinct_rows(queries), _distinct_rows(candidates)
    query_blocks, candidate_blocks = (
        block_count(df, block_rows) for df in (queries, candidates)
    )
    query_side = queries.withColumns(
        {
            "row_block": _assign_block_id(query_blocks),
            "column_block": _explode_block_ids(candidate_blocks),
        }
    )
    candidate_side = candidates.withColumns(
        {
            "row_block": _explode_block_ids(query_blocks),
            "column_block": _assign_block_id(candidate_blocks),
        }
    )
    block_keys = "row_block", "column_block"
    # Re-alias the columns to avoid an ambiguous self-join when both sides come from the same table.
    query_side = query_side.toDF(*query_side.columns).groupBy(*block_keys)
    hits = query_side.cogroup(candidate_side.groupBy(*block_keys)).applyInArrow(
        lambda left, right: pa.Table.from_batches(
            _search_block(left, right, k), _HIT_SCHEMA
        ),
        ", ".join(f"{name} bigint" for name in _HIT_SCHEMA.names),
    )
    top_hits = top_n_per_group(hits, ["query_id", "query"], [desc("score"), "id"], k)
    return top_hits.select("query_id", col("position").alias("rank"), "id", "score")


def block_count(df: DataFrame, block_rows: int) -> int:
    """Return the minimum number of task-sized blocks, as the other side is replicated to each."""
    num_rows, num_weights = df.agg(
        count("*"), null_to_zero(F.sum(F.size("weights")))
    ).first()
    return max(num_rows // block_rows, min(num_weights // BLOCK_WEIGHTS, num_rows)) + 1


def _distinct_rows(df: DataFrame) -> DataFrame:
    """Deduplicate and count valid rows. Duplicates would hash to the same block and cause skew."""
    non_null_sizes = [F.size(array_compact(name)) for name in ("terms", "weights")]
    is_complete = least(*non_null_sizes) == greatest(F.size("terms"), F.size("weights"))
    valid_df = df.dropna(subset=["id", "terms", "weights"]).where(is_complete)
    counts_df = valid_df.groupBy(
        col("id").cast("bigint").alias("id"), "terms", "weights"
    ).count()
    return checkpoint_compacted(
        counts_df.withColumn("key", xxhash64("id", "terms", "weights"))
    )


def _assign_block_id(num_blocks: int) -> Column:
    return pmod("key", lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


@dataclass(frozen=True)
class _Postings:
    """Inverted index of a block: sorted terms, each with its row indices and weights."""

    size: int
    terms: np.ndarray
    rows: Ragged
    weights: Ragged
    largest_norm: float

    @classmethod
    def of(cls, block: pa.Table) -> Self:
        weights = Ragged.of_lists(block["weights"].cast(pa.list_(pa.int64())))
        terms, term_indices = np.unique(
            Ragged.of_lists(block["terms"]).values, return_inverse=True
        )
        entries = group_by_row(term_indices, np.arange(len(term_indices)), len(terms))
        squared_norms = weights.holding(weights.values.astype(float) ** 2).reduce(
            np.add
        )
        return cls(
            len(block),
            terms,
            entries.holding(weights.owners[entries.values]),
            entries.holding(weights.values[entries.values]),
            np.sqrt(squared_norms.max()),
        )


def _accumulate_scores(queries: _Postings, index: _Postings) -> np.ndarray:
    # Scores are bounded by the product of the norms. Use Python integers if int64 could overflow.
    dtype = (
        np.int64
        if queries.largest_norm * index.largest_norm < MAX_SCORE / 2
        else object
    )
    scores = np.zeros((queries.size, index.size), dtype)
    positions = np.searchsorted(index.terms, queries.terms)
    for i in np.flatnonzero(
        np.searchsorted(index.terms, queries.terms, "right") > positions
    ):
        query_rows = queries.rows.row(i)
        query_weights = queries.weights.row(i).astype(dtype)
        rows = index.rows.row(positions[i])
        weights = index.weights.row(positions[i]).astype(dtype)
        if 4 * len(rows) < index.size:
            scores[np.ix_(query_rows, rows)] += np.outer(query_weights, weights)
        else:
            # Densify a long posting list once for all queries, then update whole score rows.
            dense_weights = np.zeros(index.size, dtype)
            dense_weights[rows] = weights
            scores[query_rows] += np.outer(query_weights, dense_weights)
    return scores.clip(-MAX_SCORE, MAX_SCORE).astype(np.int64)


def _select_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top `k` scores, unsorted. Ties go to the lowest index."""
    k = min(k, scores.shape[1])
    kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
    above = scores > kth_score
    tied = scores == kth_score
    ties_needed = k - above.sum(axis=1, keepdims=True)
    return np.nonzero(
        (above | tied & (tied.cumsum(axis=1) <= ties_needed))
        & (scores != _EXCLUDED_SCORE)
    )


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    if not len(candidates):
        return
    candidates = candidates.sort_by("id")
    index = _Postings.of(candidates)
    candidate_ids = candidates["id"].to_numpy()
    repeat_counts = np.minimum(candidates["count"].to_numpy(), k)
    batch_size = max(_SCORES_PER_BATCH // len(candidates), 1)
    for start in range(0, len(queries), batch_size):
        query_batch = queries.slice(start, batch_size)
        query_ids = query_batch["id"].to_numpy()
        query_keys = query_batch["key"].to_numpy()
        scores = _accumulate_scores(_Postings.of(query_batch), index)
        scores[query_ids[:, None] == candidate_ids] = _EXCLUDED_SCORE
        rows, columns = _select_top_k(scores, k)
        rows, columns = np.repeat([rows, columns], repeat_counts[columns], axis=1)
        hits = [
            query_ids[rows],
            query_keys[rows],
            candidate_ids[columns],
            scores[rows, columns],
        ]
        yield pa.record_batch(hits, schema=_HIT_SCHEMA)
