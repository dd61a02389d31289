"""A Burkhard-Keller tree of 64-bit fingerprints, built and searched one level at a time.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, a query at
distance d from the node can only match in the subtrees keyed from d - radius to d + radius.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from dockwise.llm.ragged import lengths_to_offsets, spans

# Maximum number of (query, node) pairs visited in one step.
_BATCH_SIZE = 1 << 14

# Entry d masks the edges with a distance less than d. Bit 0 represents distance 1.
_LOW_BIT_MASKS = np.array(
    [(1 << min(max(distance - 1, 0), 64)) - 1 for distance in range(130)], np.uint64
)


@dataclass(frozen=True)
class BKTree:
    """A BK-tree stored in breadth-first order, with a bitmask of child distances per node."""

    fingerprints: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> Self:
        """Build a tree from one or more unsigned fingerprints, ignoring duplicates and order."""
        distinct = np.unique(fingerprints)
        nodes, pending = distinct[:1], distinct[1:]
        edges = np.zeros(len(distinct), np.uint64)
        parents = np.zeros(len(pending), np.int64)
        while len(pending):
            edge_ids = parents * 64 + np.bitwise_count(pending ^ nodes[parents]) - 1
            # The first fingerprint on each edge becomes the child; the rest go into its subtree.
            new_edges, first_indices, children = np.unique(
                edge_ids, return_index=True, return_inverse=True
            )
            np.bitwise_or.at(
                edges,
                new_edges // 64,
                np.uint64(1) << (new_edges % 64).astype(np.uint64),
            )
            parents = np.delete(children + len(nodes), first_indices)
            nodes = np.append(nodes, pending[first_indices])
            pending = np.delete(pending, first_indices)
        return cls(nodes, edges)

    def within(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query and node indices for all pairs within Hamming distance `radius`."""
        child_offsets = 1 + lengths_to_offsets(np.bitwise_count(self.edges))
        all_distances = np.arange(65)
        below_range_masks = _LOW_BIT_MASKS[np.maximum(all_distances - radius, 0)]
        in_range_masks = _LOW_BIT_MASKS[all_distances + radius + 1] & ~below_range_masks
        stack = [(np.arange(len(queries)), np.zeros(len(queries), np.int64))]
        while stack:
            query_indices, nodes = stack.pop()
            if len(query_indices) > _BATCH_SIZE:
                stack.append((query_indices[_BATCH_SIZE:], nodes[_BATCH_SIZE:]))
                query_indices = query_indices[:_BATCH_SIZE]
                nodes = nodes[:_BATCH_SIZE]
            distances = np.bitwise_count(
                queries[query_indices] ^ self.fingerprints[nodes]
            ).astype(np.intp)
            is_match = distances <= radius
            yield query_indices[is_match], nodes[is_match]
            edges = self.edges[nodes]
            starts = child_offsets[nodes] + np.bitwise_count(
                edges & below_range_masks[distances]
            )
            counts = np.bitwise_count(edges & in_range_masks[distances]).astype(np.intp)
            if counts.any():
                stack.append((np.repeat(query_indices, counts), spans(starts, counts)))
