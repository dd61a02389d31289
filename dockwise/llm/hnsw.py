"""A hierarchical navigable small-world (HNSW) graph of unit vectors (Malkov and Yashunin, 2016).

Queries traverse the graph in lockstep and nodes are inserted in small batches, so all the work is
vectorised. Nodes arrive in random order, and each layer contains a prefix of them.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from dockwise.llm.ragged import Ragged, group_by_row

# Maximum neighbours for a new node (M in the paper). A node's degree may grow to twice this, and
# each layer is smaller than the one below by this factor.
MAX_NEIGHBOURS = 12
_EF_CONSTRUCTION = 32
_MAX_BATCH_SIZE = 256

# A range search also expands nodes whose cosine similarity is up to this far below the threshold.
_DETOUR = 0.05

# Limits the number of array elements gathered in one step.
_CHUNK_SIZE = 1 << 20

_NO_NODE = -1


def paired_inner_products(
    left: np.ndarray,
    right: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Return the inner product of `left[left_indices[i]]` and `right[right_indices[i]]` for each `i`."""
    products = np.empty(len(left_indices), left.dtype)
    chunk_rows = max(_CHUNK_SIZE // left.shape[1], 1)
    for start in range(0, len(left_indices), chunk_rows):
        chunk = slice(start, start + chunk_rows)
        products[chunk] = np.einsum(
            "ij,ij->i", left[left_indices[chunk]], right[right_indices[chunk]]
        )
    return products


@dataclass(frozen=True)
class HNSWGraph:
    """Unit vectors and the adjacency lists of each layer, from the bottom layer up."""

    units: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def of(cls, unit_vectors: np.ndarray) -> Self:
        """Build a graph from one or more unit vectors, which must be in random order."""
        layer_sizes = [len(unit_vectors)]
        while layer_sizes[-1] >= 2 * MAX_NEIGHBOURS:
            layer_sizes.append(layer_sizes[-1] // MAX_NEIGHBOURS)
        graph = cls(
            unit_vectors,
            [
                np.full((size, 2 * MAX_NEIGHBOURS), _NO_NODE, np.int32)
                for size in layer_sizes
            ],
        )
        start = 1
        while start < len(unit_vectors):
            end = min(
                start + min(start, _MAX_BATCH_SIZE),
                *(size for size in layer_sizes if size > start)
            )
            graph._insert(np.arange(start, end))
            start = end
        return graph

    def within(
        self, queries: np.ndarray, min_cosine: float, beam_width: int
    ) -> np.ndarray:
        """Return a mask of the nodes found with similarity at least `min_cosine`, one row per query.

        A beam search finds the nearest nodes. The search then expands along all edges from those
        that are similar enough, so it can find a cluster of any size. Falls back to a brute-force
        scan if the beam covers the whole graph.
        """
        if beam_width >= len(self.units):
            return queries @ self.units.T >= min_cosine
        nodes = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:0:-1]:
            nodes = self._nearest(layer, queries, nodes, 1)
        nodes = self._nearest(self.layers[0], queries, nodes, beam_width)

        num_nodes = len(self.units)
        visited, is_match = np.zeros((2, len(queries) * num_nodes), bool)
        stack = [
            (np.arange(len(queries))[:, None] * num_nodes + nodes)[nodes != _NO_NODE]
        ]
        pending = np.empty(0, np.int64)
        while stack:
            candidates = stack.pop()
            pair_ids, _ = np.unique(
                candidates[~visited[candidates]], return_counts=True
            )
            visited[pair_ids] = True
            cosines = paired_inner_products(
                queries, self.units, pair_ids // num_nodes, pair_ids % num_nodes
            )
            is_match[pair_ids[cosines >= min_cosine]] = True
            pending = np.append(pending, pair_ids[cosines >= min_cosine - _DETOUR])
            frontier, pending = np.split(pending, [_CHUNK_SIZE // (4 * MAX_NEIGHBOURS)])
            if len(frontier):
                neighbours = self._both_ways.take(frontier % num_nodes)
                stack.append(
                    np.repeat(frontier // num_nodes * num_nodes, neighbours.lengths)
                    + neighbours.values
                )
        return is_match.reshape(len(queries), num_nodes)

    @cached_property
    def _both_ways(self) -> Ragged:
        """Undirected bottom-layer adjacency lists, so nodes without incoming edges are reachable."""
        num_nodes = len(self.units)
        sources, slots = np.nonzero(self.layers[0] != _NO_NODE)
        targets = self.layers[0][sources, slots].astype(np.int64)
        edges = np.union1d(sources * num_nodes + targets, targets * num_nodes + sources)
        return group_by_row(edges // num_nodes, edges % num_nodes, num_nodes)

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute the cosine similarities between each query and its row of nodes."""
        cosines = (self.units[nodes] @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == _NO_NODE, -np.inf, cosines)

    def _nearest(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Beam-search one layer, expanding each query's best unexpanded node until none remain."""
        result = np.empty((len(queries), beam_width), np.int32)
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        active_queries = np.arange(len(queries))
        candidates = entry_points
        beam = np.full(result.shape, _NO_NODE, np.int32)
        cosines = np.full(beam.shape, -np.inf, np.float32)
        unexpanded = np.zeros(beam.shape, bool)
        while len(active_queries):
            new_nodes = np.where(
                visited[active_queries[:, None], candidates], _NO_NODE, candidates
            )
            visited[active_queries[:, None], candidates] = True
            cosines = np.hstack(
                [cosines, self._cosines(queries[active_queries], new_nodes)]
            )
            top_k = (
                np.arange(len(active_queries))[:, None],
                np.argsort(-cosines, kind="stable")[:, :beam_width],
            )
            beam = np.hstack([beam, new_nodes])[top_k]
            cosines = cosines[top_k]
            unexpanded = np.hstack([unexpanded, new_nodes != _NO_NODE])[top_k]

            is_active = unexpanded.any(axis=1)
            result[active_queries[~is_active]] = beam[~is_active]
            active_queries = active_queries[is_active]
            unexpanded = unexpanded[is_active]
            beam = beam[is_active]
            cosines = cosines[is_active]
            to_expand = np.arange(len(active_queries)), unexpanded.argmax(axis=1)
            unexpanded[to_expand] = False
            candidates = layer[beam[to_expand]]
        return result

    def _insert(self, batch: np.ndarray) -> None:
        """Insert a batch of nodes that belong to the same layers, from the top layer down."""
        queries = self.units[batch]
        # Nodes in this batch are not reachable through the graph yet, so compare them directly.
        batch_cosines = queries @ queries.T
        np.fill_diagonal(batch_cosines, -np.inf)
        batch_neighbours = batch[
            np.argsort(-batch_cosines)[:, : min(MAX_NEIGHBOURS, len(batch) - 1)]
        ]
        nodes = np.zeros((len(batch), 1), np.int32)
        for layer in reversed(self.layers):
            in_layer = batch[0] < len(layer)
            nodes = self._nearest(
                layer, queries, nodes, _EF_CONSTRUCTION if in_layer else 1
            )
            if in_layer:
                layer[batch, :MAX_NEIGHBOURS] = self._diverse(
                    batch, np.hstack([nodes, batch_neighbours]), MAX_NEIGHBOURS
                )
                self._link_back(layer, batch)

    def _link_back(self, layer: np.ndarray, batch: np.ndarray) -> None:
        """Add reverse edges for the batch, and prune neighbour lists that exceed the maximum degree."""
        rows, slots = np.nonzero(layer[batch] != _NO_NODE)
        sources = batch[rows]
        targets = layer[batch[rows], slots]
        is_one_way = (layer[targets] != sources[:, None]).all(axis=1)
        targets, target_indices = np.unique(targets[is_one_way], return_inverse=True)
        incoming = group_by_row(target_indices, sources[is_one_way], len(targets))
        while len(targets):
            # Add at most `MAX_NEIGHBOURS` neighbours per node per round to bound pairwise comparisons.
            positions = (
                np.arange(len(incoming.values)) - incoming.offsets[incoming.owners]
            )
            in_round = positions < MAX_NEIGHBOURS
            new_neighbours = np.full((len(targets), MAX_NEIGHBOURS), _NO_NODE, np.int32)
            new_neighbours[incoming.owners[in_round], positions[in_round]] = (
                incoming.values[in_round]
            )
            neighbours = -np.sort(-np.hstack([layer[targets], new_neighbours]))
            layer[targets] = neighbours[:, : 2 * MAX_NEIGHBOURS]
            over_limit = neighbours[:, 2 * MAX_NEIGHBOURS] != _NO_NODE
            layer[targets[over_limit]] = self._diverse(
                targets[over_limit], neighbours[over_limit], 2 * MAX_NEIGHBOURS
            )
            pending = np.flatnonzero(incoming.lengths > MAX_NEIGHBOURS)
            targets = targets[pending]
            incoming = incoming.where(~in_round).take(pending)

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select neighbours nearest first, pruning any closer to a selected one than to the node."""
        cosines = self._cosines(self.units[nodes], candidates)
        rows = np.arange(len(nodes))[:, None]
        order = np.argsort(-cosines, kind="stable")
        candidates = candidates[rows, order]
        cosines = cosines[rows, order]
        vectors = self.units[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]
        is_selected = candidates != _NO_NODE
        for rank in range(candidates.shape[1] - 1):
            is_selected[:, rank + 1 :] &= ~(
                is_selected[:, rank, None] & dominates[:, rank, rank + 1 :]
            )
        selected_indices = np.argsort(~is_selected, kind="stable")[:, :max_neighbours]
        return np.where(is_selected, candidates, _NO_NODE)[rows, selected_indices]
