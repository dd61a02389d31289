"""Connected components by randomised contraction.

In each iteration, every task contracts the components in its partition of the edges. Only roots
with conflicting labels across tasks go on to the next iteration. Roots are picked in a new random
order each time, so the graph shrinks by a constant factor and even a long chain takes O(log n)
iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from dockwise.operators.groups import join_totals
from dockwise.runtime import checkpoint_compacted, pickle_module_by_value

pickle_module_by_value(__name__)

# Bounds task memory: at Arrow's default batch size, a task merges a million edges at a time.
_BATCHES_PER_MERGE = 100


def connected_components(edges: DataFrame, locality: str) -> DataFrame:
    """Label each `node` in the string edges `a`-`b` with a representative node as its `component`.

    `locality` names a column that tends to be equal within a component. It only affects speed:
    a component whose edges are colocated in one task is resolved in the first iteration.
    """
    partitioned_edges = _colocate_edges(edges, locality)
    labels_by_iteration = []
    for seed in count():
        contracted = partitioned_edges.mapInPandas(
            partial(_contract_edges, seed=seed), "node string, root string"
        )
        roots = checkpoint_compacted(contracted)
        labels = roots.groupBy("node").agg(F.min("root").alias("component"))
        labels_by_iteration.append(labels)
        conflicts = join_totals(roots, labels, ["node"]).where("root != component")
        remaining_edges = checkpoint_compacted(
            conflicts.select("root", "component").toDF("a", "b").distinct()
        )
        if remaining_edges.isEmpty():
            break
        partitioned_edges = _colocate_edges(
            remaining_edges.union(remaining_edges.select("b", "a")), "a"
        )

    components = labels_by_iteration.pop()
    for labels in reversed(labels_by_iteration):
        final_labels = components.toDF("component", "final")
        components = join_totals(labels, final_labels, ["component"], "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def _colocate_edges(edges: DataFrame, column: str) -> DataFrame:
    """Rebalance edges by `column` and sort within partitions. Skewed partitions may be split."""
    return edges.hint("rebalance", column).sortWithinPartitions(column).select("a", "b")


def _contract_edges(
    batches: Iterator[pd.DataFrame], seed: int
) -> Iterator[pd.DataFrame]:
    for chunk in batched(batches, _BATCHES_PER_MERGE):
        endpoints, nodes = pd.factorize(pd.concat(chunk)[["a", "b"]].to_numpy().ravel())
        # All tasks use the same hash order, so tasks that share nodes tend to pick the same roots.
        order = np.argsort(
            pd.util.hash_array(nodes, hash_key=f"{seed:016d}", categorize=False)
        )
        endpoints = np.argsort(order)[endpoints]
        nodes = nodes[order]
        roots = label_components(endpoints[0::2], endpoints[1::2], len(nodes))
        yield pd.DataFrame({"node": nodes, "root": nodes[roots]})


def label_components(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Map each node index to the smallest index in its connected component."""
    parent = np.arange(num_nodes)
    while (unmerged := parent[src] != parent[dst]).any():
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    return parent
