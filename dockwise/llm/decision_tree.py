"""A classification tree trained on a small labelled table and applied as a `CASE WHEN` expression.

MLlib's trees predict one row at a time. This one can also classify array elements, which avoids
exploding a page's blocks and shuffling to regroup them.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class Split:
    """Rows whose feature is at most the threshold go to `low`, the others to `high`."""

    feature: str
    threshold: float
    low: "Tree"
    high: "Tree"


Tree = Split | bool


def fit_tree(
    features: pd.DataFrame, labels: np.ndarray, max_depth: int, min_leaf: int
) -> Tree:
    """Fit a tree by minimising Gini impurity at each split; ties go to the earlier feature.

    A leaf predicts true unless most of its labels are false, so empty input predicts true.
    """
    majority_label = bool(2 * labels.sum() >= len(labels))
    if max_depth == 0 or labels.all() or not labels.any():
        return majority_label
    splits = {
        name: _find_best_split(features[name].to_numpy(float), labels, min_leaf)
        for name in features
    }
    feature = min(splits, key=lambda name: splits[name][0])
    impurity, threshold = splits[feature]
    if impurity == np.inf:
        return majority_label
    is_low = (features[feature] <= threshold).to_numpy()
    low, high = (
        fit_tree(features[mask], labels[mask], max_depth - 1, min_leaf)
        for mask in (is_low, ~is_low)
    )
    return low if low == high else Split(feature, threshold, low, high)


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    order = np.argsort(values, kind="stable")
    values = values[order]
    positives_low = np.cumsum(labels[order])[:-1]
    num_low = np.arange(1, len(values))
    num_high = len(values) - num_low
    positives_high = labels.sum() - positives_low
    impurity = positives_low * (1 - positives_low / num_low) + positives_high * (
        1 - positives_high / num_high
    )
    impurity[(np.diff(values) == 0) | (np.minimum(num_low, num_high) < min_leaf)] = (
        np.inf
    )
    best_index = impurity.argmin()
    return round(impurity[best_index], 9), float(
        values[best_index : best_index + 2].mean()
    )


def predict(tree: Tree, features: Mapping[str, Column]) -> Column:
    """Return the tree's prediction as an expression over the given feature columns."""
    if isinstance(tree, bool):
        return lit(tree)
    is_low = features[tree.feature] <= tree.threshold
    return when(is_low, predict(tree.low, features)).otherwise(
        predict(tree.high, features)
    )
