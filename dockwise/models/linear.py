"""Shared model components: a profile table of baseline values and a linear formula.

The profile grows with the number of stations or cities, so it is aggregated and joined as a regular
DataFrame. The formula has only a few weights, is fitted with MLlib, and is evaluated as a native
column expression.
"""

import json
import logging
import math
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit

from dockwise.errors import NotLoadedError
from dockwise.functions.columns import null_to_zero
from dockwise.operators.groups import join_totals
from dockwise.runtime import cached
from dockwise.warehouse.files import Folder

logger = logging.getLogger(__name__)

# Iteration limit for iterative solvers. Reaching it logs a warning.
MAX_ITERATIONS = 100

# Minimal L2 regularisation, so that constant or duplicate features do not make the fit singular.
_RIDGE = 1e-5

# Numeric columns by name.
Features = Mapping[str, Column]


@dataclass(frozen=True)
class Formula:
    """An intercept and a weight per named feature."""

    intercept: float
    weights: dict[str, float]

    def of(self, features: Features) -> Column:
        """Evaluate the formula for each row."""
        terms = (weight * features[name] for name, weight in self.weights.items())
        return sum(terms, start=lit(self.intercept))


@dataclass(frozen=True)
class Model:
    """The profile and formula needed for scoring. `predicts` is the output column name."""

    predicts: str
    profile: DataFrame
    formula: Formula

    def save(self, path: str) -> None:
        """Save the model to a new directory. `model.json` is written last, as a commit marker."""
        self.profile.write.parquet(f"{path}/profile")
        metadata = {
            "predicts": self.predicts,
            "profile": self.profile.schema.toDDL(),
            "formula": asdict(self.formula),
        }
        Folder(self.profile.sparkSession, path).create(
            "model.json", json.dumps(metadata).encode()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        model_dir = Folder(spark, path)
        if not model_dir.has("model.json"):
            raise NotLoadedError("model", path)
        metadata = json.loads(model_dir.read_text("model.json"))
        profile = spark.read.schema(metadata["profile"]).parquet(f"{path}/profile")
        return cls(metadata["predicts"], profile, Formula(**metadata["formula"]))


def build_profile(df: DataFrame, keys: Sequence[str], values: Features) -> DataFrame:
    """Return the number of `samples` and each value's `total_<name>` per key."""
    totals = (
        F.sum(value.cast("double")).alias(f"total_{name}")
        for name, value in values.items()
    )
    return df.groupBy(*keys).agg(count("*").alias("samples"), *totals)


def with_profile(df: DataFrame, profile: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join the profile's counts and totals, filling in 0 for unmatched keys."""
    stats = {name: null_to_zero(name) for name in profile.columns if name not in keys}
    return df.join(profile, list(keys), "left").withColumns(stats)


def with_profile_no_shuffle(
    df: DataFrame, profile: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like `with_profile`, but avoids shuffling `df` if it is partitioned by the first key.

    Intended for profiles with only a few rows per value of the first key.
    """
    partition_key, *other_keys = keys
    aliases = {name: f"_{name}" for name in keys}
    # Spark would repartition by all equi-join keys, so match the other keys with range conditions.
    range_conditions = (
        col(name).between(col(aliases[name]), col(aliases[name])) for name in other_keys
    )
    join_conditions = [
        col(partition_key) == col(aliases[partition_key]),
        *range_conditions,
    ]
    stats = {name: null_to_zero(name) for name in profile.columns if name not in keys}
    joined_df = df.join(
        profile.withColumnsRenamed(aliases).hint("merge"), join_conditions, "left"
    )
    return joined_df.drop(*aliases.values()).withColumns(stats)


def with_leave_one_out_profile(
    df: DataFrame,
    keys: Sequence[str],
    values: Features,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Add per-key counts and totals that exclude the current row.

    If given, `profile` must include every row of `df`. Excluding the current row prevents target
    leakage when the totals are used as features.
    """
    if profile is None:
        profile = build_profile(df, keys, values)
    row_stats = {
        "samples": lit(1),
        **{f"total_{name}": value for name, value in values.items()},
    }
    leave_one_out = {
        name: col(name) - contribution for name, contribution in row_stats.items()
    }
    return join_totals(df, profile, keys).withColumns(leave_one_out)


def with_leave_one_out_profile_no_shuffle(
    df: DataFrame, keys: Sequence[str], values: Features
) -> DataFrame:
    """Like `with_leave_one_out_profile`, but uses a window and is intended for small groups.

    Avoids a shuffle if `df` is already partitioned by one of the keys.
    """
    window = Window.partitionBy(*keys)
    totals = {
        f"total_{name}": F.sum(value.cast("double")).over(window) - value
        for name, value in values.items()
    }
    leave_one_out = {"samples": count("*").over(window) - 1, **totals}
    return df.dropna(subset=list(keys)).withColumns(leave_one_out)


def fit_least_squares(
    df: DataFrame, features: Features, label: Column, cache: bool = True
) -> Formula:
    """Fit a linear regression. If the label is constant, the formula is just that constant.

    With `cache`, the input is read only once, at the cost of an uncompressed copy of the features.
    """
    examples = _build_training_examples(df, features, label)
    with cached(examples) if cache else nullcontext():
        num_rows, label_sum, label_varies = _label_summary(examples)
        if not label_varies:
            return Formula(label_sum / num_rows if num_rows else 0.0, {})
        estimator = LinearRegression(solver="normal", regParam=_RIDGE)
        return _extract_formula(_fit(estimator, examples), features)


def fit_log_odds(df: DataFrame, features: Features, label: Column) -> Formula:
    """Fit a logistic regression. If the label is constant, the formula is its smoothed log-odds.

    MLlib iterates over its own copy of the features, so they are not cached here as well. `df` is
    read a few times before that, so it should be cheap to recompute.
    """
    examples = _build_training_examples(df, features, label)
    num_rows, num_positives, label_varies = _label_summary(examples)
    if not label_varies:
        return Formula(
            math.log((num_positives + 1) / (num_rows - num_positives + 1)), {}
        )
    estimator = LogisticRegression(regParam=_RIDGE, maxIter=MAX_ITERATIONS, tol=1e-5)
    model = _fit(estimator, examples)
    warn_if_not_converged(model, model.summary.totalIterations)
    return _extract_formula(model, features)


def warn_if_not_converged(model: Transformer, iterations: int) -> None:
    """Log a warning if training stopped at the iteration limit."""
    if iterations >= model.getMaxIter():
        name = type(model).__name__
        logger.warning(
            "%s stopped at %d iterations and may not have converged.", name, iterations
        )


def _build_training_examples(
    df: DataFrame, features: Features, label: Column
) -> DataFrame:
    feature_array = array(*(feature.cast("double") for feature in features.values()))
    return df.select(
        label.cast("double").alias("label"), feature_array.alias("features")
    )


def _label_summary(examples: DataFrame) -> tuple[int, float, bool]:
    label_varies = F.min("label") < F.max("label")
    return examples.agg(count("*"), null_to_zero(F.sum("label")), label_varies).first()


def _fit(estimator: Estimator, examples: DataFrame) -> Transformer:
    return estimator.fit(
        examples.withColumn("features", array_to_vector(col("features")))
    )


def _extract_formula(model: Transformer, features: Features) -> Formula:
    weights = dict(zip(features, model.coefficients.toArray().tolist(), strict=True))
    return Formula(model.intercept, weights)
