"""Character-level Markov models that distinguish random strings from ordinary identifiers."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dockwise.llm.frames import sanitise_text
from dockwise.llm.ragged import Ragged
from dockwise.llm.workers import Columns, sum_batches_by_key

# Characters used in keys and identifiers. Symbol 0 is any other character or start-of-string padding.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
_BASE = len(ALPHABET) + 1
_SYMBOLS = np.array([ALPHABET.find(chr(byte)) + 1 for byte in range(256)])

# Trigram model: each character is conditioned on the previous two.
_ORDER = 3

# Number of observations at which a context has the same weight as its lower-order context.
_SMOOTHING = 30


@dataclass(frozen=True)
class RandomnessModel:
    """The log-likelihood ratio (random vs. ordinary) of the last character of each trigram."""

    gains: np.ndarray

    def log_ratios(self, strings: pa.Array) -> np.ndarray:
        """Return the log-likelihood ratio of each string; positive means more likely random."""
        trigrams = _encode_trigrams(strings)
        return trigrams.holding(self.gains[trigrams.values]).reduce(np.add)


def train_randomness(samples: DataFrame) -> RandomnessModel:
    """Train a model on character transitions in (`sample`, `is_random`) rows with a non-null label.

    The alphabet size limits the model to about a megabyte. With no samples, every ratio is 0.
    """
    labelled_df = samples.dropna(subset=["is_random"]).select(
        sanitise_text("sample"), "is_random"
    )
    table = sum_batches_by_key(
        labelled_df, _count_transitions, {"cell": "bigint"}, "count"
    ).toArrow()
    counts = np.bincount(
        table["cell"].to_numpy(), table["count"].to_numpy(), 2 * _BASE**_ORDER
    )
    ordinary, random = counts.reshape(2, *[_BASE] * _ORDER)
    return RandomnessModel(
        np.log(_smoothed_probabilities(random) / _smoothed_probabilities(ordinary))
        .ravel()
        .astype(np.float32)
    )


def _encode_trigrams(strings: pa.Array) -> Ragged:
    byte_rows = Ragged.of_bytes(strings)
    ngrams = symbols = byte_rows.holding(_SYMBOLS[byte_rows.values])
    for _ in range(1, _ORDER):
        ngrams = byte_rows.holding(ngrams.previous(0) * _BASE + symbols.values)
    return ngrams


def _count_transitions(samples: pa.RecordBatch) -> Columns:
    strings, is_random = samples.columns
    trigrams = _encode_trigrams(strings)
    flat_indices = (
        trigrams.values + np.asarray(is_random)[trigrams.owners] * _BASE**_ORDER
    )
    return np.unique(flat_indices, return_counts=True)


def _smoothed_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return conditional probabilities over the last axis, smoothed with the lower-order model."""
    lower_order = (
        _smoothed_probabilities(counts.sum(axis=0)) if counts.ndim > 1 else 1 / _BASE
    )
    return (counts + _SMOOTHING * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + _SMOOTHING
    )
