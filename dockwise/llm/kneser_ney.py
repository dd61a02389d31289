"""Per-class interpolated Kneser-Ney bigram models that back off to shared counts.

Each class's word-pair counts are discounted and interpolated with its continuation counts (Chen
and Goodman, 1998), which in turn back off to the continuation counts of all classes combined.

The models predict symbols: integers below `base`, each of which may represent many words. A bigram
is encoded as `base * first + second` and aggregates all word pairs that map to those two symbols.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

DISCOUNT = 0.75


class BigramCounts(NamedTuple):
    """The occurrence count and distinct word-pair count of each bigram in one class."""

    uses: np.ndarray
    pairs: np.ndarray


@dataclass(frozen=True)
class KneserNey:
    """Discounted bigram probabilities, per-context backoff weights and the backoff distribution."""

    shares: pd.Series
    leftovers: np.ndarray
    backoff: np.ndarray

    def log_chances(self, bigrams: np.ndarray) -> np.ndarray:
        """Return the log probability of each bigram's second symbol, given its first."""
        contexts, symbols = np.divmod(bigrams, len(self.backoff))
        discounted_probs = self.shares.reindex(bigrams, fill_value=0.0).to_numpy()
        return np.log(
            discounted_probs + self.leftovers[contexts] * self.backoff[symbols]
        )


def fit_class_models(
    bigrams: np.ndarray, class_counts: Sequence[BigramCounts], base: int
) -> list[KneserNey]:
    """Fit one model per class from its counts over a shared array of distinct bigrams."""
    contexts, symbols = np.divmod(bigrams, base)
    shared_probs = (np.bincount(symbols, minlength=base) + 1) / (len(bigrams) + base)

    def fit_model(counts: BigramCounts) -> KneserNey:
        continuations = np.bincount(symbols, counts.pairs, base)
        discount_mass = DISCOUNT * max(np.count_nonzero(continuations), 1)
        backoff = (continuations - DISCOUNT).clip(0) + discount_mass * shared_probs

        totals = np.bincount(contexts, counts.uses, base)
        discounted_probs = (counts.uses - DISCOUNT * counts.pairs) / totals[
            contexts
        ].clip(1)
        discounts = DISCOUNT * np.bincount(contexts, counts.pairs, base)
        backoff_weights = np.where(totals > 0, discounts / totals.clip(1), 1)
        return KneserNey(
            pd.Series(discounted_probs, bigrams),
            backoff_weights,
            backoff / backoff.sum(),
        )

    return [fit_model(counts) for counts in class_counts]
