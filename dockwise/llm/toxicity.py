"""Toxicity scoring by the likelihood ratio of toxic and non-toxic Kneser-Ney language models.

Most words are equally likely in both classes, and noise in their counts would outweigh the few
informative ones. The vocabulary is therefore limited to words, stems and word pairs whose frequency
differs significantly between the classes. A rare form of an insult backs off to the counts shared
by all forms of its stem. All other terms map to a single out-of-vocabulary token, which has the
same distribution in both classes and cancels in the ratio.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count_if,
    greatest,
    least,
    ln,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from dockwise.llm.calibration import CalibrationCurve, fit_curve
from dockwise.llm.frames import sample_rows, sanitise_text
from dockwise.llm.kneser_ney import BigramCounts, KneserNey, fit_class_models
from dockwise.llm.ragged import Ragged
from dockwise.llm.text import combined, split_words, hash_words_and_prefixes
from dockwise.llm.workers import Columns, sum_batches_by_key, with_batch_results
from dockwise.operators.dedup import keep_first
from dockwise.operators.narrowing import broadcast_if_small
from dockwise.runtime import checkpoint_compacted

# These limits keep the broadcast model within tens of megabytes.
MAX_EXPRESSIONS = 50_000
MAX_BIGRAMS = 500_000

# Vocabulary selection thresholds: a term's minimum G statistic (p = 0.0001), and the minimum ratio
# between its relative document frequencies in the two classes.
_SIGNIFICANCE_THRESHOLD = 15.1
_CONTRAST = 4

# Added to the word count so that one ambiguous word cannot dominate the score of a short text.
_EXTRA_WORDS = 20

# Minimum and maximum stem length, in letters.
_STEM_LENGTH_RANGE = 3, 10

# Examples are near-duplicates if all MinHashes in an LSH band match. One MinHash is not enough: it
# may come from a boilerplate line shared by many unrelated texts.
_BANDS = {f"band_{band_index}": "bigint" for band_index in range(5)}
_HASHES_PER_BAND = 3


@dataclass(frozen=True)
class _TokenizedTexts:
    """Each text's words as indices into `forms`, and the hash of the pair ending at each word."""

    codes: Ragged
    forms: Ragged
    pairs: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        distinct_words, codes = split_words(texts)
        forms = hash_words_and_prefixes(distinct_words, *_STEM_LENGTH_RANGE)
        hashes = codes.holding(forms.values[forms.firsts][codes.values])
        return cls(codes, forms, combined(hashes.previous(0), hashes.values))


@dataclass(frozen=True)
class ClassModels:
    """A vocabulary of term hashes, and the toxic and non-toxic language models over it."""

    expressions: pd.Index
    toxic: KneserNey
    ordinary: KneserNey

    def log_ratios(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxic to non-toxic log-likelihood ratio, normalised by length."""
        tokens = _TokenizedTexts.of(texts)
        codes, bigrams = pd.factorize(_encode_bigrams(self.expressions, tokens))
        bigram_log_ratios = self.toxic.log_chances(bigrams) - self.ordinary.log_chances(
            bigrams
        )
        ratios_by_text = tokens.codes.holding(bigram_log_ratios[codes])
        return ratios_by_text.reduce(np.add) / (ratios_by_text.lengths + _EXTRA_WORDS)


@dataclass(frozen=True)
class ToxicityModel:
    """The class models, and the calibration curve that maps their log ratio to a probability."""

    classes: ClassModels
    curve: CalibrationCurve

    def scores(self, texts: pa.Array) -> Columns:
        """Return each text's toxicity probability and log-likelihood ratio."""
        log_ratios = self.classes.log_ratios(texts)
        return self.curve.chances(log_ratios), log_ratios


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add `score`, the probability that the text as a whole is toxic, and its `log_ratio`.

    Null texts and texts without words have a log ratio of 0. All rows are preserved, and identical
    texts get the same score. Empty input gives an empty result. Existing columns with the same
    names are overwritten.
    """
    schema = {"score": "double", "log_ratio": "double"}
    return with_batch_results(documents, sanitise_text(text_col), model.scores, schema)


def train_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Train a model on `documents` (`doc_id`, `text`) and `labels` (`doc_id`, `toxic` as 0 or 1).

    At most `max_examples` labels per class are sampled, by a hash of the id. Exact duplicates and
    near-duplicates count once; otherwise a heavily duplicated text would make all of its words look
    toxic. Null labels and ids are ignored, and an id with conflicting labels is treated as toxic.
    If there are no valid labels, every text scores 0.5.
    """
    doc_labels = checkpoint_compacted(
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(bool_or(col("toxic").cast("boolean")).alias("toxic"))
    )
    population_sizes = _class_sizes(doc_labels)
    samples = [
        sample_rows(
            doc_labels.where(col("toxic") == label), col("doc_id"), max_examples, size
        )
        for label, size in population_sizes.items()
    ]
    sampled_labels = broadcast(reduce(DataFrame.union, samples))
    examples = _deduplicate_examples(
        documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    )
    sample_sizes = _class_sizes(examples)

    models = _fit_class_models(
        examples,
        _select_discriminative_terms(examples, sample_sizes[True], sample_sizes[False]),
    )
    return ToxicityModel(
        models, _fit_calibration_curve(examples, models, sample_sizes, population_sizes)
    )


def _class_sizes(df: DataFrame) -> dict[bool, int]:
    return {True: 0, False: 0} | dict(df.groupBy("toxic").count().collect())


def copy_bands(texts: pa.Array) -> Columns:
    """Return each text's MinHash LSH band hashes. Near-duplicates tend to share at least one."""
    tokens = _TokenizedTexts.of(texts)
    pairs = tokens.codes.holding(tokens.pairs)
    trigrams = combined(pairs.previous(0), pairs.values)
    seeds = np.random.default_rng(0).integers(
        1 << 63, size=(len(_BANDS), _HASHES_PER_BAND)
    )

    def min_hash(seed: int) -> np.ndarray:
        return pairs.holding(trigrams * (seed | 1)).reduce(np.minimum)

    return [reduce(combined, map(min_hash, band_seeds)) for band_seeds in seeds]


def _deduplicate_examples(labelled_df: DataFrame) -> DataFrame:
    row_id = monotonically_increasing_id().alias("row")
    examples = checkpoint_compacted(
        labelled_df.select(sanitise_text("text").alias("text"), "toxic", row_id)
    )
    bands_df = with_batch_results(examples, col("text"), copy_bands, _BANDS)
    deduped_df = bands_df.withColumn("draw", xxhash64("text")).drop("text")
    for band in _BANDS:
        deduped_df = keep_first(deduped_df, ["toxic", band], "draw")
    return examples.join(
        broadcast_if_small(deduped_df.select("row")), "row", "left_semi"
    ).drop("row")


def _count_by_class(
    keys: np.ndarray, codes: np.ndarray, is_toxic: np.ndarray
) -> Columns:
    return keys, *(
        np.bincount(codes[mask], minlength=len(keys)) for mask in (is_toxic, ~is_toxic)
    )


def _count_document_frequencies(examples: pa.RecordBatch) -> Columns:
    """Count the toxic and non-toxic texts that contain each word, stem and word pair."""
    tokens = _TokenizedTexts.of(examples["text"])
    is_toxic = np.asarray(examples["toxic"])
    forms = tokens.codes.expand(tokens.forms)
    codes, terms = pd.factorize(np.concatenate([forms.values, tokens.pairs]))
    row_indices = np.concatenate([forms.owners, tokens.codes.owners])
    codes, doc_indices = np.divmod(
        pd.unique(codes * len(examples) + row_indices), len(examples)
    )
    return _count_by_class(terms, codes, is_toxic[doc_indices])


def _select_discriminative_terms(
    examples: DataFrame, num_toxic: int, num_non_toxic: int
) -> pd.Index:
    counts = sum_batches_by_key(
        examples,
        _count_document_frequencies,
        {"expression": "bigint"},
        "toxic",
        "ordinary",
    )
    toxic = col("toxic")
    non_toxic = col("ordinary")
    per_class_ll = _log_likelihood(toxic, num_toxic) + _log_likelihood(
        non_toxic, num_non_toxic
    )
    g_stat = 2 * (
        per_class_ll - _log_likelihood(toxic + non_toxic, num_toxic + num_non_toxic)
    )
    scaled_freqs = toxic * num_non_toxic, non_toxic * num_toxic
    # Larger samples have more rare terms that could pass by chance, so the threshold grows too.
    threshold = max(_SIGNIFICANCE_THRESHOLD, 2 * math.log1p(num_toxic + num_non_toxic))
    is_discriminative = (g_stat >= threshold) & (
        greatest(*scaled_freqs) >= _CONTRAST * least(*scaled_freqs)
    )
    top_terms = (
        counts.where(is_discriminative)
        .orderBy(g_stat.desc(), "expression")
        .limit(MAX_EXPRESSIONS)
    )
    return pd.Index(top_terms.toArrow()["expression"].to_numpy())


def _log_likelihood(successes: Column, trials: int) -> Column:
    """Return the Bernoulli log-likelihood at the maximum-likelihood success rate."""
    return sum(
        when(n > 0, n * ln(n / trials)).otherwise(0)
        for n in (successes, trials - successes)
    )


def _encode_words(expressions: pd.Index, forms: Ragged) -> np.ndarray:
    """Map each distinct word to its token id, falling back to its longest known stem, then 0."""
    form_ids = expressions.get_indexer(forms.values) + 1
    known_ids = forms.holding(form_ids).where(form_ids > 0)
    token_ids = np.zeros(len(forms), np.int64)
    token_ids[known_ids.lengths > 0] = known_ids.values[known_ids.firsts]
    return token_ids


def _encode_bigrams(expressions: pd.Index, tokens: _TokenizedTexts) -> np.ndarray:
    """Encode bigrams as ids. If both words are unknown, the second takes the pair's id, if any."""
    token_ids = _encode_words(expressions, tokens.forms)[tokens.codes.values]
    context_ids = tokens.codes.holding(token_ids).previous(0)
    oov_positions = np.flatnonzero((token_ids == 0) & (context_ids == 0))
    token_ids[oov_positions] = expressions.get_indexer(tokens.pairs[oov_positions]) + 1
    return context_ids * (len(expressions) + 1) + token_ids


def _count_pairs(expressions: pd.Index, examples: pa.RecordBatch) -> Columns:
    """Return each word pair's bigram id, hash and occurrence count per class."""
    tokens = _TokenizedTexts.of(examples["text"])
    is_toxic = np.asarray(examples["toxic"])
    codes, pairs = pd.factorize(tokens.pairs)
    bigrams = np.empty_like(pairs)
    bigrams[codes] = _encode_bigrams(expressions, tokens)
    return bigrams, *_count_by_class(pairs, codes, is_toxic[tokens.codes.owners])


def _fit_class_models(examples: DataFrame, expressions: pd.Index) -> ClassModels:
    count_fn = partial(_count_pairs, expressions)
    classes = ("toxic", "ordinary")
    pair_counts = sum_batches_by_key(
        examples, count_fn, {"bigram": "bigint", "pair": "bigint"}, *classes
    )
    bigrams = pair_counts.groupBy("bigram").agg(
        *(F.sum(name).alias(name) for name in classes),
        *(count_if(col(name) > 0).alias(f"{name}_pairs") for name in classes),
    )
    sorted_bigrams = bigrams.orderBy((col("toxic") + col("ordinary")).desc(), "bigram")
    table = sorted_bigrams.limit(MAX_BIGRAMS).toArrow()
    counts = [
        BigramCounts(table[name].to_numpy(), table[f"{name}_pairs"].to_numpy())
        for name in classes
    ]
    models = fit_class_models(table["bigram"].to_numpy(), counts, len(expressions) + 1)
    return ClassModels(expressions, *models)


def _compute_log_ratios(models: ClassModels, texts: pa.Array) -> Columns:
    return [models.log_ratios(texts)]


def _fit_calibration_curve(
    examples: DataFrame,
    models: ClassModels,
    sample_sizes: dict[bool, int],
    population_sizes: dict[bool, int],
) -> CalibrationCurve:
    """Fit the curve to a histogram of log ratios, reweighted to the population's class balance."""
    score_fn = partial(_compute_log_ratios, models)
    scored_df = with_batch_results(examples, col("text"), score_fn, {"ratio": "double"})
    bins = (
        scored_df.groupBy("toxic", F.round("ratio", 3).alias("ratio")).count().toArrow()
    )
    sorted_bins = bins.sort_by([("toxic", "ascending"), ("ratio", "ascending")])
    is_toxic, log_ratios, counts = (column.to_numpy() for column in sorted_bins.columns)
    class_weights = {
        label: population_sizes[label] / max(sample_sizes[label], 1)
        for label in sample_sizes
    }
    weights = counts * np.where(is_toxic, class_weights[True], class_weights[False])
    # Platt's smoothed targets keep the slope finite even if the classes are perfectly separable.
    targets = np.where(
        is_toxic, 1 - 1 / (sample_sizes[True] + 2), 1 / (sample_sizes[False] + 2)
    )
    return fit_curve(log_ratios, targets, weights)
