"""Word-based language identification with backoff to progressively shorter character n-grams.

A word in any language's vocabulary is scored by its log frequency in each language. Other words
get the mean score of their longest known n-grams. A text's score is the sum over its words (after
Jauhiainen, Lindén and Jauhiainen, "HeLI, a word-based backoff method", 2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, ln

from dockwise.errors import DockwiseError
from dockwise.llm.frames import keep_most_frequent, sanitise_text
from dockwise.llm.ragged import Ragged, group_by_row, lengths_to_offsets
from dockwise.llm.text import code_points, combined, split_words, hash_words
from dockwise.llm.workers import Columns, sum_batches_by_key, with_batch_results
from dockwise.runtime import cached

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 5
MAX_LANGUAGES = 500

# A feature is either a whole word (length 0) or an n-gram of a space-padded word.
_FEATURE_SCHEMA = {"language": "bigint", "length": "bigint", "key": "bigint"}

# Pseudocount of familiar words added to every text, so short texts do not get a low familiarity.
_CREDITED_WORDS = 5


@dataclass(frozen=True)
class LanguageModel:
    """For each feature, the languages it occurs in and its log frequencies above a shared floor.

    `is_familiar` flags the words seen more than once in a language, and `familiar_shares` is the
    fraction of each language's training text that those words cover.
    """

    languages: list[str]
    keys: pd.Index
    speakers: Ragged
    gains: Ragged
    is_familiar: np.ndarray
    familiar_shares: np.ndarray

    def predict(self, texts: pa.Array) -> Columns:
        """Return the most likely language, its normalised likelihood and the familiarity."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), *np.zeros((2, len(texts)))
        words, codes = split_words(texts)
        key_indices = self.keys.get_indexer(hash_words(words))
        by_language = (
            scores.astype(float) for scores in self._word_gains(words, key_indices).T
        )
        totals = np.array(
            [codes.holding(row[codes.values]).reduce(np.add) for row in by_language]
        )
        # Words in a text are not independent, so scale by the square root of the word count.
        logits = (totals - totals.max(axis=0)) / np.sqrt(np.maximum(codes.lengths, 1))
        has_letter = pc.match_substring_regex(texts, r"\p{L}")
        predicted_ids = totals.argmax(axis=0)
        familiarity = self._familiarity(
            codes.holding(key_indices[codes.values]), predicted_ids
        )
        return (
            pc.if_else(
                has_letter, pa.array(self.languages).take(predicted_ids), UNDETERMINED
            ),
            pc.if_else(has_letter, 1 / np.exp(logits).sum(axis=0), 0.0),
            pc.if_else(has_letter, familiarity, 0.0),
        )

    def _familiarity(self, key_indices: Ragged, language_ids: np.ndarray) -> np.ndarray:
        familiar = key_indices.where(
            (key_indices.values >= 0) & self.is_familiar[key_indices.values]
        )
        expected = key_indices.lengths * self.familiar_shares[language_ids]
        return np.minimum(
            (familiar.lengths + _CREDITED_WORDS) / (expected + _CREDITED_WORDS), 1
        )

    def _word_gains(self, words: pa.Array, key_indices: np.ndarray) -> np.ndarray:
        scores, is_known = self._mean_gains(
            Ragged(key_indices, np.arange(len(words) + 1))
        )
        pending = np.flatnonzero(~is_known)
        for length in range(MAX_NGRAM_LENGTH, 0, -1):
            *_, ngrams = _hash_ngrams(words.take(pending), length)
            ngram_indices = ngrams.holding(self.keys.get_indexer(ngrams.values))
            scores[pending], is_known = self._mean_gains(ngram_indices)
            pending = pending[~is_known]
        return scores

    def _mean_gains(self, key_indices: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's mean score per language, and whether it has any known feature.

        Rows hold indices into `keys`, with -1 for unknown features.
        """
        matched = key_indices.where(key_indices.values >= 0)
        language_ids = self.speakers.take(matched.values)
        scores = self.gains.take(matched.values)
        sums = np.zeros((len(key_indices), len(self.languages)), np.float32)
        np.add.at(
            sums,
            (matched.owners[language_ids.owners], language_ids.values),
            scores.values,
        )
        sums /= np.maximum(matched.lengths, 1)[:, None]
        return sums, matched.lengths > 0


def identify_languages(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, the language of the whole text, plus `score` and `familiarity` in [0, 1].

    The score is relative to the known languages, so it can be high for text in an unknown language.
    Familiarity is low in that case: it is the fraction of the text's words seen more than once in
    training, divided by the expected fraction for the predicted language.

    Null texts and texts without letters get `und` with both metrics 0, as do all texts if the model
    has no languages. Ties, e.g. for an unseen script, go to the language with the most training
    texts. All rows are preserved, including duplicates, and empty input returns no rows. Existing
    columns with the output names are overwritten.
    """
    schema = {"lang_pred": "string", "score": "double", "familiarity": "double"}
    return with_batch_results(documents, sanitise_text(text), model.predict, schema)


def train_languages(
    documents: DataFrame,
    text: str = "text",
    label: str = "lang",
    max_entries: int = 1_200_000,
) -> LanguageModel:
    """Train a model on the word and n-gram counts of documents with a non-null text and label.

    The model is broadcast, so it is capped at `max_entries` frequencies of about 25 bytes each,
    split evenly among the most frequent words and n-grams of each length in each language.
    """
    labelled_df = documents.dropna(subset=[label]).select(
        sanitise_text(text).alias("text"), sanitise_text(label).alias("label")
    )
    label_counts_df = (
        labelled_df.groupBy("label").count().orderBy(desc("count"), "label")
    )
    labels = [row.label for row in label_counts_df.take(MAX_LANGUAGES + 1)]
    if len(labels) > MAX_LANGUAGES:
        raise DockwiseError(
            f"The column {label} holds more than {MAX_LANGUAGES} languages."
        )

    count_words = partial(_count_words, pa.array(labels, pa.string()))
    words_df = sum_batches_by_key(
        labelled_df, count_words, {"language": "bigint", "word": "string"}, "count"
    )
    max_per_group = max_entries // max(len(labels) * (MAX_NGRAM_LENGTH + 1), 1)
    with cached(
        sum_batches_by_key(words_df, _count_features, _FEATURE_SCHEMA, "count")
    ) as features_df:
        top_features_df = keep_most_frequent(
            features_df, max_per_group, by=["language", "length"]
        )
        log_frequency = ln(col("count") / col("total")).cast("float")
        is_familiar = (col("length") == 0) & (col("count") > 1)
        entries_df = top_features_df.select(
            "key", col("language").cast("short"), log_frequency, is_familiar
        )
        return _build_model(labels, entries_df.toArrow())


def _build_model(labels: list[str], entries: pa.Table) -> LanguageModel:
    hashes, label_ids, log_frequencies, is_familiar = (
        column.to_numpy() for column in entries.columns
    )
    key_indices, keys = pd.factorize(hashes)
    unique_label_ids, language_ids = np.unique(label_ids, return_inverse=True)
    # A feature missing from a language is treated as slightly rarer than the rarest one retained.
    scores = log_frequencies - (log_frequencies.min(initial=0) - 1)
    return LanguageModel(
        [labels[label_id] for label_id in unique_label_ids],
        pd.Index(keys),
        group_by_row(key_indices, language_ids.astype(np.int16), len(keys)),
        group_by_row(key_indices, scores, len(keys)),
        np.bincount(key_indices[is_familiar], minlength=len(keys)) > 0,
        np.bincount(
            language_ids[is_familiar],
            np.exp(log_frequencies[is_familiar]),
            len(unique_label_ids),
        ),
    )


def _hash_ngrams(words: pa.Array, longest: int) -> Iterator[Ragged]:
    """Yield the hashes of each word's n-grams, for the lengths from 1 to `longest`."""
    padded = pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    characters = code_points(Ragged.of_bytes(padded).values.tobytes().decode())
    ngrams = Ragged(
        np.zeros(len(characters), np.int64), lengths_to_offsets(pc.utf8_length(padded))
    )
    positions = np.arange(len(characters)) - ngrams.offsets[ngrams.owners]
    for length in range(1, longest + 1):
        ngrams = ngrams.holding(combined(ngrams.previous(0), characters))
        # Exclude the space unigram: it occurs in every padded word, even in an unseen script.
        yield ngrams.where(
            positions >= length - 1 if length > 1 else characters != ord(" ")
        )


def _count_words(labels: pa.Array, documents: pa.RecordBatch) -> Columns:
    words, codes = split_words(documents["text"])
    label_ids = pc.index_in(documents["label"], labels).to_numpy().astype(np.int64)
    composite_keys = np.repeat(label_ids * len(words), codes.lengths) + codes.values
    composite_keys, counts = np.unique(composite_keys, return_counts=True)
    return composite_keys // len(words), words.take(composite_keys % len(words)), counts


def _count_features(words: pa.RecordBatch) -> Columns:
    label_ids = words["language"].to_numpy()
    counts = words["count"].to_numpy()
    word_hashes = Ragged(hash_words(words["word"]), np.arange(len(words) + 1))
    count_tables = []
    for length, features in enumerate(
        [word_hashes, *_hash_ngrams(words["word"], MAX_NGRAM_LENGTH)]
    ):
        word_indices = features.owners
        columns = [
            label_ids[word_indices],
            np.full(len(word_indices), length),
            features.values,
            counts[word_indices],
        ]
        by_feature = pa.table(columns, [*_FEATURE_SCHEMA, "count"]).group_by(
            [*_FEATURE_SCHEMA], use_threads=False
        )
        count_tables.append(by_feature.aggregate([("count", "sum")]))
    return [
        column.combine_chunks() for column in pa.concat_tables(count_tables).columns
    ]
