"""BPE encoding and decoding with a finite-state transducer (FST) lexicon of frequent words.

Spark counts words across the corpus. The most frequent are tokenized once and compiled into a
lexicon that every executor fetches and memory-maps. Executors run BPE merges only on lookup misses.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col

from dockwise.llm.frames import keep_most_frequent, sanitise_text
from dockwise.llm.lexicon import Lexicon, compile_lexicon
from dockwise.llm.ragged import Ragged
from dockwise.llm.tokenizer import WordTokenizer
from dockwise.llm.workers import (
    Columns,
    distribute_file,
    sum_batches_by_key,
    with_batch_results,
)
from dockwise.runtime import cached

# Longer words are tokenized on demand, so that the word count bounds the size of the lexicon.
MAX_WORD_BYTES = 48


@dataclass(frozen=True)
class Encoder:
    """A tokenizer and the `SparkFiles` name of its lexicon."""

    tokenizer: WordTokenizer
    lexicon_file: str

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        return self.tokenizer.encode(texts, self._ids_of)

    def _ids_of(self, words: Ragged) -> Ragged:
        ids, in_lexicon = Lexicon.mapped(SparkFiles.get(self.lexicon_file)).look_up(
            words
        )
        missing_indices = np.flatnonzero(~in_lexicon)
        return ids.replacing(
            missing_indices, self.tokenizer.merge(words.take(missing_indices))
        )


def build_encoder(
    documents: DataFrame,
    tokenizer: WordTokenizer,
    text_col: str = "text",
    max_words: int = 100_000,
) -> Encoder:
    """Build an encoder with a lexicon of up to `max_words` of the documents' most frequent words.

    The lexicon only affects speed: encoding is exact for any text, even if `documents` is empty.
    """
    texts = documents.select(sanitise_text(text_col).alias("text"))
    word_counts = sum_batches_by_key(
        texts, partial(_count_words, tokenizer), {"word": "string"}, "count"
    )
    with cached(word_counts):
        words = (
            keep_most_frequent(word_counts, max_words).select("word").toArrow()["word"]
        )
    word_bytes = Ragged.of_bytes(words)
    ids = tokenizer.merge(word_bytes)
    entries = {
        word_bytes.row(i).tobytes(): tuple(ids.row(i).tolist())
        for i in range(len(word_bytes))
    }
    return Encoder(
        tokenizer,
        distribute_file(documents.sparkSession, "fst", compile_lexicon(entries)),
    )


def encode(
    documents: DataFrame,
    encoder: Encoder,
    text_col: str = "text",
    and_decode: bool = False,
) -> DataFrame:
    """Add an `ids` column of token ids for the full text, plus `decoded` if `and_decode` is set.

    No special tokens are added, but any that appear literally in a text map to their ids. Null,
    empty or blank text produces no ids. All rows are preserved, including duplicates, and empty
    input returns no rows. Existing columns with the same names are replaced.
    """
    schema = {"ids": "array<int>"} | ({"decoded": "string"} if and_decode else {})
    return with_batch_results(
        documents,
        sanitise_text(text_col),
        partial(_encode, encoder, and_decode),
        schema,
    )


def decode(encoded: DataFrame, tokenizer: WordTokenizer, ids: str = "ids") -> DataFrame:
    """Add a `decoded` column of space-separated tokens, including their end-of-word markers.

    Null and unknown ids are skipped, and a null array decodes to an empty string.
    """
    non_null_ids = array_compact(coalesce(col(ids).try_cast("array<int>"), array()))
    return with_batch_results(
        encoded, non_null_ids, partial(_decode, tokenizer), {"decoded": "string"}
    )


def _count_words(tokenizer: WordTokenizer, documents: pa.RecordBatch) -> Columns:
    words, counts = tokenizer.count_words(documents["text"])
    within_limit = Ragged.of_bytes(words).lengths <= MAX_WORD_BYTES
    return words.filter(within_limit), counts[within_limit]


def _encode(encoder: Encoder, and_decode: bool, texts: pa.Array) -> Columns:
    ids = encoder.encode(texts)
    return (
        [ids.to_lists(), encoder.tokenizer.decode(ids)]
        if and_decode
        else [ids.to_lists()]
    )


def _decode(tokenizer: WordTokenizer, ids: pa.Array) -> Columns:
    return [tokenizer.decode(Ragged.of_lists(ids))]
