"""Pack documents into training sequences so that related documents share a context window.

Documents are tokenised once and partitioned into roughly equal shards by a MinHash of their words,
which tends to co-locate documents with many words in common. Each shard has a BM25 index weighted
by corpus-wide statistics. A window starts with a seed document and is filled with its top-ranked
unused neighbours. A document that overflows is split, and its remainder seeds the next window.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from dockwise.functions.columns import null_to_zero
from dockwise.llm.bm25 import CorpusStatistics, InvertedIndex, count_term_frequencies
from dockwise.llm.frames import sanitise_text, written
from dockwise.llm.ragged import Ragged, lengths_to_offsets
from dockwise.llm.tokenizer import WordTokenizer
from dockwise.llm.workers import Columns, with_batch_results
from dockwise.schemas import to_ddl

# Words are hashed into this many terms, which bounds the size of the statistics and shard table.
NUM_TERMS = 1 << 20
_TERMS_PER_RANGE = 1 << 12

# Each document counts as at least this many tokens, which caps the number of documents per shard.
_MIN_LOAD = 64

_PIECE_SCHEMA = {
    "doc_id": "bigint",
    "start": "bigint",
    "length": "bigint",
    "ids": "binary",
    "doc_tokens": "bigint",
    "sequence_id": "bigint",
    "offset": "bigint",
}


@dataclass(frozen=True)
class _Vocabulary:
    """The intermediate storage dtype for token ids, and lookup tables for hashing words to terms."""

    dtype: np.dtype
    ends_word: np.ndarray
    draws: np.ndarray

    @classmethod
    def of(cls, tokenizer: WordTokenizer) -> Self:
        size = len(tokenizer.tokens)
        token_hashes = np.random.default_rng(0).integers(
            NUM_TERMS, size=size, dtype=np.uint32
        )
        return cls(np.min_scalar_type(size), tokenizer.ends_word, token_hashes)

    def terms(self, ids: Ragged) -> Ragged:
        """Hash each word by summing a random number for each of its tokens."""
        prefix_sums = ids.holding(np.cumsum(self.draws[ids.values], dtype=np.uint32))
        word_end_sums = prefix_sums.where(self.ends_word[ids.values])
        text_start_sums = np.append(np.uint32(0), prefix_sums.values)[ids.offsets[:-1]]
        word_start_sums = word_end_sums.previous(0)
        word_start_sums[word_end_sums.firsts] = text_start_sums[
            word_end_sums.lengths > 0
        ]
        return word_end_sums.holding(
            (word_end_sums.values - word_start_sums) % NUM_TERMS
        )


def pack_documents(
    documents: DataFrame,
    tokenizer: WordTokenizer,
    separator_id: int,
    window: int = 2048,
    windows_per_shard: int = 512,
) -> DataFrame:
    """Split `documents` (`doc_id`, `text`) into pieces that fill sequences of `window` tokens.

    A document is encoded as its token ids followed by `separator_id`, and each token belongs to
    exactly one piece. A piece has `doc_id`, its `start` in the document, its `length`, its `ids` as
    little-endian uint32, `doc_tokens`, a `sequence_id` and its `offset` in that sequence. Sequence
    ids are not contiguous. Only the last sequence of a shard, about one in `windows_per_shard`, can
    be partially filled.

    A null or empty text produces only the separator, and a long text spans as many sequences as
    needed. Rows with duplicate or null ids are all packed. Ties between neighbours are broken by
    id. Other columns are ignored, and empty input returns no pieces.
    """
    vocabulary = _Vocabulary.of(tokenizer)
    input_df = documents.select(col("doc_id").cast("bigint"), "text")
    schema = {
        "ids": "binary",
        "tokens": "bigint",
        "words": "bigint",
        "anchor": "bigint",
    }
    encoded_df = with_batch_results(
        input_df, sanitise_text("text"), partial(_encode, tokenizer, vocabulary), schema
    )
    indexed_df = encoded_df.drop("text").withColumn(
        "row", monotonically_increasing_id()
    )
    tokenised_df = written(indexed_df, "tokens")

    agg_exprs = count("*"), count_distinct("doc_id"), null_to_zero(F.sum("words"))
    num_docs, num_distinct_ids, num_words = tokenised_df.agg(*agg_exprs).first()
    statistics = CorpusStatistics.of(
        _holders(tokenised_df, vocabulary), num_docs, num_words
    )
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        (vocabulary, statistics)
    )
    # Sharding by doc_id is independent of input partitioning, but cannot spread out duplicate ids.
    key_col = "doc_id" if num_distinct_ids == num_docs else "row"
    sharded_df = _with_shards(tokenised_df, key_col, window * windows_per_shard)
    return sharded_df.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(shard, *broadcast_state.value, separator_id, window),
        to_ddl(_PIECE_SCHEMA),
    )


def assemble_sequences(
    pieces: DataFrame, padding_id: int, window: int = 2048
) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`. Each group has at most `window` pieces.

    `ids` is padded to the window size. `lengths` and `doc_ids` give the attention mask boundaries.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "ids"))
    )
    concatenated_ids = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return pieces.groupBy("sequence_id").agg(
        rpad(concatenated_ids, 4 * window, lit(padding_id.to_bytes(4, "little"))).alias(
            "ids"
        ),
        sorted_pieces["length"].alias("lengths"),
        sorted_pieces["doc_id"].alias("doc_ids"),
    )


def _encode(
    tokenizer: WordTokenizer, vocabulary: _Vocabulary, texts: pa.Array
) -> Columns:
    ids = tokenizer.encode(texts)
    compact_ids = ids.holding(ids.values.astype(vocabulary.dtype))
    terms = vocabulary.terms(ids)
    minhashes = terms.reduce(np.minimum).astype(np.int64)
    return compact_ids.to_binaries(), ids.lengths + 1, terms.lengths, minhashes


def _holders(tokenised_df: DataFrame, vocabulary: _Vocabulary) -> np.ndarray:
    """Compute the document frequency of each term.

    Each task pre-aggregates into one array, which is then shuffled by term range.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(NUM_TERMS, np.int64)
        for batch in batches:
            terms = vocabulary.terms(Ragged.of_bytes(batch["ids"], vocabulary.dtype))
            np.add.at(doc_freqs, count_term_frequencies(terms)[0], 1)
        ranges = Ragged(doc_freqs, np.arange(0, NUM_TERMS + 1, _TERMS_PER_RANGE))
        yield pa.record_batch(
            {"first": ranges.offsets[:-1], "holders": ranges.to_binaries()}
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for row in (row for batch in batches for row in batch.to_pylist()):
            sums[row["first"]] += np.frombuffer(row["holders"], np.int64)
        for range_start, doc_freqs in sums.items():
            yield pa.record_batch(
                {"first": [range_start], "holders": [doc_freqs.tobytes()]}
            )

    schema = "first bigint, holders binary"
    partial_counts_df = (
        tokenised_df.select("ids")
        .mapInArrow(count_partition, schema)
        .repartition("first")
    )
    table = (
        partial_counts_df.mapInArrow(merge_counts, schema).toArrow().sort_by("first")
    )
    return Ragged.of_bytes(table["holders"], np.int64).values


def _with_shards(
    tokenised_df: DataFrame, key_col: str, tokens_per_shard: int
) -> DataFrame:
    """Assign shards by range-partitioning the cumulative token load of MinHash buckets (`anchor`).

    Each document is hashed to a position in its bucket's range, so a skewed bucket that exceeds one
    shard is spread across several.
    """
    load = F.sum(greatest("tokens", lit(_MIN_LOAD))).alias("load")
    bucket_loads = tokenised_df.groupBy("anchor").agg(load).toArrow().sort_by("anchor")
    offsets = lengths_to_offsets(bucket_loads["load"].to_numpy())
    ranges_df = tokenised_df.sparkSession.createDataFrame(
        bucket_loads.append_column("from", [offsets[:-1]])
    )
    total_load = int(offsets[-1])
    num_shards = total_load // tokens_per_shard + 1
    position = col("from") + pmod(xxhash64(key_col), col("load"))
    shard = floor(position / (total_load // num_shards + 1)).alias("shard")
    return tokenised_df.join(broadcast(ranges_df), "anchor").select(
        shard, "doc_id", "ids"
    )


def compute_packing_order(
    index: InvertedIndex, lengths: np.ndarray, window: int
) -> np.ndarray:
    """Return document indices in the order they are packed into windows."""
    order, packed_tokens = [], 0
    while len(order) < len(lengths):
        if packed_tokens % window == 0:
            selected = np.flatnonzero(index.unused)[:1]
        else:
            ranked = index.neighbours(order[-1])
            selected = ranked[
                : np.searchsorted(np.cumsum(lengths[ranked]), -packed_tokens % window)
                + 1
            ]
        index.take(selected)
        order.extend(selected)
        packed_tokens += lengths[selected].sum()
    return np.array(order)


def _pack_shard(
    shard: pa.Table,
    vocabulary: _Vocabulary,
    statistics: CorpusStatistics,
    separator_id: int,
    window: int,
) -> pa.Table:
    # Row order is non-deterministic, so sort to make task retries produce the same sequences.
    shard = shard.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
    ids = Ragged.of_bytes(shard["ids"], vocabulary.dtype)
    order = compute_packing_order(
        InvertedIndex(vocabulary.terms(ids), statistics), ids.lengths + 1, window
    )

    ids = Ragged.of_bytes(shard["ids"].take(order), vocabulary.dtype)
    token_stream = np.insert(ids.values.astype("<u4"), ids.offsets[1:], separator_id)
    doc_offsets = lengths_to_offsets(ids.lengths + 1)
    pieces = Ragged(
        token_stream, np.union1d(doc_offsets, np.arange(0, len(token_stream), window))
    )
    piece_starts = pieces.offsets[:-1]
    doc_indices = np.searchsorted(doc_offsets, piece_starts, "right") - 1
    columns = {
        "doc_id": shard["doc_id"].take(order[doc_indices]),
        "start": piece_starts - doc_offsets[doc_indices],
        "length": pieces.lengths,
        "ids": pieces.to_binaries(),
        "doc_tokens": np.diff(doc_offsets)[doc_indices],
        "sequence_id": (shard["shard"][0].as_py() << 32) + piece_starts // window,
        "offset": piece_starts % window,
    }
    return pa.table(columns)
