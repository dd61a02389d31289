"""Tests that sequence packing round-trips exactly and BM25 ranking matches its formula."""

import math
from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pytest

from dockwise.llm.bm25 import CorpusStatistics, InvertedIndex
from dockwise.llm.packing import pack_documents, assemble_sequences
from dockwise.llm.ragged import Ragged
from tests.builders import values
from tests.llm import corpus
from tests.llm.corpus import documents, library_ids, own_tokenizer, generate_text

CONTEXT_LENGTH = 128


def pack_and_validate(df, **options) -> pd.DataFrame:
    """Pack documents and assert that each sequence is contiguous and fits the context length."""
    pieces = (
        pack_documents(df, own_tokenizer(), 1, CONTEXT_LENGTH, **options)
        .toArrow()
        .to_pandas()
    )
    pieces = pieces.sort_values(["sequence_id", "offset"], ignore_index=True)
    ends = pieces.groupby("sequence_id").length.cumsum()
    assert (ends == pieces.offset + pieces.length).all() and (
        ends <= CONTEXT_LENGTH
    ).all()
    assert (pieces.ids.map(len) == 4 * pieces.length).all() and (
        pieces.length > 0
    ).all()
    return pieces


def assert_round_trip(pieces: pd.DataFrame, texts: list) -> None:
    assert pieces.doc_id.nunique() == len(texts)
    for doc_id, doc_pieces in pieces.sort_values("start").groupby("doc_id"):
        expected_ids = [*library_ids(texts[doc_id]), 1]
        assert np.frombuffer(b"".join(doc_pieces.ids), "<u4").tolist() == expected_ids
        assert (
            doc_pieces.start + doc_pieces.length == doc_pieces.length.cumsum()
        ).all()
        assert set(doc_pieces.doc_tokens) == {len(expected_ids)}


def test_packs_each_token_once_with_at_most_one_partial_window_per_shard(spark):
    rng = Random(1)
    texts = [
        generate_text(rng, rng.randint(1, 150)) for _ in range(300)
    ] + corpus.EDGE_CASE_TEXTS
    texts += [
        "a " * (CONTEXT_LENGTH - 1),
        "a " * (2 * CONTEXT_LENGTH - 1),
        "<|endoftext|>",
    ]
    docs_df = corpus.with_conflicting_columns(
        documents(spark, texts), "ids", "anchor", "offset"
    )
    pieces = pack_and_validate(docs_df, windows_per_shard=64)
    assert_round_trip(pieces, texts)
    lengths = pieces.groupby("sequence_id").length.sum()
    assert 1 < (lengths < CONTEXT_LENGTH).sum() <= (lengths.index // 2**32).nunique()
    assert pieces.equals(
        pack_and_validate(docs_df.repartition(5), windows_per_shard=64)
    )


def test_packs_same_topic_documents_together(spark):
    rng = Random(2)
    topics = [
        [word + suffix for word in generate_text(rng, 60, "de").split()]
        for suffix in "abcdefghijkl"
    ]
    texts = [" ".join(rng.sample(topics[n % 12], 6)) + " of the" for n in range(600)]
    pieces = pack_and_validate(documents(spark, texts))
    assert (
        (pieces.doc_id % 12).groupby(pieces.sequence_id).nunique() == 1
    ).mean() > 0.75


@pytest.mark.parametrize("ids", [list(range(3000)), [7] * 3000, [None] * 3000])
def test_duplicate_documents_do_not_skew_shards(spark, ids):
    text = generate_text(Random(3), 60)
    pieces = pack_and_validate(
        documents(spark, [text] * 3000, ids), windows_per_shard=128
    )
    assert pieces.length.sum() == 3000 * (len(library_ids(text)) + 1)
    assert (
        pieces.groupby(pieces.sequence_id // 2**32).length.sum().max()
        < 1.4 * 128 * CONTEXT_LENGTH
    )


def test_assembles_pieces_into_padded_sequences(spark):
    a, b, c = library_ids("a b c")
    pieces_df = pack_documents(
        documents(spark, ["a b c", "b c"]), own_tokenizer(), separator_id=1, window=5
    )
    rows = values(assemble_sequences(pieces_df, padding_id=300, window=5))
    assert [(np.frombuffer(ids, "<u4").tolist(), *rest) for _, ids, *rest in rows] == [
        ([a, b, c, 1, b], [4, 1], [0, 1]),
        ([c, 1, 300, 300, 300], [2], [1]),
    ]


def test_empty_tables_and_texts(spark):
    assert pack_and_validate(documents(spark, [])).empty
    assert_round_trip(pack_and_validate(documents(spark, [None, ""])), [None, ""])


def test_neighbours_returns_unused_documents_ranked_by_bm25():
    rng = Random(4)
    weights = [1 / (term + 1) for term in range(60)]
    docs = [rng.choices(range(60), weights, k=rng.randint(0, 30)) for _ in range(80)]
    doc_freq = Counter(term for doc in docs for term in set(doc))
    total_terms = sum(map(len, docs))
    stats = CorpusStatistics.of(
        np.array([doc_freq[term] for term in range(60)]), 80, total_terms
    )
    index = InvertedIndex(Ragged.of_rows(docs), stats)

    def bm25_score(query: int, candidate: int) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * len(docs[candidate]) * 80 / total_terms)
        idf = {
            t: max(math.log((80.5 - doc_freq[t]) / (doc_freq[t] + 0.5)), 0)
            for t in docs[query]
        }
        term_freq = Counter(docs[candidate])
        return sum(
            idf[t] * term_freq[t] * 2.2 / (term_freq[t] + length_norm) for t in idf
        )

    for query in range(79):
        index.take(np.array([query]))
        ranked = index.neighbours(query)
        assert sorted(ranked) == list(range(query + 1, 80))
        scores = [bm25_score(query, candidate) for candidate in ranked]
        assert scores == pytest.approx(sorted(scores, reverse=True), abs=1e-5)
