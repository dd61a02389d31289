"""Test the helpers shared by the corpus operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from dockwise.llm import frames
from dockwise.llm.ragged import Ragged
from dockwise.llm.text import split_words, hash_words_and_prefixes
from dockwise.llm.workers import prepare_workers
from dockwise.runtime import reliable_checkpoint
from tests.builders import values
from tests.test_scale import NO_BROADCAST_CONF, max_partition_fraction


@given(st.lists(st.lists(st.integers(0, 99), max_size=4), min_size=1), st.data())
@settings(deadline=None)
def test_ragged_rows_behave_like_lists(rows, data):
    ragged = Ragged.of_rows(rows)
    indices = data.draw(st.lists(st.integers(0, len(rows) - 1)))
    assert ragged.take(np.array(indices, int)).to_lists().to_pylist() == [
        rows[i] for i in indices
    ]
    odd_values = ragged.where(ragged.values % 2 == 1)
    assert odd_values.to_lists().to_pylist() == [
        [n for n in row if n % 2] for row in rows
    ]
    assert ragged.reduce(np.add).tolist() == list(map(sum, rows))
    assert ragged.previous(-1).tolist() == [n for row in rows for n in [-1, *row][:-1]]


@given(st.lists(st.text()))
@settings(deadline=None)
def test_split_words_returns_lowercase_letter_sequences(texts):
    batch = pa.array(["sliced away", *texts])[1:]
    vocabulary, codes = split_words(batch)
    actual = [vocabulary.take(codes.row(i)).to_pylist() for i in range(len(texts))]
    lowercased = pc.utf8_lower(batch).to_pylist()
    assert actual == [regex.findall(r"[\p{L}\p{M}]+", text) for text in lowercased]


@given(st.lists(st.text("aö𝔘", min_size=1, max_size=7)))
@settings(deadline=None)
def test_hashes_are_equal_iff_words_or_prefixes_are_equal(words):
    hashes = hash_words_and_prefixes(
        pa.array(words, pa.string()), shortest=2, longest=4
    )
    terms_per_word = [
        [word, *(f"{word[:n]}*" for n in (4, 3, 2) if n < len(word))] for word in words
    ]
    assert hashes.lengths.tolist() == list(map(len, terms_per_word))
    terms = [term for row in terms_per_word for term in row]
    assert (
        len(set(zip(terms, hashes.values)))
        == len(set(terms))
        == len(set(hashes.values))
    )


def test_keep_most_frequent_does_not_split_ties(spark):
    rows = [("a", n) for n in (9, 5, 2, 2, 2)] + [("b", 1)] * 3 + [("c", 1)] * 4
    top_df = frames.keep_most_frequent(
        spark.createDataFrame(rows, "g string, count long"), 3, by=["g"]
    )
    assert (
        values(top_df, "g", "count", "total")
        == [("a", 5, 20), ("a", 9, 20)] + [("b", 1, 3)] * 3
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        values(
            frames.sample_rows(spark.range(5000, numPartitions=n), col("id"), 100, 5000)
        )
        for n in (1, 7)
    ]
    assert len(samples[0]) == 100 and samples[0] == samples[1]


def test_skew_join_keeps_hot_key_spread_across_partitions(spark, settings):
    settings(NO_BROADCAST_CONF | {"spark.sql.adaptive.skewJoin.enabled": "false"})
    df = spark.range(30_000, numPartitions=8).selectExpr("if(id % 3 = 0, -1, id) AS k")
    joined_df = reliable_checkpoint(
        frames.skew_join(df, df.groupBy("k").count(), "k", "count")
    )
    assert values(joined_df.groupBy(col("count").alias("size")).count()) == [
        (1, 2e4),
        (1e4, 1e4),
    ]
    assert max_partition_fraction(joined_df) < 0.15


def test_worker_arrow_batch_size_is_bounded(spark):
    prepare_workers(spark)
    texts_df = spark.range(300, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    sizes_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n long",
    )
    assert max(values(sizes_df)) < 5 << 20
