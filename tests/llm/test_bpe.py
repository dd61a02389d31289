"""Test BPE encoding and decoding against `tokenizers`, and the lexicon against a plain dict."""

import string
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkFiles

from dockwise.errors import DockwiseError
from dockwise.llm import bpe
from dockwise.llm.lexicon import Lexicon, compile_lexicon
from dockwise.llm.ragged import Ragged
from dockwise.llm.text import all_characters
from dockwise.llm.tokenizer import WordTokenizer
from tests.builders import values
from tests.llm import corpus
from tests.llm.corpus import documents, library_ids, library_tokenizer, own_tokenizer

EDGE_CASE_FRAGMENTS = [
    *("'s", "'LL", "'", "''", "re", "d", "t", "the", "aaa", "1", "٣", "²", "!", "</w>"),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|", "|>", "≠", "̸"),
    *(" ", "\n", "\x0b", "\x1c", "\x85", "\xa0", " ", "​", "᠎", "﻿"),
    *("é", "́", "É", "İ", "ΑΣ", "ẞ", "K", "ᄀ", "ᅡ", "漢字", "😀"),
]


def encode_texts(texts: list[str]) -> list[list[int]]:
    return own_tokenizer().encode(pa.array(["cut", *texts])[1:]).to_lists().to_pylist()


def mapped(directory, entries: dict) -> Lexicon:
    (directory / "words.fst").write_bytes(compile_lexicon(entries))
    return Lexicon.mapped(str(directory / "words.fst"))


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        )
    )
)
@settings(deadline=None, max_examples=300)
def test_token_ids_match_library_for_arbitrary_text(texts):
    assert encode_texts(texts) == list(map(library_ids, texts))


def test_token_ids_match_library_for_every_character():
    characters = all_characters()[:0x34000]
    texts = [
        "a".join(characters[start : start + 8])
        for start in range(0, len(characters), 8)
    ]
    assert encode_texts(texts) == list(map(library_ids, texts))


def test_token_ids_match_library_for_long_words():
    rng = Random(1)
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=n)) for n in (95, 96, 97, 50_000)
    ]
    words += ["a" * 97, "ha" * 5000, "!" * 1001]
    assert encode_texts(words) == list(map(library_ids, words))


@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4).map(str.encode),
        st.lists(st.integers(0, 2), max_size=3).map(tuple),
    )
)
@settings(deadline=None)
def test_lexicon_fst_is_exact_and_minimal(tmp_path_factory, entries):
    lexicon = mapped(tmp_path_factory.mktemp("lexicon"), entries)
    prefixes = {word[:length] for word in entries for length in range(len(word) + 1)}
    queries = sorted(prefixes | {word + b"a" for word in prefixes} | {b"z"})
    ids, is_known = lexicon.look_up(Ragged.of_bytes(pa.array(queries)))
    assert is_known.tolist() == [word in entries for word in queries]
    assert ids.to_lists().to_pylist() == [
        list(entries.get(word, ())) for word in queries
    ]

    def get_state_signature(prefix: bytes) -> frozenset:
        residual = {
            w[len(prefix) :]: ids for w, ids in entries.items() if w.startswith(prefix)
        }
        while (
            all(residual.values()) and len({ids[0] for ids in residual.values()}) == 1
        ):
            residual = {suffix: ids[1:] for suffix, ids in residual.items()}
        return frozenset(residual.items())

    assert len(np.unique(lexicon.keys >> 8)) == len(
        set(map(get_state_signature, prefixes))
    )


def test_encodes_and_decodes_documents_with_memory_mapped_lexicon(spark):
    rng = Random(2)
    texts = [
        corpus.generate_text(rng, 200, lang)
        for lang in corpus.SYLLABLES
        for _ in range(10)
    ]
    texts += [*corpus.EDGE_CASE_TEXTS, "".join(EDGE_CASE_FRAGMENTS)]
    df = corpus.with_conflicting_columns(documents(spark, texts), "ids", "decoded")
    encoder = bpe.build_encoder(df, own_tokenizer(), max_words=100)

    lexicon = Lexicon.mapped(SparkFiles.get(encoder.lexicon_file))
    assert not lexicon.keys.flags.owndata and not lexicon.keys.flags.writeable
    _, is_known = lexicon.look_up(Ragged.of_bytes(pa.array(["ing", "ththth"])))
    assert is_known.tolist() == [True, False]

    expected = [
        (doc_id, ids, library_tokenizer().decode(ids, skip_special_tokens=False))
        for doc_id, ids in enumerate(map(library_ids, texts))
    ]
    one_step_df = bpe.encode(df, encoder, and_decode=True)
    two_step_df = bpe.decode(bpe.encode(df, encoder), own_tokenizer())
    for result_df in (one_step_df, two_step_df):
        assert values(result_df, "doc_id", "ids", "decoded") == expected
        assert set(corpus.CONFLICTING_COLUMNS) < set(result_df.columns)


def test_encoder_built_from_empty_table_matches_library(spark):
    encoder = bpe.build_encoder(documents(spark, []), own_tokenizer())
    assert bpe.encode(documents(spark, []), encoder).count() == 0
    invalid_utf8_df = spark.sql("SELECT cast(X'6869FF' AS string) AS text")
    assert values(bpe.encode(invalid_utf8_df, encoder), "ids") == [library_ids("hi�")]


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([0, None, -1, -7, 49408, 99999, 1],)], "ids array<long>"
    )
    assert values(bpe.decode(ids_df, own_tokenizer()), "decoded") == ["", '! "']


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(DockwiseError, match="word ends"):
        WordTokenizer.from_file(corpus.tokenizer_file("byte_bpe_50k.json"))
