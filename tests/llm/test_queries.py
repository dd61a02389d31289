"""Tests for the corpus queries on the sample tables."""

import hashlib
import html
import re
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest

from dockwise.llm import queries, statements
from dockwise.llm.__main__ import main
from tests.compare import area_under_roc, assert_tables_equal
from tests.llm.corpus import find_connected_components, library_ids, library_tokenizer
from tests.llm.test_simhash import plain_fingerprint
from tests.test_queries import UNSCALABLE_OPERATORS


@pytest.fixture
def run(spark, sample_dir, plans_of):
    def run_query(query) -> pd.DataFrame:
        result_df, plans = plans_of(query, spark, sample_dir)
        assert not any(map(UNSCALABLE_OPERATORS.search, plans))
        return result_df.toArrow().to_pandas()

    return run_query


@pytest.fixture(scope="module")
def read(sample_dir):
    return lambda name: pd.read_parquet(f"{sample_dir}/{name}.parquet")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def assign_folds(doc_ids: pd.Series, num_folds: int) -> pd.Series:
    return doc_ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.url_verdicts, statements.URL_VERDICTS),
        (queries.top_inner_products, statements.TOP_INNER_PRODUCTS),
    ],
    ids=["urls", "inner products"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    connection = duckdb.connect()
    for name in ("pages", "embeddings"):
        connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    assert_tables_equal(
        query(spark, sample_dir), connection.sql(statement).to_arrow_table()
    )


def test_cli_writes_all_result_rows(spark, sample_dir, tmp_path, read):
    main(["url_verdicts", sample_dir, str(tmp_path / "verdicts")], spark)
    assert len(pd.read_parquet(tmp_path / "verdicts")) == len(read("pages"))


def test_detects_toxicity_in_held_out_documents(run, read):
    pdf = run(queries.toxicity_scores)
    assert len(pdf) == len(read("documents")) and pdf.held_out.equals(
        assign_folds(pdf.doc_id, 3) == 1
    )
    held_out = pdf[pdf.held_out].merge(read("labels"))
    assert area_under_roc(held_out.score, held_out.toxic == 1) > 0.8
    assert held_out.toxic[held_out.predicted == 1].mean() > 0.9


def test_held_out_labels_and_languages_do_not_leak_into_training(
    spark, read, tmp_path, run
):
    documents = read("documents")
    labels = read("labels")
    labels.loc[assign_folds(labels.doc_id, 3) == 1, "toxic"] = 1
    documents.loc[assign_folds(documents.doc_id, 4) == 2, "lang"] = "xx"
    documents.to_parquet(tmp_path / "documents.parquet")
    labels.to_parquet(tmp_path / "labels.parquet")
    for query in (queries.toxicity_scores, queries.document_languages):
        pd.testing.assert_frame_equal(
            query(spark, str(tmp_path)).toArrow().to_pandas(), run(query)
        )


def test_identifies_language_of_held_out_documents(run, read):
    pdf = run(queries.document_languages).merge(read("documents"), how="right")
    assert pdf.held_out.equals(assign_folds(pdf.doc_id, 4) == 2)
    assert (pdf.lang_pred == pdf.lang)[pdf.held_out].mean() > 0.99


def test_token_digests_match_reference_tokenizer(run, read):
    for row in (
        run(queries.token_digests).merge(read("documents"), how="right").itertuples()
    ):
        ids = library_ids(row.text)
        assert (row.n_tokens, row.ids_sha256) == (
            len(ids),
            sha256(" ".join(map(str, ids))),
        )
        assert row.decoded_sha256 == sha256(library_tokenizer().decode(ids, False))


def test_packed_pieces_have_correct_checksums_and_minimal_padding(run, read):
    doc_tokens = {
        row.doc_id: [*library_ids(row.text), 1]
        for row in read("documents").itertuples()
    }
    pieces = run(queries.packed_pieces)
    for piece in pieces.itertuples():
        tokens = np.array(
            doc_tokens[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert piece.ids_crc32 == zlib.crc32(tokens.tobytes())
    assert pieces.length.sum() == sum(map(len, doc_tokens.values()))
    assert pieces.length.sum() > 0.99 * 2048 * pieces.sequence_id.nunique()


def test_secret_counts_and_digests_match_spans(run, read):
    pdf = run(queries.secret_spans).merge(read("documents"), how="right")
    assert pdf.n_assign.sum() > 0
    assert pdf.n_hex.equals(pdf.text.str.count("[0-9a-f]{16,}"))
    pattern_spans = pdf.spans.str.findall(r"(?:assign|access|hex):\d+:\d+").str.join(
        ","
    )
    assert pdf.base_sha256.equals(pattern_spans.map(sha256))


def test_main_text_matches_article_element(run, read):
    for row in (
        run(queries.page_main_text).merge(read("pages"), how="right").itertuples()
    ):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        assert (row.text, row.n_chars) == (text, len(text))


def test_finds_duplicates_despite_executor_loss(run, read, losses):
    pdf = run(queries.simhash_duplicates).merge(read("documents")).sort_values("doc_id")
    fingerprints = np.array([plain_fingerprint(text) for text in pdf.text], np.uint64)
    assert pdf.fingerprint.tolist() == [
        f"{fingerprint:016x}" for fingerprint in fingerprints
    ]
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3
    assert (
        pdf.component_id.tolist()
        == pdf.doc_id.iloc[find_connected_components(adjacency)].tolist()
    )

    pdf = run(queries.embedding_duplicates).merge(read("embeddings"), how="right")
    vectors = np.stack(pdf.embedding).astype(float)
    labels = pdf.label.to_numpy()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    assert losses and pdf.n_links.tolist() == (adjacency.sum(axis=1) - 1).tolist()
