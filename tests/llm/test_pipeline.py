"""Pipeline tests on a corpus seeded with known cases. All insults and credentials are fake."""

from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from dockwise.llm.frames import written
from tests.builders import values
from tests.llm.corpus import (
    generate_gibberish,
    library_ids,
    generate_text,
    with_conflicting_columns,
    with_insults,
)

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})

TOXIC = set(range(0, 300, 5))
UNREADABLE = {300, 301, 302, 306}
COPIES, LEAKING = {303, 304}, 305


def write_corpus(directory, rows: list[dict], labels: list[dict]) -> str:
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENT_SCHEMA), directory / "documents.parquet"
    )
    pq.write_table(
        pa.Table.from_pylist(labels, LABEL_SCHEMA), directory / "labels.parquet"
    )
    return str(directory)


@pytest.fixture(scope="module")
def texts():
    rng = Random(1)
    texts = [generate_text(rng, 80, ["en", "de"][n % 2]) for n in range(300)]
    texts = [
        with_insults(rng, text) if n in TOXIC else text for n, text in enumerate(texts)
    ]
    text_with_secret = f"{generate_text(rng, 30)} password=correct-horse-battery end"
    duplicates = texts[1], texts[2].upper() + "\n"
    return [
        *texts,
        None,
        "",
        "1 2 3",
        *duplicates,
        text_with_secret,
        generate_gibberish(rng, 60),
    ]


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory, texts):
    rows = [
        {
            "doc_id": n,
            "text": text,
            "lang": ["en", "de"][n % 2] if n < 250 else None,
            "n_chars": -1,
        }
        for n, text in enumerate(texts)
    ]
    labels = [{"doc_id": n, "toxic": int(n in TOXIC)} for n in range(200)]
    return write_corpus(tmp_path_factory.mktemp("corpus"), rows + rows[3:4], labels)


def test_each_stage_affects_only_expected_rows_and_preserves_schema(
    spark, corpus_dir, texts
):
    source_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    df = with_conflicting_columns(
        source_df, "score", "lang_pred", "spans", "fingerprint"
    )
    expected_dtypes = df.dtypes
    expected_ids = set(range(len(texts)))
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [TOXIC, UNREADABLE, COPIES, set()]
    ):
        df = written(stage(spark, df, corpus_dir), name)
        expected_ids = expected_ids - dropped_ids
        assert (
            df.dtypes == expected_dtypes and set(values(df, "doc_id")) == expected_ids
        )
    assert df.count() == len(expected_ids)
    redacted_df = df.where("n_chars != -1")
    assert values(
        redacted_df, "doc_id", "n_chars - length(text)", "right(text, 12)"
    ) == [(LEAKING, 0, "[SECRET] end")]


def test_run_packs_retained_documents_despite_executor_loss(
    spark, corpus_dir, texts, losses
):
    pieces = (
        corpus_pipeline.run(spark, corpus_dir)
        .toArrow()
        .to_pandas()
        .sort_values("start")
    )
    assert losses
    token_bytes = pieces.groupby("doc_id").ids.agg(b"".join)
    actual = {n: np.frombuffer(ids, "<u4").tolist() for n, ids in token_bytes.items()}
    retained = {
        n: texts[n] for n in set(range(len(texts))) - TOXIC - UNREADABLE - COPIES
    }
    retained[LEAKING] = retained[LEAKING].replace(
        "password=correct-horse-battery", "[SECRET]"
    )
    assert actual == {n: [*library_ids(text), 1] for n, text in retained.items()}


@pytest.mark.parametrize("rows", [[], [{"text": "alone"}, {}]])
def test_run_handles_empty_and_unlabelled_tables(spark, tmp_path, rows):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, rows, [])).count()
        == len(rows) // 2
    )
