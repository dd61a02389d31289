"""Test language identification on held-out texts in synthetic languages."""

from random import Random

import pyarrow as pa
import pytest

from dockwise.errors import DockwiseError
from dockwise.llm import language
from dockwise.llm.language import identify_languages, train_languages
from tests.builders import values
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_gibberish,
    generate_text,
    with_conflicting_columns,
)

LANGUAGES = ["en", "en", "de", "ru"] * 20


def make_labelled_df(spark, texts, labels):
    return documents(spark, texts, lang=pa.array(labels, pa.string()))


def predict_languages(spark, model, texts) -> list[tuple[str, float]]:
    df = with_conflicting_columns(documents(spark, texts), "score", "lang_pred")
    predictions_df = identify_languages(df, model)
    assert set(CONFLICTING_COLUMNS) < set(predictions_df.columns)
    return [row[1:] for row in values(predictions_df, "doc_id", "lang_pred", "score")]


@pytest.fixture(scope="module")
def training(spark):
    rng = Random(1)
    texts = [generate_text(rng, 100, lang) for lang in LANGUAGES] + [
        "whingly " * 9,
        "sch",
        None,
        "1",
    ]
    return with_conflicting_columns(
        make_labelled_df(spark, texts, [*LANGUAGES, "de", None, "xx", "xx"])
    )


@pytest.fixture(scope="module")
def model(training):
    return train_languages(training)


@pytest.mark.parametrize("max_entries", [600, 1_000_000])
def test_identifies_language_of_held_out_texts(spark, training, max_entries):
    rng = Random(2)
    model = train_languages(training, max_entries=max_entries)
    assert len(model.gains.values) <= max_entries and model.languages == [
        "en",
        "de",
        "ru",
    ]
    predictions = predict_languages(
        spark, model, [generate_text(rng, 8, lang).upper() for lang in LANGUAGES]
    )
    assert [lang for lang, _ in predictions] == LANGUAGES
    assert all(0.9 < score <= 1 for _, score in predictions)


def test_known_words_take_precedence_and_unseen_words_back_off_to_ngrams(spark, model):
    # The first word looks English but is most frequent in German. The others are out of
    # vocabulary: one has known 5-grams, and the other has only a known letter.
    predictions = predict_languages(
        spark, model, ["whingly", "thingblestingly", "qqöqq"]
    )
    assert [lang for lang, _ in predictions] == ["de", "en", "de"]


def test_gibberish_can_score_high_but_has_low_familiarity(spark, model):
    texts = [
        generate_text(Random(4), 100),
        "thingblestingly",
        generate_gibberish(Random(4), 100),
        None,
    ]
    predictions_df = identify_languages(documents(spark, texts), model)
    assert values(
        predictions_df,
        "doc_id",
        "score > 0.9",
        "familiarity > 0.8",
        "familiarity < 0.1",
    ) == [
        (0, True, True, False),
        (1, True, True, False),
        (2, True, False, True),
        (3, False, False, True),
    ]


def test_familiarity_is_one_for_language_without_repeated_words(spark):
    unsegmented_model = train_languages(
        make_labelled_df(spark, [generate_gibberish(Random(5), 200)], ["xx"])
    )
    predictions_df = identify_languages(
        documents(spark, [generate_gibberish(Random(6), 200)]), unsegmented_model
    )
    assert values(predictions_df, "lang_pred", "familiarity") == [("xx", 1)]


def test_long_text_is_scored_without_truncation(spark, model):
    text = (
        generate_text(Random(3), 20_000, "en")
        + " "
        + generate_text(Random(3), 40_000, "ru")
    )
    assert predict_languages(spark, model, [text]) == [("ru", 1)]


def test_handles_edge_case_texts(spark, model):
    predictions = predict_languages(spark, model, ["漢字", "́", *EDGE_CASE_TEXTS])
    assert predictions[:6] == [("en", pytest.approx(1 / 3))] + [("und", 0)] * 5
    assert all(lang != "und" and 0 < score <= 1 for lang, score in predictions[6:])


def test_handles_empty_tables(spark, model):
    assert predict_languages(spark, model, []) == []
    assert predict_languages(
        spark, train_languages(make_labelled_df(spark, [], [])), ["thing"]
    ) == [("und", 0)]


def test_rejects_high_cardinality_label_column(training, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 10)
    with pytest.raises(DockwiseError, match="more than 10"):
        train_languages(training, label="doc_id")
