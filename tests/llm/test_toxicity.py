"""Tests for held-out toxicity scoring and Kneser-Ney against its formula. All insults are fake."""

from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from dockwise.llm.kneser_ney import DISCOUNT, BigramCounts, fit_class_models
from dockwise.llm.toxicity import copy_bands, score_toxicity, train_toxicity
from tests.builders import values
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    INSULTS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    with_insults,
)


def generate_labelled_texts(rng: Random, size: int) -> list[tuple[str, int]]:
    """Generate labelled texts. Every fifth has insults or a toxic phrase made of benign words."""
    rows = []
    for i in range(size):
        text = generate_text(rng, rng.randint(20, 150), rng.choice(["en", "de"]))
        text = f"go away {text} go away" if i % 10 == 5 else f"away we go {text}"
        text = with_insults(rng, text) if i % 10 == 0 else text
        rows.append((text, int(i % 5 == 0)))
    return rows


def train(spark, rows, **options):
    labels_df = spark.createDataFrame(
        [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(rows)],
        "doc_id long, toxic int",
    )
    docs_df = with_conflicting_columns(documents(spark, [text for text, _ in rows]))
    return train_toxicity(docs_df, labels_df.union(labels_df), **options)


def scores(spark, model, texts) -> np.ndarray:
    scored_df = score_toxicity(documents(spark, texts), model)
    return np.array([score for _, score in values(scored_df, "doc_id", "score")])


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    toxic_text = with_insults(rng, generate_text(rng, 200)) + " teapot"
    near_duplicates = [(f"{toxic_text} {generate_text(rng, 1)}", 1) for _ in range(100)]
    edge_cases = [(text, 0) for text in EDGE_CASE_TEXTS] + [("no label", None)]
    return train(
        spark, generate_labelled_texts(rng, 600) + near_duplicates + edge_cases
    )


def test_classifies_held_out_texts(spark, model):
    texts, labels = zip(*generate_labelled_texts(Random(2), 300))
    assert ((scores(spark, model, texts) >= 0.7) == labels).all()


def test_score_covers_full_text_and_accumulates_consecutive_insults(spark, model):
    clean = generate_text(Random(3), 5000)
    abuse = " ".join(INSULTS)
    actual = scores(
        spark, model, [abuse.upper(), f"{clean} {f'{abuse} ' * 20}", f"{clean} zonk"]
    )
    assert (actual >= 0.7).tolist() == [True, True, False]


def test_benign_words_in_duplicated_toxic_text_score_low(spark, model):
    assert scores(spark, model, ["teapot teapot teapot"]) < 0.3


def test_shared_prefix_does_not_group_unrelated_examples_as_duplicates():
    rng = Random(6)
    unrelated_texts = [generate_text(rng, 100) for _ in range(40)]
    for prefix in (generate_text(rng, 6) for _ in range(200)):
        bands = copy_bands(pa.array([f"{prefix} {text}" for text in unrelated_texts]))
        assert min(len(set(band)) for band in bands) > len(unrelated_texts) / 2


def test_flags_unseen_insult_inflections_but_not_benign_stem(spark):
    rng = Random(5)

    def make_text(toxic: bool) -> str:
        suffixes = (
            "".join(rng.choices("äbcdéfghijklmnop", k=4)) for _ in range(3 * toxic)
        )
        return " ".join(
            [
                generate_text(rng, 60),
                "blörk",
                *(f"blörk{suffix}" for suffix in suffixes),
            ]
        )

    labels = [i % 5 == 0 for i in range(200)]
    inflection_model = train(
        spark, [(make_text(toxic), int(toxic)) for toxic in labels]
    )
    assert (
        (scores(spark, inflection_model, list(map(make_text, labels))) >= 0.7) == labels
    ).all()


def test_edge_case_rows_score_low(spark, model):
    df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, [None, 1] * 7), "score"
    )
    scored_df = score_toxicity(df, model)
    assert set(CONFLICTING_COLUMNS) < set(scored_df.columns)
    assert [0 <= score < 0.3 for score in values(scored_df, "score")] == [True] * 14
    assert score_toxicity(documents(spark, []), model).count() == 0


def test_model_trained_on_capped_sample_classifies_held_out_texts(spark):
    texts, labels = zip(*generate_labelled_texts(Random(2), 100))
    sampled_model = train(
        spark, generate_labelled_texts(Random(1), 1000), max_examples=120
    )
    assert ((scores(spark, sampled_model, texts) >= 0.7) == labels).all()


def test_empty_or_single_class_training_set_yields_constant_score(spark):
    assert scores(spark, train(spark, []), ["zonk", None]).tolist() == [0.5, 0.5]
    single_class_model = train(spark, [("fine", 0), ("good", 0)])
    assert scores(spark, single_class_model, ["zonk", None]) == pytest.approx(
        [0.25, 0.25]
    )


def test_class_models_match_interpolated_kneser_ney():
    vocab_size, rng = 6, Random(4)
    class_counts = [
        Counter(pairwise(rng.choices(range(num_words), k=40))) for num_words in (3, 5)
    ]
    seen = sorted(class_counts[0] | class_counts[1])
    freqs = [
        np.array([pair_counts[pair] for pair in seen]) for pair_counts in class_counts
    ]
    bigrams = np.array([first * vocab_size + second for first, second in seen])
    models = fit_class_models(
        bigrams, [BigramCounts(f, f.clip(max=1)) for f in freqs], vocab_size
    )

    def interpolate(counts: Counter, word: int, lower_order_prob: float) -> float:
        numerator = (
            max(counts[word] - DISCOUNT, 0) + DISCOUNT * len(counts) * lower_order_prob
        )
        return numerator / counts.total() if counts else lower_order_prob

    for model, pair_counts in zip(models, class_counts):
        probs = np.exp(model.log_chances(np.arange(vocab_size * vocab_size))).reshape(
            vocab_size, vocab_size
        )
        assert probs.sum(axis=1) == pytest.approx([1] * vocab_size)
        for (context, word), prob in np.ndenumerate(probs):
            prior = (sum(second == word for _, second in seen) + 1) / (
                len(seen) + vocab_size
            )
            continuation = interpolate(
                Counter(second for _, second in pair_counts), word, prior
            )
            next_word_counts = Counter(
                {b: n for (a, b), n in pair_counts.items() if a == context}
            )
            assert prob == pytest.approx(
                interpolate(next_word_counts, word, continuation)
            )
