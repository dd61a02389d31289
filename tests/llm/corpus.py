"""Helpers for small test corpora. All words, insults and keys in the corpus tests are synthetic."""

import os
from functools import cache
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from dockwise.llm.tokenizer import DEFAULT_FILE, WordTokenizer

SYLLABLES = {
    "en": ["th", "er", "ing", "an", "wh", "ly", "ou", "st", "ble"],
    "de": ["sch", "ung", "keit", "ei", "ö", "tz", "pf", "ge", "ver"],
    "ru": ["ст", "но", "ов", "ра", "ко", "ли", "щи", "ть", "вы"],
}
INSULTS = ["grubnik", "snarkle", "dumbo", "plonk", "zonk"]

# Null, empty, whitespace-only, no letters, one very long word, many words, and unusual characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "12 !? 34",
    "x" * 200_000,
    "ing th " * 100_000,
    "😀 𝔘 é\x00",
]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "node",
    "row",
    "count",
    "key",
    "shard",
    "words",
    "toxic",
    "document",
    "_costly",
    "a.b",
]


def generate_text(rng: Random, num_words: int, lang: str = "en") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return " ".join(words)


def generate_gibberish(rng: Random, num_words: int) -> str:
    """Generate random words from letters that occur in the English syllables."""
    return " ".join("".join(rng.choices("awlyoub", k=9)) for _ in range(num_words))


def with_insults(rng: Random, text: str) -> str:
    words = text.split()
    for _ in range(2 + len(words) // 50):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def documents(
    spark: SparkSession, texts: list, ids: list | None = None, **columns
) -> DataFrame:
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table({"doc_id": ids, "text": pa.array(texts, pa.string()), **columns})
    return spark.createDataFrame(table)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    placeholder = create_map(lit("kept"), lit(1))
    return df.select(
        "*",
        *(placeholder.alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def tokenizer_file(name: str = DEFAULT_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def own_tokenizer() -> WordTokenizer:
    return WordTokenizer.from_file(tokenizer_file())


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file())


def library_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def find_connected_components(adjacency: np.ndarray) -> list[int]:
    """Label each node of an adjacency matrix with the smallest index in its connected component."""
    labels = np.arange(len(adjacency))
    while (
        propagated := np.where(adjacency, labels, labels[:, None]).min(axis=1)
    ).sum() < labels.sum():
        labels = propagated
    return labels.tolist()
