"""Synthetic training samples for the secret scanner, for corpora without labelled data.

Negative samples mimic identifiers and paths, built from corpus words, common programming terms and
pronounceable pseudowords. Positive samples are random strings drawn from common key alphabets;
none is a real key.
"""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
    xxhash64,
)

from dockwise.llm.frames import sample_rows, sanitise_text

# Words that are common in source code, configuration and URLs.
PROGRAM_WORDS = """
    abstract access account add address api application argument array async attribute auth backup
    base batch binary block buffer build builder byte cache callback change check child class client
    close code column command config connection content context control copy count create current
    data database date debug decode default delete description device dictionary directory display
    document download element enable encoding entry environment error event exception execute exit
    export expression factory field file filter find first flag font format frame from function get
    global group handler hash header host http id image import index info init input instance
    integer interface invalid item iterator java job json key keyword label length level library
    line link list load local lock logger manager map max memory message method min model module
    name network new next node null number object of offset open option output package page
    parameter parser password path policy position prefix private process project property protocol
    provider proxy public python query queue range read record register remove request resource
    response result return row runtime schema search secret select sequence server service session
    set setting size socket source sql stack start state status storage stream string style support
    system table target task template test text thread timeout to token type unknown update url user
    util validate value variable version view warning widget window with worker wrapper write xml
""".split()

# Syllable onsets, nuclei and codas for pseudowords, which simulate out-of-vocabulary words.
_SYLLABLE_PARTS = (
    [
        "",
        *"bcdfghjklmnprstvwyz",
        *"bl br ch cl cr dr fl fr gr ph pl pr qu sh sp st th tr".split(),
    ],
    [*"aeiou" * 3, *"y ai au ea ee ie io oo ou".split()],
    [
        *[""] * 8,
        *"bcdfgklmnprstvwxz",
        *"ck ct ff ft ght ll mp nd ng ns nt rd rt ss st".split(),
    ],
)

# Common key encodings: hexadecimal, base32, base36, base62 and base64.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)

# Identifier naming styles as (case of the first word, case of the remaining words, separator).
_NAMING_STYLES = (
    (str.lower, str.title, ""),
    (str.title, str.title, ""),
    (str.title, str.lower, ""),
    (str.upper, str.upper, ""),
    (str.lower, str.lower, "_"),
    (str.upper, str.upper, "_"),
    (str.lower, str.lower, "-"),
    (str.title, str.title, "-"),
    (str.title, str.title, "_"),
    (str.lower, str.lower, "/"),
    (str.lower, str.title, "/"),
)


def generate_labelled_samples(
    documents: DataFrame,
    text: str = "text",
    max_documents: int = 2000,
    max_words: int = 30_000,
    per_class: int = 40_000,
) -> DataFrame:
    """Generate deterministic (`sample`, `is_random`) rows, `per_class` for each label.

    The corpus vocabulary is the `max_words` most frequent words in up to `max_documents` documents.
    """
    texts = documents.select(sanitise_text(text).alias("text"))
    sampled = sample_rows(texts, col("text"), max_documents, documents.count())
    tokens = regexp_extract_all(lower("text"), lit("[a-z]{2,24}"), 0)
    word_counts = sampled.select(explode(tokens).alias("word")).groupBy("word").count()
    top_words = word_counts.orderBy(desc("count"), xxhash64("word")).limit(max_words)
    corpus_words = sorted(top_words.toArrow()["word"].to_pylist()) or PROGRAM_WORDS

    rng = random.Random(0)
    pseudowords = [
        "".join(map(rng.choice, _SYLLABLE_PARTS * (1 + n % 2)))
        for n in range(per_class)
    ]
    vocabularies = rng.choices([corpus_words, PROGRAM_WORDS, pseudowords], k=per_class)
    samples = [_generate_identifier(rng, words) for words in vocabularies]
    samples += [
        "".join(rng.choices(rng.choice(KEY_ALPHABETS), k=32)) for _ in range(per_class)
    ]
    labels = [False] * per_class + [True] * per_class
    table = pa.table({"sample": samples, "is_random": labels})
    return documents.sparkSession.createDataFrame(table)


def _generate_identifier(rng: random.Random, words: list[str]) -> str:
    """Join 2-4 words into an identifier, sometimes with a number, date, abbreviation or padding."""
    first_case, rest_case, separator = rng.choice(_NAMING_STYLES)
    parts = rng.choices(words, k=rng.randint(2, 4))
    if rng.random() < 0.4:
        date = rng.randint(1990, 2030), rng.randint(1, 12), rng.randint(1, 31)
        extras = (
            str(rng.randrange(10 ** rng.randint(1, 4))),
            separator.join(f"{number:02}" for number in date),
            "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 4))),
            rng.choice([separator, rng.choice(string.ascii_lowercase)])
            * rng.randint(1, 8),
            parts[0][:2] * rng.randint(2, 8),
        )
        parts.insert(rng.randint(0, len(parts)), rng.choice(extras))
    return separator.join([first_case(parts[0]), *map(rest_case, parts[1:])])
