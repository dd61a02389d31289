"""Filter, deduplicate, redact and pack raw documents into training sequences.

Each stage consumes the output of the previous stage. All stages except the last preserve their
input columns, regardless of column names, and every stage accepts an empty DataFrame.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from dockwise.llm.frames import temp_column_name, written
from dockwise.llm.language import identify_languages, train_languages
from dockwise.llm.markov import train_randomness
from dockwise.llm.packing import pack_documents
from dockwise.llm.queries import SEPARATOR_ID, TOXICITY_THRESHOLD, read_corpus_table
from dockwise.llm.secret_samples import generate_labelled_samples
from dockwise.llm.secret_scan import redact_secrets
from dockwise.llm.simhash import drop_near_duplicates
from dockwise.llm.tokenizer import WordTokenizer
from dockwise.llm.toxicity import score_toxicity, train_toxicity
from dockwise.session import build_session

# Keep a document if its predicted language is at least as likely as all others combined, and its
# known-word rate is at least a quarter of the typical rate for that language.
MIN_LANGUAGE_SCORE = 0.5
MIN_KNOWN_WORD_RATIO = 0.25


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a model trained on the labelled documents in `sf_dir`.

    Nothing is dropped if there are no labels. Null text is scored as an empty string.
    """
    training_tables = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    scored = score_toxicity(
        _wrap_rows_in_struct(docs), train_toxicity(*training_tables)
    )
    return scored.where(col("score") < TOXICITY_THRESHOLD).select("document.*")


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents not confidently identified as one of the languages in the `lang` column.

    Gibberish is dropped even if one language scores higher than the others. Text that is null or
    has no letters is always dropped. If there are no language labels, only that filter applies.
    """
    model = train_languages(docs)
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    predictions = identify_languages(_wrap_rows_in_struct(docs), model)
    is_confident = (col("score") >= MIN_LANGUAGE_SCORE) & (
        col("familiarity") >= MIN_KNOWN_WORD_RATIO
    )
    return predictions.where(is_confident).select("document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update `n_chars` for changed text. Keep all rows."""
    original_text_col = temp_column_name()
    model = train_randomness(generate_labelled_samples(docs))
    redacted = redact_secrets(docs.withColumn(original_text_col, col("text")), model)
    text_changed = col("text") != col(original_text_col)
    n_chars = when(text_changed, length("text")).otherwise(col("n_chars"))
    return redacted.withColumn("n_chars", n_chars).drop(original_text_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return segments with token ids and a CRC32."""
    segments = pack_documents(docs, WordTokenizer.from_file(), SEPARATOR_ID)
    return segments.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("simhash_near_dedup", drop_copies),
    ("secret_scan", redact),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Select `text` and the full row as a struct, so new columns cannot overwrite input columns."""
    return docs.select("text", struct("*").alias("document"))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
