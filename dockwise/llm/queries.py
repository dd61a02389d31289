"""Queries that run each corpus operator on a full table, read from `<data_dir>/<name>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
)

from dockwise.llm import bpe
from dockwise.llm.embedding_dedup import find_near_duplicate_vectors
from dockwise.llm.language import identify_languages, train_languages
from dockwise.llm.main_text import (
    extract_main_text,
    read_labelled_blocks,
    train_block_tree,
)
from dockwise.llm.markov import train_randomness
from dockwise.llm.packing import pack_documents
from dockwise.llm.secret_samples import generate_labelled_samples
from dockwise.llm.secret_scan import PATTERN_KINDS, scan_secrets, format_spans
from dockwise.llm.simhash import find_near_duplicates
from dockwise.llm.tokenizer import WordTokenizer
from dockwise.llm.top_k import quantise_vectors, top_k
from dockwise.llm.toxicity import score_toxicity, train_toxicity
from dockwise.llm.url_filter import classify_urls, create_rule_table

# The verdict, host and path of each URL rule.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

# The minimum score to classify a document as toxic, and the end-of-document token for packing.
TOXICITY_THRESHOLD = 0.7
SEPARATOR_ID = 1

_TASKS_PER_FILE = 32


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `pages` or `embeddings` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching URL rule, defaulting to allow."""
    classified_df = classify_urls(
        read_corpus_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of them from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    train_labels_df = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    scored_df = score_toxicity(documents, train_toxicity(documents, train_labels_df))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    result_df = scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "log_ratio"
    )
    return _reduce_partitions(result_df, documents)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return the token count and a digest of each result."""
    documents = read_corpus_table(spark, data_dir, "documents")
    encoder = bpe.build_encoder(documents, WordTokenizer.from_file(tokenizer))
    digests_df = bpe.encode(documents, encoder, and_decode=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
    return _reduce_partitions(digests_df, documents)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in every document, with counts and a digest of the pattern matches."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scanned_df = scan_secrets(
        documents, train_randomness(generate_labelled_samples(documents))
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    findings_df = scanned_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
    return _reduce_partitions(findings_df, documents)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document, holding out a quarter of them from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions_df = identify_languages(
        documents, train_languages(documents.where(~held_out))
    )
    columns = "doc_id", held_out.alias("held_out"), "lang_pred", "score", "familiarity"
    return _reduce_partitions(predictions_df.select(*columns), documents)


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is divisible by 100, find the top 10 others by inner product."""
    vectors_df = quantise_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), "vec_id", "embedding", 1024
    )
    return top_k(
        vectors_df.where(col("id") % 100 == 0), vectors_df, k=10
    ).withColumnRenamed("id", "vec_id")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    tree = train_block_tree(read_labelled_blocks(spark))
    extracted_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"), tree)
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors within each label that are connected by a cosine similarity of at least 0.93."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, and return each piece with a checksum."""
    documents = read_corpus_table(spark, data_dir, "documents")
    pieces = pack_documents(documents, WordTokenizer.from_file(tokenizer), SEPARATOR_ID)
    checksums_df = pieces.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
    return _reduce_partitions(checksums_df, documents)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHashes of 3-word shingles are within a Hamming distance of 3."""
    clusters_df = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return clusters_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def _reduce_partitions(result_df: DataFrame, documents: DataFrame) -> DataFrame:
    """Repartition narrow per-document results into fewer partitions to avoid writing small files."""
    return result_df.repartition(
        documents.rdd.getNumPartitions() // _TASKS_PER_FILE + 2
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a document is in `fold` out of `of` folds. A null `doc_id` matches no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
