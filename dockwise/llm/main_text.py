"""Extract the main text of web pages by classifying their text blocks.

A decision tree uses the word count and link density of each block and its two neighbours (after
Kohlschütter, Fankhauser and Nejdl, 2010), plus the block's markup region. Only HTML parsing runs
in Python. Features, prediction and concatenation are column expressions and need no shuffle.
"""

from importlib import resources

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    get,
    lag,
    lead,
    lit,
    struct,
)

from dockwise.errors import DockwiseError
from dockwise.functions.columns import alias_columns
from dockwise.llm.decision_tree import Tree, fit_tree, predict
from dockwise.llm.frames import temp_column_name, sanitise_text
from dockwise.llm.html_blocks import REGIONS, extract_text_blocks
from dockwise.llm.workers import Columns, with_batch_results

# Limit the training set, because it is collected to the driver to fit the tree.
MAX_LABELLED_BLOCKS = 200_000

_BLOCKS_DDL = "array<struct<text string, words int, link_words int, is_heading boolean, region string>>"
_BLOCK_ARROW_TYPE = pa.struct(
    {
        "text": pa.string(),
        "words": pa.int32(),
        "link_words": pa.int32(),
        "is_heading": pa.bool_(),
        "region": pa.string(),
    }
)


def extract_main_text(
    pages: DataFrame, tree: Tree, html_col: str = "html"
) -> DataFrame:
    """Add `text`: all blocks that the tree classifies as main text, one per line, in page order.

    HTML entities are decoded and whitespace within a block is collapsed. Null pages and pages with
    no main text get an empty string. Malformed markup is parsed on a best-effort basis. All rows
    are preserved, including duplicates, and empty input returns no rows. An existing `text` column
    is overwritten.
    """
    temp_col = temp_column_name()
    blocks = F.col(temp_col)

    def is_main(block: Column, index: Column) -> Column:
        return predict(
            tree, _build_features(get(blocks, index - 1), block, get(blocks, index + 1))
        )

    parsed_df = with_batch_results(
        pages, sanitise_text(html_col), _extract_blocks, {temp_col: _BLOCKS_DDL}
    )
    text = array_join(F.filter(blocks, is_main)["text"], "\n")
    return parsed_df.withColumn("text", text).drop(temp_col)


def read_labelled_blocks(spark: SparkSession) -> DataFrame:
    """Read the hand-labelled blocks of a few synthetic pages with common layouts."""
    with resources.files(__package__).joinpath("data/labelled_blocks.csv").open(
        "rb"
    ) as file:
        return spark.createDataFrame(csv.read_csv(file))


def train_block_tree(
    blocks: DataFrame, max_depth: int = 7, min_samples_leaf: int = 2
) -> Tree:
    """Fit a decision tree on blocks with the `read_labelled_blocks` schema, skipping rows with nulls.

    Requires `page`, `place`, `words`, `link_words`, `is_heading`, `region` and `is_main`.
    """
    block_cols = "words", "link_words", "is_heading", "region"
    valid_df = blocks.dropna(subset=["page", "place", *block_cols, "is_main"]).where(
        "words > 0"
    )
    block = struct(*block_cols)
    page_window = Window.partitionBy("page").orderBy("place")
    features = _build_features(
        lag(block).over(page_window), block, lead(block).over(page_window)
    )
    training_df = valid_df.select(
        *alias_columns(features), F.col("is_main").cast("boolean")
    )
    training_pdf = training_df.limit(MAX_LABELLED_BLOCKS + 1).toArrow().to_pandas()
    if len(training_pdf) > MAX_LABELLED_BLOCKS:
        raise DockwiseError(
            f"A tree is grown from at most {MAX_LABELLED_BLOCKS} labelled blocks."
        )
    return fit_tree(
        training_pdf[list(features)],
        training_pdf["is_main"].to_numpy(),
        max_depth,
        min_samples_leaf,
    )


def _build_features(
    previous_block: Column, block: Column, next_block: Column
) -> dict[str, Column]:
    """Build a block's feature columns. A missing neighbour has 0 words and a link density of 1."""
    features = {
        "region": array_position(lit(list(REGIONS)), block["region"]),
        "is_heading": block["is_heading"].cast("int"),
    }
    for prefix, col in (
        ("", block),
        ("previous_", previous_block),
        ("next_", next_block),
    ):
        features[f"{prefix}link_density"] = coalesce(
            col["link_words"] / col["words"], lit(1.0)
        )
        features[f"{prefix}words"] = coalesce(col["words"], lit(0))
    return features


def _extract_blocks(pages: pa.Array) -> Columns:
    return [
        pa.array(
            [extract_text_blocks(page) for page in pages.to_pylist()],
            pa.list_(_BLOCK_ARROW_TYPE),
        )
    ]
