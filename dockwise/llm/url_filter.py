"""Allow or block URLs by host and path rules, without joining the pages to the rules.

Each URL yields a few candidate keys, each a host suffix followed by a path prefix. A Bloom filter
cascade built over the keys of all pages identifies exactly which keys are rules. A second cascade,
built over the rules, identifies the block rules. Only built-in Spark functions are used.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    call_function,
    col,
    concat,
    explode,
    from_json,
    inline,
    left,
    length,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from dockwise.errors import DockwiseError
from dockwise.llm.bloom import BloomFilterCascade
from dockwise.llm.frames import sanitise_text, with_struct_fields
from dockwise.runtime import reliable_checkpoint

# A rule's shape is its (host label count, path length). Each distinct shape adds one key per URL.
MAX_RULE_SHAPES = 10_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small list of `(verdict, host, path)` rules."""
    rows = [dict(zip(("verdict", "host", "path"), rule, strict=True)) for rule in rules]
    schema_ddl = "verdict string, host string, path string"
    return spark.range(1, numPartitions=1).select(
        inline(_struct_array_literal(rows, schema_ddl))
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """Add each URL's `host` and `path`, the matching `rule` and the `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased. The path
    runs from there to `?` or `#`. Both are empty if the URL is null or has no `://`.

    `rules` has `host`, `path` and `verdict` (`allow` or `block`). A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest match wins, with ties going to
    the longer host; a rule with conflicting verdicts blocks. A null rule path matches every path.
    Rules with no host, an unknown verdict, or a path that does not start with `/` are ignored.
    If no rule matches, `rule` is null and the verdict is `default`.

    All rows are preserved, including duplicates, and either input may be empty. Existing columns
    with the same names are overwritten.
    """
    valid_rules = reliable_checkpoint(_normalize_rules(rules))
    shapes = (
        valid_rules.select("labels", "length")
        .distinct()
        .limit(MAX_RULE_SHAPES + 1)
        .collect()
    )
    if len(shapes) > MAX_RULE_SHAPES:
        raise DockwiseError(
            "The rules have too many different host depths and path lengths."
        )
    keys = _keys(
        _struct_array_literal(
            [shape.asDict() for shape in shapes], "labels int, length int"
        )
    )

    host, path = (
        regexp_extract(sanitise_text(url_col), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    url_parts = struct(_lower_case(host).alias("host"), path.alias("path"))
    parsed_df = with_struct_fields(pages, url_parts, ["host", "path"])

    rule_filter = BloomFilterCascade.of(
        valid_rules.select("key"), parsed_df.select(explode(keys).alias("key"))
    )
    block_filter = BloomFilterCascade.of(
        valid_rules.where("blocks").select("key"), valid_rules.select("key")
    )

    longest_match = array_max(
        transform(F.filter(keys, rule_filter.holds), _precedence_key)
    )
    rule = col("rule")
    verdict = (
        when(rule.isNull(), default)
        .when(block_filter.holds(rule), "block")
        .otherwise("allow")
    )
    return with_struct_fields(parsed_df, longest_match, ["rule"]).withColumn(
        "verdict", verdict
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Return one row per valid rule, with its `key`, shape and `blocks` flag."""
    host = _lower_case(col("host"))
    path = sanitise_text("path")
    valid_rules = rules.where(
        host.rlike("^[^/]+$")
        & path.rlike("^(/|$)")
        & col("verdict").isin("allow", "block")
    )
    return valid_rules.groupBy(
        concat(host, path).alias("key"),
        size(split(host, r"\.")).alias("labels"),
        length(path).alias("length"),
    ).agg(bool_or(col("verdict") == "block").alias("blocks"))


def _keys(shapes: Column) -> Column:
    """Return the candidate rule keys of the given shapes for the row's host and path."""

    def build_key(shape: Column) -> Column:
        domain = call_function(
            "substring_index", col("host"), lit("."), -shape["labels"]
        )
        return concat(domain, left("path", shape["length"]))

    return transform(
        F.filter(shapes, lambda shape: shape["length"] <= length("path")), build_key
    )


def _precedence_key(key: Column) -> Column:
    host = substring_index(key, "/", 1)
    return struct(
        length(key).alias("whole"), length(host).alias("host"), key.alias("rule")
    )


def _lower_case(text: Column) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _struct_array_literal(rows: list[dict], schema_ddl: str) -> Column:
    return from_json(lit(json.dumps(rows)), f"array<struct<{schema_ddl}>>")
