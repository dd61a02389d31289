"""Shared helpers for deduplicating and parsing forecast and station documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, nullif, posexplode_outer, when

from dockwise.functions import variants
from dockwise.functions.columns import with_columns_no_pushdown
from dockwise.operators.narrowing import split_duplicates
from dockwise.runtime import ensure_parallelism
from dockwise.schemas import RAW_RECORD_COLUMN
from dockwise.session import prepare_session


def deduplicate_landings(documents: DataFrame) -> DataFrame:
    """Keep one row per `landing_id`. Deduplication shuffles only the payloads of duplicated ids."""
    unique, duplicates = split_duplicates(documents, ["landing_id"])
    return ensure_parallelism(
        unique.union(duplicates.dropDuplicates(["landing_id"])), like=documents
    )


def with_parsed_body(documents: DataFrame, fields: str) -> DataFrame:
    """Parse `fields` into a `body` struct, which is null unless the payload is one JSON object."""
    prepare_session(documents.sparkSession)
    parsed = with_columns_no_pushdown(
        documents, {"body": variants.parse_with_sentinel("payload")}
    )
    return with_columns_no_pushdown(
        parsed, {"body": variants.extract_object_fields("body", fields)}
    )


def when_unparsed() -> Column:
    """Return a chainable `when` with the verdict for a document whose `body` is null."""
    reason = when(variants.may_be_too_large("payload"), "too_large").otherwise(
        "bad_json"
    )
    return when(isnull("body"), reason)


def explode_items(parsed: DataFrame, array_col: str) -> DataFrame:
    """Explode into `item` and `position` rows. A document with no items yields one `reason` row.

    `RAW_RECORD_COLUMN` contains the payload, so it is set to null for valid documents to avoid
    copying it to every item row.
    """
    reason = nullif("verdict", lit("ok"))
    raw_record = when(reason.isNotNull(), col(RAW_RECORD_COLUMN))
    validated = parsed.withColumns({"reason": reason, RAW_RECORD_COLUMN: raw_record})
    return validated.select("*", posexplode_outer(array_col).alias("position", "item"))
