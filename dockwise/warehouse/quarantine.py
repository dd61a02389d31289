"""Quarantine tables for rejected input, so that no record is silently dropped."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    regexp_substr,
    sha2,
    struct,
    when,
)

from dockwise.errors import QualityError
from dockwise.functions import clock, variants
from dockwise.runtime import cached, reliable_checkpoint
from dockwise.schemas import RAW_RECORD_COLUMN, to_ddl
from dockwise.warehouse.catalog import Warehouse
from dockwise.warehouse.files import Folder
from dockwise.warehouse.table import Table, TableSpec

logger = logging.getLogger(__name__)

Parser = Callable[[DataFrame], DataFrame]

_SCHEMA = {
    "origin": "string",
    "reason": "string",
    "record": "string",
    "fingerprint": "string",
    "record_date": "date",
}
_KEY = ("record_date", "reason", "fingerprint")

# A record's partition date comes from the first of these columns that is present and parseable.
_TIME_COLUMNS = ("snapshot_at", "extracted_at", "observed_at")
_DEFAULT_RECORD_DATE = date(1970, 1, 1)


@dataclass(frozen=True)
class Quarantine:
    """Stores complete rejected rows as JSON in a warehouse. If `strict`, fails the job instead.

    Each origin has its own table, so streams with different inputs can run concurrently. Tables are
    partitioned by record date, so a batch scans only its own partitions for duplicates.
    """

    warehouse: Warehouse
    strict: bool = False

    def take(self, origin: str, flagged_df: DataFrame) -> None:
        """Quarantine the rows with a non-null `reason`. The write is idempotent."""
        rejected_df = flagged_df.where("reason IS NOT NULL")
        if self.strict:
            _raise_if_rejected(origin, rejected_df)
            return
        payload = struct(*(name for name in flagged_df.columns if name != "reason"))
        records = rejected_df.select(
            lit(origin).alias("origin"),
            "reason",
            variants.to_json(payload).alias("record"),
            _derive_record_date(flagged_df).alias("record_date"),
        )
        table = self._table(origin)
        fingerprinted_df = records.withColumn("fingerprint", sha2("record", 256))
        commit = table.prepare_insert(fingerprinted_df.dropDuplicates(list(_KEY)))
        commit.publish()
        if commit.written:
            logger.warning(
                "Rejected input was set aside in %s/%s", table.root, table.spec.name
            )

    def sift(self, origin: str, df: DataFrame, parse: Parser) -> DataFrame:
        """Parse rows once, quarantine the raw form of those with a `reason`, and return the rest.

        The result is checkpointed. `parse` must preserve the `RAW_RECORD_COLUMN` column.
        """
        return self._accepted(
            origin, reliable_checkpoint(_parse_with_raw_record(df, parse))
        )

    @contextmanager
    def sifting(self, origin: str, df: DataFrame, parse: Parser) -> Iterator[DataFrame]:
        """Like `sift`, but only caches the result, for a batch consumed within the `with` block."""
        with cached(_parse_with_raw_record(df, parse)) as flagged_df:
            yield self._accepted(origin, flagged_df)

    def _accepted(self, origin: str, flagged_df: DataFrame) -> DataFrame:
        self.take(origin, flagged_df.select(f"{RAW_RECORD_COLUMN}.*", "reason"))
        return flagged_df.where("reason IS NULL").drop(RAW_RECORD_COLUMN, "reason")

    def tables(self) -> list[Table]:
        """Return the existing quarantine tables, one per origin."""
        origins = Folder(self.warehouse.spark, self.warehouse.root).names(
            "quarantine/*"
        )
        return [table for table in map(self._table, origins) if table.exists()]

    def read(self) -> DataFrame:
        """Return all quarantined records, or an empty DataFrame if there are none."""
        empty_df = self.warehouse.spark.createDataFrame([], to_ddl(_SCHEMA)).limit(0)
        return reduce(
            DataFrame.union, (table.read() for table in self.tables()), empty_df
        )

    def _table(self, origin: str) -> Table:
        return self.warehouse[
            TableSpec(f"quarantine/{origin}", _SCHEMA, _KEY, "record_date")
        ]


def with_raw_record(df: DataFrame) -> DataFrame:
    """Add a struct column that preserves each row's raw values through parsing."""
    return df.withColumn(RAW_RECORD_COLUMN, struct(*df.columns))


def _parse_with_raw_record(df: DataFrame, parse: Parser) -> DataFrame:
    raw_if_rejected = when(isnotnull("reason"), col(RAW_RECORD_COLUMN))
    return parse(with_raw_record(df)).withColumn(RAW_RECORD_COLUMN, raw_if_rejected)


def _derive_record_date(records: DataFrame) -> Column:
    dtypes = dict(records.dtypes)

    def extract_date(name: str) -> Column:
        if dtypes[name] == "timestamp":
            return clock.utc_date(name)
        return regexp_substr(col(name).cast("string"), lit(r"^2\d{3}-..-..")).try_cast(
            "date"
        )

    return coalesce(
        *(extract_date(name) for name in _TIME_COLUMNS if name in dtypes),
        lit(_DEFAULT_RECORD_DATE),
    )


def _raise_if_rejected(origin: str, rejected_df: DataFrame) -> None:
    counts = sorted(rejected_df.groupBy("reason").count().collect())
    if counts:
        reasons = ", ".join(f"{count} {reason}" for reason, count in counts)
        raise QualityError(f"Rejected input in {origin}: {reasons}.")
