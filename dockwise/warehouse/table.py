"""Keyed tables on plain Parquet.

Overwriting Parquet in place exposes partial writes to readers and loses data if the job fails.
Instead, each write goes to a new folder and is committed by a small version manifest listing the
table's current folders. Written files are never modified or deleted. A table supports one writer
at a time.

    <table>/data/write=<id>/day=2025-10-26/part-*.parquet
    <table>/_versions/0000000003.json
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, chain

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    format_string,
    isnull,
    lit,
    pmod,
    raise_error,
    sort_array,
    to_date,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from dockwise.errors import ConcurrentWriteError, NotLoadedError, QualityError
from dockwise.functions import clock
from dockwise.functions.columns import ColumnOrName, null_to_zero
from dockwise.operators import merge
from dockwise.operators.narrowing import MAX_BROADCAST_KEYS
from dockwise.runtime import reliable_checkpoint, input_size_bytes
from dockwise.schemas import Schema, to_ddl
from dockwise.warehouse.files import Folder

# Partition value used for all rows of an unpartitioned table.
_DEFAULT_PARTITION = "all"
_NUM_BUCKETS = 16
_CODEC_CONFIG_KEY = "spark.sql.parquet.compression.codec"
_VERSION_FILE = "_versions/{:010d}.json"

# Below this size, shuffling the existing rows is faster than finding those a batch can affect.
_SMALL_BYTES = 2 << 20

Days = Collection[str]
_FoldersByDay = dict[str, list[str]]


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints.

    The table is partitioned by the date of `dated_by`. That column must be part of the key, so a
    merge reads only the batch's partitions. A table without dates can be partitioned by a hash of
    `bucketed_by` instead, with bucket IDs in place of days. `order` sorts rows within each file.
    `derive` adds any missing derived columns to inserted rows after the shuffle.
    """

    name: str
    schema: Schema
    key: tuple[str, ...]
    dated_by: str | None = None
    bucketed_by: str | None = None
    nullable: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    derive: Callable[[DataFrame], DataFrame] | None = None

    def __post_init__(self) -> None:
        if self.dated_by not in (None, *self.key):
            raise ValueError(
                f"{self.name} is dated by {self.dated_by}, which is not in its key."
            )

    @property
    def is_split(self) -> bool:
        """Whether the table can have more than one partition."""
        return bool(self.dated_by or self.bucketed_by)

    @cached_property
    def struct_type(self) -> StructType:
        """The schema as a Spark `StructType`."""
        return StructType.fromDDL(to_ddl(self.schema))

    def date_of(self, column: str) -> Column:
        """Return the UTC date of a timestamp, or the date part of a local timestamp or date."""
        return (
            clock.utc_date(column)
            if self.schema[column] == "timestamp"
            else to_date(column)
        )

    def day(self) -> Column:
        """Return the expression for a row's partition value."""
        if self.bucketed_by:
            return pmod(xxhash64(self.bucketed_by), lit(_NUM_BUCKETS))
        return self.date_of(self.dated_by) if self.dated_by else lit(_DEFAULT_PARTITION)


@dataclass(frozen=True)
class PendingCommit:
    """Written files that are not visible to readers until `publish` is called."""

    written: _FoldersByDay
    publish: Callable[[], None]


@dataclass(frozen=True)
class _Version:
    number: int
    folders: _FoldersByDay


class Table:
    """A table under a root directory. It is created on first write if it does not exist."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.root = root
        self.spec = spec
        self._folder = Folder(spark, f"{root.rstrip('/')}/{spec.name}")

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self.version() > 0

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        snapshot = self._current()
        if snapshot.number == 0:
            self._publish(snapshot, {})

    def read(self, days: Days | None = None, with_day: bool = False) -> DataFrame:
        """Read the current snapshot, optionally limited to the given ISO dates.

        Later writes are not visible in the result. For date-partitioned tables, `with_day` adds the
        partition column `day`. Filtering on it prunes partitions.
        """
        snapshot = self._current()
        if snapshot.number == 0:
            raise NotLoadedError(self.spec.name, self.root)
        return self._scan(
            _prune_partitions(snapshot.folders, days),
            with_day and bool(self.spec.dated_by),
        )

    def days(self) -> list[str]:
        """Return the non-empty partitions, oldest first, without scanning data."""
        return sorted(self._current().folders)

    def version(self) -> int:
        """Return the version number, incremented by each change, or 0 if there is no table yet."""

        def is_missing(number: int) -> bool:
            return not self._folder.has(_VERSION_FILE.format(number))

        # Versions are contiguous, so exponential search finds the latest without listing them all.
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def days_changed_since(self, version: int) -> list[str]:
        """Return the partitions modified since the given version, without scanning data."""
        previous = self._folders_at(version)
        current = self._current().folders
        return sorted(
            day for day in previous | current if previous.get(day) != current.get(day)
        )

    def row_counts(self, versions: Sequence[int]) -> DataFrame:
        """Return a single row whose `rows` array holds the row count at each given version.

        Data folders are immutable, so a folder shared by several versions is counted only once.
        """
        manifests = [
            list(chain(*self._folders_at(version).values())) for version in versions
        ]
        paths = [
            f"{self._folder.path}/{name}" for name in sorted(set(chain(*manifests)))
        ]
        if not paths:
            return self._scan({}).agg(
                array_repeat(count("*"), len(manifests)).alias("rows")
            )
        reader = self.spark.read.schema("write string, day string")
        df = reader.option("basePath", f"{self._folder.path}/data").parquet(*paths)
        folder = format_string("data/write=%s/day=%s", "write", "day")
        totals = (
            null_to_zero(F.sum(when(folder.isin(names), col("count"))))
            for names in manifests
        )
        return df.groupBy("write", "day").count().agg(array(*totals).alias("rows"))

    def days_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of a DataFrame's rows."""
        if not self.spec.is_split:
            return [_DEFAULT_PARTITION]
        return df.agg(collect_partition_dates(self.spec.day())).first()[0]

    def overwrite(self, df: DataFrame, days: Days | None = None) -> None:
        """Overwrite the whole table, or only the given partitions, with the DataFrame."""
        snapshot = self._current()
        self._replacement(
            snapshot, df, snapshot.folders if days is None else days
        ).publish()

    def insert_new(self, batch: DataFrame, days: Days | None = None) -> DataFrame:
        """Append the rows whose key is not in the table, and return them as written.

        Keys must be unique within the batch. Passing its `days` avoids an extra pass over it.
        """
        commit = self.prepare_insert(batch, days)
        commit.publish()
        return self._scan(commit.written)

    def insert_bulk(self, batch: DataFrame) -> None:
        """Like `insert_new`, for a full backfill. Each task writes its own rows, a file per day."""
        if not self.spec.dated_by:
            self.prepare_insert(batch).publish()
            return
        snapshot = self._current()
        self._addition(snapshot, self._unseen(snapshot, batch), gather=False).publish()

    def upsert(
        self, batch: DataFrame, version: str | None = None, days: Days | None = None
    ) -> None:
        """Upsert rows by key using `merge.upsert`, rewriting only the affected partitions."""
        self.prepare_upsert(batch, version, days).publish()

    def prepare_insert(
        self, batch: DataFrame, days: Days | None = None
    ) -> PendingCommit:
        """Write the files for `insert_new` and return a commit for the caller to publish."""
        snapshot = self._current()
        affected_folders = self._touched(snapshot, batch, days)
        if affected_folders:
            batch = merge.unseen(self._scan(affected_folders), batch, self.spec.key)
        return self._addition(
            snapshot, batch, unread=snapshot.folders.keys() - affected_folders.keys()
        )

    def prepare_append(
        self,
        get_new_rows: Callable[[DataFrame], DataFrame],
        days: Days,
        gather: bool = True,
    ) -> PendingCommit:
        """Like `prepare_insert`, but a callback selects new rows given the existing rows in `days`.

        With `gather=False`, each task writes its own rows: more files, but no shuffle by day.
        """
        snapshot = self._current()
        new_df = get_new_rows(self._scan(_prune_partitions(snapshot.folders, days)))
        return self._addition(snapshot, new_df, gather=gather)

    def prepare_upsert(
        self, batch: DataFrame, version: str | None = None, days: Days | None = None
    ) -> PendingCommit:
        """Write the files for `upsert` and return a commit for the caller to publish."""
        snapshot = self._current()
        affected_folders = self._touched(snapshot, batch, days)
        incoming_df = batch.to(self.spec.struct_type)
        merged_df = merge.upsert(
            self._scan(affected_folders), incoming_df, self.spec.key, version
        )
        return self._replacement(snapshot, merged_df, affected_folders)

    def prepare_revision(
        self, batch: DataFrame, keys_df: DataFrame, version: str, days: Days
    ) -> PendingCommit:
        """Like `prepare_upsert`, optimized for sparse updates across many date partitions.

        `keys_df` holds the batch's keys and may contain duplicates. Existing rows known to be
        unaffected are copied by the task that reads them, without a shuffle.
        """
        snapshot = self._current()
        affected_folders = _prune_partitions(snapshot.folders, days)
        existing_df = self._scan(affected_folders)
        if input_size_bytes(existing_df) < _SMALL_BYTES:
            return self.prepare_upsert(batch, version, days)
        unaffected_df, candidates_df = self._split_by_reach(existing_df, keys_df)
        merged_df = merge.upsert(
            candidates_df, batch.to(self.spec.struct_type), self.spec.key, version
        )
        return self._replacement(
            snapshot,
            unaffected_df.unionByName(merged_df),
            affected_folders,
            gather=False,
        )

    def compact(self) -> list[str]:
        """Compact the partitions that appends have fragmented across folders, and return them.

        Rows are sorted by key, which improves compression and data skipping for key filters.
        """
        snapshot = self._current()
        fragmented = {
            day: folders
            for day, folders in snapshot.folders.items()
            if len(folders) > 1
        }
        if fragmented:
            compacted = self._write(self._scan(fragmented), order=self.spec.key)
            self._publish(snapshot, snapshot.folders | compacted)
        return sorted(fragmented)

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted folders, which can be deleted once no job is running."""
        referenced = {
            name for folders in self._current().folders.values() for name in folders
        }
        unreferenced = []
        for write_dir in self._folder.names("data/*"):
            days = {
                f"data/{write_dir}/{day}"
                for day in self._folder.names(f"data/{write_dir}/day=*")
            }
            unreferenced += (
                sorted(days - referenced)
                if days & referenced
                else [f"data/{write_dir}"]
            )
        return [f"{self._folder.path}/{name}" for name in unreferenced]

    def _current(self) -> _Version:
        version = self.version()
        return _Version(version, self._folders_at(version))

    def _folders_at(self, version: int) -> _FoldersByDay:
        if version == 0:
            return {}
        return json.loads(self._folder.read_text(_VERSION_FILE.format(version)))[
            "folders"
        ]

    def _publish(self, base: _Version, folders: _FoldersByDay) -> None:
        if base.number > 0 and folders == base.folders:
            return
        manifest = json.dumps({"schema": to_ddl(self.spec.schema), "folders": folders})
        if not self._folder.create(
            _VERSION_FILE.format(base.number + 1), manifest.encode()
        ):
            raise ConcurrentWriteError(
                f"Another job changed {self.spec.name}; run this one again."
            )

    def _unseen(self, snapshot: _Version, batch: DataFrame) -> DataFrame:
        """Return rows with new keys, joining only existing partitions whose key digests differ."""
        if not snapshot.folders:
            return batch
        day = self.spec.day().cast("string")
        key = self.spec.key

        def collect_digests(df: DataFrame) -> dict[str, list[int]]:
            digests_df = df.groupBy(self.spec.day().alias("day")).agg(
                merge.key_digest(key)
            )
            return dict(
                digests_df.withColumn("day", col("day").cast("string")).collect()
            )

        batch_digests = collect_digests(batch)
        table_digests = collect_digests(
            self._scan(_prune_partitions(snapshot.folders, batch_digests))
        )
        new_days_df = batch.where(day.isNull() | ~day.isin(list(table_digests)))
        if mismatched_days := [
            name
            for name, digest in table_digests.items()
            if digest != batch_digests[name]
        ]:
            existing_df = self._scan(
                _prune_partitions(snapshot.folders, mismatched_days)
            )
            return new_days_df.unionByName(
                merge.unseen(existing_df, batch.where(day.isin(mismatched_days)), key)
            )
        return new_days_df

    def _addition(
        self, base: _Version, df: DataFrame, unread: Days = (), gather: bool = True
    ) -> PendingCommit:
        written = self._write(df, unread, gather=gather)
        updated = {
            day: base.folders.get(day, []) + added for day, added in written.items()
        }
        return PendingCommit(
            written, partial(self._publish, base, base.folders | updated)
        )

    def _replacement(
        self, base: _Version, df: DataFrame, days: Days, gather: bool = True
    ) -> PendingCommit:
        unchanged = {
            day: folders for day, folders in base.folders.items() if day not in days
        }
        written = self._write(df, unread=unchanged, gather=gather)
        return PendingCommit(written, partial(self._publish, base, unchanged | written))

    def _split_by_reach(
        self, existing_df: DataFrame, keys_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split existing rows into those that cannot match any key and those that might.

        Hashes of the day and the non-time key columns are broadcast for as many days as fit the
        limit, smallest days first. On the remaining days, every row is a potential match.
        """
        day = self.spec.day()
        series_hash = xxhash64(
            day, *(name for name in self.spec.key if name != self.spec.dated_by)
        )
        hashes_df = reliable_checkpoint(
            keys_df.select(day.alias("day"), series_hash.alias("_mark")).distinct()
        )
        sizes = sorted(
            (size, date) for date, size in hashes_df.groupBy("day").count().collect()
        )
        running_totals = accumulate(size for size, _ in sizes)
        broadcast_days = [
            date
            for (_, date), total in zip(sizes, running_totals)
            if total <= MAX_BROADCAST_KEYS
        ]
        broadcast_df = broadcast(
            hashes_df.where(col("day").isin(broadcast_days)).select("_mark").distinct()
        )
        joined_df = existing_df.join(broadcast_df, series_hash == col("_mark"), "left")
        is_unaffected = day.isin(broadcast_days).eqNullSafe(True) & isnull("_mark")
        return joined_df.where(is_unaffected).drop("_mark"), joined_df.where(
            ~is_unaffected
        ).drop("_mark")

    def _touched(
        self, snapshot: _Version, batch: DataFrame, days: Days | None
    ) -> _FoldersByDay:
        if not snapshot.folders:
            return {}
        if days is None and self.spec.bucketed_by:
            # A row may have changed buckets, so also include the bucket that currently has its key.
            key = list(self.spec.key)
            bucket_column = self.spec.bucketed_by
            matched_df = self._scan(snapshot.folders).join(batch, key, "left_semi")
            batch = batch.select(bucket_column).union(matched_df.select(bucket_column))
        return _prune_partitions(
            snapshot.folders, self.days_of(batch) if days is None else days
        )

    def _scan(self, folders: _FoldersByDay, with_day: bool = False) -> DataFrame:
        columns = [*self.spec.schema, *["day"] * with_day]
        partition_schema = {
            "write": "string",
            "day": "date" if self.spec.dated_by else "string",
        }
        schema_ddl = to_ddl(self.spec.schema | partition_schema)
        paths = [
            f"{self._folder.path}/{name}"
            for names in folders.values()
            for name in names
        ]
        if not paths:
            empty_df = self.spark.range(0).drop("id").limit(0)
            return empty_df.to(StructType.fromDDL(schema_ddl)).select(*columns)
        reader = self.spark.read.schema(schema_ddl).option(
            "basePath", f"{self._folder.path}/data"
        )
        return reader.parquet(*paths).select(*columns)

    def _conform(self, df: DataFrame) -> DataFrame:
        """Conform the DataFrame to the table schema and enforce NOT NULL constraints."""
        not_null_checks = {
            name: coalesce(
                name,
                raise_error(f"Column {name} of {self.spec.name} must not be null."),
            )
            for name in self.spec.schema
            if name not in self.spec.nullable
        }
        return df.to(self.spec.struct_type).withColumns(not_null_checks)

    def _write(
        self,
        df: DataFrame,
        unread: Days = (),
        order: tuple[str, ...] = (),
        gather: bool = True,
    ) -> _FoldersByDay:
        """Write to new folders. Raise if a row belongs to an existing partition in `unread`."""
        input_columns = [name for name in self.spec.schema if name in df.columns]
        output_df = df.select(*input_columns, self.spec.day().alias("day"))
        if gather and self.spec.is_split:
            # Unlike repartitioning by day, rebalancing splits a skewed day across several tasks.
            output_df = output_df.hint("rebalance", "day")
        if self.spec.derive and self.spec.schema.keys() - {
            *input_columns,
            *self.spec.nullable,
        }:
            output_df = self.spec.derive(output_df)
        output_df = self._conform(output_df).withColumn("day", self.spec.day())
        if order := self.spec.order or order:
            output_df = output_df.sortWithinPartitions("day", *order)
        write_dir = f"data/write={uuid.uuid4().hex}"
        writer = output_df.write.option(
            "compression", self.spark.conf.get(_CODEC_CONFIG_KEY, None) or "zstd"
        )
        try:
            writer.partitionBy("day").parquet(f"{self._folder.path}/{write_dir}")
        except SparkRuntimeException as error:
            if error.getCondition() != "USER_RAISED_EXCEPTION":
                raise
            raise QualityError(error.getMessageParameters()["errorMessage"]) from error
        partition_dirs = self._folder.names(f"{write_dir}/day=*")
        written = {
            name.removeprefix("day="): [f"{write_dir}/{name}"]
            for name in partition_dirs
        }
        if unexpected_days := [day for day in written if day in unread]:
            raise ValueError(
                f"Rows for {self.spec.name} lie outside the given days: {unexpected_days}"
            )
        return written


def collect_partition_dates(date: ColumnOrName) -> Column:
    """Aggregate distinct dates into sorted partition values. The date range bounds the size."""
    return sort_array(collect_set(date)).cast("array<string>")


def _prune_partitions(folders: _FoldersByDay, days: Days | None) -> _FoldersByDay:
    return (
        folders
        if days is None
        else {day: folders[day] for day in days if day in folders}
    )
