"""Validate station polls and load the accepted ones into the archive, dimension and history.

There is no cross-table transaction. Instead, every write is idempotent and tables are committed in
an order that keeps the warehouse consistent if a load is interrupted: a reading is never visible
before its document and its station. To recover from any failure, rerun the load.
"""

import logging
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import cached_property, partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    inline,
    isnull,
    lit,
    md5,
    regexp_replace,
    struct,
    to_json,
    when,
    xxhash64,
)

from dockwise import schemas
from dockwise.config import DEFAULT_LIMITS, GateLimits
from dockwise.errors import EmptyInputError
from dockwise.functions import clock
from dockwise.functions.columns import null_to_zero
from dockwise.operators import merge
from dockwise.operators.dedup import keep_first, keep_last
from dockwise.operators.narrowing import broadcast_if_small, prefilter_by_keys
from dockwise.plans.reports import Report
from dockwise.quality.acceptance import validate_polls
from dockwise.quality.gates import SUMMARY_COLUMNS
from dockwise.runtime import (
    run_concurrently,
    reliable_checkpoint,
    input_size_bytes,
    ensure_parallelism,
)
from dockwise.warehouse.catalog import (
    PAYLOAD_ARCHIVE,
    RUN_AUDIT,
    STATION_STATUS,
    STATIONS,
    Warehouse,
)
from dockwise.warehouse.quarantine import Quarantine
from dockwise.warehouse.staging import staged
from dockwise.warehouse.table import PendingCommit, TableSpec, collect_partition_dates

logger = logging.getLogger(__name__)

# Schema of the JSON in the audit table's `details` column.
AUDIT_DETAILS = (
    "stations int, empty_stations int, full_stations int, avg_occupancy_pct double"
)

# At or above this staged size, each task has enough rows to write its own output files.
_BULK_BYTES = 32 << 20


@dataclass
class StationReport(Report):
    """Counts for a station load, with quality metrics aggregated over its accepted polls.

    `rows_loaded` counts incoming readings, including those already stored. `days` holds the UTC
    dates of all polls, which are the only partitions that the load reads or writes.
    """

    documents: int = 0
    rejected: int = 0
    rows_loaded: int = 0
    empty_stations: int = 0
    full_stations: int = 0
    occupancy_tenths: float = 0
    days: list[str] = field(default_factory=list)
    avg_occupancy_pct: float | None = field(init=False)

    def __post_init__(self) -> None:
        loaded = self.rows_loaded
        self.avg_occupancy_pct = (
            round(self.occupancy_tenths / loaded) / 10 if loaded else None
        )


class StationLoad:
    """Load one batch of station polls. Use as a context manager to parse the batch only once.

    The result matches loading the documents sequentially, sorted by the `order` columns.
    Documents are validated map-side. They are not deduplicated up front, because that would
    shuffle every payload and each table already deduplicates by key.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        documents: DataFrame,
        run_time: datetime | None = None,
        limits: GateLimits = DEFAULT_LIMITS,
        order: Sequence[str] = ("landing_id",),
    ):
        self._warehouse = warehouse
        self._envelope = documents.columns
        self._order = struct(*order) if len(order) > 1 else col(*order)
        self._run_time = run_time
        validated = validate_polls(ensure_parallelism(documents), limits)
        self._judged = validated.withColumn("digest", xxhash64("payload"))
        self._held = ExitStack()

    def __enter__(self) -> Self:
        self._held.callback(setattr, self, "_judged", self._judged)
        self._judged = self._held.enter_context(staged(self._judged))
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._held.close()

    @property
    def _accepted(self) -> DataFrame:
        return self._judged.where("reason IS NULL")

    @property
    def _readings(self) -> DataFrame:
        return self._accepted.select(
            *(name for name in self._envelope if name != "payload"),
            col("extracted_at").alias("snapshot_at"),
            inline("readings"),
        )

    @property
    def _is_small(self) -> bool:
        return input_size_bytes(self._judged) < _BULK_BYTES

    def run(self, strict: bool = False, allow_empty: bool = False) -> StationReport:
        """Validate the polls, then write the archive, dimension, history and audit tables."""
        validate = partial(self.gate, strict, allow_empty)
        self.write(PAYLOAD_ARCHIVE, STATIONS, STATION_STATUS, RUN_AUDIT, after=validate)
        return self._report

    def gate(
        self,
        strict: bool = False,
        allow_empty: bool = False,
        origin: str = "station_feeds",
    ) -> StationReport:
        """Validate all polls. Quarantine rejected ones or, if `strict`, audit them and raise."""
        report = self._report
        if not report.documents and not allow_empty:
            raise EmptyInputError("station documents")
        if report.rejected and strict:
            self._audit(self._judged.where("reason IS NOT NULL")).publish()
        if report.rejected:
            validated = self._judged.select(*self._envelope, "reason")
            Quarantine(self._warehouse, strict).take(origin, validated)
        logger.info("Judged the polls of %s: %s", origin, report)
        return report

    def write(
        self, *tables: TableSpec, after: Callable[[], object] = lambda: None
    ) -> None:
        """Write the tables' data files concurrently, then commit them in the given order.

        `after` runs concurrently with the writes, and nothing is committed unless it succeeds.
        Without a fixed run time, the audit takes its completion time from the system clock, so it
        is deferred until the other tables are committed.
        """
        days = self._report.days
        steps = {
            PAYLOAD_ARCHIVE.name: lambda: self._archive(days),
            STATIONS.name: self._upsert_stations,
            STATION_STATUS.name: lambda: self._append_history(days),
            RUN_AUDIT.name: lambda: self._audit(self._judged),
        }
        deferred = [
            spec for spec in tables if spec is RUN_AUDIT and self._run_time is None
        ]
        concurrent_steps = (steps[spec.name] for spec in tables if spec not in deferred)
        for commit in run_concurrently(self._warehouse.spark, after, *concurrent_steps)[
            1:
        ]:
            commit.publish()
        for spec in deferred:
            steps[spec.name]().publish()

    def _now(self) -> Column:
        return clock.timestamp_lit(self._run_time or datetime.now(UTC))

    def _archive(self, days: list[str]) -> PendingCommit:
        """Prepare an append of the accepted raw payloads. Archived payloads are never overwritten.

        Duplicates are detected from the key columns alone, so a payload with a unique key is
        transferred only once.
        """
        documents = self._accepted.select(*self._envelope)
        key = list(PAYLOAD_ARCHIVE.key)

        def get_new_documents(archived: DataFrame) -> DataFrame:
            incoming_keys = documents.select(*key, lit(False).alias("stored"))
            by_key = incoming_keys.union(archived.select(*key, lit(True))).groupBy(*key)
            counts = by_key.agg(
                count("*").alias("claims"), F.max("stored").alias("stored")
            )
            flagged = documents.join(
                broadcast_if_small(counts.where("claims > 1")), key, "left"
            )
            deduped = keep_first(flagged.where("NOT stored"), key, self._order)
            return flagged.where("stored IS NULL").union(deduped)

        return self._warehouse[PAYLOAD_ARCHIVE].prepare_append(
            get_new_documents, days, self._is_small
        )

    def _upsert_stations(self) -> PendingCommit:
        """Prepare an upsert of each station's latest attributes, timestamped with the run time."""
        latest = keep_last(self._readings, STATIONS.key, self._order)
        # Checkpoint because the upsert reads its batch three times, rescanning all readings if not.
        updates = reliable_checkpoint(
            latest.withColumn("updated_at", self._now()).to(STATIONS.struct_type)
        )
        return self._warehouse[STATIONS].prepare_upsert(updates, version="landing_id")

    def _append_history(self, days: list[str]) -> PendingCommit:
        """Prepare an append of new readings, including late arrivals, keeping the first per key.

        Stations are unique within an accepted poll, so duplicates can occur only at timestamps
        shared with another poll or with existing readings. Only those rows are shuffled by key.
        """
        key, readings = STATION_STATUS.key, self._readings
        times = self._accepted.selectExpr("timestamp(extracted_at) AS snapshot_at")

        def get_new_readings(stored: DataFrame) -> DataFrame:
            # A single history scan yields both the overlapping timestamps and the existing keys.
            stored_keys = reliable_checkpoint(
                prefilter_by_keys(stored, times).select(*key)
            )
            by_time = times.union(stored_keys.select("snapshot_at").distinct()).groupBy(
                "snapshot_at"
            )
            overlap = broadcast_if_small(
                by_time.count().where("count > 1").drop("count")
            )
            deduped = keep_first(
                readings.join(overlap, "snapshot_at", "left_semi"), key, self._order
            )
            non_overlapping = readings.join(overlap, "snapshot_at", "left_anti")
            return non_overlapping.unionByName(merge.unseen(stored_keys, deduped, key))

        return self._warehouse[STATION_STATUS].prepare_append(
            get_new_readings, days, self._is_small
        )

    def _audit(self, validated: DataFrame) -> PendingCommit:
        """Prepare an idempotent insert of one audit row per document."""
        is_valid = isnull("reason")
        station_count = col("entries")
        summary = to_json(struct(station_count.alias("stations"), *SUMMARY_COLUMNS))
        audit_rows = validated.dropna(
            subset=["landing_id", "source", "extracted_at"]
        ).withColumns(
            {
                "run_id": _deterministic_uuid(concat_ws("/", "source", "landing_id")),
                "job_name": lit("station_load"),
                "started_at": col("extracted_at"),
                "completed_at": self._now(),
                "status": when(is_valid, "success").otherwise("failed"),
                "rows_loaded": when(is_valid, station_count).otherwise(0),
                "source_station_count": station_count,
                "details": when(is_valid, summary).otherwise("{}"),
            }
        )
        deduped = audit_rows.select(*RUN_AUDIT.schema).dropDuplicates(
            list(RUN_AUDIT.key)
        )
        return self._warehouse[RUN_AUDIT].prepare_insert(deduped, self._report.days)

    @cached_property
    def _report(self) -> StationReport:
        """Counts and partition dates, computed in one pass over the deduplicated documents."""

        def sum_accepted(value: Column) -> Column:
            return null_to_zero(F.sum(when(isnull("reason"), value)))

        outcomes = self._judged.drop("payload", "readings").distinct()
        totals = outcomes.agg(
            count("*").alias("documents"),
            count("reason").alias("rejected"),
            sum_accepted(col("entries")).alias("rows_loaded"),
            sum_accepted(col("empty_stations")).alias("empty_stations"),
            sum_accepted(col("full_stations")).alias("full_stations"),
            sum_accepted(col("occupancy_tenths")).alias("occupancy_tenths"),
            collect_partition_dates(clock.utc_date("extracted_at")).alias("days"),
        )
        return StationReport(**totals.first().asDict())


def load_stations(
    warehouse: Warehouse,
    documents: DataFrame,
    run_time: datetime | None = None,
    limits: GateLimits = DEFAULT_LIMITS,
    strict: bool = False,
) -> StationReport:
    """Run a `StationLoad` end to end, raising `EmptyInputError` if there are no documents."""
    with StationLoad(warehouse, documents, run_time, limits) as load:
        return load.run(strict)


def replay_archive(
    warehouse: Warehouse,
    archive: DataFrame,
    run_time: datetime | None = None,
    limits: GateLimits = DEFAULT_LIMITS,
) -> StationReport:
    """Rebuild the dimension and the history from archived polls, oldest first.

    Polls that fail the current quality gates are quarantined. The archive is not modified.
    """
    documents = archive.select(*schemas.PAYLOAD_ARCHIVE)
    with StationLoad(
        warehouse, documents, run_time, limits, ("extracted_at", "source")
    ) as load:
        report = load.gate(allow_empty=True, origin=PAYLOAD_ARCHIVE.name)
        load.write(STATIONS, STATION_STATUS)
    return report


def _deterministic_uuid(name: Column) -> Column:
    """Return a name-based UUID, which, unlike a random UUID, is stable across task retries."""
    return regexp_replace(
        md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.*)", "$1-$2-3$3-8$4-$5"
    )
