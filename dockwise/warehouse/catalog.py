"""Catalog of the core warehouse tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from dockwise import schemas
from dockwise.functions.columns import null_to_zero
from dockwise.runtime import run_concurrently, new_scratch_dir
from dockwise.session import prepare_session
from dockwise.transforms.stations import with_availability
from dockwise.transforms.weather import with_indicators
from dockwise.warehouse.table import Table, TableSpec

# `landing_id` identifies a row's source document. It is null for imported rows.
WEATHER_HOURS = TableSpec(
    "weather_hours",
    {
        **schemas.WEATHER_HOURS,
        "is_rainy": "boolean",
        "day_of_week": "string",
        "hour": "int",
        "estimated_mobility_demand": "double",
        "landing_id": "bigint",
    },
    key=("city", "observed_at"),
    dated_by="observed_at",
    nullable=("landing_id",),
    derive=with_indicators,
)
STATIONS = TableSpec(
    "stations",
    {**schemas.STATIONS, "landing_id": "bigint"},
    key=("station_id",),
    bucketed_by="network",
    nullable=("landing_id",),
)
STATION_STATUS = TableSpec(
    "station_status",
    {
        **schemas.STATION_STATUS,
        "occupancy_pct": "double",
        "availability_state": "string",
    },
    key=("station_id", "snapshot_at"),
    dated_by="snapshot_at",
    nullable=("source_updated_at",),
    derive=with_availability,
)
PAYLOAD_ARCHIVE = TableSpec(
    "payload_archive",
    {**schemas.PAYLOAD_ARCHIVE, "landing_id": "bigint"},
    key=("source", "extracted_at"),
    dated_by="extracted_at",
    nullable=("landing_id",),
)
RUN_AUDIT = TableSpec(
    "run_audit",
    {
        "run_id": "string",
        "landing_id": "bigint",
        "job_name": "string",
        "source": "string",
        "started_at": "timestamp",
        "completed_at": "timestamp",
        "status": "string",
        "reason": "string",
        "rows_loaded": "int",
        "source_station_count": "int",
        "details": "string",
    },
    key=("landing_id", "started_at"),
    dated_by="started_at",
    nullable=("reason", "source_station_count"),
)

SPECS = {
    spec.name: spec
    for spec in (WEATHER_HOURS, STATIONS, STATION_STATUS, PAYLOAD_ARCHIVE, RUN_AUDIT)
}

STATION_TABLES = (STATIONS.name, STATION_STATUS.name, PAYLOAD_ARCHIVE.name)
STORED_TABLES = (WEATHER_HOURS.name, *STATION_TABLES)


class Warehouse:
    """A collection of tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        prepare_session(spark)

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return a new, empty warehouse in the cluster's shared scratch directory for a dry run."""
        return cls(spark, new_scratch_dir(spark, "warehouse"))

    def __getitem__(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.root, spec)

    def create(self) -> None:
        """Create any of the five core tables that do not exist."""
        for spec in SPECS.values():
            self[spec].create()

    def copy_in(self, **source_dfs: DataFrame) -> None:
        """Bulk insert another warehouse's rows by table name, adding derived columns.

        Existing keys are left unchanged. Rows are not validated, so use `import_history` for data
        from any other source.
        """
        tasks = (
            partial(self[SPECS[name]].insert_bulk, df)
            for name, df in source_dfs.items()
        )
        run_concurrently(self.spark, *tasks)

    def inventory(self) -> DataFrame:
        """Return the row count and date coverage of each of the five core tables."""

        def summarize_table(spec: TableSpec) -> DataFrame:
            date = spec.date_of(spec.dated_by or "updated_at")
            daily_counts_df = self[spec].read().groupBy(date.alias("date")).count()
            return daily_counts_df.agg(
                lit(spec.name).alias("table_name"),
                null_to_zero(F.sum("count")).alias("row_count"),
                count("date").alias("date_count"),
                F.min("date").alias("first_date"),
                F.max("date").alias("last_date"),
            )

        return reduce(DataFrame.union, map(summarize_table, SPECS.values()))

    def network_totals(self) -> DataFrame:
        """Return control totals per network for reconciling two warehouse states."""
        archive, stations, station_status = (
            self[spec].read().groupBy("network")
            for spec in (PAYLOAD_ARCHIVE, STATIONS, STATION_STATUS)
        )
        aggregate_dfs = (
            archive.agg(count("*").alias("archived_documents")),
            stations.agg(count("*").alias("stations")),
            station_status.agg(
                count("*").alias("snapshots"),
                count_distinct("snapshot_at").alias("polls"),
                F.sum("available_bikes").alias("total_bikes"),
            ),
        )
        union_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), aggregate_dfs
        )
        totals = (
            null_to_zero(F.sum(name)).alias(name)
            for name in union_df.drop("network").columns
        )
        return union_df.groupBy("network").agg(*totals)
