"""Parse station records and split them into readings and station attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when

from dockwise.functions import availability, parsing
from dockwise.functions.columns import FieldGetter, with_columns_no_pushdown
from dockwise.operators.dedup import keep_first

READING_KEY = ("station_id", "snapshot_at")
POLL_KEY = ("network", "snapshot_at")
READING_COLUMNS = (
    "station_id",
    "network",
    "snapshot_at",
    "source_updated_at",
    "available_bikes",
    "available_ebikes",
    "available_docks",
    "is_renting",
    "is_returning",
    "occupancy_pct",
    "availability_state",
)
ATTRIBUTE_COLUMNS = (
    "station_id",
    "network",
    "city",
    "station_name",
    "latitude",
    "longitude",
    "capacity",
)
COUNT_COLUMNS = ("capacity", "available_bikes", "available_ebikes", "available_docks")
FLAG_COLUMNS = ("is_renting", "is_returning")


def typed_values(get_field: FieldGetter = col) -> dict[str, Column]:
    """Return expressions that parse the counts, flags and update time. Null flags become false."""
    return {
        **{name: parsing.count(get_field(name)) for name in COUNT_COLUMNS},
        **{name: get_field(name).eqNullSafe(True) for name in FLAG_COLUMNS},
        "source_updated_at": parsing.parse_source_time(get_field("source_updated_at")),
    }


def with_availability(readings: DataFrame) -> DataFrame:
    """Add occupancy and availability state, derived from each reading's own counts and capacity."""
    return readings.withColumns(
        {
            "occupancy_pct": availability.occupancy_pct(),
            "availability_state": availability.state(),
        }
    )


def parse_poll_times(records: DataFrame) -> DataFrame:
    """Parse only `snapshot_at` and drop the records where it is invalid."""
    return _with_poll_time(records).where("snapshot_at IS NOT NULL")


def typed_readings(records: DataFrame) -> DataFrame:
    """Return fully parsed records that have a valid `snapshot_at`, without deduplicating."""
    return parse_poll_times(records).withColumns(typed_values())


def judged_readings(records: DataFrame, need_id: bool = False) -> DataFrame:
    """Parse all records, setting `reason` for an invalid poll time or a missing required ID."""
    reason = when(isnull("snapshot_at"), "bad_snapshot_at")
    if need_id:
        reason = reason.when(isnull("station_id"), "no_station_id")
    return _with_poll_time(records).withColumns(typed_values() | {"reason": reason})


def _with_poll_time(records: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(
        records, {"snapshot_at": parsing.parse_iso_timestamp("snapshot_at")}
    )


def get_first_attributes(records: DataFrame) -> DataFrame:
    """Return each station's attributes from its first record, including null values."""
    attributes_df = records.where("station_id IS NOT NULL").select(
        "ingest_seq", *ATTRIBUTE_COLUMNS
    )
    deduped_df = keep_first(attributes_df, ["station_id"], "ingest_seq").drop(
        "ingest_seq"
    )
    return deduped_df.withColumn("capacity", parsing.count("capacity"))
