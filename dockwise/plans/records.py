"""Jobs that flatten documents into records, cast them and merge them into the warehouse."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, when

from dockwise.config import DEFAULT_LIMITS, DEFAULT_RULE, DemandRule, GateLimits
from dockwise.functions import clock, geo, parsing
from dockwise.functions.columns import any_null
from dockwise.operators.dedup import keep_first, keep_last
from dockwise.operators.narrowing import broadcast_if_small
from dockwise.quality.gates import poll_verdicts, require_rows
from dockwise.runtime import cached, reliable_checkpoint, ensure_parallelism
from dockwise.schemas import RAW_RECORD_COLUMN
from dockwise.sources.documents import deduplicate_landings
from dockwise.sources.forecasts import filter_by_cities, forecast_records
from dockwise.sources.polls import poll_records
from dockwise.transforms import stations, weather
from dockwise.warehouse.catalog import (
    STATION_STATUS,
    STATIONS,
    WEATHER_HOURS,
    Warehouse,
)
from dockwise.warehouse.quarantine import Quarantine, with_raw_record
from dockwise.warehouse.staging import staged

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeResult:
    """A batch's incoming row count (`offered`, including existing keys) and applied `changes`."""

    offered: int
    changes: DataFrame


def flatten_forecasts(
    documents: DataFrame, cities: DataFrame, quarantine: Quarantine
) -> DataFrame:
    """Flatten the given cities' forecasts into hourly records; quarantine malformed documents."""
    city_forecasts = filter_by_cities(deduplicate_landings(documents), cities)
    return quarantine.sift("weather_feeds", city_forecasts, forecast_records)


def flatten_polls(documents: DataFrame, quarantine: Quarantine) -> DataFrame:
    """Flatten polls into station records; quarantine malformed documents."""
    return quarantine.sift(
        "station_feeds", deduplicate_landings(documents), poll_records
    )


def transform_weather(
    records: DataFrame, quarantine: Quarantine, rule: DemandRule = DEFAULT_RULE
) -> DataFrame:
    """Return one typed row per city and hour; quarantine records with unparseable timestamps."""
    require_rows(records, "weather records")
    typed = quarantine.sift(
        "weather_records", ensure_parallelism(records), weather.judged_forecasts
    )
    return weather.keep_last_revisions(typed, rule).select(*weather.HOUR_COLUMNS)


def transform_readings(
    records: DataFrame, quarantine: Quarantine, need_id: bool = False
) -> DataFrame:
    """Return typed readings; quarantine records missing a poll time or, if `need_id`, an ID."""
    require_rows(records, "station records")
    validate = partial(stations.judged_readings, need_id=need_id)
    return stations.with_availability(
        quarantine.sift("station_records", ensure_parallelism(records), validate)
    )


def transform_dimension(records: DataFrame) -> DataFrame:
    """Return one row of attributes per station."""
    require_rows(records, "station records")
    return stations.get_first_attributes(records)


def upsert_weather_records(
    warehouse: Warehouse,
    records: DataFrame,
    rule: DemandRule = DEFAULT_RULE,
    strict: bool = False,
) -> MergeResult:
    """Upsert a batch into the weather table, overwriting matching rows unconditionally.

    An hour is rejected if its last revision has a null measure, with no fallback to earlier ones.
    The returned changes hold each key's `action`, and flag `stale_overwrite` where an older fetch
    replaced a newer one.
    """
    quarantine = Quarantine(warehouse, strict)
    table = warehouse[WEATHER_HOURS]
    reason = when(any_null(weather.MEASURES), "null_measure")
    validated = reliable_checkpoint(
        transform_weather(records, quarantine, rule).withColumn("reason", reason)
    )
    quarantine.take("weather_records", validated)

    batch = validated.where("reason IS NULL")
    days = table.days_of(batch)
    table.create()
    fetched_at = col("extracted_at")
    existing = table.read(days).select(
        *weather.HOUR_KEY, fetched_at.alias("replaced_at")
    )
    table.upsert(batch, days=days)
    changes = batch.join(existing, list(weather.HOUR_KEY), "left").select(
        *weather.HOUR_KEY,
        when(isnull("replaced_at"), "inserted").otherwise("updated").alias("action"),
        (fetched_at < col("replaced_at")).eqNullSafe(True).alias("stale_overwrite"),
    )
    result = MergeResult(validated.count(), changes)
    logger.info("Merged a batch of %d weather rows.", result.offered)
    return result


def upsert_station_records(
    warehouse: Warehouse, records: DataFrame, run_time: datetime, strict: bool = False
) -> None:
    """Upsert stations into the dimension; quarantine those missing a name or coordinates."""
    reason = when(_is_missing_attribute(), "null_attribute")
    with cached(transform_dimension(records).withColumn("reason", reason)) as validated:
        Quarantine(warehouse, strict).take("station_records", validated)
        updates = validated.withColumn("updated_at", clock.timestamp_lit(run_time))
        warehouse[STATIONS].upsert(updates.where("reason IS NULL"))


def append_station_records(
    warehouse: Warehouse, records: DataFrame, strict: bool = False
) -> MergeResult:
    """Append a batch to the history, skipping quality gates. `changes` holds the appended rows."""
    readings = transform_readings(records, Quarantine(warehouse, strict), need_id=True)
    with cached(readings.select("ingest_seq", *STATION_STATUS.schema)) as batch:
        return _append(warehouse, batch)


def load_station_records(
    warehouse: Warehouse,
    records: DataFrame,
    run_time: datetime | None = None,
    limits: GateLimits = DEFAULT_LIMITS,
    strict: bool = False,
) -> MergeResult:
    """Validate each poll in a batch, upsert the stations, then append the readings.

    A poll that fails a quality gate is quarantined entirely; a record missing an ID, name or
    coordinates is quarantined individually. Rejected records are saved in their raw form. The
    result matches loading the polls sequentially, so each station gets its attributes from the
    last poll that contains it. `changes` holds the appended rows.
    """
    require_rows(records, "station records")
    with staged(stations.judged_readings(with_raw_record(records))) as typed:
        verdicts = poll_verdicts(typed.where("reason IS NULL"), limits, strict)
        failed_polls = verdicts.where("verdict != 'ok'").select(
            *stations.POLL_KEY, "verdict"
        )
        reason = coalesce(
            "reason", "verdict", when(_is_missing_attribute(), "null_attribute")
        )
        with_verdict = typed.join(
            broadcast_if_small(failed_polls), list(stations.POLL_KEY), "left"
        )
        validated = with_verdict.withColumn("reason", reason)
        raw_records = validated.select(f"{RAW_RECORD_COLUMN}.*", "reason")
        Quarantine(warehouse, strict).take("station_records", raw_records)

        accepted = stations.with_availability(validated.where("reason IS NULL"))
        updated_at = clock.timestamp_lit(run_time or datetime.now(UTC))
        attributes = keep_last(accepted, STATIONS.key, "ingest_seq")
        warehouse[STATIONS].upsert(attributes.withColumn("updated_at", updated_at))
        return _append(warehouse, accepted)


def _is_missing_attribute() -> Column:
    return any_null(
        ("station_id", "station_name", *map(parsing.measure, geo.COORDINATES))
    )


def _append(warehouse: Warehouse, readings: DataFrame) -> MergeResult:
    deduped = keep_first(readings, stations.READING_KEY, "ingest_seq")
    history = warehouse[STATION_STATUS]
    result = MergeResult(
        readings.count(), history.insert_new(deduped, history.days_of(readings))
    )
    logger.info("Appended the new ones of %d offered readings.", result.offered)
    return result
