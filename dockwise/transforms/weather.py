"""Parse hourly weather, keep the last revision of each hour and derive demand indicators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, when

from dockwise.config import DEFAULT_RULE, DemandRule
from dockwise.functions import demand, labels, parsing
from dockwise.functions.columns import with_columns_no_pushdown
from dockwise.operators.dedup import keep_last

HOUR_KEY = ("city", "observed_at")
MEASURES = ("temperature_c", "precipitation_mm", "weather_code")
HOUR_COLUMNS = (
    *HOUR_KEY,
    *MEASURES,
    "is_rainy",
    "day_of_week",
    "hour",
    "estimated_mobility_demand",
    "extracted_at",
)


def with_indicators(hours: DataFrame, rule: DemandRule = DEFAULT_RULE) -> DataFrame:
    """Add the rain flag, calendar columns and demand score to parsed hourly records."""
    hour = F.hour("observed_at")
    return hours.withColumns(
        {
            "is_rainy": demand.is_rainy("precipitation_mm"),
            "day_of_week": labels.day_name("observed_at"),
            "hour": hour,
            "estimated_mobility_demand": demand.score(hour, "precipitation_mm", rule),
        }
    )


def judged_forecasts(records: DataFrame) -> DataFrame:
    """Parse all records, setting a rejection `reason` on those with an invalid timestamp."""
    timestamps = {
        "observed_at": parsing.parse_local_time("observed_at"),
        "extracted_at": parsing.parse_iso_timestamp("extracted_at"),
    }
    measures = {
        name: parsing.measure(name) for name in ("temperature_c", "precipitation_mm")
    }
    reason = coalesce(*(when(isnull(name), f"bad_{name}") for name in timestamps))
    return with_columns_no_pushdown(records, timestamps).withColumns(
        measures | {"reason": reason}
    )


def typed_forecasts(records: DataFrame) -> DataFrame:
    """Return parsed records where both timestamps are valid, keeping all revisions."""
    return judged_forecasts(records).where("reason IS NULL").drop("reason")


def keep_last_revisions(
    parsed_df: DataFrame, rule: DemandRule = DEFAULT_RULE
) -> DataFrame:
    """Deduplicate parsed records by city and hour, then add the demand indicators.

    The last ingested record is kept, even if it was extracted earlier or its values are null.
    """
    return with_indicators(keep_last(parsed_df, HOUR_KEY, "ingest_seq"), rule)
