"""Load landed forecasts into the hourly weather table."""

import logging
from dataclasses import dataclass, field
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    count,
    count_if,
    isnull,
    posexplode,
    posexplode_outer,
    struct,
    to_date,
    when,
    xxhash64,
)

from dockwise.config import DEFAULT_RULE, DemandRule
from dockwise.functions.columns import null_to_zero
from dockwise.operators.dedup import keep_last
from dockwise.plans.reports import Report
from dockwise.quality.acceptance import validate_forecasts
from dockwise.quality.gates import require_rows
from dockwise.runtime import run_concurrently, ensure_parallelism
from dockwise.sources.forecasts import filter_by_cities
from dockwise.transforms.weather import HOUR_KEY, with_indicators
from dockwise.warehouse.catalog import WEATHER_HOURS, Warehouse
from dockwise.warehouse.quarantine import Quarantine
from dockwise.warehouse.table import PendingCommit, collect_partition_dates

logger = logging.getLogger(__name__)


@dataclass
class WeatherReport(Report):
    """Counts for a weather load, limited to the configured cities.

    `rows_loaded` counts incoming hourly rows, including those already stored. `days` holds their
    local dates.
    """

    documents: int = 0
    rejected: int = 0
    rows_loaded: int = 0
    days: list[str] = field(default_factory=list)


class WeatherLoad:
    """Load one batch of forecasts. Use as a context manager to parse the batch only once."""

    def __init__(
        self,
        warehouse: Warehouse,
        documents: DataFrame,
        cities: DataFrame,
        rule: DemandRule = DEFAULT_RULE,
    ):
        self._warehouse = warehouse
        self._rule = rule
        self._envelope = documents.columns
        validated = validate_forecasts(
            filter_by_cities(ensure_parallelism(documents), cities)
        )
        self._judged = validated.withColumn("digest", xxhash64("payload"))
        self._hours = (
            self._judged.where("reason IS NULL")
            .select("*", posexplode("hours").alias("position", "hour"))
            .select("landing_id", "position", "city", "hour.*", "extracted_at")
        )

    def __enter__(self) -> Self:
        self._judged.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._judged.unpersist()

    def run(self, strict: bool = False) -> WeatherReport:
        """Quarantine rejected documents, or raise on them if `strict`, and upsert the valid ones.

        Each hour comes from the document that landed last, even if another was fetched later.
        """
        report = self._report()
        validated = self._judged.select(*self._envelope, "reason")
        quarantine = partial(
            Quarantine(self._warehouse, strict).take, "weather_feeds", validated
        )
        steps = [
            partial(self._upsert, report.days),
            *([quarantine] if report.rejected else []),
        ]
        # Write the files concurrently, but commit the upsert only after quarantining succeeds.
        run_concurrently(self._warehouse.spark, *steps)[0].publish()
        logger.info("Weather load finished: %s", report)
        return report

    def _upsert(self, days: list[str]) -> PendingCommit:
        latest = keep_last(self._hours, HOUR_KEY, struct("landing_id", "position"))
        scored = with_indicators(latest, self._rule)
        table = self._warehouse[WEATHER_HOURS]
        return table.prepare_revision(scored, self._hours, "landing_id", days)

    def city_days(self) -> DataFrame:
        """Return the distinct `city` and `forecast_date` pairs in the accepted documents."""
        date = to_date("observed_at").alias("forecast_date")
        return self._hours.select("city", date).distinct()

    def _report(self) -> WeatherReport:
        """Compute counts and partition dates in one pass over the deduplicated documents."""
        times = when(isnull("reason"), array_distinct("hours.observed_at"))
        dates = array_distinct(times.cast("array<date>"))
        outcomes = (
            self._judged.withColumns({"offered": array_size(times), "dates": dates})
            .drop("payload", "hours")
            .distinct()
            .select("*", posexplode_outer("dates").alias("nth", "date"))
        )
        is_first_row = null_to_zero("nth") == 0
        totals = outcomes.agg(
            count_if(is_first_row).alias("documents"),
            count("reason").alias("rejected"),
            null_to_zero(F.sum(when(is_first_row, col("offered")))).alias(
                "rows_loaded"
            ),
            collect_partition_dates("date").alias("days"),
        )
        return WeatherReport(**totals.first().asDict())


def load_weather(
    warehouse: Warehouse,
    documents: DataFrame,
    cities: DataFrame,
    rule: DemandRule = DEFAULT_RULE,
    strict: bool = False,
) -> WeatherReport:
    """Run a `WeatherLoad`, raising if there are no documents. The load is idempotent."""
    with WeatherLoad(warehouse, documents, cities, rule) as load:
        report = load.run(strict)
    if not report.documents:
        require_rows(documents, "weather documents")
    return report
