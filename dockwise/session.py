"""Build the CLI's SparkSession and apply job settings to caller-provided sessions."""

import logging
from collections.abc import Mapping
from functools import cache

from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

# Jobs override Spark's defaults with these in any session and do not restore them afterwards.
JOB_SETTINGS = {
    # Let adaptive query execution resize the partitions of cached batches as well.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A payload may be hundreds of kilobytes, so the default of 4096 rows could exhaust the heap.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # A task writes up to this many date partitions at once before falling back to sorting by date.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    # Duplicate keys are valid JSON (last value wins), but Spark rejects them by default.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

_TIMESTAMP_ENCODING = "spark.sql.parquet.outputTimestampType"

_SETTINGS = {
    **JOB_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this encoding has the statistics needed for data skipping.
    _TIMESTAMP_ENCODING: "TIMESTAMP_MICROS",
    # One load generates more classes than the default 100, so every batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing each column's Python call site makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def prepare_session(spark: SparkSession) -> None:
    """Apply `JOB_SETTINGS` and warn once about caller-controlled settings that slow down jobs."""
    apply_default_settings(spark, JOB_SETTINGS)
    if spark.conf.get(_TIMESTAMP_ENCODING) == "INT96":
        _warn_once(
            f"Set {_TIMESTAMP_ENCODING} to TIMESTAMP_MICROS, so that time filters skip files."
        )


@cache
def _warn_once(advice: str) -> None:
    logger.warning(advice)


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting unless the caller has already set it explicitly."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings; the master comes from `spark-submit`."""
    merged = {**_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("dockwise").config(map=merged).getOrCreate()
