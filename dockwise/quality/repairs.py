"""Audits of the defaults, truncations and fallbacks that type coercion applies silently.

Invalid values from a feed do not fail a load. Its stations just appear empty or lose their source
timestamps, and these audits show why.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode_outer,
    isnotnull,
    isnull,
    when,
)

from dockwise.functions import parsing
from dockwise.sources.documents import deduplicate_landings
from dockwise.sources.polls import flatten_station, is_missing_report_time, parse_polls
from dockwise.transforms.stations import COUNT_COLUMNS


def count_repairs(records: DataFrame) -> DataFrame:
    """Count missing, invalid, truncated and negative values per network and count column."""
    double_value = col("number")
    int_value = double_value.try_cast("int")
    return (
        records.unpivot("network", list(COUNT_COLUMNS), "column_name", "text")
        .groupBy("network", "column_name", "text")
        .count()
        .withColumn("number", parsing.parse_double("text"))
        .groupBy("network", "column_name")
        .agg(
            F.sum("count").alias("records"),
            _count_records_where(isnull("text")).alias("missing"),
            _count_records_where(isnotnull("text") & isnull(int_value)).alias("junk"),
            _count_records_where(double_value != int_value).alias("cut"),
            _count_records_where(int_value < 0).alias("negative"),
        )
    )


def source_time_origins(polls: DataFrame) -> DataFrame:
    """Count each feed's source timestamps that use the fallback key, are missing or don't parse."""
    entry = col("entry")
    entry_count = count(entry)
    non_null_count = count("text")
    return (
        parse_polls(deduplicate_landings(polls))
        .select("source", explode_outer("stations").alias("entry"))
        .withColumn("text", flatten_station(entry)["source_updated_at"])
        .groupBy("source")
        .agg(
            entry_count.alias("entries"),
            count_if(is_missing_report_time(entry) & isnotnull("text")).alias(
                "fallbacks"
            ),
            (entry_count - non_null_count).alias("missing"),
            (non_null_count - count(parsing.parse_source_time("text"))).alias(
                "unreadable"
            ),
        )
    )


def _count_records_where(condition: Column) -> Column:
    """Sum `count` over matching rows, which are pre-aggregated to parse each value only once."""
    return F.sum(when(condition, col("count")).otherwise(0))
