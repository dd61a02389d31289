"""Not-null, primary key and foreign key checks, since Parquet enforces no constraints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit

from dockwise.errors import QualityError
from dockwise.functions import parsing
from dockwise.functions.columns import null_to_zero


def null_counts(table: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Count null and NaN values in each required column, in a single scan."""
    dtypes = dict(table.dtypes)

    def count_nulls(name: str) -> Column:
        value = parsing.measure(name) if dtypes[name] == "double" else name
        return count_if(isnull(value)).alias(name)

    return (
        table.agg(count("*").alias("row_count"), *map(count_nulls, columns))
        .unpivot("row_count", list(columns), "column_name", "null_count")
        .select(
            lit(table_name).alias("table_name"),
            "column_name",
            "row_count",
            "null_count",
        )
        .withColumn("passed", col("null_count") == 0)
    )


def key_counts(table: DataFrame, table_name: str, key: Sequence[str]) -> DataFrame:
    """Return a one-row summary of the table's duplicate keys. Nulls compare as equal."""
    duplicate_keys = count_if(col("count") > 1)
    rows_per_key = table.groupBy(*key).count()
    return rows_per_key.agg(
        lit(table_name).alias("table_name"),
        null_to_zero(F.sum("count")).alias("row_count"),
        count("*").alias("key_count"),
        duplicate_keys.alias("repeated_keys"),
        null_to_zero(F.max("count")).alias("most_rows"),
        (duplicate_keys == 0).alias("passed"),
    )


def find_orphan_ids(
    readings: DataFrame, table_name: str, stations: DataFrame
) -> DataFrame:
    """Return ids that have readings but no station, aggregating first to keep the join small."""
    return (
        readings.where("station_id IS NOT NULL")
        .groupBy("station_id", "network")
        .count()
        .join(stations, "station_id", "left_anti")
        .groupBy(lit(table_name).alias("table_name"), "station_id")
        .agg(F.min("network").alias("network"), F.sum("count").alias("orphan_rows"))
    )


def require_no_violations(violations: DataFrame, check_name: str) -> None:
    """Raise `QualityError` with an example row if there are any violations."""
    example = violations.first()
    if example is not None:
        raise QualityError(
            f"The check '{check_name}' failed, for example on {example.asDict()}."
        )


def require_passed(report: DataFrame, check_name: str) -> None:
    """Raise `QualityError` if `passed` is false for any row of the report."""
    require_no_violations(report.where("NOT passed"), check_name)
