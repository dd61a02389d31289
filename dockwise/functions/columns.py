"""Helpers for building column expressions."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    struct,
)

ColumnOrName = Column | str

# Resolves a field by name: `F.col` for a row, or `some_struct.getField` inside an array lambda.
FieldGetter = Callable[[str], Column]


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in `select`, `agg` and `F.struct`."""
    return [column.alias(name) for name, column in columns.items()]


def any_null(columns: Iterable[ColumnOrName]) -> Column:
    """Return true if any of the columns is null."""
    return reduce(or_, map(isnull, columns))


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def clip_lower(value: ColumnOrName, lower_bound: float) -> Column:
    """Clip the value to a lower bound. Null is replaced with the bound."""
    return greatest(value, lit(lower_bound))


def clip_upper(value: ColumnOrName, upper_bound: float) -> Column:
    """Clip the value to an upper bound. Null is replaced with the bound."""
    return least(value, lit(upper_bound))


def fraction_where(condition: Column) -> Column:
    """Return the fraction of rows in a group that meet the condition."""
    return count_if(condition) / count("*")


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but prevent predicate pushdown from recomputing them.

    Catalyst pushes a filter through a projection by inlining the projected expressions, but it
    cannot push a filter on a generator's output below that generator.
    """
    exploded = df.withColumn("_costly", explode(array(struct(*alias_columns(columns)))))
    fields = {name: col("_costly")[name] for name in columns}
    return exploded.withColumns(fields).drop("_costly")
