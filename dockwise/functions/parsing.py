"""Parse feed strings into typed columns. Malformed input never fails a task."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, nanvl, timestamp_seconds, when

from dockwise.functions.columns import ColumnOrName, as_column, null_to_zero

# Spark's casts accept many other formats, such as a bare year or "12d", so input is validated
# against these patterns first. The cast then rejects invalid dates and out-of-range numbers.
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_LOCAL_TIME = rf"{_DATE}T\d\d:\d\d"
_DATE_TIME = rf"{_DATE}[T ]\d\d:\d\d:\d\d(\.\d+)?"
_ZONE = r"(Z|[+-]\d\d(:?\d\d)?)"
_EPOCH_SECONDS = r"\d{1,10}"
_DECIMAL = r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*"


def parse_local_time(text: ColumnOrName) -> Column:
    """Parse a local time in the exact format `2025-10-27T08:00`; null if invalid."""
    return _null_unless_matches(_LOCAL_TIME, text).try_cast("timestamp_ntz")


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp with seconds, assuming UTC without an offset; null if invalid."""
    with_offset = _null_unless_matches(_DATE_TIME + _ZONE, text)
    assumed_utc = concat(_null_unless_matches(_DATE_TIME, text), lit("Z"))
    return coalesce(with_offset, assumed_utc).try_cast("timestamp")


def parse_source_time(text: ColumnOrName) -> Column:
    """Parse a station's report time from epoch seconds or ISO-8601; null if invalid."""
    seconds = _null_unless_matches(_EPOCH_SECONDS, text).cast("bigint")
    return coalesce(timestamp_seconds(seconds), parse_iso_timestamp(text))


def parse_double(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double, ignoring surrounding whitespace; null if invalid."""
    return _null_unless_matches(_DECIMAL, text).cast("double")


def count(text: ColumnOrName) -> Column:
    """Parse a decimal string as an int, truncating toward zero.

    Invalid or null input becomes 0. Negative values are preserved for the quality gates.
    """
    return null_to_zero(parse_double(text).try_cast("int"))


def measure(number: ColumnOrName) -> Column:
    """Replace NaN with null, because Spark orders NaN above every number."""
    return nanvl(number, lit(None))


def _null_unless_matches(pattern: str, text: ColumnOrName) -> Column:
    column = as_column(text)
    return when(column.rlike(rf"\A{pattern}\z"), column)
