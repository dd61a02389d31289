"""Formatting helpers for display labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    format_number,
    format_string,
    pmod,
    to_date,
)

from dockwise.functions import clock
from dockwise.functions.columns import ColumnOrName


def day_name(local_time: ColumnOrName) -> Column:
    """Return the English weekday name, e.g. 'Monday'."""
    return date_format(to_date(local_time), "EEEE")


def format_thousands(number: ColumnOrName) -> Column:
    """Format a number with comma thousands separators and no decimals."""
    return format_number(number, 0)


def format_utc_minute(timestamp: ColumnOrName) -> Column:
    """Format a timestamp like '05 Aug 2026, 10:01 UTC', regardless of the session time zone."""
    return format_string(
        "%s, %02d:%02d UTC",
        date_format(clock.utc_date(timestamp), "dd MMM yyyy"),
        clock.hour_of_day(timestamp, "UTC"),
        pmod(clock.periods_since_epoch(timestamp, clock.MINUTE), 60),
    )
