"""Date and time helpers. Polls use UTC timestamps, while forecasts and reports use local time.

Spark's `hour`, `to_date` and `date_trunc` interpret timestamps in the session time zone. These
helpers use epoch arithmetic instead, so results do not depend on the session configuration.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    hour,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    to_date,
    to_timestamp_ntz,
    to_utc_timestamp,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
)

from dockwise.config import LOCAL_ZONE
from dockwise.functions.columns import ColumnOrName

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def timestamp_lit(dt: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are treated as UTC."""
    return lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))


def timestamp_ntz_lit(dt: datetime) -> Column:
    """Return a `timestamp_ntz` literal, dropping any time zone without converting."""
    return to_timestamp_ntz(lit(dt.replace(tzinfo=None).isoformat()))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed microseconds, unaffected by DST transitions."""
    return unix_micros(end) - unix_micros(start)


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed fractional minutes, negative if `start` is after `end`."""
    return micros_between(start, end) / to_micros(MINUTE)


def add_duration(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def periods_since_epoch(timestamp: ColumnOrName, period: timedelta) -> Column:
    """Return the number of complete periods since the epoch. `period` must be whole seconds."""
    return floor(unix_seconds(timestamp) / period.total_seconds())


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the calendar date in UTC."""
    return date_from_unix_date(periods_since_epoch(timestamp, DAY))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return timestamp_seconds(periods_since_epoch(timestamp, HOUR) * SECONDS_PER_HOUR)


def local_date(timestamp: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Return the calendar date in the given time zone."""
    return utc_date(from_utc_timestamp(timestamp, zone))


def to_local_time(timestamp: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Convert a timestamp to local time as a `timestamp_ntz`."""
    return _add_to_epoch(
        "MICROSECOND", unix_micros(from_utc_timestamp(timestamp, zone))
    )


def local_hour(timestamp: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Return the local time truncated to the hour, matching the forecast join key."""
    return _add_to_epoch(
        "HOUR", periods_since_epoch(from_utc_timestamp(timestamp, zone), HOUR)
    )


def wall_hours_since_epoch(local_time: ColumnOrName) -> Column:
    """Return the number of whole wall-clock hours from the epoch to a `timestamp_ntz`."""
    return unix_date(to_date(local_time)).cast("bigint") * 24 + hour(local_time)


def hour_of_day(timestamp: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Return the local hour of day, from 0 to 23."""
    return pmod(
        periods_since_epoch(from_utc_timestamp(timestamp, zone), HOUR), 24
    ).cast("int")


def second_of_day(timestamp: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Return the local wall-clock time as whole seconds past midnight."""
    return pmod(unix_seconds(from_utc_timestamp(timestamp, zone)), SECONDS_PER_DAY)


def is_weekend(timestamp: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Return true if the local date is a Saturday or Sunday."""
    return weekday(local_date(timestamp, zone)) >= 5


def week_start(timestamp: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Return the Monday of the local week."""
    return trunc(local_date(timestamp, zone), "week")


def local_midnight(date: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Return the UTC timestamp at which a local date begins."""
    midnight = timestamp_seconds(unix_date(date).cast("bigint") * SECONDS_PER_DAY)
    return to_utc_timestamp(midnight, zone)


def _add_to_epoch(unit: str, amount: Column) -> Column:
    return timestamp_add(unit, amount, timestamp_ntz_lit(datetime(1970, 1, 1)))
