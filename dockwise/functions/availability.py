"""Station availability expressions for a single reading.

Each function references the status history columns by name. Pass `some_struct.getField` as `field`
to apply it to a reading inside an array.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, least, rint, when

from dockwise.functions.columns import FieldGetter

STATES = ("healthy", "empty", "full", "unavailable")


def no_bikes(field: FieldGetter = col) -> Column:
    """Return true if no bikes are available. Empty-station counts use this, never `state`."""
    return field("available_bikes") == 0


def no_docks(field: FieldGetter = col) -> Column:
    """Return true if no docks are available. A reading can have both zero bikes and zero docks."""
    return field("available_docks") == 0


def in_service(field: FieldGetter = col) -> Column:
    """Return true if bikes can be both rented and returned; false if either flag is null."""
    return (field("is_renting") & field("is_returning")).eqNullSafe(True)


def has_rentable_bike(field: FieldGetter = col) -> Column:
    """Return true if the station is renting and has at least one bike."""
    return field("is_renting") & (field("available_bikes") > 0)


def occupancy_tenths(field: FieldGetter = col) -> Column:
    """Return occupancy in whole tenths of a percent (rounded half to even), so sums are exact."""
    bikes = field("available_bikes")
    capacity = field("capacity")
    return when(capacity == 0, 0.0).otherwise(rint(bikes / capacity * 100 * 10))


def occupancy_pct(field: FieldGetter = col) -> Column:
    """Return bikes as a percentage of capacity, to one decimal; 0 if capacity is 0 (unknown)."""
    return occupancy_tenths(field) / 10


def state(field: FieldGetter = col) -> Column:
    """Classify a reading as unavailable, full, empty or healthy, in that order of precedence."""
    return (
        when(~in_service(field), "unavailable")
        .when(no_docks(field), "full")
        .when(no_bikes(field), "empty")
        .otherwise("healthy")
    )


def is_negative(field: FieldGetter = col) -> Column:
    """Return true if any availability count or the occupancy is negative."""
    counts = map(field, ("available_bikes", "available_ebikes", "available_docks"))
    return least(*counts, occupancy_tenths(field)) < 0
