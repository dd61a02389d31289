"""Rule-based demand score: an explainable proxy for ridership, not a trip count."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnotnull, lit, rint, when

from dockwise.config import DEFAULT_RULE, DemandRule
from dockwise.functions.columns import ColumnOrName, as_column, clip_lower, clip_upper


def is_rainy(precipitation: ColumnOrName) -> Column:
    """Return true if precipitation is above 0, regardless of weather code; false if it is null."""
    return coalesce(as_column(precipitation) > 0, lit(False))


def is_commute(hour: ColumnOrName, rule: DemandRule = DEFAULT_RULE) -> Column:
    """Return true during commute hours, regardless of the day of the week."""
    return as_column(hour).isin(*rule.commute_hours)


def commute_bonus(hour: ColumnOrName, rule: DemandRule = DEFAULT_RULE) -> Column:
    """Return the score bonus during commute hours, otherwise 0."""
    return when(is_commute(hour, rule), float(rule.commute_bonus)).otherwise(0.0)


def rain_penalty(
    precipitation: ColumnOrName, rule: DemandRule = DEFAULT_RULE
) -> Column:
    """Return the rain penalty, capped but with no lower bound; null if precipitation is null."""
    penalty = clip_upper(
        as_column(precipitation) * rule.penalty_per_mm, rule.max_penalty
    )
    return when(isnotnull(precipitation), penalty)


def capped_rain(precipitation: ColumnOrName, rule: DemandRule = DEFAULT_RULE) -> Column:
    """Cap precipitation (mm) at the amount where the rain penalty reaches its maximum."""
    return clip_upper(precipitation, rule.max_penalty / rule.penalty_per_mm)


def score(
    hour: ColumnOrName, precipitation: ColumnOrName, rule: DemandRule = DEFAULT_RULE
) -> Column:
    """Return the base score plus the commute bonus minus the rain penalty.

    The result is rounded half to even and is at least `rule.floor`; null if precipitation is null.
    """
    raw_score = (
        rule.base + commute_bonus(hour, rule) - rain_penalty(precipitation, rule)
    )
    return when(isnotnull(precipitation), clip_lower(rint(raw_score), rule.floor))
