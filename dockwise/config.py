"""Business parameters and their defaults."""

from dataclasses import dataclass
from datetime import timedelta

# Time zone of the forecasts and of every "local" hour or date in the reports.
LOCAL_ZONE = "Europe/Brussels"

# Default cities to load forecasts for, as (name, latitude, longitude).
DEFAULT_CITIES = (
    ("Antwerp", 51.2194, 4.4025),
    ("Brussels", 50.8503, 4.3517),
    ("Ghent", 51.0543, 3.7174),
    ("Leuven", 50.8798, 4.7005),
    ("Liège", 50.6326, 5.5797),
)

# Feeds are polled hourly. Two readings count as consecutive if their gap is within this range.
MIN_POLL_GAP = timedelta(minutes=30)
MAX_POLL_GAP = timedelta(minutes=90)

# Default staleness threshold for reports. Loads disable the staleness check by default.
RECOMMENDED_STALENESS_MINUTES = 180

# Number of stations to list when ranking by fewest available bikes.
LOW_AVAILABILITY_SIZE = 15

# Default city for the demand series in the dashboard and in named queries, respectively.
DASHBOARD_CITY = "Brussels"
QUERY_CITY = "Marnevolde"


@dataclass(frozen=True)
class DemandRule:
    """Weights for the rule-based demand score: a base, a commute bonus and a rain penalty."""

    base: float = 100
    commute_bonus: float = 20
    commute_hours: tuple[int, ...] = (7, 8, 9, 16, 17, 18)
    penalty_per_mm: float = 12
    max_penalty: float = 55
    floor: float = 20


@dataclass(frozen=True)
class GateLimits:
    """Quality gate thresholds for loading a poll. A staleness limit <= 0 disables that check."""

    min_stations: int = 100
    max_staleness_minutes: float = 0


DEFAULT_RULE = DemandRule()
DEFAULT_LIMITS = GateLimits()
