"""Base class for load reports."""

from dataclasses import dataclass, fields
from typing import Self


@dataclass
class Report:
    """Load counts and affected `days`. Adding batch reports sums the counts and unions the days."""

    def __add__(self, other: Self) -> Self:
        field_names = [field.name for field in fields(self) if field.init]
        totals = {
            name: getattr(self, name) + getattr(other, name) for name in field_names
        }
        return type(self)(**totals | {"days": sorted(set(totals["days"]))})
