"""Time periods used to partition tables. A period is identified by its first day."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.time import start_of_day_utc


class Grain(StrEnum):
    """Partition granularity, which is also the unit that a load rewrites."""

    MONTH = "month"
    DAY = "day"

    def period_of(self, day: date) -> date:
        return day.replace(day=1) if self is Grain.MONTH else day

    def period_column(self, day: Column) -> Column:
        return F.trunc(day, "month") if self is Grain.MONTH else day

    def coarser(self, other: Grain) -> Grain:
        return Grain.MONTH if Grain.MONTH in (self, other) else Grain.DAY


@dataclass(frozen=True)
class MonthRange:
    """A range of whole UTC months from ``first`` to ``last``, inclusive."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first.day != 1 or self.last.day != 1 or self.last < self.first:
            raise ValueError(f"not a range of months: {self.first} to {self.last}")

    @classmethod
    def parse(cls, text: str) -> MonthRange:
        """Parse ``2024-01..2024-04``, or ``2024-03`` for a single month."""
        first, _, last = text.partition("..")
        return cls(
            date.fromisoformat(f"{first}-01"), date.fromisoformat(f"{last or first}-01")
        )

    def __str__(self) -> str:
        return f"{self.first:%Y-%m}..{self.last:%Y-%m}"

    @property
    def end(self) -> date:
        """The first day after the range (the exclusive upper bound)."""
        return (self.last + timedelta(days=31)).replace(day=1)

    @property
    def last_day(self) -> date:
        return self.end - timedelta(days=1)

    def months(self) -> list[date]:
        days = (
            self.first + timedelta(days=n) for n in range((self.end - self.first).days)
        )
        return [day for day in days if day.day == 1]

    def spanning(self, other: MonthRange) -> MonthRange:
        """Return the smallest range that covers both this range and ``other``."""
        return MonthRange(min(self.first, other.first), max(self.last, other.last))

    def holds(self, ts: Column) -> Column:
        return (ts >= start_of_day_utc(self.first)) & (ts < start_of_day_utc(self.end))

    def days(self) -> Column:
        """Return an array column of every date in the range."""
        return F.sequence(F.lit(self.first), F.lit(self.last_day))
