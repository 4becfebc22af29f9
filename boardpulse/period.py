"""A range of calendar days."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, like all timestamps in the forum tables."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class Period:
    """A date range from ``first`` to ``last``, inclusive."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"period ends on {self.last}, before its first day {self.first}"
            )

    def __str__(self) -> str:
        return (
            str(self.first)
            if self.first == self.last
            else f"{self.first} to {self.last}"
        )

    @classmethod
    def of_day(cls, day: date) -> Period:
        return cls(day, day)

    @classmethod
    def parse(cls, text: str) -> Period:
        """``2026-07-01`` is one day, and ``2026-06-01..2026-07-15`` a range."""
        first, _, last = text.partition("..")
        return cls(date.fromisoformat(first), date.fromisoformat(last or first))

    @classmethod
    def yesterday(cls) -> Period:
        return cls.of_day(utc_now().date() - timedelta(days=1))

    @property
    def day_count(self) -> int:
        return (self.last - self.first).days + 1

    @property
    def start(self) -> datetime:
        """The inclusive start timestamp of the period."""
        return datetime.combine(self.first, time.min)

    @property
    def end(self) -> datetime:
        """The exclusive end timestamp of the period."""
        return self.start + timedelta(days=self.day_count)

    def with_lookback(self, days: int) -> Period:
        """Return this period extended to start ``days`` days earlier."""
        return Period(self.first - timedelta(days=days), self.last)
