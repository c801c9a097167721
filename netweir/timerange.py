"""Timestamps and time ranges for job parameters. All times are UTC, and naive datetimes are treated as UTC."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_utc(timestamp: datetime) -> datetime:
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)


def round_down(timestamp: datetime, width: timedelta) -> datetime:
    """Return the start of the bucket of size `width` that contains `timestamp`."""
    return to_utc(timestamp) - (to_utc(timestamp) - EPOCH) % width


def round_up(timestamp: datetime, width: timedelta) -> datetime:
    """Return the first bucket boundary at or after `timestamp`."""
    return to_utc(timestamp) + (EPOCH - to_utc(timestamp)) % width


def epoch_seconds(timestamp: datetime) -> int:
    return (to_utc(timestamp) - EPOCH) // SECOND


def now() -> datetime:
    return round_down(datetime.now(UTC), SECOND)


@dataclass(frozen=True)
class TimeRange:
    """The half-open interval [`start`, `end`). A bound of `None` means unbounded.

    Spark timestamps have microsecond precision, so an exclusive start or inclusive end is shifted by one microsecond.
    """

    start: datetime | None = None
    end: datetime | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", self.start and to_utc(self.start))
        object.__setattr__(self, "end", self.end and to_utc(self.end))

    @classmethod
    def between(cls, since: datetime, until: datetime) -> TimeRange:
        """Create a half-open range for reports and exports, so adjacent ranges have no gaps or overlaps."""
        if to_utc(since) >= to_utc(until):
            raise ValueError(
                f"the range must start before it ends, but runs from {since} to {until}"
            )
        return cls(since, until)

    @classmethod
    def closed(cls, since: datetime, until: datetime) -> TimeRange:
        """Create a range that includes both endpoints, as used by dashboards."""
        return cls.between(since, until + MICROSECOND)

    @classmethod
    def after(cls, timestamp: datetime) -> TimeRange:
        return cls(start=timestamp + MICROSECOND)

    @classmethod
    def through(cls, timestamp: datetime) -> TimeRange:
        return cls(end=timestamp + MICROSECOND)

    def __and__(self, other: TimeRange) -> TimeRange:
        return TimeRange(
            max(filter(None, (self.start, other.start)), default=None),
            min(filter(None, (self.end, other.end)), default=None),
        )

    def __or__(self, other: TimeRange) -> TimeRange:
        """Return the smallest range that covers both ranges."""
        return TimeRange(
            self.start and other.start and min(self.start, other.start),
            self.end and other.end and max(self.end, other.end),
        )

    def whole_buckets(self, width: timedelta) -> TimeRange:
        """Return the range that fully covers every bucket starting in this range."""
        return TimeRange(
            self.start and round_up(self.start, width),
            self.end and round_up(self.end, width),
        )

    def touches(self, day: date) -> bool:
        overlap = self & TimeRange(start_of_day(day), start_of_day(day) + DAY)
        return overlap.start < overlap.end

    def holds(self, timestamp: Column) -> Column:
        """Build a range predicate from plain comparisons with literals, which Spark can push down to Parquet."""
        predicate = F.lit(True)
        if self.start:
            predicate &= timestamp >= F.lit(self.start)
        if self.end:
            predicate &= timestamp < F.lit(self.end)
        return predicate


ALL_TIME = TimeRange()
