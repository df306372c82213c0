"""Date and time arithmetic that is independent of the session time zone."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from venueloom import policy

_MICROS_PER_HOUR = 3_600_000_000
_SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class Horizon:
    """The inclusive date range from `today` to `days` days later."""

    today: date = policy.TODAY
    days: int = policy.HORIZON_DAYS

    def __post_init__(self) -> None:
        if self.days < 0:
            raise ValueError(f"A horizon cannot be {self.days} days long.")

    @property
    def last_day(self) -> date:
        return self.today + timedelta(days=self.days)

    @property
    def date_count(self) -> int:
        return self.days + 1

    def contains(self, date_col: str) -> Column:
        return F.col(date_col).between(self.today, self.last_day)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before the UTC date of a timestamp."""
    return F.trunc(utc_date(timestamp), "week")


def add_hours(timestamp: Column | str, hours_col: str) -> Column:
    """Add elapsed hours to a timestamp, regardless of daylight saving time transitions."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.col(hours_col) * _MICROS_PER_HOUR
    )


def ascending_sequence(start: Column, end: Column) -> Column:
    """Return the integers from `start` to `end` inclusive, or null if `start` exceeds `end`."""
    return F.when(start <= end, F.sequence(start, end))


def date_bucket(date_col: Column | str, width: int) -> Column:
    """Return the index of the fixed `width`-day bucket that contains a date."""
    return F.floor(F.unix_date(date_col) / width).cast("int")


def overlapping_date_buckets(
    start: Column | str, end: Column | str, width: int
) -> Column:
    """Return the indices of the fixed `width`-day buckets that overlap a date range."""
    return ascending_sequence(date_bucket(start, width), date_bucket(end, width))


def is_date_range_reversed() -> Column:
    """Check whether `start_date` is after `end_date`."""
    return F.col("start_date") > F.col("end_date")
