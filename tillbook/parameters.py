"""Job parameter validation. Invalid values are rejected before any Spark job starts."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from decimal import Decimal

DateLike = date | str
TimestampLike = datetime | str
RateLike = Decimal | int | float | str

# Defaults for missing till settings, and constraints on the accepted values.
DEFAULT_VAT_RATE = 10
DEFAULT_DATE_COLUMN = "date_creation"
DEFAULT_SCHEDULE = "23:30"
DEFAULT_HEARTBEAT_SECONDS = 300
MIN_HEARTBEAT_SECONDS = 30
DEFAULT_BACKFILL_DAYS = 30
DATE_COLUMNS = ("date_creation", "date_update")
PLACEHOLDER = "CHANGE_ME"

RATE_PATTERN = r"[0-9]{1,2}(\.[0-9]{1,4})?"


def as_day(value: DateLike) -> date:
    """Parse a calendar day from a date or a ``YYYY-MM-DD`` string."""
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    if isinstance(value, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        return date.fromisoformat(value)
    raise ValueError(f"expected a day as YYYY-MM-DD, got {value!r}")


def as_moment(value: TimestampLike) -> datetime:
    """Parse a naive timestamp. Timezone-aware values are rejected, as till times have no zone."""
    timestamp = datetime.fromisoformat(value) if isinstance(value, str) else value
    if not isinstance(timestamp, datetime) or timestamp.tzinfo is not None:
        raise ValueError(f"expected a moment without a time zone, got {value!r}")
    return timestamp


def as_rate(value: RateLike) -> Decimal:
    """Parse a VAT percentage: at least 0, below 100, with at most four decimal places."""
    if not re.fullmatch(RATE_PATTERN, str(value)):
        raise ValueError(f"expected a VAT rate from 0 to 99.9999, got {value!r}")
    return Decimal(str(value))


def as_date_column(value: str) -> str:
    """Validate and return the name of the ticket column to use as the sale date."""
    if value not in DATE_COLUMNS:
        raise ValueError(f"expected one of {', '.join(DATE_COLUMNS)}, got {value!r}")
    return value


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar days."""

    first: date
    last: date

    @classmethod
    def of(cls, first: DateLike, last: DateLike | None = None) -> "Period":
        """Create the period from ``first`` to ``last``, which defaults to ``first``."""
        period = cls(as_day(first), as_day(first if last is None else last))
        if period.last < period.first:
            raise ValueError(f"the period ends on {period.last}, before {period.first}")
        return period

    @property
    def n_days(self) -> int:
        return (self.last - self.first).days + 1

    @property
    def periods(self) -> tuple["Period", ...]:
        return (self,)

    def dates(self) -> list[date]:
        return [self.first + timedelta(offset) for offset in range(self.n_days)]


@dataclass(frozen=True)
class DaySet:
    """An arbitrary set of days, stored as contiguous ``periods``."""

    periods: tuple[Period, ...]

    @classmethod
    def of(cls, days: Iterable[date]) -> "DaySet":
        periods: list[Period] = []
        for day in sorted(set(days)):
            is_consecutive = periods and (day - periods[-1].last).days == 1
            periods.append(Period(periods.pop().first if is_consecutive else day, day))
        return cls(tuple(periods))


Days = Period | DaySet
