"""Wall-clock timestamp arithmetic and formatting, independent of the session time zone.

``date_format``, ``date_trunc`` and ``unix_timestamp`` all use the session time zone, so they shift
a sale at 02:30 to 03:30 when it falls in a daylight saving time gap.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.parameters import DateLike, Days, TimestampLike, Period, as_day, as_moment
from tillbook.schemas import DATE, LONG, TIMESTAMP_NTZ, STRING

MINUTE = 60
HOUR = 60 * MINUTE

# YYYY-MM-DD and HH:MM:SS. The subsequent cast validates that the date exists.
DAY_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

_TIMESTAMP_LENGTH_SECONDS = len("YYYY-MM-DD HH:MM:SS")
_TIMESTAMP_LENGTH_MICROSECONDS = len("YYYY-MM-DD HH:MM:SS.ffffff")


def day_literal(day: DateLike) -> Column:
    return F.lit(as_day(day).isoformat()).cast(DATE)


def timestamp_literal(ts: TimestampLike) -> Column:
    return F.lit(as_moment(ts).isoformat(sep=" ")).cast(TIMESTAMP_NTZ)


def duration(seconds: Column | int) -> Column:
    """Build an interval to add to a timestamp or compare with a timestamp difference."""
    return F.make_dt_interval(secs=F.lit(seconds))


def to_day(ts: Column | str) -> Column:
    return (F.col(ts) if isinstance(ts, str) else ts).cast(DATE)


def month_start(ts: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(to_day(ts), "month")


def hour_start(ts: Column) -> Column:
    return to_day(ts).cast(TIMESTAMP_NTZ) + F.make_dt_interval(hours=F.hour(ts))


def is_in_days(ts: Column, days: Days) -> Column:
    """Check whether a timestamp falls on one of ``days``, using ranges for predicate pushdown."""
    return _is_in_any_period(ts, days.periods)


def _is_in_any_period(ts: Column, periods: Sequence[Period]) -> Column:
    if middle := len(periods) // 2:
        return _is_in_any_period(ts, periods[:middle]) | _is_in_any_period(
            ts, periods[middle:]
        )
    return ts.between(
        timestamp_literal(datetime.combine(periods[0].first, datetime.min.time())),
        timestamp_literal(datetime.combine(periods[0].last, datetime.max.time())),
    )


def is_calendar_day(day: Column) -> Column:
    """Check whether the date is within years 1 to 9999, the range supported in file names."""
    return day.between(day_literal(date.min), day_literal(date.max))


def period_to_days(period: Period) -> Column:
    """Return the dates in the period as an array."""
    return F.sequence(day_literal(period.first), day_literal(period.last))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating fractional seconds."""
    return (end - start).cast(LONG)


def time_bucket(ts: Column, seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp."""
    return F.call_function(
        "div", seconds_between(timestamp_literal(datetime.min), ts), F.lit(seconds)
    )


def format_timestamp_seconds(ts: Column) -> Column:
    """Format as ``YYYY-MM-DD HH:MM:SS``, truncating fractional seconds."""
    return F.substring(ts.cast(STRING), 1, _TIMESTAMP_LENGTH_SECONDS)


def format_timestamp(ts: Column) -> Column:
    """Format as ``YYYY-MM-DD HH:MM:SS``, with six fractional digits unless they are all zero."""
    text = ts.cast(STRING)
    has_fraction = F.octet_length(text) > _TIMESTAMP_LENGTH_SECONDS
    return F.when(
        has_fraction, F.rpad(text, _TIMESTAMP_LENGTH_MICROSECONDS, "0")
    ).otherwise(text)


def format_time_of_day(ts: Column) -> Column:
    """Format as ``H:MM:SS`` (unpadded hour), with fractional seconds as in ``format_timestamp``."""
    after_hour = F.substr(format_timestamp(ts), F.lit(len("YYYY-MM-DD HH") + 1))
    return F.concat(F.hour(ts).cast(STRING), after_hour)


def parse_timestamp_seconds(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD HH:MM:SS`` timestamp, returning null for any other input."""
    return F.when(
        text.rlike(rf"\A{DAY_PATTERN} {TIME_PATTERN}\z"), text.try_cast(TIMESTAMP_NTZ)
    )
