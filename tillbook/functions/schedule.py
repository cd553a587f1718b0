"""Scheduling rules that determine which dates a till exports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 24 * 60
NOON = 12


def schedule_hour(schedule: Column) -> Column:
    """Extract the configured hour from a valid ``HH:MM`` schedule."""
    return F.substring(schedule, 1, 2).cast("int")


def minutes_after_midnight(schedule: Column) -> Column:
    """Convert a valid ``HH:MM`` schedule to minutes. Excess minutes carry over: 22:75 is 23:15."""
    return schedule_hour(schedule) * 60 + F.substring(schedule, 4, 2).cast("int")


def can_trigger(schedule: Column) -> Column:
    """Check whether the scheduled time is before 24:00 and can therefore trigger."""
    return minutes_after_midnight(schedule) < MINUTES_PER_DAY


def business_date(run_date: Column, hour: Column) -> Column:
    """Return the date to export: the run date, or the previous day for runs before noon."""
    return F.when(hour >= NOON, run_date).otherwise(F.date_sub(run_date, 1))


def trailing_days(as_of: Column, n_days: int) -> Column:
    """Return the ``n_days`` dates (at least one) strictly before ``as_of``, newest first."""
    return F.sequence(F.date_sub(as_of, 1), F.date_sub(as_of, max(1, n_days)))
