"""Work lists: the tills and days to export, with their settings.

A work list is the output of ``resolve_settings`` plus ``export_date``, with one row per till and
day. A single day, the nightly run, a backfill and a batch of remote requests differ only in their
work list; all of them are exported by the same plan, which scans the sales once.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillbook.functions import clock, schedule
from tillbook.operators import sales
from tillbook.operators.settings import can_export
from tillbook.parameters import DateLike, Days, DaySet, TimestampLike, Period
from tillbook.schemas import EXPORT_DAY_KEY, TIMESTAMP_NTZ, STRING, TICKET_KEY, record

_SALE_DATE_SCHEMA = record(date_column=STRING, sold_at=TIMESTAMP_NTZ)


def for_day(settings: DataFrame, day: DateLike) -> DataFrame:
    """Build a work list with the same day for every till."""
    return settings.withColumn("export_date", clock.day_literal(day))


def for_period(settings: DataFrame, period: Period) -> DataFrame:
    """Build a work list with every day of the period for every till."""
    return settings.withColumn("export_date", F.explode(clock.period_to_days(period)))


def for_backfill(settings: DataFrame, as_of: DateLike, n_days: int) -> DataFrame:
    """Build a work list with the ``n_days`` days (at least one) before ``as_of`` for every till."""
    days = schedule.trailing_days(clock.day_literal(as_of), n_days)
    return settings.withColumn("export_date", F.explode(days))


def for_schedule(settings: DataFrame, run_date: DateLike) -> DataFrame:
    """Build a work list with the business date and ``fire_at`` of each till due on ``run_date``."""
    return _scheduled_on(settings, clock.day_literal(run_date))


def for_last_due_run(settings: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Like ``for_schedule``, but for each till's latest ``fire_at`` at or before ``as_of``."""
    return _scheduled_on(
        settings, clock.to_day(clock.timestamp_literal(as_of) - _schedule_offset())
    )


def _scheduled_on(settings: DataFrame, run_date: Column) -> DataFrame:
    schedule_time = F.col("schedule")
    return settings.filter(schedule.can_trigger(schedule_time)).withColumns(
        {
            "fire_at": run_date.cast(TIMESTAMP_NTZ) + _schedule_offset(),
            "export_date": schedule.business_date(
                run_date, schedule.schedule_hour(schedule_time)
            ),
        }
    )


def _schedule_offset() -> Column:
    return F.make_dt_interval(mins=schedule.minutes_after_midnight(F.col("schedule")))


def is_exportable() -> Column:
    """Check that a work list row has the valid settings and date required to export a file."""
    return can_export() & clock.is_calendar_day(F.col("export_date"))


def collect_requested_days(work_list: DataFrame) -> dict[str, DaySet]:
    """Collect a work list's exportable days to the driver, keyed by date column."""
    days_df = (
        work_list.filter(is_exportable())
        .groupBy("date_column")
        .agg(F.collect_set("export_date"))
    )
    return {
        date_column: DaySet.of(dates)
        for date_column, dates in sorted(days_df.collect())
    }


def get_requested_tickets(
    work_list: DataFrame, days_by_column: Mapping[str, Days], tickets: DataFrame
) -> DataFrame:
    """Return the sale tickets requested by a work list, with ``export_date`` and ``vat_rate``.

    ``days_by_column``, from ``collect_requested_days``, provides literal date ranges for file
    skipping in the ticket scan.
    """
    in_any_period = F.lit(False)
    sale_date_structs = []
    for date_column, days in days_by_column.items():
        in_period = clock.is_in_days(F.col(date_column), days)
        in_any_period |= in_period
        sale_date_structs.append(
            F.when(
                in_period,
                F.struct(F.lit(date_column), date_column).cast(_SALE_DATE_SCHEMA),
            )
        )
    requested_df = work_list.filter(is_exportable()).select(
        *EXPORT_DAY_KEY, "date_column", "vat_rate"
    )
    return (
        sales.with_ticket_id(sales.filter_not_cancelled(tickets))
        .filter(in_any_period)
        .select(
            *TICKET_KEY,
            "user_id",
            F.inline(F.array(*sale_date_structs).cast(ArrayType(_SALE_DATE_SCHEMA)))
        )
        .withColumn("export_date", clock.to_day("sold_at"))
        .join(requested_df, [*EXPORT_DAY_KEY, "date_column"])
        .drop("date_column")
    )
