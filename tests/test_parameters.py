"""Tests that invalid parameters are rejected before any processing starts."""

from datetime import date, datetime

import pytest

from tests.support import rows_of, tables
from tillbook import parameters
from tillbook.plans.export import jobs, steps
from tillbook.plans.export.rows import daily_sales


@pytest.mark.parametrize(
    "bad",
    [
        {"day": "2024-02-30"},
        {"day": "20240115"},
        {"day": "2024-01-15' OR '1'='1"},
        {"day": datetime(2024, 1, 15, 10)},
        {"day": None},
        {"vat_rate": -1},
        {"vat_rate": 100},
        {"vat_rate": "5,5"},
        {"vat_rate": float("nan")},
        {"date_column": "user_id"},
    ],
)
def test_daily_sales_rejects_invalid_parameters(spark, small_fleet, bad):
    with pytest.raises(ValueError):
        daily_sales(spark, small_fleet, **bad)


def test_invalid_day_writes_no_output(spark, small_fleet, tmp_path):
    with pytest.raises(ValueError):
        jobs.export_and_deliver(spark, small_fleet, "15/01/2024", str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_rejects_timezone_aware_timestamp():
    with pytest.raises(ValueError):
        parameters.as_moment("2024-01-15 10:00:00+01:00")


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError):
        parameters.Period.of("2024-01-02", "2024-01-01")


@pytest.mark.parametrize(
    ("n_days", "expected"), [(3, [27, 28, 29]), (1, [29]), (0, [29]), (-5, [29])]
)
def test_backfill_always_includes_yesterday_and_excludes_today(spark, n_days, expected):
    days_df = steps.trailing_days(
        spark, tables(spark, devices=[{}]), "2024-03-01", n_days
    )
    assert rows_of(days_df) == [("a", date(2024, 2, day)) for day in expected]


def test_schedule_time_determines_business_date(spark):
    times = ["00:00", "11:59", "11:75", "12:00", "23:59", "24:00", "9:30"]
    source = tables(
        spark, devices=[{"device_id": time, "schedule_time": time} for time in times]
    )

    actual = rows_of(steps.business_date(spark, source, "2024-03-01"))

    assert [
        (device_id, f"{fire_at:%H:%M}", day.day)
        for device_id, _, fire_at, day in actual
    ] == [
        ("00:00", "00:00", 29),
        ("11:59", "11:59", 29),
        ("11:75", "12:15", 29),
        ("12:00", "12:00", 1),
        ("23:59", "23:59", 1),
        ("9:30", "23:30", 1),
    ]
