"""Hand-computed examples that verify business rules independently of the reference SQL."""

import json
from datetime import date, datetime
from decimal import Decimal

from tests.support import rows_of, tables
from tillbook.plans.audit.completeness import ticket_number_gaps
from tillbook.plans.audit.distortions import double_rung_tickets
from tillbook.plans.cashiers.activity import cashier_shifts, refund_matching
from tillbook.plans.export.rows import daily_sales, settings_check
from tillbook.plans.monitoring import attempts, commands, presence
from tillbook.plans.products.identities import product_families
from tillbook.plans.products.prices import price_history


def make_sales_tables(spark, *sales: tuple[str, str]):
    """Build tables with one single-line ticket per (timestamp, amount), with IDs starting at 0."""
    return tables(
        spark,
        tickets=[{"id": n, "date_creation": time} for n, (time, _) in enumerate(sales)],
        lines=[
            {"mvm_caisse_id": n, "mtt_total": amount}
            for n, (_, amount) in enumerate(sales)
        ],
    )


def test_daily_sales_applies_vat_rate_and_date_column(spark):
    tickets = [
        {"date_update": "2024-03-31 02:30:00.5"},
        {"id": 2, "date_creation": "2024-03-31"},
    ]
    source = tables(
        spark, tickets=tickets, lines=[{"mtt_total": "9.99"}, {"mvm_caisse_id": 2}]
    )

    sales_df = daily_sales(
        spark, source, "2024-03-31", vat_rate=20, date_column="date_update"
    )

    assert rows_of(sales_df, "VTE_HEURE", "TOTAL_HT", "TOTAL_TVA") == [
        ("2:30:00.500000", Decimal("8.33"), Decimal("1.67"))
    ]


def test_settings_check_defaults_missing_values_and_flags_invalid_values(spark):
    invalid_settings = {
        "tva": "5,5",
        "date_col": "",
        "schedule_time": "24:00",
        "heartbeat": "5m",
    }
    devices = [{}, {"device_id": "b", "api_url": "CHANGE_ME", **invalid_settings}]

    assert rows_of(settings_check(spark, tables(spark, devices=devices))) == [
        ("a", 10, "date_creation", "23:30", 300, ""),
        ("b", None, None, "24:00", None, "api_url,date_col,heartbeat,never_fires,tva"),
    ]


def test_run_outcomes_formats_result_messages(spark):
    cases = [
        (6, 200, None, "rows=6 upload=OK http=200"),
        (0, 299, None, "rows=0 upload=OK http=299"),
        (6, 300, None, "rows=6 upload=FAILED http=300"),
        (6, None, "upload=OK?", "rows=6 upload=FAILED (upload=OK?)"),
        (None, 200, None, "export FAILED ()"),
    ]
    runs = [
        {"run_id": n, "n_rows": n_rows, "http_status": status, "error": error}
        for n, (n_rows, status, error, _) in enumerate(cases)
    ]
    outcomes_df = attempts.run_outcomes(spark, tables(spark, runs=runs * 2))

    assert rows_of(outcomes_df, "run_id", "is_ok", "result") == [
        (n, n < 2, f"2024-01-15: {text}") for n, (*_, text) in enumerate(cases)
    ]


def test_failure_streak_requires_three_failures_and_can_be_ongoing(spark):
    runs = [
        {
            "run_id": day,
            "ts": datetime(2024, 1, day),
            "http_status": 200 if outcome == "." else 500,
        }
        for day, outcome in enumerate("xxx.xx.xxxx", start=1)
    ]
    streaks_df = attempts.failure_streaks(spark, tables(spark, runs=runs))

    assert rows_of(streaks_df, "first_run_id", "n_runs", "recovered_at") == [
        (1, 3, datetime(2024, 1, 4)),
        (8, 4, None),
    ]


def test_sync_request_matches_run_within_one_hour(spark):
    request_times = ["10:59:59.5", "11:00:00", "11:59:58.5", "12:00:00.5"]
    requests = [
        {"request_id": n, "ts": f"2024-01-15 {time}", "payload": b'{"cmd":"sync"}'}
        for n, time in enumerate(request_times)
    ]
    source = tables(
        spark, requests=requests, runs=[{"run_id": 9, "ts": "2024-01-15 12:00"}]
    )

    actual = rows_of(
        commands.sync_request_latency(spark, source), "request_id", "wait_seconds"
    )

    assert actual == [(0, None), (1, 3600), (2, 1), (3, None)]


def test_classifies_outages_by_adjacent_status_messages(spark):
    messages = [
        ("08:00", "waiting", "sync"),
        ("08:15", "stopped", "sync"),
        ("09:00", "waiting", "sync"),
        ("10:00", "waiting", "never"),
        ("11:00:01", "waiting", "never"),
    ]
    status_rows = []
    for message_id, (time, state, last_run) in enumerate(messages):
        payload = json.dumps({"state": state, "last_run": last_run})
        status_rows.append(
            {"message_id": message_id, "ts": f"2024-04-02 {time}", "payload": payload}
        )
    outages_df = presence.heartbeat_outages(spark, tables(spark, status=status_rows))

    assert rows_of(outages_df, "silent_seconds", "cause") == [
        (2700, "stopped"),
        (3600, "restarted"),
        (3601, "unknown"),
    ]


def test_large_id_gap_yields_one_row_and_counts_only_orphan_lines_in_range(spark):
    lines = [{"mvm_caisse_id": ticket_id} for ticket_id in (0, 2, 2, 10**12, 10**16)]
    source = tables(spark, tickets=[{"id": 1}, {"id": 10**15}], lines=lines)

    gaps_df = ticket_number_gaps(spark, source)

    assert rows_of(gaps_df, "n_missing", "n_orphan_lines", "orphan_amount") == [
        (10**15 - 2, 3, 33)
    ]


def test_detects_duplicate_tickets_at_most_one_minute_apart(spark):
    times = ["10:00:00", "10:01:00", "10:02:00", "10:03:00.000001"]
    source = make_sales_tables(spark, *((f"2024-01-15 {time}", "5") for time in times))

    duplicates_df = double_rung_tickets(spark, source)

    assert rows_of(duplicates_df, "previous_ticket_id", "ticket_id") == [(0, 1), (1, 2)]


def test_shift_spans_midnight_and_gap_of_exactly_four_hours(spark):
    times = ["2024-03-30 22:30", "2024-03-31 02:30", "2024-03-31 06:30:01"]
    shifts_df = cashier_shifts(
        spark, make_sales_tables(spark, *((time, "5") for time in times))
    )

    assert rows_of(shifts_df, "n_tickets", "gross") == [(1, 5), (2, 10)]


def test_refund_matches_latest_strictly_earlier_sale_within_thirty_days(spark):
    sales = [("2024-01-01", "5"), ("2024-01-01", "5"), ("2024-01-02", "6")]
    refunds = [
        ("2024-01-01", "-5"),
        ("2024-01-31", "-5"),
        ("2024-01-31 00:00:01", "-5"),
    ]

    matches_df = refund_matching(spark, make_sales_tables(spark, *sales, *refunds))

    assert rows_of(matches_df, "ticket_id", "sale_ticket_id") == [
        (3, None),
        (4, 1),
        (5, None),
    ]


def test_price_history_ignores_discounts_and_starts_new_period_when_price_reverts(
    spark,
):
    prices_by_day = {1: "221", 5: "2", 6: "23", 9: "2"}
    sales = (
        (f"2024-01-0{day}", price)
        for day, prices in prices_by_day.items()
        for price in prices
    )

    history_df = price_history(spark, make_sales_tables(spark, *sales))

    assert rows_of(history_df, "valid_from", "unit_price", "selling_days") == [
        (date(2024, 1, 1), 2, 2),
        (date(2024, 1, 6), 3, 1),
        (date(2024, 1, 9), 2, 1),
    ]


def test_product_families_links_renamed_articles_and_ignores_missing_labels(spark):
    labels = [
        ("a", "Tea"),
        ("b", " tea"),
        ("b", "Chai"),
        ("c", "CHAI"),
        ("d", ""),
        ("e", None),
    ]
    lines = [{"device_id": device_id, "libelle": label} for device_id, label in labels]

    families_df = product_families(spark, tables(spark, lines=lines))

    assert rows_of(families_df, "device_id", "family_device_id") == list(
        zip("abcde", "aaade")
    )
