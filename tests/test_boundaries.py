"""Test report boundary conditions against hand-calculated expected rows."""

import json

from tests.support import HEADER, rows_of, tables
from tillbook.plans.export.rows import settings_check
from tillbook.plans.monitoring.attempts import device_last_run, reconcile_summary
from tillbook.plans.monitoring.presence import fleet_presence, reported_runs
from tillbook.plans.products.prices import price_outliers
from tillbook.plans.revenue.bridge import revenue_bridge
from tillbook.plans.revenue.totals import day_close_totals
from tillbook.plans.revenue.vat import vat_return
from tillbook.plans.uploads.received import upload_resend_diff
from tillbook.plans.uploads.reconciliation import received_versus_source


def format_rows(df, *columns: str) -> list[str]:
    rows = rows_of(df, *columns)
    return [
        "|".join("-" if value is None else str(value) for value in row) for row in rows
    ]


def sold(*sales: tuple[str, dict]) -> dict[str, list[dict]]:
    """Build ticket and line rows, with one ticket per (timestamp, line) pair."""
    return {
        "tickets": [{"id": n, "date_creation": ts} for n, (ts, _) in enumerate(sales)],
        "lines": [{"mvm_caisse_id": n, **line} for n, (_, line) in enumerate(sales)],
    }


def make_status_messages(*messages: tuple[str, str, dict]) -> list[dict]:
    return [
        {
            "message_id": n,
            "device_id": device_id,
            "ts": ts,
            "payload": json.dumps(payload),
        }
        for n, (device_id, ts, fields) in enumerate(messages)
        for payload in [{"state": "waiting", **fields}]
    ]


def make_export_csv(*gross_amounts: str) -> str:
    row_template = "1,2024-01-15 10:00:00,10:00:00,,1,11.00,{},10.00,1.00,1,\r\n"
    return HEADER + "".join(map(row_template.format, gross_amounts))


def test_settings_check_accepts_signed_heartbeat_and_flags_unparseable_value(spark):
    devices = [
        {"device_id": heartbeat, "heartbeat": heartbeat}
        for heartbeat in ("+45", "-5", "5m")
    ]
    settings_df = settings_check(spark, tables(spark, devices=devices))
    assert format_rows(settings_df, "device_id", "heartbeat_seconds", "problems") == [
        "+45|45|",
        "-5|30|",
        "5m|-|heartbeat,never_fires",
    ]


def test_backfill_counts_latest_attempt_per_export_date_and_ends_at_midnight(spark):
    attempts = [
        (1, "2024-01-16 23:59:59", "2024-01-15", 200),
        (2, "2024-01-16 23:59:59", "2024-01-15", 300),
        (3, "2024-01-16 23:59:59.999999", "2024-01-14", 299),
        (4, "2024-01-17 00:00:00", "2024-01-13", 200),
    ]
    columns = ("run_id", "ts", "export_date", "http_status")
    runs = [
        {"kind": "reconcile", **dict(zip(columns, attempt))} for attempt in attempts
    ] * 2
    runs.append({"run_id": 5, "ts": "2024-01-18"})
    assert format_rows(reconcile_summary(spark, tables(spark, runs=runs))) == [
        "a|2024-01-16|1|1|False|reconcile: ok=1 failed=1\n"
        "2024-01-15: rows=1 upload=FAILED http=300\n2024-01-14: rows=1 upload=OK http=299",
        "a|2024-01-17|1|0|True|reconcile: ok=1 failed=0\n2024-01-13: rows=1 upload=OK http=200",
    ]


def test_last_run_uses_exclusive_cutoff_and_breaks_ties_by_run_id(spark):
    runs = [
        {"run_id": 9, "ts": "2024-02-01", "export_date": "2024-01-31"},
        {"run_id": 2, "ts": "2024-02-29 23:59:59.5"},
        {
            "run_id": 3,
            "ts": "2024-02-29 23:59:59.5",
            "kind": "reconcile",
            "n_rows": None,
        },
        {"run_id": 4, "ts": "2024-03-01"},
    ]
    inputs = tables(spark, devices=[{}, {"device_id": "b"}], runs=runs * 2)
    last_run_ts = "2024-02-29 23:59:59"
    assert format_rows(device_last_run(spark, inputs)) == [
        f"a|reconcile @ {last_run_ts}|{last_run_ts}.500000|{last_run_ts}.500000|2024-01-31|1",
        "b|never|-|-|-|0",
    ]


def test_vat_sums_rounded_lines_and_respects_period_boundaries(spark):
    sales = sold(
        ("2024-03-31 23:59:59.999999", {"mtt_total": "0.03"}),
        ("2024-04-01 00:00:00", {"mtt_total": "-1.20"}),
    )
    vat_df = vat_return(spark, tables(spark, devices=[{"tva": "20"}], **sales))
    assert format_rows(vat_df.drop("device_id", "vat_rate")) == [
        "2024|2|-1.17|-0.97|0.01|-0.20|-0.19",
        "2024-03|1|0.03|0.03|0.01|0.00|0.01",
        "2024-04|1|-1.20|-1.00|0.00|-0.20|-0.20",
        "2024-Q1|1|0.03|0.03|0.01|0.00|0.01",
        "2024-Q2|1|-1.20|-1.00|0.00|-0.20|-0.20",
    ]


def test_daily_totals_include_sub_cent_lines_and_exclude_zero_amounts(spark):
    sales = sold(
        ("2024-01-15 00:00:00", {}),
        ("2024-01-15 22:00:00", {"mtt_total": "0.004"}),
        ("2024-01-15 23:00:00", {"mtt_total": "0"}),
        ("2024-01-17 00:00:00", {"mtt_total": "-0.055"}),
    )
    assert format_rows(day_close_totals(spark, tables(spark, **sales))) == [
        "a|2024-01-15|2|2|11.00|10.00|1.00|0.00|2024-01-15 00:00:00|2024-01-15 22:00:00|11.00",
        "a|2024-01-17|1|1|-0.06|-0.05|-0.01|-0.06|2024-01-17 00:00:00|2024-01-17 00:00:00|10.94",
    ]


def test_device_stays_online_for_three_heartbeat_intervals_inclusive(spark):
    status = make_status_messages(
        ("a", "2024-04-02 23:45:00", {"timestamp": "2024-04-02 23:44:58"}),
        ("b", "2024-04-02 23:44:59.999999", {"timestamp": "2024-04-02 23:45:00"}),
        (
            "c",
            "2024-04-02 01:00:00",
            {"state": "stopped", "timestamp": "2024-02-30 00:00:00"},
        ),
        ("d", "2024-04-03 00:00:00", {}),
    )
    devices = [{"device_id": device_id, "heartbeat": "5m"} for device_id in "abcd"]
    presence_df = fleet_presence(spark, tables(spark, devices=devices, status=status))
    assert format_rows(
        presence_df, "device_id", "presence", "clock_offset_seconds"
    ) == [
        "a|online|-2",
        "b|silent|1",
        "c|stopped|-",
        "d|unseen|-",
    ]


def test_reported_runs_parses_fields_only_on_full_match(spark):
    expected_by_text = {
        "reconcile @ whenever": "reconcile|-|-|-|-|-",
        "scheduled 2024-01-15: export FAILED ()": "scheduled|2024-01-15|-|-||export_failed",
        "sync 2024-01-15: export FAILED http=500": "unreadable|-|-|-|-|-",
        "sync 2024-01-15: rows=1 upload=FAILED (a)\n(b)": "sync|2024-01-15|1|-|a)\n(b|upload_error",
        "sync 2024-01-15: rows=2 upload=FAILED http=503": "sync|2024-01-15|2|503|-|rejected",
        "sync 2024-01-15: rows=3 upload=OK http=204": "sync|2024-01-15|3|204|-|ok",
        "sync 2024-01-15: rows=3 upload=OK http=204\n": "unreadable|-|-|-|-|-",
        "sync 2024-01-15: rows=4000000000 upload=OK http=200": "unreadable|-|-|-|-|-",
        "sync 2024-02-30: rows=1 upload=OK http=200": "unreadable|-|-|-|-|-",
    }
    status = make_status_messages(
        *(
            ("a", "2024-04-02", {"last_run": text})
            for text in [*expected_by_text, "never", 7]
        )
    )
    runs_df = reported_runs(spark, tables(spark, status=status * 2)).drop(
        "first_seen", "last_seen"
    )
    assert format_rows(runs_df) == [
        f"a|{text}|{fields}|1" for text, fields in expected_by_text.items()
    ]


def test_resend_is_diffed_as_multiset_against_last_valid_upload(spark):
    # The second file is intentionally truncated.
    csv_texts = [
        make_export_csv("1", "1", "2"),
        HEADER + "1,",
        make_export_csv("2.00", "1", "5", ""),
        HEADER,
    ]
    uploads = [
        {"upload_id": n, "received_at": "2024-01-16", "csv_text": text}
        for n, text in enumerate(csv_texts)
    ]
    diff_df = upload_resend_diff(spark, tables(spark, uploads=uploads))
    assert format_rows(diff_df) == ["2|a|2024-01-15|0|2|1|2|4.00"]


def test_received_file_is_reconciled_against_full_day_of_source_rows(spark):
    csv_texts = [
        make_export_csv("11", "11.0"),
        make_export_csv("11", "12"),
        HEADER,
        "cut off on purpose",
    ]
    csv_texts.append(make_export_csv("").replace("01-15", "01-16"))
    files = [{"upload_id": n, "csv_text": text} for n, text in enumerate(csv_texts)]
    files.append({"upload_id": 5, "device_id": "stranger", "csv_text": csv_texts[0]})
    sales = {"tickets": [{}], "lines": [{"libelle": ""}] * 2}
    inputs = tables(spark, devices=[{}], received_files=files, **sales)
    assert format_rows(received_versus_source(spark, inputs)) == [
        "0|a|2024-01-15|equal|2|2|2|0|0|0.00",
        "1|a|2024-01-15|different|2|2|1|1|1|1.00",
        "2|a|-|empty|0|-|-|-|-|-",
        "3|a|-|damaged|-|-|-|-|-|-",
        "4|a|2024-01-16|different|1|0|0|0|1|0.00",
        "5|stranger|2024-01-15|no_settings|2|-|-|-|-|-",
    ]


def test_price_outlier_thresholds_are_inclusive_at_five_times_and_one_fifth_of_lower_median(
    spark,
):
    prices = ["2", "2.01", "10", "10", "10", "12", "12", "49.99", "50", "50"]
    lines = [{"mtt_total": price} for price in prices]
    undersized_sample = [{**line, "article_id": 2} for line in lines[1:]]
    outliers_df = price_outliers(
        spark, tables(spark, tickets=[{}], lines=lines + undersized_sample)
    )
    assert format_rows(outliers_df, "article_id", "unit_price", "usual_price") == [
        "1|2.00|10.00",
        "1|50.00|10.00",
        "1|50.00|10.00",
    ]


def test_revenue_bridge_computes_five_effects_for_consecutive_months_only(spark):
    sales = sold(
        ("2023-12-31", {"mtt_total": "0.05", "quantite": "2"}),
        ("2023-12-31", {"mtt_total": "7", "article_id": 2}),
        ("2024-01-01", {"mtt_total": "1"}),
        ("2024-01-01", {"mtt_total": "-7", "article_id": 2}),
        ("2024-01-01", {"mtt_total": "4", "article_id": 3}),
        ("2024-01-01", {"mtt_total": "0.5", "article_id": None}),
        ("2024-03-01", {}),
    )
    assert format_rows(revenue_bridge(spark, tables(spark, **sales))) == [
        "a|2024-01-01|7.05|-1.50|-0.03|0.98|4.00|-7.00|-6.50"
    ]
