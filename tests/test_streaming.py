"""Tests that streaming jobs match batch results regardless of arrival order or restarts."""

import json
import random
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_fleet import generate_edge_case_tables
from tests.receivers import read_recorded_posts, recording_receiver
from tests.support import (
    append_parquet_files,
    make_arrow_table,
    to_multiset,
    run_reference_sql,
    rows_of,
    tables,
    write_tables,
)
from tillbook.catalog import discover_jobs
from tillbook.sinks.delivery import Courier
from tillbook.sources.streams import read_folder_stream
from tillbook.sources.tables import Tables
from tillbook.storage.table import Table
from tillbook.streaming.channel import FailureAlerts
from tillbook.streaming.exports import RemoteCommands
from tillbook.streaming.revenue import (
    SaleMatcher,
    union_tickets_and_lines,
    hourly_revenue_stream,
)
from tillbook.streaming.tills import OnlineSessions, device_status_stream

STREAM_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if ".streaming." in job.__module__
}


@pytest.fixture(scope="module")
def shuffled_fleet(tmp_path_factory) -> str:
    rng = random.Random(5)
    table_rows = {
        name: rng.sample(rows, len(rows))
        for name, rows in generate_edge_case_tables(seed=23).items()
    }
    return write_tables(tmp_path_factory.mktemp("shuffled"), **table_rows)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that appends rows to a table's input folder and reads it as a stream."""

    def append_and_stream(name: str, rows):
        input_dir = tmp_path / f"inbox-{name}"
        input_dir.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        return read_folder_stream(spark, name, str(input_dir))

    return append_and_stream


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_recovers_from_crash_after_each_write_in_batch(
    spark, shuffled_fleet, tmp_path, monkeypatch, name
):
    original_save = Table._save

    def save_then_crash(table, df, extent, version):
        original_save(table, df, extent, version)
        if version == 2:
            raise RuntimeError("power cut")

    monkeypatch.setattr(Table, "_save", save_then_crash)
    n_crashes, result_df = 0, None
    while result_df is None:
        try:
            result_df = STREAM_JOBS[name](spark, shuffled_fleet, str(tmp_path))
        except (StreamingQueryException, RuntimeError) as error:
            n_crashes += 1
            assert "power cut" in str(error) and n_crashes < 5

    assert n_crashes > 0
    assert len(list(tmp_path.rglob("checkpoint/commits/2"))) == 1
    assert to_multiset(rows_of(result_df)) == to_multiset(
        run_reference_sql(shuffled_fleet, name)
    )


@pytest.fixture(scope="module")
def grown(spark, tmp_path_factory) -> tuple[dict[str, list], str]:
    """Run every streaming job as its input tables grow from 1 to 2 to 4 files.

    Return the final rows per job and the path to the full dataset. Lookup tables are fully
    populated from the start because jobs read them as of processing time.
    """
    table_rows = generate_edge_case_tables(seed=29)
    folder = tmp_path_factory.mktemp("growing")
    full_source = write_tables(tmp_path_factory.mktemp("whole"), **table_rows)
    lookup_tables = {
        "hourly_revenue_stream": ["tickets"],
        "request_stream_export": ["tickets", "lines", "users", "devices"],
        "command_replies": ["tickets", "lines", "users", "devices", "runs"],
    }

    def run_job(name: str):
        static_dfs = {
            table: Tables(spark, full_source).table(table)
            for table in lookup_tables.get(name, [])
        }
        return STREAM_JOBS[name](
            spark, Tables(spark, str(folder), static_dfs), f"{folder}/{name}"
        )

    with ThreadPoolExecutor(max_workers=len(STREAM_JOBS)) as pool:
        for parts in ([0], [1], [2, 3]):
            for part in parts:
                append_parquet_files(
                    folder, **{name: rows[part::4] for name, rows in table_rows.items()}
                )
            results = list(pool.map(run_job, STREAM_JOBS))
    return dict(zip(STREAM_JOBS, map(rows_of, results))), full_source


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_processes_all_rows_added_between_restarts(grown, name):
    results, full_source = grown
    assert to_multiset(results[name]) == to_multiset(
        run_reference_sql(full_source, name)
    )


def test_ingests_only_new_rows_from_overwritten_table(spark, tmp_path):
    for n_lines in (1, 3):
        source = write_tables(tmp_path, tickets=[{}], lines=[{}] * n_lines)
        hourly_df = hourly_revenue_stream(spark, source, f"{tmp_path}/job")
        assert rows_of(hourly_df, "n_lines") == [(n_lines,)]


def test_streams_append_only_folder_without_staging(spark, tmp_path):
    source = Tables(spark, append_parquet_files(tmp_path, tickets=[{}]), staged=False)
    for n_lines in (1, 2):
        append_parquet_files(tmp_path, lines=[{}])
        hourly_df = hourly_revenue_stream(spark, source, f"{tmp_path}/job")
        assert rows_of(hourly_df, "n_lines") == [(n_lines,)]
    assert not (tmp_path / "job" / "replay").exists()


def test_restart_picks_up_new_devices_and_schedules(spark, tmp_path):
    runs = [{"run_id": 1, "device_id": "é", "ts": "2024-01-15 23:31:00.9"}]
    device_status_stream(spark, tables(spark, devices=[{}], runs=runs), str(tmp_path))
    devices = [{"schedule_time": " 9:30 "}, {"device_id": "é"}]

    status_df = device_status_stream(
        spark, tables(spark, devices=devices, runs=runs), str(tmp_path)
    )

    assert [text for _, text in rows_of(status_df, "device_id", "status_json")] == [
        '{"device_id": "a", "state": "waiting", "schedule": "9:30", "last_run": "never", '
        '"timestamp": "2024-01-01 00:00:00"}',
        '{"device_id": "\\u00e9", "state": "waiting", "schedule": "23:30", "last_run": '
        '"sync 2024-01-15: rows=1 upload=OK http=200", "timestamp": "2024-01-15 23:31:00"}',
    ]


def test_out_of_range_dates_fail_without_blocking_other_requests(
    spark, tmp_path, arrive
):
    requests = [
        {"request_id": 1, "ts": "0001-01-02", "payload": b'{"cmd":"reconcile"}'},
        {"request_id": 2, "ts": "2024-01-15", "payload": b'{"cmd":"sync"}'},
    ]
    source = tables(spark, devices=[{}], tickets=[{}], lines=[{}])
    job = RemoteCommands(
        source, Courier(recording_receiver(tmp_path / "sent")), f"{tmp_path}/job"
    )
    job.catch_up(arrive("requests", requests))

    (_, report, _), (_, _, message) = rows_of(
        job.replies.read(), "request_id", "reply", "message"
    )
    assert report.splitlines()[:3] == [
        "reconcile: ok=1 failed=29",
        "0001-01-01: rows=0 upload=OK http=200",
        "0000-12-31: export FAILED (invalid day)",
    ]
    assert json.loads(message) == {"response": "2024-01-15: rows=1 upload=OK http=200"}
    assert job.outbox.runs().filter("export_date < '0001-01-01'").count() == 29


def test_late_message_merges_two_sessions_after_compaction(spark, tmp_path, arrive):
    def make_message(minute: int) -> dict:
        return {"message_id": minute, "ts": datetime(2024, 4, 2, 10, minute)}

    job = OnlineSessions(spark, str(tmp_path))
    job.batches_per_compaction = 2
    job.catch_up(arrive("status", [make_message(0)]))
    assert (
        job.catch_up(arrive("status", [make_message(0), make_message(40)])).count() == 2
    )
    assert all("-whole-" in file for file in job.result().inputFiles())

    sessions_df = OnlineSessions(spark, str(tmp_path)).catch_up(
        arrive("status", [make_message(20), make_message(40)])
    )

    assert rows_of(sessions_df) == [
        ("a", make_message(0)["ts"], make_message(40)["ts"], 3)
    ]


def test_rejects_state_tables_without_checkpoint(spark, tmp_path, arrive):
    job = OnlineSessions(spark, str(tmp_path))
    job.seen.append(job.seen.read(), version=1)
    with pytest.raises(ValueError, match="checkpoint is missing"):
        job.catch_up(arrive("status", []))


def test_late_successes_retract_alert(spark, tmp_path, arrive):
    def make_runs(device_ids: str, status: int) -> list[dict]:
        run = {"ts": "2024-01-15 00:30", "http_status": status}
        return [
            {"run_id": ord(device_id), "device_id": device_id, **run}
            for device_id in device_ids
        ]

    job = FailureAlerts(spark, str(tmp_path))
    assert job.catch_up(arrive("runs", make_runs("abc", 503))).count() == 3
    assert job.catch_up(arrive("runs", make_runs("def", 200))).count() == 0


def test_lines_are_buffered_until_ticket_arrives(spark, tmp_path, arrive):
    job = SaleMatcher(spark, str(tmp_path))
    early_lines = [{"mvm_caisse_id": ticket_id} for ticket_id in (1, 1, 2, 3)]
    assert (
        job.catch_up(
            union_tickets_and_lines(arrive("tickets", []), arrive("lines", early_lines))
        ).count()
        == 0
    )

    ticket_stream = arrive("tickets", [{"id": 1}, {"id": 2, "is_annule": 1}])
    sales_df = job.catch_up(
        union_tickets_and_lines(ticket_stream, arrive("lines", [{}]))
    )

    assert rows_of(sales_df, "ticket_id") == [(1,)] * 3
    assert rows_of(job.waiting.read(), "ticket_id") == [(3,)]


def test_replies_to_each_command_exactly_once(spark, tmp_path, arrive):
    def make_request(request_id: int, payload: bytes, device_id: str = "a") -> dict:
        ts = "2024-01-15 12:00"
        return {
            "request_id": request_id,
            "device_id": device_id,
            "ts": ts,
            "payload": payload,
        }

    source = tables(spark, devices=[{}], tickets=[{}], lines=[{}])
    uploader = Courier(recording_receiver(tmp_path / "sent"))
    job = RemoteCommands(source, uploader, str(tmp_path / "job"))
    sync = b'{"cmd":"sync"}'
    job.catch_up(
        arrive(
            "requests",
            [make_request(1, sync), make_request(2, sync), make_request(3, sync, "b")],
        )
    )
    # The last payload is intentionally invalid.
    non_export_requests = [
        make_request(1, sync),
        make_request(4, b'{"cmd":"status"}'),
        make_request(5, b'{"cmd":"\xff"}'),
    ]
    job.catch_up(arrive("requests", non_export_requests))
    job.catch_up(arrive("requests", [make_request(6, b'{"cmd":"reconcile"}')]))

    replies = dict(rows_of(job.replies.read(), "request_id", "reply"))
    expected_reply = "2024-01-15: rows=1 upload=OK http=200"
    assert job.replies.read().count() == 5
    assert replies[1] == replies[2] == expected_reply
    assert json.loads(replies[4]) == {
        "device_id": "a",
        "state": "waiting",
        "schedule": "23:30",
        "last_run": f"sync {expected_reply}",
        "timestamp": "2024-01-15 12:00:00",
    }
    assert replies[5] == "unknown command: �"
    assert replies[6].splitlines()[:2] == [
        "reconcile: ok=30 failed=0",
        "2024-01-14: rows=0 upload=OK http=200",
    ]
    assert len(read_recorded_posts(tmp_path / "sent")) == 31
    assert to_multiset(rows_of(job.outbox.runs(), "kind")) == {
        ("sync",): 1,
        ("reconcile",): 30,
    }
