"""Tests for uploads, logging and failure handling. URLs and keys are fake; no network is used."""

import email
import io
import os
import time
from dataclasses import replace
from datetime import date
from http.client import HTTPConnection
from urllib.error import URLError

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.receivers import read_recorded_posts, recording_receiver
from tests.support import HEADER, rows_of, tables
from tillbook.plans.export.exporter import Exporter
from tillbook.plans.export.jobs import export_and_deliver
from tillbook.sinks import run_log
from tillbook.sinks.day_files import day_file_path
from tillbook.sinks.delivery import Courier, DeliveryFailed
from tillbook.sinks.outbox import Outbox
from tillbook.sinks.receivers import Upload, http_receiver


@pytest.fixture
def sent(tmp_path):
    return tmp_path / "sent"


@pytest.fixture
def exporter(spark, tmp_path, sent):
    def build_exporter(
        respond=lambda upload: 200, timeout_seconds=120, **rows
    ) -> Exporter:
        uploader = Courier(
            recording_receiver(sent, respond),
            timeout_seconds=timeout_seconds,
            connections=1,
        )
        return Exporter(
            tables(spark, **rows), Outbox.at(spark, str(tmp_path / "outbox")), uploader
        )

    return build_exporter


def test_post_includes_file_device_id_and_trimmed_api_key(exporter, sent):
    devices = [
        {"api_url": " https://one.invalid/ ", "api_key": " made-up "},
        {"device_id": "b", "api_key": "  "},
    ]
    job = exporter(devices=devices, tickets=[{}], lines=[{}])
    job.export_day("2024-01-15").raise_for_failures()

    first, second = read_recorded_posts(sent)
    assert first == {
        "url": "https://one.invalid/",
        "headers": {"X-DEVICE-ID": "a", "X-API-KEY": "made-up"},
        "form": ["file", "results.csv", "text/csv"],
        "text": HEADER
        + "1,2024-01-15 10:00:00,10:00:00,Café,1.000,11.00,11.00,10.00,1.00,1,\r\n",
    }
    assert (second["headers"], second["text"]) == ({"X-DEVICE-ID": "b"}, HEADER)


def test_failures_are_isolated_per_device(exporter, sent):
    def respond(upload):
        device_id = upload.headers["X-DEVICE-ID"]
        if device_id == "raises":
            raise ConnectionError("relay said upload=OK")
        if device_id == "slow":
            time.sleep(30)
        return 300 if device_id == "refused" else 299

    devices = [
        {"device_id": name}
        for name in ("fine", "raises", "refused", "slow", "unwritable")
    ]
    devices += [
        {"device_id": "bad rate", "tva": "10%"},
        {"device_id": "no url", "api_url": " "},
    ]
    job = exporter(respond, timeout_seconds=1, devices=devices)
    unwritable_path = day_file_path(
        job.outbox.files_folder, "unwritable", date(2024, 1, 15)
    )
    os.makedirs(unwritable_path.removeprefix("file:") + "/in the way")

    delivery = job.export_day("2024-01-15")

    assert rows_of(
        delivery.attempts, "device_id", "n_rows", "http_status", "outcome"
    ) == [
        ("bad rate", None, None, "export_failed"),
        ("fine", 0, 299, "ok"),
        ("no url", 0, None, "upload_error"),
        ("raises", 0, None, "upload_error"),
        ("refused", 0, 300, "rejected"),
        ("slow", 0, None, "upload_error"),
        ("unwritable", None, None, "export_failed"),
    ]
    with pytest.raises(DeliveryFailed, match="6 till days"):
        delivery.raise_for_failures()
    assert ("slow", "no answer within 1 s") in rows_of(
        job.outbox.runs(), "device_id", "error"
    )
    assert len(read_recorded_posts(sent)) == 4


def test_sync_uploads_cumulative_sales_for_the_day(exporter, sent, tmp_path):
    tickets = [{}, {"id": 2, "date_creation": "2024-01-15 10:00:00.000001"}]
    job = exporter(devices=[{}], tickets=tickets, lines=[{}, {"mvm_caisse_id": 2}])

    job.sync("2024-01-15 10:00:00")
    job.sync("2024-01-15 20:00:00")

    first_csv, second_csv = (post["text"] for post in read_recorded_posts(sent))
    assert second_csv.startswith(first_csv)
    assert [path.read_bytes() for path in tmp_path.rglob("*.csv")] == [
        second_csv.encode()
    ]
    assert rows_of(job.outbox.runs(), "kind", "n_rows") == [("sync", 1), ("sync", 2)]


def test_scheduled_rerun_logs_twice_and_keeps_one_file(exporter, tmp_path):
    job = exporter(devices=[{"schedule_time": "02:00"}])
    for _ in range(2):
        job.scheduled("2024-01-16")

    logged_runs = rows_of(job.outbox.runs(), "kind", "export_date")
    assert logged_runs == [("scheduled", date(2024, 1, 15))] * 2
    assert len(list(tmp_path.rglob("*.csv"))) == 1


def test_each_device_is_due_once_per_day_even_after_failure(exporter):
    devices = [{"schedule_time": "12:00"}, {"device_id": "b", "schedule_time": "23:59"}]
    job = exporter(lambda upload: 500, devices=devices)
    poll_times = ["15 11:59:59", "15 12:00", "15 23:55", "16 00:00", "16 12:30"]

    due_devices = [
        rows_of(job.due(f"2024-01-{ts}").attempts, "device_id") for ts in poll_times
    ]

    assert due_devices == [[("a",), ("b",)], [("a",)], [], [("b",)], [("a",)]]


def test_source_read_error_fails_all_days_without_uploading(exporter, sent):
    job = exporter(devices=[{}], tickets=[{}], lines=[{}])
    failing_df = job.tables.lines.withColumn(
        "libelle", F.raise_error("db down").cast("string")
    )

    delivery = replace(job, tables=job.tables.using(lines=failing_df)).backfill(
        "2024-01-17", 2
    )

    assert rows_of(delivery.attempts, "outcome") == [("export_failed",)] * 2
    assert all("db down" in error for (error,) in rows_of(job.outbox.runs(), "error"))
    assert read_recorded_posts(sent) == []


def test_dry_run_does_not_count_as_delivery(spark, exporter):
    job = exporter(devices=[{}])
    export_and_deliver(spark, job.tables, "2024-01-15", job.outbox.folder)

    assert job.resume("2024-01-16", 1).attempts.count() == 1


def test_api_key_is_redacted_from_run_log(exporter):
    def raise_with_headers(upload):
        raise ValueError(f"bad headers {upload.headers}")

    job = exporter(raise_with_headers, devices=[{"api_key": "made-up\nsecret"}])
    job.export_day("2024-01-15")

    [(error,)] = rows_of(job.outbox.runs(), "error")
    assert "bad headers" in error and "made-up" not in error and "secret" not in error


def test_backfill_reports_days_in_descending_order(exporter):
    def accept_only_empty_files(upload):
        return 200 if upload.n_bytes == len(HEADER) else 500

    job = exporter(accept_only_empty_files, devices=[{}], tickets=[{}], lines=[{}])
    delivery = job.backfill("2024-01-17", 3)

    expected_lines = [
        "reconcile: ok=2 failed=1",
        "2024-01-16: rows=0 upload=OK http=200",
        "2024-01-15: rows=1 upload=FAILED http=500",
        "2024-01-14: rows=0 upload=OK http=200",
    ]
    assert rows_of(delivery.reports()) == [("a", False, "\n".join(expected_lines))]


def test_resume_skips_delivered_days_and_is_idempotent(exporter, sent, tmp_path):
    runs = [
        {"run_id": 1, "ts": "2024-01-14 23:30:00", "export_date": "2024-01-14"},
        {"run_id": 2, "ts": "2024-01-15 23:30:00", "http_status": 500},
        {"run_id": 3, "ts": "2024-01-17 00:00:00", "export_date": "2024-01-16"},
    ]
    job = exporter(devices=[{}], runs=runs * 2)

    first_df, second_df = (job.resume("2024-01-17", 3).attempts for _ in range(2))

    assert rows_of(first_df, "export_date", "failed_attempts") == [
        (date(2024, 1, 15), 1),
        (date(2024, 1, 16), 0),
    ]
    assert rows_of(second_df) == []
    assert len(read_recorded_posts(sent)) == len(list(tmp_path.rglob("*.csv"))) == 2


def test_crashed_task_is_retried_and_completed_uploads_stay_logged(
    exporter, sent, monkeypatch
):
    def crash_on_fourth_upload(upload):
        return os._exit(1) if len(os.listdir(sent)) == 4 else 200

    monkeypatch.setattr(run_log, "FLUSH_SECONDS", 0)
    job = exporter(crash_on_fourth_upload, devices=[{}])

    assert rows_of(job.backfill("2024-01-17", 10).attempts, "outcome") == [("ok",)] * 10
    assert job.outbox.runs().count() == 3 + 10


def test_resume_uploads_remaining_days_after_job_failure(exporter, sent, monkeypatch):
    def crash_after_third_upload(upload):
        return os._exit(1) if len(os.listdir(sent)) > 3 else 200

    monkeypatch.setattr(run_log, "FLUSH_SECONDS", 0)
    with pytest.raises((Py4JJavaError, PySparkException)):
        exporter(crash_after_third_upload, devices=[{}]).resume("2024-01-17", 10)

    job = exporter(devices=[{}])
    assert job.resume("2024-01-17", 10).attempts.count() == 7
    assert job.outbox.runs().select("export_date").distinct().count() == 10


class FakeSocket:
    """Socket test double that records sent bytes and responds with an HTTP redirect."""

    def __init__(self):
        self.written = b""

    def sendall(self, data):
        self.written += data

    def makefile(self, _mode):
        return io.BytesIO(
            b"HTTP/1.1 302 Found\r\nLocation: http://elsewhere.invalid/\r\n\r\n"
        )

    def close(self):
        pass


def test_http_receiver_posts_one_multipart_file_without_following_redirects(
    monkeypatch,
):
    fake_socket = FakeSocket()
    chunks = [b"a,b\r\n", "é\n,--\r\n".encode()]
    monkeypatch.setattr(
        HTTPConnection, "connect", lambda self: setattr(self, "sock", fake_socket)
    )
    headers = {"X-DEVICE-ID": "till 1", "X-API-KEY": "made-up"}

    status = http_receiver(
        Upload("http://receiver.invalid/in", headers, 13, lambda: iter(chunks))
    )

    request_line, raw_message = fake_socket.written.split(b"\r\n", 1)
    message = email.message_from_bytes(raw_message)
    (part,) = message.get_payload()
    assert (status, request_line.split()[0]) == (302, b"POST")
    assert {name: message[name] for name in headers} == headers
    assert int(message["Content-Length"]) == len(raw_message.split(b"\r\n\r\n", 1)[1])
    assert part.get_param("name", header="Content-Disposition") == "file"
    assert (part.get_filename(), part.get_content_type()) == ("results.csv", "text/csv")
    assert part.get_payload(decode=True) == b"".join(chunks)


def test_http_receiver_rejects_unsupported_url_schemes():
    with pytest.raises(URLError, match="unknown url type"):
        http_receiver(Upload("file:///made-up", {}, 0, lambda: iter([])))
