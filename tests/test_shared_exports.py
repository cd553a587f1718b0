"""Tests for when requests reuse an existing export and when they trigger a new one."""

import pytest

from tests.receivers import read_recorded_posts, recording_receiver
from tests.support import (
    append_parquet_files,
    with_row_counter,
    rows_of,
    tables,
    write_tables,
)
from tillbook.plans.defaults import DRY_RUN_UPLOADER
from tillbook.sinks.day_files import describe_failed_writes
from tillbook.sinks.delivery import Courier
from tillbook.sinks.outbox import Outbox
from tillbook.sources.streams import read_folder_stream
from tillbook.sources.tables import Tables
from tillbook.streaming.exports import RemoteCommands


def sync(request_id: int, **overrides) -> dict:
    return {
        "request_id": request_id,
        "ts": "2024-01-15 12:00",
        "payload": b'{"cmd":"sync"}',
        **overrides,
    }


def stream_one_request_per_batch(spark, folder, *requests):
    for request in requests:
        append_parquet_files(folder, requests=[request])
    return read_folder_stream(
        spark, "requests", f"{folder}/pos_requests.parquet", files_per_batch=1
    )


def replies(job: RemoteCommands) -> list[str]:
    rows = rows_of(job.replies.read(), "request_id", "reply")
    return [reply.removeprefix("2024-01-15: ") for _, reply in rows]


def test_backlog_exports_day_once_and_uploads_in_every_batch(spark, tmp_path):
    devices = [{}, {"device_id": "b", "tva": "none"}]
    source = tables(spark, devices=devices, tickets=[{}], lines=[{"libelle": None}] * 2)
    lines_df, rows_read = with_row_counter(source.lines)
    uploader = Courier(recording_receiver(tmp_path / "sent"))
    job = RemoteCommands(source.using(lines=lines_df), uploader, f"{tmp_path}/job")
    requests = [
        sync(1),
        sync(1),
        sync(2),
        sync(3, device_id="b"),
        sync(4, payload=None),
    ]

    job.catch_up(stream_one_request_per_batch(spark, tmp_path, *requests))

    assert replies(job) == [
        "rows=2 upload=OK http=200",
        "rows=2 upload=OK http=200",
        "export FAILED (invalid settings)",
        "unknown command: ",
    ]
    assert (
        len(read_recorded_posts(tmp_path / "sent")) == 2
        and job.outbox.runs().count() == 3
    )
    assert rows_read.value == 2


def test_failed_export_is_retried_in_next_batch(spark, tmp_path, monkeypatch):
    def fail_once(outbox, source, work_df):
        monkeypatch.undo()
        return describe_failed_writes(work_df, "disk full")

    monkeypatch.setattr(Outbox, "export", fail_once)
    source_tables = tables(spark, devices=[{}], tickets=[{}], lines=[{}])
    job = RemoteCommands(source_tables, DRY_RUN_UPLOADER, f"{tmp_path}/job")

    job.catch_up(stream_one_request_per_batch(spark, tmp_path, sync(1), sync(2)))

    assert sorted(replies(job)) == [
        "export FAILED (disk full)",
        "rows=1 upload=OK http=200",
    ]


@pytest.mark.parametrize("is_live", [False, True])
def test_request_after_backlog_includes_new_sales(spark, tmp_path, is_live):
    source = write_tables(tmp_path, devices=[{}], tickets=[{}], lines=[{}])
    job = RemoteCommands(Tables(spark, source), DRY_RUN_UPLOADER, f"{tmp_path}/job")
    job.catch_up(stream_one_request_per_batch(spark, tmp_path / "inbox", sync(1)))

    write_tables(tmp_path, devices=[{}], tickets=[{}], lines=[{}, {}])
    request_stream = stream_one_request_per_batch(spark, tmp_path / "inbox", sync(2))
    if is_live:
        query = job.start(request_stream)
        query.processAllAvailable()
        query.stop()
    else:
        job.catch_up(request_stream)

    assert replies(job) == ["rows=1 upload=OK http=200", "rows=2 upload=OK http=200"]
