"""Tests for the output and idempotency of jobs that maintain tables."""

import random

import pytest
from pyspark.sql import functions as F

from tests.awkward_fleet import generate_edge_case_tables
from tests.support import (
    HEADER,
    to_multiset,
    run_reference_sql,
    make_dataframe,
    rows_of,
    tables,
    write_tables,
)
from tillbook.parameters import Period
from tillbook.plans.audit.completeness import dropped_line_audit
from tillbook.plans.export.rows import sales_history_table
from tillbook.plans.export.steps import csv_export
from tillbook.plans.stores.ledger import DeliveryLedger
from tillbook.plans.stores.ticket_changes import TicketStore, ticket_updates_merge
from tillbook.plans.uploads.received import upload_ingest
from tillbook.sources.snapshot import Snapshot
from tillbook.sources.tables import Tables
from tillbook.storage.table import Table, read_table

ROWS = generate_edge_case_tables(seed=11)


@pytest.fixture(scope="module")
def awkward(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **ROWS)


def test_failed_load_leaves_previous_snapshot_intact(spark, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path))
    snapshot.load(tables(spark, tickets=[{}], lines=[{}]))
    new_source = tables(spark, tickets=[{"id": 2}], lines=[{"mvm_caisse_id": 2}])
    failing_df = new_source.lines.withColumn(
        "libelle", F.raise_error("power cut").cast("string")
    )

    with pytest.raises(Exception, match="power cut"):
        snapshot.load(new_source.using(lines=failing_df))
    assert rows_of(snapshot.read("tickets"), "id") == [(1,)]
    assert snapshot.superseded() == []

    snapshot.load(new_source)
    assert rows_of(snapshot.read("tickets"), "id") == rows_of(
        snapshot.read("lines"), "mvm_caisse_id"
    )


def test_ticket_merge_is_order_independent_and_idempotent(spark, awkward, tmp_path):
    updates = random.Random(3).sample(
        ROWS["ticket_updates"], len(ROWS["ticket_updates"])
    )
    store = TicketStore(spark, str(tmp_path))
    for part in (0, 1, 2, 0):
        store.start_from(Tables(spark, awkward).tickets)
        store.merge(make_dataframe(spark, "ticket_updates", updates[part::3]))

    assert to_multiset(rows_of(store.table.read())) == to_multiset(
        run_reference_sql(awkward, "ticket_updates_merge")
    )


def test_merge_rerun_includes_new_tickets(spark, tmp_path):
    updates = [{"update_id": 7, "id": 3, "user_id": 9}]
    ticket_updates_merge(
        spark, tables(spark, tickets=[{}], ticket_updates=updates), str(tmp_path)
    )
    tickets = [{"user_id": 2}, {"id": 2}, {"id": 3}, {"id": 4}]
    new_source = tables(
        spark, tickets=tickets, ticket_updates=[{"update_id": 8, "id": 4}]
    )

    merged_df = ticket_updates_merge(spark, new_source, str(tmp_path))

    assert rows_of(merged_df, "id", "user_id", "update_id", "origin") == [
        (1, 2, None, "kept"),
        (2, 1, None, "kept"),
        (3, 9, 7, "updated"),
        (4, 1, 8, "updated"),
    ]


def test_rerun_completes_interrupted_ledger_merge(
    spark, awkward, tmp_path, monkeypatch
):
    ledger = DeliveryLedger(spark, str(tmp_path))
    runs = ROWS["runs"]
    first_df = make_dataframe(spark, "runs", runs[:700])
    second_df = make_dataframe(spark, "runs", runs[500:])
    ledger.merge(first_df)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Table, "upsert")
        ledger.merge(second_df)

    ledger.merge(second_df)
    ledger.merge(first_df)

    assert to_multiset(rows_of(ledger.days.read())) == to_multiset(
        run_reference_sql(awkward, "delivery_ledger_upsert")
    )


def test_history_is_partitioned_by_day_and_reports_skipped_tills(spark, tmp_path):
    rows = [{"device_id": device_id} for device_id in ("a", "typo", "stranger")]
    devices = [{}, {"device_id": "typo", "tva": "5,5"}]
    old_source = tables(
        spark, devices=devices, tickets=[{"date_creation": "2024-01-02"}], lines=rows
    )
    sales_history_table(spark, old_source, str(tmp_path))

    new_source = tables(spark, devices=devices, tickets=rows, lines=rows)
    history_df = sales_history_table(spark, new_source, str(tmp_path))

    assert rows_of(history_df, "device_id", "row_no") == [("a", 1)]
    assert all("export_date=2024-01-15" in file for file in history_df.inputFiles())
    assert rows_of(read_table(spark, f"{tmp_path}/skipped_tills")) == [
        ("stranger", "unregistered"),
        ("typo", "tva"),
    ]


def test_quarantines_every_dropped_line_with_reason(spark, awkward, tmp_path):
    dropped_line_audit(spark, awkward, str(tmp_path))

    expected = to_multiset(
        row for row in run_reference_sql(awkward, "line_fates") if row[-1] != "exported"
    )
    assert (
        to_multiset(rows_of(read_table(spark, f"{tmp_path}/dropped_lines"))) == expected
    )


def test_quarantines_entire_corrupt_upload_with_reason(spark, tmp_path):
    # Synthetic test files, intentionally corrupted.
    record = "1,2024-01-15 10:00:00,,,,,,,,,\r\n"
    cases = [
        (None, HEADER),
        (None, HEADER + record * 2),
        ("empty", None),
        ("header", record),
        ("malformed", HEADER + record + '1,"cut'),
        ("field_count", HEADER + record + "1,2\r\n"),
        ("value", HEADER + record + record.replace("1,", "one,")),
        ("value", HEADER + record.replace("01-15", "02-30")),
        ("several_days", HEADER + record + record.replace("01-15", "01-16")),
    ]
    uploads = [{"upload_id": n, "csv_text": text} for n, (_, text) in enumerate(cases)]
    for _ in range(2):
        parsed_df = upload_ingest(spark, tables(spark, uploads=uploads), str(tmp_path))

    corrupt_df = read_table(spark, f"{tmp_path}/damaged_uploads")
    assert rows_of(parsed_df, "upload_id", "record_no") == [(1, 1), (1, 2)]
    assert [
        row[1:] for row in rows_of(corrupt_df, "upload_id", "reason", "csv_text")
    ] == cases[2:]
