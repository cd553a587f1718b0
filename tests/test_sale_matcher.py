"""Tests for SaleMatcher's per-batch read cost and handling of edge-case rows."""

from pyspark.sql import DataFrameWriter

from tests.support import with_row_counter, make_dataframe, rows_of
from tillbook.streaming.revenue import SaleMatcher, union_tickets_and_lines


def make_batch(spark, tickets=(), lines=()):
    return union_tickets_and_lines(
        make_dataframe(spark, "tickets", tickets), make_dataframe(spark, "lines", lines)
    )


def test_batch_is_scanned_once_per_join_side(spark, tmp_path):
    batch_df, rows_read = with_row_counter(
        make_batch(spark, [{}], [{}, {"mvm_caisse_id": 5000}])
    )
    job = SaleMatcher(spark, str(tmp_path))

    job.apply(batch_df, 1)

    assert rows_read.value == 2 * 3
    assert rows_of(job.result(), "ticket_id") == [(1,)]


def test_clears_pending_lines_without_rescanning(spark, tmp_path, monkeypatch):
    job = SaleMatcher(spark, str(tmp_path))
    job.apply(make_batch(spark, lines=[{}]), 1)
    scanned_files = []
    original_write = DataFrameWriter.parquet

    def record_input_files(writer, path, **options):
        if "/waiting/" in path:
            scanned_files.append(writer._df.inputFiles())
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_input_files)
    job.apply(make_batch(spark, tickets=[{}]), 2)

    assert scanned_files == [[]]
    assert rows_of(job.waiting.read()) == []


def test_matches_batch_join_with_nulls_duplicates_and_empty_batches(spark, tmp_path):
    def make_lines(*ticket_ids):
        return [{"mvm_caisse_id": ticket_id} for ticket_id in ticket_ids]

    non_sale_lines = [{"mvm_caisse_id": None}, {"mtt_total": None}, {"is_annule": 1}]
    undated_ticket = {"id": 3000, "date_creation": None}
    batches = [
        (
            [{"id": 7000}, {"id": None}],
            [*make_lines(1, 1, 3000, 5000), {"device_id": None}],
        ),
        ([], []),
        ([], [*non_sale_lines, *make_lines(7000)]),
        ([{}, {}, undated_ticket, {"device_id": None}], []),
    ]
    job = SaleMatcher(spark, str(tmp_path))
    for version, batch in enumerate(batches, 1):
        job.apply(make_batch(spark, *batch), version)
    job.apply(make_batch(spark, *batches[-1]), len(batches))

    assert rows_of(job.result(), "ticket_id") == [(1,)] * 4 + [(7000,)]
    assert rows_of(job.waiting.read(), "device_id", "ticket_id") == [
        (None, 1),
        ("a", 5000),
    ]
