"""Tests for the byte-level contents and overwrite behavior of daily export files."""

import csv
import io
from datetime import date
from pathlib import Path

import pytest

from tests.awkward_fleet import LABELS, DEVICE_IDS
from tests.support import HEADER, configured, rows_of, tables
from tillbook.plans.export.jobs import export_day_files
from tillbook.plans.export.rows import daily_sales
from tillbook.plans.stores.ticket_changes import changed_days_reexport
from tillbook.plans.uploads.received import upload_ingest
from tillbook.schemas import EXPORT_COLUMNS
from tillbook.sinks import day_files

TICKETS = [
    (1, "2024-01-15 09:05:00", 1, 0),
    (2, "2024-01-15 00:00:00", None, None),
    (3, "2024-01-15 23:59:59", 99, 0),
    (4, "2024-01-15 12:00:00", 2, 2),
    (5, "2024-01-16 00:00:00", 2, 0),
    (6, "2024-01-15 09:05:00", 2, 0),
    (7, "2024-01-15 10:00:00", 1, 0),
    (8, None, 1, 0),
]
LINES = [
    (1, 2, 101, "Thé, menthe", "3", "10.00", 0),
    (1, 1, 102, "Café", "2", "22.00", None),
    (1, 3, 103, "Eau", "1", "0.00", 0),
    (1, 4, 104, "Jus", "1", "15.00", 1),
    (1, 5, 105, "Pain", "1", None, 0),
    (2, 1, 106, "Service", "0", "5.50", 0),
    (3, 1, 107, 'Retour "XL"', "2", "-2.01", 0),
    (4, 1, 102, "Café", "1", "11.00", 0),
    (5, 1, 102, "Café", "1", "11.00", 0),
    (6, 1, 108, "Olives", "0.25", "3.00", 0),
    (6, None, 109, "Sucre", "2", "2.01", 0),
    (8, 1, 102, "Café", "1", "11.00", 0),
    (42, 1, 102, "Café", "1", "11.00", 0),
]
EXPECTED = HEADER + (
    "106,2024-01-15 00:00:00,0:00:00,Service,0.000,,5.50,5.00,0.50,2,\r\n"
    "102,2024-01-15 09:05:00,9:05:00,Café,2.000,11.00,22.00,20.00,2.00,1,amal\r\n"
    '101,2024-01-15 09:05:00,9:05:00,"Thé, menthe",3.000,3.33,10.00,9.09,0.91,1,amal\r\n'
    "109,2024-01-15 09:05:00,9:05:00,Sucre,2.000,1.01,2.01,1.83,0.18,6,sam\r\n"
    "108,2024-01-15 09:05:00,9:05:00,Olives,0.250,12.00,3.00,2.73,0.27,6,sam\r\n"
    '107,2024-01-15 23:59:59,23:59:59,"Retour ""XL""",2.000,-1.01,-2.01,-1.83,-0.18,3,\r\n'
)
TICKET_COLUMNS = "id date_creation user_id is_annule".split()
LINE_COLUMNS = (
    "mvm_caisse_id idx_element article_id libelle quantite mtt_total is_annule".split()
)


def make_single_shop_tables(spark, **extra_tables):
    return tables(
        spark,
        devices=[{}],
        users=[{"id": 1, "login": "amal"}, {"id": 2, "login": "sam"}],
        tickets=[dict(zip(TICKET_COLUMNS, row)) for row in TICKETS],
        lines=[dict(zip(LINE_COLUMNS, row)) for row in LINES],
        **extra_tables,
    )


def get_day_file_path(output_dir: Path, day: int, device_id: str = "a") -> Path:
    return Path(
        day_files.day_file_path(f"{output_dir}/files", device_id, date(2024, 1, day))
    )


def test_day_file_matches_expected_bytes(spark, tmp_path):
    records_df = export_day_files(
        spark, make_single_shop_tables(spark), "2024-01-15", str(tmp_path)
    )

    assert get_day_file_path(tmp_path, 15).read_bytes() == EXPECTED.encode()
    assert rows_of(records_df, "record_no", "record_text") == list(
        enumerate(EXPECTED.splitlines())
    )


def test_rerun_overwrites_only_target_day_even_when_empty(spark, tmp_path):
    output_dir = tmp_path / "an outbox é %20"
    for day in ("2024-01-15", "2024-01-16"):
        export_day_files(spark, make_single_shop_tables(spark), day, str(output_dir))
    written_at = get_day_file_path(output_dir, 15).stat().st_mtime_ns

    export_day_files(spark, tables(spark, devices=[{}]), "2024-01-16", str(output_dir))

    assert get_day_file_path(output_dir, 16).read_bytes() == HEADER.encode()
    assert get_day_file_path(output_dir, 15).stat().st_mtime_ns == written_at
    assert sum(path.is_file() for path in tmp_path.rglob("*")) == 2


def test_device_ids_map_to_unique_paths_within_output_dir(tmp_path):
    paths = [
        get_day_file_path(tmp_path, 15, device_id).resolve() for device_id in DEVICE_IDS
    ]

    assert len({str(path).lower() for path in paths}) == len(DEVICE_IDS)
    assert all(
        path.is_relative_to(tmp_path.resolve() / "files" / "2024-01-15")
        for path in paths
    )
    assert all(len(part.encode()) <= 255 for path in paths for part in path.parts)


def test_large_multi_partition_export_matches_csv_writer(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(day_files, "SPLIT_BYTES", 500_000)
    timestamps = (f"2024-01-15 {n * 7 % 24:02}:00:00.{n % 3}" for n in range(500))
    tickets = [
        {"id": n, "date_creation": timestamp} for n, timestamp in enumerate(timestamps)
    ]
    lines = [
        {"mvm_caisse_id": n % 500, "libelle": LABELS[n % len(LABELS)]}
        for n in range(30_000)
    ]
    source = tables(spark, devices=[{}], tickets=tickets, lines=lines + [{}] * 15_000)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        records_df = export_day_files(spark, source, "2024-01-15", str(tmp_path))

    expected = io.StringIO()
    values = (row[2:] for row in rows_of(daily_sales(spark, source)))
    csv.writer(expected).writerows([EXPORT_COLUMNS, *values])
    record_numbers, record_texts = zip(*rows_of(records_df, "record_no", "record_text"))
    assert get_day_file_path(tmp_path, 15).read_bytes() == expected.getvalue().encode()
    assert "".join(f"{text}\r\n" for text in record_texts) == expected.getvalue()
    assert record_numbers == tuple(range(45_001))


def test_export_and_ingest_round_trip_preserves_rows(spark, tmp_path):
    lines = [
        {"libelle": label, "mtt_total": "-0.004"} for label in LABELS if label != ""
    ]
    source = tables(spark, devices=[{}], tickets=[{}], lines=lines)
    export_day_files(spark, source, "2024-01-15", str(tmp_path))
    text = get_day_file_path(tmp_path, 15).read_bytes().decode()

    ingested_df = upload_ingest(
        spark, tables(spark, uploads=[{"upload_id": 1, "csv_text": text}])
    )

    assert "-0.00" not in text
    assert rows_of(ingested_df, "device_id", "record_no", *EXPORT_COLUMNS) == rows_of(
        daily_sales(spark, source)
    )


def test_unwritable_file_raises_os_error(spark, tmp_path):
    (get_day_file_path(tmp_path, 15) / "in the way").mkdir(parents=True)
    with pytest.raises(OSError, match="no file for a on 2024-01-15"):
        export_day_files(
            spark, make_single_shop_tables(spark), "2024-01-15", str(tmp_path)
        )


def test_ticket_updates_reexport_only_changed_days(spark, tmp_path):
    updates = [
        {
            "update_id": 1,
            "id": 1,
            "date_creation": TICKETS[0][1],
            "date_update": "2024-04-01",
        },
        {"update_id": 2, "id": 5, "date_creation": "2024-01-17 08:00:00"},
    ]
    changed_df = changed_days_reexport(
        spark, make_single_shop_tables(spark, ticket_updates=updates), str(tmp_path)
    )

    assert rows_of(changed_df, "export_date", "rows_before", "rows_after") == [
        (date(2024, 1, 16), 1, 0),
        (date(2024, 1, 17), 0, 1),
    ]
    assert not get_day_file_path(tmp_path, 15).exists()
    assert get_day_file_path(tmp_path, 16).read_bytes() == HEADER.encode()
    assert (
        b"2024-01-17 08:00:00,8:00:00" in get_day_file_path(tmp_path, 17).read_bytes()
    )
