import gzip
import hashlib
import re
from collections import Counter
from datetime import UTC, datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.support import with_conflicting_columns
from tillbook.llm import queries
from tillbook.llm.corpus import read_corpus
from tillbook.llm.warc import WarcArchive, page_index
from tillbook.llm.warc_files import RECORD_END, list_warc_files, read_warc_files
from tillbook.sql import build_reference_sql

PAGES_SCHEMA = "page_id long, url string, html string"
LARGE = "é" * 500
JUST_SMALL = "x" * 999
TIED = "<p>tied</p>" * 100
# Synthetic edge cases: a page that embeds a WARC record, and a URL that attempts header injection.
EMBEDDED_WARC_HEADER = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n"
)
ROWS = [
    (1, "http://a.example/", LARGE, "revisit", 3),
    (2, "http://b.example/\r\nWARC-Type: response", LARGE, "revisit", 3),
    (3, "http://c.example/é", LARGE, "response", None),
    (None, None, LARGE, "revisit", 3),
    (4, "http://d.example/", JUST_SMALL, "response", None),
    (5, "http://d.example/", JUST_SMALL, "response", None),
    (6, None, None, "response", None),
    (7, "", "", "response", None),
    (8, "http://e.example/", EMBEDDED_WARC_HEADER, "response", None),
    (9, "http://f.example/", TIED, "revisit", 10),
    (10, "http://f.example/", TIED, "response", None),
    (10, "http://f.example/", TIED, "response", None),
    (11, "http://g.example/", "long " * 1_000_000, "response", None),
]


def make_external_record(
    record_type: bytes, content_type: bytes, block: bytes
) -> bytes:
    header_template = (
        b"warc-type:  %s\r\nX-Odd: \xff\r\nContent-Type: %s\r\ncontent-length: %d"
    )
    return (
        b"WARC/1.0\r\n"
        + header_template % (record_type, content_type, len(block))
        + b"\r\n\r\n"
        + block
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive = WarcArchive(spark, str(tmp_path_factory.mktemp("archive")))
    pages_df = spark.createDataFrame([row[:3] for row in ROWS], PAGES_SCHEMA).coalesce(
        2
    )
    archive.add_pages(
        with_conflicting_columns(pages_df), datetime(2024, 5, 6, tzinfo=UTC)
    )
    return archive


def test_edge_case_pages_round_trip_through_valid_warc_files(spark, archive, tmp_path):
    archive.export(str(tmp_path))
    index_df = page_index(read_warc_files(list_warc_files(spark, str(tmp_path))))

    expected = []
    for page_id, _, html, record_type, refers_to in ROWS:
        payload = (html or "").encode()
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                record_type,
                refers_to,
            )
        )
    assert Counter(map(tuple, index_df.drop("url").collect())) == Counter(expected)

    remaining = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir()
    )
    n_records = 0
    while remaining:
        header, _, remaining = remaining.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        length = int(fields["Content-Length"])
        assert header.startswith(b"WARC/1.1\r\n") and remaining[length:].startswith(
            RECORD_END
        )
        assert re.fullmatch(r"<urn:uuid:[0-9a-f-]{36}>", fields["WARC-Record-ID"])
        assert (
            fields["WARC-Date"] == "2024-05-06T00:00:00Z" and fields["WARC-Target-URI"]
        )
        remaining = remaining[length + len(RECORD_END) :]
        n_records = n_records + 1
    assert n_records == len(ROWS)


def test_payloads_are_deduplicated_by_digest(archive):
    payloads = {(row[2] or "").encode() for row in ROWS}
    stored = sorted(map(tuple, archive.payloads.read().collect()))
    assert stored == sorted(
        (hashlib.sha256(payload).hexdigest(), payload) for payload in payloads
    )


def test_external_records_are_reconstructed_byte_for_byte(spark, tmp_path):
    records = [
        make_external_record(
            b"warcinfo", b"application/warc-fields", b"software: none\r\n"
        ),
        make_external_record(
            b"response", b"application/http", b"HTTP/1.0 200 OK\nA: 1\n\n\x00\xfe"
        ),
        make_external_record(
            b"response", b"application/http", b"HTTP/1.1 404 No\r\n\r\n\x00\xfe"
        ),
        make_external_record(
            b"request", b"application/http", b"GET / HTTP/1.1\r\nCut: off"
        ),
    ]
    (input_dir := tmp_path / "in put+").mkdir()
    (input_dir / "crawl.warc").write_bytes(
        b"".join(record + RECORD_END for record in records)
    )
    archive = WarcArchive(spark, str(tmp_path / "archive"))
    for _ in range(2):
        archive.add_records(read_warc_files(list_warc_files(spark, str(input_dir))))

    reconstructed = [
        header + payload for header, payload in archive.records().collect()
    ]
    assert sorted(reconstructed) == sorted(records * 2)
    assert archive.payloads.read().count() == 3

    # Simulate data corruption.
    archive.payloads.replace(
        archive.payloads.read().withColumn("payload", F.lit(b"changed"))
    )
    with pytest.raises(Exception, match="damaged payload"):
        archive.records().collect()
    (input_dir / "crawl.warc").write_bytes(records[0][:-3])
    with pytest.raises(Exception, match="does not end where it says"):
        read_warc_files(list_warc_files(spark, str(input_dir))).collect()


def test_empty_input_exports_no_records(spark, tmp_path):
    archive = WarcArchive(spark, str(tmp_path / "archive"))
    archive.add_pages(spark.createDataFrame([], PAGES_SCHEMA))
    assert (
        page_index(read_warc_files(archive.export(str(tmp_path / "files")))).collect()
        == []
    )


def test_page_index_with_duplicates_matches_reference_sql(spark, corpus, tmp_path):
    pages_df = read_corpus(spark, corpus, "pages")
    pages_df = pages_df.union(pages_df.withColumn("page_id", -1 - F.col("page_id")))
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    connection = duckdb.connect()
    connection.register("pages", pages_df.toArrow())
    actual = queries.archived_pages(spark, str(tmp_path)).collect()
    expected = connection.sql(build_reference_sql("archived_pages")).fetchall()
    assert Counter(map(tuple, actual)) == Counter(expected)
