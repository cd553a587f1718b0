"""A content-addressed web archive.

Payloads are deduplicated and keyed by their SHA-256. The raw header bytes of every record are
stored separately with the payload's content address. A join reconstructs the original records.
"""

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tillbook.llm.bulk_writes import sparing_disk
from tillbook.llm.corpus import sanitize_text
from tillbook.llm.warc_files import write_warc_files
from tillbook.operators.joins import join_summary
from tillbook.schemas import STRING, record
from tillbook.storage.folders import materialize, scratch_scope
from tillbook.storage.table import Table

MIN_REVISIT_BYTES = 1000
UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=UTC)
PAGE_FIELD = "WARC-Page-ID"

# Export one address range at a time, so the shuffle holds only that range's payloads.
_EXPORT_PASSES = ("01234567", "89abcdef")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


@dataclass(frozen=True)
class WarcArchive:
    """An archive stored as ``payloads`` and ``heads`` tables in ``folder``. Single-writer only."""

    spark: SparkSession
    folder: str

    @property
    def payloads(self) -> Table:
        schema = record(address=STRING, payload=BinaryType())
        return Table(self.spark, f"{self.folder}/payloads", schema)

    @property
    def heads(self) -> Table:
        return Table(
            self.spark,
            f"{self.folder}/heads",
            record(head=BinaryType(), address=STRING),
        )

    def add_records(self, records: DataFrame) -> None:
        """Store records with ``head`` and ``payload`` columns, e.g. from ``read_warc_files``.

        Null payloads are treated as empty, and rows with a null ``head`` are dropped.
        """
        payload = F.coalesce("payload", F.lit(b"")).alias("payload")
        records = records.select("head", payload).dropna(subset="head")
        self._store(records.select("head", _content_address()), records)

    def add_pages(
        self,
        pages: DataFrame,
        fetched_at: datetime = UNKNOWN_DATE,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
    ) -> None:
        """Store a record for every row of ``page_id``, ``url`` and ``html``.

        Among pages sharing a payload of at least ``min_revisit_bytes``, the rows with the largest
        id become response records and the others revisit records; null ids sort lowest. Smaller
        payloads are always responses. Null HTML is treated as empty, a null URL becomes
        ``about:blank``, and control characters in a URL become ``%20``. Duplicate rows produce
        duplicate records.
        """
        pages = pages.select(
            F.col("page_id").cast("long").alias("page_id"),
            F.regexp_replace(sanitize_text("url"), r"[\x00-\x20\x7f]", "%20").alias(
                "url"
            ),
            sanitize_text("html").cast("binary").alias("payload"),
        ).replace("", "about:blank", "url")
        page = F.struct("page_id", "url").alias("page")
        metadata_columns = (
            page,
            _content_address(),
            F.sha1("payload").alias("sha1"),
            F.length("payload").alias("size"),
        )
        with scratch_scope(self.spark):
            digests = materialize(pages.select(*metadata_columns), "digests")
            originals = digests.groupBy("address").agg(F.max("page").alias("original"))
            is_original = F.col("page.page_id").eqNullSafe(F.col("original.page_id"))
            is_revisit = (F.col("size") >= min_revisit_bytes) & ~is_original
            headers = join_summary(digests, originals, ["address"]).select(
                _build_page_header(is_revisit, fetched_at).alias("head"),
                F.when(~is_revisit, F.col("address")).alias("address"),
            )
            self._store(headers, pages)

    def records(self, hex_prefixes: str = "".join(_EXPORT_PASSES)) -> DataFrame:
        """Return the ``head`` and ``payload`` of every record, as originally added.

        ``hex_prefixes`` is a contiguous range of hex digits that filters addresses by their first
        digit; records without a stored payload fall under 0. Reading fails if a payload is missing
        or its digest no longer matches its content address.
        """
        headers = self.heads.read()
        address = F.col("address")
        header_only = headers.filter(
            address.isNull() & F.lit("0" in hex_prefixes)
        ).select("head", F.lit(b""))
        integrity_error = F.raise_error(
            F.concat(F.lit("missing or damaged payload "), address)
        )
        verified = F.when(_content_address() == address, F.col("payload")).otherwise(
            integrity_error
        )
        return (
            headers.filter(address.between(hex_prefixes[0], f"{hex_prefixes[-1]}z"))
            .join(self.payloads.read(), "address", "left")
            .select("head", verified.alias("payload"))
            .union(header_only)
        )

    def export(self, folder: str) -> DataFrame:
        """Write all records as WARC files into a new folder and return the file metadata."""
        with sparing_disk(self.spark):
            files = [
                write_warc_files(self.records(prefixes), folder, prefixes)
                for prefixes in _EXPORT_PASSES
            ]
        return reduce(DataFrame.union, files)

    def _store(self, headers: DataFrame, payloads: DataFrame) -> None:
        """Append new payloads before headers, so an interrupted write leaves no orphaned header."""
        new_payloads = (
            payloads.select(_content_address(), "payload")
            .dropDuplicates(["address"])
            .join(self.payloads.read(), "address", "left_anti")
        )
        with sparing_disk(self.spark):
            self.payloads.append(new_payloads)
            self.heads.append(headers)


def warc_field(name: str) -> Column:
    """Extract a WARC header field from a record's ``head``, or null if it is missing or empty."""
    header = F.substring_index(F.col("head").cast("string"), "\r\n\r\n", 1)
    return F.nullif(
        F.regexp_extract(header, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def page_index(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit record, with the size and SHA-1 of the full payload.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` (the page that a revisit duplicates) and ``url``. If a revisit's response is not
    in ``records``, its size, digest and ``refers_to`` are null.
    """
    metadata = materialize(
        records.select(
            warc_field(PAGE_FIELD).try_cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
            warc_field("WARC-Type").alias("record_type"),
            warc_field("WARC-Target-URI").alias("url"),
            F.coalesce(
                warc_field("WARC-Refers-To"), warc_field("WARC-Record-ID")
            ).alias("holder"),
        ),
        "page-index",
    )
    payload_columns = ["payload_bytes", "payload_digest"]
    responses = metadata.filter("record_type = 'response'")
    originals = responses.select(
        "holder", F.col("page_id").alias("refers_to"), *payload_columns
    )
    revisits = metadata.filter("record_type = 'revisit'").drop(*payload_columns)
    resolved = join_summary(
        revisits, originals.dropDuplicates(["holder"]), ["holder"], "left"
    )
    return resolved.unionByName(responses, allowMissingColumns=True).select(
        "page_id", *payload_columns, "record_type", "refers_to", "url"
    )


def _content_address() -> Column:
    return F.sha2("payload", 256).alias("address")


def _build_page_header(is_revisit: Column, fetched_at: datetime) -> Column:
    http_header = F.format_string(_HTTP_HEADER, "size")
    date = F.lit(fetched_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page"),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("page.url"),
        PAGE_FIELD: F.col("page.page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_header).cast(
        "binary"
    )


def _record_id(page_column: str) -> Column:
    """Derive a deterministic UUID from the page and its payload, so output is reproducible."""
    digest = F.sha1(
        F.concat_ws(
            " ", F.col(page_column)["page_id"], F.col(page_column)["url"], "address"
        )
    )
    uuid_pattern = r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")
