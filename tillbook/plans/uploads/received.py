"""Ingest, diff and validate received export files."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import clock, money
from tillbook.operators import uploads
from tillbook.operators.ordered import with_previous
from tillbook.operators.settings import resolve_settings
from tillbook.schemas import EXPORT_COLUMNS, EXPORT_DAY_KEY
from tillbook.sources.tables import Source, open_tables
from tillbook.storage.folders import materialize, resolve_output_folder
from tillbook.storage.table import publish

# Maximum difference attributable to rounding each amount independently.
TOLERANCE = Decimal("0.01")


def upload_ingest(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Store and return the typed records of all valid files.

    Writes the records to ``uploaded_sales``. Each invalid file is quarantined in full in
    ``damaged_uploads`` with its ``reason``.
    """
    folder = resolve_output_folder(spark, output)
    files = uploads.validate_uploads(open_tables(spark, source).uploads)
    publish(uploads.damaged(files), f"{folder}/damaged_uploads")
    records = uploads.records(uploads.filter_valid_nonempty(files))
    return publish(
        records.select("upload_id", "record_no", "device_id", *EXPORT_COLUMNS),
        f"{folder}/uploaded_sales",
    )


def upload_resend_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Count added, removed and unchanged records between consecutive uploads for a till and day.

    Files are compared as multisets of typed records, so a modified record counts as one removal
    and one addition. Only files for days uploaded more than once are parsed into records.
    """
    raw_uploads = open_tables(spark, source).uploads
    metadata = materialize(
        uploads.filter_valid_nonempty(uploads.validate_uploads(raw_uploads)).drop(
            "csv_text"
        ),
        "uploads",
    )
    minute_bucket = clock.time_bucket(F.col("received_at"), clock.MINUTE)
    resends = (
        with_previous(
            metadata,
            EXPORT_DAY_KEY,
            ["received_at", "upload_id"],
            [minute_bucket],
            ["upload_id"],
        )
        .select(
            "upload_id",
            *EXPORT_DAY_KEY,
            F.col("previous.upload_id").alias("previous_upload_id"),
        )
        .filter(F.col("previous_upload_id").isNotNull())
    )
    upload_pair = F.array(
        F.struct("upload_id", F.lit(1).alias("sign")),
        F.struct(
            F.col("previous_upload_id").alias("upload_id"), F.lit(-1).alias("sign")
        ),
    )
    signed_uploads = resends.select(
        F.col("upload_id").alias("resend_id"), F.inline(upload_pair)
    )
    n_current = F.col("n_now")
    n_previous = F.col("n_before")
    n_unchanged = F.least(n_current, n_previous)
    changes = (
        uploads.records(
            raw_uploads.select("upload_id", "csv_text").join(
                signed_uploads, "upload_id"
            )
        )
        .groupBy("resend_id", *EXPORT_COLUMNS)
        .agg(
            F.count_if(F.col("sign") > 0).alias("n_now"),
            F.count_if(F.col("sign") < 0).alias("n_before"),
        )
        .groupBy(F.col("resend_id").alias("upload_id"))
        .agg(
            F.sum(n_current - n_unchanged).alias("n_added"),
            F.sum(n_previous - n_unchanged).alias("n_removed"),
            F.sum(n_unchanged).alias("n_kept"),
            money.total(F.col("TOTAL_TTC") * (n_current - n_previous)).alias(
                "gross_change"
            ),
        )
    )
    return resends.join(changes, "upload_id")


def upload_amount_check(spark: SparkSession, source: Source) -> DataFrame:
    """Count records per valid file whose net and VAT do not sum to gross or match the till's rate.

    ``implied_rate`` is the VAT rate derived from the file's own totals.
    """
    tables = open_tables(spark, source)
    rates = resolve_settings(tables.devices).select("device_id", "vat_rate")
    gross = F.col("TOTAL_TTC")
    net = F.col("TOTAL_HT")
    vat = F.col("TOTAL_TVA")
    is_complete = gross.isNotNull() & net.isNotNull() & vat.isNotNull()
    gross_pct = F.col("vat_rate") + 100
    is_rate_mismatch = is_complete & (
        F.abs(net * gross_pct - gross * 100) > gross_pct * TOLERANCE
    )
    implied_rate = money.safe_divide(
        money.total(vat, is_complete) * 100, money.total(net, is_complete)
    )
    return (
        uploads.records(
            uploads.filter_valid_nonempty(uploads.validate_uploads(tables.uploads))
        )
        .join(rates, "device_id", "left")
        .groupBy("upload_id", "device_id")
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(~is_complete).alias("n_incomplete"),
            F.count_if(F.abs(net + vat - gross) > TOLERANCE).alias("n_bad_split"),
            F.max("vat_rate").alias("vat_rate"),
            F.when(F.count("vat_rate") > 0, F.count_if(is_rate_mismatch)).alias(
                "n_other_rate"
            ),
            implied_rate.alias("implied_rate"),
        )
    )
