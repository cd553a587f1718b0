"""Reconcile received export files against the source sales data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.operators import sales, uploads, work_lists
from tillbook.operators.settings import can_export, resolve_settings
from tillbook.schemas import EXPORT_COLUMNS, EXPORT_DAY_KEY, MONEY_TOTAL
from tillbook.sources.tables import Source, Tables, open_tables
from tillbook.storage.folders import materialize

_RECORD_KEY = [*EXPORT_DAY_KEY, "record"]


def received_versus_source(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each received file against the export computed from the current source data.

    Both sides are compared as multisets of typed records. Expected records are computed once per
    till and day, regardless of resends. Files classified as ``damaged``, ``empty`` or
    ``no_settings`` are listed but not compared.
    """
    tables = open_tables(spark, source)
    settings = resolve_settings(tables.devices).select(
        "device_id", "vat_rate", "date_column"
    )
    validated_files = materialize(
        uploads.validate_uploads(tables.received_files), "inspected"
    )
    files = validated_files.drop("csv_text").join(settings, "device_id", "left")
    export_days = files.filter(work_lists.is_exportable()).select(
        "export_date", *settings.columns
    )
    expected_counts = materialize(
        _count_source_records(tables, export_days.distinct()), "expected"
    )
    source_totals = expected_counts.groupBy(*EXPORT_DAY_KEY).agg(
        F.sum("n_expected").alias("n_source"),
        money.total(F.expr("record.TOTAL_TTC * n_expected")).alias("source_gross"),
    )
    file_totals = (
        uploads.records(uploads.filter_valid_nonempty(validated_files))
        .groupBy(
            "upload_id", *EXPORT_DAY_KEY, F.struct(*EXPORT_COLUMNS).alias("record")
        )
        .agg(F.count("*").alias("n_copies"))
        .join(expected_counts, _RECORD_KEY, "left")
        .groupBy("upload_id")
        .agg(
            F.sum("n_copies").alias("n_received"),
            F.sum(F.least("n_copies", F.coalesce("n_expected", F.lit(0)))).alias(
                "n_matched"
            ),
            money.total(F.expr("record.TOTAL_TTC * n_copies")).alias("gross"),
        )
    )
    return _classify_files(
        files.join(file_totals, "upload_id", "left").join(
            source_totals, EXPORT_DAY_KEY, "left"
        )
    )


def _count_source_records(tables: Tables, work_list: DataFrame) -> DataFrame:
    """Count occurrences of each distinct export record per till and day as ``n_expected``.

    Empty strings are converted to null to match records parsed from a file.
    """
    days = work_lists.collect_requested_days(work_list)
    tables = tables.covering(days).all_readable()
    tickets = sales.with_cashier(
        work_lists.get_requested_tickets(work_list, days, tables.tickets), tables.users
    )
    return (
        sales.join_prefiltered_lines(tickets, tables.lines)
        .select(*EXPORT_DAY_KEY, *sales.export_columns())
        .replace("", None, ["ART_LIBELLE", "USR_NOM"])
        .groupBy(*EXPORT_DAY_KEY, F.struct(*EXPORT_COLUMNS).alias("record"))
        .agg(F.count("*").alias("n_expected"))
    )


def _classify_files(files: DataFrame) -> DataFrame:
    skip_reason = (
        F.when(F.col("reason").isNotNull(), "damaged")
        .when(F.col("export_date").isNull(), "empty")
        .when(~can_export(), "no_settings")
    )
    n_source = F.zeroifnull("n_source")
    n_matched = F.col("n_matched")
    metrics = {
        "n_source": n_source,
        "n_matched": n_matched,
        "n_missing": n_source - n_matched,
        "n_extra": F.col("n_received") - n_matched,
        "gross_difference": (F.col("gross") - F.zeroifnull("source_gross")).cast(
            MONEY_TOTAL
        ),
    }
    is_equal = metrics["n_missing"] + metrics["n_extra"] == 0
    return files.select(
        "upload_id",
        *EXPORT_DAY_KEY,
        skip_reason.when(is_equal, "equal").otherwise("different").alias("verdict"),
        F.when(F.col("reason").isNull(), F.zeroifnull("n_received")).alias(
            "n_received"
        ),
        *(
            F.when(skip_reason.isNull(), metric).alias(name)
            for name, metric in metrics.items()
        ),
    )
