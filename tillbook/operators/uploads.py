"""Validate and parse the export files uploaded to the receiver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import csv_format
from tillbook.schemas import LONG


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Add the rejection ``reason`` (null for a valid file) and the ``export_date`` of its records.

    Each file is validated independently and as a whole, so no shuffle is needed. A valid file with
    no records has a null ``export_date``.
    """
    text, days = F.col("csv_text"), F.col("_days")
    reason = (
        F.when(F.col("_fault").isNotNull(), F.col("_fault"))
        .when(F.exists(days, F.isnull), "value")
        .when(F.size(days) > 1, "several_days")
    )
    # ``explode`` blocks predicate pushdown, so downstream filters do not re-evaluate the regexes.
    return (
        uploads.withColumn(
            "_fault", F.explode(F.array(csv_format.file_validation_error(text)))
        )
        .withColumn(
            "_days",
            F.explode(
                F.array(F.when(F.isnull("_fault"), csv_format.extract_sale_days(text)))
            ),
        )
        .withColumns(
            {"reason": reason, "export_date": F.when(reason.isNull(), F.get(days, 0))}
        )
        .drop("_fault", "_days")
    )


def damaged(validated_uploads: DataFrame) -> DataFrame:
    """Return the files that failed validation."""
    return validated_uploads.filter(F.col("reason").isNotNull()).drop("export_date")


def filter_valid_nonempty(validated_uploads: DataFrame) -> DataFrame:
    """Keep the valid files that contain at least one record."""
    return validated_uploads.filter(F.col("export_date").isNotNull()).drop("reason")


def records(valid_files: DataFrame) -> DataFrame:
    """Parse files into one row per data record: file metadata, ``record_no`` and typed fields."""
    passthrough_cols = [
        column for column in valid_files.columns if column != "csv_text"
    ]
    indexed_records = F.posexplode(csv_format.split_records(F.col("csv_text")))
    return (
        valid_files.select(
            *passthrough_cols, indexed_records.alias("record_no", "_record")
        )
        .filter(F.col("record_no") > 0)
        .withColumn("_fields", csv_format.split_fields(F.col("_record")))
        .select(
            *passthrough_cols,
            F.col("record_no").cast(LONG),
            *csv_format.parse_fields(F.col("_fields"))
        )
    )
