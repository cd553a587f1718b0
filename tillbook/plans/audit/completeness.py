"""Completeness audits that account for every source row."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions import labels, money
from tillbook.operators import sales
from tillbook.operators.numbering import find_tickets_after_gaps, out_of_sequence
from tillbook.operators.ordered import as_of_join, integer_slices
from tillbook.schemas import AMOUNT_TOTAL, CASHIER_KEY, LONG, TICKET_KEY
from tillbook.sources.tables import Source, open_tables
from tillbook.storage.folders import materialize, resolve_output_folder
from tillbook.storage.table import publish

EXPORTED = "exported"


def dropped_line_audit(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Summarize each till's lines by export status: exported, or the first matching drop reason.

    Writes the dropped lines to ``dropped_lines``, with the reason in ``fate``. Exported totals are
    derived by subtraction, which avoids joining the two large tables a second time.
    """
    tables = open_tables(spark, source)
    path = f"{resolve_output_folder(spark, output)}/dropped_lines"
    dropped_lines = publish(_get_dropped_lines(tables.tickets, tables.lines), path)

    def to_signed_entries(lines: DataFrame, status: Column, sign: int) -> DataFrame:
        return lines.select(
            "device_id",
            status.alias("fate"),
            F.lit(sign).alias("n_lines"),
            (F.col("mtt_total") * sign).alias("amount"),
        )

    till_line_count = F.sum("n_lines").over(Window.partitionBy("device_id"))
    return (
        to_signed_entries(tables.lines, F.lit(EXPORTED), 1)
        .unionByName(to_signed_entries(dropped_lines, F.lit(EXPORTED), -1))
        .unionByName(to_signed_entries(dropped_lines, F.col("fate"), 1))
        .groupBy("device_id", "fate")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            money.total("amount", kind=AMOUNT_TOTAL).alias("amount"),
        )
        .filter(F.col("n_lines") > 0)
        .withColumn("line_share", money.safe_divide(F.col("n_lines"), till_line_count))
    )


def _get_dropped_lines(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    ticket_flags = tickets.select(
        "device_id",
        F.col("id").alias("mvm_caisse_id"),
        F.col("date_creation").isNotNull().alias("ticket_dated"),
        sales.is_live().alias("ticket_live"),
    )
    drop_reason = (
        F.when(F.col("ticket_dated").isNull(), "orphan")
        .when(~F.col("ticket_dated"), "undated")
        .when(~F.col("ticket_live"), "ticket_cancelled")
        .when(~sales.is_live(), "line_cancelled")
        .when(F.col("mtt_total").isNull(), "no_amount")
        .when(F.col("mtt_total") == 0, "zero_amount")
    )
    return (
        lines.join(ticket_flags, ["device_id", "mvm_caisse_id"], "left")
        .select(*lines.columns, drop_reason.alias("fate"))
        .filter(F.col("fate").isNotNull())
    )


def source_quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count each till's tickets and lines by data quality issue, including cancelled rows."""
    tables = open_tables(spark, source)
    tickets = sales.with_ticket_id(tables.tickets)
    created_at = F.col("date_creation")
    n_lines = F.col("n_lines")
    known_cashiers = tables.users.selectExpr(
        "device_id", "id AS user_id", "true AS known"
    )
    ticket_issues = tickets.join(known_cashiers, CASHIER_KEY, "left").select(
        *TICKET_KEY,
        created_at.isNull().alias("undated"),
        (F.col("date_update") < created_at).alias("updated_before_created"),
        (F.col("user_id").isNotNull() & F.col("known").isNull()).alias(
            "unknown_cashier"
        ),
    )
    is_orphan = F.col("undated").isNull()
    line_issue_columns = [
        "repeated_lines",
        "unlabelled_lines",
        "no_quantity_lines",
        "position_clashes",
    ]
    till_counts = (
        ticket_issues.join(_count_line_issues(tables.lines), TICKET_KEY, "full")
        .groupBy("device_id")
        .agg(
            F.count_if(~is_orphan).alias("n_tickets"),
            F.count_if("undated").alias("undated"),
            F.count_if("updated_before_created").alias("updated_before_created"),
            F.count_if("unknown_cashier").alias("unknown_cashier"),
            F.count_if(n_lines.isNull()).alias("without_lines"),
            money.total(n_lines, kind=LONG).alias("n_lines"),
            money.total(n_lines, is_orphan, LONG).alias("orphan_lines"),
            *(
                money.total(issue, kind=LONG).alias(issue)
                for issue in line_issue_columns
            ),
        )
    )
    backdated_counts = (
        out_of_sequence(tickets.select(*TICKET_KEY, created_at))
        .groupBy("device_id")
        .count()
    )
    return till_counts.join(backdated_counts, "device_id", "left").select(
        "device_id",
        "n_tickets",
        "undated",
        "updated_before_created",
        F.coalesce("count", F.lit(0)).alias("out_of_sequence"),
        "unknown_cashier",
        "without_lines",
        "n_lines",
        "orphan_lines",
        *line_issue_columns,
    )


def _count_line_issues(lines: DataFrame) -> DataFrame:
    """Count line issues per ticket, aggregating in stages to avoid shuffling every duplicate row."""
    keyed_lines = sales.with_line_ticket_id(lines)
    row_count = F.col("count")
    has_no_quantity = F.col("quantite").isNull() | (F.col("quantite") == 0)
    has_position = F.col("ticket_id").isNotNull() & F.col("idx_element").isNotNull()
    return (
        keyed_lines.groupBy(*keyed_lines.columns)
        .count()
        .groupBy(*TICKET_KEY, "idx_element")
        .agg(
            F.count("*").alias("n_different"),
            F.sum(row_count).alias("n_lines"),
            F.sum(F.when(labels.is_blank(F.col("libelle")), row_count)).alias(
                "unlabelled"
            ),
            F.sum(F.when(has_no_quantity, row_count)).alias("no_quantity"),
        )
        .groupBy(*TICKET_KEY)
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.sum(F.col("n_lines") - F.col("n_different")).alias("repeated_lines"),
            F.sum("unlabelled").alias("unlabelled_lines"),
            F.sum("no_quantity").alias("no_quantity_lines"),
            F.count_if(has_position & (F.col("n_different") > 1)).alias(
                "position_clashes"
            ),
        )
    )


def ticket_number_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find gaps in each till's ticket numbers, with totals for the orphan lines in each gap.

    Each gap is a single row regardless of its size; missing numbers are never enumerated.
    """
    tables = open_tables(spark, source)
    tickets = sales.with_ticket_id(tables.tickets)
    ticket_id = F.col("ticket_id")
    gaps = find_tickets_after_gaps(tickets.select(*TICKET_KEY, "date_creation")).select(
        "device_id",
        (F.col("previous.ticket_id") + 1).alias("first_missing"),
        (ticket_id - 1).alias("last_missing"),
        F.try_subtract(ticket_id - 1, F.col("previous.ticket_id")).alias("n_missing"),
        F.col("previous.date_creation").alias("before_ts"),
        F.col("date_creation").alias("after_ts"),
    )
    orphans = (
        sales.with_line_ticket_id(tables.lines)
        .filter(ticket_id.isNotNull())
        .groupBy(*TICKET_KEY)
        .agg(F.count("*").alias("n_lines"), F.sum("mtt_total").alias("amount"))
        .join(tickets, TICKET_KEY, "left_anti")
    )
    gaps = materialize(gaps, "gaps")
    orphans = materialize(orphans, "orphans")
    gap_starts = gaps.select(
        "device_id", F.col("first_missing").alias("ticket_id"), "last_missing"
    )
    orphans_per_gap = (
        as_of_join(
            orphans, gap_starts, ["device_id"], "ticket_id", integer_slices(ticket_id)
        )
        .filter(ticket_id <= F.col("match.last_missing"))
        .groupBy("device_id", F.col("match.ticket_id").alias("first_missing"))
        .agg(F.sum("n_lines").alias("n_lines"), F.sum("amount").alias("amount"))
    )
    return gaps.join(orphans_per_gap, ["device_id", "first_missing"], "left").select(
        *gaps.columns,
        F.coalesce("n_lines", F.lit(0)).alias("n_orphan_lines"),
        F.coalesce("amount", F.lit(0)).cast(AMOUNT_TOTAL).alias("orphan_amount"),
    )
