"""Build valid sale lines and their totals from tickets, lines and cashiers.

A line is *valid* if it has a nonzero amount, its ticket exists and has a date, and neither is
cancelled. Lines have no primary key, so they are not deduplicated.

Tickets and lines are joined on till and ticket ID, which distributes even the largest till evenly
across partitions. Spark's adaptive query execution handles skew from a single very large ticket.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import clock, money
from tillbook.operators.ordered import with_row_number
from tillbook.parameters import (
    DEFAULT_DATE_COLUMN,
    DEFAULT_VAT_RATE,
    TimestampLike,
    Period,
    RateLike,
    as_date_column,
)
from tillbook.schemas import CASHIER_KEY, LONG, MONEY_TOTAL, SALE_DAY_KEY, TICKET_KEY
from tillbook.storage.folders import materialize

# Break ties on line position by content, so that reruns produce byte-identical output.
LINE_ORDER = ["idx_element", "article_id", "mtt_total", "quantite", "libelle"]
EXPORT_ORDER = ["sold_at", "ticket_id", *LINE_ORDER]

# Maximum number of 64-bit words in the bitmap that ``prefilter_lines`` broadcasts.
BITMAP_WORDS = 2**21


def is_live() -> Column:
    """Return a not-cancelled predicate that can be pushed down to file scans."""
    return F.col("is_annule").isNull() | (F.col("is_annule") == 0)


def filter_not_cancelled(df: DataFrame) -> DataFrame:
    """Return the tickets or lines that are not cancelled."""
    return df.filter(is_live())


def filter_nonzero_amount(lines: DataFrame) -> DataFrame:
    """Return lines whose unrounded amount is neither null nor 0, including refunds."""
    return lines.filter(F.col("mtt_total") != 0)


def filter_by_period(
    tickets: DataFrame, period: Period, date_column: str = DEFAULT_DATE_COLUMN
) -> DataFrame:
    """Return tickets within the period, midnight to midnight. Null dates are excluded."""
    return tickets.filter(clock.is_in_days(F.col(as_date_column(date_column)), period))


def filter_created_as_of(tickets: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Return tickets created at or before ``as_of``, or with a null creation time."""
    created_at = F.col("date_creation")
    return tickets.filter(
        created_at.isNull() | (created_at <= clock.timestamp_literal(as_of))
    )


def with_ticket_id(tickets: DataFrame) -> DataFrame:
    """Rename the tickets' ``id`` column to ``ticket_id``."""
    return tickets.withColumnRenamed("id", "ticket_id")


def with_line_ticket_id(lines: DataFrame) -> DataFrame:
    """Rename the lines' foreign key ``mvm_caisse_id`` to ``ticket_id``."""
    return lines.withColumnRenamed("mvm_caisse_id", "ticket_id")


def get_sale_tickets(
    tickets: DataFrame, date_column: str = DEFAULT_DATE_COLUMN
) -> DataFrame:
    """Return the ticket key, ``user_id`` and ``sold_at`` of dated, non-cancelled tickets."""
    sold_at = F.col(as_date_column(date_column))
    dated_tickets = with_ticket_id(filter_not_cancelled(tickets)).filter(
        sold_at.isNotNull()
    )
    return dated_tickets.select(*TICKET_KEY, "user_id", sold_at.alias("sold_at"))


def get_sale_tickets_by_settings(
    tickets: DataFrame, settings: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return sale tickets for the tills in ``settings``, using each till's ``date_column``.

    Other ``settings`` columns are passed through. A null date never falls back to the other date.
    With ``how="left"``, tills missing from ``settings`` are kept and use ``date_creation``.
    """
    use_update_date = F.col("date_column") == "date_update"
    sold_at = F.when(use_update_date, F.col("date_update")).otherwise(
        F.col("date_creation")
    )
    passthrough_columns = [
        name for name in settings.columns if name not in ("device_id", "date_column")
    ]
    return (
        with_ticket_id(filter_not_cancelled(tickets))
        .join(settings, "device_id", how)
        .select(*TICKET_KEY, "user_id", sold_at.alias("sold_at"), *passthrough_columns)
        .filter(F.col("sold_at").isNotNull())
    )


def get_sale_lines(lines: DataFrame) -> DataFrame:
    """Return non-cancelled lines with a nonzero amount and a non-null ``ticket_id`` join key."""
    return (
        with_line_ticket_id(filter_nonzero_amount(filter_not_cancelled(lines)))
        .filter(F.col("ticket_id").isNotNull())
        .drop("is_annule")
    )


def join_lines(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Join sale tickets to their lines, returning one row per valid line."""
    return get_sale_lines(lines).join(tickets, TICKET_KEY)


def join_prefiltered_lines(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Run ``join_lines`` with a prefilter, for tickets from any subset of days, contiguous or not.

    Lines have no date column, so one full scan is needed. The prefilter drops most unmatched
    lines before the shuffle.
    """
    tickets = materialize(tickets, "tickets")
    return join_lines(tickets, prefilter_lines(tickets, lines))


def prefilter_lines(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Filter lines during the scan using a broadcast bitmap of the ticket keys.

    Each ticket sets one bit in a bounded-size bitmap, where a till's consecutive IDs share a word.
    There are no false negatives, but hash collisions cause false positives, so an exact join
    must follow.
    """
    word_index, bit_mask = _ticket_bitmap_position("ticket_id")
    bitmap = tickets.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    word_index, bit_mask = _ticket_bitmap_position("mvm_caisse_id")
    is_bit_set = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) != 0
    )
    return lines.join(F.broadcast(bitmap), is_bit_set, "semi")


def _ticket_bitmap_position(number: str) -> tuple[Column, Column]:
    word_index = F.pmod(
        F.xxhash64("device_id", F.shiftright(F.col(number).cast(LONG), 6)), BITMAP_WORDS
    )
    return word_index, F.expr(f"shiftleft(1L, int({number} & 63))")


def with_export_row_number(lines: DataFrame) -> DataFrame:
    """Add ``row_no``, the row number in export order within each ``export_date`` and till."""
    return with_row_number(lines, ["export_date", "device_id"], EXPORT_ORDER, "row_no")


def with_cashier(df: DataFrame, users: DataFrame) -> DataFrame:
    """Add the cashier's ``login``, or null if ``user_id`` is null or has no match for the till."""
    logins = users.select("device_id", F.col("id").alias("user_id"), "login")
    return df.join(logins, CASHIER_KEY, "left")


def valid_lines(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Return every valid line with its ticket's ``user_id`` and creation time as ``sold_at``."""
    return join_lines(get_sale_tickets(tickets), lines)


def article_lines(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Materialize a narrow projection of the ``valid_lines`` with an ``article_id``, for reuse."""
    article_sales = valid_lines(tickets, lines.filter(F.col("article_id").isNotNull()))
    projected = article_sales.select(
        *TICKET_KEY, "sold_at", "article_id", "quantite", "mtt_total"
    )
    return materialize(projected, "article-lines")


def get_priced_lines(lines: DataFrame) -> DataFrame:
    """Filter to lines with a positive amount and quantity, and add ``unit_price``."""
    amount = F.col("mtt_total")
    quantity = F.col("quantite")
    positive_lines = lines.filter((amount > 0) & (quantity > 0))
    return positive_lines.withColumn("unit_price", money.unit_price(amount, quantity))


def with_vat_split(lines: DataFrame, rate: Column) -> DataFrame:
    """Add each line's ``gross``, ``net`` and ``vat``."""
    amount = F.col("mtt_total")
    return lines.withColumns(
        {
            "gross": money.gross_amount(amount),
            "net": money.net_amount(amount, rate),
            "vat": money.vat_amount(amount, rate),
        }
    )


@cache
def export_columns() -> tuple[Column, ...]:
    """Return the export column expressions for valid lines with ``login`` and ``vat_rate``."""
    amount = F.col("mtt_total")
    rate = F.col("vat_rate")
    sold_at = F.col("sold_at")
    return (
        F.col("article_id").alias("ART_ID"),
        sold_at.alias("VTE_DATE_HEURE"),
        clock.format_time_of_day(sold_at).alias("VTE_HEURE"),
        F.col("libelle").alias("ART_LIBELLE"),
        F.col("quantite").alias("VTE_QUANTITE"),
        money.unit_price(amount, F.col("quantite")).alias("VTE_PRIX_DE_VENTE"),
        money.gross_amount(amount).alias("TOTAL_TTC"),
        money.net_amount(amount, rate).alias("TOTAL_HT"),
        money.vat_amount(amount, rate).alias("TOTAL_TVA"),
        F.col("ticket_id").alias("VTE_ORDRE"),
        F.col("login").alias("USR_NOM"),
    )


def get_export_tickets(
    tickets: DataFrame,
    users: DataFrame,
    vat_rate: RateLike = DEFAULT_VAT_RATE,
    date_column: str = DEFAULT_DATE_COLUMN,
) -> DataFrame:
    """Return sale tickets with ``login``, ``export_date`` and ``vat_rate``.

    The same VAT rate and date column apply to every till.
    """
    return with_cashier(get_sale_tickets(tickets, date_column), users).withColumns(
        {
            "export_date": clock.to_day("sold_at"),
            "vat_rate": money.rate_literal(vat_rate),
        }
    )


def compute_line_totals(
    lines: DataFrame, vat_rate: RateLike = DEFAULT_VAT_RATE
) -> DataFrame:
    """Pre-aggregate sale lines by ticket key to reduce the shuffle when joining to tickets."""
    return (
        with_vat_split(get_sale_lines(lines), money.rate_literal(vat_rate))
        .groupBy(*TICKET_KEY)
        .agg(
            F.count("*").alias("n_lines"),
            *sum_money_columns("gross", "net", "vat"),
            money.total("gross", F.col("mtt_total") < 0).alias("refunds"),
        )
    )


def compute_ticket_totals(
    tickets: DataFrame, lines: DataFrame, vat_rate: RateLike = DEFAULT_VAT_RATE
) -> DataFrame:
    """Join sale tickets to their line totals, returning one row per ticket with valid lines."""
    return compute_line_totals(lines, vat_rate).join(
        get_sale_tickets(tickets), TICKET_KEY
    )


def compute_daily_totals(
    tickets: DataFrame, lines: DataFrame, vat_rate: RateLike = DEFAULT_VAT_RATE
) -> DataFrame:
    """Aggregate valid lines by till and ``sale_date``. Spark prunes any unused aggregates."""
    return (
        compute_ticket_totals(tickets, lines, vat_rate)
        .groupBy("device_id", clock.to_day("sold_at").alias("sale_date"))
        .agg(
            F.count("*").alias("n_tickets"),
            F.sum("n_lines").alias("n_lines"),
            *sum_money_columns("gross", "net", "vat", "refunds"),
            F.min("sold_at").alias("first_sale_ts"),
            F.max("sold_at").alias("last_sale_ts"),
        )
    )


def compute_dense_daily_totals(
    tickets: DataFrame, lines: DataFrame, period: Period
) -> DataFrame:
    """Return zero-filled daily ``n_lines`` and ``gross`` for each till with sales in the period.

    The result stays partitioned by till, so windows over a till's days need no further shuffle.
    """
    entries = F.collect_list(F.struct("sale_date", F.struct("n_lines", "gross")))
    day_totals = F.try_element_at("by_day", "sale_date")
    return (
        compute_daily_totals(filter_by_period(tickets, period), lines)
        .groupBy("device_id")
        .agg(F.map_from_entries(entries).alias("by_day"))
        .withColumn("sale_date", F.explode(clock.period_to_days(period)))
        .select(
            *SALE_DAY_KEY,
            F.coalesce(day_totals["n_lines"], F.lit(0)).alias("n_lines"),
            F.coalesce(day_totals["gross"], F.lit(0).cast(MONEY_TOTAL)).alias("gross"),
        )
    )


def sum_money_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each money column, aliased to its original name."""
    return [money.total(column).alias(column) for column in columns]
