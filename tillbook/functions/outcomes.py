"""Expressions over the run log columns that classify export attempts and format their results."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.clock import DAY_PATTERN, format_timestamp_seconds
from tillbook.schemas import DATE, INT, LONG, STRING

SYNC = "sync"
SCHEDULED = "scheduled"
RECONCILE = "reconcile"
OK = "ok"
EXPORT_FAILED = "export_failed"
UPLOAD_ERROR = "upload_error"
REJECTED = "rejected"
NEVER, UNREADABLE = "never", "unreadable"

# Messages read by operators and their scripts. Arguments: date, row count, HTTP status, error.
RESULT_TEMPLATES = {
    EXPORT_FAILED: "%1$s: export FAILED (%4$s)",
    UPLOAD_ERROR: "%1$s: rows=%2$s upload=FAILED (%4$s)",
    OK: "%1$s: rows=%2$s upload=OK http=%3$s",
    REJECTED: "%1$s: rows=%2$s upload=FAILED http=%3$s",
}
BACKFILL_SUMMARY_TEMPLATE = "reconcile: ok=%s failed=%s"
BACKFILL_LAST_RUN_TEMPLATE = "reconcile @ %s"

# Capture groups: kind, date, row count, OK, HTTP status, and the error with its parentheses.
_LAST_RUN_PATTERN = (
    rf"(?s)\A({SCHEDULED}|{SYNC}) ({DAY_PATTERN}): "
    r"(?:export (?=FAILED \()|rows=([0-9]{1,9}) upload=)"
    r"(?:(?:(OK)|FAILED) http=([0-9]{1,9})|FAILED (\(.*\)))\z"
)


@cache
def is_ok() -> Column:
    """Check whether the receiver accepted the file. Never null, and ignores the error message."""
    status = F.col("http_status")
    return F.col("n_rows").isNotNull() & status.isNotNull() & status.between(200, 299)


@cache
def outcome() -> Column:
    """Return the stage at which the attempt failed, or ``ok``."""
    return (
        F.when(F.col("n_rows").isNull(), EXPORT_FAILED)
        .when(F.col("http_status").isNull(), UPLOAD_ERROR)
        .when(is_ok(), OK)
        .otherwise(REJECTED)
    )


@cache
def result_text() -> Column:
    """Format the attempt's result as a one-line message."""
    templates = F.create_map(
        *(F.lit(text) for entry in RESULT_TEMPLATES.items() for text in entry)
    )
    return F.printf(
        templates[outcome()],
        F.col("export_date").cast(STRING),
        F.col("n_rows"),
        F.col("http_status"),
        F.coalesce("error", F.lit("")),
    )


@cache
def last_run_text() -> Column:
    """Format the attempt as the last-run message shown in a till's status."""
    return F.when(
        F.col("kind") == RECONCILE,
        F.format_string(
            BACKFILL_LAST_RUN_TEMPLATE, format_timestamp_seconds(F.col("ts"))
        ),
    ).otherwise(F.concat("kind", F.lit(" "), result_text()))


def parse_last_run(text: Column) -> dict[str, Column]:
    """Parse a ``last_run_text`` message into columns. Fields absent from the message are null."""
    kind, day, n_rows, ok, status, error = (
        F.nullif(F.regexp_extract(text, _LAST_RUN_PATTERN, group), F.lit(""))
        for group in range(1, 7)
    )
    parsed_fields = {
        "export_date": day.try_cast(DATE),
        "n_rows": n_rows.cast(LONG),
        "http_status": status.cast(INT),
        "error": F.substr(error, F.lit(2), F.length(error) - 2),
        "outcome": F.when(n_rows.isNull(), EXPORT_FAILED)
        .when(status.isNull(), UPLOAD_ERROR)
        .when(ok.isNotNull(), OK)
        .otherwise(REJECTED),
    }
    is_result = parsed_fields["export_date"].isNotNull()
    is_backfill = text.startswith(BACKFILL_LAST_RUN_TEMPLATE % "")
    return {
        "kind": F.when(is_result, kind)
        .when(is_backfill, RECONCILE)
        .otherwise(UNREADABLE),
        **{name: F.when(is_result, value) for name, value in parsed_fields.items()},
    }


def run_order() -> Column:
    """Return the sort key for attempts: finish time, then run ID."""
    return F.struct("ts", "run_id")


@cache
def backfill_report() -> Column:
    """Aggregate one attempt per day into a report: summary, then daily results, newest first."""
    summary = F.format_string(
        BACKFILL_SUMMARY_TEMPLATE, F.count_if(is_ok()), F.count_if(~is_ok())
    )
    daily_results = F.collect_list(
        F.struct("export_date", result_text().alias("result"))
    )
    return F.concat_ws("\n", summary, F.sort_array(daily_results, asc=False)["result"])
