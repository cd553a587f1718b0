"""Detection of gaps and out-of-order dates in each till's ticket number sequence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.ordered import integer_slices, with_previous


def find_tickets_after_gaps(tickets: DataFrame) -> DataFrame:
    """Return keyed tickets that follow a numbering gap, with the prior ticket as ``previous``."""
    return _with_previous_ticket(tickets).filter(
        F.col("previous.ticket_id") + 1 < F.col("ticket_id")
    )


def out_of_sequence(tickets: DataFrame) -> DataFrame:
    """Return keyed tickets dated before the previous ticket by number, ignoring null dates."""
    dated = _with_previous_ticket(tickets.filter(F.col("date_creation").isNotNull()))
    return dated.filter(F.col("date_creation") < F.col("previous.date_creation"))


def _with_previous_ticket(tickets: DataFrame) -> DataFrame:
    slices = integer_slices(F.col("ticket_id"))
    return with_previous(
        tickets, ["device_id"], ["ticket_id"], slices, ["ticket_id", "date_creation"]
    )
