"""Ticket updates. Each contains the full new row, and the highest ``update_id`` is applied."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.schemas import TICKETS_SCHEMA

SOURCE_TICKET_KEY = ["device_id", "id"]

_UPDATABLE_COLUMNS = [
    column for column in TICKETS_SCHEMA.names if column not in SOURCE_TICKET_KEY
]


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the update with the highest ``update_id`` for each ticket."""
    latest = F.max(F.struct("update_id", *_UPDATABLE_COLUMNS)).alias("latest")
    return (
        updates.groupBy(*SOURCE_TICKET_KEY)
        .agg(latest)
        .select(*SOURCE_TICKET_KEY, "latest.*")
    )


def upsert_tickets(tickets: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Upsert the result of ``get_latest_updates`` into ``tickets``."""
    unchanged = tickets.join(latest_updates, SOURCE_TICKET_KEY, "left_anti")
    return unchanged.select(*TICKETS_SCHEMA.names).unionByName(
        latest_updates.select(*TICKETS_SCHEMA.names)
    )
