"""Tests for prefiltering lines by ticket ID before the join."""

import pytest

from tests.support import rows_of, tables
from tillbook.operators import sales

LOOKUP_IDS = [-(2**63), -1, 0, 63, 999, 2**63 - 1]


@pytest.fixture
def scattered(spark):
    lines = [
        {"mvm_caisse_id": ticket_id} for ticket_id in {*LOOKUP_IDS, *range(1000), None}
    ]
    return tables(
        spark, tickets=[{"id": ticket_id} for ticket_id in LOOKUP_IDS], lines=lines
    )


def test_prefilter_drops_unmatched_lines_for_sparse_ticket_ids(scattered):
    filtered_df = sales.prefilter_lines(
        sales.get_sale_tickets(scattered.tickets), scattered.lines
    )
    assert rows_of(filtered_df, "mvm_caisse_id") == [
        (ticket_id,) for ticket_id in LOOKUP_IDS
    ]


def test_bitmap_collisions_do_not_affect_join_result(scattered, monkeypatch):
    monkeypatch.setattr(sales, "BITMAP_WORDS", 1)
    joined_df = sales.join_prefiltered_lines(
        sales.get_sale_tickets(scattered.tickets), scattered.lines
    )
    assert rows_of(joined_df, "ticket_id") == [(ticket_id,) for ticket_id in LOOKUP_IDS]
