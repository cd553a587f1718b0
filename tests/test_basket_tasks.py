"""Test that the partition count for pair counting scales with the number of pairs."""

from tests.support import to_multiset, rows_of
from tillbook.operators import baskets, sizing


def test_pair_counting_bounds_rows_per_partition(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 500)
    baskets_df = spark.createDataFrame(
        [
            ("a", ticket_id, [*range(ticket_id * 10, ticket_id * 10 + 10)])
            for ticket_id in range(200)
        ],
        "device_id string, ticket_id long, articles array<long>",
    )

    pair_counts_df = baskets._count_pairs(baskets_df).selectExpr(
        "spark_partition_id()", "n_both"
    )

    partition_sizes = to_multiset(rows_of(pair_counts_df))
    assert {n_both for _, n_both in partition_sizes} == {1}
    assert (
        sum(partition_sizes.values()) == 200 * 45
        and max(partition_sizes.values()) < 750
    )
