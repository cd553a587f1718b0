"""Tests for approximate aggregates and the like-for-like index, compared with exact values."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.support import run_reference_sql, rows_of, tables
from tillbook.plans.products.articles import approx_distinct_counts
from tillbook.plans.revenue.totals import approx_ticket_quantiles
from tillbook.plans.revenue.trends import like_for_like_index


def test_distinct_counts_are_within_five_percent(spark, large_fleet):
    expected = run_reference_sql(
        large_fleet,
        "valid_lines",
        """SELECT period, count(*),
                  count(DISTINCT (device_id, article_id)) FILTER (article_id NOTNULL),
                  count(DISTINCT product_name)
           FROM (SELECT *, unnest([sale_date::TEXT, left(sale_date::TEXT, 7), 'all']) AS period
                 FROM valid_lines)
           GROUP BY period ORDER BY period""",
    )
    actual = rows_of(approx_distinct_counts(spark, large_fleet))

    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    for approx_row, exact_row in zip(actual, expected):
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_ticket_quantiles_are_observed_totals_within_half_percent_rank_error(
    spark, large_fleet
):
    totals_by_group = defaultdict(list)
    totals_sql = """SELECT device_id, sale_date::TEXT, sum(gross) AS total
                 FROM valid_lines GROUP BY device_id, sale_date, ticket_id ORDER BY total"""
    for device_id, day, total in run_reference_sql(
        large_fleet, "valid_lines", totals_sql
    ):
        totals_by_group["till", device_id].append(total)
        totals_by_group["day", day].append(total)

    actual = rows_of(approx_ticket_quantiles(spark, large_fleet))

    assert [row[:2] for row in actual] == sorted(totals_by_group)
    for group_type, group_key, n_tickets, min_total, max_total, *quantiles in actual:
        totals = totals_by_group[group_type, group_key]
        assert (n_tickets, min_total, max_total) == (len(totals), totals[0], totals[-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in totals
            assert bisect_left(totals, value) <= (probability + 0.005) * n_tickets
            assert bisect_right(totals, value) >= (probability - 0.005) * n_tickets


def test_index_reproduces_device_and_daily_totals(spark, fleet):
    index = dict(rows_of(like_for_like_index(spark, fleet), "sale_date", "day_index"))
    daily_totals = run_reference_sql(
        fleet,
        "day_gross",
        "SELECT device_id, sale_date, gross::DOUBLE FROM day_gross "
        "WHERE gross > 0 AND year(sale_date) = 2024",
    )
    gross_sums = defaultdict(float)
    index_sums = defaultdict(float)
    residuals = defaultdict(float)
    for device_id, day, gross in daily_totals:
        gross_sums[device_id] += gross
        index_sums[device_id] += index[day]
    for device_id, day, gross in daily_totals:
        residuals[day] += (
            gross - gross_sums[device_id] / index_sums[device_id] * index[day]
        )

    assert max(map(abs, residuals.values())) < 1e-6
    assert np.mean(list(index.values())) == pytest.approx(1)


@pytest.mark.parametrize("spread", [1.5, 300])
def test_index_is_exact_on_sparse_data_and_normalized_per_connected_component(
    spark, spread
):
    rng = np.random.default_rng(4)
    true_index = np.round(100 * spread ** rng.random(91))
    components = [range(0, 80), range(80, 90), range(90, 91)]
    device_days = [(f"{day}", (day, day + 1)) for c in components for day in c[:-1]] + [
        ("90", (90,))
    ]
    tickets, lines = [], []
    for device_id, days in device_days:
        scale = int(spread ** (2 * rng.random()))
        for day in days:
            sold_at = datetime(2024, 1, 1) + timedelta(day)
            tickets.append(
                {"device_id": device_id, "id": day, "date_creation": sold_at}
            )
            lines.append(
                {
                    "device_id": device_id,
                    "mvm_caisse_id": day,
                    "mtt_total": scale * true_index[day],
                }
            )

    actual = rows_of(
        like_for_like_index(spark, tables(spark, tickets=tickets, lines=lines))
    )

    expected = np.concatenate(
        [true_index[c] / true_index[c].mean() for c in components]
    )
    assert [row[-1] for row in actual] == pytest.approx(expected, rel=1e-8)
