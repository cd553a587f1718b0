"""Tests for model accuracy on held-out data, data leakage and detection of injected patterns."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, run_reference_sql, rows_of, tables
from tillbook.plans.cashiers.irregularities import cashier_fraud_ranking
from tillbook.plans.models.cancellations import cancellation_risk
from tillbook.plans.models.forecasts import article_demand_forecast, revenue_forecast
from tillbook.plans.models.segments import till_segments
from tillbook.plans.models.suggestions import (
    MIN_SHARED_BASKETS,
    POPULARITY_PRIOR,
    basket_suggestions,
)
from tillbook.plans.products.categories import product_categories
from tillbook.sources.tables import Tables


def before(spark, source_path: str, cutoff_date: str) -> Tables:
    source = Tables(spark, source_path)
    return source.using(
        tickets=source.tickets.where(F.to_date("date_creation") < cutoff_date)
    )


@pytest.mark.parametrize(
    ("job", "naive", "first_unseen", "bar"),
    [
        (revenue_forecast, "baseline", "2024-03-18", 0.9),
        (article_demand_forecast, "last_week", "2024-03-25", 1.0),
    ],
)
def test_forecasts_outperform_naive_baseline_without_data_leakage(
    spark, fleet, job, naive, first_unseen, bar
):
    result_df = job(spark, fleet)
    forecast, actual, baseline = np.array(
        rows_of(result_df, "forecast", "actual", naive), float
    ).T
    train_only_df = job(spark, before(spark, fleet, first_unseen))

    assert forecast.min() >= 0
    assert np.abs(forecast - actual).sum() < bar * np.abs(baseline - actual).sum()
    assert rows_of(train_only_df, *result_df.columns[:3]) == rows_of(
        result_df, *result_df.columns[:3]
    )


def test_forecast_actuals_and_baselines_match_reference_sql(spark, fleet):
    demand_sql = """
        SELECT device_id, article_id, coalesce(sum(quantite) FILTER (sale_date > '2024-03-24'), 0),
               coalesce(sum(quantite) FILTER (sale_date BETWEEN '2024-03-18' AND '2024-03-24'), 0)
        FROM valid_lines
        WHERE quantite > 0 AND mtt_total > 0 AND article_id NOTNULL AND year(sale_date) = 2024
        GROUP BY ALL HAVING min(sale_date) <= '2024-03-24' ORDER BY ALL"""
    revenue_sql = """
        SELECT device_id, sale_date, gross,
               sum(gross) FILTER (sale_date <= '2024-03-17')
                   OVER (PARTITION BY device_id) / 77 AS mean
        FROM revenue_trend QUALIFY sale_date > '2024-03-17' AND mean <> 0"""

    assert rows_of(
        article_demand_forecast(spark, fleet).drop("forecast")
    ) == run_reference_sql(fleet, "valid_lines", demand_sql)
    assert to_multiset(
        rows_of(revenue_forecast(spark, fleet).drop("forecast"))
    ) == to_multiset(run_reference_sql(fleet, "revenue_trend", revenue_sql))


def test_revenue_forecast_is_zero_on_closed_weekdays_and_after_closure(spark):
    days = [datetime(2024, 1, 1, 12) + timedelta(n) for n in range(77)]
    sales = [("open", day) for day in days if day.weekday() != 6] + [
        ("shut", d) for d in days[:40]
    ]
    tickets = [
        {"device_id": d, "id": n, "date_creation": day}
        for n, (d, day) in enumerate(sales)
    ]
    lines = [
        {"device_id": device_id, "mvm_caisse_id": n}
        for n, (device_id, _) in enumerate(sales)
    ]

    actual = rows_of(
        revenue_forecast(spark, tables(spark, tickets=tickets, lines=lines))
    )

    assert [row[2] for row in actual] == ([11.0] * 6 + [0.0]) * 2 + [0.0] * 14


def test_cancellation_risk_meets_auc_and_calibration_targets_without_leakage(
    spark, fleet
):
    result_df = cancellation_risk(spark, fleet)
    scores_pdf = result_df.toPandas()
    cancelled = scores_pdf["cancelled"]
    n_cancelled = scores_pdf["cancelled"].sum()
    u_statistic = (
        scores_pdf["risk"].rank()[cancelled].sum() - n_cancelled * (n_cancelled + 1) / 2
    )

    source = Tables(spark, fleet)
    train_label = F.when(F.to_date("date_creation") < "2024-03-01", F.col("is_annule"))
    masked_columns = {"is_annule": train_label, "date_update": F.col("date_creation")}
    masked_source = source.using(
        tickets=source.tickets.withColumns(masked_columns),
        lines=source.lines.withColumn("is_annule", F.lit(1)).repartition(3),
    )

    assert u_statistic / n_cancelled / (~cancelled).sum() >= 0.63
    assert scores_pdf["risk"].mean() == pytest.approx(cancelled.mean(), rel=0.3)
    assert scores_pdf["risk"].between(0, 1).all()
    assert rows_of(
        cancellation_risk(spark, masked_source).drop("cancelled")
    ) == rows_of(result_df.drop("cancelled"))


def test_segments_are_compact_converged_and_deterministic(spark, large_fleet):
    actual = rows_of(till_segments(spark, large_fleet))
    device_ids, n_tickets, peak_hours, segments, distances = map(np.array, zip(*actual))
    counts = {device_id: np.zeros(24) for device_id in device_ids}
    hourly_sql = "SELECT device_id, hour(date_creation), count(DISTINCT ticket_id) FROM valid_lines"
    for device_id, hour, count in run_reference_sql(
        large_fleet, "valid_lines", f"{hourly_sql} GROUP BY ALL"
    ):
        counts.setdefault(device_id, np.zeros(24))[hour] = count
    profiles = np.array(
        [counts[device_id] / counts[device_id].sum() for device_id in device_ids]
    )
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(4)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)

    assert dict(zip(device_ids, n_tickets)) == {
        d: n.sum() for d, n in counts.items() if n.sum() >= 50
    }
    assert (peak_hours == profiles.argmax(axis=1)).all()
    assert (segments == centroid_distances.argmin(axis=1)).all()
    assert distances == pytest.approx(centroid_distances.min(axis=1))
    assert (distances**2).sum() <= 0.35 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    assert [row[3] for row in rows_of(till_segments(spark, large_fleet))] == list(
        segments
    )


@pytest.mark.parametrize("hours", [[8], [8, 8, 20], [8] * 30 + [9, 10, 11]])
def test_few_distinct_profiles_each_get_a_segment(spark, hours):
    devices = [{"device_id": str(i)} for i in range(len(hours))]
    tickets = [
        {**d, "date_creation": datetime(2024, 1, 1, hour)}
        for d, hour in zip(devices, hours)
    ]

    segments_df = till_segments(
        spark, tables(spark, tickets=tickets, lines=devices), min_tickets=1
    )

    assert set(rows_of(segments_df, "segment", "peak_hour")) == set(
        enumerate(sorted(set(hours)))
    )


def test_suggestions_are_complete_and_outperform_popularity_baseline(spark, fleet):
    items_sql = """(SELECT DISTINCT device_id, ticket_id, article_id, sale_date < '2024-03-01' AS past
                FROM valid_lines WHERE mtt_total > 0 AND article_id NOTNULL)"""
    popularity_sql = f"""SELECT device_id, list(article_id ORDER BY n DESC, article_id)
                 FROM (SELECT device_id, article_id, count(*) AS n
                       FROM {items_sql} WHERE past GROUP BY ALL)
                 GROUP BY ALL"""
    pairs_sql = f"""SELECT device_id, a.article_id, b.article_id, count(*)
                   FROM {items_sql} a JOIN {items_sql} b USING (device_id, ticket_id)
                   WHERE NOT a.past GROUP BY ALL"""
    hits = {
        row[:3]: row[3] for row in run_reference_sql(fleet, "valid_lines", pairs_sql)
    }
    baseline = sorted(
        (device_id, article, rank, other)
        for device_id, articles in run_reference_sql(
            fleet, "valid_lines", popularity_sql
        )
        for article in articles
        for rank, other in enumerate(
            [item for item in articles if item != article][:3], 1
        )
    )

    def count_hits(rows) -> int:
        return sum(
            hits.get((device_id, article, other), 0)
            for device_id, article, _, other in rows
        )

    actual = rows_of(basket_suggestions(spark, fleet))

    assert [row[:3] for row in actual] == [row[:3] for row in baseline]
    assert len({(d, a, other) for d, a, _, other in actual if other != a}) == len(
        actual
    )
    assert count_hits(actual) >= 1.05 * count_hits(baseline)
    assert (
        rows_of(basket_suggestions(spark, before(spark, fleet, "2024-03-01"))) == actual
    )


def test_suggestions_count_all_pairs_in_large_baskets(spark):
    baskets = [range(1, 101), range(1, 101), range(20, 90), [1, 100], [5, 70]]
    baskets += [[article] for article in range(200, 300)]
    tickets = [{"id": ticket_id} for ticket_id in range(1, len(baskets) + 1)]
    lines = [
        {"mvm_caisse_id": ticket_id, "idx_element": article, "article_id": article}
        for ticket_id, basket in enumerate(baskets, 1)
        for article in basket
    ]
    item_counts = Counter(article for basket in baskets for article in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )

    def get_top_suggestions(article: int) -> list[int]:
        def sort_key(other: int) -> tuple[float, int]:
            n_shared = pair_counts[article, other]
            prior = POPULARITY_PRIOR * item_counts[other] / len(baskets)
            return -(n_shared * (n_shared >= MIN_SHARED_BASKETS) + prior), other

        return sorted(item_counts.keys() - {article}, key=sort_key)[:3]

    actual = rows_of(
        basket_suggestions(spark, tables(spark, tickets=tickets, lines=lines))
    )

    assert actual == [
        ("a", a, *suggestion)
        for a in sorted(item_counts)
        for suggestion in enumerate(get_top_suggestions(a), 1)
    ]


def test_cashiers_with_injected_anomalies_rank_highest_with_matching_reasons(spark):
    anomalies = [
        "cancelled",
        "unmatched_refund",
        "discounted",
        "backdated",
        "after_gap",
    ]
    anomaly_by_cashier = dict(enumerate(anomalies, start=1))
    tickets, lines, ticket_id = [], [], 0
    for i in range(1500):
        cashier = i % 10
        anomaly = anomaly_by_cashier.get(cashier) if i % 30 < 10 else None
        ticket_id += 2 if anomaly == "after_gap" else 1
        sold_at = datetime(2024, 1, 10) + timedelta(
            minutes=i - 90 * (anomaly == "backdated")
        )
        amount = {"unmatched_refund": "-7", "discounted": "8"}.get(anomaly, "11")
        ticket = {"id": ticket_id, "date_creation": sold_at, "user_id": cashier}
        tickets.append({**ticket, "is_annule": int(anomaly == "cancelled")})
        lines.append({"mvm_caisse_id": ticket_id, "mtt_total": amount})
    tickets.append(
        {
            "id": ticket_id + 1,
            "date_creation": "2024-02-01",
            "user_id": 77,
            "is_annule": 1,
        }
    )

    ranking_df = cashier_fraud_ranking(
        spark, tables(spark, tickets=tickets, lines=lines)
    )

    actual = rows_of(ranking_df, "review_rank", "user_id", "reasons")
    assert [rank for rank, _, _ in actual] == list(range(1, 12))
    assert {
        cashier: reasons for _, cashier, reasons in actual[:5]
    } == anomaly_by_cashier
    assert {reasons for _, _, reasons in actual[5:]} == {""}


def test_labels_are_categorized_by_keyword_article_id_and_fuzzy_match(spark):
    cases = {
        "CAFÉ glacé": (1, "cold drinks", "keyword"),
        "Thé citron": (7, "hot drinks", "keyword"),
        "The Big Burger": (8, "meals", "keyword"),
        "Glace café": (2, "desserts and sweets", "keyword"),
        "Œufs, les 12": (3, "groceries", "keyword"),
        "croissant": (4, "bakery", "keyword"),
        "le pur-beurré": (4, "groceries", "keyword"),
        "lune dorée": (4, "bakery", "same_article"),
        "croisant": (5, "bakery", "typo"),
        "poteau": (6, "other", "none"),
    }
    lines = [{"libelle": label, "article_id": case[0]} for label, case in cases.items()]
    source = tables(spark, tickets=[{}], lines=[*lines, lines[5]])

    actual = rows_of(
        product_categories(spark, source), "product_name", "category", "basis"
    )

    assert actual == sorted((label.lower(), *case[1:]) for label, case in cases.items())


def test_categories_sum_to_total_revenue_with_under_ten_percent_uncategorized(
    spark, fleet
):
    category_gross = dict(
        rows_of(product_categories(spark, fleet), "category", "category_gross")
    )
    [(total,)] = run_reference_sql(
        fleet, "valid_lines", "SELECT sum(gross) FROM valid_lines"
    )

    assert sum(category_gross.values()) == total
    assert category_gross["other"] / total < 0.1


def test_common_labels_are_categorized_with_high_coverage_and_precision(spark):
    # Synthetic menu data.
    menu = {
        "hot drinks": "Double expresso, Grand crème, Thé Earl Grey, Café viennois, Vin chaud",
        "cold drinks": "Thé glacé pêche, Jus de pomme, Perrier, Eau gazeuse 50cl, Coca zéro",
        "alcoholic drinks": "Demi pression, Bière ambrée, Coupe de champagne, Pichet de rosé",
        "meals": "Lasagnes maison, Croque-madame, Moules frites, Magret de canard, Salade niçoise",
        "bakery": "Pain aux raisins, Demi-baguette, Croissants x6, Kouign-amann",
        "desserts and sweets": "Tiramisu, Crêpe au sucre, Tarte Tatin, Salade de fruits, Baba",
        "groceries": "Miel de lavande, Café moulu 250 g, Huile d'olive, Lait entier 1 L",
    }
    expected = {
        label.lower(): category
        for category, labels in menu.items()
        for label in labels.split(", ")
    }
    lines = [{"libelle": label, "article_id": None} for label in expected]
    source = tables(spark, tickets=[{}], lines=lines)

    actual = rows_of(product_categories(spark, source), "product_name", "category")

    is_correct = [
        category == expected[name] for name, category in actual if category != "other"
    ]
    assert len(is_correct) >= 0.75 * len(expected) and sum(is_correct) >= 0.9 * len(
        is_correct
    )

    custom_keywords_df = spark.createDataFrame(
        [("Magrets", "duck")], ["phrase", "category"]
    )
    assert ("duck",) in rows_of(
        product_categories(spark, source, custom_keywords_df), "category"
    )
