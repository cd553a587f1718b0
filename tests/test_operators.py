"""Tests for the generic operators against brute-force implementations."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import rows_of
from tillbook.operators import baskets, ordered
from tillbook.operators.components import connected_components
from tillbook.operators.frequent_sets import find_frequent_itemsets
from tillbook.operators.typos import find_one_edit_pairs


@pytest.fixture
def dice():
    return random.Random(2)


def generate_events(rng, n_rows: int) -> list[tuple]:
    """Generate (key, position, unique ID) rows with skewed keys and frequent position ties."""
    return [
        (rng.choice("aaaab"), rng.randrange(-200, 200), row_id)
        for row_id in range(n_rows)
    ]


def nested_buckets():
    return [F.shiftright("position", 2), F.shiftright("position", 6)]


def test_with_row_number_matches_sort_order_per_key(spark, dice):
    rows = [(key, position) for key, position, _ in generate_events(dice, 2000)]
    df = spark.createDataFrame(rows, "key string, position long")
    numbered_df = ordered.with_row_number(df, ["key"], ["position"], "place")
    groups = itertools.groupby(sorted(rows), lambda row: row[0])
    assert rows_of(numbered_df) == [
        (*row, n) for _, group in groups for n, row in enumerate(group, 1)
    ]


def test_with_previous_finds_previous_row_across_buckets(spark, dice):
    rows = sorted(generate_events(dice, 300))
    df = spark.createDataFrame(rows, "key string, position long, n long")

    result_df = ordered.with_previous(
        df, ["key"], ["position", "n"], nested_buckets(), ["n"]
    )

    pairs = itertools.pairwise([(None,), *rows])
    expected = [(*row, prev[2] if prev[0] == row[0] else None) for prev, row in pairs]
    assert rows_of(result_df, "key", "position", "n", "previous.n") == expected


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_finds_nearest_row_across_empty_buckets(spark, dice, forward):
    left, right = generate_events(dice, 500) + [("c", 0, 500)], generate_events(
        dice, 25
    )
    right += [(key, position, row_id + 100) for key, position, row_id in right[:5]]
    joined_df = ordered.as_of_join(
        spark.createDataFrame(left, "key string, position long, n long"),
        spark.createDataFrame(right, "key string, position long, m long"),
        ["key"],
        "position",
        nested_buckets(),
        forward,
    )

    def find_nearest(key, position):
        sign = -1 if forward else 1
        candidates = [
            row for row in right if row[0] == key and sign * row[1] <= sign * position
        ]
        return (min if forward else max)(candidates, default=[None])[-1]

    assert rows_of(joined_df, "n", "match.m") == [
        (n, find_nearest(key, pos)) for key, pos, n in left
    ]


def test_connected_components_handles_long_chains_and_large_stars(spark, dice):
    chain = dice.sample(range(2000), 2000)
    star = [(5000, leaf) for leaf in range(5001, 6000)]
    edges = [
        *itertools.pairwise(chain),
        *star,
        *star,
        (7000, 7001),
        (8000, 8000),
        (None, 9000),
    ]

    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))

    summary_df = components_df.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    expected = [(0, 1999, 2000), (5000, 5999, 1000), (7000, 7001, 2)]
    assert rows_of(summary_df.drop("component")) == expected


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short)
    )
    return short[prefix_len:] == long[prefix_len + 1 :]


def test_finds_all_one_edit_pairs_for_any_name_length(spark, dice):
    names = {"".join(dice.choices("ab🍦\0", k=dice.randint(1, 6))) for _ in range(500)}
    text = "".join(dice.choices("abc ", k=100_000))
    names |= {
        text,
        text + "x",
        text[:-1] + "y",
        text[:50_000] + text[50_001:],
        "xx" + text,
    }
    # These Thue-Morse strings differ everywhere but collide under any polynomial hash modulo 2**64.
    thue_morse = "".join("aA"[n.bit_count() % 2] for n in range(2048))
    names |= {thue_morse, thue_morse.swapcase() + "c"}
    df = spark.createDataFrame([(name,) for name in names], "name string")

    actual = rows_of(find_one_edit_pairs(df, "name"), "a.name", "b.name")

    all_pairs = itertools.combinations(sorted(names), 2)
    assert actual == [pair for pair in all_pairs if one_edit_apart(*pair)]


def collect_pair_counts(spark, basket_items: list[list[int]], min_baskets: int) -> dict:
    df = spark.createDataFrame(
        [
            ("a", ticket_id, sorted(articles))
            for ticket_id, articles in enumerate(basket_items)
        ],
        "device_id string, ticket_id long, articles array<long>",
    )
    support_df = baskets.compute_pair_support(
        df, baskets.compute_article_support(df), min_baskets
    )
    return {(a, b): n_both for _, a, b, n_both in rows_of(support_df)}


@pytest.mark.parametrize("min_baskets", [1, 2, 3])
def test_pair_support_is_exact_for_small_and_oversized_baskets(
    spark, dice, min_baskets
):
    sizes = [1, 2, 3, 5] * 40 + [32, 33, 64, 65, 100, 100, 140]
    basket_items = [dice.sample(range(150), size) for size in sizes]
    basket_items += basket_items[-2:] + basket_items[:9]
    counts = Counter()
    for basket in basket_items:
        counts.update(itertools.combinations(sorted(basket), 2))

    expected = {pair: count for pair, count in counts.items() if count >= min_baskets}
    assert collect_pair_counts(spark, basket_items, min_baskets) == expected


def test_pair_support_avoids_pair_explosion_for_full_inventory_baskets(spark):
    all_articles = list(range(60_000))
    basket_items = [
        all_articles,
        all_articles,
        [5, 9],
        *([article] for article in all_articles),
    ]
    assert collect_pair_counts(spark, basket_items, 3) == {(5, 9): 3}


def test_finds_frequent_itemsets_of_all_sizes_with_oversized_basket(spark, dice):
    basket_items = [
        sorted(dice.sample(range(12), dice.randint(1, 8))) for _ in range(200)
    ]
    basket_items += [[item] for item in range(12, 1500)] * 3
    counts = Counter()
    for basket in basket_items:
        for size in range(1, len(basket) + 1):
            counts.update(itertools.combinations(basket, size))
    rows = [(basket,) for basket in [*basket_items, list(range(1500))]]

    actual = rows_of(
        find_frequent_itemsets(spark.createDataFrame(rows, "items array<int>"), 4)
    )

    assert actual == sorted(
        (list(items), n + 1) for items, n in counts.items() if n + 1 >= 4
    )
    assert max(len(items) for items, _ in actual) >= 6
