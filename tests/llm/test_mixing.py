import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    count_ids,
    get_executed_plan,
    generate_text,
)
from tillbook.llm.domains import train_domain_classifier
from tillbook.llm.mixing import (
    OTHER_SOURCES,
    MixtureConfig,
    compute_smoothed_source_weights,
    sample_mixture,
    plan_mixture,
)
from tillbook.storage.folders import materialize

LETTERS = {"north": "abcdefgh", "south": "stuvwxyz"}


def generate_mixed_text(seed: int, n_north: int, n_south: int) -> str:
    return f"{generate_text(seed, n_north, LETTERS['north'])}\n{generate_text(seed, n_south, LETTERS['south'])}"


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (generate_text(n, 200, LETTERS[domain]), domain)
        for n in range(30)
        for domain in LETTERS
    ]
    rows += [(None, "north"), ("stray words", None), ("stray words", "east")]
    labelled = spark.createDataFrame(rows, "text string, domain string").coalesce(1)
    return train_domain_classifier(labelled, ["north", "west", "south"])


@pytest.fixture(scope="module")
def docs(spark):
    """Documents skewed toward one source: mostly north domain, some south, some evenly mixed."""
    word_counts = [(80, 0)] * 4 + [(20, 0), (0, 50), (10, 10)]
    sources = ["large"] * 3 + ["small", None]
    rows = [
        (
            n,
            generate_mixed_text(n + 99, *word_counts[n % 7]),
            None,
            sources[n % 5],
            None,
        )
        for n in range(1400)
    ]
    return materialize(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(2), "docs"
    )


def reference_descent(
    memberships, tokens, targets, config: MixtureConfig
) -> np.ndarray:
    rates = np.full(len(tokens), config.size)
    available_tokens = tokens @ memberships
    while (
        max(
            abs(
                residuals := (targets - (rates * tokens) @ memberships)
                / available_tokens
            )
        )
        > config.tolerance
    ):
        rates = np.clip(rates + 0.8 * memberships @ residuals, 0, config.max_rate)
    return rates


def test_expected_totals_meet_targets_and_sampling_follows_rates(docs, classifier):
    source_weights = {"large": 2, "small": 1, OTHER_SOURCES: 1}
    config = MixtureConfig(
        {"north": 3, "south": 2, "west": 9}, source_weights, size=0.8
    )
    plan_df = plan_mixture(docs, classifier, config)
    plan = pd.DataFrame(plan_df.orderBy("doc_id").collect(), columns=plan_df.columns)
    posteriors = pd.DataFrame(list(plan.posteriors))[["north", "south"]]
    source_masks = [plan.source == "large", plan.source == "small", plan.source.isna()]
    memberships = np.column_stack([posteriors, *source_masks])
    tokens = plan.n_tokens.to_numpy()
    targets = 0.8 * tokens.sum() * np.array([0.6, 0.4, 0.5, 0.25, 0.25])

    assert list(tokens[:7]) == [80, 80, 80, 80, 20, 50, 20]
    assert posteriors.north[::7].min() > 0.99 and posteriors.south[5::7].min() > 0.99
    assert posteriors.north[6::7].between(0.1, 0.9).all()
    assert (plan.rate * tokens) @ memberships == pytest.approx(targets, rel=0.01)
    assert list(plan.rate) == pytest.approx(
        reference_descent(memberships, tokens, targets, config)
    )
    assert (plan.n_copies * tokens) @ memberships == pytest.approx(targets, rel=0.08)
    assert ((plan.n_copies - plan.rate).abs() < 1).all()

    mixed = sample_mixture(docs.repartition(3), classifier, config)
    assert count_ids(mixed.collect()) == plan.n_copies[plan.n_copies > 0].to_dict()
    assert not any(
        operator in get_executed_plan(mixed) + get_executed_plan(plan_df)
        for operator in ("Python", "Arrow", "RDD")
    )


def test_infeasible_targets_warn_and_keep_rates_bounded(docs, classifier):
    with pytest.warns(UserWarning, match="target is missed"):
        config = MixtureConfig({"south": 1}, size=0.2, max_rate=0.5, max_steps=4)
        plan = plan_mixture(docs, classifier, config)
    min_rate, max_rate = plan.agg(F.min("rate"), F.max("rate")).first()
    assert 0 <= min_rate < 0.1 and max_rate == 0.5


def test_high_cardinality_sources_meet_targets_and_preserve_names(spark, classifier):
    sizes = {f"site{n}": 4 if n % 3 == 0 else 1 for n in range(1500)} | {None: 9}
    names = [name for name, size in sizes.items() for _ in range(size)]
    text = generate_mixed_text(0, 80, 0)
    rows = [(n, text, None, name, None) for n, name in enumerate(names)]
    df = materialize(spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(2), "docs")
    config = MixtureConfig({"north": 1}, compute_smoothed_source_weights(df))

    plan = plan_mixture(df, classifier, config).orderBy("doc_id").collect()

    scale = len(rows) / sum(size**0.5 for size in sizes.values())
    expected = [scale / sizes[name] ** 0.5 for name in names]
    assert [row.rate for row in plan] == pytest.approx(expected, abs=config.tolerance)
    assert [row.source for row in plan] == names
    copies = {row.doc_id: row.n_copies for row in plan if row.n_copies}
    assert count_ids(sample_mixture(df, classifier, config).collect()) == copies


def test_unlisted_sources_share_one_weight(spark, classifier):
    rows = [
        (n, generate_mixed_text(0, 80, 0), None, name, None)
        for n, name in enumerate(["a", "b", "c", None])
    ]
    config = MixtureConfig({"north": 1}, {"a": 1, OTHER_SOURCES: 1, "absent": 5})
    plan = plan_mixture(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(1), classifier, config
    )
    expected = {"a": 2, "b": 2 / 3, "c": 2 / 3, None: 2 / 3}
    rates = dict(plan.select("source", "rate").collect())
    assert rates == pytest.approx(expected, abs=config.tolerance)


def test_weights_cover_all_sources_and_negative_weights_are_rejected(docs, classifier):
    weights = compute_smoothed_source_weights(docs, 1)
    assert dict(weights.collect()) == {"large": 840, "small": 280, OTHER_SOURCES: 280}
    with pytest.raises(ValueError, match="not negative"):
        MixtureConfig({"north": -1})
    with pytest.raises(ValueError, match="not negative"):
        sample_mixture(
            docs,
            classifier,
            MixtureConfig({"north": 1}, weights.withColumn("weight", F.lit(-1))),
        )


@pytest.mark.filterwarnings("ignore:a target is missed")
def test_handles_edge_case_rows(odd_docs, classifier):
    config = MixtureConfig({"north": 1, "south": 1}, size=2, max_steps=1)
    rows = plan_mixture(odd_docs, classifier, config).collect()
    assert count_ids(rows) == count_ids(EDGE_CASE_TEXTS)
    n_words = (len((text or "").encode().split()) for _, text in EDGE_CASE_TEXTS)
    assert sorted(row.n_tokens for row in rows) == sorted(n_words)
    assert all(
        row.posteriors == {"north": 0.5, "south": 0.5}
        for row in rows
        if not row.n_tokens
    )

    mixed = sample_mixture(odd_docs, classifier, config).collect()
    assert count_ids(mixed) == count_ids(
        row for row in rows for _ in range(row.n_copies)
    )
    assert set(mixed) == set(odd_docs.collect())


def test_handles_empty_input_and_empty_training_data(odd_docs, no_docs, classifier):
    assert (
        plan_mixture(no_docs, classifier, MixtureConfig({"north": 1})).collect() == []
    )
    empty_classifier = train_domain_classifier(
        no_docs.withColumn("domain", F.col("lang")), ["north"]
    )
    plan = plan_mixture(odd_docs, empty_classifier, MixtureConfig({"north": 1}))
    assert {row.rate for row in plan.collect()} == {1}
