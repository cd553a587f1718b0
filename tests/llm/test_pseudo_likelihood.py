import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, count_ids, get_executed_plan
from tillbook.llm import pseudo_likelihood
from tillbook.llm.pseudo_likelihood import score_pseudo_likelihood, train_masked_model
from tillbook.llm.window_network import (
    N_TOKENS,
    PAD_TOKEN_ID,
    CONTEXT_OFFSETS,
    WindowNetwork,
)
from tillbook.llm.words import WordBatch


def phrases(seed: int) -> str:
    """Generate synthetic phrases whose first word is predictable only from its right context."""
    phrase_ids = random.Random(seed).choices(range(20), k=200)
    return " ".join(f"first{n} middle{n} last{n}" for n in phrase_ids)


@pytest.fixture(scope="module")
def model(spark):
    return train_masked_model(documents(spark, [(n, phrases(n)) for n in range(1200)]))


@pytest.fixture
def network():
    n_parameters = len(WindowNetwork.untrained(np.ones(N_TOKENS), 0).parameters)
    return WindowNetwork(np.random.default_rng(0).normal(0, 0.3, n_parameters))


def test_token_probabilities_sum_to_one(network):
    windows = np.tile([3, PAD_TOKEN_ID, 900, 17], (N_TOKENS, 1))
    tokens = np.random.default_rng(1).permutation(N_TOKENS)
    assert np.exp(network.log_probabilities(windows, tokens)).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    batch = rng.integers(
        0, PAD_TOKEN_ID + 1, (200, len(CONTEXT_OFFSETS))
    ), rng.integers(0, N_TOKENS, 200)
    for _ in range(5):
        step = rng.normal(0, 1e-7, len(network.parameters))
        loss_plus, loss_minus = (
            -WindowNetwork(network.parameters + delta).log_probabilities(*batch).mean()
            for delta in (step, -step)
        )
        assert network.gradient(*batch) @ step == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-4
        )


def test_word_probabilities_sum_to_one_per_token(model):
    assert np.bincount(model.tokens, np.exp(model.log_shares)) == pytest.approx(
        1, abs=1e-4
    )


def test_predicts_held_out_words_from_left_and_right_context(model):
    position_log_probs = (
        model.log_probabilities(WordBatch([phrases(-1)])).reshape(-1, 3).mean(axis=0)
    )
    assert (np.exp(position_log_probs) > 0.7).all()


def test_score_sums_over_masked_words_and_ranks_ordered_text_above_shuffled(
    spark, model
):
    words = phrases(5000).split()
    texts = [
        " ".join(words),
        " ".join(random.Random(0).sample(words, len(words))),
        "unseen",
        "a b",
    ]
    scores_df = score_pseudo_likelihood(documents(spark, enumerate(texts)), model)
    rows = sorted(scores_df.collect())
    network = WindowNetwork(model.parameters)
    for text, row in zip(texts, rows):
        _, tokens, log_shares = model.examples(WordBatch([text]))
        padded = np.array([PAD_TOKEN_ID] * 2 + list(tokens) + [PAD_TOKEN_ID] * 2)
        token_log_probs = [
            network.log_probabilities(
                padded[None, n + 2 + np.array(CONTEXT_OFFSETS)], tokens[n : n + 1]
            )[0]
            for n in range(len(tokens))
        ]
        expected = sum(token_log_probs) + log_shares.sum()
        assert row.log_likelihood == pytest.approx(
            expected, rel=1e-5, abs=1e-6 * len(tokens)
        )
    assert rows[0].pseudo_perplexity < 2 and rows[1].pseudo_perplexity > 60
    assert "Exchange" not in get_executed_plan(scores_df)


def test_large_vocabulary_scores_match_unigram_counts(spark):
    # The synthetic vocabulary is too large for the task-local lookup alone.
    texts = [
        " ".join(f"w{n}x{k % 3000}" for k in range(3000 + 9 * n)) for n in range(100)
    ]
    rows = [*enumerate(texts), (0, texts[0]), (1, ""), (100, "w1x0")]
    counts = Counter(word for _, text in rows for word in text.split())
    total = counts.total() + sum(count == 1 for count in counts.values()) + 1
    docs_df = documents(spark, rows)
    unigram_model = train_masked_model(docs_df, n_phases=0)

    scores = sorted(score_pseudo_likelihood(docs_df, unigram_model).collect())
    expected = [
        sum(math.log(counts[w] / total) for w in text.split())
        for _, text in sorted(rows)
    ]
    assert [row.log_likelihood for row in scores] == pytest.approx(expected, rel=1e-6)

    unseen_df = documents(spark, [(n, f"unseen{n}") for n in range(200)])
    scores = score_pseudo_likelihood(unseen_df, unigram_model).collect()
    assert all(-math.inf < row.log_likelihood < math.log(1 / total) for row in scores)


def test_scores_are_independent_of_head_tail_vocabulary_split(spark, monkeypatch):
    # Synthetic words that repeat within and across documents.
    samples = (random.Random(n).choices(range(4000), k=900) for n in range(30))
    texts = [" ".join(f"w{word_id}" for word_id in word_ids) for word_ids in samples]
    docs_df = documents(spark, [*enumerate(texts, 10), *EDGE_CASE_TEXTS])
    scores = []
    for head_words in (10_000, 1_000):
        monkeypatch.setattr(pseudo_likelihood, "HEAD_WORDS", head_words)
        trained_model = train_masked_model(docs_df, n_phases=1)
        rows = score_pseudo_likelihood(docs_df, trained_model).collect()
        assert (trained_model.tail is None) == (head_words == 10_000)
        assert count_ids(rows) == count_ids(docs_df.collect())
        scores.append(sorted(row.log_likelihood for row in rows))
    assert scores[1] == pytest.approx(scores[0])


def test_scores_edge_case_documents(odd_docs):
    rows = score_pseudo_likelihood(odd_docs, train_masked_model(odd_docs)).collect()
    assert count_ids(rows) == count_ids(EDGE_CASE_TEXTS)
    assert max(row.n_words for row in rows) == 120_000
    for row in rows:
        if row.n_words:
            assert -math.inf < row.log_likelihood < 0
        else:
            assert (row.log_likelihood, row.pseudo_perplexity) == (0, None)


def test_empty_input_returns_no_scores(no_docs):
    assert score_pseudo_likelihood(no_docs, train_masked_model(no_docs)).collect() == []
