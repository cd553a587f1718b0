import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    count_ids,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)
from tillbook.llm import queries
from tillbook.llm.calibration import Sigmoid
from tillbook.llm.corpus import sample_labelled_examples, read_corpus
from tillbook.llm.toxicity import (
    DEFAULT_THRESHOLD,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tillbook.llm.words import WordBatch

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic placeholders for toxic words.
TOXIC_WORDS = ["zyxqwv", "qwzzjx", "xxjvqy"]


def generate_toxic_text(seed: int, n_words: int = 150) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, n_words).split(" ")
    for _ in range(1 + n_words // 50):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on data with many near-duplicates, plus edge-case texts and labels."""
    texts = [
        (100 + n, generate_text(n, 150) if n % 6 else generate_toxic_text(n))
        for n in range(900)
    ]
    labels = [(100 + n, int(n % 6 == 0)) for n in range(900)]
    texts += [
        (2000 + n, f"{generate_toxic_text(0)} copy{n}") for n in range(300)
    ] + EDGE_CASE_TEXTS[:-2]
    labels += [(2000 + n, 1) for n in range(300)]
    labels += [
        (1, 0),
        (2, 0),
        (4, None),
        (5, 0),
        (5, 0),
        (6, 7),
        (None, 1),
        (100, 0),
        (-1, 1),
    ]
    return train_toxicity_model(
        with_conflicting_columns(documents(spark, texts)),
        with_conflicting_columns(
            spark.createDataFrame(labels, LABELS_SCHEMA).coalesce(1)
        ),
    )


@settings(deadline=None)
@given(
    texts=st.lists(st.text("aAbÉé漢9 _,\n\x00«", max_size=12), min_size=1, max_size=6)
)
def test_word_counts_and_hash_equality_match_regex_tokenization(texts):
    expected_words = [re.findall(r"[^\W_]+", text.lower()) for text in texts]
    batch = WordBatch(texts)
    flat_words = sum(expected_words, [])
    assert list(batch.counts) == list(map(len, expected_words))
    for length in (None, 2):
        hashes = batch.hashes(length).tolist()
        prefixes = [word[:length] for word in flat_words]
        assert list(map(hashes.index, hashes)) == list(map(prefixes.index, prefixes))


def test_calibration_recovers_known_sigmoid_parameters():
    rng = np.random.default_rng(0)
    raw_scores = rng.normal(1, 2, 20_000)
    fitted = Sigmoid(1, 0).refitted(
        raw_scores, rng.random(20_000) < Sigmoid(3, -4)(raw_scores)
    )
    assert (fitted.slope, fitted.intercept) == pytest.approx((3, -4), rel=0.1)


def test_both_class_models_are_normalized_for_every_context(model):
    tables = model.models
    out_of_vocab_mass = tables.spellings.values[-1] * 2**31
    assert tables.words.values.sum(axis=0) + out_of_vocab_mass == pytest.approx([1, 1])
    totals = tables.backoffs.values.copy()
    context_indices = tables.backoffs.keys.get_indexer(
        tables.bigrams.keys.to_numpy() >> 32
    )
    np.add.at(totals, context_indices, tables.bigrams.values[:-1])
    assert totals == pytest.approx(1)


def test_classifies_held_out_texts_regardless_of_toxic_word_position(spark, model):
    toxic = [generate_toxic_text(n, n % 400 + 5) for n in range(5000, 5200)]
    toxic += [
        f"{generate_text(1, 20_000)} {generate_toxic_text(2, 40_000)}",
        f"{generate_text(3, 20)} ZYXQWVish!",
    ]
    clean = [generate_text(n, n % 400 + 1) for n in range(6000, 6400)] + [
        generate_text(0, 150),
        "unseen words",
    ]
    scores_df = score_toxicity(documents(spark, enumerate(toxic + clean)), model)
    flagged_ids = [
        row.doc_id for row in scores_df.collect() if row.score >= DEFAULT_THRESHOLD
    ]
    assert flagged_ids == list(range(len(toxic)))
    assert "Exchange" not in get_executed_plan(scores_df)


def test_edge_case_documents_score_low_and_pass_filter_unchanged(
    model, odd_docs, no_docs
):
    rows = score_toxicity(odd_docs, model).collect()
    assert count_ids(rows) == count_ids(EDGE_CASE_TEXTS)
    assert all(0 <= row.score < 0.2 for row in rows)
    filtered_df = drop_toxic(odd_docs, model)
    assert filtered_df.collect() == odd_docs.collect()
    assert get_executed_plan(filtered_df).count("class_likelihoods") == 1
    assert (
        score_toxicity(no_docs, model).collect()
        == drop_toxic(no_docs, model).collect()
        == []
    )


def test_empty_training_set_yields_low_scores(spark, odd_docs, no_docs):
    empty_model = train_toxicity_model(
        no_docs, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert all(
        0 < row.score < 0.2 for row in score_toxicity(odd_docs, empty_model).collect()
    )


def test_downsamples_only_classes_above_limit(spark):
    labels_df = spark.range(20_000).selectExpr("id AS doc_id", "int(id < 300) AS toxic")
    sampled_df = sample_labelled_examples(
        labels_df.select("doc_id"), labels_df, "toxic", at_most=1000
    )
    assert dict(sampled_df.groupBy("label").count().collect()) == {
        0: pytest.approx(1000, 0.1),
        1: 300,
    }


def test_held_out_accuracy_on_corpus(spark, corpus):
    scores_df = queries.toxicity_scores(spark, corpus).where("held_out")
    labelled_pdf = scores_df.join(
        read_corpus(spark, corpus, "labels"), "doc_id"
    ).toPandas()
    positive_rates = labelled_pdf.groupby("toxic").predicted.mean()
    assert positive_rates[0] <= 0.02 and positive_rates[1] >= 0.8
