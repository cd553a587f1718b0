"""Soft domain classification with naive Bayes, using only DataFrame operations."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.corpus import document_key, sanitize_text
from tillbook.storage.folders import materialize

# Number of hashed word features. Bounds the size of the broadcast weights table.
N_FEATURES = 1 << 16

# Interpolation weight of the pooled word distribution in each domain's distribution.
_SMOOTHING = 0.1
# Weights are quantized to multiples of this so that sums do not depend on summation order.
_WEIGHT_UNIT = 1e-6
_POSTERIOR_DIGITS = 3


@dataclass(frozen=True)
class DomainClassifier:
    """A trained naive Bayes model.

    ``weights`` has a ``feature`` column and a ``weight_<n>`` column for each ``domains[n]``.
    """

    domains: list[str]
    log_priors: list[float]
    weights: DataFrame


def train_domain_classifier(
    labelled_docs: DataFrame, domains: Sequence[str]
) -> DomainClassifier:
    """Train on the ``labelled_docs`` (``text``, ``domain``) whose domain is in ``domains``.

    Domains with no words in the training data are omitted from the classifier.
    """
    count_cols = [
        F.col(f"count_{domain_index}") for domain_index in range(len(domains))
    ]
    domain_index = (
        F.array_position(F.lit(list(domains)).cast("array<string>"), F.col("domain"))
        - 1
    )
    examples = labelled_docs.select(domain_index.alias("number"), "text").filter(
        "number >= 0"
    )
    feature_counts = materialize(
        examples.select("number", F.explode(_split_words()).alias("word"))
        .filter("word != ''")
        .groupBy(_feature_index().alias("feature"))
        .agg(
            F.count("*").alias("pooled"),
            *(
                F.count_if(F.col("number") == n).alias(f"count_{n}")
                for n in range(len(domains))
            ),
        ),
        "domain-counts",
    )
    pooled_total, *totals = feature_counts.agg(
        F.sum("pooled"), *map(F.sum, count_cols)
    ).first()
    observed_domains = [entry for entry in zip(domains, count_cols, totals) if entry[2]]
    weights = [
        F.log(
            _SMOOTHING
            + (1 - _SMOOTHING) * (count / total) / (F.col("pooled") / pooled_total)
        )
        for _, count, total in observed_domains
    ]
    weight_cols = [
        (w / _WEIGHT_UNIT).cast("long").alias(f"weight_{n}")
        for n, w in enumerate(weights)
    ]
    return DomainClassifier(
        [domain for domain, _, _ in observed_domains],
        [math.log(total / pooled_total) for _, _, total in observed_domains],
        feature_counts.select("feature", *weight_cols),
    )


def domain_posteriors(
    docs: DataFrame, classifier: DomainClassifier, group: Column
) -> DataFrame:
    """Return ``key``, ``group``, ``n_rows``, ``n_tokens`` and ``posteriors`` per distinct document.

    Rows with the same ID, text and ``group`` count as one document. Text is tokenized on ASCII
    whitespace. Tokens are not independent, so their summed weights are divided by the square root
    of the token count. A text with no known words falls back to the priors.
    """
    domain_indices = range(len(classifier.domains))
    is_word = F.col("word") != ""
    weight_sums = (
        docs.select(document_key().alias("key"), group.alias("group"), "text")
        .select("key.*", "group", F.posexplode(_split_words()).alias("place", "word"))
        .withColumn("feature", F.when(is_word, _feature_index()))
        .join(F.broadcast(classifier.weights), "feature", "left")
        .groupBy("doc_id", "text_hash", "group")
        .agg(
            F.count_if(F.col("place") == 0).alias("n_rows"),
            F.count("feature").alias("n_words"),
            *(
                F.sum(F.coalesce(f"weight_{n}", F.lit(0))).alias(f"sum_{n}")
                for n in domain_indices
            ),
        )
        .withColumn("n_tokens", F.expr("n_words div n_rows"))
    )
    damping = F.col("n_rows") * F.sqrt(F.greatest("n_tokens", F.lit(1))) / _WEIGHT_UNIT
    logits = [
        F.col(f"sum_{n}") / damping + classifier.log_priors[n] for n in domain_indices
    ]
    odds = F.transform("logits", lambda logit: F.exp(logit - F.array_max("logits")))
    total = F.aggregate("odds", F.lit(0.0), lambda acc, value: acc + value)
    return (
        weight_sums.withColumn("logits", F.array(*logits).cast("array<double>"))
        .withColumn(
            "odds", F.transform(odds, lambda value: F.round(value, _POSTERIOR_DIGITS))
        )
        .select(
            F.struct("doc_id", "text_hash").alias("key"),
            "group",
            "n_rows",
            "n_tokens",
            F.transform("odds", lambda value: value / total).alias("posteriors"),
        )
    )


def _split_words() -> Column:
    return F.split(sanitize_text(), r"\s")


def _feature_index() -> Column:
    return F.xxhash64("word").bitwiseAND(N_FEATURES - 1)
