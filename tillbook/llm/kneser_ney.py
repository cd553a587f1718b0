"""Interpolated Kneser-Ney bigram models for binary text classification, one per class.

For class ``c``::

    P(word | previous) = (discounted count + backoff count of previous * P(word)) / total
    P(word)            = (discounted continuation count + backoff count * P(spelling)) / total

Independently estimated models would differ by chance on every rare n-gram, and that noise would
outweigh the few discriminative n-grams. The models therefore share backoff counts, and an n-gram
uses per-class counts only if they differ significantly. Otherwise its pooled count is split in the
proportions of the next lower order: a bigram falls back to its last word, a word to its stem, and
a stem to the class sizes.

Bigrams also use continuation counts (the number of distinct preceding words), so duplicated
passages count only once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import slice_bounds
from tillbook.llm.words import WordBatch
from tillbook.storage.folders import materialize, scratch_scope

DISCOUNT = 0.75
STEM_LENGTH = 6
# Odds ratio between classes that an n-gram must exceed to use its own per-class counts.
MIN_ODDS_RATIO = 5.0

_START = 0
_WORD_HASH_SPACE = 2.0**31
# Two counts per class: one over all examples and one excluding the holdout set.
_COUNT_INDICES = range(4)


@dataclass(frozen=True)
class _Table:
    """A lookup table with one value per key and class. Missing keys default to the last row."""

    keys: pd.Index
    values: np.ndarray

    @staticmethod
    def of(
        keys: np.ndarray, values: np.ndarray, default: float | np.ndarray
    ) -> "_Table":
        return _Table(pd.Index(keys), np.vstack([values, np.broadcast_to(default, 2)]))

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self.values.take(self.keys.get_indexer(keys), axis=0)


@dataclass(frozen=True)
class ClassModels:
    """Probability and backoff tables for both class models."""

    bigrams: _Table
    backoffs: _Table
    words: _Table
    spellings: _Table

    def log_likelihoods(self, words: WordBatch) -> np.ndarray:
        """Return one row per text with its natural log-likelihood under class 0 and class 1."""
        word_ids = _hash_word_ids(words)
        stem_ids = _hash_word_ids(words, STEM_LENGTH)
        context_ids = words.beside(word_ids, -1, _START)
        lower_order = self.words[word_ids] + self.spellings[stem_ids]
        log_probs = np.log(
            self.bigrams[context_ids << 32 | word_ids]
            + self.backoffs[context_ids] * lower_order
        )
        return np.column_stack([words.sum_by_text(column) for column in log_probs.T])


def train_class_models(
    examples: DataFrame, max_ngrams: int
) -> tuple[ClassModels, ClassModels]:
    """Train one pair of models on all ``examples`` and another excluding the holdout set.

    ``examples`` has ``text``, ``label`` (0 or 1) and the holdout flag ``set_aside``. To bound model
    size, only the ``max_ngrams`` most frequent n-grams of each order are retained. The counts of
    pruned n-grams and singleton bigrams are added to the backoff counts.
    """
    count_cols = [f"count_{i}" for i in _COUNT_INDICES]
    frequency = F.col("count_0") + F.col("count_1")

    def collect_top_ngrams(df: DataFrame, *keys: str) -> pa.Table:
        return df.orderBy(frequency.desc(), *keys).limit(max_ngrams).toArrow()

    bigram_aggs = [
        F.sum(F.getbit("seen", F.lit(i))).alias(count_cols[i]) for i in _COUNT_INDICES
    ]
    continuation_aggs = [F.count_if(F.col(name) > 0).alias(name) for name in count_cols]
    with scratch_scope(examples.sparkSession):
        bigrams = materialize(
            examples.mapInArrow(
                _extract_trigrams,
                "before int, previous int, word int, stem int, seen int",
            )
            .groupBy("before", "previous", "word")
            .agg(F.min("stem").alias("stem"), F.bit_or("seen").alias("seen"))
            .groupBy("previous", "word")
            .agg(F.min("stem").alias("stem"), *bigram_aggs),
            "bigrams",
        )
        contexts = bigrams.groupBy("previous").agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )
        words = bigrams.groupBy("word").agg(
            F.min("stem").alias("stem"), *continuation_aggs
        )
        tables = (
            collect_top_ngrams(bigrams.where(frequency > 1), "previous", "word"),
            collect_top_ngrams(contexts, "previous"),
            collect_top_ngrams(words, "word"),
            bigrams.agg(*continuation_aggs).toArrow(),
        )
    return _estimate_models(*tables, count_cols[:2]), _estimate_models(
        *tables, count_cols[2:]
    )


def _hash_word_ids(words: WordBatch, stem_length: int | None = None) -> np.ndarray:
    return (words.hashes(stem_length) >> np.uint64(33)).view(np.int64)


def _extract_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_holdout = batch["set_aside"].to_numpy(zero_copy_only=False)
        count_masks = np.where(is_holdout, 0b0001, 0b0101) << batch["label"].to_numpy()
        for bounds in slice_bounds(batch["text"]):
            words = WordBatch(batch["text"][bounds].to_pylist())
            word_ids = _hash_word_ids(words)
            columns = {
                "before": words.beside(word_ids, -2, _START),
                "previous": words.beside(word_ids, -1, _START),
                "word": word_ids,
                "stem": _hash_word_ids(words, STEM_LENGTH),
                "seen": count_masks[bounds][words.owners],
            }
            yield pa.record_batch(
                {name: ids.astype(np.int32) for name, ids in columns.items()}
            )


def _estimate_models(
    bigrams: pa.Table,
    contexts: pa.Table,
    words: pa.Table,
    totals: pa.Table,
    count_cols: list[str],
) -> ClassModels:
    def get_counts(table: pa.Table) -> np.ndarray:
        return np.column_stack([table[name].to_numpy() for name in count_cols]).astype(
            np.float64
        )

    def get_ids(table: pa.Table, column: str) -> np.ndarray:
        return table[column].to_numpy().astype(np.int64)

    class_sizes = get_counts(totals)[0] + 1
    class_priors = class_sizes / class_sizes.sum()

    word_ids = get_ids(words, "word")
    word_counts = get_counts(words)
    stem_ids, stem_indices = np.unique(get_ids(words, "stem"), return_inverse=True)
    stem_counts = _sum_rows(stem_indices, word_counts, len(stem_ids))
    stem_ratios = _estimate_rate_ratios(
        stem_counts, np.ones_like(stem_counts), class_priors
    )
    word_ratios = _estimate_rate_ratios(
        word_counts, stem_ratios[stem_indices], class_priors
    )
    word_backoff = class_sizes.sum() - _discount_counts(word_counts).sum()
    word_terms = _discount_counts(word_counts) * word_ratios
    word_total = word_terms.sum(axis=0) + word_backoff
    spelling_prob = word_backoff / word_total / _WORD_HASH_SPACE

    context_ids = get_ids(contexts, "previous")
    context_indices = pd.Index(context_ids).get_indexer(get_ids(bigrams, "previous"))
    bigrams = bigrams.filter(context_indices >= 0)
    context_indices = context_indices[context_indices >= 0]
    bigram_counts = get_counts(bigrams)
    last_word_ids = get_ids(bigrams, "word")
    fallback_ratios = _Table.of(word_ids, word_ratios, 1)[last_word_ids]
    bigram_terms = _discount_counts(bigram_counts) * _estimate_rate_ratios(
        bigram_counts, fallback_ratios, class_priors
    )
    backoffs = np.maximum(get_counts(contexts).sum(axis=1, keepdims=True), 1)
    backoffs -= _sum_rows(
        context_indices, _discount_counts(bigram_counts), len(contexts)
    )
    context_totals = _sum_rows(context_indices, bigram_terms, len(contexts)) + backoffs

    return ClassModels(
        _Table.of(
            context_ids[context_indices] << 32 | last_word_ids,
            bigram_terms / context_totals[context_indices],
            0,
        ),
        _Table.of(context_ids, backoffs / context_totals, 1),
        _Table.of(word_ids, word_terms / word_total, 0),
        _Table.of(stem_ids, stem_ratios * spelling_prob, spelling_prob),
    )


def _discount_counts(counts: np.ndarray) -> np.ndarray:
    return np.maximum(counts.sum(axis=1, keepdims=True) - DISCOUNT, 0)


def _sum_rows(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    sums = [np.bincount(groups, column, n_groups) for column in values.T]
    return np.column_stack(sums).astype(np.float64)


def _estimate_rate_ratios(
    counts: np.ndarray, fallback_ratios: np.ndarray, class_priors: np.ndarray
) -> np.ndarray:
    """Estimate the ratio of each n-gram's per-class rate to its pooled rate.

    Observed ratios are used only if a likelihood-ratio test rejects ``fallback_ratios``. The
    threshold is adjusted for multiple comparisons so that almost no n-gram passes by chance.
    """
    total = counts.sum(axis=1, keepdims=True)
    expected_probs = fallback_ratios * class_priors
    observed_ratios = (counts + class_priors) / (total + 1) / class_priors
    llr_terms = counts * np.log(
        np.maximum(counts, 1) / (np.maximum(total, 1) * expected_probs)
    )
    effect_size = np.abs(np.diff(np.log(observed_ratios / fallback_ratios), axis=1))
    is_significant = llr_terms.sum(axis=1, keepdims=True) > np.log(len(counts) + 1)
    return np.where(
        is_significant & (effect_size > np.log(MIN_ODDS_RATIO)),
        observed_ratios,
        fallback_ratios,
    )
