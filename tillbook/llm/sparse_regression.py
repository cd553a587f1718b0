"""Multinomial logistic regression on binary word n-gram features."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from tillbook.llm.arrays import GOLDEN_GAMMA
from tillbook.llm.optimizer import Adam
from tillbook.llm.words import WordBatch

MAX_NGRAM_LENGTH = 3


class Presence(NamedTuple):
    """A sparse binary matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    n_rows: int

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply this sparse matrix by a dense ``matrix``."""
        product = np.zeros((self.n_rows, matrix.shape[1]), matrix.dtype)
        row_starts = np.flatnonzero(np.diff(self.rows, prepend=-1))
        if len(row_starts):
            product[self.rows[row_starts]] = np.add.reduceat(
                matrix.take(self.columns, axis=0), row_starts
            )
        return product

    def transposed(self, n_columns: int) -> "Presence":
        """Return the transpose."""
        order = np.argsort(self.columns, kind="stable")
        return Presence(self.columns[order], self.rows[order], n_columns)

    def of_row(self, row: int) -> np.ndarray:
        """Return the column indices of the nonzero entries in ``row``."""
        return self.columns[slice(*np.searchsorted(self.rows, [row, row + 1]))]


class NgramVocabulary:
    """Map word n-grams in the given texts to feature indices. Unknown n-grams are ignored."""

    def __init__(self, texts: Sequence[str]) -> None:
        hashes = np.concatenate(
            [ngram_hashes for _, ngram_hashes in _hash_ngrams(WordBatch(texts))]
        )
        self._hashes = pd.Index(np.unique(hashes))

    def __len__(self) -> int:
        return len(self._hashes)

    def features(self, texts: Sequence[str]) -> Presence:
        """Return a binary feature matrix with one row per text and one column per n-gram."""
        flat_indices = []
        for text_indices, ngram_hashes in _hash_ngrams(WordBatch(texts)):
            columns = self._hashes.get_indexer(ngram_hashes)
            in_vocab = np.flatnonzero(columns >= 0)
            flat_indices.append(text_indices[in_vocab] * len(self) + columns[in_vocab])
        return Presence(
            *np.divmod(np.unique(np.concatenate(flat_indices)), len(self)), len(texts)
        )


def fit_softmax(
    features: Presence,
    n_features: int,
    labels: np.ndarray,
    n_classes: int,
    l2_penalty: float = 1e-5,
    n_steps: int = 120,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and biases by minimising the mean log loss with L2 regularisation."""
    features_t = features.transposed(n_features)
    targets = np.eye(n_classes)[labels]
    parameters = np.zeros((n_features + 1, n_classes), np.float32)
    weights = parameters[:-1]
    biases = parameters[-1]
    optimizer = Adam(parameters, rate=0.2)
    for _ in range(n_steps):
        logits = features.times(weights) + biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        logit_grads = (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets
        ) / len(labels)
        weight_grads = features_t.times(logit_grads) + l2_penalty * weights
        optimizer.step(np.vstack([weight_grads, logit_grads.sum(axis=0)]))
    return weights, biases


def _hash_ngrams(words: WordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and hashes of all n-grams, one pair of arrays per n-gram length."""
    ngram_hashes = word_hashes = words.hashes()
    for offset in range(MAX_NGRAM_LENGTH):
        if offset:
            ngram_hashes = (
                ngram_hashes[:-1] * np.uint64(GOLDEN_GAMMA) + word_hashes[offset:]
            )
        text_indices = words.owners[offset:]
        in_same_text = text_indices == words.owners[: len(text_indices)]
        yield text_indices[in_same_text], ngram_hashes[in_same_text]
