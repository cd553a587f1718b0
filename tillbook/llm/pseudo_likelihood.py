"""Score documents by masked pseudo-log-likelihood (Salazar et al., 2020).

Each word is masked in turn and predicted from its left and right context, and the document's score
is the sum of those log-probabilities. The model is trained on the whole corpus: word counts cover
all documents, and each document is processed once by a task-local replica of the network. Replica
parameters are averaged between phases. Document text is never shuffled.

Words are identified by their 64-bit hash and counted in a table that grows with the corpus. Only
the most frequent words (the *head*) are sent to the tasks. Counts for the remaining words (the
*tail*) are applied to the scores with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import lengths_to_offsets, slice_bounds, iter_text_slices
from tillbook.llm.corpus import doc_id, sanitize_text
from tillbook.llm.optimizer import Adam
from tillbook.llm.window_network import (
    N_TOKENS,
    PAD_TOKEN_ID,
    CONTEXT_OFFSETS,
    WindowNetwork,
)
from tillbook.llm.words import WordBatch
from tillbook.storage.folders import materialize

# Number of most frequent words looked up locally in each task. Does not affect the scores.
HEAD_WORDS = 1 << 18

_FREQUENT_TOKENS = N_TOKENS - 128
_WORDS_PER_STEP = 4096
_WORD_COUNT_BATCH_SIZE = 1 << 21
_SCORES_SCHEMA = "doc_id long, n_words long, log_likelihood double, rare array<struct<word long, n int>>"


@dataclass(frozen=True)
class MaskedLanguageModel:
    """Network ``parameters``, plus each word's token and share of that token's probability.

    Frequent words have dedicated tokens. Other words share tokens and split a token's probability
    in proportion to their corpus counts. ``tokens`` and ``log_shares`` have one entry per sorted
    hash in ``head``, followed by one per shared token for its words outside the head, whose total
    counts are in ``rest_counts``. ``tail`` holds the count ``n`` of each ``word`` outside the head,
    or is None if there are none. Unseen words get the pseudocount ``unseen_count``.

    The methods run on executors, so they treat every word outside the head as unseen.
    ``score_pseudo_likelihood`` then corrects the scores using the tail counts.
    """

    head: np.ndarray
    tokens: np.ndarray
    log_shares: np.ndarray
    rest_counts: np.ndarray
    unseen_count: float
    tail: DataFrame | None
    parameters: np.ndarray

    def entries(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index into ``tokens`` and ``log_shares`` for each word hash."""
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        indices = np.searchsorted(self.head, unique_hashes)
        in_head = np.searchsorted(self.head, unique_hashes, "right") > indices
        return np.where(
            in_head, indices, len(self.head) + unique_hashes % len(self.rest_counts)
        )[inverse]

    def examples(
        self, words: WordBatch, indices: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's context window, token and log share. Pass ``indices`` to skip lookup."""
        if indices is None:
            indices = self.entries(_hash_words(words))
        tokens = self.tokens[indices]
        log_shares = self.log_shares[indices]
        is_rare = indices >= len(self.head)
        unseen_log_shares = np.log(self.unseen_count / self.rest_counts)
        log_shares[is_rare] += unseen_log_shares[indices[is_rare] - len(self.head)]
        windows = np.column_stack(
            [words.beside(tokens, offset, PAD_TOKEN_ID) for offset in CONTEXT_OFFSETS]
        )
        return windows, tokens, log_shares

    def log_probabilities(
        self, words: WordBatch, indices: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each word's natural log-probability given its context within the same text."""
        windows, tokens, log_shares = self.examples(words, indices)
        network = WindowNetwork(self.parameters)
        log_probs = log_shares.astype(np.float64)
        for start in range(0, len(words), _WORDS_PER_STEP):
            minibatch = slice(start, start + _WORDS_PER_STEP)
            log_probs[minibatch] += network.log_probabilities(
                windows[minibatch], tokens[minibatch]
            )
        return log_probs


def train_masked_model(
    docs: DataFrame, n_phases: int = 3, learning_rate: float = 0.01, seed: int = 0
) -> MaskedLanguageModel:
    """Train for one epoch over ``docs``, split by text hash into ``n_phases`` phases.

    Duplicate rows count once per occurrence. With no words or no phases, the model predicts from
    smoothed counts alone. The weights depend on how ``docs`` is partitioned.
    """
    texts = docs.select(sanitize_text().alias("text"))
    model = _init_model_from_counts(texts, seed)
    for phase in range(n_phases):
        phase_texts = texts.filter(
            F.pmod(F.xxhash64(F.lit(seed), "text"), n_phases) == phase
        )
        rate = learning_rate / (1 + phase)
        train_partition = partial(_train_replica, replace(model, tail=None), rate, seed)
        averaged_params = (
            phase_texts.mapInArrow(
                train_partition, "place int, value float, n_words long"
            )
            .groupBy("place")
            .agg(
                (F.sum(F.col("value") * F.col("n_words")) / F.sum("n_words")).alias(
                    "value"
                )
            )
            .toArrow()
        )
        parameters = model.parameters.copy()
        parameters[averaged_params["place"].to_numpy()] = averaged_params[
            "value"
        ].to_numpy()
        model = replace(model, parameters=parameters)
    return model


def score_pseudo_likelihood(docs: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_words``, total ``log_likelihood`` and ``pseudo_perplexity``.

    The output has one row per input row, including null ids and duplicates. A null text or one with
    no words has log-likelihood 0 and null perplexity. Unseen words get a small nonzero probability.
    """
    texts = docs.select(doc_id(), sanitize_text().alias("text"))
    scores = texts.mapInArrow(
        partial(_score_batches, replace(model, tail=None)), _SCORES_SCHEMA
    )
    if model.tail is not None:
        scores = _with_tail_counts(scores, model)
    perplexity = F.exp(-F.try_divide("log_likelihood", "n_words")).alias(
        "pseudo_perplexity"
    )
    return scores.select("doc_id", "n_words", "log_likelihood", perplexity)


def _score_batches(
    model: MaskedLanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for bounds in slice_bounds(batch["text"]):
            words = WordBatch(batch["text"][bounds].to_pylist())
            hashes = _hash_words(words)
            indices = model.entries(hashes)
            log_likelihoods = words.sum_by_text(model.log_probabilities(words, indices))
            is_rare = indices >= len(model.head)
            rare_counts = _counts_by_text(
                hashes[is_rare], words.owners[is_rare], len(log_likelihoods)
            )
            columns = [
                batch["doc_id"][bounds],
                words.counts,
                log_likelihoods,
                rare_counts,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_words", "log_likelihood", "rare"]
            )


def _counts_by_text(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> pa.ListArray:
    """Return one list per text, holding each distinct ``word`` and its count ``n`` in that text."""
    unique_hashes, word_indices = np.unique(hashes, return_inverse=True)
    pair_keys, counts = np.unique(
        text_indices * len(unique_hashes) + word_indices, return_counts=True
    )
    text_indices, word_indices = np.divmod(pair_keys, len(unique_hashes))
    items = pa.StructArray.from_arrays(
        [unique_hashes[word_indices], counts.astype(np.int32)], ["word", "n"]
    )
    offsets = lengths_to_offsets(np.bincount(text_indices, minlength=n_texts)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, items)


def _with_tail_counts(scores: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Correct the scores to use each tail word's actual count instead of the unseen pseudocount."""
    scores = materialize(
        scores.withColumn("row", F.monotonically_increasing_id()), "scores"
    )
    word_corrections = model.tail.select(
        "word", F.log(F.col("n") / model.unseen_count).alias("gain")
    )
    row_corrections = (
        scores.select("row", F.inline("rare"))
        .join(word_corrections, "word")
        .groupBy("row")
        .agg(F.sum(F.col("n") * F.col("gain")).alias("gain"))
    )
    corrected_score = F.col("log_likelihood") + F.coalesce("gain", F.lit(0.0))
    return scores.join(row_corrections, "row", "left").withColumn(
        "log_likelihood", corrected_score
    )


def _hash_words(words: WordBatch) -> np.ndarray:
    return words.hashes().view(np.int64)


def _iter_words(batches: Iterator[pa.RecordBatch]) -> Iterator[WordBatch]:
    return (
        WordBatch(texts)
        for batch in batches
        for texts in iter_text_slices(batch["text"])
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts, buffering a bounded number of words at a time."""

    def count_hashes(hashes: list[np.ndarray]) -> pa.RecordBatch:
        columns = np.unique(np.concatenate(hashes), return_counts=True)
        return pa.record_batch(list(columns), ["word", "n"])

    buffer, n_buffered = [], 0
    for words in _iter_words(batches):
        buffer.append(_hash_words(words))
        n_buffered += len(words)
        if n_buffered >= _WORD_COUNT_BATCH_SIZE:
            yield count_hashes(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield count_hashes(buffer)


def _init_model_from_counts(texts: DataFrame, seed: int) -> MaskedLanguageModel:
    word, n = F.col("word"), F.col("n")
    partial_counts = texts.mapInArrow(_count_words, "word long, n long")
    word_counts = materialize(
        partial_counts.groupBy(word).agg(F.sum(n).alias("n")), "word-counts"
    )
    vocab_size, n_singletons = word_counts.agg(F.count("*"), F.count_if(n == 1)).first()
    top_words = word_counts.orderBy(n.desc(), word).limit(HEAD_WORDS).toArrow()
    head = top_words["word"].to_numpy()
    counts = top_words["n"].to_numpy()
    n_frequent = min(len(head), _FREQUENT_TOKENS)
    n_shared = N_TOKENS - n_frequent
    head_tokens = np.append(
        np.arange(n_frequent), n_frequent + head[n_frequent:] % n_shared
    )

    # Good-Turing estimate: unseen words occur about as often in total as singletons. Assume they
    # slightly outnumber the observed words, so each gets a lower count than any observed word.
    rest_counts = np.full(n_shared, (n_singletons + 1) / n_shared)
    unseen_count = (n_singletons + 1) / (vocab_size + n_shared)
    tail = None
    if vocab_size > len(head):
        last_word = int(head[-1])
        last_count = int(counts[-1])
        tail = word_counts.filter(
            (n < last_count) | ((n == last_count) & (word > last_word))
        )
        for token, count in (
            tail.groupBy(F.pmod(word, n_shared)).agg(F.sum(n)).collect()
        ):
            rest_counts[token] += count

    order = np.argsort(head)
    tokens = np.append(head_tokens[order], np.arange(n_frequent, N_TOKENS)).astype(
        np.int16
    )
    counts = np.append(counts[order], rest_counts)
    token_counts = np.bincount(tokens, counts)
    log_shares = np.log(counts / token_counts[tokens])
    parameters = WindowNetwork.untrained(token_counts, seed).parameters
    return MaskedLanguageModel(
        head[order], tokens, log_shares, rest_counts, unseen_count, tail, parameters
    )


def _train_replica(
    model: MaskedLanguageModel,
    rate: float,
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    network = WindowNetwork(model.parameters.copy())
    rng = np.random.default_rng(seed)
    optimizer = Adam(network.parameters, rate)
    n_words = 0
    for words in _iter_words(batches):
        windows, tokens, _ = model.examples(words)
        order = rng.permutation(len(words))
        for start in range(0, len(words), _WORDS_PER_STEP):
            minibatch = order[start : start + _WORDS_PER_STEP]
            optimizer.step(network.gradient(windows[minibatch], tokens[minibatch]))
        n_words += len(words)
    if n_words:
        param_indices = np.arange(len(network.parameters), dtype=np.int32)
        columns = [
            param_indices,
            network.parameters,
            np.full(len(param_indices), n_words),
        ]
        yield pa.record_batch(columns, ["place", "value", "n_words"])
