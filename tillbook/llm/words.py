"""Vectorized tokenization of a batch of texts into hashed words.

A word is a lowercased run of letters, digits and combining marks. Its stem is its first few
characters.
"""

import unicodedata
from collections.abc import Sequence

import numpy as np

from tillbook.llm.arrays import (
    GOLDEN_GAMMA,
    code_points,
    lengths_to_offsets,
    splitmix64,
)


class WordBatch:
    """The words of a batch of texts, flattened into one sequence.

    ``counts`` holds each text's word count and ``owners`` the index of each word's text.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        char_codes = _normalize_code_points(code_points(f" {' '.join(texts)} "))
        is_word_char = char_codes != 0
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1])
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        self.counts = np.diff(np.searchsorted(self._starts, text_starts))
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        # Polynomial rolling hash: with prefix sums, hashing any substring takes one subtraction.
        self._sums = np.cumsum(char_codes * _powers(GOLDEN_GAMMA, len(char_codes)))
        self._scales = _powers(pow(GOLDEN_GAMMA, -1, 1 << 64), len(char_codes))[
            self._starts
        ]

    def __len__(self) -> int:
        return len(self._starts)

    def hashes(self, stem_length: int | None = None) -> np.ndarray:
        """Return a uint64 hash of every word, or of its first ``stem_length`` characters."""
        ends = self._ends
        if stem_length is not None:
            ends = np.minimum(ends, self._starts + stem_length)
        return splitmix64((self._sums[ends] - self._sums[self._starts]) * self._scales)

    def beside(self, values: np.ndarray, offset: int, fill_value: int) -> np.ndarray:
        """Return the value at ``offset`` from each word, or ``fill_value`` if outside its text."""
        shifted = np.full_like(values, fill_value)
        dst = slice(None, -abs(offset))
        src = slice(abs(offset), None)
        if offset < 0:
            dst, src = src, dst
        np.copyto(shifted[dst], values[src], where=self.owners[dst] == self.owners[src])
        return shifted

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word values for each text."""
        return np.bincount(self.owners, values, len(self.counts)).astype(np.float64)


def _normalize_code_points(char_codes: np.ndarray) -> np.ndarray:
    """Lowercase code points and map word separators to 0."""
    lookup = np.bincount(char_codes).astype(np.uint64)
    for code in np.flatnonzero(lookup).tolist():
        character = chr(code)
        lookup[code] = ord(character.lower()[0]) * (
            unicodedata.category(character)[0] in "LNM"
        )
    return lookup.take(char_codes)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))
