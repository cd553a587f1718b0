"""Byte-pair encoding with hash-based merge dropout (Provilkov et al., "BPE-dropout", 2020).

A text is first split into characters. A priority queue holds every adjacent pair that forms a
piece, ordered by rank and then position. The top candidate is popped and either permanently dropped
or merged, which enqueues the new symbol's two pairs. Without dropout, this matches SentencePiece's
segmentation.

No merge spans two characters that are not adjacent in any piece, so the runs between such
boundaries have independent queues. Short runs are processed with vectorized array operations and
long runs with a heap. Both give the same result.
"""

import heapq
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import (
    GOLDEN_GAMMA,
    code_points,
    lengths_to_offsets,
    splitmix64,
)
from tillbook.llm.piece_model import NO_MERGE, PieceModel

_MERGED = -1
_COLUMN_BITS = 7
_EMPTY = NO_MERGE << _COLUMN_BITS
_RUN_WIDTHS = (1, 2, 3, 4, 6, 8, 11, 16, 32, 1 << _COLUMN_BITS)
_UTF8_BOUNDARIES = (0, 0x80, 0x800, 0x10000)


def segment(
    model: PieceModel, texts: Sequence[str], keys: np.ndarray, dropout: float
) -> pa.ListArray:
    """Tokenize each text into piece ids.

    Each merge is skipped with probability ``dropout``, based on a hash of the text's 64-bit key,
    the position in the text and the symbol pair.
    """
    texts = [text and model.prefix + text for text in texts]
    lengths = np.array([len(text) for text in texts], np.int64)
    starts = lengths_to_offsets(lengths)
    char_codes = code_points("".join(texts))
    salts = splitmix64(
        np.repeat(keys - starts[:-1], lengths) + np.arange(len(char_codes))
    )
    symbols = _Merger(model, model.symbols(char_codes), salts, dropout).run(starts[1:])

    positions = np.flatnonzero(symbols != _MERGED)
    symbols = symbols[positions]
    oov_indices = np.flatnonzero(symbols == model.unknown)
    oov_codes = char_codes[positions[oov_indices]]
    token_counts = np.ones(len(symbols), np.int64)
    token_counts[oov_indices] = np.searchsorted(
        _UTF8_BOUNDARIES, oov_codes, side="right"
    )
    ids = np.repeat(symbols.astype(np.int32), token_counts)
    fallback_bytes = np.frombuffer(
        oov_codes.tobytes().decode("utf-32-le").encode(), np.uint8
    )
    ids[ids == model.unknown] = model.byte_ids[fallback_bytes]
    offsets = lengths_to_offsets(token_counts)[np.searchsorted(positions, starts)]
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


class _Merger:
    """In-place BPE merger. A symbol is stored at its first position; the rest hold ``_MERGED``."""

    def __init__(
        self, model: PieceModel, symbols: np.ndarray, salts: np.ndarray, dropout: float
    ) -> None:
        self._model = model
        self._symbols = symbols
        self._salts = salts
        self._skip_below = round(dropout * 2**32)
        self._previous = np.arange(-1, len(symbols))
        # Index in ``model.pairs`` of the pair formed by each symbol and its right neighbor.
        self._entries = np.append(self._look_up(symbols[:-1], symbols[1:]), -1)

    def run(self, text_ends: np.ndarray) -> np.ndarray:
        self._entries[text_ends - 1] = -1
        ends = np.flatnonzero(self._entries < 0) + 1
        lengths = np.diff(ends, prepend=0)
        starts = ends - lengths
        for prev_width, width in pairwise(_RUN_WIDTHS):
            runs = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            self._merge_side_by_side(starts[runs], ends[runs], width)
        for run in np.flatnonzero(lengths > _RUN_WIDTHS[-1]):
            self._merge_with_heap(int(starts[run]), int(ends[run]))
        return self._symbols

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._model.pairs.get_indexer(self._model.pair_code(left, right))

    def _survives(
        self, salt: int | np.ndarray, entry: int | np.ndarray
    ) -> bool | np.ndarray:
        return ((salt ^ entry) * GOLDEN_GAMMA >> 32) & 0xFFFFFFFF >= self._skip_below

    def _merge_side_by_side(
        self, starts: np.ndarray, ends: np.ndarray, width: int
    ) -> None:
        """Merge a batch of runs. ``queue`` has a column of packed (rank, position) keys per run."""
        model = self._model
        symbols = self._symbols
        entries = self._entries
        rows = np.arange(width, dtype=np.int32)[:, None]
        queue = (
            model.ranks[entries[np.minimum(starts + rows, ends - 1)]] << _COLUMN_BITS
            | rows
        )

        def set_rank(
            run: np.ndarray, position: np.ndarray, rank: int | np.ndarray
        ) -> None:
            row = position - starts[run]
            queue.reshape(-1)[row * len(starts) + run] = rank << _COLUMN_BITS | row

        def enqueue_pair(run: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
            entries[left] = entry = self._look_up(symbols[left], symbols[right])
            set_rank(run, left, model.ranks[entry])

        while len(run := np.flatnonzero((top := queue.min(axis=0)) < _EMPTY)):
            left = starts[run] + (top[run] & (1 << _COLUMN_BITS) - 1)
            set_rank(run, left, NO_MERGE)
            entry = entries[left]
            accepted = np.flatnonzero(
                self._survives(self._salts[left], entry.view(np.uint64))
            )
            run, left, piece = (
                run[accepted],
                left[accepted],
                model.merged[entry[accepted]],
            )

            right, next_pos = (
                left + model.lengths[symbols[left]],
                left + model.lengths[piece],
            )
            symbols[left], symbols[right] = piece, _MERGED
            self._previous[next_pos] = left
            set_rank(run, right, NO_MERGE)
            in_bounds = np.flatnonzero(next_pos < ends[run])
            enqueue_pair(run[in_bounds], left[in_bounds], next_pos[in_bounds])
            in_bounds = np.flatnonzero(left > starts[run])
            enqueue_pair(
                run[in_bounds], self._previous[left[in_bounds]], left[in_bounds]
            )

    def _merge_with_heap(self, start: int, end: int) -> None:
        model = self._model
        symbols = self._symbols
        entries = self._entries
        run_entries = entries[start:end]
        heap = sorted(
            zip(
                model.ranks[run_entries].tolist(),
                range(start, end),
                run_entries.tolist(),
            )
        )

        def enqueue_pair(left: int, right: int) -> None:
            code = model.pair_code(symbols.item(left), symbols.item(right))
            entries[left] = entry = (
                model.pairs.get_loc(code) if code in model.pairs else -1
            )
            heapq.heappush(heap, (model.ranks.item(entry), left, entry))

        while heap and heap[0][0] != NO_MERGE:
            _, left, entry = heapq.heappop(heap)
            if entries[left] != entry or not self._survives(
                self._salts.item(left), entry
            ):
                continue
            piece = model.merged[entry]
            right = left + model.lengths.item(symbols[left])
            next_pos = left + model.lengths.item(piece)
            symbols[left], symbols[right] = piece, _MERGED
            entries[left] = entries[right] = -1
            self._previous[next_pos] = left
            if next_pos < end:
                enqueue_pair(left, next_pos)
            if left > start:
                enqueue_pair(self._previous.item(left), left)
