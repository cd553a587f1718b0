"""NumPy and Arrow helpers for code that runs inside tasks."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer to 64 bits using the SplitMix64 finalizer."""
    hashes = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    hashes ^= hashes >> np.uint64(31)
    return hashes


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def slice_bounds(texts: pa.Array, n_bytes: int = 1 << 19) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of about ``n_bytes`` to limit memory usage."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1]
    slice_starts = np.unique(byte_offsets // n_bytes, return_index=True)[1].tolist()
    return map(slice, slice_starts, [*slice_starts[1:], len(texts)])


def iter_text_slices(texts: pa.Array) -> Iterator[list[str]]:
    """Iterate over a batch of texts in chunks of bounded byte size."""
    return (texts[bounds].to_pylist() for bounds in slice_bounds(texts))


def code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
