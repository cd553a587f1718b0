"""A keyed permutation of an arbitrary range, computed element-wise (Black and Rogaway, 2002)."""

import numpy as np

from tillbook.llm.arrays import splitmix64

_N_ROUND_KEYS = 8


def permute(
    indices: np.ndarray, size: int, seed: int, inverse: bool = False
) -> np.ndarray:
    """Map ``indices`` through the permutation of ``range(size)`` determined by ``seed``.

    A Feistel network permutes the smallest domain of even bit width that covers ``range(size)``.
    Out-of-range results are permuted again until they fall within range (cycle walking).
    """
    if len(indices) and not 0 <= indices.min() <= indices.max() < size:
        raise ValueError(f"numbers must lie in range({size})")
    half_bits = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    round_keys = splitmix64(
        splitmix64(np.array([seed])) + np.arange(1, _N_ROUND_KEYS + 1, dtype=np.uint64)
    )
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = permuted[pending] >> half_bits
        right = permuted[pending] & mask
        for key in round_keys[::-1] if inverse else round_keys:
            left, right = right, left ^ (splitmix64(right ^ key) & mask)
        permuted[pending] = right << half_bits | left
        pending = pending[permuted[pending] >= size]
    return permuted.astype(np.int64)
