"""Batched byte-level BPE tokenization using a vocabulary in tiktoken format."""

import base64
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from tillbook.llm.arrays import lengths_to_offsets

# Pre-tokenization pattern for GPT-2-style byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPACE, _DELETE = 0x20, 0x7F
# Word delimiter for batch encoding. It contains a split boundary, so it cannot occur in a word.
_WORD_END = "< >"


class ByteBpe:
    """Byte-level BPE tokenizer.

    ``end_id`` is the end-of-text token, the first ID after the vocabulary. ``dtype`` is wide enough
    for every token ID.
    """

    def __init__(self, path: str) -> None:
        entries = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.end_id = max(ranks.values()) + 1
        self.dtype = np.dtype("<u2" if self.end_id < 1 << 16 else "<u4")
        self.encoding = tiktoken.Encoding(
            Path(path).name,
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={_WORD_END: self.end_id},
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token IDs, with ``end_id`` after each text, and the text offsets.

        No token spans a visible character followed by a space, so texts are split at those
        boundaries and each distinct word is encoded only once.
        """
        text_bytes = texts.cast(pa.binary()).to_pylist()
        data = np.frombuffer(b"".join(text_bytes), np.uint8)
        text_offsets = lengths_to_offsets(list(map(len, text_bytes)))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (data[1:] == _SPACE) & (data[:-1] > _SPACE) & (data[:-1] < _DELETE)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, *map(pa.py_buffer, (boundaries, data))
        )
        words = words.dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        token_offsets = ids.offsets.to_numpy()[
            np.searchsorted(boundaries, text_offsets)
        ]
        terminated_ids = np.insert(
            ids.values.to_numpy(), token_offsets[1:], self.end_id
        )
        return terminated_ids, token_offsets + np.arange(len(token_offsets))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        word_list = pa.ListArray.from_arrays([0, len(words)], words.cast(pa.string()))
        joined = pc.binary_join(word_list, _WORD_END)[0].as_py() + _WORD_END
        ids = self.encoding.encode_to_numpy(joined, allowed_special="all")
        end_indices = np.flatnonzero(ids == self.end_id)
        offsets = np.append(0, end_indices - np.arange(len(end_indices)))
        return pa.LargeListArray.from_arrays(
            offsets, np.delete(ids, end_indices).astype(self.dtype)
        )
