"""The vocabulary of a SentencePiece BPE model, as arrays that travel with a task."""

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from tillbook.llm.arrays import lengths_to_offsets

SPACE_MARK = "▁"
NO_MERGE = (1 << 24) - 1

# A model that changes any of this (spaces, a ligature, a decomposed accent) cannot be lossless.
_NORMALIZATION_PROBE = " A  ﬁ\te\u0301 "


class PieceModel:
    """Symbols are piece ids, and ``unknown`` for a character that has to be spelled in bytes.

    ``pairs`` lists the symbols that can stand side by side within some piece. For each of them,
    ``merged`` is the piece that they form and ``ranks`` its rank, lowest first, or ``NO_MERGE``.
    Both end with an entry for all other pairs.
    """

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        self.unknown = model.get_piece_size()
        self.prefix = " " if model.normalize("a").startswith(SPACE_MARK) else ""
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        normalized = model.normalize(_NORMALIZATION_PROBE).replace(SPACE_MARK, " ")
        has_bytes = all(map(model.is_byte, self.byte_ids.tolist()))
        if not has_bytes or normalized != self.prefix + _NORMALIZATION_PROBE:
            raise ValueError(f"{path} must have byte fallback and leave text as it is")

        special = (model.is_control, model.is_unknown, model.is_unused, model.is_byte)
        ids = {
            model.id_to_piece(number).replace(SPACE_MARK, " "): number
            for number in range(self.unknown)
            if not any(test(number) for test in special)
        }
        surfaces = {number: piece.encode() for piece, number in ids.items()}
        surfaces |= {
            number: bytes([byte]) for byte, number in enumerate(self.byte_ids.tolist())
        }
        self._surfaces = pa.array(
            [surfaces.get(number, b"") for number in range(self.unknown)]
        )
        self._characters = {
            ord(piece): number for piece, number in ids.items() if len(piece) == 1
        }
        self.lengths = np.ones(self.unknown + 1, np.int64)
        self.lengths[list(ids.values())] = list(map(len, ids))

        merges = {pair: self.unknown for piece in ids for pair in pairwise(piece)}
        for piece, number in ids.items():
            merges.update(
                {(piece[:cut], piece[cut:]): number for cut in range(1, len(piece))}
            )
        merges = {
            self.pair_code(ids[left], ids[right]): number
            for (left, right), number in merges.items()
            if left in ids and right in ids
        }
        scores = np.array([model.get_score(number) for number in range(self.unknown)])
        piece_ranks = np.append(np.unique(-scores, return_inverse=True)[1], NO_MERGE)
        self.pairs = pd.Index(list(merges), dtype=np.int64)
        self.merged = np.array([*merges.values(), self.unknown], np.int32)
        self.ranks = piece_ranks[self.merged].astype(np.int32)

    def pair_code(
        self, left: int | np.ndarray, right: int | np.ndarray
    ) -> int | np.ndarray:
        """The key of two neighbouring symbols in ``pairs``."""
        return left * (self.unknown + 1) + right

    def symbols(self, points: np.ndarray) -> np.ndarray:
        """The symbol of each code point. A literal U+2581 is unknown, lest it decode as a space."""
        table = np.bincount(points)
        present = np.flatnonzero(table)
        table[present] = [
            self._characters.get(point, self.unknown) for point in present.tolist()
        ]
        return table.take(points)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The UTF-8 bytes that each list of ids spells. Control ids and nulls spell nothing."""
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        surfaces = self._surfaces.take(ids.flatten()).fill_null(b"")
        spelled = pc.binary_join(pa.LargeListArray.from_arrays(offsets, surfaces), b"")
        unprefixed = pc.binary_replace_slice(spelled, 0, len(self.prefix), b"")
        return pc.if_else(pc.starts_with(spelled, self.prefix), unprefixed, spelled)
