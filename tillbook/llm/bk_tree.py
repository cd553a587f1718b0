"""A Burkhard-Keller tree over 64-bit fingerprints, stored as flat arrays."""

from typing import NamedTuple

import numpy as np

BITS = 64


class BKTree(NamedTuple):
    """A BK-tree rooted at node 0, with each child keyed by its Hamming distance to its parent."""

    nodes: np.ndarray
    parents: np.ndarray
    distances: np.ndarray

    @staticmethod
    def of(fingerprints: np.ndarray) -> "BKTree":
        """Build a tree by inserting the fingerprints in order."""
        values = fingerprints.view(np.uint64).tolist()
        children: dict[tuple[int, int], int] = {}
        parents = np.zeros(len(values), np.int32)
        distances = np.zeros(len(values), np.int8)
        for node in range(1, len(values)):
            current = 0
            while current != node:
                edge = current, (values[current] ^ values[node]).bit_count()
                current = children.setdefault(edge, node)
            parents[node], distances[node] = edge
        return BKTree(fingerprints, parents, distances)

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and node indices of all pairs within Hamming distance ``radius``.

        Traversal is vectorized across queries. At a node with distance ``d``, the triangle
        inequality limits the search to edges keyed ``d - radius`` to ``d + radius``.
        """
        children = np.zeros((len(self.nodes), BITS + 1 + 2 * radius), np.int32)
        keys = self.distances[1:].astype(np.int32) + radius
        children[self.parents[1:], keys] = np.arange(1, len(self.nodes))
        child_windows = np.lib.stride_tricks.sliding_window_view(
            children, 2 * radius + 1, axis=1
        )
        query_idx = np.arange(len(queries), dtype=np.int32)
        node_idx = np.zeros(len(queries), np.int32)
        matches = [np.empty((2, 0), np.int32)]
        while len(query_idx):
            distance = np.bitwise_count(
                (queries[query_idx] ^ self.nodes[node_idx]).view(np.uint64)
            )
            matches.append(
                np.stack([query_idx[distance <= radius], node_idx[distance <= radius]])
            )
            candidates = child_windows[node_idx, distance]
            pair_idx, edge_idx = np.nonzero(candidates)
            query_idx = query_idx[pair_idx]
            node_idx = candidates[pair_idx, edge_idx]
        return tuple(np.hstack(matches))
