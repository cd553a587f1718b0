"""A flat proximity graph over one shard of unit vectors, with greedy search and robust pruning.

See Subramanya et al., "DiskANN" (2019). Queries are processed in vectorized batches.
"""

from collections.abc import Iterator

import numpy as np

from tillbook.llm.arrays import lengths_to_offsets, concat_ranges
from tillbook.llm.vectors import fit_centroids, nearest, paired_cosines

_QUERY_BATCH_SIZE = 128
_NODES_PER_MEDOID = 48
_CANDIDATES_PER_EDGE = 3

Edges = tuple[np.ndarray, np.ndarray]


class ProximityGraph:
    """Undirected neighbor graph with a ring through all nodes to guarantee connectivity."""

    def __init__(self, vectors: np.ndarray, edges: Edges) -> None:
        self.vectors = vectors
        nodes = np.arange(len(vectors))
        src = np.append(edges[0], nodes)
        dst = np.append(edges[1], np.roll(nodes, 1))
        edge_keys = np.unique(np.append(src * len(nodes) + dst, dst * len(nodes) + src))
        sources, self._targets = np.divmod(edge_keys, len(nodes))
        self._degrees = np.bincount(sources, minlength=len(nodes))
        self._offsets = lengths_to_offsets(self._degrees)
        # A single medoid would lie in the densest cluster, where a greedy search can get stuck.
        centroids = fit_centroids(
            vectors, len(nodes) // _NODES_PER_MEDOID + 1, n_steps=2
        )
        self.medoids = np.unique(nearest(centroids, vectors, 1))

    def search(
        self,
        queries: np.ndarray,
        beam: int,
        reach: float = np.inf,
        leads: Edges | None = None,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query batch's offset and its cosine similarities to the visited nodes.

        Beam search starts at the medoids and at any extra (query, node) entry points in ``leads``.
        It expands the best frontier node until ``beam`` better nodes have been expanded. Nodes with
        a similarity of at least ``reach`` are always expanded and do not count toward the beam
        width, so the search continues while it finds nodes in range. Unvisited nodes get ``-inf``.
        """
        for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[offset : offset + _QUERY_BATCH_SIZE]
            query_idx = np.repeat(np.arange(len(batch)), len(self.medoids))
            node_idx = np.tile(self.medoids, len(batch))
            if leads is not None:
                in_batch = (leads[0] >= offset) & (leads[0] < offset + len(batch))
                query_idx = np.append(query_idx, leads[0][in_batch] - offset)
                node_idx = np.append(node_idx, leads[1][in_batch])
            yield offset, self._walk(batch, query_idx, node_idx, beam, reach)

    def _walk(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        node_idx: np.ndarray,
        beam: int,
        reach: float,
    ) -> np.ndarray:
        cosines = np.full((len(queries), len(self.vectors)), -np.inf, np.float32)
        frontier = cosines.copy()
        visit_ids = np.zeros(cosines.size, np.int32)
        beam_scores = np.full(
            (len(queries), min(beam, len(self.vectors))), -np.inf, np.float32
        )
        rows = np.arange(len(queries))
        while len(query_idx):
            flat_idx = query_idx * len(self.vectors) + node_idx
            flat_idx = flat_idx[visit_ids[flat_idx] == 0]
            # Deduplicate new (query, node) pairs: keep only the one whose visit id ends up stored.
            visit_ids[flat_idx] = new_ids = np.arange(
                1, len(flat_idx) + 1, dtype=np.int32
            )
            query_idx, node_idx = np.divmod(
                flat_idx[visit_ids[flat_idx] == new_ids], len(self.vectors)
            )
            cosines[query_idx, node_idx] = scores = paired_cosines(
                queries, query_idx, self.vectors, node_idx
            )
            in_range = scores >= reach
            frontier[query_idx, node_idx] = np.where(in_range, -np.inf, scores)

            best = frontier.argmax(axis=1)
            worst = beam_scores.argmin(axis=1)
            active = np.flatnonzero(frontier[rows, best] > beam_scores[rows, worst])
            beam_scores[active, worst[active]] = frontier[active, best[active]]
            frontier[active, best[active]] = -np.inf

            query_idx = np.append(query_idx[in_range], active)
            node_idx = np.append(node_idx[in_range], best[active])
            query_idx = np.repeat(query_idx, self._degrees[node_idx])
            node_idx = self._targets[
                concat_ranges(self._offsets[node_idx], self._degrees[node_idx])
            ]
        return cosines


def build_edges(vectors: np.ndarray, degree: int, beam: int, alpha: float) -> Edges:
    """Build up to ``degree`` outgoing edges per node, sorted by source node.

    Starting from random edges, two passes search for each node and prune the visited candidates.
    The first pass prunes strictly; the second relaxes pruning by ``alpha`` to retain longer edges.
    """
    nodes = np.arange(len(vectors))
    sources = np.repeat(nodes, degree)
    edges = sources, np.random.default_rng(0).permutation(sources)
    for pass_alpha in (1.0, alpha):
        results = ProximityGraph(vectors, edges).search(
            vectors, beam, leads=(nodes, nodes)
        )
        pruned = [
            robust_prune(vectors, offset, cosines, degree, pass_alpha)
            for offset, cosines in results
        ]
        edges = tuple(map(np.concatenate, zip(*pruned)))
    return edges


def robust_prune(
    vectors: np.ndarray, offset: int, cosines: np.ndarray, degree: int, alpha: float
) -> Edges:
    """Select edges for the batch of nodes at ``offset``, given their cosines to visited nodes.

    Candidates are considered nearest first. A candidate is pruned if an already selected neighbor
    is at least ``alpha`` times closer to it than the source node is.
    """
    rows = np.arange(len(cosines))
    cosines[rows, offset + rows] = -np.inf
    n_candidates = min(_CANDIDATES_PER_EDGE * degree, len(vectors))
    candidates = np.argpartition(-cosines, n_candidates - 1, axis=1)[:, :n_candidates]
    order = np.argsort(-np.take_along_axis(cosines, candidates, 1), axis=1)
    candidates = np.take_along_axis(candidates, order, 1)
    # For unit vectors, cosine distance is half the squared Euclidean distance.
    source_dist = 1 - np.take_along_axis(cosines, candidates, 1)
    pairwise_dist = 1 - vectors[candidates] @ vectors[candidates].transpose(0, 2, 1)
    occludes = alpha**2 * pairwise_dist <= source_dist[:, None, :]
    selected = np.isfinite(source_dist)
    for idx in range(n_candidates):
        selected[:, idx + 1 :] &= ~(
            selected[:, idx, None] & occludes[:, idx, idx + 1 :]
        )
    selected &= selected.cumsum(axis=1) <= degree
    return offset + np.nonzero(selected)[0], candidates[selected]
