"""Per-task processing of the embedding shards and shard pairs assigned by ``embedding_dedup``."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import lengths_to_offsets
from tillbook.llm.clusters import Clusters
from tillbook.llm.components import spanning_edges
from tillbook.llm.proximity_graph import Edges, ProximityGraph, build_edges
from tillbook.llm.vectors import (
    nearest,
    paired_cosines,
    iter_row_blocks,
    normalize_vectors,
)

NO_CORE = -1

# Searches run in single precision, so they use a slightly lower threshold than links do.
_SEARCH_SLACK = 1e-3
_CORE_MARGIN = 1e-9


@dataclass(frozen=True)
class GraphSettings:
    """Settings for the graph index and its recall audit.

    Each vector is assigned to its ``overlap`` nearest clusters, of about ``cluster_rows`` rows
    each. Clusters larger than ``shard_rows`` are split. Clustering uses at most ``max_centroids``
    centroids, fitted on at most ``sample_rows`` vectors.

    Recall must reach ``min_recall`` in two strata: vectors in cores or in components larger than
    ``large_component``, and all other vectors. About ``audit_rows`` probes per stratum are compared
    with all vectors. Sampling continues until ``audit_linked_rows`` probes have links or the
    stratum is exhausted.
    """

    overlap: int = 3
    cluster_rows: int = 1024
    shard_rows: int = 2560
    degree: int = 16
    beam: int = 16
    alpha: float = 1.2
    max_centroids: int = 2_048
    sample_rows: int = 100_000
    audit_rows: int = 2_000
    min_recall: float = 0.95
    audit_linked_rows: int = 200
    large_component: int = 16


@dataclass(frozen=True)
class ShardProcessor:
    """Executor-side cluster assignment, graph construction and search.

    Input rows have a ``node``, its ``vector``, a duplicate count (``weight``) and a hash (``draw``).
    """

    clusters: Clusters
    threshold: float
    settings: GraphSettings

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add columns for each row's nearest ``clusters`` and its ``core``.

        A centroid's core contains the vectors within half the threshold angle of it. By the
        triangle inequality, every pair of vectors in a core is linked.
        """
        core_threshold = math.cos(math.acos(self.threshold) / 2) + _CORE_MARGIN
        for batch in batches:
            vectors = self._vectors(batch)
            centroid_ids = nearest(vectors, self.clusters.centroids, 1)[:, 0]
            in_core = (
                np.einsum("ij,ij->i", vectors, self.clusters.centroids[centroid_ids])
                > core_threshold
            )
            in_core &= _vector_dimensions(batch) == vectors.shape[1]
            clusters = self.clusters.nearest(vectors, self.settings.overlap)
            cluster_lists = pa.array(list(clusters), pa.list_(pa.int32()))
            cores = pa.array(np.where(in_core, centroid_ids, NO_CORE), pa.int32())
            yield batch.append_column("clusters", cluster_lists).append_column(
                "core", cores
            )

    def build(self, shard: pa.Table) -> pa.Table:
        """Build a shard's proximity graph and return each ``node`` with its ``neighbours``."""
        shard = shard.sort_by("draw")
        settings = self.settings
        vectors = self._vectors(shard).astype(np.float32)
        sources, targets = build_edges(
            vectors, settings.degree, settings.beam, settings.alpha
        )
        offsets = lengths_to_offsets(np.bincount(sources, minlength=len(shard))).astype(
            np.int32
        )
        neighbours = pa.ListArray.from_arrays(
            offsets, shard["node"].to_numpy()[targets]
        )
        return pa.table({"node": shard["node"], "neighbours": neighbours})

    def search(self, rows: pa.Table) -> pa.Table:
        """Query the graph of ``is_host`` rows with the other rows, or self-join if there are none.

        Returns ``n_links`` per ``node``, plus ``partner`` edges that form a spanning forest.
        """
        rows = rows.sort_by([("is_host", "descending"), ("draw", "ascending")])
        nodes = rows["node"].to_numpy()
        weights = rows["weight"].to_numpy()
        n_links = np.zeros(len(rows), np.int64)
        indices = np.arange(len(rows))
        forest = {"a": indices[:0], "b": indices[:0]}
        for a, b in self._links(rows):
            np.add.at(n_links, a, weights[b])
            np.add.at(n_links, b, weights[a])
            forest = spanning_edges(
                indices, np.append(forest["a"], a), np.append(forest["b"], b)
            )
        partners = nodes.copy()
        partners[forest["a"]] = nodes[forest["b"]]
        links = pa.table({"node": nodes, "n_links": n_links, "partner": partners})
        return links.filter(n_links > 0)

    def count_exactly(
        self, probes: pa.Table, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count each probe's links (``n_true``) in ``batches`` by brute force, for the audit."""
        probe_vectors = self._vectors(probes)
        probe_nodes = probes["node"].to_numpy()
        n_true = np.zeros(len(probes), np.int64)
        for batch in batches:
            for block in iter_row_blocks(len(batch), len(probes)):
                rows = batch[block]
                row_idx, probe_idx = np.nonzero(
                    self._vectors(rows) @ probe_vectors.T >= self.threshold
                )
                is_link = rows["node"].to_numpy()[row_idx] != probe_nodes[probe_idx]
                is_link &= (
                    _vector_dimensions(rows)[row_idx]
                    == _vector_dimensions(probes)[probe_idx]
                )
                np.add.at(
                    n_true,
                    probe_idx[is_link],
                    rows["weight"].to_numpy()[row_idx[is_link]],
                )
        yield pa.record_batch({"node": probe_nodes, "n_true": n_true}).filter(
            n_true > 0
        )

    def _links(self, rows: pa.Table) -> Iterator[Edges]:
        """Yield the candidate pairs that pass verification in double precision.

        To avoid duplicates, a pair is emitted only by its lowest-numbered shared cluster.
        """
        vectors = self._vectors(rows)
        dims = _vector_dimensions(rows)
        clusters = pc.list_flatten(rows["clusters"]).to_numpy().reshape(len(rows), -1)
        lower_clusters = np.where(clusters < rows["cluster"][0].as_py(), clusters, -1)
        candidates = self._candidates(rows, vectors.astype(np.float32))
        for block in iter_row_blocks(
            len(candidates), candidates.shape[1] * clusters.shape[1]
        ):
            a, b = np.nonzero(candidates[block])
            a += block.start
            is_eligible = dims[a] == dims[b]
            for cluster in lower_clusters.T:
                is_eligible &= (cluster[a, None] != clusters[b]).all(axis=1)
            a, b = a[is_eligible], b[is_eligible]
            is_link = paired_cosines(vectors, a, vectors, b) >= self.threshold
            yield a[is_link], b[is_link]

    def _candidates(self, rows: pa.Table, vectors: np.ndarray) -> np.ndarray:
        """Return a mask pairing each row with earlier indexed rows matched in either direction."""
        indexed_rows = rows.filter(rows["is_host"])
        n_indexed = len(indexed_rows)
        query_start = n_indexed % len(rows)
        graph = ProximityGraph(
            vectors[:n_indexed], _edges_into(indexed_rows, indexed_rows)
        )
        seed_edges = _edges_into(rows[query_start:], indexed_rows)
        candidates = np.zeros((len(rows), n_indexed), bool)
        min_cosine = self.threshold - _SEARCH_SLACK
        for offset, cosines in graph.search(
            vectors[query_start:], self.settings.beam, min_cosine, seed_edges
        ):
            candidates[query_start + offset :][: len(cosines)] = cosines >= min_cosine
        candidates[:n_indexed] = np.tril(
            candidates[:n_indexed] | candidates[:n_indexed].T, -1
        )
        return candidates

    def _vectors(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return normalize_vectors(rows["vector"], self.clusters.centroids.shape[1])


def _vector_dimensions(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_value_length(rows["vector"]).to_numpy()


def _edges_into(rows: pa.Table, indexed_rows: pa.Table) -> Edges:
    """Return the merged graph's edges from ``rows`` to ``indexed_rows``, as row indices."""
    sources = np.repeat(
        np.arange(len(rows)), pc.list_value_length(rows["neighbours"]).to_numpy()
    )
    indices = pc.index_in(
        pc.list_flatten(rows["neighbours"]), indexed_rows["node"].combine_chunks()
    )
    targets = indices.fill_null(-1).to_numpy().astype(np.int64)
    return sources[targets >= 0], targets[targets >= 0]
