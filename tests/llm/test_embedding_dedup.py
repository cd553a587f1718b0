import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import reference_components, with_conflicting_columns
from tillbook.llm.clusters import Clusters
from tillbook.llm.embedding_dedup import group_similar_embeddings
from tillbook.llm.embedding_shards import GraphSettings
from tillbook.llm.proximity_graph import ProximityGraph, build_edges, robust_prune

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(rng, vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Randomly rotate each unit vector to exactly the given cosine similarity with the original."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def generate_test_vectors() -> np.ndarray:
    """Generate pairs just above/below the threshold, chains, duplicates and tight/loose clusters."""
    rng = np.random.default_rng(1)
    base = normalize(rng.normal(size=(900, 48)))
    above_threshold = rotate_to_cosine(rng, base[:200], 0.901)
    tight_cluster = rotate_to_cosine(rng, base[[500] * 600], 0.995)
    loose_cluster = rotate_to_cosine(rng, base[[600] * 250], 0.95)
    neighbours = [
        above_threshold,
        rotate_to_cosine(rng, above_threshold[:50], 0.92),
        rotate_to_cosine(rng, base[200:300], 0.899),
    ]
    return rng.permutation(
        np.vstack([base, *neighbours, base[190:210], tight_cluster, loose_cluster])
    )


def compute_actual_and_expected(spark, vectors: np.ndarray, settings: GraphSettings):
    df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA
    ).coalesce(2)
    actual = (
        group_similar_embeddings(df, settings=settings).orderBy("vec_id").toPandas()
    )
    adjacency = (vectors @ vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)
    return (
        actual,
        adjacency.sum(axis=1),
        np.array(reference_components(len(vectors), np.argwhere(adjacency))),
    )


def test_links_match_brute_force_across_split_shards(spark):
    settings = GraphSettings(cluster_rows=300, shard_rows=200)
    actual, n_links, components = compute_actual_and_expected(
        spark, generate_test_vectors(), settings
    )
    assert (actual.n_links <= n_links).all()
    assert (actual.n_links == n_links).mean() > 0.99
    assert (actual.component_id == components).mean() > 0.99
    assert (components[actual.component_id] == components).all()
    assert (actual.kept == (actual.vec_id == actual.component_id)).all()


def test_audit_expands_index_when_recall_is_below_minimum(spark):
    rng = np.random.default_rng(2)
    base = normalize(rng.normal(size=(300, 32)))
    vectors = np.vstack([base, rotate_to_cosine(rng, base, 0.905)])
    recalls = []
    for min_recall in (0.0, 0.97):
        settings = GraphSettings(
            overlap=1, cluster_rows=30, max_centroids=5, min_recall=min_recall
        )
        actual, n_links, _ = compute_actual_and_expected(spark, vectors, settings)
        recalls.append(actual.n_links.sum() / n_links.sum())
        assert actual.audit_recall[0] == pytest.approx(recalls[-1], abs=1e-5)
    assert recalls[0] < 0.9 and recalls[1] >= 0.97


@pytest.mark.parametrize("audit_rows", [2_000, 20])
def test_dense_cluster_does_not_inflate_audit_recall(spark, audit_rows):
    rng = np.random.default_rng(5)
    base = normalize(rng.normal(size=(900, 32)))
    dense_cluster = rotate_to_cosine(rng, base[[-1] * 1000], 0.999)
    vectors = np.vstack([rotate_to_cosine(rng, base[:30], 0.905), base, dense_cluster])
    settings = GraphSettings(overlap=1, cluster_rows=60, audit_rows=audit_rows)
    actual, n_links, _ = compute_actual_and_expected(spark, vectors, settings)
    pair_recall = actual.n_links[:60].sum() / n_links[:60].sum()
    assert pair_recall >= settings.min_recall
    assert actual.audit_recall[0] == pytest.approx(pair_recall, abs=1e-5)
    assert (~actual.kept[:60]).sum() == actual.n_links[:30].sum()


def test_recall_is_null_when_there_are_no_links(spark):
    df = spark.createDataFrame(
        list(enumerate(np.eye(5).tolist())), EMBEDDINGS_SCHEMA
    ).coalesce(1)
    actual = group_similar_embeddings(df).select("audit_recall")
    assert [row.audit_recall for row in actual.collect()] == [None] * 5
    assert actual.dtypes == [("audit_recall", "double")]


def test_handles_edge_case_rows(spark):
    cases = [
        (1, [1.0, 0.0], 4, 1),
        (2, [1e300, 1e299], 4, 1),
        (3, [1e-320, -0.0], 4, 1),
        (3, [1e-320, -0.0], 4, 1),
        (None, [2.0, 0.0], 4, 1),
        (None, [0.0, 1.0], 0, None),
        (4, [-1.0, 0.0], 0, 4),
        (5, [1.0, 0.0, 0.0], 0, 5),
        (6, [1.0], 0, 6),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    cases += [(10 + n, vector, 0, 10 + n) for n, vector in enumerate(invalid_vectors)]
    df = spark.createDataFrame(
        [case[:2] for case in cases], EMBEDDINGS_SCHEMA
    ).coalesce(2)
    actual = (
        group_similar_embeddings(with_conflicting_columns(df))
        .drop("audit_recall")
        .collect()
    )
    expected = [
        (vec_id, n_links, component_id, vec_id == component_id)
        for vec_id, _, n_links, component_id in cases
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_floats_are_compared_in_double_precision_and_signed_zeros_are_equal(spark):
    # Adjacent float32 values whose cosine similarities to the first row fall on either side of 0.9.
    inside = 0.4843221008777618
    outside = 0.4843221306800842
    vectors = [[1.0, 0.0], [1.0, -0.0], [1.0, inside], [1.0, -outside]]
    df = spark.createDataFrame(
        list(enumerate(vectors)), "vec_id int, embedding array<float>"
    )
    actual = group_similar_embeddings(df.coalesce(1)).select(
        "vec_id", "n_links", "component_id"
    )
    assert sorted(map(tuple, actual.collect())) == [
        (0, 2, 0),
        (1, 2, 0),
        (2, 2, 0),
        (3, 0, 3),
    ]


def test_empty_input_returns_no_groups(spark):
    assert (
        group_similar_embeddings(spark.createDataFrame([], EMBEDDINGS_SCHEMA)).collect()
        == []
    )


def test_few_centroids_yield_many_balanced_clusters_that_colocate_neighbours():
    rng = np.random.default_rng(4)
    vectors = normalize(rng.normal(size=(20_000, 64)))
    clusters = Clusters.fitted(vectors[:5000], 900, max_centroids=30, merge_from=0.9)
    assignments, neighbour_assignments = (
        clusters.nearest(batch, 3)
        for batch in (vectors, rotate_to_cosine(rng, vectors, 0.98))
    )
    assert (
        len(clusters) == 900
        and np.bincount(assignments.ravel()).max() < 3 * assignments.size / 900
    )
    assert (assignments[:, :, None] == neighbour_assignments[:, None, :]).any(
        axis=(1, 2)
    ).mean() > 0.97


def test_robust_prune_drops_edge_dominated_by_shorter_edge():
    angles = np.radians([0, 10, 20, -30])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    for alpha, expected in ((1.2, [1, 3]), (3.0, [1, 2, 3])):
        assert (
            list(robust_prune(vectors, 0, vectors[:1] @ vectors.T, 4, alpha)[1])
            == expected
        )


def test_search_from_medoids_finds_neighbours_without_visiting_most_nodes():
    rng = np.random.default_rng(3)
    vectors = normalize(rng.normal(size=(2500, 64))).astype(np.float32)
    graph = ProximityGraph(vectors, build_edges(vectors, degree=16, beam=16, alpha=1.2))
    queries = rotate_to_cosine(rng, vectors[:500], 0.92).astype(np.float32)
    cosines = np.vstack(
        [block for _, block in graph.search(queries, beam=16, reach=0.9)]
    )
    assert (np.diag(cosines) >= 0.9).mean() > 0.95
    assert np.isfinite(cosines).mean() < 0.25
