"""Near-duplicate detection for embeddings, using a robust-pruned proximity graph.

1. Deduplicate identical vectors into one weighted node.
2. Assign each node to several clusters. Each cluster, or part of a large one, is a shard.
3. Build a graph per shard and merge each node's adjacency lists across its shards.
4. For each node, run a range search over the shards of its clusters, starting from their medoids.
   Verify the candidates in double precision.
5. Audit a sample of nodes against brute force. Links in dense regions are easy to find and would
   mask missed pairs in an overall mean, so ``crowded`` nodes and the rest form separate strata. If
   recall is too low in either, repeat the search with more overlap and a wider beam.

Tasks emit only counts and one link per node, never the full set of pairs. A dense group of
near-duplicates lies in one centroid's *core*, where links are guaranteed and can be counted without
searching, so its cost is linear rather than quadratic in its size. Joins carry only node IDs and
hashes; the vectors are joined in last, just before the task that needs them.
"""

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.clusters import Clusters
from tillbook.llm.components import connected_components
from tillbook.llm.corpus import draw
from tillbook.llm.embedding_shards import NO_CORE, GraphSettings, ShardProcessor
from tillbook.llm.vectors import normalize_vectors
from tillbook.storage.folders import materialize

THRESHOLD = 0.9

_SAMPLES_PER_CLUSTER = 64
# Successive probe batches double in size up to this limit, which bounds memory usage.
_PROBE_BATCH_SIZE = 16_000


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``audit_recall`` for every row.

    Two rows are linked if the cosine similarity of their ``embedding`` is at least ``threshold``.
    ``n_links`` counts the other directly linked rows, including identical vectors and duplicate
    rows. ``component_id`` is the smallest ID in the component, and rows with that ID are marked
    ``kept``. It is null only if every ID in the component is null. Vectors that are null, empty or
    zero, or contain a null or non-finite value, are never linked. Vectors of different dimensions
    are not linked to each other.

    ``audit_recall`` is the lower of the mean recalls inside and outside dense regions. It is null
    if no two distinct vectors are linked, since recall is then undefined.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    vectors = _prepare_vectors(embeddings)
    # The two hashes form a 128-bit vector fingerprint, used to join rows back to their nodes.
    hashes = {
        "draw": F.xxhash64("vector"),
        "check": F.xxhash64(F.lit("check"), "vector"),
    }
    nodes = materialize(
        vectors.dropna(subset="vector")
        .groupBy("vector")
        .agg(F.count("*").alias("weight"), F.min("vec_id").alias("first_id"))
        .withColumns({**hashes, "node": F.monotonically_increasing_id()}),
        "nodes",
    )
    links, roots, recall = _find_links_with_recall(
        nodes.drop("first_id", "check"), threshold, settings
    )
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    node_stats = (
        nodes.join(link_counts, "node", "left")
        .join(roots, "node", "left")
        .fillna({"n_links": 0})
    )
    node_stats = node_stats.drop("vector").withColumn(
        "root", F.coalesce("root", "node")
    )
    min_ids = materialize(
        node_stats.groupBy("root").agg(F.min("first_id").alias("first")), "firsts"
    )
    component_id = F.coalesce("first", "vec_id")
    joined = vectors.withColumns(hashes).join(
        node_stats.join(min_ids, "root"), list(hashes), "left"
    )
    return joined.select(
        "vec_id",
        F.coalesce(F.col("n_links") + F.col("weight") - 1, F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        F.lit(recall).cast("double").alias("audit_recall"),
    )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector``, replacing invalid or zero vectors with null.

    Single-precision vectors are not cast, as they take half the space. Tasks upcast them losslessly.
    """
    vector = F.col("embedding")
    if embeddings.select(vector).dtypes[0][1] != "array<float>":
        vector = vector.cast("array<double>")
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    valid_vector = F.when(
        is_finite & F.exists(vector, lambda value: value != 0), vector
    )
    return embeddings.select(F.col("vec_id").cast("long"), valid_vector).toDF(
        "vec_id", "vector"
    )


def _find_links_with_recall(
    nodes: DataFrame, threshold: float, settings: GraphSettings
) -> tuple[DataFrame, DataFrame, float | None]:
    """Return the links (``node``, ``n_links``, ``partner``), component roots and audited recall."""
    n_nodes, max_dim = nodes.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n_nodes:
        links = nodes.select("node", "weight", "draw").toDF(
            "node", "n_links", "partner"
        )
        return links, _roots(links), None
    processor = ShardProcessor(
        _fit_clusters(nodes, n_nodes, max_dim, threshold, settings), threshold, settings
    )
    clustered_nodes = _assign_clusters(nodes, processor)
    links = materialize(_links(clustered_nodes, processor), "found")
    roots = _roots(links)
    ground_truth = reduce(
        DataFrame.union,
        _sample_ground_truth(
            nodes, _assign_strata(clustered_nodes, roots, settings), processor
        ),
    )
    while True:
        recall = _min_stratum_recall(ground_truth, links)
        is_exhaustive = (
            settings.overlap >= len(processor.clusters) and settings.beam >= n_nodes
        )
        if recall is None or recall >= settings.min_recall or is_exhaustive:
            return (
                links,
                _roots(links) if roots is None else roots,
                recall and round(recall, 6),
            )
        settings = replace(
            settings, overlap=2 * settings.overlap, beam=2 * settings.beam
        )
        processor = replace(processor, settings=settings)
        links = materialize(
            _links(_assign_clusters(nodes, processor), processor), "found"
        )
        roots = None


def _roots(links: DataFrame) -> DataFrame:
    return connected_components(
        links.select(F.col("node").alias("a"), F.col("partner").alias("b"))
    )


def _assign_strata(
    clustered_nodes: DataFrame, roots: DataFrame, settings: GraphSettings
) -> DataFrame:
    """Return ``node``, ``draw`` and a ``crowded`` flag for nodes in a core or a large component."""
    # Add 1 for the root, which has no row of its own.
    component_sizes = roots.groupBy("root").agg((F.count("*") + 1).alias("size"))
    large_components = materialize(
        component_sizes.filter(F.col("size") > settings.large_component), "large"
    )
    is_dense = (F.col("core") != NO_CORE) | F.col("size").isNotNull()
    return materialize(
        clustered_nodes.join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
        .join(large_components, "root", "left")
        .select("node", "draw", is_dense.alias("crowded")),
        "strata",
    )


def _sample_ground_truth(
    nodes: DataFrame, strata: DataFrame, processor: ShardProcessor
) -> Iterator[DataFrame]:
    """Yield batches of exact link counts (``node``, ``n_true``, ``crowded``) for probes with links.

    Each stratum is sampled until enough probes have links or the stratum is exhausted.
    """
    for is_dense, stratum_size in strata.groupBy("crowded").count().collect():
        stratum = strata.filter(F.col("crowded") == is_dense)
        position = draw("draw", F.lit("audit")) * stratum_size
        start = 0
        batch_size = max(processor.settings.audit_rows, 1)
        n_linked = 0
        while start < stratum_size and n_linked < max(
            processor.settings.audit_linked_rows, 1
        ):
            sample = stratum.filter(
                (position >= start) & (position < start + batch_size)
            )
            probes = nodes.join(
                F.broadcast(sample.select("node")), "node", "semi"
            ).toArrow()
            start = start + batch_size
            batch_size = min(2 * batch_size, _PROBE_BATCH_SIZE)
            if not len(probes):
                continue
            partial_counts = nodes.mapInArrow(
                partial(processor.count_exactly, probes), "node long, n_true long"
            )
            ground_truth = materialize(
                partial_counts.groupBy("node").agg(F.sum("n_true").alias("n_true")),
                "audit",
            )
            n_linked += ground_truth.count()
            yield ground_truth.withColumn("crowded", F.lit(is_dense))


def _min_stratum_recall(ground_truth: DataFrame, links: DataFrame) -> float | None:
    links_by_probe = (
        ground_truth.join(links, "node", "left")
        .fillna(0)
        .groupBy("crowded", "node", "n_true")
    )
    recalls = links_by_probe.agg((F.sum("n_links") / F.col("n_true")).alias("recall"))
    stratum_means = recalls.groupBy("crowded").agg(F.avg("recall")).collect()
    return min((mean for _, mean in stratum_means), default=None)


def _fit_clusters(
    nodes: DataFrame, n_nodes: int, dim: int, threshold: float, settings: GraphSettings
) -> Clusters:
    n_clusters = max(1, n_nodes // settings.cluster_rows * settings.overlap)
    n_samples = min(settings.sample_rows, n_clusters * _SAMPLES_PER_CLUSTER)
    sample = _sample(nodes, n_nodes, n_samples, "clusters")["vector"]
    return Clusters.fitted(
        normalize_vectors(sample, dim), n_clusters, settings.max_centroids, threshold
    )


def _sample(nodes: DataFrame, n_nodes: int, n_samples: int, salt: str) -> pa.Table:
    """Sample nodes by hash, filtering first so that each partition does not send a full sample."""
    sample_key = draw("draw", F.lit(salt))
    return (
        nodes.filter(sample_key * n_nodes < 2 * n_samples + 32)
        .orderBy(sample_key)
        .limit(n_samples)
        .toArrow()
    )


def _assign_clusters(nodes: DataFrame, processor: ShardProcessor) -> DataFrame:
    return materialize(
        nodes.mapInArrow(
            processor.place, f"{nodes.schema.toDDL()}, clusters array<int>, core int"
        ),
        "placed",
    )


def _links(clustered_nodes: DataFrame, processor: ShardProcessor) -> DataFrame:
    cluster_members = clustered_nodes.select(
        "node", "draw", "core", F.explode("clusters").alias("cluster")
    )
    n_parts = F.ceil(F.count("*") / processor.settings.shard_rows).alias("n_parts")
    shard_counts = materialize(
        cluster_members.groupBy("cluster", "core").agg(n_parts), "shards"
    )
    shard_key = _shard_key(
        "core", F.pmod(F.xxhash64("draw", "cluster"), "n_parts")
    ).alias("shard")
    shard_assignments = cluster_members.join(shard_counts, ["cluster", "core"]).select(
        "node", shard_key
    )
    shard_members = materialize(shard_assignments, "members")
    adjacency = (
        _repartition_by_key(
            clustered_nodes.select("node", "vector", "draw").join(
                shard_members, "node"
            ),
            "shard",
        )
        .groupBy("shard")
        .applyInArrow(
            lambda shard: processor.build(shard), "node long, neighbours array<long>"
        )
        .groupBy("node")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias(
                "neighbours"
            )
        )
    )
    pair_members = shard_members.join(_pair_shards(shard_counts), "shard")
    pair_assignments = pair_members.select(
        "node", "shard.cluster", "meeting", "is_host"
    )
    search_links = (
        _repartition_by_key(
            clustered_nodes.drop("core")
            .join(adjacency, "node")
            .join(pair_assignments, "node"),
            "meeting",
        )
        .groupBy("meeting")
        .applyInArrow(
            lambda rows: processor.search(rows), "node long, n_links long, partner long"
        )
    )
    return search_links.unionByName(_find_core_links(clustered_nodes))


def _shard_key(core_column: str, part: Column) -> Column:
    return F.struct("cluster", F.col(core_column).alias("core"), part.alias("part"))


def _pair_shards(shard_counts: DataFrame) -> DataFrame:
    """Pair the shards of each cluster, skipping same-core pairs. ``meeting`` is the pair key."""
    query_shard_counts = shard_counts.toDF("cluster", "guest_core", "guest_parts")
    needs_search = (F.col("core") < F.col("guest_core")) | (F.col("core") == NO_CORE)
    index_shard = _shard_key("core", F.col("part"))
    query_shard = _shard_key("guest_core", F.col("guest_part"))
    return (
        shard_counts.join(query_shard_counts, "cluster")
        .filter(needs_search)
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)))
        .withColumn(
            "guest_part", F.explode(F.sequence(F.lit(0), F.col("guest_parts") - 1))
        )
        .filter(index_shard <= query_shard)
        .select(F.array_distinct(F.array(index_shard, query_shard)).alias("meeting"))
        .select("meeting", F.posexplode("meeting").alias("seat", "shard"))
        .select("meeting", "shard", (F.col("seat") == 0).alias("is_host"))
    )


def _find_core_links(clustered_nodes: DataFrame) -> DataFrame:
    core_nodes = clustered_nodes.filter(F.col("core") != NO_CORE)
    aggregations = F.sum("weight").alias("all"), F.min("node").alias("partner")
    core_stats = core_nodes.groupBy("core").agg(*aggregations)
    # Small enough to broadcast: there is at most one core per centroid.
    joined = core_nodes.join(F.broadcast(core_stats), "core")
    return joined.select(
        "node", (F.col("all") - F.col("weight")).alias("n_links"), "partner"
    )


def _repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition with an explicit count so AQE does not coalesce small but CPU-heavy shards."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )
