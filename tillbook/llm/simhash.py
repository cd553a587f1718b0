"""Near-duplicate text detection using SimHash fingerprints and BK-trees.

Fingerprints are deduplicated first, so exact duplicates add no search cost. Fingerprints within a
small Hamming distance match on whole blocks of bits, which serve as shard keys (Manku, Jain and Das
Sarma, 2007). Each shard is indexed by one BK-tree, or several if it is oversized, and each tree is
queried with its shard's fingerprints. The search is exact: no link is missed at any corpus size.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.bk_tree import BITS, BKTree
from tillbook.llm.components import connected_components, spanning_edges
from tillbook.llm.corpus import document_key, unique_column_name, sanitize_text
from tillbook.storage.folders import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
TREE_NODES = 1024
# Broadcast the trees if their total size is within this limit. Otherwise, shuffle them by shard.
MAX_BROADCAST_BYTES = 8 << 20

_NODE_BYTES = 13
_SHINGLE_BATCH_SIZE = 1 << 15
_TREE_SCHEMA = "shard long, tree long, nodes array<long>, parents array<int>, distances array<tinyint>"


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bitwise strict majority of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A-Z are lowercased. A text with too few words
    forms a single shingle, and a text with no words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash_bits(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprint(text.as_py() or b"", shingle_words) for text in texts
        ]
        return pa.array(fingerprints, pa.int64())

    return simhash_bits(text.cast("binary"))


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tree_nodes: int = TREE_NODES,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the component.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. The output has
    one row per input row. Null and empty texts have fingerprint 0 and are linked as usual. Rows
    with a null id are linked too, but ``component_id`` is null only if all ids in the group are.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words)
    return fingerprints.join(
        _select_representatives(fingerprints, max_distance, tree_nodes), "fingerprint"
    ).select(
        "key.doc_id", "fingerprint", F.col("first.key.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``group_by_simhash`` group, unchanged, choosing the smallest id.

    Ties between different texts with that id are broken by hash. Null and empty texts share a group.
    """
    key_col = unique_column_name(docs, "key")
    representatives = _select_representatives(
        _fingerprint_documents(docs, shingle_words), max_distance, TREE_NODES
    )
    keys_to_keep = representatives.filter(F.col("first") == F.col("own")).select(
        F.col("first.key").alias(key_col)
    )
    unique_docs = docs.withColumn(key_col, document_key()).dropDuplicates([key_col])
    return unique_docs.join(keys_to_keep, key_col, "left_semi").drop(key_col)


def find_near_duplicate_links(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tree_nodes: int = TREE_NODES,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct fingerprints.

    The edges produce the same connected components as the full set of near-duplicate pairs.
    """
    if not 0 <= max_distance < BITS // 2:
        raise ValueError(f"max_distance must be from 0 to {BITS // 2 - 1}")
    n_fingerprints = fingerprints.count()
    masks = _block_masks(n_fingerprints, max_distance, tree_nodes // 4)
    n_shards = 2 * n_fingerprints // tree_nodes + 1
    shard_ids = [
        F.pmod(F.xxhash64(F.col("fingerprint").bitwiseAND(mask)), n_shards)
        + mask_index * n_shards
        for mask_index, mask in enumerate(masks)
    ]
    sharded = fingerprints.select(
        "fingerprint", F.explode(F.array(*shard_ids)).alias("shard")
    )
    tree_counts = sharded.groupBy("shard").agg(
        F.ceil(F.count("*") / tree_nodes).alias("n_trees")
    )
    # Group by a single struct column so Spark spreads a skewed shard's trees across tasks.
    tree_key = F.struct(
        "shard", F.pmod(F.xxhash64("fingerprint"), "n_trees").alias("tree")
    )
    trees = materialize(
        sharded.join(materialize(tree_counts, "sizes"), "shard")
        .groupBy(tree_key.alias("place"))
        .agg(F.collect_list("fingerprint").alias("nodes"))
        .select("place.*", "nodes")
        .mapInArrow(_build_trees, _TREE_SCHEMA),
        "trees",
    )
    probes = trees.select(
        "shard", F.col("tree").alias("block"), F.col("nodes").alias("probes")
    )
    can_broadcast = n_fingerprints * len(masks) * _NODE_BYTES <= max_broadcast_bytes
    return (
        probes.join(F.broadcast(trees) if can_broadcast else trees, "shard")
        .filter(F.col("block") <= F.col("tree"))
        .repartition("shard", "tree", "block")
        .mapInArrow(partial(_search_trees, radius=max_distance), "a long, b long")
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash(sanitize_text(), shingle_words).alias("fingerprint")
    return materialize(
        docs.select(document_key().alias("key"), fingerprint), "fingerprints"
    )


def _select_representatives(
    fingerprints: DataFrame, max_distance: int, tree_nodes: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its representative documents.

    ``own`` is the smallest document key for the fingerprint and ``first`` is the smallest in its
    connected component. Null ids sort last.
    """
    nulls_last_key = F.struct(F.col("key.doc_id").isNull().alias("is_null"), "key")
    vertices = fingerprints.groupBy("fingerprint").agg(
        F.min(nulls_last_key).alias("own")
    )
    vertices = materialize(vertices, "distinct")
    roots = connected_components(
        find_near_duplicate_links(vertices, max_distance, tree_nodes)
    )
    components = vertices.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    representatives = materialize(
        components.groupBy("root").agg(F.min("own").alias("first")), "firsts"
    )
    return components.join(representatives, "root")


def _block_masks(
    n_fingerprints: int, max_distance: int, max_collisions: int
) -> list[int]:
    """Return bit masks such that any two near-duplicate fingerprints match under at least one.

    More blocks produce more and wider masks. Blocks are added, up to a limit, while more than
    ``max_collisions`` unrelated fingerprints are expected to share a masked value.
    """
    for n_matching_blocks in range(1, 5):
        n_blocks = max_distance + n_matching_blocks
        if n_fingerprints >> (BITS * n_matching_blocks // n_blocks) <= max_collisions:
            break
    blocks = [
        sum(1 << bit for bit in range(first_bit, BITS, n_blocks))
        for first_bit in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, n_matching_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = [BKTree.of(nodes.values.to_numpy()) for nodes in batch["nodes"]]
        parents = pa.array([tree.parents for tree in trees], pa.list_(pa.int32()))
        distances = pa.array([tree.distances for tree in trees], pa.list_(pa.int8()))
        yield batch.append_column("parents", parents).append_column(
            "distances", distances
        )


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(*batch.select(["probes", *BKTree._fields]).columns):
            probes, *tree_arrays = (cell.values.to_numpy() for cell in row)
            tree = BKTree(*tree_arrays)
            probe_indices, node_indices = tree.within(probes, radius)
            vertex_ids = np.concatenate([probes, tree.nodes])
            yield pa.record_batch(
                spanning_edges(vertex_ids, probe_indices, len(probes) + node_indices)
            )
