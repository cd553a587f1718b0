import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_components,
    count_ids,
    generate_text,
)
from tillbook.llm import queries
from tillbook.llm.bk_tree import BKTree
from tillbook.llm.components import connected_components
from tillbook.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_links,
    group_by_simhash,
)


def plain_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_near_pairs(fingerprints: np.ndarray, radius: int) -> np.ndarray:
    bits = fingerprints.view(np.uint64)
    return np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= radius)


@pytest.fixture(scope="module")
def fingerprints() -> np.ndarray:
    """Return unrelated fingerprints, near-duplicate chains and a cluster sharing most bits."""
    rng = random.Random(0)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(400))]
    for _ in range(900):
        bits_to_flip = rng.sample(range(64), rng.randint(1, 5))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in bits_to_flip))
    values += [values[5] ^ rng.getrandbits(20) for _ in range(600)]
    return np.array(list(dict.fromkeys(values)), np.uint64).view(np.int64)


@pytest.mark.parametrize("radius", [0, 3, 9])
def test_bk_tree_radius_search_matches_brute_force(fingerprints, radius):
    pairs = zip(*BKTree.of(fingerprints).within(fingerprints, radius))
    assert sorted(pairs) == list(
        map(tuple, brute_force_near_pairs(fingerprints, radius))
    )


@pytest.mark.parametrize(
    ("radius", "tree_nodes", "broadcast_bytes"),
    [(3, 1024, 1 << 20), (3, 16, 0), (9, 16, 0)],
)
def test_links_preserve_components_across_tree_sizes_and_broadcast_thresholds(
    spark, fingerprints, radius, tree_nodes, broadcast_bytes
):
    index_by_value = {value: index for index, value in enumerate(fingerprints.tolist())}
    df = spark.createDataFrame(
        [(value,) for value in index_by_value], "fingerprint long"
    ).coalesce(1)
    links = find_near_duplicate_links(df, radius, tree_nodes, broadcast_bytes).collect()
    actual = reference_components(
        len(index_by_value), [(index_by_value[a], index_by_value[b]) for a, b in links]
    )
    assert actual == reference_components(
        len(index_by_value), brute_force_near_pairs(fingerprints, radius)
    )


def test_long_chain_and_large_star_each_form_one_component(spark):
    chain = random.Random(1).sample(range(200), 200)
    links = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (777, 777),
    ]
    roots = dict(
        connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    )
    star_roots = dict.fromkeys([*range(1001, 3000), 5000], 1000)
    assert roots == dict.fromkeys(range(1, 200), 0) | star_roots


def test_fingerprints_and_groups_match_brute_force(spark, tmp_path):
    texts = [
        f"{generate_text(n % 12, 500)} {generate_text(n, n % 9)}" for n in range(150)
    ]
    texts += [texts[1].upper(), texts[2].replace(" ", " \t\x0b")]
    texts += ["É a b c", "é a b c", "a b", "", None]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    simhashes = np.array(list(map(plain_fingerprint, texts)), np.uint64)
    groups = reference_components(len(texts), brute_force_near_pairs(simhashes, 3))

    actual = sorted(
        map(tuple, queries.simhash_components(spark, str(tmp_path)).collect())
    )

    assert actual == [
        (n, f"{value:016x}", groups[n]) for n, value in enumerate(simhashes)
    ]
    assert len(set(groups)) < len(set(simhashes))


def test_groups_and_deduplicates_edge_case_documents(odd_docs):
    expected = Counter(
        (doc_id, plain_fingerprint(text), doc_id if (text or "").strip() else 1)
        for doc_id, text in EDGE_CASE_TEXTS
    )
    actual = group_by_simhash(odd_docs).collect()
    assert (
        Counter(
            (doc_id, simhash % 2**64, group_id) for doc_id, simhash, group_id in actual
        )
        == expected
    )

    deduplicated = drop_near_duplicates(odd_docs).collect()
    assert count_ids(deduplicated) == Counter([1, 4, 5, 6, 6, None, -7, 2**62, 8])
    assert set(deduplicated) <= set(odd_docs.collect())


def test_empty_input_returns_no_groups(no_docs):
    assert group_by_simhash(no_docs).collect() == []
