import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, get_executed_plan
from tillbook.llm.merkle import compare_trees, fingerprint_documents, merkle_tree


def reference_root_hash(text: str | None) -> str:
    def digest(level: str, content: str) -> str:
        return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [""]
    for paragraph in (text or "").split("\n"):
        sections[-1] += digest("paragraph", paragraph)
        if not paragraph or digest("paragraph", paragraph)[0] in "0123":
            sections.append("")
    return digest(
        "root", "".join(digest("section", leaves) for leaves in sections if leaves)
    )


def compare_text_pairs(spark, pairs) -> list:
    texts = spark.createDataFrame(pairs, "old string, new string").coalesce(1)
    trees = texts.select(
        *(merkle_tree(F.col(column)).alias(column) for column in texts.columns)
    )
    return [
        row[0]
        for row in trees.select(compare_trees(F.col("old"), F.col("new"))).collect()
    ]


def test_edge_case_fingerprints_match_reference(odd_docs):
    fingerprints = fingerprint_documents(odd_docs)
    actual = Counter(map(tuple, fingerprints.select("doc_id", "fingerprint").collect()))
    assert actual == Counter(
        (doc_id, reference_root_hash(text)) for doc_id, text in EDGE_CASE_TEXTS
    )
    assert not any(
        operator in get_executed_plan(fingerprints)
        for operator in ("Python", "Arrow", "Exchange")
    )


def test_layout_differences_change_root_hash(spark):
    texts = [
        "a\nb",
        "a\nb\n",
        "\na\nb",
        "a\n\nb",
        "a\r\nb",
        "b\na",
        "ab",
        "a b",
        "A\nb",
        "",
        "\n",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert len({row.fingerprint for row in fingerprint_documents(df).collect()}) == len(
        texts
    )


def test_edit_changes_only_affected_subtree(spark):
    lines = [f"paragraph number {n}" for n in range(30_000)]
    edited = ["a new opening", *lines[:700], "rewritten", *lines[701:]]
    (diff,) = compare_text_pairs(spark, [("\n".join(lines), "\n".join(edited))])
    assert diff.changed_paragraphs == [0, 701]
    assert 2 <= len(diff.changed_sections) <= 4
    assert 0.999 < diff.likeness < 1


def test_tree_comparison_matches_paragraph_multiset_diff(spark):
    rng = random.Random(0)
    lines = ["", "a", "bb", "ccc", "é漢", *map(str, range(12))]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 25))) for _ in range(300)]
    pairs = [
        *zip(texts[::2], texts[1::2]),
        (texts[0], texts[0]),
        (None, ""),
        ("a\nb", "b\na"),
    ]
    for (old, new), diff in zip(pairs, compare_text_pairs(spark, pairs)):
        old_lines, new_lines = (old or "").split("\n"), new.split("\n")
        shared_chars = sum(
            len(line) + 1
            for line in (Counter(old_lines) & Counter(new_lines)).elements()
        )
        assert diff.likeness == pytest.approx(
            2 * shared_chars / (len(old or "") + len(new) + 2)
        )
        changed = Counter(new_lines[index] for index in diff.changed_paragraphs)
        assert changed == Counter(new_lines) - Counter(old_lines)


def test_empty_input_returns_no_fingerprints(no_docs):
    assert fingerprint_documents(no_docs).collect() == []
