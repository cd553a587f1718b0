"""Merkle trees over text, built from native column expressions with no shuffles or Python UDFs.

The leaves are newline-delimited paragraphs. Sections use content-defined chunking: one ends after
an empty paragraph or a paragraph whose hash is in the lowest quarter of the range, so an edit never
shifts boundaries outside its own section. The root hashes the sections. Equal roots mean equal
texts; otherwise, only the sections that differ need to be compared to find the edits.

A tree has a ``root``, a ``size`` and ``sections``. A section has a ``hash``, a ``number`` and
``paragraphs``. A paragraph has a ``hash``, a ``number`` within the text and a ``size``. Numbers
are zero-based, and sizes are in code points plus one for each paragraph terminator.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.corpus import doc_id, sanitize_text

_SECTION_BOUNDARY_THRESHOLD = "4"


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (the root hash) and ``tree`` for every input row.

    Null ids and duplicates are preserved. Null text is treated as empty text: one empty paragraph.
    """
    trees_df = docs.select(doc_id(), merkle_tree(sanitize_text()).alias("tree"))
    return trees_df.select("doc_id", F.col("tree.root").alias("fingerprint"), "tree")


def merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of a text in linear time."""

    def build_leaf(paragraph: Column, idx: Column) -> Column:
        size = (F.length(paragraph) + 1).cast("long")
        return _make_node(hash=_hash("paragraph", paragraph), number=idx, size=size)

    def is_section_end(paragraph: Column, _next_paragraph: Column) -> Column:
        return (paragraph["size"] == 1) | (
            paragraph["hash"] < _SECTION_BOUNDARY_THRESHOLD
        )

    def build_section(paragraphs: Column, idx: Column) -> Column:
        digest = _hash("section", F.array_join(paragraphs["hash"], ""))
        return _make_node(hash=digest, number=idx, paragraphs=paragraphs)

    def build_tree(sections: Column) -> Column:
        root = _hash("root", F.array_join(sections["hash"], ""))
        return _make_node(
            root=root,
            size=_total_size(_flatten_paragraphs(sections)),
            sections=sections,
        )

    leaves = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), build_leaf)
    return _bind_once(
        F.transform(_split_array(leaves, is_section_end), build_section), build_tree
    )


def compare_trees(old: Column, new: Column) -> Column:
    """Return the changes in ``new`` and its similarity to ``old``. Swap them to find deletions.

    The struct holds the indices of the new tree's ``changed_sections`` and ``changed_paragraphs``.
    A moved paragraph does not count as changed, but an extra copy does. ``likeness`` is the Dice
    coefficient over paragraphs, weighted by size. It is symmetric and is 1 for identical texts.
    """

    def build_diff(changed_sections: Column) -> Column:
        old_paragraphs = _flatten_paragraphs(
            _unmatched_nodes(old["sections"], new["sections"])
        )
        return _bind_once(
            _unmatched_nodes(_flatten_paragraphs(changed_sections), old_paragraphs),
            lambda paragraphs: _make_node(
                changed_sections=F.sort_array(changed_sections["number"]),
                changed_paragraphs=F.sort_array(paragraphs["number"]),
                likeness=2
                * (new["size"] - _total_size(paragraphs))
                / (old["size"] + new["size"]),
            ),
        )

    return _bind_once(_unmatched_nodes(new["sections"], old["sections"]), build_diff)


def _unmatched_nodes(nodes: Column, other_nodes: Column) -> Column:
    """Return the multiset difference of ``nodes`` minus ``other_nodes``, matching by hash."""

    def find_unmatched(nodes: Column) -> Column:
        tagged = F.concat(
            F.transform(
                other_nodes,
                lambda other: _make_node(hash=other["hash"], place=F.lit(-1)),
            ),
            F.transform(
                nodes, lambda node, idx: _make_node(hash=node["hash"], place=idx)
            ),
        )
        hash_groups = _split_array(
            F.sort_array(tagged), lambda left, right: left["hash"] != right["hash"]
        )
        return F.transform(
            F.flatten(F.transform(hash_groups, drop_matched)),
            lambda tag: nodes[tag["place"]],
        )

    def drop_matched(tags: Column) -> Column:
        n_others = F.size(F.filter(tags, lambda tag: tag["place"] < 0))
        return F.slice(tags, 2 * n_others + 1, F.size(tags))

    return _bind_once(nodes, find_unmatched)


def _split_array(
    items: Column, is_boundary: Callable[[Column, Column], Column]
) -> Column:
    """Split an array into chunks wherever ``is_boundary`` is true for two adjacent elements."""

    def split(items: Column) -> Column:
        ends = F.filter(
            F.transform(items, lambda _, idx: idx + 1),
            lambda end: (end == F.size(items))
            | is_boundary(items[end - 1], F.get(items, end)),
        )
        return _bind_once(
            ends,
            lambda ends: F.transform(
                ends, lambda end, idx: get_chunk(items, ends, end, idx)
            ),
        )

    def get_chunk(items: Column, ends: Column, end: Column, idx: Column) -> Column:
        start = F.coalesce(F.get(ends, idx - 1), F.lit(0))
        return F.slice(items, start + 1, end - start)

    return _bind_once(items, split)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``. Inlined in a lambda, it is recomputed per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def _hash(level: str, content: Column) -> Column:
    """Compute SHA-256 with a level prefix to domain-separate paragraph, section and root hashes."""
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)


def _make_node(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _flatten_paragraphs(sections: Column) -> Column:
    return F.flatten(sections["paragraphs"])


def _total_size(paragraphs: Column) -> Column:
    return F.aggregate(
        paragraphs, F.lit(0).cast("long"), lambda acc, x: acc + x["size"]
    )
