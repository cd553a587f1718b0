"""Small test corpora and shared helpers. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key _key Key_ measures score copies group rate fingerprint component_id tree ids word label "
    "n_tokens vector node payload address slot findings a.b"
).split()


def generate_text(seed: int, n_words: int, alphabet: str = "abdeiklmnorstu") -> str:
    """Generate random sentences and lines from a fixed vocabulary over the given alphabet."""
    vocab_rng = random.Random(alphabet)
    rng = random.Random(seed)
    vocab = [
        "".join(vocab_rng.choices(alphabet, k=vocab_rng.randint(2, 7)))
        for _ in range(400)
    ]
    words = rng.choices(vocab, [1 / rank for rank in range(1, 401)], k=n_words)
    return "".join(
        word + rng.choice([" "] * 18 + [". ", ".\n"]) for word in words
    ).strip()


EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "one"),
    (5, "Twice the SAME row,\nword for word."),
    (5, "Twice the SAME row,\nword for word."),
    (6, "two texts share this id"),
    (6, "and this is the other of them"),
    (None, "this text has no id at all"),
    (None, None),
    (-7, "Ünïcödé ▁ \x00 <s> <|endoftext|> 漢字かな 🙂\xa0e\u0301\n\n\nend "),
    (2**62, generate_text(0, 120_000)),
    (8, "x" * 20_000),
]


def documents(
    spark: SparkSession, id_text_pairs: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs, with all other columns null."""
    rows = [(*pair, None, None, None) for pair in id_text_pairs]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    )


def count_ids(rows: Iterable[Sequence]) -> Counter:
    return Counter(row[0] for row in rows)


def reference_components(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Label each node with the smallest id in its connected component, using union-find."""
    parents = list(range(n_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parents[high] = parents[a] = parents[b] = low
    return [int(find_root(node)) for node in range(n_nodes)]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
