"""Synthetic text generators and brute-force reference implementations for the corpus operator tests."""

import random
import re
from collections.abc import Hashable, Iterable

from leeway.session import create_small_dataframe

# Names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = [
    "block",
    "key",
    "size",
    "id",
    "lot",
    "target",
    "_range",
    "_extra0",
    "a.b",
    "odd`name",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, tokens = random.Random(seed), text.split()
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"x{rng.randrange(3)}"
    return " ".join(tokens)


def documents(spark, rows: Iterable[tuple], extra_schema: str = ""):
    return create_small_dataframe(
        spark, rows, f"doc_id long, text string{extra_schema and ', '}{extra_schema}"
    )


def with_conflicting_columns(df):
    extra_exprs = [
        f"map('{i}', array({i})) AS extra{i}" for i in range(len(CONFLICTING_COLUMNS))
    ]
    return df.selectExpr("*", *extra_exprs).toDF(*df.columns, *CONFLICTING_COLUMNS)


def has_clashing_columns(row) -> bool:
    return all(row[name] == {str(i): [i]} for i, name in enumerate(CONFLICTING_COLUMNS))


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
