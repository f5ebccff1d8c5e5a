import random
import re
from itertools import combinations, product

import pyarrow as pa
import pytest

from leeway.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from leeway.llm.links import LinkAccumulator
from leeway.llm.signature_tree import find_candidate_pairs, traverse_tiles
from leeway.session import create_small_dataframe
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    has_clashing_columns,
    prose,
    find_connected_components,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows


def brute_force_jaccard_join(
    rows: list[tuple], threshold_percent: int = 80
) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        return {
            tuple(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, bool(tokens)))
        }

    shingles = {
        (doc_id, index): get_shingles(text) for index, (doc_id, text) in enumerate(rows)
    }
    valid_nodes = [node for node in shingles if node[0] is not None and shingles[node]]
    edges = [
        (a, b)
        for a, b in combinations(valid_nodes, 2)
        if 100 * len(shingles[a] & shingles[b])
        >= threshold_percent * len(shingles[a] | shingles[b])
    ]
    roots = find_connected_components(shingles, edges)
    return [
        (
            node[0],
            len(shingles[node]),
            roots[node][0],
            sum(node in edge for edge in edges),
        )
        for node in shingles
    ]


def similar_token_sets(
    rng: random.Random, ids: range, max_edits: int, mismatch_rate: float
) -> list[dict]:
    """Generate signature tree members, each missing up to `max_edits` of the same 100 tokens.

    With probability `mismatch_rate` each, a member is assigned to a different group or to a shared earlier group.
    """
    members = [
        {
            "id": member_id,
            "digest": bytes([member_id]),
            "copies": rng.randint(1, 3),
            "group": 5 + (rng.random() < mismatch_rate),
            "earlier_groups": [1 if rng.random() < mismatch_rate else -member_id],
            "size": 100 + rng.randint(0, max_edits),
            "tokens": rng.sample(range(100), 100 - rng.randint(0, max_edits)),
        }
        for member_id in ids
    ]
    return sorted(members, key=lambda member: (member["group"], member["size"]))


def test_near_duplicates_chains_and_boilerplate_match_brute_force_across_tiles(spark):
    tokens = prose(1, 700).split()
    boilerplate = prose(2, 60)
    texts = [
        *[apply_random_edits(prose(3, 120), seed, seed % 4) for seed in range(90)],
        *[" ".join(tokens[start : start + 100]) for start in range(0, 200, 8)],
        *[f"{prose(10 + seed, seed)} {boilerplate}" for seed in range(30)],
        *[prose(50 + seed, 40 + seed, vocabulary=2) for seed in range(30)],
        *[prose(100 + seed, 50) for seed in range(20)],
    ]
    rows = [(index * 7919 % 1009 - 500, text) for index, text in enumerate(texts)]
    assert_same_rows(
        cluster_by_jaccard(documents(spark, rows), block_bytes=8000, tile_sets=7),
        brute_force_jaccard_join(rows),
    )


@pytest.mark.parametrize(
    "most_edits, stray_share, tile_count",
    list(product([2, 5, 7, 12], [0, 0.1], [1, 2])),
)
def test_tile_traversal_counts_each_edge_once(most_edits, stray_share, tile_count):
    def is_match(a: dict, b: dict) -> bool:
        overlap = len({*a["tokens"]} & {*b["tokens"]})
        is_candidate = (
            a["group"] == b["group"] and a["earlier_groups"] != b["earlier_groups"]
        )
        return is_candidate and 100 * overlap >= 80 * (a["size"] + b["size"] - overlap)

    rng = random.Random(most_edits)
    tiles = [
        similar_token_sets(rng, ids, most_edits, stray_share)
        for ids in (range(50, 153), range(37))[:tile_count]
    ]
    edges = [
        pair
        for pair in (product(*tiles) if tile_count == 2 else combinations(*tiles, 2))
        if is_match(*pair)
    ]
    counts = {}
    for src, dst in edges + [edge[::-1] for edge in edges]:
        counts[src["id"]] = counts.get(src["id"], 0) + dst["copies"]
    roots = find_connected_components(counts, [(a["id"], b["id"]) for a, b in edges])
    actual = pa.Table.from_batches(
        traverse_tiles(list(map(pa.Table.from_pylist, tiles)), 80).batches()
    ).to_pylist()
    expected = [
        (member_id, count, roots[member_id]) for member_id, count in counts.items()
    ]
    assert_same_rows(
        [(row["id"], row["links"], row["root_id"]) for row in actual], expected
    )


def test_highly_similar_tiles_are_linked_without_pairwise_comparison(monkeypatch):
    monkeypatch.setattr(
        LinkAccumulator,
        "link",
        lambda *_: pytest.fail("the traversal reached the leaves"),
    )
    tiles = [
        pa.Table.from_pylist(similar_token_sets(random.Random(0), ids, 2, 0))
        for ids in (range(100), range(100, 200))
    ]
    assert (
        pa.Table.from_batches(traverse_tiles(tiles, 80).batches())[
            "root_id"
        ].to_pylist()
        == [0] * 200
    )


def test_handles_edge_cases_and_similarity_equal_to_threshold(spark):
    eight_shingle_text = prose(4, 12)
    long_text = prose(5, 300_000, vocabulary=10**6)
    rows = [
        *[
            (1, None),
            (2, None),
            (3, ""),
            (4, " \n\t"),
            (5, "Two WORDS"),
            (6, "two\n\nwords "),
            (7, "two words too"),
        ],
        *[
            (8, "École"),
            (9, "école"),
            (None, "two words"),
            (10, "once more"),
            (10, "once more"),
            (10, "two words"),
        ],
        *[
            (20, eight_shingle_text),
            (21, f"{eight_shingle_text} a b"),
            (22, f"c d e {eight_shingle_text}"),
        ],
        *[(30, long_text), (31, apply_random_edits(long_text, 0, 50))],
    ]
    actual = cluster_by_jaccard(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert_same_rows(actual, brute_force_jaccard_join(rows))
    components = {row.doc_id: row.component_id for row in actual}
    assert [components[doc_id] for doc_id in (2, 6, 9, 21, 22, 31, None)] == [
        2,
        5,
        9,
        20,
        22,
        30,
        None,
    ]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = prose(6, 200)
    rows = [
        (5, text),
        (5, text),
        (7, apply_random_edits(text, 0, 1)),
        (9, prose(7, 30)),
        (11, None),
        (None, text),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert_same_rows([row[:2] for row in deduplicated], [rows[0], *rows[3:]])
    assert all(map(has_clashing_columns, deduplicated))


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_jaccard(documents(spark, [])).collect() == []


def test_candidate_pairs_are_pruned_by_bitmap_size_or_group(spark):
    def make_node(node_id: int, group: int, size: int, first_word: int) -> tuple:
        return (
            node_id,
            group,
            group,
            size,
            size,
            0,
            [-(first_word <= word < first_word + 4) for word in range(1024)],
        )

    schema = "node long, low_group long, high_group long, low_size long, high_size long, slack long, bitmap array<long>"
    nodes = [
        make_node(0, 1, 200, 0),
        make_node(1, 1, 200, 2),
        make_node(20, 1, 100, 0),
        make_node(21, 2, 200, 0),
        make_node(40, 1, 220, 0),
    ]
    pairs = find_candidate_pairs(
        create_small_dataframe(spark, nodes, schema), 41, 80
    ).filter("left < right")
    assert_same_rows(pairs, [(0, 40)])
