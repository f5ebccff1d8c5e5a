import numpy as np
import pytest

from leeway.llm import cover_tree
from leeway.llm.cover_tree import MARGIN, CoverTree, traverse
from leeway.llm.embedding_dedup import cluster_by_embedding
from leeway.session import create_small_dataframe
from tests.llm.corpus import find_connected_components, with_conflicting_columns
from tests.support import NAN, assert_same_rows


def make_clustered_vectors(count: int, dimensions: int, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, dimensions))[rng.integers(0, 12, count)]
    points = centres + rng.normal(size=(count, dimensions)) * rng.choice(
        [0, 1e-9, 0.1, 0.33, 2], (count, 1)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def make_embeddings_df(spark, rows: list[tuple]):
    return create_small_dataframe(spark, rows, "vec_id long, embedding array<double>")


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree, order = CoverTree.build(points := make_clustered_vectors(400, 5))
    assert np.array_equal(tree.points, points[order])
    for node in np.flatnonzero(tree.radius > 2 * MARGIN):
        children = tree.first_child[node] + np.arange(tree.children[node])
        scale = 2 ** np.floor(np.log2(tree.radius[node] - MARGIN))
        centres = tree.points[tree.start[children]]
        assert [*tree.start[children], tree.stop[node]] == [
            tree.start[node],
            *tree.stop[children],
        ]
        assert tree.radius[children].max() <= scale + MARGIN
        assert (
            cover_tree.distance(centres @ centres.T) + 4 * np.eye(len(centres))
        ).min() > scale - MARGIN


def test_traversal_prunes_most_pairs_in_low_dimensions(monkeypatch):
    points = np.random.default_rng(0).normal(size=(3000, 3))
    tree, _ = CoverTree.build(points / np.linalg.norm(points, axis=1, keepdims=True))
    pair_counts, distance = [], cover_tree.distance
    monkeypatch.setattr(
        cover_tree,
        "distance",
        lambda cosines: pair_counts.append(len(cosines)) or distance(cosines),
    )
    sizes = tree.stop - tree.start
    num_certain_pairs = sum(
        (sizes[a] * sizes[b])[is_certain].sum()
        for a, b, is_certain in traverse(tree, tree, 0.05)
    )
    assert (
        num_certain_pairs
        == np.triu(distance(tree.points @ tree.points.T) <= 0.05 - MARGIN, 1).sum()
    )
    assert sum(pair_counts) < 0.05 * 3000**2


@pytest.mark.parametrize(
    ("dimensions", "cosine", "tile_vectors"), [(3, 0.995, 25), (64, 0.9, 120)]
)
def test_clusters_match_brute_force_across_tiles(
    spark, dimensions, cosine, tile_vectors
):
    points = make_clustered_vectors(700, dimensions)
    adjacency = (points @ points.T >= cosine) & ~np.eye(len(points), dtype=bool)
    roots = find_connected_components(
        range(len(points)), np.argwhere(adjacency).tolist()
    )
    df = make_embeddings_df(
        spark,
        [(row, (point * (1 + row % 3)).tolist()) for row, point in enumerate(points)],
    )
    expected = [
        (row, int(adjacency[row].sum()), root, row == root)
        for row, root in roots.items()
    ]
    assert_same_rows(cluster_by_embedding(df, cosine, tile_vectors), expected)


def test_handles_degenerate_vectors_and_similarity_at_threshold(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0] * 4,
        [0.0] * 4,
        [1.0, None, 0, 0],
        [1.0, NAN, 0, 0],
        [float("inf"), 0, 0, 0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        *[
            (10, [1.0, 0, 0, 0]),
            (11, [9.0, 3, 3, 1]),
            (12, [9.0, -3, -3, -1.000001]),
            (13, [1.0, 0]),
            (None, [1.0, 0]),
        ],
        *[(20, [0, 1e-300, 0]), (21, [0, 1e300, 0]), (21, [0, 1e300, 0])],
    ]
    expected = [
        *[
            (vec_id, 0, vec_id, True)
            for vec_id in [*range(len(invalid_vectors)), 12, 13, None]
        ],
        *[
            (10, 1, 10, True),
            (11, 1, 10, False),
            (20, 2, 20, True),
            (21, 2, 20, False),
            (21, 2, 20, False),
        ],
    ]
    assert_same_rows(
        cluster_by_embedding(with_conflicting_columns(make_embeddings_df(spark, rows))),
        expected,
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_embedding(make_embeddings_df(spark, [])).collect() == []


def test_float32_prefilter_drops_distant_pairs_and_keeps_pairs_at_threshold():
    centres, tangents = np.random.default_rng(0).normal(size=(2, 300, 64))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    tangents -= (tangents * centres).sum(axis=1, keepdims=True) * centres
    neighbours = 0.9 * centres + np.sqrt(0.19) * tangents / np.linalg.norm(
        tangents, axis=1, keepdims=True
    )
    left = CoverTree.build(centres)[0]
    right = CoverTree.build(neighbours)[0]
    leaves = [np.flatnonzero(tree.stop - tree.start == 1) for tree in (left, right)]
    ((_, _, cosines),) = cover_tree._near_pairs(
        left, right, *leaves, cover_tree.distance(0.9)
    )
    assert cosines == pytest.approx([0.9] * 300, abs=1e-12)
