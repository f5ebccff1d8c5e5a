"""A cover tree over unit vectors, with a dual-tree traversal that finds all pairs within a distance threshold.

Uses angular distance: its triangle inequality is tight on a sphere, so it prunes more than Euclidean distance would.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from leeway.llm.words import concat_ranges, run_starts

# Distances come from dot products and can be off by 1e-8, so every bound includes this tolerance.
MARGIN = 1e-6

_ROWS_AT_ONCE = 64
_DENSE_PAIRS = 256
_NUMBERS_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class CoverTree:
    """Cover tree whose node n holds ``points[start[n]:stop[n]]``, all within ``radius[n]`` of the first (its centre).

    A node's children form an epsilon-net, where epsilon is the next power of two below its radius: their centres are
    more than epsilon apart, each covers its points within epsilon, and the first shares the parent's centre. Levels
    where a node would have only a self-child are omitted. A leaf is a single point and is stored as its own only child.
    """

    points: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> tuple["CoverTree", np.ndarray]:
        """Build the tree and return it with the permutation that puts the input points in tree order."""
        order = np.arange(len(points))
        spans = [(0, len(points))]
        nodes = []
        for start, stop in spans:
            if stop - start == 1:
                nodes.append((start, stop, 0.0, len(nodes), 1))
                continue
            members = points[order[start:stop]]
            radius = float(distance((members @ members[0]).min()))
            scale = (
                2.0 ** math.floor(math.log2(radius - MARGIN))
                if radius > 2 * MARGIN
                else None
            )
            centres = (
                _build_greedy_net(members, scale) if scale else np.arange(len(members))
            )
            sort_indices = np.argsort(centres, kind="stable")
            order[start:stop] = order[start:stop][sort_indices]
            child_starts = (start + run_starts(centres[sort_indices])).tolist()
            nodes.append((start, stop, radius, len(spans), len(child_starts)))
            spans.extend(zip(child_starts, [*child_starts[1:], stop]))
        return cls(points[order], *map(np.array, zip(*nodes))), order

    def widened(self, radii: np.ndarray) -> "CoverTree":
        """Return a copy with node radii expanded to cover a ball of the given radius around each point."""
        max_radii = [
            radii[start:stop].max() for start, stop in zip(self.start, self.stop)
        ]
        return replace(self, radius=self.radius + max_radii)


def distance(cosine):
    """Convert cosine similarity to angular distance in radians."""
    return np.arccos(np.clip(cosine, -1, 1))


def traverse(
    left: CoverTree, right: CoverTree, max_distance: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Traverse both trees and yield the terminal node pairs, with a mask marking the guaranteed matches.

    A pair is pruned if its bounding balls are more than ``max_distance`` apart, and is a guaranteed match if they lie
    entirely within that distance of each other. Other pairs are expanded, down to pairs of leaves. In a self-join,
    each pair of distinct points appears at most once.
    """
    stack = [(np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        for a, b, cosines in _child_pairs(left, right, *stack.pop(), max_distance):
            centre_distance = distance(cosines)
            radius_sum = left.radius[a] + right.radius[b]
            is_candidate = centre_distance - radius_sum <= max_distance + MARGIN
            is_guaranteed_match = centre_distance + radius_sum <= max_distance - MARGIN
            is_leaf_pair = (left.first_child[a] == a) & (right.first_child[b] == b)
            if left is right:
                is_candidate &= (left.start[a] < left.start[b]) | (
                    a == b
                ) & ~is_leaf_pair
                is_guaranteed_match &= a != b
            is_terminal = is_candidate & (is_guaranteed_match | is_leaf_pair)
            if is_terminal.any():
                yield a[is_terminal], b[is_terminal], is_guaranteed_match[is_terminal]
            if (should_expand := is_candidate & ~is_terminal).any():
                stack.append((a[should_expand], b[should_expand]))


def range_cross_product(
    a: np.ndarray, a_count: np.ndarray, b: np.ndarray, b_count: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the Cartesian product of each pair of index ranges as two aligned arrays."""
    repeat_counts = np.repeat(b_count, a_count)
    return np.repeat(concat_ranges(a, a_count), repeat_counts), concat_ranges(
        np.repeat(b, a_count), repeat_counts
    )


def _child_pairs(
    left: CoverTree, right: CoverTree, a: np.ndarray, b: np.ndarray, max_distance: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield child pairs with the cosine similarity of their centres, using matrix products for high fan-out nodes."""
    pair_counts = left.children[a] * right.children[b]
    is_dense = pair_counts >= _DENSE_PAIRS
    for left_node, right_node in zip(a[is_dense], b[is_dense]):
        rows = left.first_child[left_node] + np.arange(left.children[left_node])
        yield from _near_pairs(
            left,
            right,
            rows,
            right.first_child[right_node] + np.arange(right.children[right_node]),
            max_distance,
        )
    a, b = a[~is_dense], b[~is_dense]
    split_indices = run_starts(
        np.cumsum(pair_counts[~is_dense]) * left.points.shape[1] // _NUMBERS_AT_ONCE
    )[1:]
    for left_nodes, right_nodes in zip(
        np.split(a, split_indices), np.split(b, split_indices)
    ):
        rows, columns = range_cross_product(
            left.first_child[left_nodes],
            left.children[left_nodes],
            right.first_child[right_nodes],
            right.children[right_nodes],
        )
        yield rows, columns, np.einsum(
            "ij,ij->i",
            left.points[left.start[rows]],
            right.points[right.start[columns]],
        )


def _near_pairs(
    left: CoverTree,
    right: CoverTree,
    rows: np.ndarray,
    columns: np.ndarray,
    max_distance: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield node pairs whose balls may be within ``max_distance``, with the float64 cosine similarity of their centres.

    A float32 matrix product prefilters all pairs, pruning only those that miss by more than its rounding error bound.
    """
    left_centres = left.points[left.start[rows]]
    right_centres = right.points[right.start[columns]]
    queries = _augment_with_angles(left_centres, left.radius[rows], -1)
    targets = _augment_with_angles(
        right_centres, right.radius[columns] + max_distance + MARGIN, 1
    )
    error_bound = 2 * (queries.shape[1] + 2) * np.finfo(np.float32).eps
    batch_size = max(1, _NUMBERS_AT_ONCE // len(columns))
    product_buffer = np.empty((min(batch_size, len(rows)), len(columns)), np.float32)
    for offset in range(0, len(rows), batch_size):
        batch = queries[offset : offset + batch_size]
        is_candidate = (
            np.matmul(batch, targets.T, out=product_buffer[: len(batch)])
            >= -error_bound
        )
        row_idx, col_idx = np.divmod(np.flatnonzero(is_candidate), len(columns))
        if len(row_idx) * left_centres.shape[1] <= is_candidate.size:
            cosines = np.einsum(
                "ij,ij->i", left_centres[offset + row_idx], right_centres[col_idx]
            )
        else:
            cosines = (left_centres[offset : offset + batch_size] @ right_centres.T)[
                row_idx, col_idx
            ]
        yield rows[offset + row_idx], columns[col_idx], cosines


def _augment_with_angles(
    centres: np.ndarray, angles: np.ndarray, side: int
) -> np.ndarray:
    """Augment centres so that a dot product across sides -1 and 1 is their cosine similarity minus cos(angle sum).

    Rows with an angle of at least pi/2 are zeroed so that none of their pairs is pruned, since the sum may exceed pi.
    """
    augmented = np.empty((len(centres), centres.shape[1] + 2), np.float32)
    augmented[:, :-2], augmented[:, -2], augmented[:, -1] = (
        centres,
        np.sin(angles),
        side * np.cos(angles),
    )
    augmented[angles >= math.pi / 2] = 0
    return augmented


def _cosine_lower_bound(angle):
    return np.where(angle < math.pi, np.cos(angle), -np.inf)


def _build_greedy_net(points: np.ndarray, scale: float) -> np.ndarray:
    """Return the index of each point's centre. Points are scanned in order; each uncovered point becomes a centre."""
    centres = np.arange(len(points))
    is_unassigned = np.ones(len(points), bool)
    for offset in range(0, len(points), _ROWS_AT_ONCE):
        candidates = offset + np.flatnonzero(
            is_unassigned[offset : offset + _ROWS_AT_ONCE]
        )
        for candidate, is_neighbour in zip(
            candidates,
            points[candidates] @ points[offset:].T >= _cosine_lower_bound(scale),
        ):
            if is_unassigned[candidate]:
                is_unassigned[candidate] = False
                covered = offset + np.flatnonzero(is_neighbour & is_unassigned[offset:])
                centres[covered], is_unassigned[covered] = candidate, False
    return centres
