"""Exact Shapley values of a tree ensemble for one Arrow batch.

Uses the path-dependent TreeSHAP game of Lundberg, Erion and Lee (arXiv:1802.03888): a split on a known input follows
the row, and any other split is weighted by training cover. It decomposes into one small game per leaf, whose players
are the inputs on the leaf's path. Games of the same size are solved together with batched matrix operations.
"""

from collections.abc import Iterator, Mapping

import numpy as np

from leeway.models.trees import TreeEnsemble

# Together these limits keep each batch's arrays within the CPU cache.
_ROWS_PER_BATCH = 256
_PLAYERS_PER_BATCH = 256


class Explainer:
    """Adds each slot's Shapley value to the output given by ``output_by_slot``; unmapped slots are skipped."""

    def __init__(
        self, trees: TreeEnsemble, output_by_slot: Mapping[int, int], num_outputs: int
    ):
        self._outputs = num_outputs
        self._games = list(
            _leaf_games(
                trees,
                np.array(
                    [output_by_slot.get(slot, -1) for slot in range(len(trees.slots))]
                ),
            )
        )

    def explain(self, inputs: np.ndarray) -> np.ndarray:
        """Return an (outputs, rows) matrix of Shapley values for a (slots, rows) input matrix."""
        shap_values = np.zeros((self._outputs, inputs.shape[1]))
        for games in self._games:
            games.add_to(shap_values, inputs)
        return shap_values


class _LeafGames:
    """A batch of leaves with the same number of players, of which the first ``outputs.shape[1]`` are requested.

    A Shapley value is a player's expected marginal contribution when each other player joins with probability t, for t
    uniform on [0, 1]. That contribution is a polynomial in t, so Gauss-Legendre quadrature integrates it exactly.
    """

    def __init__(
        self, value: np.ndarray, outputs: np.ndarray, *path_features: np.ndarray
    ):
        self._slot, low, high, cover_fraction = path_features
        self._low = low[..., None]
        self._high = high[..., None]
        self._outputs = outputs
        points, weights = np.polynomial.legendre.leggauss(
            (cover_fraction.shape[1] + 1) // 2
        )
        t = (points + 1) / 2
        cover_fraction = np.maximum(cover_fraction, 1e-300)[..., None]
        off_path = cover_fraction * (1 - t)
        on_path = cover_fraction * (1 - t) + t
        weighted_value = (
            value[:, None, None] * on_path.prod(axis=1, keepdims=True) * weights / 2
        )
        self._stray_logs = np.log(off_path / on_path).transpose(0, 2, 1).copy()
        # One row per requested player for the on-path case, plus a final row shared by all off-path players.
        on_path_factors = ((1 - cover_fraction) / on_path)[:, : outputs.shape[1]]
        self._gains = np.concatenate(
            [on_path_factors * weighted_value, -weighted_value / (1 - t)], axis=1
        )

    def add_to(self, shap_values: np.ndarray, inputs: np.ndarray) -> None:
        """Accumulate Shapley values in place, using lookup tables when rows far outnumber the off-path patterns."""
        num_players = self._slot.shape[1]
        num_rows = inputs.shape[1]
        if num_rows >= 2 << num_players:
            self._add_from_tables(shap_values, inputs)
            return
        output_matrix = (
            np.arange(len(shap_values))[:, None] == self._outputs.ravel()
        ).astype(float)
        for start in range(0, num_rows, _ROWS_PER_BATCH):
            batch = inputs[self._slot, start : start + _ROWS_PER_BATCH]
            contributions = self._solve(
                ((batch <= self._low) | (batch > self._high)).astype(float)
            )
            shap_values[
                :, start : start + _ROWS_PER_BATCH
            ] += output_matrix @ contributions.reshape(-1, batch.shape[2])

    def _add_from_tables(self, shap_values: np.ndarray, inputs: np.ndarray) -> None:
        bits = 1 << np.arange(self._slot.shape[1])
        tables = self._solve(
            (np.arange(2 * bits[-1]) & bits[None, :, None] > 0).astype(float)
        )
        bits = bits.astype(np.min_scalar_type(bits[-1]))
        for table, outputs, *path_features in zip(
            tables, self._outputs, self._slot, self._low, self._high
        ):
            patterns = np.zeros(inputs.shape[1], bits.dtype)
            for bit, slot, low, high in zip(bits, *path_features):
                patterns |= ((inputs[slot] <= low) | (inputs[slot] > high)).view(
                    np.uint8
                ) * bit
            patterns = patterns.astype(np.intp)
            for output, contributions in zip(outputs, table):
                shap_values[output] += contributions.take(patterns)

    def _solve(self, off_path_mask: np.ndarray) -> np.ndarray:
        """Return (leaves, requested players, rows) Shapley values for a (leaves, players, rows) off-path mask."""
        gains = self._gains @ np.exp(self._stray_logs @ off_path_mask)
        on_path_gains = gains[:, :-1]
        off_path_gains = gains[:, -1:]
        return on_path_gains + off_path_mask[:, : on_path_gains.shape[1]] * (
            off_path_gains - on_path_gains
        )


def _leaf_games(
    trees: TreeEnsemble, output_by_slot: np.ndarray
) -> Iterator[_LeafGames]:
    leaf, *path_features = _extract_path_features(trees)
    order = np.lexsort((output_by_slot[path_features[0]] < 0, leaf))
    path_features = [column[order] for column in path_features]
    outputs = output_by_slot[path_features[0]]
    leaves, offsets, sizes = np.unique(
        leaf[order], return_index=True, return_counts=True
    )
    num_requested = np.add.reduceat(outputs >= 0, offsets, dtype=np.intp)
    for size, count in sorted(
        set(
            zip(
                sizes[num_requested > 0].tolist(),
                num_requested[num_requested > 0].tolist(),
            )
        )
    ):
        group = np.flatnonzero((sizes == size) & (num_requested == count))
        for batch in np.array_split(
            group, min(len(group), -(-len(group) * size // _PLAYERS_PER_BATCH))
        ):
            indices = offsets[batch, None] + np.arange(size)
            value = trees.value[leaves[batch]] / trees.divisor
            yield _LeafGames(
                value,
                outputs[indices[:, :count]],
                *[column[indices] for column in path_features],
            )


def _extract_path_features(trees: TreeEnsemble) -> tuple[np.ndarray, ...]:
    """Return the leaf, slot, on-path interval bounds and cover fraction for each slot on each nonzero leaf's path."""
    internal_nodes = np.flatnonzero(trees.slot >= 0)
    parent = np.full(len(trees.slot), -1)
    parent[trees.left[internal_nodes]] = parent[trees.right[internal_nodes]] = (
        internal_nodes
    )
    steps = [
        np.tile(
            np.flatnonzero((trees.slot < 0) & (trees.value != 0) & (parent >= 0)),
            (2, 1),
        )
    ]
    while steps[-1].size:
        leaf, node = steps[-1]
        steps.append(np.stack([leaf, parent[node]])[:, parent[parent[node]] >= 0])
    leaf, node = np.concatenate(steps, axis=1)
    keys = leaf * len(trees.slots) + trees.slot[parent[node]]
    node = node[np.argsort(keys, kind="stable")]
    keys, offsets = np.unique(np.sort(keys), return_index=True)
    split = parent[node]
    goes_left = trees.left[split] == node
    threshold = trees.threshold[split]
    cover_fraction = trees.cover[node] / (
        trees.cover[trees.left[split]] + trees.cover[trees.right[split]]
    )
    # NaN marks an unbounded end of the interval, since no input compares above or below it.
    low = np.fmax.reduceat(np.where(goes_left, np.nan, threshold), offsets)
    high = np.fmin.reduceat(np.where(goes_left, threshold, np.nan), offsets)
    return (
        *np.divmod(keys, len(trees.slots)),
        low,
        high,
        np.multiply.reduceat(cover_fraction, offsets),
    )
