"""Flat-array representation of a tree ensemble, used to score and explain Arrow batches on executors."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

_TRAVERSAL_BATCH_SIZE = 1 << 14
_TRAVERSAL_STEPS_PER_PASS = 3


@dataclass(frozen=True)
class TreeEnsemble:
    """A tree ensemble whose prediction is the sum of a row's leaf values divided by ``divisor``.

    ``slots`` holds the input names: a numeric feature name, or ``feature=category`` for a one-hot indicator.
    ``roots`` holds each tree's root index, and the other arrays have one element per node. A row goes ``left`` if its
    slot value is at most the threshold. Leaves have slot -1. ``cover`` is the total training weight at each node.
    """

    slots: Sequence[str]
    roots: np.ndarray
    slot: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    cover: np.ndarray
    value: np.ndarray
    divisor: float

    @classmethod
    def from_nodes(
        cls, nodes: pd.DataFrame, slots: Sequence[str], averaged: bool
    ) -> "TreeEnsemble":
        """Build from a node table keyed by ``tree_no`` and ``node_no``, with children ``left_no`` and ``right_no``."""
        index = pd.MultiIndex.from_frame(nodes[["tree_no", "node_no"]])
        left, right = (
            index.get_indexer(
                pd.MultiIndex.from_arrays(
                    [nodes["tree_no"], nodes[child_col].fillna(-1).astype(int)]
                )
            )
            for child_col in ("left_no", "right_no")
        )
        roots = index.get_indexer(
            [(tree_no, 0) for tree_no in sorted(nodes["tree_no"].unique())]
        )
        threshold, cover, value = (
            nodes[name].to_numpy(float) for name in ("threshold", "cover", "value")
        )
        slot = nodes["slot"].to_numpy(np.intp)
        return cls(
            list(slots),
            roots,
            slot,
            threshold,
            left,
            right,
            cover,
            value,
            len(roots) if averaged else 1,
        )

    @property
    def base_value(self) -> float:
        """The expected model output, with the branches of each split weighted by their cover."""
        total = 0.0
        nodes = self.roots
        path_probs = np.ones(len(self.roots))
        while len(nodes):
            is_leaf = self.slot[nodes] < 0
            total += path_probs[is_leaf] @ self.value[nodes[is_leaf]]
            children = np.stack(
                [self.left[nodes[~is_leaf]], self.right[nodes[~is_leaf]]]
            )
            branch_probs = self.cover[children] / self.cover[children].sum(axis=0)
            nodes = children.ravel()
            path_probs = (path_probs[~is_leaf] * branch_probs).ravel()
        return float(total / self.divisor)

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return a prediction for each column of a (slots, rows) matrix, traversing all trees level by level."""
        is_leaf = self.slot < 0
        num_trees = len(self.roots)
        # Leaves point to themselves, so finished traversals only need to be filtered out every few steps.
        children = np.where(
            is_leaf, np.arange(len(is_leaf)), np.stack([self.right, self.left])
        ).T.ravel()
        slots, outputs = np.maximum(self.slot, 0), []
        for batch in np.array_split(
            inputs.T, 1 + inputs.shape[1] * num_trees // _TRAVERSAL_BATCH_SIZE
        ):
            flat_inputs = batch.ravel()
            final_nodes = np.repeat(self.roots, len(batch))
            path_ids = np.arange(len(final_nodes))
            nodes = final_nodes
            row_offsets = np.tile(np.arange(len(batch)) * len(inputs), num_trees)
            while len(path_ids):
                for _ in range(_TRAVERSAL_STEPS_PER_PASS):
                    goes_left = flat_inputs.take(
                        row_offsets + slots.take(nodes)
                    ) <= self.threshold.take(nodes)
                    nodes = children.take(2 * nodes + goes_left)
                final_nodes[path_ids] = nodes
                active = np.flatnonzero(~is_leaf.take(nodes))
                path_ids = path_ids.take(active)
                nodes = nodes.take(active)
                row_offsets = row_offsets.take(active)
            outputs.append(
                sum(self.value.take(final_nodes).reshape(num_trees, len(batch)))
            )
        return np.concatenate(outputs) / self.divisor


def build_input_matrix(columns: Sequence[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow batch to a (slots, rows) matrix and a mask of the rows with missing values."""
    inputs = np.stack([column.to_numpy(zero_copy_only=False) for column in columns])
    return inputs, np.isnan(inputs).any(axis=0)
