"""Level-wise random forest training with one Spark job per level, regardless of its node count.

Rows stay in their *blocks*, which track each row's current node in each tree. A task advances its rows one level and
builds histograms by node, candidate slot, class and bin. These are aggregated by node to choose the best split. Only
splits are collected to the driver. Counts are integers, so the forest does not depend on how work is assigned to tasks.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import unwrap_udt

from leeway.errors import SizeLimitError
from leeway.models.bags import Bag
from leeway.models.binning import BINS, Binning, downcast_unsigned
from leeway.session import core_count

# The forest is broadcast to every task at about ten bytes per node. Larger forests are rejected, not truncated.
MAX_GROWN_NODES = 50_000_000

_DRAWS_PER_TASK = 20_000_000
_CELLS_PER_GROUP = 1 << 18
_MIN_GAIN = 1e-15

# Per-node arrays in level order: ``slot`` (-1 at a leaf), ``cut`` (the last bin that goes left) and ``draws`` (the
# node's bootstrap sample count per class). The children of the i-th internal node are nodes 2i + 1 and 2i + 2.
Tree = dict[str, np.ndarray]


@dataclass(frozen=True)
class TreeGrowth:
    """Trains with a Poisson bootstrap of all rows per tree, sqrt(slots) random slots per node, and Gini impurity."""

    binning: Binning
    class_weights: tuple[float, float]
    trees: int
    depth: int
    min_split_rows: int
    seed: int

    def grow(self, labelled_df: DataFrame, num_rows: int) -> list[Tree]:
        """Train trees on vectors and labels. Each partition is a block whose bootstrap sample depends on row order."""
        sc = labelled_df.sparkSession.sparkContext
        num_cores = core_count(labelled_df.sparkSession)
        # Histogram volume grows with the sample count, so building and aggregating use the same number of tasks.
        num_tasks = num_cores * math.ceil(
            num_rows * self.trees / (num_cores * _DRAWS_PER_TASK)
        )
        blocks = self._blocks(labelled_df, num_tasks)
        builders = [_TreeBuilder(self, tree_no) for tree_no in range(self.trees)]
        previous_blocks = blocks
        try:
            while steps := {
                tree_no: builder.step
                for tree_no, builder in enumerate(builders)
                if builder.step
            }:
                steps_bc = sc.broadcast(steps)
                blocks = previous_blocks.map(partial(self._descend, steps_bc)).persist(
                    StorageLevel.MEMORY_AND_DISK
                )
                splits = (
                    blocks.flatMap(itemgetter("counts"))
                    .groupByKey(num_tasks)
                    .mapValues(self._best_splits)
                    .collect()
                )
                previous_blocks.unpersist()
                steps_bc.unpersist()
                previous_blocks = blocks
                for tree_no, groups in groupby(
                    sorted(splits, key=itemgetter(0)), lambda group: group[0][0]
                ):
                    builders[tree_no].split(
                        *map(np.concatenate, zip(*map(itemgetter(1), groups)))
                    )
                if (
                    num_nodes := sum(builder.size for builder in builders)
                ) > MAX_GROWN_NODES:
                    raise SizeLimitError(
                        f"{num_nodes} nodes are too many to send to every task; fit fewer or lower trees"
                    )
        finally:
            previous_blocks.unpersist()
            blocks.unpersist()
        return [builders.pop(0).finished() for _ in range(self.trees)]

    def bootstrap(self, tree_no: int, block_no: int, num_rows: int) -> np.ndarray:
        """Return how many times each row of a block appears in a tree's bootstrap sample."""
        return (
            self.chance(tree_no, 1 + block_no).poisson(size=num_rows).astype(np.uint8)
        )

    def chance(self, tree_no: int, stream: int = 0) -> np.random.Generator:
        return np.random.default_rng([tree_no, stream, self.seed % 2**64])

    def _blocks(self, labelled_df: DataFrame, num_tasks: int) -> RDD:
        """Distribute (block, tree) pairs evenly across tasks, so parallelism is not limited by the block count."""

        def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                arrays = self.binning.encode(batch[0]), batch[1].to_numpy().astype(
                    np.uint8
                )
                yield pa.record_batch(
                    [[array.tobytes()] for array in arrays], names=["matrix", "labels"]
                )

        def assign_to_tasks(
            block_no: int, batches: Iterable[Row]
        ) -> Iterator[tuple[int, dict]]:
            if not (batches := list(batches)):
                return
            matrix = np.frombuffer(
                b"".join(batch.matrix for batch in batches), self.binning.dtype
            )
            labels = np.frombuffer(
                b"".join(batch.labels for batch in batches), np.uint8
            )
            matrix = np.ascontiguousarray(
                matrix.reshape(len(labels), self.binning.columns).T
            )
            for task, tree_nos in groupby(
                range(self.trees),
                lambda i: (block_no * self.trees + i) * num_tasks // num_pairs,
            ):
                yield task, {
                    "block_no": block_no,
                    "matrix": matrix,
                    "labels": labels,
                    "bags": dict.fromkeys(tree_nos),
                }

        features_col, label_col = labelled_df.columns
        binned_df = labelled_df.select(unwrap_udt(features_col), label_col).mapInArrow(
            encode, "matrix binary, labels binary"
        )
        # Checkpoint to preserve the partitioning and avoid chaining two Python workers in each task.
        encoded_rdd = binned_df.checkpoint().rdd
        num_pairs = encoded_rdd.getNumPartitions() * self.trees
        return (
            encoded_rdd.mapPartitionsWithIndex(assign_to_tasks)
            .partitionBy(num_tasks, int)
            .values()
        )

    def _descend(self, steps_bc: Broadcast, block: dict) -> dict:
        """Return the block advanced by one level, with histograms for each group of nodes."""
        matrix = block["matrix"]
        labels = block["labels"]
        bags = {}
        packed_counts = []
        for tree_no in block["bags"].keys() & steps_bc.value.keys():
            candidates, splits = steps_bc.value[tree_no]
            if splits is None:
                bag = Bag.at_root(
                    self.bootstrap(tree_no, block["block_no"], len(labels))
                )
            else:
                bag = Bag.unpacked(*block["bags"][tree_no]).moved(
                    self.binning, matrix, *splits
                )
            bags[tree_no], histograms = bag.packed(), bag.counts(
                self.binning, matrix, labels, candidates
            )
            group_size = max(1, _CELLS_PER_GROUP // (len(candidates) * 2 * BINS))
            for group_no, start in enumerate(range(0, candidates.shape[1], group_size)):
                packed_counts.append(
                    (
                        (tree_no, group_no),
                        _pack_counts(histograms[:, start : start + group_size]),
                    )
                )
        return block | {"bags": bags, "counts": packed_counts}

    def _best_splits(
        self, packed_counts: Iterable[tuple]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the best candidate (-1 if no gain), its split bin and the child class counts per node in a group."""
        left = (
            _sum_packed_counts(packed_counts)
            .cumsum(axis=3)
            .transpose(2, 1, 0, 3)
            .astype(float, order="C")
        )
        right = left[..., -1:] - left
        left, right = (child.reshape(2, child.shape[1], -1) for child in (left, right))
        neg_weight, pos_weight = self.class_weights
        left_weight, right_weight = (
            neg_weight * child[0] + pos_weight * child[1] for child in (left, right)
        )
        # Gini impurity decrease, in a form that is exactly 0 if both children have equal class ratios or one is empty.
        contrast = (left[0] * right[1] - left[1] * right[0]) * (
            neg_weight * pos_weight / (left_weight + right_weight)[:, :1]
        )
        gains = (
            2
            * contrast**2
            / np.maximum(left_weight * right_weight, np.finfo(float).tiny)
        )
        nodes = np.arange(len(gains))
        best = gains.argmax(axis=1)
        child_counts = np.stack(
            [child[:, nodes, best].T for child in (left, right)], axis=1
        ).astype(np.int64)
        return (
            np.where(gains[nodes, best] > _MIN_GAIN, best // BINS, -1),
            downcast_unsigned(best % BINS),
            downcast_unsigned(child_counts),
        )


class _TreeBuilder:
    """Builds one tree level by level. ``step`` holds the frontier nodes' candidate slots and their parents' splits."""

    def __init__(self, growth: TreeGrowth, tree_no: int):
        self._growth = growth
        self._chance = growth.chance(tree_no)
        self._levels = []
        self.size = 0
        self._add_level(np.zeros((1, 2), np.uint8))
        self._open = np.arange(1)
        self.step = self._candidates(), None

    def split(
        self, candidate: np.ndarray, split_bin: np.ndarray, child_counts: np.ndarray
    ) -> None:
        level = self._levels[-1]
        is_split = (candidate >= 0) & (self._growth.depth > 0)
        if len(self._levels) == 1:
            level["draws"] = downcast_unsigned(child_counts.sum(axis=1))
            is_split &= child_counts.sum() >= self._growth.min_split_rows
        slot = self.step[0][candidate, np.arange(len(candidate))]
        level["slot"][self._open[is_split]], level["cut"][self._open] = (
            slot[is_split],
            split_bin,
        )
        self._add_level(counts := child_counts[is_split].reshape(-1, 2))
        self._open = np.flatnonzero(
            counts.all(axis=1) & (counts.sum(axis=1) >= self._growth.min_split_rows)
        )
        self.step = None
        if len(self._open) and len(self._levels) <= self._growth.depth:
            successors = np.full(2 * len(candidate), -1, np.int32)
            successors[np.flatnonzero(is_split.repeat(2))[self._open]] = np.arange(
                len(self._open)
            )
            self.step = self._candidates(), (slot, split_bin, successors)

    def finished(self) -> Tree:
        """Return the pruned tree. As in MLlib, sibling leaves that predict the same class merge into their parent."""
        for level, children in zip(self._levels[-2::-1], self._levels[::-1]):
            predictions = (children["draws"] * self._growth.class_weights).argmax(
                axis=1
            )
            is_merged = (children["slot"] < 0).reshape(-1, 2).all(axis=1) & (
                predictions[::2] == predictions[1::2]
            )
            level["slot"][np.flatnonzero(level["slot"] >= 0)[is_merged]] = -1
            children.update(
                {
                    name: values[~is_merged.repeat(2)]
                    for name, values in children.items()
                }
            )
        return {
            name: np.concatenate([level[name] for level in self._levels])
            for name in self._levels[0]
        }

    def _add_level(self, class_counts: np.ndarray) -> None:
        slot = np.full(
            len(class_counts), -1, np.min_scalar_type(-self._growth.binning.slots)
        )
        self._levels.append(
            {
                "slot": slot,
                "cut": np.zeros(len(class_counts), np.uint8),
                "draws": class_counts,
            }
        )
        self.size += len(class_counts)

    def _candidates(self) -> np.ndarray:
        """Sample distinct slots per frontier node with Floyd's algorithm. A single-tree forest uses all slots."""
        num_slots = self._growth.binning.slots
        candidates = np.empty(
            (
                (
                    math.ceil(math.sqrt(num_slots))
                    if self._growth.trees > 1
                    else num_slots
                ),
                len(self._open),
            ),
            np.int32,
        )
        for i, max_slot in enumerate(range(num_slots - len(candidates), num_slots)):
            sampled = self._chance.integers(max_slot + 1, size=len(self._open))
            candidates[i] = np.where(
                (candidates[:i] == sampled).any(axis=0), max_slot, sampled
            )
        return downcast_unsigned(candidates)


def _pack_counts(counts: np.ndarray) -> tuple:
    """Compress counts as a bitmap plus the byte-transposed nonzero values, since deep nodes have mostly zero counts."""
    cells = counts.ravel()
    is_nonzero = cells > 0
    payload = (
        np.packbits(is_nonzero).tobytes()
        + cells.compress(is_nonzero).view(np.uint8).reshape(-1, 4).T.tobytes()
    )
    return counts.shape, len(payload), pa.compress(payload, "zstd", asbytes=True)


def _sum_packed_counts(packed_counts: Iterable[tuple]) -> np.ndarray:
    total = None
    for shape, size, compressed in packed_counts:
        total = np.zeros(shape, np.int64) if total is None else total
        bitmap, data = np.split(
            np.frombuffer(pa.decompress(compressed, size, "zstd"), np.uint8),
            [total.size // 8],
        )
        counts = data.reshape(4, -1).T.ravel().view(np.uint32)
        total.ravel()[np.flatnonzero(np.unpackbits(bitmap).view(bool))] += counts
    return total
