"""Pipeline stages for random forests on large datasets, with too many nodes (millions) to serialize as objects."""

import io
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, unwrap_udt

from leeway.models.binning import BINS, Binning, downcast_unsigned, take_unchecked
from leeway.models.growing import TreeGrowth, Tree
from leeway.operators.labelled import ClassSizes

_STEPS_AT_ONCE = 4


class BinnedForest(Estimator):
    """Fits a forest to predict ``label`` from ``_features``: ``num_numeric`` values, then one-hot categoricals."""

    def __init__(
        self,
        sizes: ClassSizes,
        num_numeric: int,
        categories: Sequence[int],
        balanced: bool,
        **params: int,
    ):
        super().__init__()
        self._sizes = sizes
        self._numbers = num_numeric
        self._categories = categories
        self._settings = params
        class_counts = sizes.negatives, sizes.positives
        self._class_weights = tuple(
            sizes.rows / (2 * max(1, count)) if balanced else 1.0
            for count in class_counts
        )

    def _fit(self, rows: DataFrame) -> "BinnedForestModel":
        num_rows = self._sizes.rows
        seed = self._settings["seed"]
        binning = Binning.fit(
            rows.select("_features"), num_rows, self._numbers, self._categories, seed
        )
        trees = TreeGrowth(binning, self._class_weights, **self._settings).grow(
            rows.select("_features", "label"), num_rows
        )
        return BinnedForestModel(rows.sparkSession, binning, self._class_weights, trees)


class BinnedForestModel(Model, MLReadable, MLWritable):
    """Adds ``_probability``: the weighted class fractions in each row's leaf, averaged over the trees."""

    def __init__(
        self,
        spark: SparkSession,
        binning: Binning,
        class_weights: Sequence[float],
        trees: list[Tree],
    ):
        super().__init__()
        self.spark = spark
        self.binning = binning
        self.class_weights = class_weights
        self.trees = trees

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()

    def write(self) -> MLWriter:
        return _Writer(self)

    @cached_property
    def shared_trees(self) -> Broadcast:
        return self.spark.sparkContext.broadcast(self.trees)

    def nodes(self) -> pd.DataFrame:
        """Return one row per node, in the format expected by ``TreeEnsemble.from_nodes``."""
        node_dfs = []
        for tree_no, tree in enumerate(self.trees):
            is_internal = tree["slot"] >= 0
            weights = tree["draws"] * self.class_weights
            columns = {
                "tree_no": tree_no,
                "node_no": np.arange(len(is_internal)),
                "slot": tree["slot"].astype(np.int32),
                "threshold": self.binning.threshold(tree["slot"], tree["cut"]),
                "left_no": np.where(is_internal, 2 * is_internal.cumsum() - 1, -1),
                "right_no": np.where(is_internal, 2 * is_internal.cumsum(), -1),
                "cover": weights.sum(axis=1),
                "value": _positive_fraction(tree["draws"], self.class_weights),
            }
            node_dfs.append(pd.DataFrame(columns))
        return pd.concat(node_dfs, ignore_index=True)

    def _transform(self, rows: DataFrame) -> DataFrame:
        scorer = _Scorer(self.shared_trees, self.binning, self.class_weights)

        def class_probabilities(vectors: pa.Array) -> pa.Array:
            positive_probs = scorer.probabilities(vectors)
            offsets = np.arange(0, 2 * len(positive_probs) + 1, 2, dtype=np.int32)
            return pa.ListArray.from_arrays(
                offsets, np.column_stack([1 - positive_probs, positive_probs]).ravel()
            )

        probabilities = arrow_udf(class_probabilities, "array<double>")(
            unwrap_udt("_features")
        )
        return rows.withColumn("_probability", array_to_vector(probabilities))


class _Scorer:
    """Builds the routing tables once per task, so the cost per batch does not depend on the node count."""

    def __init__(
        self, trees: Broadcast, binning: Binning, class_weights: Sequence[float]
    ):
        self._trees = trees
        self._binning = binning
        self._class_weights = class_weights

    @cached_property
    def _routed(self) -> list[tuple[Tree, np.ndarray]]:
        return [(tree, _routes(tree)) for tree in self._trees.value]

    def probabilities(self, vectors: pa.StructArray) -> np.ndarray:
        matrix = self._binning.encode(vectors)
        total = np.zeros(len(vectors))
        for tree, routes in self._routed:
            leaves = self._leaves(tree["slot"], routes, matrix)
            total += _positive_fraction(
                tree["draws"].take(leaves, axis=0), self._class_weights
            )
        return total / len(self._routed)

    def _leaves(
        self, slot: np.ndarray, routes: np.ndarray, matrix: np.ndarray
    ) -> np.ndarray:
        """Return each row's leaf index. Rows already at a leaf are periodically dropped from the traversal."""
        active_rows = np.arange(len(matrix))
        node_by_row = np.zeros(len(matrix), np.intp)
        while len(active_rows):
            nodes = take_unchecked(node_by_row, active_rows)
            row_offsets = active_rows * self._binning.columns
            for _ in range(_STEPS_AT_ONCE):
                bins = self._binning.bins_at(
                    matrix, row_offsets, take_unchecked(slot, nodes)
                )
                nodes = ((take_unchecked(routes, nodes) + bins) // BINS).astype(np.intp)
            node_by_row[active_rows] = nodes
            active_rows = active_rows[take_unchecked(slot, nodes) >= 0]
        return node_by_row


class _Writer(MLWriter):
    def __init__(self, model: BinnedForestModel):
        super().__init__()
        self._model = model

    def saveImpl(self, path: str) -> None:
        model = self._model
        trees = self._model.shared_trees

        def serialize_trees(tree_nos: pa.Array) -> pa.Array:
            return pa.array(
                [
                    _serialize_tree(trees.value[tree_no])
                    for tree_no in tree_nos.to_pylist()
                ],
                pa.binary(),
            )

        metadata = {
            "binning": [model.binning.thresholds, model.binning.categories],
            "classWeights": model.class_weights,
        }
        DefaultParamsWriter.saveMetadata(model, path, self.sparkSession, metadata)
        tree_df = self.sparkSession.range(len(model.trees)).toDF("tree_no")
        tree_df.withColumn(
            "nodes", arrow_udf(serialize_trees, "binary")("tree_no")
        ).write.parquet(f"{path}/data")


class _Reader(MLReader):
    def load(self, path: str) -> BinnedForestModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        tree_rows = sorted(self.sparkSession.read.parquet(f"{path}/data").collect())
        trees = [dict(np.load(io.BytesIO(row.nodes))) for row in tree_rows]
        return BinnedForestModel(
            self.sparkSession,
            Binning(*metadata["binning"]),
            metadata["classWeights"],
            trees,
        )


def _serialize_tree(tree: Tree) -> bytes:
    np.savez_compressed(buffer := io.BytesIO(), **tree)
    return buffer.getvalue()


def _routes(tree: Tree) -> np.ndarray:
    """Build a routing table where ``(routes[node] + bin) // BINS`` is the next node. Leaves map to themselves."""
    is_internal = tree["slot"] >= 0
    child_routes = 2 * is_internal.cumsum() * BINS - 1 - tree["cut"]
    return downcast_unsigned(
        np.where(is_internal, child_routes, np.arange(len(is_internal)) * BINS)
    )


def _positive_fraction(draws: np.ndarray, class_weights: Sequence[float]) -> np.ndarray:
    negative, positive = (
        counts * float(weight) for counts, weight in zip(draws.T, class_weights)
    )
    return positive / np.maximum(negative + positive, np.finfo(float).tiny)
