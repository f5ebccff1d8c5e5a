"""Train, save and load tree ensemble models."""

import math
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import zip_longest

import numpy as np
import pandas as pd
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StandardScaler,
    StandardScalerModel,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, xxhash64

from leeway.errors import MissingInputError, ModelError, SizeLimitError
from leeway.functions.columns import is_complete, quoted
from leeway.models.binned_forest import BinnedForest, BinnedForestModel
from leeway.models.trees import TreeEnsemble
from leeway.operators.labelled import ClassSizes
from leeway.operators.reshape import unpivot_categorical
from leeway.session import (
    collect_bounded,
    new_scratch_path,
    ensure_checkpoint_dir,
    create_small_dataframe,
)
from leeway.sources import storage
from leeway.spec import NULL_CATEGORY, SEED, FeatureSpec

NUM_TREES = 100
MAX_TREE_DEPTH = 30

# MLlib models are serialised to every task. Models over these limits are rejected rather than truncated.
MAX_NODES = 5_000_000
MAX_INDICATORS = 100_000

# MLlib serialises each node as an object and sends its full histogram, and the node count grows with the row count.
MAX_MLLIB_FOREST_ROWS = 100_000

_ROWS_PER_TASK = 500_000
_MIN_TASKS = 8
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass
class TrainedModel:
    """A fitted Spark ML pipeline of feature encoding stages and a tree classifier."""

    spark: SparkSession
    spec: FeatureSpec
    pipeline: PipelineModel

    @classmethod
    def load(cls, spark: SparkSession, spec: FeatureSpec, path: str) -> "TrainedModel":
        try:
            return cls(spark, spec, PipelineModel.read().session(spark).load(path))
        except (PySparkException, Py4JJavaError) as error:
            raise ModelError(f"cannot load the model at {path}") from error

    def save(self, path: str) -> None:
        self.pipeline.write().session(self.spark).save(path)

    @property
    def model_type(self) -> str:
        return (
            "boosted"
            if isinstance(self.pipeline.stages[-1], GBTClassificationModel)
            else "forest"
        )

    def score(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        probability = when(
            is_complete(self.spec.numeric), vector_to_array("_probability")[1]
        )
        return self.pipeline.transform(df).select(
            *df.columns, probability.alias(output_col)
        )

    def log_odds(self, df: DataFrame, output_col: str = "margin") -> DataFrame:
        """Add a boosted model's log-odds for class 1, using raw predictions to avoid sigmoid saturation."""
        raw = vector_to_array("_raw")
        return self.pipeline.transform(df).select(
            *df.columns, (raw[1] - raw[0]).alias(output_col)
        )

    @cached_property
    def trees(self) -> TreeEnsemble:
        """The ensemble with unscaled thresholds. Forests output probabilities and boosted models output log-odds."""
        classifier = self.pipeline.stages[-1]
        nodes = (
            classifier.nodes()
            if isinstance(classifier, BinnedForestModel)
            else self._saved_nodes()
        )
        slots = self.spec.numeric
        for stage in self.pipeline.stages:
            if isinstance(stage, StringIndexerModel):
                slots += [label for labels in stage.labelsArray for label in labels]
            elif isinstance(stage, StandardScalerModel):
                for slot, (mean, std) in enumerate(zip(stage.mean, stage.std)):
                    slot_mask = nodes["slot"] == slot
                    nodes.loc[slot_mask, "threshold"] = (
                        nodes.loc[slot_mask, "threshold"] * std + mean
                    )
        return TreeEnsemble.from_nodes(
            nodes.fillna({"value": 0.0}), slots, averaged=self.model_type == "forest"
        )

    def _saved_nodes(self) -> pd.DataFrame:
        """Save the MLlib model and read its nodes back, since PySpark does not expose them directly."""
        classifier = self.pipeline.stages[-1]
        path = new_scratch_path(self.spark, "trees")
        classifier.write().save(path)
        is_boosted = self.model_type == "boosted"
        cover_sql = (
            "impurityStats[0]" if is_boosted else "impurityStats[0] + impurityStats[1]"
        )
        nodes = (
            self.spark.read.parquet(f"{path}/data")
            .select("treeID", "nodeData.*")
            .selectExpr(
                "treeID AS tree_no",
                "id AS node_no",
                "split.featureIndex AS slot",
                "get(split.leftCategoriesOrThreshold, 0) AS threshold",
                "leftChild AS left_no",
                "rightChild AS right_no",
                f"{cover_sql} AS cover",
                (
                    "prediction"
                    if is_boosted
                    else f"try_divide(impurityStats[1], {cover_sql})"
                )
                + " AS value",
                "split.numCategories > 0 AS on_indicator",
            )
            .toArrow()
            .to_pandas()
        )
        if is_boosted:
            nodes["value"] *= 2 * np.array(classifier.treeWeights)[nodes["tree_no"]]
        # A split on a one-hot indicator stores the value that goes left. Swap the children when that value is 1.
        swap_mask = nodes["on_indicator"] & (nodes["threshold"] == 1)
        nodes.loc[swap_mask, ["left_no", "right_no"]] = nodes.loc[
            swap_mask, ["right_no", "left_no"]
        ].to_numpy()
        nodes.loc[nodes["on_indicator"], "threshold"] = 0.5
        return nodes


def fit_forest(
    train: DataFrame,
    spec: FeatureSpec,
    depth: int,
    balanced: bool = True,
    min_split_rows: int = 2,
    trees: int = NUM_TREES,
    seed: int = SEED,
    sizes: ClassSizes | None = None,
) -> TrainedModel:
    """Fit a random forest on valid training rows. ``balanced`` gives both classes the same total weight.

    Nodes with fewer than ``min_split_rows`` rows are not split. Training is deterministic regardless of the cluster
    or input partitioning. Pass precomputed class counts as ``sizes`` to avoid a scan.

    Inputs over ``MAX_MLLIB_FOREST_ROWS`` rows use ``BinnedForest``, the same algorithm with different random draws.
    """
    sizes = sizes or ClassSizes.of(train)
    if sizes.rows > MAX_MLLIB_FOREST_ROWS:
        df = _order_deterministically(train, sizes, spec)
        slots = _get_one_hot_slots(df, spec)
        params = {
            "trees": trees,
            "depth": depth,
            "min_split_rows": min_split_rows,
            "seed": seed,
        }
        forest = BinnedForest(
            sizes,
            len(spec.numeric),
            [len(slot_names) for slot_names in slots],
            balanced,
            **params,
        )
        pipeline = Pipeline(
            stages=[*_build_encoding_stages(df.sparkSession, spec, slots), forest]
        ).fit(df)
        return TrainedModel(df.sparkSession, spec, pipeline)
    # Caching node IDs avoids traversing from the root at every level, which halves training time.
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, cacheNodeIds=True, seed=seed
    )
    model = _fit(
        train.withColumn("_weight", sizes.balanced_weight() if balanced else lit(1.0)),
        sizes,
        spec,
        forest,
    )
    return _prune_small_splits(model, min_split_rows) if min_split_rows > 2 else model


def fit_boosted(
    train: DataFrame,
    spec: FeatureSpec,
    depth: int = 6,
    rate: float = 0.1,
    trees: int = NUM_TREES,
    seed: int = SEED,
) -> TrainedModel:
    """Fit gradient-boosted trees with log loss on valid training rows, weighting positives to balance the classes."""
    sizes = ClassSizes.of(train)
    classifier = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=rate, seed=seed)
    return _fit(
        train.withColumn("_weight", sizes.positive_weight()), sizes, spec, classifier
    )


def _fit(
    weighted_df: DataFrame, sizes: ClassSizes, spec: FeatureSpec, classifier: Estimator
) -> TrainedModel:
    if not sizes.rows:
        raise MissingInputError(f"no usable {spec.dataset} rows to train on")
    spark = weighted_df.sparkSession
    df = _order_deterministically(weighted_df, sizes, spec, "_weight")
    classifier.setFeaturesCol("_features").setWeightCol("_weight").setPredictionCol(
        "_prediction"
    )
    classifier.setRawPredictionCol("_raw").setProbabilityCol("_probability")
    pipeline = Pipeline(
        stages=[
            *_build_encoding_stages(spark, spec, _get_one_hot_slots(df, spec)),
            classifier,
        ]
    ).fit(df)
    if (num_nodes := pipeline.stages[-1].totalNumNodes) > MAX_NODES:
        raise SizeLimitError(
            f"a model of {num_nodes} nodes is too large to send to every task; fit fewer or lower trees"
        )
    return TrainedModel(spark, spec, pipeline)


def _order_deterministically(
    df: DataFrame, sizes: ClassSizes, spec: FeatureSpec, *extra_cols: str
) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    num_partitions = max(_MIN_TASKS, math.ceil(sizes.rows / _ROWS_PER_TASK))
    # Bootstrap sampling depends on row order. Sorting by the key (or a row hash if there is no key) makes the order
    # reproducible across runs, and checkpointing preserves it after executor loss.
    sort_key = (
        col(spec.key) if spec.key in df.columns else xxhash64(*map(quoted, df.columns))
    )
    df = df.repartition(num_partitions, sort_key).sortWithinPartitions(sort_key)
    return df.select(
        *spec.features,
        col("label").alias("label", metadata=_BINARY_LABEL_METADATA),
        *extra_cols,
    ).checkpoint()


def _prune_small_splits(model: TrainedModel, min_rows: int) -> TrainedModel:
    """Convert nodes with fewer than ``min_rows`` rows to leaves, since MLlib only supports a minimum child size."""
    *encoding_stages, forest = model.pipeline.stages
    path = new_scratch_path(model.spark, "forest")
    forest.write().save(path)
    storage.move(model.spark, f"{path}/data", f"{path}/unpruned")
    node = col("nodeData")
    leaf = node.withField("leftChild", lit(-1)).withField("rightChild", lit(-1))
    nodes_df = model.spark.read.parquet(f"{path}/unpruned")
    nodes_df.withColumn(
        "nodeData", when(node.rawCount < min_rows, leaf).otherwise(node)
    ).write.parquet(f"{path}/data")
    return replace(
        model, pipeline=PipelineModel([*encoding_stages, type(forest).load(path)])
    )


def _build_encoding_stages(
    spark: SparkSession, spec: FeatureSpec, slots: list[list[str]]
) -> list:
    """Build stages that assemble numeric-only features as is, or standardise and one-hot encode mixed features."""
    if not spec.categorical:
        return [
            VectorAssembler(
                inputCols=spec.numeric, outputCol="_features", handleInvalid="keep"
            )
        ]
    text_cols, index_cols, one_hot_cols = (
        [f"_{step}_{name}" for name in spec.categorical]
        for step in ("text", "code", "hot")
    )
    slot_names_sql = ", ".join(
        f"'{name}=' || coalesce({quoted(name)}, '{NULL_CATEGORY}') AS {quoted(text_col)}"
        for name, text_col in zip(spec.categorical, text_cols)
    )
    vocabulary_df = create_small_dataframe(
        spark,
        zip_longest(*slots),
        ", ".join(f"{quoted(text_col)} string" for text_col in text_cols),
    )
    # Unseen categories get the last index, which the encoder drops, so they are encoded as all zeros.
    indexer = StringIndexer(
        inputCols=text_cols,
        outputCols=index_cols,
        handleInvalid="keep",
        stringOrderType="alphabetAsc",
    )
    return [
        SQLTransformer(statement=f"SELECT *, {slot_names_sql} FROM __THIS__"),
        indexer.fit(vocabulary_df),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols, dropLast=True),
        VectorAssembler(
            inputCols=spec.numeric, outputCol="_numbers", handleInvalid="keep"
        ),
        StandardScaler(inputCol="_numbers", outputCol="_scaled", withMean=True),
        VectorAssembler(
            inputCols=["_scaled", *one_hot_cols],
            outputCol="_features",
            handleInvalid="keep",
        ),
    ]


def _get_one_hot_slots(df: DataFrame, spec: FeatureSpec) -> list[list[str]]:
    """Return the ``feature=category`` slot names for each categorical feature, one per distinct category."""
    if not spec.categorical:
        return []
    categories = sorted(
        collect_bounded(
            unpivot_categorical(df, spec.categorical).distinct(),
            MAX_INDICATORS,
            "categories",
        )
    )
    return [
        [f"{name}={row.category}" for row in categories if row.feature_no == feature_no]
        or [f"{name}={NULL_CATEGORY}"]
        for feature_no, name in enumerate(spec.categorical)
    ]
