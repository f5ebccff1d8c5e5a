"""Test the large-dataset forest against a recursive reference. The row limit is lowered so small inputs use that path."""

from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.feature import VectorAssembler

from leeway.errors import SizeLimitError
from leeway.models import binned_forest
from leeway.models.binning import BINS, Binning
from leeway.models.classifier import StoredForest
from leeway.models.growing import TreeGrowth
from leeway.models.trained import MAX_TREE_DEPTH, TrainedModel, fit_forest
from leeway.spec import FeatureSpec
from tests.support import NAN, assert_same_rows

NUMERIC_SPEC = FeatureSpec(
    "toy", dict.fromkeys("abc", "double"), key="id", label="label"
)


@pytest.fixture(autouse=True)
def as_if_many_rows(monkeypatch):
    monkeypatch.setattr("leeway.models.trained.MAX_MLLIB_FOREST_ROWS", 0)


def make_toy_data(num_rows: int, seed: int = 0) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(rng.normal(size=(num_rows, 3)), columns=list("abc")).assign(
        id=range(num_rows)
    )
    return pdf.assign(
        c=pdf.c.round(),
        label=(pdf.a + pdf.b + 0.3 * rng.normal(size=num_rows) > 1).astype("int32"),
    )


def table(spark, rows: pd.DataFrame):
    return spark.createDataFrame(pa.Table.from_pandas(rows, preserve_index=False))


def score_rows(model, rows):
    return model.score(rows).select("id", "probability")


def test_splits_minimise_impurity_over_bootstrap_samples_from_all_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr("leeway.models.growing._CELLS_PER_GROUP", 400)
    pdf = make_toy_data(900)
    class_weights = np.array([0.7, 2.0])
    labelled_df = (
        VectorAssembler(inputCols=list("abc"), outputCol="x")
        .transform(table(spark, pdf))
        .select("x", "label")
    )
    binning = Binning.fit(labelled_df.select("x"), len(pdf), 3, [], seed=1)
    trainer = TreeGrowth(
        binning, tuple(class_weights), trees=1, depth=5, min_split_rows=2, seed=1
    )
    (tree,) = trainer.grow(labelled_df, len(pdf))
    partition_sizes = labelled_df.rdd.glom().map(len).collect()
    bootstrap_counts = np.concatenate(
        [
            trainer.bootstrap(0, partition_id, size)
            for partition_id, size in enumerate(partition_sizes)
        ]
    )
    left_children = 2 * (tree["slot"] >= 0).cumsum() - 1
    labels = pdf.label.to_numpy()
    split_masks = {
        (feature_index, threshold_index): pdf[name].to_numpy() <= threshold
        for feature_index, name in enumerate("abc")
        for threshold_index, threshold in enumerate(binning.thresholds[feature_index])
    }

    def compute_impurity(*masks: np.ndarray) -> float:
        class_counts = [
            np.bincount(labels, bootstrap_counts * mask) * class_weights
            for mask in masks
        ]
        return sum(
            counts.sum() - counts @ counts / counts.sum()
            for counts in class_counts
            if counts.any()
        )

    def check_subtree(node: int, node_mask: np.ndarray) -> int:
        assert (
            tree["draws"][node].tolist()
            == np.bincount(labels, bootstrap_counts * node_mask).tolist()
        )
        if tree["slot"][node] < 0:
            return 0
        left_mask = split_masks[tree["slot"][node], tree["cut"][node]]
        min_impurity = min(
            compute_impurity(node_mask & mask, node_mask & ~mask)
            for mask in split_masks.values()
        )
        assert compute_impurity(
            node_mask & left_mask, node_mask & ~left_mask
        ) == pytest.approx(min_impurity)
        return 1 + max(
            check_subtree(left_children[node], node_mask & left_mask),
            check_subtree(left_children[node] + 1, node_mask & ~left_mask),
        )

    assert check_subtree(0, np.ones(len(pdf), bool)) == 5
    assert [len(thresholds) for thresholds in binning.thresholds] == [
        BINS - 1,
        BINS - 1,
        pdf.c.nunique() - 1,
    ]


def test_deep_forest_over_mllib_node_limit_scores_the_same_after_reload(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("leeway.models.trained.MAX_NODES", 100)
    model = fit_forest(table(spark, make_toy_data(600)), NUMERIC_SPEC, MAX_TREE_DEPTH)
    assert len(model.trees.roots) == 100 and len(model.trees.slot) > 3000
    model.save(str(tmp_path / "model"))
    test_pdf = make_toy_data(300, seed=1)
    test_pdf.loc[0, "a"] = NAN
    test_df = table(spark, test_pdf)
    reloaded = TrainedModel.load(spark, NUMERIC_SPEC, str(tmp_path / "model"))
    assert_same_rows(
        score_rows(reloaded, test_df), score_rows(model, test_df), tolerance=0
    )
    assert_same_rows(
        score_rows(StoredForest(NUMERIC_SPEC, reloaded.trees), test_df),
        score_rows(model, test_df),
    )
    assert model.score(test_df).where("int(probability > 0.5) = label").count() > 265


def test_single_class_scores_are_constant_and_node_limit_is_enforced(
    spark, monkeypatch
):
    df = table(spark, make_toy_data(60))
    model = fit_forest(
        df.where("label = 0 AND id < 3"), NUMERIC_SPEC, depth=3, trees=20
    )
    assert {row.probability for row in score_rows(model, df).collect()} == {0}
    monkeypatch.setattr("leeway.models.growing.MAX_GROWN_NODES", 2)
    with pytest.raises(SizeLimitError, match="nodes"):
        fit_forest(df, NUMERIC_SPEC, depth=1, trees=2)


def test_training_runs_one_job_per_level_and_is_independent_of_parallelism(
    spark, monkeypatch
):
    df = table(spark, make_toy_data(600)).drop("id")
    sc = spark.sparkContext
    model = fit_forest(df, NUMERIC_SPEC, depth=4, trees=10)
    job_counts = {}
    monkeypatch.setattr("leeway.models.growing.core_count", lambda spark: 3)
    monkeypatch.setattr("leeway.models.growing._CELLS_PER_GROUP", 1)
    for depth in 1, 4:
        sc.setLocalProperty("spark.jobGroup.id", f"depth {depth}")
        refitted = fit_forest(
            df.orderBy("a").repartition(3), NUMERIC_SPEC, depth, trees=10
        )
        job_counts[depth] = len(sc.statusTracker().getJobIdsForGroup(f"depth {depth}"))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_counts[4] - job_counts[1] == 3
    pd.testing.assert_frame_equal(
        *(forest.pipeline.stages[-1].nodes() for forest in (model, refitted)),
        check_exact=True,
    )


def test_mixed_features_use_one_byte_each_and_keep_all_one_hot_indicators(
    spark, tmp_path
):
    spec = FeatureSpec(
        "toy", {**NUMERIC_SPEC.types, "job": "string"}, key="id", label="label"
    )
    train_pdf = make_toy_data(600)
    train_pdf["job"] = [
        None if key % 40 == 0 else f"job {key % 40}" for key in train_pdf.id
    ]
    train_pdf.loc[train_pdf.job.isna(), "label"] = 1
    fitted = fit_forest(
        table(spark, train_pdf),
        spec,
        depth=12,
        balanced=False,
        min_split_rows=5,
        trees=20,
    )
    fitted.save(str(tmp_path / "model"))
    reloaded = TrainedModel.load(spark, spec, str(tmp_path / "model"))
    trees = reloaded.trees
    binning = reloaded.pipeline.stages[-1].binning
    assert (binning.columns * binning.dtype.itemsize, len(trees.slots)) == (4, 43)
    assert (trees.cover[trees.slot >= 0].min(), trees.cover.min()) == (5, 1)
    assert trees.slots.index("job=__null__") in trees.slot
    test_df = table(
        spark,
        make_toy_data(600, seed=1).assign(job=train_pdf.job.replace("job 1", "unseen")),
    )
    assert_same_rows(
        score_rows(StoredForest(spec, trees), test_df), score_rows(reloaded, test_df)
    )
    assert_same_rows(
        score_rows(fitted, test_df), score_rows(reloaded, test_df), tolerance=0
    )


def test_dense_and_sparse_vector_binning_matches_searchsorted():
    binning = Binning([[-1.0, 0.0, 2.5], []], [])
    values = [-np.inf, -1.0, -0.5, 0.0, 2.5, 2.6, np.inf, NAN]
    dense = [{"type": 1, "indices": None, "values": [value, 7.0]} for value in values]
    vectors = pa.array([*dense, {"type": 0, "indices": [1], "values": [7.0]}])
    expected = [
        [bin_index, 0]
        for bin_index in np.searchsorted(binning.thresholds[0], [*values, 0.0])
    ]
    assert binning.encode(vectors).tolist() == expected
    assert binning.encode(vectors[1:-1]).tolist() == expected[1:-1]


def test_scorer_caches_tree_routes_across_batches(monkeypatch):
    monkeypatch.setattr(
        binned_forest, "_routes", routes_spy := Mock(wraps=binned_forest._routes)
    )
    tree = {
        "slot": np.array([0, -1, 0, -1, -1], np.int8),
        "cut": np.array([0, 9, BINS - 2, 9, 9], np.uint8),
        "draws": np.array([[8, 4], [6, 0], [2, 4], [2, 3], [0, 1]], np.uint8),
    }
    scorer = binned_forest._Scorer(
        SimpleNamespace(value=[tree, tree]),
        Binning([list(range(BINS - 1))], []),
        (0.5, 1),
    )
    for value, expected in (-5.0, 0), (0.0, 0), (0.5, 0.75), (30.0, 0.75), (30.5, 1):
        assert scorer.probabilities(
            pa.array([{"type": 1, "values": [value]}])
        ).tolist() == [expected]
    assert routes_spy.call_count == 2


def test_aggregation_tasks_scale_with_bootstrap_draws_without_changing_trees(
    spark, monkeypatch
):
    monkeypatch.setattr("leeway.models.growing.core_count", lambda spark: 2)
    df = table(spark, make_toy_data(600))
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    labelled_df = (
        VectorAssembler(inputCols=list("abc"), outputCol="x")
        .transform(df)
        .select("x", "label")
    )
    binning = Binning.fit(labelled_df.select("x"), 600, 3, [], seed=1)
    trainer = TreeGrowth(
        binning, (1.0, 1.0), trees=10, depth=2, min_split_rows=2, seed=1
    )
    expected = trainer.grow(labelled_df, 600)
    monkeypatch.setattr("leeway.models.growing._DRAWS_PER_TASK", 1000)
    sc.setLocalProperty("spark.jobGroup.id", "many draws")
    trees = trainer.grow(labelled_df, 600)
    sc.setLocalProperty("spark.jobGroup.id", None)
    last_level_job = tracker.getJobInfo(max(tracker.getJobIdsForGroup("many draws")))
    assert tracker.getStageInfo(max(last_level_job.stageIds)).numTasks == 6
    np.testing.assert_equal(trees, expected)
