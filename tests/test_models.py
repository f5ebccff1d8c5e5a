"""Test model scoring and SHAP values against row-by-row tree traversal and brute-force Shapley values."""

import math
import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, avg, col, lit, stddev_pop

from leeway.errors import MissingInputError, ModelError, SizeLimitError
from leeway.models.classifier import StoredForest
from leeway.models.onnx import parse_outputs, score_onnx
from leeway.models.trained import MAX_TREE_DEPTH, TrainedModel, fit_boosted, fit_forest
from leeway.operators.attribution import (
    shap_values_expr,
    compute_shap_importance,
    compute_shap_values,
)
from leeway.operators.labelled import select_valid_training_rows
from leeway.operators.scoring import score
from leeway.plans import scoring
from leeway.plans.inputs import load_card_baseline, catalog
from leeway.session import create_small_dataframe
from leeway.sources.tables import load
from leeway.spec import BANK, CARD, FeatureSpec
from tests.support import NAN, assert_same_rows

TOY_SPEC = FeatureSpec(
    "toy",
    dict.fromkeys(["a", "b", "c", "d", "unused"], "double"),
    key="id",
    label="label",
)
NODE_COLUMNS = [
    "tree_no",
    "node_no",
    "feature",
    "threshold",
    "left_no",
    "right_no",
    "cover",
    "positive_share",
]


def make_random_forest(rng: random.Random, depths: list[int]) -> dict:
    """Build unbalanced trees that split repeatedly on the same features, returning nodes keyed by (tree, node)."""
    nodes = {}

    def build_subtree(tree: int, node: int, depth: int, cover: float):
        if depth == 0:
            nodes[tree, node] = (
                tree,
                node,
                None,
                None,
                None,
                None,
                cover,
                rng.choice([0.0, rng.random()]),
            )
            return
        left = 2 * node + 1
        right = 2 * node + 2
        left_fraction = rng.uniform(0.05, 0.95)
        nodes[tree, node] = (
            tree,
            node,
            rng.choice("abcd"),
            float(rng.randrange(-2, 3)),
            left,
            right,
            cover,
            0.5,
        )
        build_subtree(tree, left, depth - 1, cover * left_fraction)
        build_subtree(
            tree, right, min(depth - 1, rng.randrange(3)), cover * (1 - left_fraction)
        )

    for tree, depth in enumerate(depths):
        build_subtree(tree, 0, depth, 100.0)
    return nodes


def compute_coalition_value(nodes: dict, row: dict, coalition: set) -> float:
    def evaluate_subtree(tree: int, node: int) -> float:
        *_, feature, threshold, left, right, cover, positive_share = nodes[tree, node]
        if feature is None:
            return positive_share
        if feature in coalition:
            return evaluate_subtree(tree, left if row[feature] <= threshold else right)
        return sum(
            evaluate_subtree(tree, child) * nodes[tree, child][6] / cover
            for child in (left, right)
        )

    return float(
        np.mean([evaluate_subtree(tree, 0) for tree, node in nodes if node == 0])
    )


def compute_shapley_value(nodes: dict, row: dict, feature: str) -> float:
    other_features = [name for name in row if name != feature]
    return sum(
        (
            compute_coalition_value(nodes, row, {*coalition, feature})
            - compute_coalition_value(nodes, row, set(coalition))
        )
        / (len(row) * math.comb(len(other_features), size))
        for size in range(len(row))
        for coalition in combinations(other_features, size)
    )


def compute_max_additivity_error(df, model, output_col: str) -> float:
    total = aggregate(
        shap_values_expr(model, model.spec.features),
        lit(model.trees.base_value),
        lambda acc, x: acc + x,
    )
    return (
        df.select((total - col(output_col)).alias("gap"))
        .agg(F.max(F.abs("gap")))
        .first()[0]
    )


@pytest.fixture(scope="module")
def cards(spark, small):
    return select_valid_training_rows(load(spark, small, "card_transactions"), CARD)


def test_scores_and_shap_values_match_reference_implementation(spark):
    rng = random.Random(7)
    nodes = make_random_forest(rng, depths=[0, 1, 4, 7, 12])
    shuffled_nodes = rng.sample(list(nodes.values()), len(nodes))
    model = StoredForest.from_nodes(
        TOY_SPEC, pd.DataFrame(shuffled_nodes, columns=NODE_COLUMNS)
    )
    rows = [
        {name: float(rng.randrange(-3, 4)) for name in TOY_SPEC.features}
        for _ in range(25)
    ]
    incomplete_rows = [(98, 0.0, 0.0, 0.0, 0.0, NAN), (99, None, 0.0, 0.0, 0.0, 0.0)]
    schema = "id int, " + ", ".join(f"{name} double" for name in TOY_SPEC.features)
    df = create_small_dataframe(
        spark,
        [(key, *row.values()) for key, row in enumerate(rows)] + incomplete_rows,
        schema,
    )

    probabilities = [
        (key, compute_coalition_value(nodes, row, set(row)))
        for key, row in enumerate(rows)
    ]
    assert_same_rows(
        score(df, model).select("id", "probability"),
        [*probabilities, (98, None), (99, None)],
    )
    base_value = compute_coalition_value(nodes, {}, set())
    expected = [
        (key, name, compute_shapley_value(nodes, row, name), base_value)
        for key, row in enumerate(rows)
        for name in row
    ]
    assert_same_rows(compute_shap_values(df, model, ["id"]), expected, tolerance=1e-12)
    empty_input_importance_df = compute_shap_importance(
        df.where("id > 99"), {"v": model}
    ).select("feature", "mean_abs_shap", "importance_rank")
    assert_same_rows(
        empty_input_importance_df,
        [(name, 0.0, rank) for rank, name in enumerate(TOY_SPEC.features, start=1)],
    )


@pytest.mark.parametrize(
    "query, spec, lake, version",
    [
        (scoring.score_onnx_card, CARD, "card_lake", "v2"),
        (scoring.score_onnx_bank, BANK, "bank_lake", "v1_bank"),
    ],
)
def test_onnx_scores_match_stored_forest(spark, small, query, spec, lake, version):
    forest_scores_df = score(
        load(spark, small, lake), catalog(spark, small, spec).load(version)
    )
    expected_df = forest_scores_df.select(
        "event_id", "batch_id", "probability", "predicted_label"
    ).distinct()
    assert_same_rows(query(spark, small), expected_df, tolerance=1e-5)


def test_invalid_model_fails_before_scoring(spark, tiny, tmp_path):
    df = load(spark, tiny, "card_lake")
    card_catalog = catalog(spark, tiny)
    bank_catalog = catalog(spark, tiny, BANK)
    with pytest.raises(ModelError, match="cannot load"):
        score_onnx(df, card_catalog.onnx_file("v2")[:200], CARD)
    with pytest.raises(ModelError, match="not a feature"):
        score_onnx(df, bank_catalog.onnx_file("v1_bank"), CARD)
    with pytest.raises(ModelError, match="does not fit"):
        score_onnx(df, card_catalog.onnx_file("v2"), TOY_SPEC)
    with pytest.raises(ModelError, match="cannot load"):
        TrainedModel.load(spark, CARD, str(tmp_path / "nothing"))
    with pytest.raises(MissingInputError, match="v1_bank"):
        card_catalog.load("v1_bank")


def test_bank_importance_aggregates_one_hot_columns_by_feature(spark, tiny):
    model = catalog(spark, tiny, BANK).load("v1_bank")
    assert (
        compute_max_additivity_error(
            score(load(spark, tiny, "bank_contacts"), model), model, "probability"
        )
        < 1e-9
    )
    importance_df = scoring.bank_shap_importance(spark, tiny)
    expected_df = (
        compute_shap_values(load(spark, tiny, "bank_contacts"), model, [])
        .groupBy("feature")
        .agg(avg(F.abs("shap")))
    )
    assert_same_rows(importance_df.select("feature", "mean_abs_shap"), expected_df)


def test_sampled_shap_drift_approximates_full_result(spark, small):
    keys = ["batch_id", "feature"]
    monitored_features = load_card_baseline(spark, small).monitored
    shap_df = compute_shap_values(
        load(spark, small, "card_lake"), catalog(spark, small).load("v1"), ["batch_id"]
    )
    stddev_df = (
        shap_df.where(col("feature").isin(monitored_features))
        .groupBy(keys)
        .agg(stddev_pop(F.abs("shap")).alias("spread"))
    )
    full_df = scoring.shap_drift(spark, small).select(
        *keys, "explained_rows", col("batch_shap").alias("full")
    )
    sampled_df = scoring.shap_drift_sampled(spark, small)
    joined_pdf = (
        sampled_df.join(full_df, keys, "full")
        .join(stddev_df, keys, "left")
        .toArrow()
        .to_pandas()
    )
    assert (joined_pdf.sampled_rows == joined_pdf.explained_rows.clip(upper=50)).all()
    error = (joined_pdf.batch_shap - joined_pdf.full).abs()
    is_fully_sampled = joined_pdf.explained_rows <= 50
    assert is_fully_sampled.any() and (error[is_fully_sampled] < 1e-12).all()
    assert (error > 3 * joined_pdf.spread / math.sqrt(50))[
        ~is_fully_sampled
    ].mean() <= 0.05


def test_deep_forest_has_additive_shap_values_and_deterministic_fit(cards):
    model = fit_forest(cards, CARD, MAX_TREE_DEPTH, trees=4)
    assert (
        compute_max_additivity_error(score(cards, model), model, "probability") < 1e-9
    )
    refit_model = fit_forest(
        cards.orderBy("amount").repartition(3), CARD, MAX_TREE_DEPTH, trees=4
    )
    assert_same_rows(
        score(cards, refit_model).select("txn_id", "probability"),
        score(cards, model).select("txn_id", "probability"),
    )


def test_forest_without_row_keys_is_fully_grown_and_independent_of_partitioning(
    cards, monkeypatch
):
    train_df = cards.drop(CARD.key)
    model, refit_model = (
        fit_forest(df, CARD, MAX_TREE_DEPTH)
        for df in (train_df, train_df.orderBy("amount").repartition(3))
    )
    forest = model.pipeline.stages[-1]
    assert (
        forest.getNumTrees,
        forest.getMaxDepth(),
        forest.getMinWeightFractionPerNode(),
    ) == (100, 30, 0)
    assert_same_rows(
        *(
            score(cards, clf).select("txn_id", "probability")
            for clf in (model, refit_model)
        ),
        tolerance=0,
    )
    assert (
        compute_max_additivity_error(score(cards, model), model, "probability") < 1e-9
    )
    stored_forest = StoredForest(CARD, model.trees)
    assert_same_rows(
        *(
            score(cards, clf).select("txn_id", "probability")
            for clf in (model, stored_forest)
        )
    )
    monkeypatch.setattr("leeway.models.trained.MAX_NODES", 2)
    with pytest.raises(SizeLimitError, match="nodes"):
        fit_forest(train_df, CARD, depth=1, trees=2)


def test_forest_one_hot_encodes_all_categories_and_respects_min_split_rows(
    spark, small
):
    train_df = select_valid_training_rows(load(spark, small, "bank_contacts"), BANK)
    trees = fit_forest(
        train_df, BANK, depth=12, balanced=False, min_split_rows=5, trees=4
    ).trees
    categories = {
        (name, row[name]) for row in train_df.collect() for name in BANK.categorical
    }
    indicators = {
        f"{name}={'__null__' if value is None else value}" for name, value in categories
    }
    assert set(trees.slots) == {*BANK.numeric, *indicators}
    assert (trees.cover[trees.slot >= 0].min(), trees.cover.min()) == (5, 1)


@pytest.mark.parametrize(
    "outputs, probabilities, labels",
    [
        ([np.array([1, 1]), [{0: 0.75, 1: 0.25}, {0: 0.0, 1: 1.0}]], [0.25, 1], [1, 1]),
        ([np.array([[0.75, 0.25], [0, 1]]), np.array([[0], [0]])], [0.25, 1], [0, 0]),
        ([np.array([0.25, 1], np.float32)], [0.25, 1], [0, 1]),
        ([np.array([[0.25], [1]])], [0.25, 1], [0, 1]),
        ([np.array([1, 0])], [NAN, NAN], [1, 0]),
    ],
)
def test_parses_common_onnx_output_formats(outputs, probabilities, labels):
    np.testing.assert_array_equal(parse_outputs(outputs, 2), [probabilities, labels])
    with pytest.raises(ModelError, match="neither"):
        parse_outputs([np.zeros((2, 5))], 2)


def test_boosted_shap_values_sum_to_log_odds(cards):
    model = fit_boosted(cards, CARD, trees=4)
    scored_df = model.log_odds(score(cards, model))
    assert compute_max_additivity_error(scored_df, model, "margin") < 1e-9
    assert scored_df.where(
        "abs(1 / (1 + exp(-margin)) - probability) > 1e-12"
    ).isEmpty()
    macro_avg_margin = (
        scored_df.groupBy("label")
        .agg(avg("margin").alias("margin"))
        .agg(avg("margin"))
        .first()[0]
    )
    assert model.trees.base_value == pytest.approx(macro_avg_margin, abs=1e-9)


def test_mixed_type_pipeline_scores_unseen_categories_and_matches_extracted_trees(
    spark, small
):
    model = fit_forest(
        select_valid_training_rows(load(spark, small, "bank_contacts"), BANK),
        BANK,
        depth=6,
        trees=4,
    )
    # Offset numeric features because scaling can round a value exactly on a split threshold to either side.
    events_df = load(spark, small, "bank_lake").withColumns(
        {name: col(name) + 1e-3 for name in BANK.numeric}
    )
    scored_df = score(events_df, model)
    assert (
        scored_df.where("probability IS NOT NULL").count()
        == events_df.dropna(subset=BANK.numeric).count()
    )
    assert compute_max_additivity_error(scored_df, model, "probability") < 1e-9


def test_training_accepts_single_class_and_rejects_empty_input(cards):
    model = fit_forest(cards.where("label = 0"), CARD, depth=3, trees=2)
    assert score(cards, model).agg(F.max("probability")).first()[0] == 0
    with pytest.raises(MissingInputError, match="no usable"):
        fit_forest(cards.where("label = 2"), CARD, depth=3)
