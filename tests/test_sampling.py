"""Test splits, samples and feature shifts for exact sizes, uniform selection and independence from row order."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from leeway.operators import sampling
from leeway.operators.encoding import Encoding
from leeway.operators.labelled import augment_corpus, compute_oversampling_factor
from leeway.plans import datasets
from leeway.plans.inputs import load_card_baseline
from leeway.session import create_small_dataframe
from leeway.sources.tables import load
from leeway.spec import CARD, FeatureSpec
from tests.support import NAN, assert_same_rows, get_physical_plan, collect_sorted_rows

TOY_SPEC = FeatureSpec(
    "toy",
    {"x": "double", "flat": "int", "kind": "string", "mood": "string"},
    key="id",
    label="label",
)


def to_pandas(df, index=None):
    pdf = df.toArrow().to_pandas()
    return pdf.set_index(index).sort_index() if index else pdf


@pytest.fixture(scope="module")
def labelled(spark):
    label_expr = "CASE WHEN id % 101 = 0 THEN NULL WHEN id % 103 = 0 THEN -1 WHEN id % 13 = 0 THEN 1 ELSE 0 END AS label"
    return spark.range(20_003, numPartitions=3).selectExpr("id", label_expr)


@pytest.fixture(scope="module")
def transactions(spark, small):
    return to_pandas(load(spark, small, "card_transactions"), "txn_id")


def test_stratified_split_is_exact_uniform_and_independent_of_partitioning(labelled):
    split_pdf = to_pandas(sampling.stratified_split(labelled, "label", "id"))
    assert set(split_pdf.label) == {0, 1}
    for _, class_pdf in split_pdf.groupby("label"):
        assert set(class_pdf.class_rows) == {len(class_pdf)}
        assert (
            set(class_pdf.class_test_rows)
            == {round(len(class_pdf) / 5)}
            == {(class_pdf.split == "test").sum()}
        )
    for buckets in (split_pdf.id // 2001, split_pdf.id % 10):
        assert (
            (split_pdf.split == "test")
            .groupby(buckets)
            .mean()
            .between(0.165, 0.235)
            .all()
        )
    reordered_df = sampling.stratified_split(
        labelled.orderBy(desc("id")).repartition(7), "label", "id"
    )
    assert to_pandas(reordered_df, "id").equals(split_pdf.set_index("id").sort_index())
    assert not to_pandas(
        sampling.stratified_split(labelled, "label", "id", seed=1)
    ).equals(split_pdf)


@pytest.mark.parametrize("rows, held_out", [(0, 0), (2, 0), (3, 1), (8, 2)])
def test_split_handles_tiny_single_class_input(spark, rows, held_out):
    train_df, test_df = sampling.train_test_split(
        spark.range(rows).withColumn("label", lit(1)), "label", "id"
    )
    assert (train_df.count(), test_df.count()) == (rows - held_out, held_out)


def test_class_samples_have_expected_sizes_and_consecutive_ranks(
    spark, small, transactions
):
    sample_pdf = to_pandas(datasets.sample_per_class(spark, small))
    class_counts = transactions.is_fraud.value_counts()
    expected = {
        ("attribution", 1): 50,
        ("attribution", 0): 950,
        ("retraining", 1): class_counts[1],
        ("retraining", 0): class_counts[0],
    }
    assert sample_pdf.groupby(["preset", "is_fraud"]).size().to_dict() == expected
    for (_, label), class_pdf in sample_pdf.groupby(["preset", "is_fraud"]):
        assert (
            sorted(class_pdf.pick_no) == list(range(1, len(class_pdf) + 1))
            and class_pdf.txn_id.is_unique
        )
        assert (transactions.is_fraud[class_pdf.txn_id] == label).all()


def test_quota_fills_remainder_with_negatives():
    assert sampling.ATTRIBUTION_QUOTA.sizes(positives=7, negatives=5000) == {
        1: 7,
        0: 993,
    }
    assert sampling.RETRAINING_QUOTA.sizes(positives=70_000, negatives=90_000) == {
        1: 70_000,
        0: 50_000,
    }


def test_reference_sample_is_uniform_and_preserves_rows(
    spark, small, tiny, transactions
):
    sample_pdf = to_pandas(datasets.reference_sample(spark, small), "txn_id")
    assert sorted(sample_pdf.pick_no) == list(range(1, 1001)) and set(
        sample_pdf.source_rows
    ) == {len(transactions)}
    np.testing.assert_array_equal(
        sample_pdf[["v14", "v4"]], transactions.loc[sample_pdf.index, ["v14", "v4"]]
    )
    assert np.mean(sample_pdf.index) == pytest.approx(
        np.mean(transactions.index), rel=0.06
    )
    assert (
        datasets.reference_sample(spark, tiny).count()
        == load(spark, tiny, "card_transactions").count()
    )


def test_group_sample_treats_duplicates_as_separate_rows(spark):
    df = spark.range(60_000).selectExpr(
        "id % 200 AS batch", "if(id div 200 % 3 = 0, 'copied', string(id)) AS event"
    )
    sample_df = sampling.sample_keys_per_group(df, 50, "event", ["batch"])
    sample_pdf = to_pandas(sample_df)
    assert set(sample_pdf.eligible_rows) == {300}
    assert all(
        sorted(ranks) == list(range(1, 51))
        for _, ranks in sample_pdf.groupby("batch").pick_no
    )
    duplicate_counts = (sample_pdf.event == "copied").groupby(sample_pdf.batch).sum()
    assert duplicate_counts.mean() == pytest.approx(50 / 3, abs=0.8)
    assert duplicate_counts.std() == pytest.approx(
        math.sqrt(50 * (1 / 3) * (2 / 3) * 250 / 299), abs=0.6
    )
    assert sample_pdf.event[sample_pdf.event != "copied"].is_unique
    assert_same_rows(
        sampling.sample_keys_per_group(df.repartition(5), 50, "event", ["batch"]),
        sample_df,
    )
    assert "WindowGroupLimit" in get_physical_plan(sample_df)


def test_small_group_is_fully_sampled_including_duplicates(spark):
    df = create_small_dataframe(
        spark,
        [(1, "a", 0.5)] * 3 + [(1, "b", NAN), (None, "a", None)],
        "batch int, event string, x double",
    )
    assert_same_rows(
        sampling.sample_per_group(df, 50, "event", ["batch"]).drop("pick_no"), df
    )


def test_batch_samples_exclude_events_with_missing_features(spark, small):
    complete_pdf = to_pandas(load(spark, small, "card_lake")).dropna(
        subset=CARD.features
    )
    sample_pdf = to_pandas(datasets.sample_per_batch(spark, small))
    assert (
        sample_pdf.groupby("batch_id")
        .size()
        .equals(complete_pdf.groupby("batch_id").size().clip(upper=50))
    )
    assert (
        sample_pdf.groupby("batch_id").eligible_rows.max()
        == complete_pdf.groupby("batch_id").size()
    ).all()
    assert Counter(zip(sample_pdf.batch_id, sample_pdf.event_id)) <= Counter(
        zip(complete_pdf.batch_id, complete_pdf.event_id)
    )


def test_evaluation_set_is_shifted_sample_of_test_split(spark, medium):
    test_pdf = to_pandas(datasets.stratified_split(spark, medium), "txn_id").query(
        "split == 'test'"
    )
    shifted_pdf = to_pandas(datasets.drifted_eval_set(spark, medium), "txn_id")
    assert shifted_pdf.index.is_unique and set(shifted_pdf.index) <= set(test_pdf.index)
    assert shifted_pdf.is_fraud.value_counts().to_dict() == {
        0: 1000,
        1: test_pdf.is_fraud.sum(),
    }
    expected_pdf = to_pandas(load(spark, medium, "card_transactions"), "txn_id").loc[
        shifted_pdf.index, CARD.features
    ]
    expected_pdf[["v14", "v4", "v12", "v10", "v11"]] += [2.5, 2.5, 2.4, -2.4, -2.5]
    expected_pdf["amount"] = (expected_pdf.amount.clip(lower=0) + 1) ** 1.5
    np.testing.assert_allclose(shifted_pdf[CARD.features], expected_pdf)


def test_card_drift_scenarios_apply_expected_shifts(spark, small, transactions):
    shifted_df = datasets.shift_card_features(spark, small)
    assert shifted_df.where("isnan(v14) OR isnan(v4) OR isnan(amount)").isEmpty()
    mild_pdf, severe_pdf = (
        to_pandas(shifted_df.where(col("scenario") == name), "txn_id")
        for name in ("mild", "severe")
    )
    stddevs = load_card_baseline(spark, small).deviations
    for feature, mild_shift, severe_shift in [
        ("v14", 0.8, -3),
        ("v4", 0, 2.8),
        ("v12", 0, -2.6),
        ("v10", 0, -2.4),
        ("v11", 0, 2.5),
    ]:
        np.testing.assert_allclose(
            mild_pdf[feature], transactions[feature] + mild_shift * stddevs[feature]
        )
        np.testing.assert_allclose(
            severe_pdf[feature], transactions[feature] + severe_shift * stddevs[feature]
        )
    noise = (mild_pdf.amount - 2.5 * transactions.amount)[transactions.amount > 15]
    assert (noise.mean(), noise.std()) == pytest.approx((20, 10), abs=0.8)
    assert (
        np.log(severe_pdf.amount).mean(),
        np.log(severe_pdf.amount).std(),
    ) == pytest.approx((6.5, 1.2), abs=0.08)
    assert (
        abs(noise.corr(np.log(severe_pdf.amount))) < 0.08
        and abs(noise.autocorr()) < 0.08
    )
    assert mild_pdf.amount.min() >= 0 and severe_pdf.amount.isna().equals(
        transactions.amount.isna()
    )


def test_bank_drift_scenarios_apply_expected_shifts(spark, small):
    contacts_pdf = to_pandas(load(spark, small, "bank_contacts"), "contact_id")
    shifted_df = datasets.shift_bank_features(spark, small)
    mild_pdf, severe_pdf = (
        to_pandas(shifted_df.where(col("scenario") == name), "contact_id")
        for name in ("mild", "severe")
    )
    np.testing.assert_array_equal(mild_pdf.age, (contacts_pdf.age + 8).clip(18, 95))
    np.testing.assert_allclose(severe_pdf.balance, 0.2 * contacts_pdf.balance - 500)
    assert mild_pdf.housing.equals(contacts_pdf.housing) and set(
        severe_pdf.contact
    ) == {"cellular"}
    assert (severe_pdf.housing == "no").mean() == pytest.approx(0.7, abs=0.04) and set(
        severe_pdf.housing
    ) == {"no", "yes"}
    for scenario_pdf, scale, mean, stddev in [
        (mild_pdf, 1.8, 30, 10),
        (severe_pdf, 3.5, 100, 20),
    ]:
        noise = scenario_pdf.duration - scale * contacts_pdf.duration
        assert (noise.mean() + 0.5, noise.std()) == pytest.approx(
            (mean, stddev), abs=stddev / 10
        )
        assert scenario_pdf.duration.min() >= 10


@pytest.mark.parametrize(
    "positives, weight", [(0, 100), (1, 100), (30, 3), (51, 1), (200, 1)]
)
def test_oversamples_all_lake_rows_when_positive_count_is_low(spark, positives, weight):
    spec = FeatureSpec("toy", {"x": "double"}, key="id", label="label")
    events_df = spark.range(positives + 2).selectExpr(
        "string(id) AS event_id", "1D AS x", f"int(id < {positives}) AS label"
    )
    assert compute_oversampling_factor(events_df) == weight
    corpus_df = augment_corpus(
        spark.range(3).selectExpr("id", "0D AS x", "0 AS label"),
        events_df,
        spec,
        weight,
    )
    counts_df = corpus_df.groupBy("origin").agg(count("*"), F.max("copy_no"))
    assert collect_sorted_rows(counts_df) == [
        ("baseline", 3, 1),
        ("lake", weight * (positives + 2), weight),
    ]


def test_encoding_handles_edge_case_values(spark, as_if_large):
    schema = "id int, x double, flat int, kind string, mood string"
    train_df = create_small_dataframe(
        spark,
        [(1, 1.0, 5, "b", "😀"), (2, 3.0, 5, "B", "ｚ"), (3, NAN, None, None, "")],
        schema,
    )
    test_rows = [
        (1, 4.0, 7, "b", "😀"),
        (1, 4.0, 7, "b", "😀"),
        (2, NAN, None, None, "new"),
        (3, 2.0, 5, "b ", None),
    ]
    encoded_df = Encoding.fit(train_df, TOY_SPEC).apply(
        create_small_dataframe(spark, test_rows, schema), ["id"]
    )
    assert_same_rows(
        encoded_df,
        [(1, 2.0, 2.0, 6, [2, 5]), (2, None, None, 6, [1]), (3, 0.0, 0.0, 6, [])],
    )
