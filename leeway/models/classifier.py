"""The classifier protocol used by the operators, and its implementation for stored forests."""

from dataclasses import dataclass
from typing import Protocol

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from leeway.errors import ModelError
from leeway.functions.columns import as_double, category
from leeway.models.trees import TreeEnsemble, build_input_matrix
from leeway.spec import FeatureSpec


class Classifier(Protocol):
    spec: FeatureSpec
    trees: TreeEnsemble

    def score(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add the probability of class 1; null for rows with a missing numeric feature."""


def slot_feature(slot: str) -> str:
    """Return the name of the feature that a model input is derived from."""
    return slot.partition("=")[0]


def feature_columns(trees: TreeEnsemble) -> list[Column]:
    """Return the ensemble's inputs as double columns."""
    columns = []
    for slot in trees.slots:
        feature, is_indicator, value = slot.partition("=")
        columns.append(
            (category(feature) == value).cast("double")
            if is_indicator
            else as_double(slot)
        )
    return columns


@dataclass(frozen=True)
class StoredForest:
    """A forest loaded from a node table. Predicts the mean positive-class fraction of the leaves a row reaches."""

    spec: FeatureSpec
    trees: TreeEnsemble

    @classmethod
    def from_nodes(cls, spec: FeatureSpec, nodes: pd.DataFrame) -> "StoredForest":
        split_slots = sorted(nodes["feature"].dropna().unique())
        if unknown_slots := [
            slot for slot in split_slots if slot_feature(slot) not in spec.types
        ]:
            raise ModelError(
                f"the model splits on {unknown_slots}, which {spec.dataset} does not have"
            )
        slots = list(dict.fromkeys(spec.numeric + split_slots))
        nodes = nodes.assign(
            slot=pd.Index(slots).get_indexer(nodes["feature"]),
            value=nodes["positive_share"],
        )
        return cls(spec, TreeEnsemble.from_nodes(nodes, slots, averaged=True))

    def score(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        # Use a UDF: nested CASE expressions exceed the JVM's compilation limit and run two to three times slower.
        trees = self.trees

        def forest_probability(*columns: pa.Array) -> pa.Array:
            inputs, missing_mask = build_input_matrix(columns)
            return pa.array(trees.predict(inputs), mask=missing_mask)

        return df.withColumn(
            output_col, arrow_udf(forest_probability, "double")(*feature_columns(trees))
        )
