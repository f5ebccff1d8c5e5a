"""Score DataFrames with a single model, multiple models, or the model that was active at the time."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from leeway.functions.columns import predicted_label
from leeway.models.classifier import Classifier
from leeway.models.onnx import OnnxModel
from leeway.operators.metrics import confusion_count_exprs, add_classification_metrics
from leeway.operators.reshape import union_all


def score(df: DataFrame, model: Classifier) -> DataFrame:
    """Add ``probability`` and ``predicted_label``, overwriting any logged prediction.

    Both columns are null for rows with missing features.
    """
    return _predict(df, model, "probability", "predicted_label")


def score_with_models(df: DataFrame, models: Mapping[str, Classifier]) -> DataFrame:
    """Score with all models in a single scan, returning one row per input row and ``model_version``."""
    scored_df, cols_by_version = _add_prediction_columns(df, models)
    prediction_structs = [
        _build_version_struct(
            version,
            col(probability_col).alias("probability"),
            col(label_col).alias("predicted_label"),
        )
        for version, (probability_col, label_col) in cols_by_version.items()
    ]
    passthrough_cols = [
        name for name in df.columns if name not in ("model_version", "predicted_label")
    ]
    return scored_df.select(*passthrough_cols, inline(array(*prediction_structs)))


def evaluate_models(
    df: DataFrame, models: Mapping[str, Classifier], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute classification metrics per group and ``model_version`` in a single scan of the labelled data."""
    scored_df, cols_by_version = _add_prediction_columns(df, models)
    count_structs = [
        _build_version_struct(version, *confusion_count_exprs("label", label_col))
        for version, (_, label_col) in cols_by_version.items()
    ]
    return add_classification_metrics(
        scored_df.groupBy(*group_cols)
        .agg(array(*count_structs).alias("counts"))
        .select(*group_cols, inline("counts"))
    )


def evaluate_model_groups(
    df: DataFrame,
    model_groups: Iterable[Mapping[str, Classifier]],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Run ``evaluate_models`` on any number of models, using one scan per model group, and union the results."""
    return union_all(evaluate_models(df, models, group_cols) for models in model_groups)


def _predict(
    df: DataFrame, model: Classifier, probability_col: str, label_col: str
) -> DataFrame:
    """Add probability and predicted label columns. ONNX models may output their own labels."""
    if isinstance(model, OnnxModel):
        return model.predict(df, probability_col, label_col)
    return model.score(df, probability_col).withColumn(
        label_col, predicted_label(probability_col)
    )


def _add_prediction_columns(
    df: DataFrame, models: Mapping[str, Classifier]
) -> tuple[DataFrame, dict[str, tuple[str, str]]]:
    """Add probability and label columns per model. Return the DataFrame and the column names keyed by version."""
    cols_by_version = {
        version: (f"_score_{index}", f"_label_{index}")
        for index, version in enumerate(models)
    }
    for version, model in models.items():
        df = _predict(df, model, *cols_by_version[version])
    return df, cols_by_version


def _build_version_struct(version: str, *fields: Column) -> Column:
    return struct(lit(version).alias("model_version"), *fields)
