"""Binary classification metrics. Class 1 is positive, and a ratio with a zero denominator is 0."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from leeway.functions.columns import safe_divide
from leeway.functions.times import parse_iso_timestamp
from leeway.operators.ordering import add_running_totals, assign_ranges_by_value
from leeway.spec import DEFAULT_POLICY, DriftPolicy

# (label, prediction) for each cell of the confusion matrix.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}

# Maximum F1 drop from the serving model that still allows a candidate to be promoted.
PROMOTION_TOLERANCE = 0.05

COMPARED_METRICS = {
    "f1": "positive_f1",
    "precision": "precision",
    "recall": "recall",
    "accuracy": "accuracy",
}


def confusion_count_exprs(label_col: str, prediction_col: str) -> list[Column]:
    """Return ``tp``, ``fp``, ``fn`` and ``tn`` aggregates, ignoring rows whose label or prediction is not 0 or 1."""
    return [
        count_if((col(label_col) == actual) & (col(prediction_col) == predicted)).alias(
            cell
        )
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def add_classification_metrics(counts_df: DataFrame) -> DataFrame:
    """Add ``judged_count``, ``precision``, ``recall``, ``positive_f1``, ``macro_f1`` and ``accuracy`` to the counts."""
    pos_metrics = _class_metric_exprs("tp", "fp", "fn")
    neg_metrics = _class_metric_exprs("tn", "fn", "fp")
    return counts_df.withColumns(
        {
            "judged_count": _evaluated_count_expr(),
            "precision": pos_metrics["precision"],
            "recall": pos_metrics["recall"],
            "positive_f1": pos_metrics["f1"],
            "macro_f1": safe_divide(
                pos_metrics["f1"] + neg_metrics["f1"], _num_classes_expr()
            ),
            "accuracy": _accuracy_expr(),
        }
    )


def if_judged(metric: str) -> Column:
    """Return the metric, or null if no rows were evaluated, since unlabeled traffic cannot measure model quality."""
    return when(col("judged_count") > 0, col(metric)).alias(metric)


def compute_binary_metrics(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    label_col: str = "label",
    prediction_col: str = "predicted_label",
) -> DataFrame:
    """Compute confusion counts and classification metrics for each group."""
    return add_classification_metrics(
        scored_df.groupBy(*group_cols).agg(
            *confusion_count_exprs(label_col, prediction_col)
        )
    )


def build_classification_report(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Expand confusion counts into one ``report_row`` per observed class, plus accuracy, macro and weighted rows."""
    pos_metrics = _class_metric_exprs("tp", "fp", "fn")
    neg_metrics = _class_metric_exprs("tn", "fn", "fp")
    pos_support = expr("tp + fn")
    neg_support = expr("tn + fp")
    macro_avg = {
        name: safe_divide(pos_metrics[name] + neg_metrics[name], _num_classes_expr())
        for name in pos_metrics
    }
    weighted_avg = {
        name: safe_divide(
            pos_metrics[name] * pos_support + neg_metrics[name] * neg_support,
            _evaluated_count_expr(),
        )
        for name in pos_metrics
    }
    accuracy = dict.fromkeys(pos_metrics, lit(None).cast("double")) | {
        "f1": _accuracy_expr()
    }

    def build_report_row(
        name: str, metrics: dict[str, Column], support: Column, row_count: Column
    ) -> Column:
        metric_cols = [value.alias(metric) for metric, value in metrics.items()]
        return struct(
            lit(name).alias("report_row"),
            *metric_cols,
            support.alias("support"),
            (row_count > 0).alias("occurs"),
        )

    report_rows = array(
        build_report_row("0", neg_metrics, neg_support, expr("tn + fn + fp")),
        build_report_row("1", pos_metrics, pos_support, expr("tp + fn + fp")),
        build_report_row(
            "accuracy", accuracy, _evaluated_count_expr(), _evaluated_count_expr()
        ),
        build_report_row(
            "macro avg", macro_avg, _evaluated_count_expr(), _evaluated_count_expr()
        ),
        build_report_row(
            "weighted avg",
            weighted_avg,
            _evaluated_count_expr(),
            _evaluated_count_expr(),
        ),
    )
    return (
        counts_df.select(*group_cols, inline(report_rows))
        .filter("occurs")
        .drop("occurs")
    )


def compute_ranking_metrics(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    label_col: str = "label",
    score_col: str = "probability",
) -> DataFrame:
    """Compute exact ``roc_auc`` and step-wise ``average_precision`` for each group.

    The result also includes ``positives``, ``negatives`` and ``thresholds`` counts. Scores are not binned. Tied scores
    share a threshold, and a tied pair counts as 0.5. A metric is null if a class it requires is absent.
    """
    valid_df = scored_df.filter(col(label_col).isin(0, 1)).dropna(subset=[score_col])
    score_counts_df = valid_df.groupBy(*group_cols, score_col).agg(
        count_if(col(label_col) == 1).alias("pos"),
        count_if(col(label_col) == 0).alias("neg"),
    )
    concordant_pairs = "pos * (neg_upto - neg / 2)"
    tp_at_threshold = "(pos_total - pos_upto + pos)"
    fp_at_threshold = "(neg_total - neg_upto + neg)"
    precision_at_threshold = (
        f"{tp_at_threshold} / ({tp_at_threshold} + {fp_at_threshold})"
    )
    return (
        add_running_totals(
            assign_ranges_by_value(score_counts_df, score_col, like=valid_df),
            group_cols,
            [score_col],
            ["pos", "neg"],
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("pos").alias("positives"),
            F.sum("neg").alias("negatives"),
            count("*").alias("thresholds"),
            expr(
                f"try_divide(sum({concordant_pairs}), double(sum(pos)) * sum(neg))"
            ).alias("roc_auc"),
            expr(f"try_divide(sum({precision_at_threshold} * pos), sum(pos))").alias(
                "average_precision"
            ),
        )
    )


def compute_batch_performance(
    events_df: DataFrame,
    group_cols: Sequence[str],
    policy: DriftPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute serving metrics for each group with at least ``policy.min_values`` events.

    Each group is attributed to the ``model_version`` of its earliest event.
    """
    event_order = struct(col("_time").isNull(), "_time", "event_id")
    counts_df = (
        events_df.withColumn("_time", parse_iso_timestamp("event_time"))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("record_count"),
            min_by("model_version", event_order).alias("model_version"),
            *confusion_count_exprs("true_label", "predicted_label"),
        )
        .filter(col("record_count") >= policy.min_values)
    )
    return add_classification_metrics(counts_df).select(
        *group_cols,
        "record_count",
        "model_version",
        "judged_count",
        *map(if_judged, ["positive_f1", "macro_f1", "accuracy"]),
    )


def flag_champion(metrics_df: DataFrame, tiebreaker: Column) -> DataFrame:
    """Set ``is_champion`` on the highest F1, given one row per model. Ties go to the lowest ``tiebreaker``."""
    sort_key = struct(-col("positive_f1"), tiebreaker, struct("*").alias("row"))
    ranked_df = metrics_df.agg(array_sort(collect_list(sort_key)).alias("standings"))
    return ranked_df.select(posexplode("standings")).select(
        "col.row.*", (col("pos") == 0).alias("is_champion")
    )


def compare_models(metrics_df: DataFrame, serving_version: str) -> DataFrame:
    """Compare each candidate with the serving model, returning one row per candidate and metric.

    Expects one input row per ``model_version``. The relative gain, ``gain_pct``, is computed for F1 only.
    """
    is_serving = col("model_version") == serving_version
    pairs_df = metrics_df.agg(
        F.max(when(is_serving, struct("*"))).alias("old"),
        collect_list(when(~is_serving, struct("*"))).alias("candidates"),
    ).select("old", explode("candidates").alias("new"))
    stack_args = ", ".join(
        f"'{metric}', old.{column}, new.{column}"
        for metric, column in COMPARED_METRICS.items()
    )
    return pairs_df.selectExpr(
        "new.model_version",
        "new.judged_count AS eval_rows",
        f"stack({len(COMPARED_METRICS)}, {stack_args}) AS (metric, old_value, new_value)",
    ).selectExpr(
        *["model_version", "metric", "eval_rows", "old_value", "new_value"],
        "new_value - old_value AS delta",
        "if(metric = 'f1', 100 * (new_value - old_value) / greatest(old_value, 1e-6), NULL) AS gain_pct",
    )


def decide_promotions(
    comparison_df: DataFrame, tolerance: float = PROMOTION_TOLERANCE
) -> DataFrame:
    """Gate each candidate of ``compare_models``. A fresher model wins even if it is slightly worse."""
    is_promoted = col("new_value") >= col("old_value") - tolerance
    return comparison_df.filter("metric = 'f1'").select(
        "model_version",
        col("old_value").alias("old_f1"),
        col("new_value").alias("new_f1"),
        col("delta").alias("f1_delta"),
        when(is_promoted, "SUCCESS").otherwise("REJECTED").alias("status"),
        when(is_promoted, "PROMOTED_TO_PRODUCTION")
        .otherwise("REJECTED")
        .alias("action"),
    )


def _class_metric_exprs(tp_col: str, fp_col: str, fn_col: str) -> dict[str, Column]:
    return {
        "precision": safe_divide(col(tp_col), expr(f"{tp_col} + {fp_col}")),
        "recall": safe_divide(col(tp_col), expr(f"{tp_col} + {fn_col}")),
        "f1": safe_divide(
            expr(f"2 * {tp_col}"), expr(f"2 * {tp_col} + {fp_col} + {fn_col}")
        ),
    }


def _evaluated_count_expr() -> Column:
    return expr("tp + fp + fn + tn")


def _accuracy_expr() -> Column:
    return safe_divide(expr("tp + tn"), _evaluated_count_expr())


def _num_classes_expr() -> Column:
    """Count the classes present in the labels or predictions. This is the denominator for macro averages."""
    return expr("int(tp + fp + fn > 0) + int(tn + fp + fn > 0)")
