"""DuckDB reference SQL for the stored-model queries that have exact results."""

from leeway.plans import shared_sql as sql
from leeway.spec import CARD, KEY_CARD_FEATURES

_CARD_MODELS = "dataset = 'creditcard'"
_LABELLED = (
    f"(SELECT * FROM card_transactions WHERE is_fraud IN (0, 1) AND {sql.IS_COMPLETE})"
)
_SHIFTED = f"""(
    SELECT * REPLACE (v14 + 2.5 AS v14, v4 + 2.5 AS v4, v12 + 2.4 AS v12, v10 - 2.4 AS v10, v11 - 2.5 AS v11,
        pow(greatest(amount, 0) + 1, 1.5) AS amount)
    FROM {_LABELLED})"""
_IN_FORCE = f"""(
    SELECT model_version FROM stored_models WHERE {_CARD_MODELS} AND promoted_at IS NOT NULL
    ORDER BY promoted_at DESC, model_version DESC LIMIT 1)"""


def _metrics_sql(rows: str) -> str:
    return f"""(
        SELECT *, {sql.PRECISION} AS precision, {sql.RECALL} AS recall, {sql.F1} AS f1, {sql.ACCURACY} AS accuracy
        FROM (SELECT model AS model_version, {sql.confusion_counts("is_fraud", "flag")}
            FROM {sql.scored(rows, _CARD_MODELS)} GROUP BY model))"""


def _shap_importance_sql(version: str) -> str:
    return f"""
        SELECT '{version}' AS model_version, feature, count(*) AS explained_rows, avg(abs(shap)) AS mean_abs_shap,
            row_number() OVER (ORDER BY avg(abs(shap)) DESC, feature)::INTEGER AS importance_rank,
            importance_rank <= 5 AS is_monitored
        FROM {sql.shap_values("card_transactions", version, CARD.features)} GROUP BY feature"""


def _shifted_features_sql(**deviations: float) -> str:
    return ", ".join(
        f"{feature} + {num_stddevs} * (SELECT value.std FROM {sql.STORED_PROFILE} WHERE key = '{feature}') AS {feature}"
        for feature, num_stddevs in deviations.items()
    )


SCORE_TRANSACTIONS = f"""
    SELECT txn_id, {_IN_FORCE} AS model_version, probability, flag AS predicted_label
    FROM card_transactions LEFT JOIN {sql.scored("card_transactions", f"model_version = {_IN_FORCE}")} USING (txn_id)
    WHERE {_IN_FORCE} IS NOT NULL"""

SHAP_VALUES = f"SELECT txn_id, feature, shap, base_value FROM {sql.shap_values('card_transactions', 'v1', CARD.features)}"

SHAP_IMPORTANCE = (
    f"({_shap_importance_sql('v1')}) UNION ALL ({_shap_importance_sql('v2')})"
)

SHAP_DRIFT = f"""
    SELECT batch_id, feature, count(shap) AS explained_rows, coalesce(importance, 0.0001) AS baseline_shap,
        coalesce(avg(abs(shap)), 0) AS batch_shap,
        abs(batch_shap - baseline_shap) / (baseline_shap + 1e-6) AS drift_ratio
    FROM (SELECT batch_id, unnest({KEY_CARD_FEATURES}) AS feature
        FROM card_lake GROUP BY batch_id HAVING count(*) >= 10)
    LEFT JOIN {sql.shap_values("card_lake", "v1", KEY_CARD_FEATURES)} USING (batch_id, feature)
    LEFT JOIN {sql.STORED_IMPORTANCE} USING (feature) GROUP BY batch_id, feature, importance"""

SELECT_CHAMPION = f"""
    SELECT * EXCLUDE (accuracy), row_number() OVER (ORDER BY f1 DESC, model_version) = 1 AS is_champion
    FROM {_metrics_sql(_LABELLED)}"""

PROMOTION_DECISION = f"""
    SELECT model_version, old_f1, f1 AS new_f1, f1 - old_f1 AS f1_delta,
        if(f1 >= old_f1 - 0.05, 'SUCCESS', 'REJECTED') AS status,
        if(f1 >= old_f1 - 0.05, 'PROMOTED_TO_PRODUCTION', 'REJECTED') AS action
    FROM (SELECT *, max(f1) FILTER (model_version = 'v1') OVER () AS old_f1 FROM {_metrics_sql(_SHIFTED)})
    WHERE model_version != 'v1'"""

VERIFY_RECOVERY = f"""
    SELECT metric, eval_rows, max(value) FILTER (model_version = 'v1') AS old_value,
        max(value) FILTER (model_version = 'v2') AS new_value, new_value - old_value AS delta,
        if(metric = 'f1', 100 * delta / greatest(old_value, 1e-6), NULL) AS gain_pct
    FROM (SELECT model_version, tp + fp + fn + tn AS eval_rows,
            unnest(['f1', 'precision', 'recall', 'accuracy']) AS metric,
            unnest([f1, "precision", recall, accuracy]) AS value
        FROM {_metrics_sql(_SHIFTED)})
    GROUP BY metric, eval_rows"""

MODEL_BACKTEST = f"""
    SELECT batch_id, model AS model_version, judged_count, tp + fp AS flagged, {sql.F1} AS positive_f1,
        {sql.ACCURACY} AS accuracy
    FROM (SELECT batch_id, model, count(*) AS judged_count, {sql.confusion_counts("true_label", "flag")}
        FROM {sql.scored("card_lake", _CARD_MODELS)} WHERE true_label IN (0, 1) GROUP BY batch_id, model)
    WHERE judged_count >= 10"""

_SCENARIOS = f"""(
    SELECT 'clean' AS scenario, * FROM {_LABELLED}
    UNION ALL SELECT 'mild', * REPLACE ({_shifted_features_sql(v14=0.8)}) FROM {_LABELLED}
    UNION ALL SELECT 'severe', * REPLACE ({_shifted_features_sql(v14=-3, v4=2.8, v12=-2.6, v10=-2.4, v11=2.5)}) FROM {_LABELLED}
    UNION ALL SELECT 'evaluation', * FROM {_SHIFTED})"""

STRESS_TEST_MODEL = f"""
    SELECT scenario, feature, value_count AS eval_rows, psi, {sql.F1} AS positive_f1
    FROM {sql.psi(sql.unpivot_numeric(_SCENARIOS, KEY_CARD_FEATURES, "scenario"), sql.STORED_BINS)}
    JOIN (SELECT scenario, {sql.confusion_counts("is_fraud", "flag")}
        FROM {sql.scored(_SCENARIOS, "model_version = 'v1'")} GROUP BY scenario) ON scenario = grp"""
