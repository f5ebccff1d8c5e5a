"""Schema definitions for all stored tables."""

from leeway.functions.columns import quoted
from leeway.spec import BANK, CARD, FeatureSpec


def feature_schema(spec: FeatureSpec) -> str:
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in spec.types.items())


def training_schema(spec: FeatureSpec) -> str:
    return f"{spec.key} bigint, {feature_schema(spec)}, {spec.label} {'string' if spec.positive_text else 'int'}"


def lake_schema(spec: FeatureSpec) -> str:
    return (
        f"event_id string, batch_id bigint, event_time string, {feature_schema(spec)}, "
        "predicted_label int, predicted_probability double, true_label int, model_version string"
    )


MESSAGES = "message_id bigint, received_at timestamp, payload string"

_LOG_BASE_SCHEMA = (
    "line_id bigint, monitor_id bigint, window_end timestamp, batch_id bigint"
)
_DRIFT_BASE_SCHEMA = (
    f"{_LOG_BASE_SCHEMA}, record_count bigint, feature string, psi double"
)
PSI_LOG = f"{_DRIFT_BASE_SCHEMA}, ks_stat double, ks_pvalue double, is_drift boolean"
CATEGORICAL_LOG = f"{_DRIFT_BASE_SCHEMA}, chi2 double, p_value double, cramers_v double, is_drift boolean"
ACCURACY_LOG = f"{_LOG_BASE_SCHEMA}, record_count bigint, model_version string, fraud_f1 double, macro_f1 double, accuracy double"
SHAP_LOG = f"{_LOG_BASE_SCHEMA}, feature string, baseline_shap double, batch_shap double, drift_ratio double"

REGISTRY = (
    "entry_id bigint, monitor_id bigint, seq int, dataset string, model_version string, model_type string, "
    "status string, trained_at timestamp, positive_f1 double, macro_f1 double, precision double, recall double, "
    "roc_auc double, pr_auc double, accuracy double, train_samples bigint, test_samples bigint, "
    "features array<string>, model_file string, trigger_reason string, origin string"
)

STORED_MODELS = (
    "model_version string, dataset string, promoted_at timestamp, nodes array<struct<tree_no int, node_no int, "
    "feature string, threshold double, left_no int, right_no int, cover double, positive_share double>>, "
    "onnx_file binary, artifact string"
)

TABLES = {
    "card_transactions": training_schema(CARD),
    "bank_contacts": training_schema(BANK),
    "card_lake": lake_schema(CARD),
    "bank_lake": lake_schema(BANK),
    "inference_messages": MESSAGES,
    "psi_log": PSI_LOG,
    "accuracy_log": ACCURACY_LOG,
    "shap_log": SHAP_LOG,
    "text_lines": "line_id bigint, monitor_id bigint, file_name string, line_text string",
    "registry_entries": "entry_id bigint, monitor_id bigint, entry_json string",
    "stored_models": STORED_MODELS,
    "profile_files": "profile_name string, json_text string",
}
