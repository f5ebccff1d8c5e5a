"""DuckDB reference SQL for the fleet queries."""

from leeway.plans import shared_sql as sql
from leeway.plans.shared_sql import json_field, number
from leeway.spec import KEY_CARD_FEATURES

_PER_FEATURE = "monitor_id, feature, batch_id"
_QUALITY = sql.latest_records("accuracy_log", "monitor_id, batch_id")
_MEAN_PSI = "(SELECT monitor_id, batch_id, avg(psi) AS mean_psi FROM psi_log WHERE NOT isnan(psi) GROUP BY ALL)"
_ENTRIES = f"""(
    SELECT *, row_number() OVER (PARTITION BY monitor_id ORDER BY entry_id)::INTEGER AS seq,
        coalesce({json_field("dataset")}, 'creditcard') AS dataset, {json_field("version")} AS version,
        {json_field("status")} AS status, {json_field("f1", "double")} AS f1
    FROM (SELECT entry_id, monitor_id, entry_json::JSON AS doc FROM registry_entries))"""


def _latest_batch_sql(log_table: str) -> str:
    return f"""(
        SELECT * FROM {sql.latest_records(log_table, _PER_FEATURE)}
        QUALIFY batch_id = max(batch_id) OVER (PARTITION BY monitor_id))"""


def _json_fields_sql(kind: str, *names: str) -> str:
    return ", ".join(f"{json_field(name, kind)} AS {name}" for name in names)


DRIFT_ACCURACY_REPORT = f"""
    SELECT monitor_id, batch_id, record_count, fraud_f1 AS positive_f1, macro_f1, accuracy,
        coalesce(mean_psi, 0) AS mean_psi
    FROM {_QUALITY} LEFT JOIN {_MEAN_PSI} USING (monitor_id, batch_id)"""

DRIFT_QUALITY_CORRELATION = f"""
    SELECT monitor_id, count(mean_psi) AS pair_count,
        if(pair_count >= 3 AND min(fraud_f1) < max(fraud_f1) AND min(mean_psi) < max(mean_psi),
            corr(fraud_f1, mean_psi), NULL) AS correlation
    FROM (SELECT DISTINCT monitor_id FROM accuracy_log)
    LEFT JOIN (SELECT * FROM {_QUALITY} JOIN {_MEAN_PSI} USING (monitor_id, batch_id) WHERE NOT isnan(fraud_f1))
        USING (monitor_id)
    GROUP BY monitor_id"""

DRIFT_STATUS_COUNTS = f"""
    SELECT monitor_id, feature, count(*) FILTER (grade = 'stable') AS stable_count,
        count(*) FILTER (grade = 'moderate') AS moderate_count, count(*) FILTER (grade = 'critical') AS critical_count,
        count(*) FILTER (grade = 'unreadable') AS unreadable_count
    FROM (SELECT *, CASE WHEN {number("(psi + ks_pvalue)")} IS NULL THEN 'unreadable'
            WHEN psi >= 0.25 AND ks_pvalue < 0.05 THEN 'critical' WHEN psi >= 0.10 THEN 'moderate' ELSE 'stable'
            END AS grade
        FROM {sql.latest_records("psi_log", _PER_FEATURE)})
    GROUP BY monitor_id, feature"""

_VERDICTS = sql.latest_records(
    "(SELECT * FROM psi_log WHERE is_drift IS NOT NULL)", _PER_FEATURE
)

SUSTAINED_ALERTS = f"""
    SELECT monitor_id, feature, batch_id, run_length, psi, ks_pvalue, window_end
    FROM {sql.with_run_lengths(_VERDICTS, "monitor_id, feature", "batch_id")} WHERE is_drift AND run_length % 3 = 0"""

RETRAIN_REQUESTS = f"""
    SELECT monitor_id, coalesce(q.model_version, 'unknown') AS model_version, batch_id, feature, psi,
        count(*) OVER same - 1 AS suppressed_alerts
    FROM ({SUSTAINED_ALERTS}) LEFT JOIN {_QUALITY} q USING (monitor_id, batch_id)
    WINDOW same AS (PARTITION BY monitor_id, coalesce(q.model_version, 'unknown'))
    QUALIFY row_number() OVER (same ORDER BY batch_id, feature) = 1"""

PSI_HEATMAP = """
    WITH lines AS (SELECT * FROM psi_log WHERE NOT isnan(psi))
    SELECT monitor_id, feature, batch_id, coalesce(avg(psi), 0) AS mean_psi,
        CASE WHEN mean_psi >= 0.25 THEN 'red' WHEN mean_psi >= 0.10 THEN 'yellow' ELSE 'green' END AS band
    FROM (SELECT DISTINCT monitor_id, feature FROM lines)
    JOIN (SELECT DISTINCT monitor_id, batch_id FROM lines) USING (monitor_id)
    LEFT JOIN lines USING (monitor_id, feature, batch_id) GROUP BY monitor_id, feature, batch_id"""

_FEATURE_MEANS = ", ".join(
    f"coalesce(avg(psi) FILTER (feature = '{name}'), 0) AS {name}"
    for name in KEY_CARD_FEATURES
)

PSI_TIMESERIES = f"SELECT monitor_id, batch_id, {_FEATURE_MEANS} FROM psi_log WHERE NOT isnan(psi) GROUP BY ALL"

LATEST_PVALUES = f"""
    SELECT monitor_id, feature, batch_id, {number("ks_pvalue")} AS ks_pvalue,
        {number("ks_pvalue")} < 0.05 AS is_significant
    FROM {_latest_batch_sql("psi_log")}"""

F1_TIMELINE = """
    SELECT monitor_id, row_number() OVER (PARTITION BY monitor_id ORDER BY batch_id, line_id) AS point_no, batch_id,
        model_version, fraud_f1 AS positive_f1, macro_f1
    FROM accuracy_log"""

SHAP_COMPARISON = f"""
    SELECT monitor_id, feature, batch_id, coalesce(importance, 0) AS baseline_shap,
        coalesce({number("batch_shap")}, 0) AS live_shap
    FROM (SELECT monitor_id, feature, batch_id, batch_shap FROM {_latest_batch_sql("shap_log")}
        UNION ALL SELECT monitor_id, unnest({sql.STORED_TOP_FEATURES}), NULL, NULL
        FROM (SELECT monitor_id FROM accuracy_log EXCEPT SELECT monitor_id FROM shap_log))
    LEFT JOIN {sql.STORED_IMPORTANCE} USING (feature)"""

TOP_SHAP_DRIFT = f"""
    SELECT *, row_number() OVER (PARTITION BY monitor_id ORDER BY drift_ratio DESC NULLS LAST, feature)::INTEGER
        AS drift_rank
    FROM (SELECT monitor_id, feature, batch_id, {number("baseline_shap")} AS baseline_shap,
            {number("batch_shap")} AS batch_shap, {number("drift_ratio")} AS drift_ratio
        FROM {_latest_batch_sql("shap_log")})"""

RECENT_AUDIT = f"""
    SELECT monitor_id, kind,
        row_number() OVER (PARTITION BY monitor_id, kind ORDER BY line_id DESC)::INTEGER AS recency,
        line_id, {sql.parse_timestamp(json_field("timestamp"))} AS logged_at,
        if(kind = 'alert', {json_field("feature")}, {json_field("status")}) AS subject,
        if(kind = 'alert', {json_field("psi_score", "double")}, {json_field("f1_recovery_delta", "double")}) AS figure,
        {json_field("action")} AS action
    FROM {sql.AUDIT_LINES} WHERE doc IS NOT NULL QUALIFY recency <= if(kind = 'alert', 10, 3)"""

RUN_TOTALS = f"""
    SELECT monitor_id, count(DISTINCT batch_id) AS batch_count, coalesce(sum(record_count), 0)::BIGINT AS event_count,
        count(*) FILTER (kind = 'alert' AND trim(line_text, ' ') != '') AS alert_count,
        count(*) FILTER (kind = 'retrain' AND trim(line_text, ' ') != '') AS retrain_count
    FROM (SELECT * FROM accuracy_log UNION ALL BY NAME SELECT * FROM {sql.AUDIT_LINES}) GROUP BY monitor_id"""

IMPORT_REGISTRY = f"""
    SELECT entry_id, monitor_id, seq, dataset, version AS model_version, {_json_fields_sql("string", "model_type")}, status,
        coalesce({sql.parse_timestamp(json_field("timestamp"))}, {sql.parse_timestamp(json_field("trained_at"))}) AS trained_at,
        if(dataset = 'bank_marketing', NULL, f1) AS positive_f1, if(dataset = 'bank_marketing', f1, NULL) AS macro_f1,
        {_json_fields_sql("double", "precision", "recall", "roc_auc", "pr_auc", "accuracy")},
        {_json_fields_sql("bigint", "train_samples", "test_samples")},
        CASE json_type(doc, '$.features') WHEN 'ARRAY' THEN json_extract_string(doc, '$.features[*]')
            WHEN 'OBJECT' THEN json_extract_string(doc, '$.features.categorical[*]')
                || json_extract_string(doc, '$.features.numerical[*]') END AS features,
        {_json_fields_sql("string", "model_file", "trigger_reason")}
    FROM {_ENTRIES}"""

REGISTER_PROMOTIONS = f"""
    WITH merged AS (
        SELECT monitor_id, false AS is_new, entry_id AS place, dataset, version, status, f1 FROM {_ENTRIES}
        UNION ALL
        SELECT monitor_id, true, line_id, 'creditcard', NULL, 'active', {json_field("retrained_v2_f1", "double")}
        FROM {sql.AUDIT_LINES} WHERE kind = 'retrain' AND {json_field("status")} = 'SUCCESS'
        QUALIFY line_id = min(line_id) OVER (PARTITION BY monitor_id, line_text))
    SELECT monitor_id, row_number() OVER (PARTITION BY monitor_id ORDER BY is_new, place)::INTEGER AS seq, dataset,
        if(is_new, 'v' || row_number() OVER peers, version) AS model_version,
        if(status = 'active' AND bool_or(is_new) OVER (peers ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING),
            'superseded', status) AS status,
        f1, is_new
    FROM merged WINDOW peers AS (PARTITION BY monitor_id, dataset ORDER BY is_new, place)"""

CURRENT_MODEL = f"""
    SELECT monitor_id, dataset, entry_id, upper(version) AS model_version, status, f1,
        count(*) OVER peers AS entry_count
    FROM {_ENTRIES} WINDOW peers AS (PARTITION BY monitor_id, dataset) QUALIFY entry_id = max(entry_id) OVER peers"""

REGISTRY_REPORT = f"""
    SELECT monitor_id, seq, coalesce(version, 'unknown') AS model_version, coalesce(status, 'unknown') AS status,
        coalesce(f1, 0) AS f1, coalesce({json_field("precision", "double")}, 0) AS precision,
        left(coalesce({json_field("trigger_reason")}, 'Baseline training'), 30) AS reason
    FROM {_ENTRIES}"""

DASHBOARD_SNAPSHOT = f"""
    SELECT monitor_id, model_version AS active_version, f1 AS registry_f1, newest_batch, max_psi,
        coalesce(drifting, 0) AS drifting_features, live_f1, coalesce(alerts, 0) AS alerts,
        coalesce(retrains, 0) AS retrains
    FROM (SELECT monitor_id FROM psi_log UNION SELECT monitor_id FROM accuracy_log
        UNION SELECT monitor_id FROM registry_entries)
    LEFT JOIN (SELECT * FROM ({CURRENT_MODEL}) WHERE dataset = 'creditcard') USING (monitor_id)
    LEFT JOIN (SELECT monitor_id, batch_id AS newest_batch, max({number("psi")}) AS max_psi,
        count(*) FILTER (is_drift) AS drifting FROM {_latest_batch_sql("psi_log")} GROUP BY ALL) USING (monitor_id)
    LEFT JOIN (SELECT monitor_id, last(fraud_f1 ORDER BY batch_id, line_id) AS live_f1
        FROM accuracy_log GROUP BY ALL) USING (monitor_id)
    LEFT JOIN (SELECT monitor_id, count(doc) FILTER (kind = 'alert') AS alerts,
        count(doc) FILTER (kind = 'retrain') AS retrains FROM {sql.AUDIT_LINES} GROUP BY ALL) USING (monitor_id)"""

FLEET_RECOVERY_REPORT = """
WITH served AS (
    SELECT * FROM accuracy_log QUALIFY line_id = max(line_id) OVER (PARTITION BY monitor_id, batch_id)
), verdicts AS (
    SELECT monitor_id, batch_id, bool_or(is_drift) AS is_drift
    FROM (SELECT * FROM psi_log QUALIFY line_id = max(line_id) OVER (PARTITION BY monitor_id, batch_id, feature))
    GROUP BY ALL
), batches AS (
    SELECT monitor_id, batch_id, model_version, is_drift, if(isnan(fraud_f1), NULL, fraud_f1) AS f1,
        model_version IS DISTINCT FROM lag(model_version) OVER (PARTITION BY monitor_id ORDER BY batch_id) AS is_new
    FROM served LEFT JOIN verdicts USING (monitor_id, batch_id) WHERE model_version IS NOT NULL
), stints AS (
    SELECT monitor_id, stint_no, model_version, min(batch_id) AS first_batch, count(*) AS batch_count,
        count(*) FILTER (is_drift) AS drifting_batches, avg(f1) FILTER (NOT is_drift) AS calm_f1,
        avg(f1) FILTER (is_drift) AS drifted_f1, min(f1) AS lowest_f1,
        first(batch_id ORDER BY f1, batch_id) FILTER (f1 IS NOT NULL) AS lowest_batch
    FROM (SELECT *, sum(is_new::INT) OVER (PARTITION BY monitor_id ORDER BY batch_id)::INT AS stint_no FROM batches)
    GROUP BY ALL
)
SELECT * REPLACE (
    if(abs(collapse) < 1e-12, 0, collapse) AS collapse, if(abs(recovery) < 1e-12, 0, recovery) AS recovery
)
FROM (
    SELECT *, calm_f1 - drifted_f1 AS collapse,
        drifted_f1 - lag(drifted_f1) OVER (PARTITION BY monitor_id ORDER BY stint_no) AS recovery
    FROM stints
)
"""
