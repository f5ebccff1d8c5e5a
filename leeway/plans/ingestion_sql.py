"""DuckDB reference SQL for the ingestion queries."""

from leeway.plans import shared_sql as sql
from leeway.spec import BANK, CARD

_DECIMAL = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
_WHOLE = r" *[+-]?\d+ *"


def _csv_lines(
    file_name: str,
    separator: str,
    types: dict,
    label: str,
    invalid_label_condition: str,
) -> str:
    """Build SQL that parses CSV data rows into string columns by header name, with validation errors in ``problem``."""
    field_pattern = f"""("(?:[^"]|"")*"(?:[^"{separator}][^{separator}]*)?|[^"{separator}][^{separator}]*|){separator}"""
    column_exprs = ", ".join(
        f"nullif(cells[list_position(header, '{name}')], '') AS {name}"
        for name in [*types, label]
    )
    invalid_number_condition = " OR ".join(
        f"({name} IS NOT NULL AND NOT (regexp_full_match({name}, '{_WHOLE if data_type == 'int' else _DECIMAL}') "
        f"AND coalesce(isfinite(try_cast({name} AS {data_type})::DOUBLE), false)))"
        for name, data_type in types.items()
        if data_type != "string"
    )
    return f"""(
        WITH split AS (
            SELECT line_id, monitor_id, regexp_full_match(line_text || '{separator}', '(?:{field_pattern})*') AS is_closed,
                list_transform(regexp_extract_all(line_text || '{separator}', '{field_pattern}', 1),
                    lambda c: if(c[1] = '"', replace(regexp_replace(c, '^"(([^"]|"")*)"', '\\1'), '""', '"'), c))
                    AS cells
            FROM text_lines WHERE file_name = '{file_name}' AND trim(line_text, ' ') != ''),
        named AS (
            SELECT line_id, monitor_id, coalesce(is_closed AND len(cells) = len(header), false) AS fits, {column_exprs}
            FROM (SELECT *, first(if(is_closed, cells, NULL)) OVER file AS header FROM split
                WINDOW file AS (PARTITION BY monitor_id ORDER BY line_id) QUALIFY row_number() OVER file > 1))
        SELECT *, CASE WHEN NOT fits THEN 'field_count' WHEN {invalid_number_condition} THEN 'bad_number'
            WHEN {invalid_label_condition} THEN 'bad_label' END AS problem
        FROM named)"""


def _cast_if_valid_sql(types: dict) -> str:
    return ", ".join(
        f"if(problem IS NULL, try_cast({name} AS {data_type}), NULL) AS {name}"
        for name, data_type in types.items()
    )


def _deduplicated_log_sql(name: str, feature_expr: str, metric_col: str) -> str:
    return f"""
        SELECT '{name}' AS log_name, monitor_id, batch_id, {feature_expr} AS feature, line_id, window_end,
            count(*) OVER same AS times_logged, {metric_col} AS headline
        FROM {name}_log WINDOW same AS (PARTITION BY monitor_id, batch_id, {feature_expr})
        QUALIFY line_id = max(line_id) OVER same"""


def _profile_stats_sql(profile_name: str, json_path: str) -> str:
    return f"""
        SELECT '{profile_name}', feature, statistic,
            if(is_list, generate_subscripts(figures, 1)::VARCHAR, ''), unnest(figures)
        FROM (SELECT *, json_type(figure) = 'ARRAY' AS is_list,
                if(is_list, figure, json_array(figure))::DOUBLE[] AS figures
            FROM (SELECT key AS feature, unnest(map_keys(value)) AS statistic, unnest(map_values(value)) AS figure
                FROM {sql.profile_entries(profile_name, json_path, "MAP(VARCHAR, JSON)")}))"""


def _field_for_kind_sql(kind: str, field: str, data_type: str = "string") -> str:
    return f"if(kind = '{kind}', {sql.json_field(field, data_type)}, NULL)"


_CARD_TYPES = {"elapsed_s": "double", **CARD.types}

INGEST_CARD_CSV = f"""
    SELECT line_id, monitor_id, problem, {_cast_if_valid_sql({**_CARD_TYPES, "is_fraud": "int"})}
    FROM {_csv_lines("creditcard.csv", ",", _CARD_TYPES, "is_fraud", "coalesce(is_fraud, '') NOT IN ('0', '1')")}"""

INGEST_BANK_CSV = f"""
    SELECT line_id, monitor_id, problem, {_cast_if_valid_sql(BANK.types)}, if(problem IS NULL, {sql.BANK_LABEL}, NULL) AS label
    FROM {_csv_lines("bank_marketing.csv", ";", BANK.types, "y", "false")}"""

PARSE_CARD_EVENTS = (
    f"SELECT * EXCLUDE (received_at, payload, batch_id, dataset) FROM {sql.CARD_EVENTS}"
)

QUARANTINE_MESSAGES = f"""
    SELECT message_id, floor(epoch(received_at) / 10)::BIGINT AS batch_id,
        CASE WHEN trim(coalesce(payload, ''), ' ') = '' THEN 'empty'
            WHEN doc IS NULL THEN 'not_json_object'
            WHEN {sql.json_field("event_id")} IS NULL THEN 'no_event_id'
            WHEN coalesce({sql.json_field("dataset")}, '') NOT IN ('creditcard', 'bank_marketing')
                THEN 'unknown_dataset'
        END AS reason, payload
    FROM (SELECT *, {sql.json_object("payload")} AS doc FROM inference_messages) WHERE reason IS NOT NULL"""

LAKE_BATCH_UPSERT = f"""
    SELECT batch_id, sum(copies)::BIGINT AS rows_before, max(copies) > 1 AS replaced, count(*) AS rows_after,
        count(*) FILTER (true_label = 1) AS positives, coalesce(sum({sql.number("amount")}), 0) AS amount_sum
    FROM (SELECT batch_id, event_id, true_label, amount, count(*) AS copies FROM card_lake GROUP BY ALL)
    GROUP BY batch_id"""

METRIC_LOG_UPSERT = f"""
    ({_deduplicated_log_sql("psi", "feature", "psi")})
    UNION ALL ({_deduplicated_log_sql("accuracy", "'*'", "fraud_f1")})
    UNION ALL ({_deduplicated_log_sql("shap", "feature", "drift_ratio")})"""

IMPORT_AUDIT_LOGS = f"""
    SELECT line_id, monitor_id, kind, doc IS NOT NULL AS is_valid,
        {sql.parse_timestamp(sql.json_field("timestamp"))} AS logged_at, {sql.json_field("action")} AS action,
        {_field_for_kind_sql("alert", "alert_type")} AS alert_type, {_field_for_kind_sql("alert", "feature")} AS feature,
        {_field_for_kind_sql("alert", "psi_score", "double")} AS psi_score,
        {_field_for_kind_sql("alert", "ks_pvalue", "double")} AS ks_pvalue,
        {_field_for_kind_sql("alert", "batch_id", "bigint")} AS batch_id, {_field_for_kind_sql("retrain", "status")} AS status,
        {_field_for_kind_sql("retrain", "model_artifact")} AS model_artifact,
        {_field_for_kind_sql("retrain", "baseline_v1_f1", "double")} AS old_f1,
        {_field_for_kind_sql("retrain", "retrained_v2_f1", "double")} AS new_f1,
        {_field_for_kind_sql("retrain", "f1_recovery_delta", "double")} AS f1_delta
    FROM {sql.AUDIT_LINES} WHERE trim(line_text, ' ') != ''"""

IMPORT_PROFILES = f"""
    SELECT 'bank_profile' AS profile_name, feature, 'share' AS statistic, category AS item, share AS number
    FROM {sql.STORED_SHARES}
    UNION ALL {_profile_stats_sql("card_profile", "$.features")}
    UNION ALL {_profile_stats_sql("bank_profile", "$.numerical_profiles")}
    UNION ALL SELECT 'card_samples', key, 'sample', generate_subscripts(value, 1)::VARCHAR, unnest(value)
        FROM {sql.profile_entries("card_samples", "$", "DOUBLE[]")}
    UNION ALL SELECT 'shap_baseline', feature, 'mean_abs_shap', '', importance FROM {sql.STORED_IMPORTANCE}
    UNION ALL SELECT 'shap_baseline', unnest(top), 'top_rank', '', generate_subscripts(top, 1)
        FROM (SELECT {sql.STORED_TOP_FEATURES} AS top)
    UNION ALL SELECT profile_name, '', statistic, '', json_extract(json_text, '$.' || statistic)::DOUBLE AS number
        FROM (SELECT *, unnest(['num_bins', 'total_baseline_samples']) AS statistic FROM profile_files)
        WHERE number IS NOT NULL"""
