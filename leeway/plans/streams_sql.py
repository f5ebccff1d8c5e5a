"""DuckDB reference SQL for the final results of the streaming queries, computed in batch over the full tables."""

from leeway.plans import shared_sql as sql
from leeway.spec import BANK, CARD, KEY_CARD_FEATURES

_ALERT = "is_drift AND run_length % 3 = 0 AS alert"
_CARD_VERDICTS = sql.numeric_drift(
    sql.unpivot_numeric("card_events", KEY_CARD_FEATURES, "batch_id"),
    sql.STORED_BINS,
    sql.STORED_SAMPLES,
)
_BANK_VERDICTS = sql.categorical_drift(
    sql.categories(sql.BANK_EVENTS, "batch_id"), sql.STORED_SHARES
)


def _lake_totals_sql(events: str, features: list[str], amount_col: str) -> str:
    return f"""
        SELECT dataset, batch_id, count(*) AS row_count, count(DISTINCT event_id) AS distinct_events,
            count(*) FILTER ({" AND ".join(f"{feature} IS NOT NULL" for feature in features)}) AS complete_rows,
            count(*) FILTER (true_label = 1) AS positives, coalesce(sum({amount_col}), 0) AS money_sum
        FROM {events} GROUP BY dataset, batch_id"""


MONITOR_CARD_STREAM = f"""
    WITH card_events AS MATERIALIZED {sql.CARD_EVENTS}
    SELECT grp AS batch_id, feature, record_count, psi, ks_stat, ks_pvalue, is_drift, {_ALERT},
        if(tp + fp + fn + tn > 0, {sql.F1}, NULL) AS positive_f1, coalesce(batch_shap, 0) AS batch_shap
    FROM {sql.with_run_lengths(_CARD_VERDICTS, "feature", "grp")}
    JOIN (SELECT batch_id AS grp, count(*) AS record_count, {sql.confusion_counts("true_label", "predicted_label")}
        FROM card_events GROUP BY grp) USING (grp)
    LEFT JOIN (SELECT batch_id AS grp, feature, avg(abs(shap)) AS batch_shap
        FROM {sql.shap_values("card_events", "v1", KEY_CARD_FEATURES)} GROUP BY ALL) USING (grp, feature)"""

MONITOR_BANK_STREAM = f"""
    SELECT grp AS batch_id, feature, sample_size, psi, chi2, p_value, cramers_v, is_drift, {_ALERT}
    FROM {sql.with_run_lengths(f"(SELECT * FROM {_BANK_VERDICTS} WHERE sample_size >= 10)", "feature", "grp")}"""

SCORE_STREAM_HOT_RELOAD = f"""
    WITH card_events AS MATERIALIZED {sql.CARD_EVENTS},
    served AS (
        SELECT message_id, event_id,
            (SELECT m.model_version FROM stored_models m WHERE m.dataset = 'creditcard' AND promoted_at <= received_at
                ORDER BY promoted_at DESC, m.model_version DESC LIMIT 1) AS model
        FROM card_events)
    SELECT message_id, served.event_id, model AS model_version, probability, flag AS predicted_label
    FROM served LEFT JOIN {sql.scored("card_events", "dataset = 'creditcard'")} USING (message_id, model)"""

STREAM_TO_LAKE = f"""
    {_lake_totals_sql(sql.CARD_EVENTS, CARD.features, "amount")}
    UNION ALL {_lake_totals_sql(sql.BANK_EVENTS, BANK.features, "balance")}"""

EVENT_TIME_QUALITY_STREAM = f"""
    SELECT dataset, window_start, event_count, tp + fp + fn + tn AS judged_count,
        if(judged_count > 0, {sql.F1}, NULL) AS positive_f1, if(judged_count > 0, {sql.ACCURACY}, NULL) AS accuracy
    FROM (SELECT dataset, to_timestamp(floor(epoch(event_time) / 10) * 10) AS window_start, count(*) AS event_count,
            {sql.confusion_counts("true_label", "predicted_label")}
        FROM (SELECT DISTINCT payload, dataset, event_time, true_label, predicted_label
            FROM (SELECT * FROM {sql.CARD_EVENTS} UNION ALL BY NAME SELECT * FROM {sql.BANK_EVENTS}))
        WHERE event_time IS NOT NULL GROUP BY ALL)"""

_ACCEPTED_LINES = """(
    SELECT * FROM psi_log WHERE is_drift IS NOT NULL
    QUALIFY coalesce(batch_id > max(batch_id) OVER (
        PARTITION BY monitor_id, feature ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))"""

SUSTAINED_ALERTS_STREAM = f"""
    SELECT monitor_id, feature, batch_id, line_id, run_length, psi
    FROM {sql.with_run_lengths(_ACCEPTED_LINES, "monitor_id, feature", "line_id")}
    WHERE is_drift AND run_length % 3 = 0"""
