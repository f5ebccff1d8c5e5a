"""DuckDB reference SQL for the model quality queries."""

from leeway.plans import shared_sql as sql

_PREDICTIONS = """(
    SELECT dataset, coalesce(model_version, 'unknown') AS model_version, true_label, predicted_label,
        predicted_probability AS score
    FROM (SELECT 'creditcard' AS dataset, * FROM card_lake
        UNION ALL BY NAME SELECT 'bank_marketing' AS dataset, * FROM bank_lake)
    WHERE true_label IN (0, 1))"""

BINARY_METRICS = f"""
    SELECT *, {sql.PRECISION} AS precision, {sql.RECALL} AS recall, {sql.F1} AS positive_f1,
        {sql.MACRO_F1} AS macro_f1, {sql.ACCURACY} AS accuracy
    FROM (SELECT dataset, model_version, {sql.confusion_counts("true_label", "predicted_label")}
        FROM {_PREDICTIONS} WHERE predicted_label IN (0, 1) GROUP BY dataset, model_version)"""

CLASSIFICATION_REPORT = f"""
    WITH classes AS (
        SELECT *, {sql.PRECISION} AS p, {sql.RECALL} AS r, {sql.F1} AS f, tp + fn AS n
        FROM (SELECT model_version, class,
                {sql.confusion_counts("(true_label = class)::INT", "(predicted_label = class)::INT")}
            FROM (SELECT *, unnest([0, 1]) AS class FROM {_PREDICTIONS})
            WHERE dataset = 'creditcard' AND predicted_label IN (0, 1) GROUP BY model_version, class)
        WHERE tp + fp + fn > 0)
    SELECT model_version, class::VARCHAR AS report_row, p AS precision, r AS recall, f AS f1, n AS support FROM classes
    UNION ALL SELECT model_version, 'accuracy', NULL, NULL, sum(tp) / sum(n), sum(n)::BIGINT
        FROM classes GROUP BY model_version
    UNION ALL SELECT model_version, 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT
        FROM classes GROUP BY model_version
    UNION ALL SELECT model_version, 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n),
        sum(n)::BIGINT FROM classes GROUP BY model_version"""

# Compute AUC from the Mann-Whitney U statistic: the sum of the positives' mid-ranks minus its minimum possible value.
ROC_AUC = f"""
    SELECT dataset, model_version, count(*) FILTER (true_label = 1) AS positives,
        count(*) FILTER (true_label = 0) AS negatives,
        (sum(mid_rank * true_label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
    FROM (SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
        FROM {_PREDICTIONS} WHERE NOT isnan(score)
        WINDOW by_score AS (PARTITION BY dataset, model_version ORDER BY score))
    GROUP BY dataset, model_version"""

AVERAGE_PRECISION = f"""
    SELECT dataset, model_version, count(*) FILTER (true_label = 1) AS positives, count(DISTINCT score) AS thresholds,
        avg(precision_here) FILTER (true_label = 1) AS average_precision
    FROM (SELECT *, avg(true_label) OVER (PARTITION BY dataset, model_version ORDER BY score DESC) AS precision_here
        FROM {_PREDICTIONS} WHERE NOT isnan(score))
    GROUP BY dataset, model_version"""

BATCH_PERFORMANCE = f"""
    SELECT batch_id, record_count, model_version, tp + fp + fn + tn AS judged_count,
        if(judged_count > 0, {sql.F1}, NULL) AS positive_f1, if(judged_count > 0, {sql.MACRO_F1}, NULL) AS macro_f1,
        if(judged_count > 0, {sql.ACCURACY}, NULL) AS accuracy
    FROM (SELECT batch_id, count(*) AS record_count, {sql.confusion_counts("true_label", "predicted_label")},
            first(model_version ORDER BY {sql.parse_timestamp("event_time")} NULLS LAST, event_id) AS model_version
        FROM card_lake GROUP BY batch_id)
    WHERE record_count >= 10"""
