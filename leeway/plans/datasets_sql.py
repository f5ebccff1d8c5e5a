"""DuckDB reference SQL for the dataset queries that involve no randomness."""

from leeway.plans import shared_sql as sql
from leeway.spec import BANK

ORDERED_HOLDOUT = f"""
    SELECT txn_id, row_no, is_fraud, {sql.number("amount")} AS amount
    FROM (SELECT *, row_number() OVER (ORDER BY txn_id) AS row_no, count(*) OVER () AS n FROM card_transactions)
    WHERE row_no > n * 220000 // 284807 AND is_fraud IN (0, 1)
    QUALIFY is_fraud = 1 OR row_number() OVER (PARTITION BY is_fraud ORDER BY row_no) <= 3000"""

AUGMENT_CORPUS = f"""
    WITH lake AS (SELECT * FROM card_lake WHERE true_label IN (0, 1) AND {sql.IS_COMPLETE})
    SELECT 'baseline' AS origin, txn_id::VARCHAR AS source_id, 1 AS copy_no, {sql.CARD_COLUMNS}, is_fraud AS label
    FROM card_transactions WHERE is_fraud IN (0, 1) AND {sql.IS_COMPLETE}
    UNION ALL
    SELECT 'lake', event_id,
        unnest(generate_series(1, (SELECT greatest(1, 100 // greatest(1, count(*))) FROM lake WHERE true_label = 1)))
            ::INTEGER,
        {sql.CARD_COLUMNS}, true_label
    FROM lake"""

ASSIGN_COHORTS = f"""
    SELECT contact_id, cohort, job, {sql.BANK_LABEL} AS label, count(*) OVER (PARTITION BY cohort) AS cohort_rows
    FROM {sql.COHORTS}"""

CLASS_BALANCE = f"""
    SELECT *, 100 * positives / nullif(positives + negatives, 0) AS positive_pct
    FROM (SELECT dataset, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
            count(*) FILTER (label IS NULL OR label NOT IN (0, 1)) AS unlabelled
        FROM (SELECT 'creditcard' AS dataset, is_fraud AS label FROM card_transactions
            UNION ALL SELECT 'bank_marketing', {sql.BANK_LABEL} FROM bank_contacts)
        GROUP BY dataset)"""

CLASS_WEIGHTS = """
    SELECT txn_id, is_fraud, everyone / (2 * peers) AS balanced_weight,
        if(is_fraud = 1, (everyone - peers) / peers, 1) AS positive_weight
    FROM (SELECT *, count(*) OVER () AS everyone, count(*) OVER (PARTITION BY is_fraud) AS peers
        FROM card_transactions WHERE is_fraud IN (0, 1))"""

_STANDARDISED = ", ".join(
    f"""({sql.number(name)} - (SELECT avg({sql.number(name)}) FROM bank_contacts))
        / (SELECT coalesce(nullif(stddev_pop({sql.number(name)}), 0), 1) FROM bank_contacts) AS {name}"""
    for name in BANK.numeric
)

ENCODE_BANK_FEATURES = f"""
    WITH slots AS (
        SELECT *,
            (row_number() OVER (ORDER BY list_position({BANK.categorical}, feature), category) - 1)::INTEGER AS slot
        FROM (SELECT DISTINCT feature, category FROM {sql.categories("bank_contacts")})),
    once AS (SELECT DISTINCT * FROM bank_lake),
    hot AS (
        SELECT grp, list(slot ORDER BY slot) AS hot_slots
        FROM {sql.categories("once", "batch_id || '/' || event_id")} JOIN slots USING (feature, category) GROUP BY grp)
    SELECT event_id, batch_id, {_STANDARDISED}, (SELECT count(*)::INTEGER FROM slots) AS slot_count,
        coalesce(hot_slots, []) AS hot_slots
    FROM once LEFT JOIN hot ON grp = batch_id || '/' || event_id"""
