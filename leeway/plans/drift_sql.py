"""DuckDB reference SQL for the exact drift queries."""

from leeway.plans import shared_sql as sql
from leeway.spec import BANK, CARD, KEY_CARD_FEATURES

_CARD_BATCHES = sql.unpivot_numeric("card_lake", CARD.features, "batch_id")
_MONITORED_BATCHES = f"(SELECT * FROM {_CARD_BATCHES} WHERE list_contains({sql.STORED_TOP_FEATURES}, feature))"
_BANK_BATCHES = sql.categorical_drift(
    sql.categories("bank_lake", "batch_id"), sql.STORED_SHARES
)
_EVENT = "{event_id: event_id, batch_id: batch_id}"

FEATURE_VALUES_LONG = f"""
    SELECT grp.event_id, grp.batch_id, feature, value AS number, NULL::VARCHAR AS category
    FROM {sql.unpivot_numeric("bank_lake", BANK.numeric, _EVENT)} WHERE value IS NOT NULL
    UNION ALL SELECT grp.event_id, grp.batch_id, feature, NULL, category FROM {sql.categories("bank_lake", _EVENT)}"""

VOLUME_GATE = f"""
    SELECT grp AS batch_id, feature, count(*) AS record_count, count(value) AS value_count,
        CASE WHEN count(*) < 10 THEN 'small_batch' WHEN count(value) < 10 THEN 'few_values' ELSE 'pass' END AS outcome
    FROM {_CARD_BATCHES} GROUP BY grp, feature"""

BATCH_HISTOGRAM = f"""
    SELECT grp AS batch_id, feature, bin_no, bin_count, bin_count / value_count AS proportion,
        expected AS expected_proportion
    FROM {sql.histogram(_MONITORED_BATCHES, sql.STORED_BINS)} WHERE value_count > 0"""

NUMERIC_PSI = f"SELECT grp AS batch_id, feature, value_count, psi FROM {sql.psi(_MONITORED_BATCHES, sql.STORED_BINS)}"

KS_TEST = f"""
    SELECT grp AS batch_id, feature, value_count, ks_stat, round(p, 6) AS ks_pvalue
    FROM {sql.ks_test(_MONITORED_BATCHES, sql.STORED_SAMPLES)}"""

_VERSION_TRAFFIC = sql.unpivot_numeric(
    "card_lake", KEY_CARD_FEATURES, "coalesce(model_version, 'unknown')"
)

KS_FULL_BASELINE = f"""
    SELECT grp AS model_version, feature, value_count, baseline_count, ks_stat, round(p, 6) AS ks_pvalue
    FROM {sql.ks_test(_VERSION_TRAFFIC, sql.unpivot_numeric("card_transactions", KEY_CARD_FEATURES))}"""

NUMERIC_DRIFT_REPORT = f"""
    SELECT grp AS batch_id, feature, record_count, value_count, psi, ks_stat, ks_pvalue, is_drift,
        CASE WHEN is_drift THEN 'CRITICAL DRIFT' WHEN psi >= 0.10 THEN 'MODERATE' ELSE 'STABLE' END AS status
    FROM {sql.numeric_drift(_MONITORED_BATCHES, sql.STORED_BINS, sql.STORED_SAMPLES)}
    JOIN (SELECT batch_id AS grp, count(*) AS record_count FROM card_lake GROUP BY grp) USING (grp)"""

_BANK_NUMBERS = sql.numeric_drift(
    sql.unpivot_numeric("bank_lake", BANK.numeric, "batch_id"),
    sql.fitted_bins("bank_contacts", BANK.numeric),
    sql.unpivot_numeric("bank_contacts", BANK.numeric),
)

BANK_NUMERIC_DRIFT = f"SELECT grp AS batch_id, * EXCLUDE (grp) FROM {_BANK_NUMBERS}"

ALL_FEATURE_DRIFT_SCAN = f"""
    SELECT grp AS batch_id, feature, value_count, psi,
        CASE WHEN psi >= 0.25 THEN 'red' WHEN psi >= 0.10 THEN 'yellow' ELSE 'green' END AS band
    FROM {sql.psi(_CARD_BATCHES, sql.fitted_bins("card_transactions", CARD.features))} WHERE value_count >= 10"""

CATEGORY_FREQUENCIES = f"""
    SELECT grp AS batch_id, feature, category, count(*) AS category_count,
        count(*) / sum(count(*)) OVER (PARTITION BY grp, feature) AS share, count(known.share) = 0 AS is_new
    FROM {sql.categories("bank_lake", "batch_id")} LEFT JOIN {sql.STORED_SHARES} known USING (feature, category)
    GROUP BY grp, feature, category"""

CATEGORICAL_PSI = f"SELECT grp AS batch_id, feature, sample_size, category_count, psi FROM {_BANK_BATCHES}"

CHI_SQUARE_FIT = f"SELECT grp AS batch_id, feature, sample_size, chi2, dof, p_value, cramers_v FROM {_BANK_BATCHES}"

CATEGORICAL_DRIFT_REPORT = f"""
    SELECT grp AS batch_id, feature, sample_size, psi, chi2, p_value, cramers_v, is_drift,
        bool_or(is_drift) OVER (PARTITION BY grp) AS any_drift
    FROM {_BANK_BATCHES}"""

_NORMAL_COHORT = f"(SELECT * FROM {sql.COHORTS} WHERE cohort = 'normal')"
_NORMAL_SHARES = f"""(
    SELECT feature, category, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share
    FROM {sql.categories(_NORMAL_COHORT)} GROUP BY feature, category)"""
_OTHER_COHORTS = sql.categories(
    f"(SELECT * FROM {sql.COHORTS} WHERE cohort != 'normal')", "cohort"
)

COHORT_DRIFT = f"""
    SELECT grp AS cohort, feature, sample_size, (SELECT count(*) FROM {_NORMAL_COHORT}) AS baseline_size,
        psi, chi2, p_value, cramers_v, is_drift
    FROM {sql.categorical_drift(_OTHER_COHORTS, _NORMAL_SHARES)} WHERE known > 0"""

_SCENARIOS = """(
    SELECT 'clean' AS scenario, * FROM bank_contacts
    UNION ALL SELECT 'natural', * FROM bank_contacts WHERE job IN ('retired', 'student', 'unemployed')
    UNION ALL SELECT 'synthetic', * REPLACE (
        'telephone' AS contact, if(row_number() OVER () <= 9 * count(*) OVER () // 10, 'yes', 'no') AS housing)
    FROM bank_contacts)"""

COMPARE_DRIFT_SCENARIOS = f"""
    SELECT grp AS scenario, feature, sample_size, psi, chi2, p_value, cramers_v, is_drift
    FROM {sql.categorical_drift(sql.categories(_SCENARIOS, "scenario"), sql.STORED_SHARES)}"""
