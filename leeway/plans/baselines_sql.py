"""DuckDB reference SQL for the exact baseline queries."""

from leeway.plans import shared_sql as sql
from leeway.spec import BANK, CARD


def _numeric_summary_sql(table: str, features: list[str], deviation: str) -> str:
    return f"""(
        SELECT feature, count(value) AS value_count, count(*) - count(value) AS missing_count,
            min(value) AS min_val, max(value) AS max_val, avg(value) AS mean, {deviation}(value) AS std
        FROM {sql.unpivot_numeric(table, features)} GROUP BY feature)"""


_CARD_SUMMARY = _numeric_summary_sql("card_transactions", CARD.numeric, "stddev_pop")
_BANK_SUMMARY = _numeric_summary_sql("bank_contacts", BANK.numeric, "stddev_samp")

NUMERIC_SUMMARY = f"""
    SELECT 'creditcard' AS dataset, * FROM {_CARD_SUMMARY} UNION ALL SELECT 'bank_marketing', * FROM {_BANK_SUMMARY}"""

FEATURE_DECILES = f"SELECT * FROM {sql.deciles('card_transactions', CARD.features)}"

BIN_EDGES = f"""
    SELECT feature, bin_no, lower_edge, upper_edge, baseline_count AS bin_count, expected AS proportion
    FROM {sql.fitted_bins("bank_contacts", BANK.numeric)}"""

BUILD_CARD_BASELINE = f"""
    WITH ranked AS (
        SELECT feature, avg(abs(shap)) AS mean_abs_shap,
            row_number() OVER (ORDER BY avg(abs(shap)) DESC, feature)::INTEGER AS importance_rank
        FROM {sql.shap_values("card_transactions", "v1", CARD.features)} GROUP BY feature)
    SELECT feature, bin_no, importance_rank, mean_abs_shap, lower_edge, upper_edge, expected AS proportion,
        min_val, max_val, mean, std
    FROM ranked JOIN {sql.fitted_bins("card_transactions", CARD.features)} USING (feature)
    JOIN {_CARD_SUMMARY} USING (feature) WHERE importance_rank <= 5"""

BUILD_BANK_BASELINE = f"""
    SELECT feature, 'share' AS statistic, category AS item, count(*) / (SELECT count(*) FROM bank_contacts) AS number
    FROM {sql.categories("bank_contacts")} GROUP BY feature, category
    UNION ALL SELECT feature, unnest(['mean', 'std', 'min', 'max']), '', unnest([mean, std, min_val, max_val])
        FROM {_BANK_SUMMARY}
    UNION ALL SELECT feature, 'quantiles', decile::VARCHAR, decile_value
        FROM (SELECT feature, unnest(range(1, 10)) AS decile FROM {_BANK_SUMMARY})
        LEFT JOIN {sql.deciles("bank_contacts", BANK.numeric)} USING (feature, decile)
    UNION ALL SELECT '', 'total_baseline_samples', '', count(*) FROM bank_contacts"""
