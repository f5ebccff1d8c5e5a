"""Shared fragments for the DuckDB reference SQL. They implement each definition directly and are not optimized."""

from collections.abc import Sequence

from leeway.spec import BANK, CARD


def number(column: str) -> str:
    return f"(CASE WHEN NOT isnan({column}::DOUBLE) THEN {column}::DOUBLE END)"


def safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0), 0)"


def json_object(text: str) -> str:
    return f"(CASE WHEN json_type(try_cast({text} AS JSON)) = 'OBJECT' THEN try_cast({text} AS JSON) END)"


def json_field(path: str, data_type: str = "string") -> str:
    """Extract a field from the JSON column ``doc``, or null if it does not have the given type."""
    json_type = f"json_type(doc, '$.{path}')"
    text = f"json_extract_string(doc, '$.{path}')"
    if data_type == "string":
        return f"(CASE WHEN {json_type} = 'VARCHAR' THEN {text} END)"
    if data_type == "double":
        return number(
            f"(CASE WHEN {json_type} IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN try_cast({text} AS DOUBLE) END)"
        )
    return f"(CASE WHEN {json_type} IN ('BIGINT', 'UBIGINT') THEN try_cast({text} AS {data_type}) END)"


def parse_timestamp(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS TIMESTAMPTZ) END)"


def unpivot_numeric(table: str, features: Sequence[str], group_key: str = "0") -> str:
    """Unpivot numeric features to ``grp``, ``feature`` and ``value``. Missing values become null."""
    values = ", ".join(map(number, features))
    return f"(SELECT {group_key} AS grp, unnest({list(features)}) AS feature, unnest([{values}]) AS value FROM {table})"


def categories(table: str, group_key: str = "0") -> str:
    """Unpivot the bank dataset's categorical features to ``grp``, ``feature`` and ``category``."""
    values = ", ".join(
        f"coalesce({feature}, '__null__')" for feature in BANK.categorical
    )
    return f"""(
        SELECT {group_key} AS grp, unnest({BANK.categorical}) AS feature, unnest([{values}]) AS category FROM {table})"""


def profile_entries(profile_name: str, path: str, value_type: str) -> str:
    """Explode a JSON object in a stored profile into ``key``, ``value`` rows."""
    entries = (
        f"map_entries(json_extract(json_text, '{path}')::MAP(VARCHAR, {value_type}))"
    )
    return f"(SELECT unnest({entries}, max_depth := 2) FROM profile_files WHERE profile_name = '{profile_name}')"


def latest_records(log_table: str, keys: str) -> str:
    return f"(SELECT * FROM {log_table} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY line_id DESC) = 1)"


def confusion_counts(label: str, prediction: str) -> str:
    cells = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    return ", ".join(
        f"count(*) FILTER ({label} = {actual} AND {prediction} = {predicted}) AS {cell}"
        for cell, (actual, predicted) in cells.items()
    )


def parse_events(dataset: str, feature_types: dict) -> str:
    """Parse one dataset's inference messages into flattened events."""
    envelope = dict(
        predicted_label="int",
        predicted_probability="double",
        true_label="int",
        model_version="string",
    )
    fields = [
        f"{json_field(f'features.{name}', data_type)} AS {name}"
        for name, data_type in feature_types.items()
    ]
    fields += [
        f"{json_field(name, data_type)} AS {name}"
        for name, data_type in envelope.items()
    ]
    return f"""(
        SELECT message_id, received_at, payload, floor(epoch(received_at) / 10)::BIGINT AS batch_id,
            '{dataset}' AS dataset, {json_field("event_id")} AS event_id,
            {parse_timestamp(json_field("timestamp"))} AS event_time, {", ".join(fields)}
        FROM (SELECT *, {json_object("payload")} AS doc FROM inference_messages)
        WHERE {json_field("event_id")} IS NOT NULL AND {json_field("dataset")} = '{dataset}')"""


def deciles(table: str, features: Sequence[str]) -> str:
    return f"""(
        SELECT feature, decile::INTEGER AS decile, n AS value_count,
            round(low + (coalesce(high, low) - low) * ((n - 1) * decile % 10) / 10, 6) AS decile_value
        FROM (SELECT feature, n, decile,
                sorted[(n - 1) * decile // 10 + 1] AS low, sorted[(n - 1) * decile // 10 + 2] AS high
            FROM (SELECT feature, count(*) AS n, list(value ORDER BY value) AS sorted, unnest(range(11)) AS decile
                FROM {unpivot_numeric(table, features)} WHERE value IS NOT NULL GROUP BY feature)))"""


def histogram(values: str, bins: str) -> str:
    """Compute ``bin_count`` and ``value_count`` per group and bin, keeping the bin's columns."""
    return f"""(
        SELECT v.grp, b.*, count(v.value) AS value_count,
            count(v.value) FILTER ((bin_no = 1 OR value >= lower_edge) AND (bin_no = 10 OR value < upper_edge))
                AS bin_count
        FROM {values} v JOIN {bins} b ON v.feature = b.feature GROUP BY ALL)"""


def fitted_bins(table: str, features: Sequence[str]) -> str:
    edges = f"""(
        WITH RECURSIVE raw AS {deciles(table, features)},
        edges AS (
            SELECT feature, 0 AS bin_no, decile_value AS lower_edge, decile_value AS upper_edge
            FROM raw WHERE decile = 0
            UNION ALL
            SELECT e.feature, bin_no + 1, upper_edge,
                if(decile_value > upper_edge, decile_value, round(upper_edge + 0.00001, 6))
            FROM edges e JOIN raw ON raw.feature = e.feature AND decile = bin_no + 1)
        SELECT * FROM edges WHERE bin_no > 0)"""
    return f"""(
        SELECT feature, bin_no, lower_edge, upper_edge, bin_count AS baseline_count, bin_count / value_count AS expected
        FROM {histogram(unpivot_numeric(table, features), edges)})"""


def psi(values: str, bins: str) -> str:
    actual = "greatest(bin_count / nullif(value_count, 0), 1e-6)"
    expected = "greatest(expected, 1e-6)"
    return f"""(
        SELECT grp, feature, value_count,
            if(value_count = 0, 0, sum(({actual} - {expected}) * ln({actual} / {expected}))) AS psi
        FROM {histogram(values, bins)} GROUP BY grp, feature, value_count)"""


def ks_test(values: str, baseline: str) -> str:
    """Run a two-sample KS test. The exact p-value is 1 - P(a random lattice path stays below the KS statistic)."""
    return f"""(
        WITH RECURSIVE live AS {values},
        pooled AS (
            SELECT grp, feature, value, (value IS NOT NULL)::INTEGER AS mine, 0 AS theirs FROM live
            UNION ALL
            SELECT g.grp, feature, value, 0, 1
            FROM (SELECT DISTINCT grp, feature FROM live) g JOIN {baseline} USING (feature) WHERE value IS NOT NULL),
        tests AS (
            SELECT grp, feature, m, n, max(abs(mine * n - theirs * m)) AS gap
            FROM (SELECT grp, feature, sum(mine) OVER whole::BIGINT AS m, sum(theirs) OVER whole::BIGINT AS n,
                    sum(mine) OVER upto::BIGINT AS mine, sum(theirs) OVER upto::BIGINT AS theirs
                FROM pooled
                WINDOW whole AS (PARTITION BY grp, feature), upto AS (PARTITION BY grp, feature ORDER BY value))
            GROUP BY ALL),
        walk AS (
            SELECT DISTINCT m, n, gap, 0 AS i, 0 AS j, 1::DOUBLE AS chance FROM tests WHERE greatest(m, n) <= 10000
            UNION ALL
            SELECT m, n, gap, i + step, j + 1 - step, sum(chance * if(step = 1, m - i, n - j) / (m + n - i - j))
            FROM (SELECT *, unnest([0, 1]) AS step FROM walk)
            WHERE i + step <= m AND j + 1 - step <= n AND abs((i + step) * n - (j + 1 - step) * m) < gap
            GROUP BY ALL)
        SELECT grp, feature, m AS value_count, n AS baseline_count, {safe_divide("gap", "m * n")} AS ks_stat,
            CASE WHEN gap = 0 THEN 1
                WHEN greatest(m, n) <= 10000 THEN greatest(1 - coalesce(chance, 0), 0)
                ELSE 2 * list_sum(list_transform(range(1, 3000),
                    lambda k: pow(-1, k - 1) * exp(-2 * k * k * pow(gap, 2) / m / n / (m + n))))
            END AS p
        FROM tests LEFT JOIN (SELECT * FROM walk WHERE i = m AND j = n) USING (m, n, gap))"""


def numeric_drift(values: str, bins: str, baseline: str) -> str:
    return f"""(
        SELECT grp, feature, value_count, psi, ks_stat, round(p, 6) AS ks_pvalue, psi >= 0.25 AND p < 0.05 AS is_drift
        FROM {psi(values, bins)} JOIN {ks_test(values, baseline)} USING (grp, feature, value_count)
        WHERE value_count >= 10)"""


def categorical_drift(values: str, shares: str) -> str:
    """Compute PSI and a chi-square test per group and feature.

    The p-value is one minus the regularized lower incomplete gamma function, evaluated as a power series.
    """
    return f"""(
        WITH counts AS (SELECT grp, feature, category, count(*) AS seen FROM {values} GROUP BY ALL),
        sizes AS (SELECT grp, feature, sum(seen)::BIGINT AS sample_size FROM counts GROUP BY ALL),
        cells AS (
            SELECT grp, feature, sample_size, share,
                coalesce(seen, 0) / sample_size + 0.0001 AS a, coalesce(share, 0) + 0.0001 AS e,
                greatest(coalesce(seen, 0), 1e-3) AS observed, greatest(coalesce(share, 0) * sample_size, 1e-3) AS due
            FROM counts FULL JOIN (SELECT grp, feature, category, share FROM sizes JOIN {shares} USING (feature))
                USING (grp, feature, category)
            JOIN sizes USING (grp, feature)),
        sums AS (
            SELECT grp, feature, sample_size, count(*) AS category_count, count(share) AS known,
                (count(*) - 1)::INTEGER AS dof, sum((a - e) * ln(a / e)) AS psi,
                if(count(*) = 1, 0, sum(pow(observed - scaled, 2) / scaled)) AS chi2
            FROM (SELECT *, due * sum(observed) OVER test / sum(due) OVER test AS scaled
                FROM cells WINDOW test AS (PARTITION BY grp, feature))
            GROUP BY grp, feature, sample_size)
        SELECT *, round(p, 6) AS p_value, psi >= 0.25 AND p < 0.05 AS is_drift,
            if(known > 1, least(1, sqrt(chi2 / sample_size / greatest(known - 1, 1))), 0) AS cramers_v
        FROM (SELECT *,
                CASE WHEN chi2 < 1e-12 THEN 1 WHEN chi2 > 2 * dof + 200 THEN 0
                    ELSE greatest(0, 1 - list_sum(list_transform(range(2 * dof + 400),
                        lambda k: exp((dof / 2 + k) * ln(chi2 / 2) - chi2 / 2 - lgamma(dof / 2 + k + 1)))))
                END AS p
            FROM sums))"""


def with_run_lengths(drift_results: str, keys: str, order_by: str) -> str:
    """Add ``run_length``, the running count of consecutive drifting batches.

    Uses gaps and islands: batches in the same run share the same number of preceding non-drifting batches.
    """
    return f"""(
        SELECT * EXCLUDE (calm), count(*) FILTER (is_drift) OVER (PARTITION BY {keys}, calm ORDER BY {order_by})
            AS run_length
        FROM (SELECT *, count(*) FILTER (NOT is_drift) OVER (PARTITION BY {keys} ORDER BY {order_by}) AS calm
            FROM {drift_results}))"""


def scored(table: str, model_filter: str) -> str:
    """Score complete card rows with each matching model, adding ``model``, ``probability`` and ``flag``."""
    return f"""(
        WITH RECURSIVE inputs AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM {table} WHERE {IS_COMPLETE}),
        cells AS MATERIALIZED {unpivot_numeric("inputs", CARD.features, "row_no")},
        nodes AS (SELECT model_version AS model, unnest(nodes, max_depth := 2) FROM stored_models WHERE {model_filter}),
        walk AS (
            SELECT row_no, unnest((SELECT list({{model: model, tree_no: tree_no, node_no: 0}})
                FROM nodes WHERE node_no = 0), max_depth := 2)
            FROM inputs
            UNION ALL
            SELECT row_no, model, tree_no, if(value <= threshold, left_no, right_no)
            FROM walk JOIN nodes USING (model, tree_no, node_no)
            JOIN cells ON grp = row_no AND cells.feature = nodes.feature)
        SELECT *, (probability > 0.5)::INTEGER AS flag
        FROM inputs JOIN (
            SELECT row_no, model, avg(positive_share) AS probability
            FROM walk JOIN nodes USING (model, tree_no, node_no) WHERE feature IS NULL GROUP BY ALL) USING (row_no))"""


def shap_values(table: str, version: str, features: Sequence[str]) -> str:
    """Add ``feature``, ``shap`` and ``base_value`` to complete card rows, using the Shapley sum over all subsets.

    For each leaf, ``players`` holds the features on its decision path. ``followed`` is a bitmask of the features
    whose split conditions on that path a row satisfies.
    """
    return f"""(
        WITH RECURSIVE inputs AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM {table} WHERE {IS_COMPLETE}),
        nodes AS (SELECT unnest(nodes, max_depth := 2) FROM stored_models WHERE model_version = '{version}'),
        climb AS (
            SELECT tree_no, node_no AS leaf, node_no, NULL::VARCHAR AS feature, NULL::DOUBLE AS above,
                NULL::DOUBLE AS upto, 1::DOUBLE AS share
            FROM nodes WHERE feature IS NULL
            UNION ALL
            SELECT c.tree_no, leaf, p.node_no, p.feature, if(p.right_no = c.node_no, p.threshold, NULL),
                if(p.left_no = c.node_no, p.threshold, NULL), child.cover / p.cover
            FROM climb c JOIN nodes child USING (tree_no, node_no)
            JOIN nodes p ON p.tree_no = c.tree_no AND c.node_no IN (p.left_no, p.right_no)),
        players AS (
            SELECT tree_no, leaf, feature, max(above) AS above, min(upto) AS upto, product(share) AS share,
                1 << (row_number() OVER (PARTITION BY tree_no, leaf ORDER BY feature) - 1) AS mark,
                count(*) OVER (PARTITION BY tree_no, leaf) AS d
            FROM climb WHERE feature IS NOT NULL GROUP BY tree_no, leaf, feature),
        worths AS (
            SELECT s.tree_no, leaf, d, known, product(if(known & mark = 0, share, 1)) * any_value(positive_share)
                / (SELECT count(*) FROM nodes WHERE node_no = 0) AS worth
            FROM (SELECT *, unnest(range(1 << d)) AS known FROM players) s
            JOIN nodes n ON n.tree_no = s.tree_no AND node_no = leaf GROUP BY s.tree_no, leaf, d, known),
        solved AS (
            SELECT tree_no, leaf, followed, feature, sum(worth / gamma(d + 1) * CASE WHEN known & mark > 0
                THEN gamma(bit_count(known)) * gamma(d - bit_count(known) + 1)
                ELSE -gamma(bit_count(known) + 1) * gamma(d - bit_count(known)) END) AS shap
            FROM (SELECT *, unnest(range(1 << d)) AS followed FROM worths) JOIN players USING (tree_no, leaf, d)
            WHERE known & followed = known AND feature IN {list(features)} GROUP BY ALL),
        paths AS (
            SELECT grp AS row_no, tree_no, leaf, sum(if(value <= above OR value > upto, 0, mark))::BIGINT AS followed
            FROM {unpivot_numeric("inputs", CARD.features, "row_no")} JOIN players USING (feature) GROUP BY ALL)
        SELECT * EXCLUDE (shap), coalesce(shap, 0) AS shap,
            (SELECT sum(worth) FROM worths WHERE known = 0) AS base_value
        FROM (SELECT *, unnest({list(features)}) AS feature FROM inputs)
        LEFT JOIN (SELECT row_no, feature, sum(shap) AS shap
            FROM paths JOIN solved USING (tree_no, leaf, followed) GROUP BY ALL) USING (row_no, feature))"""


CARD_COLUMNS = ", ".join(CARD.features)
IS_COMPLETE = " AND ".join(f"NOT isnan({feature})" for feature in CARD.features)
BANK_LABEL = "coalesce(lower(y) = 'yes', false)::INTEGER"

PRECISION = safe_divide("tp", "tp + fp")
RECALL = safe_divide("tp", "tp + fn")
F1 = safe_divide("2 * tp", "2 * tp + fp + fn")
ACCURACY = safe_divide("tp + tn", "tp + fp + fn + tn")
MACRO_F1 = safe_divide(
    f"{F1} + {safe_divide('2 * tn', '2 * tn + fp + fn')}",
    "sign(tp + fp + fn) + sign(tn + fp + fn)",
)

CARD_EVENTS = parse_events(CARD.dataset, CARD.types)
BANK_EVENTS = parse_events(BANK.dataset, BANK.types)

COHORTS = """(
    SELECT * FROM (SELECT *, CASE WHEN job IN ('management', 'technician', 'admin.', 'services') THEN 'normal'
        WHEN job IN ('entrepreneur', 'self-employed', 'housemaid') THEN 'mild'
        WHEN job IN ('retired', 'student', 'blue-collar', 'unemployed') THEN 'severe' END AS cohort FROM bank_contacts)
    WHERE cohort IS NOT NULL)"""

STORED_PROFILE = profile_entries(
    "card_profile",
    "$.features",
    "STRUCT(bin_edges DOUBLE[], expected_proportions DOUBLE[], "
    "min_val DOUBLE, max_val DOUBLE, mean DOUBLE, std DOUBLE)",
)
STORED_BINS = f"""(
    SELECT key AS feature, bin_no::INTEGER AS bin_no, value.bin_edges[bin_no] AS lower_edge,
        value.bin_edges[bin_no + 1] AS upper_edge, value.expected_proportions[bin_no] AS expected
    FROM (SELECT *, unnest(range(1, 11)) AS bin_no FROM {STORED_PROFILE}))"""
STORED_SAMPLES = f"""(
    SELECT key AS feature, unnest(value) AS value FROM {profile_entries("card_samples", "$", "DOUBLE[]")})"""
STORED_IMPORTANCE = f"""(
    SELECT key AS feature, value AS importance FROM {profile_entries("shap_baseline", "$.features", "DOUBLE")})"""
STORED_TOP_FEATURES = """(
    SELECT json_extract(json_text, '$.top_5_features')::VARCHAR[]
    FROM profile_files WHERE profile_name = 'shap_baseline')"""
STORED_SHARES = f"""(
    SELECT key AS feature, unnest(map_keys(value)) AS category, unnest(map_values(value)) AS share
    FROM {profile_entries("bank_profile", "$.categorical_profiles", "MAP(VARCHAR, DOUBLE)")})"""

AUDIT_LINES = f"""(
    SELECT *, if(file_name = 'drift_alerts.log', 'alert', 'retrain') AS kind, {json_object("line_text")} AS doc
    FROM text_lines WHERE file_name IN ('drift_alerts.log', 'retrain_events.log'))"""
