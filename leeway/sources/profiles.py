"""Baseline profiles: JSON documents stored as table rows or as ``<name>.json`` in a directory."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    create_map,
    from_json,
    length,
    lit,
    octet_length,
    struct,
    substring,
    to_json,
    when,
)

from leeway.errors import MissingInputError, SizeLimitError
from leeway.functions.columns import collection_literal
from leeway.functions.times import utc_now
from leeway.operators.histograms import Bins
from leeway.operators.reshape import conform_to_schema, union_all
from leeway.session import create_small_dataframe
from leeway.sources import schemas, storage
from leeway.sources.tables import read_table, require_path
from leeway.spec import FeatureSpec

BINNED_PROFILE = "card_profile"
SAMPLES_PROFILE = "card_samples"
IMPORTANCE_PROFILE = "shap_baseline"
MIXED_PROFILE = "bank_profile"

# Schemas for extracting the numeric values from each profile type.
_PROFILE_SCHEMAS = {
    BINNED_PROFILE: "struct<num_bins double, features map<string, map<string, variant>>>",
    SAMPLES_PROFILE: "map<string, array<double>>",
    IMPORTANCE_PROFILE: "struct<top_5_features array<string>, features map<string, double>>",
    MIXED_PROFILE: "struct<total_baseline_samples double, categorical_profiles map<string, map<string, double>>, "
    "numerical_profiles map<string, map<string, variant>>>",
}
PROFILE_NAMES = list(_PROFILE_SCHEMAS)

_FLAT_SCHEMA = (
    "profile_name string, feature string, statistic string, item string, number double"
)

# Sort keys for a line's position within its enclosing JSON object.
_OPEN, _INSIDE, _CLOSE = range(3)


@dataclass(frozen=True)
class NumericBaseline:
    """Reference statistics for live numeric features. Size scales with the feature count, not the row count."""

    monitored: Sequence[str]
    bins: Mapping[str, Bins]
    deviations: Mapping[str, float]
    samples: Mapping[str, Sequence[float]]
    importance: Mapping[str, float]


def read_profile_table(
    spark: SparkSession, path: str, names: Sequence[str]
) -> DataFrame:
    """Return ``profile_name`` and ``json_text`` for the requested profiles, skipping any that are missing."""
    require_path(spark, path, "profiles")
    if path.endswith(".parquet"):
        return read_table(spark, path, schemas.TABLES["profile_files"]).filter(
            col("profile_name").isin(*names)
        )
    existing_names = [
        name for name in names if storage.exists(spark, f"{path}/{name}.json")
    ]
    documents = [
        (name, storage.read_document(spark, f"{path}/{name}.json"))
        for name in existing_names
    ]
    return create_small_dataframe(spark, documents, schemas.TABLES["profile_files"])


def require_profiles(
    available: Sequence[str], required: Sequence[str], path: str
) -> None:
    if missing := [name for name in required if name not in available]:
        raise MissingInputError(f"{path} lacks the profiles {', '.join(missing)}")


def read_documents(spark: SparkSession, path: str, names: Sequence[str]) -> list[dict]:
    """Read and parse the named profiles, returning them in the requested order."""
    bounded_json = when(
        octet_length("json_text") <= storage.MAX_DOCUMENT_BYTES, col("json_text")
    )
    json_by_name = dict(
        read_profile_table(spark, path, names)
        .select("profile_name", bounded_json)
        .collect()
    )
    require_profiles(list(json_by_name), names, path)
    if None in json_by_name.values():
        raise SizeLimitError(
            f"a profile in {path} is larger than {storage.MAX_DOCUMENT_BYTES} bytes"
        )
    return [json.loads(json_by_name[name]) for name in names]


def read_numeric_baseline(spark: SparkSession, path: str) -> NumericBaseline:
    """Read the numeric baseline. Top-ranked features are monitored, or all profiled features if none are ranked."""
    binned, samples, importance = read_documents(
        spark, path, [BINNED_PROFILE, SAMPLES_PROFILE, IMPORTANCE_PROFILE]
    )
    feature_stats = binned["features"]
    monitored = importance.get("top_5_features") or list(feature_stats)
    if unprofiled := [feature for feature in monitored if feature not in feature_stats]:
        raise MissingInputError(
            f"{BINNED_PROFILE} in {path} has no bins for {', '.join(unprofiled)}"
        )
    return NumericBaseline(
        monitored=monitored,
        bins={
            name: Bins(
                feature_stats[name]["bin_edges"],
                feature_stats[name]["expected_proportions"],
            )
            for name in monitored
        },
        deviations={name: stats["std"] for name, stats in feature_stats.items()},
        samples=samples,
        importance=importance["features"],
    )


def read_category_shares(spark: SparkSession, path: str) -> DataFrame:
    """Read the categorical baseline as ``feature``, ``category`` and ``share`` columns."""
    (profile,) = read_documents(spark, path, [MIXED_PROFILE])
    rows = [
        (name, *entry)
        for name, shares in profile["categorical_profiles"].items()
        for entry in shares.items()
    ]
    return create_small_dataframe(
        spark, rows, "feature string, category string, share double"
    )


def flatten_profiles(documents: DataFrame) -> DataFrame:
    """Return one row per numeric value: ``profile_name``, ``feature``, ``statistic``, ``item`` and ``number``.

    ``item`` is a category, a 1-based array index, or an empty string for a scalar.
    """
    binned_df, samples_df, importance_df, mixed_df = (
        documents.filter(col("profile_name") == name).withColumn(
            "doc", from_json("json_text", schema)
        )
        for name, schema in _PROFILE_SCHEMAS.items()
    )
    sample_values_df = _unnest(
        samples_df,
        "explode(doc) AS (feature, sample)",
        "posexplode(sample) AS (place, number)",
    )
    shap_df = _unnest(importance_df, "explode(doc.features) AS (feature, number)")
    ranked_df = _unnest(
        importance_df, "posexplode(doc.top_5_features) AS (place, feature)"
    )
    shares_df = _unnest(
        mixed_df,
        "explode(doc.categorical_profiles) AS (feature, own)",
        "explode(own) AS (item, number)",
    )
    stat_dfs = [
        binned_df.selectExpr("*", "'num_bins' AS statistic", "doc.num_bins AS number"),
        _flatten_summary_stats(binned_df, "doc.features"),
        sample_values_df.selectExpr("*", "'sample' AS statistic", "place + 1 AS item"),
        shap_df.selectExpr("*", "'mean_abs_shap' AS statistic"),
        ranked_df.selectExpr("*", "'top_rank' AS statistic", "place + 1 AS number"),
        mixed_df.selectExpr(
            "*",
            "'total_baseline_samples' AS statistic",
            "doc.total_baseline_samples AS number",
        ),
        shares_df.selectExpr("*", "'share' AS statistic"),
        _flatten_summary_stats(mixed_df, "doc.numerical_profiles"),
    ]
    return (
        union_all(conform_to_schema(df, _FLAT_SCHEMA) for df in stat_dfs)
        .fillna("", ["feature", "item"])
        .dropna(subset="number")
    )


def write_profile(
    spark: SparkSession, output_dir: str, name: str, document: Mapping
) -> None:
    storage.write_document(
        spark, f"{output_dir}/{name}.json", json.dumps(document, indent=2)
    )


def write_mixed_profile(
    stats_df: DataFrame, spec: FeatureSpec, output_dir: str
) -> None:
    """Write the result of ``build_mixed_profile`` as one JSON document, overwriting the existing profile.

    Categorical features can have high cardinality, so Spark writes their shares as sorted lines. The driver builds
    only the enclosing JSON skeleton and each feature's first share, which has no leading comma.
    """
    shares_df = stats_df.filter("statistic = 'share'")
    first_shares = dict(
        shares_df.groupBy("feature").agg(F.min(struct("item", "number"))).collect()
    )
    header = json.dumps(
        _build_mixed_profile_header(stats_df, spec), indent=2
    ).removesuffix("\n}")
    skeleton = [
        (_OPEN, "", _OPEN, f'{header},\n  "categorical_profiles": {{'),
        (_CLOSE, "", _CLOSE, "  }\n}"),
    ]
    for index, (feature, first) in enumerate(sorted(first_shares.items())):
        opening_line = f"{json.dumps(feature)}: {{{json.dumps(first['item'])}: {json.dumps(first['number'])}"
        skeleton.append(
            (
                _INSIDE,
                feature,
                _OPEN,
                f"    , {opening_line}" if index else f"    {opening_line}",
            )
        )
        skeleton.append((_INSIDE, feature, _CLOSE, "    }"))

    first_items = collection_literal(
        {feature: first["item"] for feature, first in first_shares.items()},
        "map<string, string>",
    )
    entry_json = to_json(create_map("item", "number"))
    line_expr = concat(
        lit("      , "), substring(entry_json, 2, length(entry_json) - 2)
    )
    remaining_df = shares_df.filter(col("item") != first_items[col("feature")])
    lines_df = create_small_dataframe(
        stats_df.sparkSession,
        skeleton,
        "section int, feature string, part int, line string",
    ).union(remaining_df.select(lit(_INSIDE), "feature", lit(_INSIDE), line_expr))
    path = f"{output_dir}/{MIXED_PROFILE}.json"
    storage.safe_overwrite_writer(
        lines_df.orderBy(lines_df.columns).select("line"), path
    ).text(path)


def _build_mixed_profile_header(stats_df: DataFrame, spec: FeatureSpec) -> dict:
    """Build a mixed profile without its category shares: metadata and 13 statistics per numeric feature."""
    rows = stats_df.filter("statistic != 'share'").collect()
    stats = {(row.feature, row.statistic, row["item"]): row.number for row in rows}
    return {
        "dataset": spec.dataset,
        "created_at": utc_now().isoformat(),
        "total_baseline_samples": int(stats["", "total_baseline_samples", ""]),
        "numerical_profiles": {
            feature: {
                statistic: stats[feature, statistic, ""]
                for statistic in ("mean", "std", "min", "max")
            }
            | {
                "quantiles": [
                    stats[feature, "quantiles", str(decile)] for decile in range(1, 10)
                ]
            }
            for feature in spec.numeric
        },
    }


def _unnest(df: DataFrame, *generators: str) -> DataFrame:
    for generator in generators:
        df = df.selectExpr("*", generator)
    return df


def _flatten_summary_stats(documents: DataFrame, field: str) -> DataFrame:
    """Explode a map of per-feature statistics (scalars or arrays) into one row per value."""
    array_expr = "try_variant_get(figure, '$', 'array<double>')"
    stats_df = _unnest(
        documents,
        f"explode({field}) AS (feature, figures)",
        "explode(figures) AS (statistic, figure)",
        f"posexplode(coalesce({array_expr}, array(try_variant_get(figure, '$', 'double')))) AS (place, number)",
    )
    return stats_df.selectExpr(
        "*", f"if({array_expr} IS NULL, NULL, place + 1) AS item"
    )
