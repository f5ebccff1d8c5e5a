"""Load logs and registries for reporting, from a fleet's consolidated tables or a single deployment."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from leeway.errors import MissingInputError
from leeway.operators.registry import parse_entries
from leeway.operators.reshape import conform_to_schema, tagged_union
from leeway.sources import schemas, storage
from leeway.sources.audit_logs import ALERT_LOG, RETRAIN_LOG, audit_lines, parse_audit
from leeway.sources.deployment import Deployment
from leeway.sources.metric_logs import ACCURACY, CATEGORICAL, PSI, SHAP
from leeway.sources.registry import read_registry
from leeway.sources.tables import table_path
from leeway.sources.text_files import read_lines


@dataclass(frozen=True)
class Telemetry:
    """Input tables for reports. Missing sources are empty DataFrames and are listed in ``missing``."""

    psi: DataFrame
    accuracy: DataFrame
    shap: DataFrame
    audit_lines: DataFrame
    entries: DataFrame
    missing: Sequence[str]

    @classmethod
    def of_fleet(cls, spark: SparkSession, data_dir: str) -> "Telemetry":
        tables = {
            "psi log": "psi_log",
            "accuracy log": "accuracy_log",
            "shap log": "shap_log",
            "audit log": "text_lines",
            "registry": "registry_entries",
        }
        psi, accuracy, shap, lines, entries = (
            storage.read_or_empty(
                spark, table_path(data_dir, name), schemas.TABLES[name]
            )
            for name in tables.values()
        )
        missing = [
            source
            for source, name in tables.items()
            if not storage.exists(spark, table_path(data_dir, name))
        ]
        return cls(
            psi, accuracy, shap, audit_lines(lines), parse_entries(entries), missing
        )

    @classmethod
    def of_deployment(cls, spark: SparkSession, deployment: Deployment) -> "Telemetry":
        """Load telemetry, unioning the categorical log into the PSI log with its chi-square p-value as ``ks_pvalue``."""
        psi, categorical, accuracy, shap = (
            log.read(spark, deployment.log(log.name))
            for log in (PSI, CATEGORICAL, ACCURACY, SHAP)
        )
        drift = psi.unionByName(
            conform_to_schema(
                categorical.withColumnRenamed("p_value", "ks_pvalue"), PSI.schema
            )
        )
        lines_by_file = {
            name: read_lines(spark, deployment.log(name))
            for name in (ALERT_LOG, RETRAIN_LOG)
        }
        lines = tagged_union(lines_by_file, "file_name").withColumn(
            "monitor_id", lit(deployment.monitor_id).cast("bigint")
        )
        entries = read_registry(spark, deployment.registry).withColumn(
            "entry_id", col("seq").cast("bigint")
        )
        source_paths = {
            "psi log": [deployment.log(PSI.name), deployment.log(CATEGORICAL.name)],
            "accuracy log": [deployment.log(ACCURACY.name)],
            "shap log": [deployment.log(SHAP.name)],
            "audit log": [deployment.log(RETRAIN_LOG)],
            "registry": [deployment.registry],
        }
        missing = [
            source
            for source, paths in source_paths.items()
            if not any(storage.exists(spark, path) for path in paths)
        ]
        return cls(
            drift, accuracy, shap, audit_lines(lines), entries.drop("seq"), missing
        )

    @property
    def audit(self) -> DataFrame:
        return parse_audit(self.audit_lines)

    def require(self, *sources: str) -> None:
        if missing := [source for source in sources if source in self.missing]:
            raise MissingInputError(f"there is no {' and no '.join(missing)}")
