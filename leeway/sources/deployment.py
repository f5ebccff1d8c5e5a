"""Storage layout for a deployment's job outputs."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from leeway.session import new_scratch_path
from leeway.spec import FeatureSpec


@dataclass(frozen=True)
class Deployment:
    """A directory on shared storage that jobs use to exchange results.

    Jobs write only under the paths defined here, never directly to ``root``. ``monitor_id`` tags the deployment's
    log records and registry entries so that logs can be combined across a fleet.
    """

    root: str
    monitor_id: int = 1

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "Deployment":
        """Return an empty deployment in the session's shared scratch directory."""
        return cls(new_scratch_path(spark, purpose))

    @property
    def catalog(self) -> str:
        return f"{self.root}/models/catalog"

    @property
    def registry(self) -> str:
        return f"{self.root}/registry"

    @property
    def profiles(self) -> str:
        return f"{self.root}/profiles"

    @property
    def requests(self) -> str:
        return self.table("retrain_requests")

    def artifact(self, name: str) -> str:
        return f"{self.root}/models/artifacts/{name}"

    def description(self, dataset: str) -> str:
        return f"{self.root}/datasets/{dataset}.json"

    def lake(self, spec: FeatureSpec) -> str:
        return f"{self.root}/lake/{spec.dataset}"

    def measurements(self, spec: FeatureSpec) -> str:
        return self.table(f"measurements-{spec.dataset}")

    def log(self, name: str) -> str:
        return f"{self.root}/logs/{name}"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def report(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

    def state(self, name: str) -> str:
        return f"{self.root}/state/{name}"
