"""The model catalog: the table of models available for scoring."""

from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import batched
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size, unix_micros, when

from leeway.errors import MissingInputError, ModelError
from leeway.models.classifier import Classifier, StoredForest
from leeway.models.onnx import OnnxModel
from leeway.models.trained import TrainedModel
from leeway.session import collect_bounded, create_small_dataframe
from leeway.sources import schemas, storage
from leeway.sources.tables import require_path
from leeway.spec import FeatureSpec

# Models are sent to every task, so their number and size are bounded.
MAX_LOADED_MODELS = 64
MAX_STORED_NODES = 1_000_000
MAX_PROMOTIONS = 100_000


class Promotion(NamedTuple):
    """A model version that is active from ``since`` (Unix epoch microseconds) until the next promotion."""

    since: int
    version: str


class ModelCatalog:
    """The model catalog for one dataset. Every call re-reads the table, so new rows are visible immediately.

    A row stores a model as an MLlib pipeline directory (``artifact``), a forest (``nodes``) or an ``onnx_file``.
    The first available format in that order is loaded, unless ``onnx_only`` is set. ``successors`` is the path of a
    second table, which need not exist yet, where a deployment records its own promotions on top of a shared catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: FeatureSpec,
        successors: str | None = None,
        onnx_only: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.spec = spec
        self._successors = successors
        self._onnx_only = onnx_only

    def versions(self) -> list[str]:
        """Return all model versions, whether or not they were promoted."""
        versions = self._rows().select("model_version")
        return sorted(
            {
                version
                for (version,) in collect_bounded(versions, MAX_PROMOTIONS, "models")
            }
        )

    def promotions(self) -> list[Promotion]:
        """Return promotions in chronological order, breaking ties by ascending version."""
        promoted = (
            self._rows()
            .where("promoted_at IS NOT NULL")
            .select(unix_micros("promoted_at"), "model_version")
        )
        return sorted(
            Promotion(*row)
            for row in collect_bounded(promoted, MAX_PROMOTIONS, "promoted models")
        )

    def serving_version(self) -> str:
        if promotions := self.promotions():
            return promotions[-1].version
        raise MissingInputError(f"no promoted {self.spec.dataset} model in {self.path}")

    def load(self, version: str) -> Classifier:
        return self.load_many([version])[version]

    def load_many(self, versions: Sequence[str]) -> dict[str, Classifier]:
        models = self._load(col("model_version").isin(*versions))
        if missing := [version for version in versions if version not in models]:
            raise MissingInputError(
                f"no {self.spec.dataset} model {', '.join(missing)} in {self.path}"
            )
        return models

    def load_in_groups(self) -> Iterator[dict[str, Classifier]]:
        """Load all models in groups of at most ``MAX_LOADED_MODELS``, the per-task limit."""
        if versions := self.versions():
            return map(self.load_many, batched(versions, MAX_LOADED_MODELS))
        raise MissingInputError(f"no {self.spec.dataset} model in {self.path}")

    def onnx_file(self, version: str) -> bytes:
        row = (
            self._rows()
            .where(col("model_version") == version)
            .select("onnx_file")
            .first()
        )
        if row is None or row.onnx_file is None:
            raise MissingInputError(
                f"no ONNX file for {self.spec.dataset} model {version} in {self.path}"
            )
        return bytes(row.onnx_file)

    def promote(self, version: str, artifact: str, promoted_at: datetime) -> None:
        """Promote a saved pipeline to serve from ``promoted_at``. Promoting the same version again is a no-op."""
        promotion_df = create_small_dataframe(
            self.spark,
            [(version, self.spec.dataset, promoted_at, None, None, artifact)],
            schemas.STORED_MODELS,
        )
        storage.append_new(promotion_df, self.path, ["dataset", "model_version"])

    def _rows(self) -> DataFrame:
        require_path(self.spark, self.path, "model catalog")
        catalog_df = self.spark.read.schema(schemas.STORED_MODELS).parquet(self.path)
        if self._successors not in (None, self.path):
            successors_df = storage.read_or_empty(
                self.spark, self._successors, schemas.STORED_MODELS
            )
            catalog_df = catalog_df.unionByName(
                successors_df.join(
                    catalog_df, ["dataset", "model_version"], "left_anti"
                )
            )
        return catalog_df.where(col("dataset") == self.spec.dataset)

    def _load(self, predicate: Column) -> dict[str, Classifier]:
        nodes_col = when(size("nodes") <= MAX_STORED_NODES, col("nodes"))
        format_cols = (
            [lit(None), lit(None)] if self._onnx_only else [nodes_col, "artifact"]
        )
        models_df = (
            self._rows()
            .where(predicate)
            .select("model_version", *format_cols, "onnx_file")
        )
        models = {}
        for version, nodes, artifact, onnx_file in collect_bounded(
            models_df, MAX_LOADED_MODELS, "models at once"
        ):
            if artifact:
                models[version] = TrainedModel.load(self.spark, self.spec, artifact)
            elif nodes:
                models[version] = StoredForest.from_nodes(
                    self.spec, pd.DataFrame(nodes, columns=nodes[0].__fields__)
                )
            elif onnx_file:
                models[version] = OnnxModel(self.spec, bytes(onnx_file))
            else:
                alternatives = (
                    ""
                    if self._onnx_only
                    else f", an artifact or between 1 and {MAX_STORED_NODES} nodes"
                )
                raise ModelError(f"model {version} needs an ONNX file{alternatives}")
        return dict(sorted(models.items()))
