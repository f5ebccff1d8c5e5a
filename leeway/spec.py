"""Feature specifications for monitored datasets, and drift detection thresholds."""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace

from leeway.errors import DescriptionError

SEED = 42
NULL_CATEGORY = "__null__"
UNKNOWN_VERSION = "unknown"


@dataclass(frozen=True)
class FeatureSpec:
    """Column definitions for a classifier's dataset. All dataset schemas in the package are derived from a spec.

    ``types`` maps each feature, in model order, to ``double``, ``int`` or ``string``; string features are categorical.
    ``key`` identifies a training row. ``label`` holds 0 or 1, unless ``positive_text`` sets the string value of the
    positive class. ``columns`` maps source names in files, tables and events to spec names, where they differ.
    """

    dataset: str
    types: Mapping[str, str]
    key: str = "row_id"
    label: str = "outcome"
    positive_text: str | None = None
    columns: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if not self.types or set(self.types.values()) - {"double", "int", "string"}:
            raise DescriptionError(
                f"{self.dataset} needs features of the types double, int or string"
            )
        if duplicates := [
            name for name, count in Counter(self.columns.values()).items() if count > 1
        ]:
            raise DescriptionError(
                f"several columns are mapped to {', '.join(duplicates)}"
            )

    def source_name(self, name: str) -> str:
        """Return the name of a spec column in the source data."""
        return next(
            (
                source_col
                for source_col, spec_col in self.columns.items()
                if spec_col == name
            ),
            name,
        )

    @property
    def features(self) -> list[str]:
        return list(self.types)

    @property
    def numeric(self) -> list[str]:
        return [name for name, dtype in self.types.items() if dtype != "string"]

    @property
    def categorical(self) -> list[str]:
        return [name for name, dtype in self.types.items() if dtype == "string"]


@dataclass(frozen=True)
class DriftPolicy:
    """Thresholds for drift detection and alerting.

    A feature drifts if its PSI reaches ``critical_psi`` and a significance test confirms it at ``alpha``.
    Samples with fewer than ``min_values`` values are not evaluated. An alert is raised after every
    ``sustained_batches`` consecutive batches with drift.
    """

    critical_psi: float = 0.25
    moderate_psi: float = 0.10
    alpha: float = 0.05
    min_values: int = 10
    sustained_batches: int = 3


DEFAULT_POLICY = DriftPolicy()

CARD = FeatureSpec(
    dataset="creditcard",
    types={**{f"v{i}": "double" for i in range(1, 29)}, "amount": "double"},
    key="txn_id",
    label="is_fraud",
)

BANK = FeatureSpec(
    dataset="bank_marketing",
    types={
        "age": "int",
        "job": "string",
        "marital": "string",
        "education": "string",
        "in_default": "string",
        "balance": "double",
        "housing": "string",
        "loan": "string",
        "contact": "string",
        "contact_day": "int",
        "contact_month": "string",
        "duration": "int",
        "campaign": "int",
        "pdays": "int",
        "previous": "int",
        "poutcome": "string",
    },
    key="contact_id",
    label="y",
    positive_text="yes",
)

SPECS = {spec.dataset: spec for spec in (CARD, BANK)}

# Default card features shown in reports, unless an attribution baseline overrides them.
KEY_CARD_FEATURES = ["v14", "v4", "v12", "v10", "v11"]


def build_feature_spec(config: Mapping) -> FeatureSpec:
    """Build a spec from a config mapping. For built-in datasets, omitted fields keep their built-in values."""
    if "dataset" not in config or set(config) - {
        spec_field.name for spec_field in fields(FeatureSpec)
    }:
        raise DescriptionError(
            "a description has a dataset, and may have types, key, label, positive_text and columns"
        )
    if builtin_spec := SPECS.get(config["dataset"]):
        return replace(builtin_spec, **config)
    return FeatureSpec(**{"types": {}, **config})
