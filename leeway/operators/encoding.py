"""DataFrame-based standardisation and one-hot encoding that scales to vocabularies of any size."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, lit, when

from leeway.functions.columns import zero_if_negligible, number
from leeway.operators.joins import lookup_join
from leeway.operators.ordering import Ranking
from leeway.operators.profiling import compute_numeric_summary
from leeway.operators.reshape import unpivot_categorical
from leeway.spec import FeatureSpec


@dataclass(frozen=True)
class Encoding:
    """A fitted encoding: each numeric feature's mean and standard deviation, and each category's one-hot slot.

    Slots are zero-based indices across all categorical features, sorted by feature, then category in code point order.
    """

    spec: FeatureSpec
    scales: Mapping[str, tuple[float | None, float]]
    slots: DataFrame
    slot_count: int

    @classmethod
    def fit(cls, train: DataFrame, spec: FeatureSpec) -> "Encoding":
        scales = {
            row.feature: (row.mean, row.std or 1.0)
            for row in compute_numeric_summary(train, spec.numeric).collect()
        }
        categories_df = unpivot_categorical(train, spec.categorical).distinct()
        ranking = Ranking.sorted_by(categories_df, ["feature_no", "category"])
        slots_df = ranking.numbered("slot").withColumn(
            "slot", (col("slot") - 1).cast("int")
        )
        return cls(spec, scales, slots_df, ranking.size())

    def apply(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the standardised numeric features, ``slot_count`` and ascending ``hot_slots`` per distinct ``keys``.

        Missing numeric values stay null, and unseen categories are omitted from ``hot_slots``.
        """
        scaled_cols = [
            zero_if_negligible((number(name) - mean) / std).alias(name)
            for name, (mean, std) in self.scales.items()
        ]
        unpivoted_df = unpivot_categorical(
            df.select(*keys, *scaled_cols, *self.spec.categorical),
            self.spec.categorical,
            ["*"],
        )
        indexed_df = lookup_join(
            unpivoted_df,
            self.slots,
            ["feature_no", "category"],
            spread_by=keys,
            how="left",
        )
        slot_exprs = [
            F.max(when(col("feature_no") == i, col("slot")))
            for i in range(len(self.spec.categorical))
        ]
        return indexed_df.groupBy(*keys).agg(
            *[F.max(name).alias(name) for name in self.spec.numeric],
            lit(self.slot_count).alias("slot_count"),
            array_compact(array(*slot_exprs)).alias("hot_slots"),
        )
