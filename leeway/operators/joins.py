"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
)

from leeway.session import materialize

NUM_SALT_BUCKETS = 16
BROADCAST_THRESHOLD_BYTES = 64 << 20


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a smaller table, salting with a hash of ``spread_by`` to distribute each key across tasks.

    Null keys match each other, as they do in ``groupBy``. Both sides are read directly from a shuffle, so adaptive
    query execution (AQE) can split any partitions that are still skewed.
    """
    salted_df = df.withColumn("_salt", pmod(F.hash(*spread_by), lit(NUM_SALT_BUCKETS)))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    return null_safe_join(salted_df, replicated_df, [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Join a DataFrame that is expensive to shuffle to a lookup table that grows with the data.

    The lookup table is materialised and its size estimated first. Uses a broadcast join if it fits within
    ``broadcast_bytes``, and a salted join otherwise.
    """
    lookup_df = materialize(lookup_df)
    size_bytes = (
        lookup_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    if size_bytes <= broadcast_bytes:
        return null_safe_join(df, broadcast(lookup_df), join_keys, how)
    return salted_join(df, lookup_df, join_keys, spread_by, how)


def null_safe_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join in which null join keys match each other."""
    aliases = {key: f"_right_{key}" for key in join_keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left_df.join(right_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
