"""Split a corpus into shards that preserve its source distribution, using proportional stratified interleaving."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from leeway.functions.draws import Draw
from leeway.llm.rows import ShieldedTable, staged
from leeway.operators.ordering import RANGE_ID_COL, get_num_ranges, add_running_totals
from leeway.spec import SEED


def assign_shards(docs: DataFrame, num_shards: int, seed: int = SEED) -> DataFrame:
    """Add a ``shard`` and a zero-based ``slot`` within it to rows with ``doc_id``, ``text`` and ``source``.

    Each source is randomly ordered, and the k-th of its n rows gets the fractional rank (k - 1/2) / n. Sorting by that
    rank interleaves the sources evenly, and the sorted rows are split into shards whose row counts differ by at most
    one. Any contiguous range of a shard follows the corpus's source distribution. Only keys are ranked; the texts are
    joined to their assignments once.

    The result is deterministic for the same rows and seed, regardless of partitioning or row order. A null source is
    treated as its own source, null ids and texts are ordered like any others, and duplicate rows each get a slot. Rank
    ties are broken by the random order. If there are fewer rows than shards, some shards are empty. Other columns pass
    through, unless an output column has the same name.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    shielded = ShieldedTable(docs, "doc_id", "text", "source")
    num_ranges = get_num_ranges(docs.sparkSession)
    random_value = Draw(["doc_id", "text"], seed, "sharding").uniform()
    sort_keys = staged(
        shielded.rows.select(
            shielded.key().alias("key"), "source", random_value.alias("lot")
        )
    )

    def add_running_counts(
        df: DataFrame, partition_cols: list[str], *sort_cols: str
    ) -> DataFrame:
        with_ranges = df.withColumns(
            {RANGE_ID_COL: (col(sort_cols[0]) * num_ranges).cast("int"), "rows": lit(1)}
        )
        return add_running_totals(
            with_ranges, partition_cols, [*sort_cols, "key"], ["rows"]
        )

    fractional_rank = (col("rows_upto") - 0.5) / col("rows_total")
    ranked = staged(
        add_running_counts(sort_keys, ["source"], "lot").select(
            "key", "lot", fractional_rank.alias("fraction")
        )
    )
    assignments = (
        add_running_counts(ranked, [], "fraction", "lot")
        .withColumn(
            "shard", expr(f"int((rows_upto - 1) * {num_shards} div rows_total)")
        )
        .withColumn(
            "slot",
            expr(
                f"rows_upto - 1 - (shard * rows_total + {num_shards - 1}) div {num_shards}"
            ),
        )
    )
    return shielded.restore(
        shielded.attach(assignments.select("key", "shard", "slot")), "shard", "slot"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``. Reading a shard's files in name order gives slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
