"""Mix sources to target weights with a low-discrepancy schedule, using only DataFrame operations.

Each source is shuffled, concatenated, and split into blocks with a fixed word count. The mixture is a sequence of
slots, one per block. Slot i maps to the point i/φ modulo 1, and the unit interval is divided among the sources in
proportion to their targets. The k-th slot whose point falls in a source's interval gets that source's k-th block.
Golden-ratio points are spread as evenly as possible, so every contiguous range of slots approximates the target
proportions, which random sampling would match only in expectation.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    least,
    lit,
    monotonically_increasing_id,
    size,
    try_divide,
    when,
)

from leeway.functions.draws import Draw
from leeway.llm.rows import ShieldedTable, select_columns, staged
from leeway.llm.words import leading_words, split_words
from leeway.operators.joins import null_safe_join, lookup_join
from leeway.operators.ordering import (
    RANGE_ID_COL,
    get_num_ranges,
    add_row_numbers,
    add_running_totals,
    assign_ranges_by_sort_key,
)
from leeway.spec import SEED


def round_robin_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return (``source``, ``weight``), assigning weights round-robin to sources in code point order, nulls last."""
    sort_cols = ["is_unnamed", "source"]
    sources = (
        select_columns(docs, "source")
        .distinct()
        .withColumn("is_unnamed", col("source").isNull())
    )
    ranked = add_row_numbers(
        assign_ranges_by_sort_key(sources, sort_cols), [], sort_cols, "rank"
    )
    weights = lit([float(weight) for weight in weight_cycle])
    return ranked.select(
        "source",
        get(weights, ((col("rank") - 1) % len(weight_cycle)).cast("int")).alias(
            "weight"
        ),
    )


class SourceMixture:
    """A weighted mixture of rows with ``doc_id``, ``text`` and ``source``, measured in words.

    A total of ``budget`` times the corpus word count is allocated according to ``weights``, a table of (``source``,
    ``weight``). Each source is capped at ``max_epochs`` passes, and any shortfall is redistributed by weight. A source
    contributes its target rounded to a whole word, so its last document may be truncated.

    A null source is treated as its own source. Sources without a positive weight and texts that are null or have no
    words contribute nothing. Null ids are shuffled like any others, and duplicate rows are counted separately. Long
    texts span multiple blocks, and empty input produces empty results. The mixture is deterministic for the same rows
    and seed, regardless of partitioning or row order.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        budget: float = 1.0,
        max_epochs: int = 2,
        block_words: int = 2048,
        seed: int = SEED,
    ):
        if budget < 0 or max_epochs < 1 or block_words < 1:
            raise ValueError(
                "the budget must not be negative, and epochs and block size must be positive"
            )
        self._docs = ShieldedTable(docs, "doc_id", "text", "source")
        self._block_words, self._seed = block_words, seed
        sizes = staged(
            self._docs.rows.select(
                self._docs.key().alias("key"),
                monotonically_increasing_id().alias("row"),
                "source",
                size(split_words(col("text"))).cast("long").alias("size"),
            )
        )
        self._sources = staged(
            _compute_quotas(
                sizes,
                select_columns(weights, "source", "weight"),
                budget,
                max_epochs,
                block_words,
            )
        )
        self._sizes = lookup_join(sizes, self._sources, ["source"], ["row"])

    def schedule(self) -> DataFrame:
        """Return one row per piece: ``length`` words from ``start`` in a document, placed at ``offset`` in ``slot``."""
        return self._pieces().select(
            "slot", "offset", "source", "key.doc_id", "epoch", "start", "length"
        )

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, its source's size and ``target``, and the number of words ``taken``."""
        usage_by_row = (
            self._pieces()
            .groupBy("row")
            .agg(F.sum("length").alias("taken"), F.min("slot").alias("first_slot"))
        )
        joined = self._sizes.join(usage_by_row, "row", "left").fillna({"taken": 0})
        return joined.select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "first_slot",
        )

    def documents(self) -> DataFrame:
        """Return one row each time an input row is sampled, with the sampled text, ``epoch`` and starting ``slot``.

        Other columns pass through, unless an output column has the same name.
        """
        samples = self._pieces().groupBy("key", "row", "epoch", "size")
        samples = samples.agg(
            F.sum("length").alias("taken"), F.min("slot").alias("slot")
        )
        text, words_taken = col("text"), col("taken")
        text = when(
            words_taken < col("size"), leading_words(text, words_taken)
        ).otherwise(text)
        return self._docs.restore(
            self._docs.attach(samples).withColumn("text", text), "epoch", "slot"
        )

    def _pieces(self) -> DataFrame:
        block_words = self._block_words
        samples = (
            self._sizes.filter("size > 0 AND quota > 0")
            .withColumn(
                "epoch", explode(expr("sequence(0, int((quota - 1) div source_size))"))
            )
            .withColumn(
                "lot",
                Draw(["key.doc_id", "size", "epoch"], self._seed, "mixing").uniform(),
            )
            .withColumn(
                RANGE_ID_COL,
                (col("lot") * get_num_ranges(self._sizes.sparkSession)).cast("int"),
            )
        )
        spans = (
            add_running_totals(
                samples, ["source", "epoch"], ["lot", "key", "row"], ["size"]
            )
            .withColumn("begin", expr("epoch * source_size + size_upto - size"))
            .withColumn("finish", expr("least(begin + size, quota)"))
            .filter("begin < finish")
        )
        pieces = (
            spans.withColumn(
                "rank",
                explode(
                    expr(
                        f"sequence(begin div {block_words}, (finish - 1) div {block_words})"
                    )
                ),
            )
            .withColumn("position", expr(f"greatest(begin, rank * {block_words})"))
            .selectExpr(
                *["key", "row", "source", "size", "epoch"],
                "first_block + rank AS block",
                f"position % {block_words} AS offset",
                "position - begin AS start",
                f"least(finish, (rank + 1) * {block_words}) - position AS length",
            )
        )
        return pieces.join(_assign_slots(self._sources), "block")


def _compute_quotas(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float,
    max_epochs: int,
    block_words: int,
) -> DataFrame:
    """Compute each source's ``target``, whole-word ``quota``, number of ``blocks`` and ``first_block`` index."""
    weights = weights.filter((col("weight") > 0) & (col("weight") < math.inf))
    weights = weights.groupBy("source").agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    sources = (
        null_safe_join(
            sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
            weights,
            ["source"],
            "left",
        )
        .fillna({"weight": 0.0})
        .withColumn(
            "supply",
            when(col("weight") > 0, col("source_size") * max_epochs).otherwise(0),
        )
        .withColumn("exhausted_at", try_divide("supply", "weight"))
    )
    sort_cols = ["exhausted_at", "source"]
    sources = assign_ranges_by_sort_key(sources, sort_cols)
    # Each candidate rate assumes earlier sources are exhausted and the rest split the remainder. The max is the true rate.
    remaining_budget = (
        budget * col("source_size_total") - col("supply_upto") + col("supply")
    )
    candidate_rates = try_divide(
        remaining_budget, col("weight_total") - col("weight_upto") + col("weight")
    )
    rate = (
        add_running_totals(sources, [], sort_cols, ["source_size", "supply", "weight"])
        .agg(F.max(candidate_rates))
        .first()[0]
        or 0.0
    )
    sources = (
        sources.withColumn(
            "target", least(col("supply").cast("double"), rate * col("weight"))
        )
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("blocks", expr(f"(quota + {block_words - 1}) div {block_words}"))
    )
    return add_running_totals(sources, [], sort_cols, ["blocks"]).selectExpr(
        "source",
        "source_size",
        "target",
        "quota",
        "blocks",
        "blocks_upto - blocks AS first_block",
    )


def _assign_slots(sources: DataFrame) -> DataFrame:
    """Return (``slot``, ``block``). Equal-width bins turn the point-to-source range join into a balanced equi-join."""
    spark = sources.sparkSession
    sources = sources.filter("blocks > 0")
    num_blocks, num_sources = sources.agg(
        coalesce(F.sum("blocks"), lit(1)), count("*")
    ).first()
    bin_size = -(-num_blocks // max(num_sources, get_num_ranges(spark)))
    range_size = -(-num_blocks // get_num_ranges(spark))
    points = spark.range(num_blocks).selectExpr(
        "id AS slot",
        f"bigint(CAST(id AS decimal(19)) * {golden_ratio_stride(num_blocks)} % {num_blocks}) AS point",
    )
    bins_expr = f"sequence(first_block div {bin_size}, (first_block + blocks - 1) div {bin_size})"
    source_bins = sources.selectExpr(
        "first_block", "blocks", f"explode({bins_expr}) AS cell"
    )
    slots = (
        points.withColumn("cell", expr(f"point div {bin_size}"))
        .join(source_bins, "cell")
        .filter("point >= first_block AND point < first_block + blocks")
        .selectExpr(
            "slot", "first_block", f"int(slot div {range_size}) AS {RANGE_ID_COL}"
        )
    )
    return add_row_numbers(slots, ["first_block"], ["slot"], "rank").selectExpr(
        "slot", "first_block + rank - 1 AS block"
    )


def golden_ratio_stride(num_points: int) -> int:
    """Return an integer near ``num_points``/φ that is coprime with ``num_points``.

    Its multiples cover every residue modulo ``num_points``, so each source gets exactly as many slots as it has blocks.
    The candidate whose continued fraction is closest to φ's (all ones) is chosen, because its multiples are spread
    most evenly.
    """

    def sum_partial_quotients(stride: int) -> int:
        total, dividend = 0, num_points
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal = round(num_points * (math.sqrt(5) - 1) / 2)
    candidates = sorted(
        range(max(1, ideal - 64), min(num_points, ideal + 64) + 1),
        key=lambda stride: abs(stride - ideal),
    )
    return min(
        (stride for stride in candidates if math.gcd(stride, num_points) == 1),
        key=sum_partial_quotients,
    )
