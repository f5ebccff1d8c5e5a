"""Keep the documents with the lowest perplexity under a language model trained on trusted text."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, xxhash64

from leeway.llm.kneser_ney import fit_language_model, log_probabilities, perplexities
from leeway.llm.rows import select_columns, staged
from leeway.operators.joins import lookup_join
from leeway.operators.ordering import add_running_totals, assign_ranges_by_value


def filter_by_perplexity(
    docs: DataFrame, trusted_docs: DataFrame, keep_quantile: float = 0.9, folds: int = 2
) -> DataFrame:
    """Compute ``n_tokens``, ``perplexity``, ``threshold`` and ``kept`` for each (``doc_id``, ``text``, ``lang``) row.

    ``threshold`` is the exact ``keep_quantile`` of perplexity over all documents in the same language. Documents at or
    below it are kept, including all ties. ``trusted_docs`` often overlaps the corpus, and a model memorizes its
    training data. To avoid leakage, texts are hashed into ``folds``, and each fold is scored by a model trained on the
    trusted texts of the other folds. With one fold, a single model trained on all trusted text scores everything.

    A null language is treated as its own language. Rows with the same id are scored together as one document. Ids with
    no words and rows with a null id have a null perplexity and are not kept. Texts are never truncated, empty input
    produces an empty result, and other columns are ignored.
    """
    if folds < 1 or not 0 < keep_quantile <= 1:
        raise ValueError(
            "there must be a fold, and the quantile must be above 0 and at most 1"
        )
    docs, trusted_docs = select_columns(docs, "doc_id", "text", "lang"), select_columns(
        trusted_docs, "text"
    )
    fold_id = pmod(xxhash64("text"), lit(folds))
    models = (
        fit_language_model(trusted_docs.filter((fold_id != fold) | (folds == 1)))
        for fold in range(folds)
    )
    fold_log_probs = [
        log_probabilities(docs.filter(fold_id == fold), model)
        for fold, model in enumerate(models)
    ]
    doc_langs = docs.select("doc_id", "lang")
    scored = doc_langs.filter("doc_id IS NOT NULL").join(
        perplexities(reduce(DataFrame.union, fold_log_probs)), "doc_id", "left"
    )
    scored = staged(
        scored.unionByName(
            doc_langs.filter("doc_id IS NULL"), allowMissingColumns=True
        ).fillna({"n_tokens": 0})
    )
    with_threshold = lookup_join(
        scored, language_quantiles(scored, keep_quantile), ["lang"], ["doc_id"], "left"
    )
    return with_threshold.withColumn(
        "kept", coalesce(col("perplexity") <= col("threshold"), lit(False))
    )


def language_quantiles(scored: DataFrame, quantile: float) -> DataFrame:
    """Return, per ``lang``, the smallest perplexity whose cumulative fraction of documents reaches ``quantile``."""
    counts = (
        scored.filter("perplexity IS NOT NULL")
        .groupBy("lang", "perplexity")
        .agg(count("*").alias("docs"))
    )
    totals = add_running_totals(
        assign_ranges_by_value(counts, "perplexity", like=scored),
        ["lang"],
        ["perplexity"],
        ["docs"],
    )
    candidates = totals.filter(col("docs_upto") / col("docs_total") >= quantile)
    return candidates.groupBy("lang").agg(F.min("perplexity").alias("threshold"))
