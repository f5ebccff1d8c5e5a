"""Pipeline that turns raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir). All stages except the last return documents with the same columns as the input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from leeway.llm.jaccard_join import drop_near_duplicates
from leeway.llm.quality_rules import apply_rules
from leeway.llm.queries import load, explode_pieces, standard_mix, standard_sequences
from leeway.llm.rows import ShieldedTable, staged
from leeway.llm.substring_dedup import remove_repeated_passages

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail a quality rule, including those with null or empty text."""
    shielded = _shield_extra_columns(docs)
    return shielded.restore(apply_rules(shielded.rows).filter("kept"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents that lose all their words."""
    shielded = _shield_extra_columns(docs)
    cleaned_df = remove_repeated_passages(shielded.rows).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return shielded.restore(_recompute_n_chars(cleaned_df))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target. Repeated documents keep their original ID."""
    shielded = _shield_extra_columns(docs)
    return shielded.restore(_recompute_n_chars(standard_mix(shielded.rows).documents()))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including repeats, and return each piece's token IDs with its sequence and offset."""
    return explode_pieces(standard_sequences(docs))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("tiered_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result in the shared directory."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


def _shield_extra_columns(docs: DataFrame) -> ShieldedTable:
    return ShieldedTable(
        docs, *[name for name in DOCUMENT_COLUMNS if name in docs.columns]
    )


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
