"""Queries that run each corpus operator with production settings on a folder of the standard tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    count_if,
    crc32,
    inline,
    length,
    lit,
    octet_length,
    sha2,
    substring,
    transform,
)

from leeway.llm.embedding_dedup import cluster_by_embedding
from leeway.llm.jaccard_join import cluster_by_jaccard
from leeway.llm.main_text import extract_main_text, fit_weights
from leeway.llm.mixing import SourceMixture, round_robin_weights
from leeway.llm.packing import pack_documents
from leeway.llm.perplexity_filter import filter_by_perplexity
from leeway.llm.quality_rules import BASE_RULES, apply_rules
from leeway.llm.sharding import assign_shards
from leeway.llm.substring_dedup import remove_repeated_passages
from leeway.llm.threads import format_conversations
from leeway.llm.tokens import read_tokenizer
from leeway.llm.words import normalize_whitespace
from leeway.operators.joins import lookup_join
from leeway.sources.tables import require_columns, require_path, table_path

SHARDS = 24
# Per-record overhead in a shard, excluding the text.
RECORD_HEADER_BYTES = 8

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1


def load(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """Read the given columns of a Parquet table, or all columns if none are given."""
    require_path(spark, path := table_path(folder, name))
    df = spark.read.parquet(path)
    return require_columns(df, columns, path) if columns else df


def standard_mix(docs: DataFrame) -> SourceMixture:
    """Build a mixture 1.5 times the corpus size, with round-robin source weights 5, 2 and 1 and at most two epochs."""
    return SourceMixture(
        docs, round_robin_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS
    )


def standard_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of up to 2,048 byte-level BPE tokens."""
    return pack_documents(docs, read_tokenizer(TOKENIZER_FILE), END_OF_DOCUMENT_ID)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with the piece's token ``ids`` and their checksum."""

    def add_ids_and_checksum(piece: Column) -> Column:
        token_ids = substring(
            "ids", (4 * piece.offset + 1).cast("int"), (4 * piece.length).cast("int")
        )
        return piece.withField("ids_crc32", crc32(token_ids)).withField(
            "ids", token_ids
        )

    pieces = sequences.select(
        "sequence_id",
        "tier",
        "step",
        "device",
        inline(transform("pieces", add_ids_and_checksum)),
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        "step",
        "device",
        "ids",
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents transitively, at a Jaccard threshold of 0.8 over five-word shingles."""
    return cluster_by_jaccard(load(spark, folder, "documents", "doc_id", "text"))


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the standard mixture samples from each document, along with its source's target."""
    return standard_mix(
        load(spark, folder, "documents", "doc_id", "text", "source")
    ).usage()


def stratified_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Build the manifest for 24 shards with equal row counts: each document's shard, slot, size and checksum."""
    sharded = assign_shards(
        load(spark, folder, "documents", "doc_id", "text", "source"), SHARDS
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, using weights fitted on pages with explicit article markup."""
    pages = load(spark, folder, "pages", "page_id", "url", "html")
    extracted = extract_main_text(pages, fit_weights(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and rule results; ``base_failed`` flags those that are too short or repetitive."""
    evaluated = apply_rules(load(spark, folder, "documents"))
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.name for rule in BASE_RULES])
    ).alias("base_failed")
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select("doc_id", *count_cols, base_failed, "kept", "failed_rules")


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Format all conversations as ChatML, in reply order and with quoted text removed."""
    return format_conversations(load(spark, folder, "conversations"))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word passages found in an earlier document; return word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(
        load(spark, folder, "documents", "doc_id", "text")
    )
    digest = sha2(normalize_whitespace(col("text")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate embeddings at a cosine similarity threshold of 0.9."""
    return cluster_by_embedding(
        load(spark, folder, "embeddings", "vec_id", "embedding")
    )


def tiered_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return explode_pieces(
        standard_sequences(load(spark, folder, "documents", "doc_id", "text"))
    ).drop("ids")


def perplexity_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's perplexity and ``kept`` flag, training on documents labeled good and never toxic."""
    docs = load(spark, folder, "documents", "doc_id", "text", "lang")
    is_trusted = (F.min("quality") == 1) & (count_if(col("toxic") == 1) == 0)
    labels = load(spark, folder, "labels", "doc_id", "quality", "toxic").filter(
        "doc_id IS NOT NULL"
    )
    trusted_ids = (
        labels.groupBy("doc_id")
        .agg(is_trusted.alias("is_good"))
        .filter("is_good")
        .select("doc_id")
    )
    return filter_by_perplexity(
        docs, lookup_join(docs, trusted_ids, ["doc_id"], ["doc_id"])
    )
