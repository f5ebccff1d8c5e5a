"""Exact Jaccard similarity self-join of documents on their word shingles, using a signature tree.

A bitmap over millions of unrelated documents saturates and prunes nothing, so documents are first grouped to place
candidate matches next to each other in the tree. The grouping uses prefix filtering: with shingles ranked by
corpus-wide document frequency, two similar documents must share one of their rarest shingles. A shingle's *group* is
the smallest id of any document that contains it. Each document is added to the tree under the groups of its rarest
shingles; if all of those are unique to it, it has no match. The tree then finds the matching pairs (links).
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, struct

from leeway.llm.links import deduplicate_by_digest, with_components
from leeway.llm.parcels import (
    PAYLOAD_SCHEMA,
    decode_payloads,
    make_records,
    encode_payloads,
)
from leeway.llm.rows import (
    ShieldedTable,
    block_count,
    select_columns,
    staged,
    estimate_text_bytes,
    assign_blocks,
)
from leeway.llm.signature_tree import TILE_SETS, find_links
from leeway.llm.words import (
    WordOffsets,
    factorize,
    drop_null_ids,
    sort_by_doc_id,
    run_starts,
)

BLOCK_BYTES = 4 << 20

# A shingle's document frequency (per block or corpus-wide) and the smallest id of any document that contains it.
_SHINGLE_COUNT_DTYPE = np.dtype(
    [("first", "<i8"), ("fingerprint", "<u8"), ("count", "<u4"), ("block", "<u4")]
)
_TOKEN_SET_SCHEMA = "id long, content long, size long, digest binary, tokens array<long>, groups array<long>"


def cluster_by_jaccard(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold_pct: int = 80,
    block_bytes: int = BLOCK_BYTES,
    tile_sets: int = TILE_SETS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each (``doc_id``, ``text``) row.

    Each document is ASCII-lowercased and represented as a set of shingles of ``shingle_words`` words; a shorter text
    forms a single shingle. Two rows are linked if their Jaccard similarity is at least ``threshold_pct`` percent
    (inclusive). ``component_id`` is the smallest id in the connected component. Shingles are compared by 64-bit hashes.

    Rows whose text is null or has no words are never linked. Rows with a null id are not linked either and get a null
    component. Duplicate rows are treated like any other exact match and each gets an output row. Texts are never
    truncated, empty input gives empty output, and other columns are ignored. ``block_bytes`` and ``tile_sets`` only
    affect task size.
    """
    texts = ShieldedTable(select_columns(docs, "doc_id", "text"), "doc_id", "text")
    clusters = _compute_clusters(
        texts, shingle_words, threshold_pct, block_bytes, tile_sets
    )
    return clusters.select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        "component_id",
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold_pct: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, with all its columns.

    Rows with a null id are retained, and duplicate rows are kept once.
    """
    shielded = ShieldedTable(docs, "doc_id", "text")
    representatives = _compute_clusters(
        shielded, shingle_words, threshold_pct, BLOCK_BYTES, TILE_SETS
    ).where("id <=> component_id")
    keys = representatives.select(
        struct(col("id").alias("doc_id"), "content").alias("key")
    ).distinct()
    return shielded.restore(shielded.attach(keys))


def _compute_clusters(
    docs: ShieldedTable,
    shingle_words: int,
    threshold_pct: int,
    block_bytes: int,
    tile_sets: int,
) -> DataFrame:
    if shingle_words < 1 or not 0 < threshold_pct <= 100:
        raise ValueError(
            "a shingle needs at least one word, and the similarity must be from 1 to 100 percent"
        )
    texts = docs.rows.select("doc_id", "text", docs.key()["content"].alias("content"))
    token_sets = staged(
        _build_token_sets(texts, shingle_words, threshold_pct, block_bytes)
    )
    distinct_sets = staged(
        deduplicate_by_digest(token_sets, ["size", "tokens", "groups"])
    )
    group_members = (
        distinct_sets.select("*", posexplode("groups").alias("place", "group"))
        .withColumn("earlier_groups", F.slice("groups", 1, col("place")))
        .drop("groups", "place", "salts")
    )
    return with_components(
        token_sets.drop("tokens", "groups"),
        distinct_sets,
        find_links(group_members, threshold_pct, tile_sets),
    )


def _build_token_sets(
    texts: DataFrame, shingle_words: int, threshold_pct: int, block_bytes: int
) -> DataFrame:
    """Return each document's shingle count and, for match candidates, its digest, shared shingles and groups."""
    num_blocks = block_count(
        texts.sparkSession, estimate_text_bytes(texts), block_bytes
    )

    def count_block_shingles(block: pa.Table) -> pa.Table:
        docs = drop_null_ids(sort_by_doc_id(block))
        row_indices, tokens = _hash_shingles(docs, shingle_words)
        fingerprints = _fingerprints(tokens, num_blocks)
        codes, first_indices = factorize(fingerprints)
        shingle_counts = make_records(
            _SHINGLE_COUNT_DTYPE,
            first=docs["doc_id"].to_numpy()[row_indices[first_indices]],
            fingerprint=fingerprints[first_indices],
            count=np.bincount(codes),
            block=block["block"][0].as_py(),
        )
        return encode_payloads(
            shingle_counts, fingerprints[first_indices] >> np.uint64(32)
        )

    def build_sets(block: pa.Table, count_payloads: pa.Table) -> pa.Table:
        return _build_block_sets(
            sort_by_doc_id(block),
            decode_payloads(count_payloads, _SHINGLE_COUNT_DTYPE),
            shingle_words,
            threshold_pct,
            num_blocks,
        )

    by_block = assign_blocks(texts, num_blocks).groupBy("block")
    shared_counts = (
        by_block.applyInArrow(count_block_shingles, PAYLOAD_SCHEMA)
        .groupBy("target")
        .applyInArrow(_count_document_frequencies, PAYLOAD_SCHEMA)
    )
    return by_block.cogroup(shared_counts.groupBy("target")).applyInArrow(
        build_sets, _TOKEN_SET_SCHEMA
    )


def _hash_shingles(docs: pa.Table, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and hashes of each document's distinct shingles, sorted by row and then by hash."""
    row_indices, _, tokens = WordOffsets(pc.ascii_lower(docs["text"])).windows(
        shingle_words, keep_short=True
    )
    for doc_tokens in np.split(tokens, run_starts(row_indices)[1:]):
        doc_tokens.sort()
    distinct_indices = run_starts(row_indices, tokens)
    return row_indices[distinct_indices], tokens[distinct_indices]


def _fingerprints(tokens: np.ndarray, num_buckets: int) -> np.ndarray:
    """Pack each shingle's aggregation bucket into the high 32 bits and keep the low 32 bits of its hash.

    A collision can inflate a count but never causes a missed link.
    """
    shift = np.uint64(32)
    return (tokens >> shift) * np.uint64(
        num_buckets
    ) >> shift << shift | tokens & np.uint64(0xFFFFFFFF)


def _count_document_frequencies(parcels: pa.Table) -> pa.Table:
    """Sum the per-block counts and send each block the totals for its shingles that occur in multiple documents."""
    shingle_counts = decode_payloads(parcels, _SHINGLE_COUNT_DTYPE)
    codes, first_indices = factorize(shingle_counts["fingerprint"])
    doc_freqs = np.bincount(codes, shingle_counts["count"])[codes]
    shared_indices = np.flatnonzero(doc_freqs > 1)
    shingle_counts = shingle_counts.take(shared_indices)
    codes = codes[shared_indices]
    min_doc_ids = np.full(len(first_indices), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, shingle_counts["first"])
    shingle_counts["first"], shingle_counts["count"] = min_doc_ids[codes], np.minimum(
        doc_freqs[shared_indices], np.iinfo(np.uint32).max
    )
    return encode_payloads(shingle_counts, shingle_counts["block"])


def _build_block_sets(
    docs: pa.Table,
    shared_counts: np.ndarray,
    shingle_words: int,
    threshold_pct: int,
    num_buckets: int,
) -> pa.Table:
    row_indices, tokens = _hash_shingles(docs, shingle_words)
    count_indices = pd.Index(shared_counts["fingerprint"]).get_indexer(
        _fingerprints(tokens, num_buckets)
    )
    offsets = np.searchsorted(row_indices, np.arange(len(docs) + 1))
    sizes = np.diff(offsets)
    # Prefix filter: a match shares at least `min_overlap` shingles, so at least one of them remains after
    # dropping the `min_overlap - 1` most frequent.
    min_overlap = np.maximum(-(-threshold_pct * sizes // 100), 1)
    prefix_lengths = (
        np.bincount(row_indices[count_indices >= 0], minlength=len(docs))
        - min_overlap
        + 1
    )
    digests, shared_tokens, groups = ([None] * len(docs) for _ in range(3))
    for row in np.flatnonzero(prefix_lengths[: len(drop_null_ids(docs))] > 0):
        doc_slice = slice(offsets[row], offsets[row + 1])
        is_shared = count_indices[doc_slice] >= 0
        shingle_counts = shared_counts.take(count_indices[doc_slice][is_shared])
        digests[row] = xxhash.xxh3_128_digest(tokens[doc_slice])
        shared_tokens[row] = tokens[doc_slice][is_shared].view(np.int64)
        groups[row] = np.unique(
            shingle_counts["first"][
                np.lexsort((shingle_counts["first"], shingle_counts["count"]))[
                    : prefix_lengths[row]
                ]
            ]
        )
    return pa.table(
        {
            "id": docs["doc_id"],
            "content": docs["content"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "tokens": pa.array(shared_tokens, pa.list_(pa.int64())),
            "groups": pa.array(groups, pa.list_(pa.int64())),
        }
    )
