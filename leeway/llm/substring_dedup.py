"""Cross-document substring deduplication using relative Lempel-Ziv parsing.

The corpus is partitioned into blocks and serves as its own reference. Parsing every document against every block would
be quadratic, and almost none of those parses would produce a long factor. Instead, an inverted index of window hashes
identifies candidate passages and the blocks they may match. Each passage is shuffled to its reference block and
factorized against the actual words. Sufficiently long factors are shuffled back to the document as spans to remove.

The index maps each document containing a window to the previous such document rather than the first. This avoids skew:
however common a passage is, a block receives no more lookups for it than it has occurrences of it.
"""

from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from leeway.llm.lempel_ziv import ReferenceIndex
from leeway.llm.parcels import (
    PAYLOAD_SCHEMA,
    decode_payloads,
    make_records,
    encode_payloads,
)
from leeway.llm.rows import (
    ShieldedTable,
    block_count,
    estimate_text_bytes,
    assign_blocks,
)
from leeway.llm.words import (
    WordOffsets,
    factorize,
    drop_null_ids,
    sort_by_doc_id,
    run_starts,
)

BLOCK_BYTES = 4 << 20

# Inverted index posting: a window hash, a document that contains it, and that document's block.
_POSTING_DTYPE = np.dtype([("doc_id", "<i8"), ("window", "<u8"), ("block", "<i4")])
_PASSAGE_SCHEMA = "reference_block long, reference_id long, home long, doc_id long, start long, words binary"
_FACTOR_SCHEMA = "home long, start long, stop long"
_OUTPUT_SCHEMA = (
    "n_words long, n_removed long, spans array<struct<start: long, length: long>>"
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove passages of at least ``min_words`` words from ``text`` if they also occur under a smaller ``doc_id``.

    Returns every row, adding ``n_words`` (the original count), ``n_removed`` and the removed ``spans`` as word offsets.
    Duplicates are detected on the original input. Repeats within a document and whitespace in retained text are kept.

    Null text stays null and has zero words. Rows with the same id are not deduplicated against each other, and rows
    with a null id are neither modified nor used as references. Text is never truncated, and empty input produces empty
    output. Other columns pass through unless their names collide with an output column. ``block_bytes`` only affects
    task size.
    """
    if min_words < 1:
        raise ValueError("a passage needs at least one word")
    shielded = ShieldedTable(docs, "doc_id", "text")
    num_blocks = block_count(
        docs.sparkSession, estimate_text_bytes(shielded.rows), block_bytes
    )

    def build_postings(block: pa.Table) -> pa.Table:
        _, _, postings = _hash_windows(block, min_words)
        first_postings = postings.take(factorize(postings["window"])[1])
        return encode_payloads(
            first_postings,
            (first_postings["window"] >> np.uint64(32)) * np.uint64(num_blocks)
            >> np.uint64(32),
        )

    def extract_passages(block: pa.Table, prev_postings: pa.Table) -> pa.Table:
        return _find_candidate_passages(
            block, decode_payloads(prev_postings, _POSTING_DTYPE), min_words
        )

    def parse_passages(block: pa.Table, passages: pa.Table) -> pa.Table:
        return _factorize_passages(block, passages, min_words)

    # All four steps reuse the same shuffle of the text data.
    blocks = assign_blocks(shielded.rows, num_blocks)
    by_block = blocks.groupBy("block")
    prev_postings = (
        by_block.applyInArrow(build_postings, PAYLOAD_SCHEMA)
        .groupBy("target")
        .applyInArrow(_find_previous_occurrences, PAYLOAD_SCHEMA)
    )
    passages = by_block.cogroup(prev_postings.groupBy("target")).applyInArrow(
        extract_passages, _PASSAGE_SCHEMA
    )
    factors = by_block.cogroup(passages.groupBy("reference_block")).applyInArrow(
        parse_passages, _FACTOR_SCHEMA
    )
    schema = StructType(
        blocks.schema.fields + StructType.fromDDL(_OUTPUT_SCHEMA).fields
    )
    deduplicated = by_block.cogroup(factors.groupBy("home")).applyInArrow(
        _remove_spans, schema
    )
    return shielded.restore(deduplicated, "n_words", "n_removed", "spans")


def _hash_windows(
    block: pa.Table, window_size: int
) -> tuple[WordOffsets, np.ndarray, np.ndarray]:
    docs = drop_null_ids(sort_by_doc_id(block))
    words = WordOffsets(docs["text"])
    rows, starts, hashes = words.windows(window_size)
    postings = make_records(
        _POSTING_DTYPE,
        doc_id=docs["doc_id"].to_numpy()[rows],
        window=hashes,
        block=block["block"][0].as_py(),
    )
    return words, starts, postings


def _find_previous_occurrences(parcels: pa.Table) -> pa.Table:
    """For each posting in an index bucket, send its block the nearest earlier document's posting for that window."""
    postings = decode_payloads(parcels, _POSTING_DTYPE)
    codes, _ = factorize(postings["window"])
    duplicate_idx = np.flatnonzero(np.bincount(codes)[codes] > 1)
    postings = postings.take(
        duplicate_idx[
            np.lexsort((postings["doc_id"][duplicate_idx], codes[duplicate_idx]))
        ]
    )
    starts = run_starts(postings["window"], postings["doc_id"])
    prev_idx = np.repeat(starts, np.diff(starts, append=len(postings))) - 1
    has_prev = (prev_idx >= 0) & (postings["window"][prev_idx] == postings["window"])
    return encode_payloads(
        postings.take(prev_idx[has_prev]), postings["block"][has_prev]
    )


def _find_candidate_passages(
    block: pa.Table, prev_postings: np.ndarray, window_size: int
) -> pa.Table:
    """Return maximal runs of consecutive windows that reference the same earlier document, in any block."""
    words, starts, postings = _hash_windows(block, window_size)
    codes, first_idx = factorize(postings["window"])
    references = first_idx[codes]
    prev_idx = pd.Index(prev_postings["window"]).get_indexer(postings["window"])
    is_local = postings["doc_id"][references] < postings["doc_id"]
    matched_idx = np.flatnonzero(is_local | (prev_idx >= 0))
    references = np.concatenate([postings, prev_postings]).take(
        np.where(is_local, references, len(postings) + prev_idx)[matched_idx]
    )
    postings, starts = postings.take(matched_idx), starts[matched_idx]
    run_offsets = run_starts(
        starts - np.arange(len(starts)),
        postings["doc_id"],
        references["doc_id"],
        references["block"],
    )
    last_words = (
        starts[run_offsets] + np.diff(run_offsets, append=len(starts)) + window_size - 2
    )
    texts = [
        words.data[start:end].tobytes()
        for start, end in zip(words.starts[starts[run_offsets]], words.ends[last_words])
    ]
    return pa.table(
        {
            "reference_block": references["block"][run_offsets].astype(np.int64),
            "reference_id": references["doc_id"][run_offsets],
            "home": postings["block"][run_offsets].astype(np.int64),
            "doc_id": postings["doc_id"][run_offsets],
            "start": starts[run_offsets],
            "words": pa.array(texts, pa.binary()),
        }
    )


def _factorize_passages(
    block: pa.Table, passages: pa.Table, min_words: int
) -> pa.Table:
    """Index the referenced documents in a block and parse the candidate passages against them."""
    docs = sort_by_doc_id(
        block.select(["doc_id", "text"]).filter(
            pc.is_in(block["doc_id"], passages["reference_id"])
        )
    )
    reference_words = WordOffsets(docs["text"])
    query_words = WordOffsets(passages["words"])
    symbols = (
        pa.concat_arrays([query_words.spelled(), reference_words.spelled()])
        .dictionary_encode()
        .indices.to_numpy()
    )
    reference_index = ReferenceIndex(
        symbols[len(query_words) :], reference_words.counts, docs["doc_id"].to_numpy()
    )
    locations = zip(
        *passages.select(["home", "doc_id", "start"]).to_pydict().values(),
        query_words.first,
        query_words.first[1:]
    )
    factors = [
        (origin_block, offset + start, offset + stop)
        for origin_block, doc_id, offset, query_start, query_stop in locations
        for start, stop in reference_index.long_factors(
            symbols[query_start:query_stop], doc_id, min_words
        )
    ]
    return pa.table(
        list(np.array(factors, np.int64).reshape(-1, 3).T),
        names=["home", "start", "stop"],
    )


def _remove_spans(block: pa.Table, factors: pa.Table) -> pa.Table:
    docs = sort_by_doc_id(block)
    texts = docs["text"].chunk(0)
    words = WordOffsets(texts)
    start_counts, stop_counts = (
        np.bincount(factors[name].to_numpy(), minlength=len(words) + 1)
        for name in ("start", "stop")
    )
    removed_idx = np.flatnonzero(np.cumsum(start_counts - stop_counts))
    rows = np.searchsorted(words.first, removed_idx, "right") - 1
    run_offsets = run_starts(removed_idx - np.arange(len(removed_idx)), rows)
    runs = zip(
        rows[run_offsets].tolist(),
        removed_idx[run_offsets].tolist(),
        np.diff(run_offsets, append=len(removed_idx)).tolist(),
    )

    spans = [[] for _ in range(len(docs))]
    cleaned_texts = []
    for row, doc_runs in groupby(runs, itemgetter(0)):
        segments = []
        position = words.offsets[row]
        last_word = words.first[row + 1] - 1
        end = position + texts[row].as_buffer().size
        for _, start, length in doc_runs:
            spans[row].append((start - words.first[row], length))
            segments.append(words.data[position : words.starts[start]].tobytes())
            position = (
                words.starts[start + length] if start + length <= last_word else end
            )
        tail = words.data[position:end].tobytes()
        cleaned_texts.append(
            b"".join([*segments, tail]) if tail else b"".join(segments).rstrip()
        )

    n_removed = np.bincount(rows, minlength=len(docs))
    cleaned_texts = (
        pa.array(cleaned_texts, pa.binary()).view(pa.string()).cast(texts.type)
    )
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
    return (
        docs.set_column(
            docs.column_names.index("text"),
            "text",
            pc.replace_with_mask(texts, n_removed > 0, cleaned_texts),
        )
        .append_column("n_words", pa.array(words.counts))
        .append_column("n_removed", pa.array(n_removed))
        .append_column("spans", pa.array(spans, spans_type))
    )
