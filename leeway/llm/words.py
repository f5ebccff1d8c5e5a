"""Word tokenization on ASCII whitespace, as Spark column expressions and as array operations within a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    lit,
    regexp_replace,
    split,
    trim,
)

WHITESPACE = r"[\x20\x09-\x0D]"
NON_WHITESPACE = r"[^\x20\x09-\x0D]"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_VECTORIZED_WORD_LENGTH = 48


def split_words(text: Column) -> Column:
    """Split text into an ordered array of words. Null text gives an empty array."""
    return array_remove(split_on_whitespace(text), "")


def split_on_whitespace(text: Column) -> Column:
    """Split text at every whitespace character. Converting to spaces first lets the split skip regex matching."""
    return split(regexp_replace(coalesce(text, lit("")), r"[\x09-\x0D]", " "), " ")


def leading_words(text: Column, num_words: Column) -> Column:
    """Truncate text to its first ``num_words`` words, preserving the original whitespace."""
    return array_join(
        F.slice(
            split(text, f"(?<={NON_WHITESPACE})(?={WHITESPACE})"),
            1,
            num_words.cast("int"),
        ),
        "",
    )


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim the result."""
    return trim(
        regexp_replace(coalesce(text, lit("")), rf"{WHITESPACE}{{2,}}|[\x09-\x0D]", " ")
    )


class WordOffsets:
    """Byte offsets of the words in a batch of texts that share one buffer. Word indices are global across the batch."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        texts = (
            pa.chunked_array(texts)
            .cast(pa.large_binary())
            .combine_chunks()
            .fill_null(b"")
        )
        # Pad each text with eight spaces so that no word spans two texts and eight-byte reads stay in bounds.
        padded = pc.binary_join_element_wise(
            texts, *[pa.scalar(part, texts.type) for part in (b" " * 8, b"")]
        )
        self.offsets = np.concatenate(
            [[0], np.cumsum(pc.binary_length(padded).to_numpy())]
        )
        self.data = np.frombuffer(
            padded.buffers()[2] or b"", np.uint8, self.offsets[-1]
        )
        is_space = (self.data == 32) | (self.data - np.uint8(9) < 5)
        self._edges = np.flatnonzero(np.diff(is_space, prepend=True))
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    def spelled(self) -> pa.Array:
        """Return the bytes of each word as an Arrow array."""
        if not len(self):
            return pa.array([], pa.large_binary())
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges) - 1, buffers
        )
        return words_and_separators.take(np.arange(0, len(self._edges), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        uint64_view = np.ndarray(
            max(len(self.data) - 7, 0), "<u8", self.data, strides=1
        )
        masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
        lengths = self.ends - self.starts
        hashes = splitmix64(
            (uint64_view[self.starts] & masks[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * _HASH_MULTIPLIER
        )
        pending_idx = np.flatnonzero(lengths > 8)
        for offset in range(8, _MAX_VECTORIZED_WORD_LENGTH, 8):
            remaining = lengths[pending_idx] - offset
            hashes[pending_idx] = splitmix64(
                hashes[pending_idx]
                ^ uint64_view[self.starts[pending_idx] + offset]
                & masks[np.minimum(remaining, 8)]
            )
            pending_idx = pending_idx[remaining > 8]
        for word_idx in pending_idx:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def windows(
        self, window_size: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and hash of each sliding window of ``window_size`` words in a text.

        With ``keep_short``, a text with fewer words produces a single window containing all of them.
        """
        window_counts = np.maximum(
            self.counts - window_size + 1, np.minimum(self.counts, int(keep_short))
        )
        rows = np.arange(len(window_counts))
        padded_hashes = np.zeros(len(self) + window_size * (len(rows) + 1), np.uint64)
        padded_hashes[
            concat_ranges(self.first[:-1] + window_size * rows, self.counts)
        ] = self.hashes()
        rolling_hashes = padded_hashes[:-window_size].copy()
        for step in range(1, window_size):
            rolling_hashes *= _HASH_MULTIPLIER
            rolling_hashes += padded_hashes[step : step - window_size]
        text_idx = np.repeat(rows, window_counts)
        word_idx = concat_ranges(self.first[:-1], window_counts)
        return (
            text_idx,
            word_idx,
            splitmix64(rolling_hashes[word_idx + window_size * text_idx]),
        )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on every input bit."""
    values = values ^ values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode values in order of first occurrence. Return the codes and the first index of each code."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return codes, run_starts(np.maximum.accumulate(codes))


def sort_by_doc_id(block: pa.Table) -> pa.Table:
    """Sort a block by ``doc_id`` and ``text`` so that row order is deterministic across tasks. Null ids sort last."""
    return block.sort_by(
        [("doc_id", "ascending"), ("text", "ascending")]
    ).combine_chunks()


def drop_null_ids(block: pa.Table) -> pa.Table:
    """Drop rows with a null ``doc_id``. The block must already be sorted by id with nulls last."""
    return block.slice(0, len(block) - block["doc_id"].null_count)


def iter_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = 4 << 20
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with roughly ``slice_bytes`` of ``text`` each.

    This limits memory usage, since per-word arrays are several times larger than the text itself.
    """
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = run_starts(np.cumsum(sizes, dtype=np.int64) // slice_bytes)
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)
