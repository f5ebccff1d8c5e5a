"""Relative Lempel-Ziv parsing of word sequences against one reference block."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np

from leeway.llm.words import concat_ranges, run_starts

# Use big-endian symbols so that bytewise comparison matches numeric order.
_SYMBOL_DTYPE = np.dtype(">u4")


class ReferenceIndex:
    """A suffix array index over documents of word symbols, concatenated in id order."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, doc_ids: np.ndarray):
        self._doc_ids = doc_ids
        self._starts = np.concatenate([[0], np.cumsum(lengths + 1)])
        # End each document with a unique sentinel so that matches cannot cross document boundaries.
        text = np.iinfo(np.int32).max - np.arange(self._starts[-1])
        text[concat_ranges(self._starts[:-1], lengths)] = symbols
        self._text = text.astype(_SYMBOL_DTYPE)
        self._suffixes = suffix_array(text)

    def long_factors(
        self, symbols: np.ndarray, doc_id: int, min_length: int
    ) -> Iterator[tuple[int, int]]:
        """Yield (start, stop) for greedy factors of at least ``min_length`` found in documents before ``doc_id``.

        A standard parse resumes at the end of each factor, so it misses repeats that span that boundary. This parse
        resumes at the first window that crosses the boundary.
        """
        symbols = symbols.astype(_SYMBOL_DTYPE)
        limit = self._starts[np.searchsorted(self._doc_ids, doc_id)]
        start = 0
        while start + min_length <= len(symbols):
            if length := self._longest_match(symbols[start:], limit, min_length):
                yield start, start + length
                start += length - min_length
            start += 1

    def _longest_match(self, pattern: np.ndarray, limit: int, min_length: int) -> int:
        """Return the length of the pattern's longest prefix found before ``limit``, or 0 if below ``min_length``."""
        seed = pattern[:min_length].tobytes()
        key = self._prefix(min_length)
        lower_bound = bisect_left(self._suffixes, seed, key=key)
        suffixes = self._suffixes[
            lower_bound : bisect_right(self._suffixes, seed, lower_bound, key=key)
        ]
        suffixes = suffixes[suffixes < limit]
        if not len(suffixes):
            return 0
        # Grow the window only while it fully matches, so cost scales with the factor length, not the pattern length.
        window = length = min_length
        while length == window:
            window *= 16
            index = bisect_left(
                suffixes, pattern[:window].tobytes(), key=self._prefix(window)
            )
            length = max(
                self._common(pattern[:window], suffix)
                for suffix in suffixes[max(index - 1, 0) : index + 1]
            )
        return length

    def _prefix(self, length: int):
        return lambda suffix: self._text[suffix : suffix + length].tobytes()

    def _common(self, pattern: np.ndarray, suffix: int) -> int:
        text = self._text[suffix : suffix + len(pattern)]
        mismatches = text != pattern[: len(text)]
        return int(mismatches.argmax()) if mismatches.any() else len(text)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    suffixes = np.arange(len(text))
    rank = np.zeros(len(text), np.int64)
    tied = np.arange(len(text))
    keys = text
    prefix_length = 1
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = suffixes[tied][order]
        starts = run_starts(keys[order])
        sizes = np.diff(starts, append=len(tied))
        rank[suffixes[tied]] = np.repeat(tied[starts], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        keys = rank[suffixes[tied]] * len(text) + rank[suffixes[tied] + prefix_length]
        prefix_length *= 2
    return suffixes
