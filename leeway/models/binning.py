"""Compact feature encoding: a bin index per numeric feature and the active one-hot slot per categorical feature."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Both values match MLlib. The sample is only used to choose split points; every row is binned and counted.
BINS = 32
_SAMPLE_ROWS = 10_000


class Binning:
    """Bins vectors of numeric features followed by one-hot categorical features with cardinalities ``categories``.

    A numeric value's bin is the number of its feature's ``thresholds`` below it. An indicator's bin is its value.
    """

    def __init__(
        self, thresholds: Sequence[Sequence[float]], categories: Sequence[int]
    ):
        self.thresholds = thresholds
        self.categories = categories
        self.columns = len(thresholds) + len(categories)
        self._column_of = np.repeat(
            np.arange(self.columns), [1] * len(thresholds) + list(categories)
        )
        self.slots = len(self._column_of)
        self.dtype = np.min_scalar_type(self.slots)
        # Indexed from a slot's offset: the identity for numeric slots; for indicators, 1 at that slot and 0 elsewhere.
        self._table = np.concatenate(
            [np.arange(BINS), np.arange(2 * self.slots) == self.slots]
        ).astype(np.uint8)
        self._offset = np.where(
            self._column_of < len(thresholds),
            0,
            BINS + self.slots - np.arange(self.slots),
        )

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        num_rows: int,
        num_numeric: int,
        categories: Sequence[int],
        seed: int,
    ) -> "Binning":
        """Fit approximately equal-frequency bins to a DataFrame with one vector column and ``num_rows`` rows."""
        sample_df = df.sample(min(1.0, _SAMPLE_ROWS / num_rows), seed)
        values = sample_df.select(
            F.slice(vector_to_array(df.columns[0]), 1, num_numeric)
        ).toArrow()[0]
        matrix = (
            values.combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(values), num_numeric)
        )
        return cls([_split_points(column) for column in matrix.T], categories)

    def encode(self, vectors: pa.StructArray) -> np.ndarray:
        """Encode unwrapped dense or sparse vectors as a (rows, columns) matrix."""
        columns = self._columns(vectors)
        for column, thresholds in zip(columns, self.thresholds):
            # With so few thresholds, a linear scan is faster than binary search. NaN falls in the last bin.
            column[:] = len(thresholds) - (
                column <= np.reshape(thresholds, (-1, 1))
            ).sum(axis=0, dtype=np.uint8)
        return np.ascontiguousarray(columns.astype(self.dtype).T)

    def bins(
        self, columns: np.ndarray, slot: int, row_indices: np.ndarray
    ) -> np.ndarray:
        """Return one slot's bins for the given rows of a (columns, rows) matrix. Indicator bins are booleans."""
        values = take_unchecked(columns[self._column_of[slot]], row_indices)
        return values if slot < len(self.thresholds) else values == slot

    def bins_at(
        self, matrix: np.ndarray, row_offsets: np.ndarray, slots: np.ndarray
    ) -> np.ndarray:
        """Return the bin of one slot per row, given the row offsets into a flattened (rows, columns) matrix."""
        if not self.categories:
            return take_unchecked(matrix, row_offsets + slots)
        slots = slots.astype(np.intp)
        return take_unchecked(
            self._table,
            take_unchecked(self._offset, slots)
            + take_unchecked(
                matrix, row_offsets + take_unchecked(self._column_of, slots)
            ),
        )

    def reader(
        self, columns: np.ndarray, slot_by_node: np.ndarray
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a function that looks up each row's bin for its node's slot in a (columns, rows) matrix."""
        column_offsets = self._column_of.take(slot_by_node) * columns.shape[1]
        table_offsets = self._offset.take(slot_by_node) if self.categories else None

        def read_bins(row_indices: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            flat_indices = take_unchecked(column_offsets, nodes)
            flat_indices += row_indices
            values = take_unchecked(columns, flat_indices)
            return (
                take_unchecked(
                    self._table, take_unchecked(table_offsets, nodes) + values
                )
                if self.categories
                else values
            )

        return read_bins

    def threshold(self, slots: np.ndarray, split_bins: np.ndarray) -> np.ndarray:
        """Return the upper edge of the given bin for each slot."""
        bin_edges = np.full((self.slots, BINS), 0.5)
        for slot, thresholds in enumerate(self.thresholds):
            bin_edges[slot, : len(thresholds)] = thresholds
        return bin_edges[slots, split_bins]

    def _columns(self, vectors: pa.StructArray) -> np.ndarray:
        """Return the numeric values and active one-hot slots as a (columns, rows) matrix."""
        values, is_sparse = (
            vectors.field("values").flatten().to_numpy(),
            vectors.field("type").to_numpy() == 0,
        )
        if not (self.categories or is_sparse.any()):
            return values.reshape(len(vectors), self.columns).T.copy()
        lengths = vectors.field("values").value_lengths().to_numpy()
        row = np.repeat(np.arange(len(vectors)), lengths)
        slot = np.arange(len(row)) - (np.cumsum(lengths) - lengths)[row]
        slot[is_sparse[row]] = vectors.field("indices").flatten().to_numpy()
        row, slot, values = (array[values != 0] for array in (row, slot, values))
        columns = np.zeros((self.columns, len(vectors)))
        columns[self._column_of[slot], row] = np.where(
            slot < len(self.thresholds), values, slot
        )
        return columns


def take_unchecked(array: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the elements at indices known to be in bounds. ``wrap`` is NumPy's cheapest out-of-bounds mode."""
    return array.take(indices, mode="wrap")


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that holds them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _split_points(sample: np.ndarray) -> list[float]:
    """Return midpoints of adjacent distinct values: all if fewer than ``BINS``, else one at or after each quantile."""
    values, counts = np.unique(sample, return_counts=True)
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(midpoints) < BINS:
        return midpoints.tolist()
    ranks = np.arange(1, BINS)
    nearest = np.searchsorted(
        np.cumsum(counts)[:-1] + counts[1:] / 2,
        ranks * len(sample) / BINS,
        side="right",
    )
    distinct_indices = np.maximum.accumulate(nearest - ranks) + ranks
    return midpoints[distinct_indices[distinct_indices < len(midpoints)]].tolist()
