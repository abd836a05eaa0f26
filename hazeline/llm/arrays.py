"""NumPy utilities for vectorised operations on variable-length rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

TOKEN_ID = np.dtype("<u4")


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows in a flat buffer: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> RaggedArray:
        """Split `values` into consecutive rows of the given lengths."""
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_arrow(
        cls, column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
    ) -> RaggedArray:
        """Read the bytes of a string or binary column as `dtype`. Nulls become empty rows."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls.of_lengths(np.empty(0, dtype), [])
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_arrow(self, arrow_type: pa.DataType | None = None) -> pa.Array:
        """Convert each row's bytes to one Arrow value of `arrow_type` (default: binary)."""
        values = np.ascontiguousarray(self.values)
        buffers = [
            None,
            pa.py_buffer(self.offsets * values.itemsize),
            pa.py_buffer(values),
        ]
        rows = pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
        return rows.cast(pa.binary() if arrow_type is None else arrow_type)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in `values`."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select rows by index, in the given order."""
        return RaggedArray.from_arrow(
            self.to_arrow(pa.large_binary()).take(indices), self.values.dtype
        )

    def joined(self, bounds: np.ndarray) -> RaggedArray:
        """Concatenate rows `bounds[i]:bounds[i + 1]` into output row `i`."""
        return RaggedArray(self.values, self.offsets[bounds])

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sum of `weights`, which holds one integer per value."""
        return np.diff(lengths_to_offsets(weights)[self.offsets])


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `lengths`, with a leading 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def gather_slices(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> RaggedArray:
    """Return one row of `values[start:stop]` for each start and stop."""
    return RaggedArray.of_lengths(
        values[concat_ranges(starts, stops - starts)], stops - starts
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the first position and wherever any column changes value."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run in which all columns are constant."""
    starts = np.flatnonzero(run_starts(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def sort_with_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return uint64 keys in ascending order, along with their original indices.

    If the keys have enough unused bits, each index is packed into its key's low bits, because a
    plain sort is several times faster than `argsort`.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 64:
        order = np.argsort(keys)
        return keys[order], order
    packed = keys << np.uint64(index_bits)
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return packed >> np.uint64(index_bits), (
        packed & np.uint64((1 << index_bits) - 1)
    ).view(np.int64)


def leftmost_pairs(positions: np.ndarray) -> np.ndarray:
    """Return a mask of the leftmost non-overlapping pairs, given ascending start positions."""
    index = np.arange(len(positions))
    run_start = np.maximum.accumulate(index * run_starts(positions - index))
    return (index - run_start) & 1 == 0


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > stops[:-1]
    return starts[is_new_span], stops[np.roll(is_new_span, -1)]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def chunk_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive row slices. Each may exceed `target_size` by less than its last row."""
    for start, count in zip(*runs(lengths_to_offsets(sizes)[:-1] // target_size)):
        yield slice(int(start), int(start + count))
