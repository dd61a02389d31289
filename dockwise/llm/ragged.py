"""Ragged arrays: variable-length rows stored as values and offsets for vectorised processing."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


@dataclass(frozen=True)
class Ragged:
    """A ragged array. Row `i` is `values[offsets[i]:offsets[i + 1]]`; the rows cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_rows(cls, rows: Sequence[Sequence[int]]) -> Self:
        """Build a ragged array by copying Python sequences of 32-bit integers."""
        lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        return cls(
            np.fromiter(chain.from_iterable(rows), np.int32),
            lengths_to_offsets(lengths),
        )

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> Self:
        """Create a view of an Arrow list array, which must not contain nulls."""
        lists = _combine_chunks(lists)
        offsets = lists.offsets.to_numpy().astype(np.int64)
        return cls(lists.flatten().to_numpy(), offsets - offsets[0])

    @classmethod
    def of_bytes(
        cls, strings: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
    ) -> Self:
        """View the bytes of a non-null Arrow string or binary array as `dtype` values."""
        strings = _combine_chunks(strings).cast(pa.large_binary())
        _, offsets_buffer, data = strings.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[strings.offset :][
            : len(strings) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def row(self, index: int) -> np.ndarray:
        """Return the row at `index`."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @property
    def firsts(self) -> np.ndarray:
        """The start offset of each non-empty row."""
        return self.offsets[:-1][self.lengths > 0]

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def previous(self, fill_value: int) -> np.ndarray:
        """Lag the values by one within each row, using `fill_value` at the start of a row."""
        shifted = np.roll(self.values, 1)
        shifted[self.firsts] = fill_value
        return shifted

    def reduce(self, operation: np.ufunc, default: float = 0) -> np.ndarray:
        """Reduce each row to one value, using `default` for empty rows."""
        result = np.full(len(self), default, self.values.dtype)
        result[self.lengths > 0] = operation.reduceat(self.values, self.firsts)
        return result

    def take(self, row_indices: np.ndarray) -> "Ragged":
        """Return the rows at `row_indices`, in the given order."""
        return Ragged.of_bytes(self._bytes().take(row_indices), self.values.dtype)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def replacing(self, row_indices: np.ndarray, replacements: "Ragged") -> "Ragged":
        """Return a ragged array with `replacements` in place of the rows at `row_indices`."""
        if not len(row_indices):
            return self
        values = np.concatenate([self.values, replacements.values])
        offsets = np.concatenate(
            [self.offsets[:-1], replacements.offsets + len(self.values)]
        )
        source_indices = np.arange(len(self))
        source_indices[row_indices] = len(self) + np.arange(len(replacements))
        return Ragged(values, offsets).take(source_indices)

    def expand(self, lookup: "Ragged") -> "Ragged":
        """Replace each value with the `lookup` row it indexes, flattening within each row."""
        gathered = lookup.take(self.values)
        return Ragged(gathered.values, gathered.offsets[self.offsets])

    def to_lists(self) -> pa.ListArray:
        """Return the rows as an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binaries(self) -> pa.BinaryArray:
        """Return the raw bytes of each row as an Arrow binary array."""
        return self._bytes().cast(pa.binary())

    def _bytes(self) -> pa.LargeBinaryArray:
        offsets = np.multiply(self.offsets, self.values.itemsize, dtype=np.int64)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def group_by_row(row_indices: np.ndarray, values: np.ndarray, num_rows: int) -> Ragged:
    """Group values by row index, preserving their order within each row."""
    order = np.argsort(row_indices, kind="stable")
    return Ragged(
        values[order], lengths_to_offsets(np.bincount(row_indices, minlength=num_rows))
    )


def _combine_chunks(array: pa.Array | pa.ChunkedArray) -> pa.Array:
    return array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
