"""NumPy helpers for processing a batch of rows within a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa

ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_rows(matrix: np.ndarray, salt: np.ndarray) -> np.ndarray:
    """Compute a salted 64-bit hash of each integer vector along the last axis."""
    hashes = mix64(salt.astype(np.uint64) + ODD_MULTIPLIER)
    for column in np.moveaxis(matrix.astype(np.uint64), -1, 0):
        hashes = mix64(hashes + column)
    return hashes.view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray | int, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into two flat arrays: each element's range index and its value."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_ids],
    )


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into one or more slices. Each exceeds `target_size` by at most the size of its last row."""
    split_points = (
        np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // target_size)) + 1
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(sizes)])
    )


def coalesce_arrays(
    arrays: Iterable[np.ndarray], min_size: int
) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays into chunks of at least `min_size` values. The last chunk may be smaller."""
    pending, size = [], 0
    for array in arrays:
        pending.append(array)
        size += len(array)
        if size >= min_size:
            yield np.concatenate(pending)
            pending, size = [], 0
    if size:
        yield np.concatenate(pending)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored as a flat array of values with row offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, list_array: pa.Array) -> Self:
        return cls(
            list_array.flatten().to_numpy(),
            lengths_to_offsets(list_array.value_lengths().to_numpy()),
        )

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> Self:
        lengths = self.lengths[indices]
        return type(self)(
            self.values[expand_ranges(self.offsets[indices], lengths)[1]],
            lengths_to_offsets(lengths),
        )

    def padded(self, pad_width: int, fill_value: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array with `pad_width` fill values around each row, and each original value's index in it."""
        positions = np.arange(len(self.values)) + (self.owners + 1) * pad_width
        padded_values = np.full(
            len(self.values) + (len(self) + 1) * pad_width,
            fill_value,
            self.values.dtype,
        )
        padded_values[positions] = self.values
        return padded_values, positions
