"""Vectorized NumPy utilities for processing a batch of texts within a task."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored contiguously in `values`. Row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> Self:
        """Split a flat array into rows of the given lengths."""
        return cls(values, prefix_sums(lengths))

    @classmethod
    def of_bytes(cls, rows: Sequence[bytes], dtype: str = "u1") -> Self:
        """Interpret each byte string as a row of `dtype` values."""
        byte_lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        return cls.of_lengths(
            np.frombuffer(b"".join(rows), dtype),
            byte_lengths // np.dtype(dtype).itemsize,
        )

    @classmethod
    def of_texts(cls, texts: pa.Array) -> Self:
        """Build rows of bytes from an Arrow string or binary array. Nulls become empty rows."""
        return cls.of_bytes(to_byte_strings(texts))

    @classmethod
    def of_lists(cls, lists: pa.Array, fill: int = 0) -> Self:
        """Build from an Arrow array of integer lists. Null lists become empty rows and null elements become `fill`."""
        return cls.of_lengths(
            lists.flatten().fill_null(fill).to_numpy(),
            lists.value_lengths().fill_null(0).to_numpy(),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> Self:
        """Return the rows at the given indices, in the given order."""
        lengths = self.lengths[indices]
        return self.of_lengths(
            self.values[concat_ranges(self.offsets[indices], lengths)], lengths
        )

    def reduce(self, ufunc: np.ufunc, operands: np.ndarray) -> np.ndarray:
        """Reduce `operands` (one integer per value) to one integer per row. Empty rows return 0."""
        result = np.zeros(len(self), np.int64)
        is_nonempty = self.lengths > 0
        result[is_nonempty] = ufunc.reduceat(
            operands, self.offsets[:-1][is_nonempty], dtype=np.int64
        )
        return result

    def code_points(self) -> np.ndarray:
        """Count the code points in each row of UTF-8 bytes."""
        return self.reduce(np.add, self.values & 0xC0 != 0x80)

    def distinct(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the rows, returning each row's dictionary index and the distinct rows as byte strings."""
        encoded = pc.dictionary_encode(self.to_binary())
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one byte string per row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def to_byte_strings(texts: pa.Array) -> list[bytes]:
    """Convert an Arrow string or binary array to a list of Python bytes. Nulls become empty bytes."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def prefix_sums(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the cumulative sums with a leading 0."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = prefix_sums(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any column differs from its previous value."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def run_lengths(is_run_start: np.ndarray) -> np.ndarray:
    """Return the length of each run in a mask from `run_start_mask`."""
    return np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))


def singleton_run_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the elements in runs of length 1."""
    return is_run_start & np.roll(is_run_start, -1)


def isin_bytes(data: np.ndarray, byte_values: Iterable[int]) -> np.ndarray:
    """Return a mask of the bytes found in `byte_values`, avoiding the wide index array a NumPy lookup allocates."""
    lookup_table = np.isin(np.arange(256), list(byte_values)).tobytes()
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply one bijective 64-bit hash mixing step using the golden-ratio multiplier."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return mixed
