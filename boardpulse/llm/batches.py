"""Flat NumPy views of Arrow batches for vectorized text processing."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target bytes of text per slice. A task's working memory is proportional to this or to its longest
# text, whichever is larger.
SLICE_SIZE = 2_200_000

SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t\n\v\f\r".encode(),
    f"{string.ascii_lowercase}     ".encode(),
)

Batches = Iterable[pa.RecordBatch]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def split_ranges_by_size(
    sizes: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each smaller than ``target_size`` without its last item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def _get_row_sizes(column: pa.Array) -> np.ndarray:
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return length_fn(column).fill_null(0).to_numpy()


def slice_column(column: pa.Array, target_size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Split a text or list column into slices of about ``target_size`` bytes or elements."""
    return (
        column[start:stop]
        for start, stop in split_ranges_by_size(_get_row_sizes(column), target_size)
    )


def slice_batches(
    batches: Batches, column_name: str = "text", target_size: int = SLICE_SIZE
) -> Batches:
    """Yield batch slices with about ``target_size`` bytes or elements in ``column_name``."""
    for batch in batches:
        for start, stop in split_ranges_by_size(
            _get_row_sizes(batch[column_name]), target_size
        ):
            yield batch.slice(start, stop - start)
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()


@dataclass(frozen=True, eq=False)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array) -> RaggedArray:
        """Build from the bytes of a string or binary column. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)
        return cls(values[offsets[0] : offsets[-1]], offsets - offsets[0])

    @classmethod
    def of_lists(cls, column: pa.ListArray, fill_value: int = 0) -> RaggedArray:
        """Build from a list column. Null lists become empty; null items become ``fill_value``."""
        return cls(
            column.flatten().fill_null(fill_value).to_numpy(),
            lengths_to_offsets(_get_row_sizes(column)),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> RaggedArray:
        starts = self.offsets[indices]
        lengths = self.offsets[1:][indices] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def merge(self, group_offsets: np.ndarray) -> RaggedArray:
        """Concatenate rows ``group_offsets[i]:group_offsets[i + 1]`` into row ``i``."""
        return RaggedArray(self.values, self.offsets[group_offsets])

    def append(self, other: RaggedArray) -> RaggedArray:
        offsets = np.concatenate([self.offsets, other.offsets[1:] + len(self.values)])
        return RaggedArray(np.concatenate([self.values, other.values]), offsets)

    def sums(self, dtype: type = np.float64) -> np.ndarray:
        """Sum each row independently, so that adjacent rows do not affect the result."""
        totals = np.zeros((len(self), *self.values.shape[1:]), dtype)
        nonempty_rows = np.flatnonzero(self.lengths)
        totals[nonempty_rows] = np.add.reduceat(
            self.values, self.offsets[nonempty_rows], dtype=dtype
        )
        return totals

    def to_binary(self) -> pa.BinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def split_texts(
    texts: RaggedArray, split_mask: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Split texts before each flagged byte. Return the segments and per-text segment offsets."""
    is_boundary = np.append(split_mask, True)
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return RaggedArray(texts.values, boundaries), np.searchsorted(
        boundaries, texts.offsets
    )


def split_words(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Split texts on ASCII whitespace. Return the words and per-text word offsets.

    Each word is ASCII-lowercased and has a single trailing space.
    """
    raw = RaggedArray.of_bytes(texts)
    padded = np.insert(raw.values, raw.offsets[1:], SPACE)
    normalized = np.frombuffer(
        padded.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
    )
    in_word = normalized != SPACE
    is_terminator = ~in_word
    is_terminator[:1] = False
    is_terminator[1:] &= in_word[:-1]
    values = normalized[in_word | is_terminator]
    words = RaggedArray(values, np.append(0, np.flatnonzero(values == SPACE) + 1))
    text_starts = raw.offsets + np.arange(len(raw) + 1)
    return words, np.searchsorted(np.flatnonzero(is_terminator), text_starts)
