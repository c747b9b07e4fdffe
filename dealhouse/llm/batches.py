"""Vectorized NumPy text processing over Arrow batches, in cache-sized slices."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2**19
SLICE_ROWS = 2**14

# Lookup tables indexed by byte value, for ASCII whitespace detection and ASCII lowercasing.
IS_SPACE = np.array([bytes([value]).isspace() for value in range(256)])
LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class TextBuffer(NamedTuple):
    """Byte strings in a contiguous buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def to_list(self) -> list[bytes]:
        return [
            self.data[start:end].tobytes()
            for start, end in zip(self.offsets, self.offsets[1:])
        ]


class Spans(NamedTuple):
    """Byte ranges in :attr:`TextBuffer.data`. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def as_text_buffer(column: pa.Array) -> TextBuffer:
    """Return a :class:`TextBuffer` view of a binary column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return TextBuffer(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slices(column: pa.Array) -> Iterator[tuple[slice, TextBuffer]]:
    """Yield consecutive row slices and their texts. A text larger than :data:`SLICE_BYTES` gets its own slice."""
    data, offsets = as_text_buffer(column)
    start = 0
    while start < len(column):
        byte_limit_end = (
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
        )
        end = min(max(byte_limit_end, start + 1), start + SLICE_ROWS)
        slice_offsets = offsets[start : end + 1]
        yield slice(start, end), TextBuffer(
            data[slice_offsets[0] : slice_offsets[-1]], slice_offsets - slice_offsets[0]
        )
        start = end
    release_memory()


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Python workers outlive tasks and would otherwise retain peak memory."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def text_udf(
    function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``function`` with each slice's :class:`TextBuffer` and any additional columns."""

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            function(texts, *(column[row_slice] for column in columns[1:]))
            for row_slice, texts in slices(columns[0])
        ]
        return pa.concat_arrays(results)

    return F.arrow_udf(apply, return_type)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and byte ``offsets``; the inverse of :func:`as_text_buffer`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def find_runs(
    mask: np.ndarray, offsets: np.ndarray, split_points: np.ndarray | None = None
) -> Spans:
    """Find the maximal runs of true values in ``mask``, splitting at ``offsets`` and ``split_points``."""
    padded = np.concatenate([[False], mask, [False]])
    is_boundary = padded[1:] != padded[:-1]
    is_boundary[offsets] = True
    if split_points is not None:
        is_boundary[split_points] = True
    starts = np.flatnonzero(is_boundary & padded[1:])
    return Spans(
        starts,
        np.flatnonzero(is_boundary & padded[:-1]),
        np.searchsorted(starts, offsets),
    )


def find_words(texts: TextBuffer) -> Spans:
    """Return the spans of words delimited by ASCII whitespace."""
    return find_runs(~IS_SPACE[texts.data], texts.offsets)


def sliding_uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the next eight bytes as a uint64 at each offset, including ``len(data)``, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span. Spans must be non-empty."""
    lengths = ends - starts
    chunk_counts = (lengths + 7) >> 3
    offsets = lengths_to_offsets(chunk_counts)
    byte_positions = 8 * concat_ranges(0, chunk_counts)
    values = sliding_uint64_view(data)[np.repeat(starts, chunk_counts) + byte_positions]
    values[offsets[1:] - 1] <<= (64 * chunk_counts - 8 * lengths).astype(np.uint64)
    sums = np.add.reduceat(
        mix64(values + (byte_positions.astype(np.uint64) + 1) * GOLDEN_RATIO_64),
        offsets[:-1],
    )
    return mix64(sums + lengths.astype(np.uint64))


def hash_words(texts: TextBuffer, words: Spans) -> np.ndarray:
    """Hash each word after ASCII lowercasing."""
    return hash_spans(LOWERCASE_TABLE[texts.data], words.starts, words.ends)


def hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``width``-word shingle hashes and their per-text offsets. Shorter non-empty texts yield one shingle."""
    word_counts = np.diff(offsets)
    padded_starts = offsets[:-1] + (width - 1) * np.arange(len(word_counts))
    padded_hashes = np.zeros(len(word_hashes) + width * len(offsets), np.uint64)
    padded_hashes[concat_ranges(padded_starts, word_counts)] = word_hashes
    hashes = padded_hashes[:-width]
    for step in range(1, width):
        hashes = (hashes ^ (hashes >> 29)) * GOLDEN_RATIO_64 + padded_hashes[
            step : step - width
        ]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return mix64(
        hashes[concat_ranges(padded_starts, shingle_counts)]
    ), lengths_to_offsets(shingle_counts)
