"""Vectorized helpers for Arrow batches of strings and token id lists."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd 64-bit multiplier (2**64 divided by the golden ratio) for multiplicative hashing.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
ID_LIST_TYPE = pa.list_(pa.int32())
_CACHE_BYTES = 2**26
_SLICE_BYTES = 2**19


class Segments(NamedTuple):
    """Dictionary-encoded segments: text i is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    offsets: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    @classmethod
    def of(cls, offsets: np.ndarray, values: pa.Array) -> Segments:
        encoded = values.dictionary_encode()
        return cls(offsets, encoded.indices.to_numpy(), encoded.dictionary)


class SegmentEncoder:
    """Tokenizer for independently encodable text segments, with a size-bounded segment cache."""

    def __init__(self, encode_all: Callable[[list[str]], pa.ListArray]):
        self._encode_all = encode_all
        self._parts = pa.array([], pa.string())
        self._ids = pa.array([], ID_LIST_TYPE)

    def encode(self, segments: Segments) -> pa.ListArray:
        """Return the concatenated token ids of each text's segments."""
        unique_segments = segments.distinct.cast(pa.string())
        # Build the hash table on the batch and probe it with the cache to keep the table small.
        batch_indices = pc.index_in(self._parts, unique_segments)
        cache_indices = np.full(len(unique_segments), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._parts) + np.arange(len(cache_misses))
        uncached_segments = unique_segments.take(cache_misses)
        encoded = self._encode_all(
            uncached_segments.to_numpy(zero_copy_only=False).tolist()
        )
        self._ids = pa.concat_arrays([self._ids, encoded])
        self._parts = pa.concat_arrays([self._parts, uncached_segments])

        ids = self._ids.take(cache_indices)
        if self._parts.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._parts, self._ids = unique_segments, ids
        # Arrow's allocator would otherwise retain memory from earlier copies of the growing cache.
        pa.default_memory_pool().release_unused()
        ordered_ids = ids.take(segments.codes)
        return list_array(
            ordered_ids.offsets.to_numpy()[segments.offsets], ordered_ids.values
        )


def map_slices(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply ``func`` to slices of whole texts to limit memory use, returning one value per text."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(starts // _SLICE_BYTES)) + 1
    return pa.concat_arrays(
        [func(texts[i:j]) for i, j in pairwise([0, *boundaries, len(texts)])]
    )


def split_words(texts: pa.Array) -> Segments:
    """Split non-null texts on ASCII whitespace, dropping empty segments."""
    words = pc.ascii_split_whitespace(texts)
    non_empty = pc.binary_length(words.values).to_numpy() > 0
    return Segments.of(
        lengths_to_offsets(non_empty)[words.offsets.to_numpy()],
        words.values.filter(non_empty),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the run offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_binary(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from offsets and flat values, without copying the values."""
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offset_buffer, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(
    strings: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flat values of non-null strings. Inverse of ``to_binary``."""
    large_binary = strings.cast(pa.large_binary())
    if isinstance(large_binary, pa.ChunkedArray):
        large_binary = large_binary.combine_chunks()
    _, offset_buffer, data_buffer = large_binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return (offsets - offsets[0]) // values.itemsize, values
