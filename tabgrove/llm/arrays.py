"""Vectorized text processing on flat NumPy arrays, avoiding per-word Python loops in tasks."""

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time. Bounds memory use and keeps the arrays in the CPU cache.
CHUNK_BYTES = 2**19
_BYTES_PER_ROW = 256

# SplitMix64 increment and multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)


def iter_row_slices(*texts: pa.Array) -> Iterator[slice]:
    """Split aligned text columns into row slices of roughly `CHUNK_BYTES` each."""
    lengths = sum(
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
        for column in texts
    )
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(lengths + _BYTES_PER_ROW) // CHUNK_BYTES)) + 1
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(lengths)])
        if start < stop
    )


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the byte size of their `text` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_row_slices(batch["text"])
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(sizes)[run_indices],
    )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and row offsets of a string or binary column, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose rows hold the bytes of `values` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_column(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), pa.array(values)
    )


class Words:
    """A whitespace-tokenized batch of texts, with words indexed across the batch. A space is appended to each text."""

    def __init__(self, texts: pa.Array):
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, space
        )
        self.data, self.text_offsets = flat_bytes(terminated)
        is_whitespace = (self.data == 32) | (self.data - np.uint8(9) < 5)
        self._edges = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.first = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.first)
        self._eights = np.ndarray(
            len(self.data) + 8,
            "<u8",
            np.append(self.data, np.zeros(16, np.uint8)),
            strides=(1,),
        )

    @cached_property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """Number of words from each word to the end of its text, inclusive."""
        return self.first[1:][self.text_of] - np.arange(len(self.starts))

    def load(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Read `sizes` bytes at each start offset as a little-endian uint64. Sizes are clipped to [0, 8]."""
        return self._eights[starts] & _BYTE_MASKS.take(sizes, mode="clip")

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        lengths = self.ends - self.starts

        def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            return mix64(
                self.load(starts, remaining_bytes)
                + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA
            )

        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        run_idx, block_idx = expand_runs((lengths[long_words] - 1) // 8)
        word_idx = long_words[run_idx]
        byte_offsets = 8 * (block_idx + 1)
        np.add.at(
            hashes,
            word_idx,
            hash_blocks(
                self.starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
            ),
        )
        return hashes

    def gram_hashes(self, size: int) -> np.ndarray:
        """Hash the n-gram of `size` words starting at each word, truncated at the end of its text."""
        word_hashes = self.hashes()
        ngram_hashes = word_hashes.copy()
        for offset in range(1, size):
            ngram_hashes *= GOLDEN_GAMMA
            ngram_hashes[:-offset] += word_hashes[offset:] * (
                self.remaining[:-offset] > offset
            )
        return mix64(ngram_hashes)

    def passages(self, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Return each span of words as a string joined by single spaces."""
        return pc.binary_join(
            list_column(self.spelled(concat_ranges(starts, sizes)), sizes), " "
        )

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as strings."""
        words_and_gaps = binary_column(
            self.data, np.append(self._edges, len(self.data))
        )
        return words_and_gaps.take(2 * indices).view(pa.string())
