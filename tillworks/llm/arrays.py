"""Vectorised helpers shared by tasks: Arrow batch chunking, word hashing and ragged array operations.

A ragged array is a flat array of values with ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target chunk size. Chunking makes a task's memory usage depend only on its longest text.
CHUNK_BYTES = 1 << 20
# Per-row overhead added to the text size, which caps the rows per chunk when texts are tiny.
ROW_BYTES = 256
# 2^64 divided by the golden ratio, the standard odd multiplier for multiplicative hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``chunk_bytes`` bytes in the ``text`` column. Texts are never split."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + ROW_BYTES
        )
        chunk_starts = np.flatnonzero(
            np.diff(lengths_to_offsets(row_sizes)[:-1] // chunk_bytes, prepend=-1)
        )
        for start, end in pairwise([*chunk_starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the exact sum of each row of a ragged integer array."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_padded_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Convert numeric lists to matrix rows, truncated or zero-padded to ``width``."""
    values = lists.flatten().to_numpy()
    lengths = pc.list_value_length(lists).to_numpy()
    if (lengths == width).all():
        return values.reshape(len(lists), width)
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values[
        concat_ranges(0, lengths) < width
    ]
    return matrix


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to unsigned 64-bit integers."""
    mixed = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def encode_utf8(
    texts: pa.Array, prefix: bytes = b"", suffix: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts as a ragged UTF-8 array, each wrapped in ``prefix`` and ``suffix``. Nulls are treated as empty."""
    raw = texts.fill_null("").cast(pa.large_binary())
    markers = [pa.scalar(marker, pa.large_binary()) for marker in (prefix, suffix, b"")]
    framed = pc.binary_join_element_wise(markers[0], raw, *markers[1:])
    offsets = np.frombuffer(framed.buffers()[1], np.int64, len(framed) + 1)
    return np.frombuffer(framed.buffers()[2], np.uint8, offsets[-1]), offsets


def byte_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte sliding window starting at each position as a little-endian integer."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span of any length, reading eight bytes at a time."""
    windows = byte_windows(data)

    def hash_windows(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        unused_bits = (np.maximum(8 - remaining, 0) * 8).view(np.uint64)
        return splitmix64_mix(
            (windows[positions] << unused_bits)
            + remaining.view(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_windows(starts, lengths)
    long_idx = np.flatnonzero(lengths > 8)
    if len(long_idx):
        n_extra = (lengths[long_idx] - 1) // 8
        offsets = 8 * concat_ranges(1, n_extra)
        extra_hashes = hash_windows(
            np.repeat(starts[long_idx], n_extra) + offsets,
            np.repeat(lengths[long_idx], n_extra) - offsets,
        )
        hashes[long_idx] += np.add.reduceat(
            extra_hashes, lengths_to_offsets(n_extra)[:-1]
        )
    return hashes


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase ASCII letters, split on ASCII whitespace and return the word hashes as a ragged array."""
    data, offsets = encode_utf8(pc.ascii_lower(texts), b" ", b" ")
    is_space = (data == 32) | (data - np.uint8(9) < 5)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2]
    return hash_spans(data, starts, ends - starts), np.searchsorted(starts, offsets)
