"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tillworks.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    hash_spans,
    encode_utf8,
    iter_text_chunks,
)
from tillworks.llm.shipping import ship_library

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Capacity of each worker's word-to-token-ids cache (about 100 MB). The cache is cleared when the id pool fills up.
MEMO_SLOTS = 1 << 22
MEMO_IDS = 1 << 23

# Byte classes for finding fragment boundaries: whitespace, letter, trailing punctuation, or the start of any other
# non-whitespace character. The four excluded bytes can also start non-ASCII whitespace.
_SPACE = 1
_LETTER = 2
_PUNCTUATION = 3
_VISIBLE = 4
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[
    [byte for byte in range(0x21, 0x100) if byte not in (0xC2, 0xE1, 0xE2, 0xE3)]
] = _VISIBLE
_BYTE_CLASSES[list(b" \t\n\r")] = _SPACE
_BYTE_CLASSES[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = _LETTER
_BYTE_CLASSES[list(b".,;:!?*#$%&")] = _PUNCTUATION

_PROBE_TEXT = "It's 12:30,  isn't it?!\n\nYes...\tcafé. (U.S.A.) a#1 x&y\r\n  e.g., \"Hi!\" 3.5% ok;'ll 東京   end.\nTo "


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str | Path, max_length: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each ``text`` in full without adding special tokens, append ``eos_id``, and split the ids into pieces.

    Only documents longer than ``max_length`` tokens are split, into pieces of that length plus a remainder. Each piece
    has a ``doc_id``, a zero-based ``piece`` index, its ``start`` offset in the document, its ``length``, and the ``ids``
    as little-endian unsigned 32-bit integers. ``tokenizer_file`` is a JSON file in the ``tokenizers`` library's format.

    A null or empty text yields only ``eos_id``. Every row is tokenized, including duplicates and rows with a null id.
    Empty input yields no rows, and extra columns are ignored.
    """
    if max_length < 1:
        raise ValueError("a piece holds at least one token")
    ship_library(docs.sparkSession)
    encoder = docs.sparkSession.sparkContext.broadcast(
        CachingEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for chunk in iter_text_chunks(batches):
            ids, offsets = encoder.value.encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
            sizes = np.diff(offsets) + 1
            n_pieces = -(-sizes // max_length)
            rows = np.repeat(np.arange(len(sizes)), n_pieces)
            piece_indices = concat_ranges(0, n_pieces)
            lengths = np.minimum(sizes[rows] - piece_indices * max_length, max_length)
            buffers = [
                None,
                pa.py_buffer(4 * lengths_to_offsets(lengths)),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(rows),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * max_length,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(
                        pa.large_binary(), len(rows), buffers
                    ).cast(pa.binary()),
                }
            )

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_batches, PIECE_SCHEMA
    )


class CachingEncoder:
    """Tokenizer wrapper that produces the same token ids but caches them per word.

    Word-level tokenizers never let a token span the start of a word, or a word and its trailing punctuation. Texts
    are split at these boundaries and the fragments are looked up in a cache, which is about ten times faster. Falls
    back to encoding whole texts if a probe shows that splitting changes the tokenizer's output.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of ``texts`` as a ragged array of (ids, offsets)."""
        return (
            self._by_fragments(texts)
            if self._allows_cuts
            else self._ask(texts.fill_null("").to_pylist())
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> _FragmentCache:
        return _FragmentCache()

    @cached_property
    def _added_tokens(self) -> list[str]:
        return [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    @cached_property
    def _kinds(self) -> bytes:
        """Byte class table. An added token terminates the preceding text, so its first byte never starts a word."""
        byte_classes = _BYTE_CLASSES.copy()
        byte_classes[[token.encode()[0] for token in self._added_tokens]] = 0
        return byte_classes.tobytes()

    @cached_property
    def _allows_cuts(self) -> bool:
        probes = [
            _PROBE_TEXT,
            *[f"a\n\n{token}  b{token}c" for token in self._added_tokens],
        ]
        return np.array_equal(
            self._by_fragments(pa.array(probes))[0], self._ask(probes)[0]
        )

    def _ask(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )

    def _by_fragments(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = encode_utf8(texts)
        bounds = _find_fragment_boundaries(data, offsets, self._kinds)
        hashes = hash_spans(data, bounds[:-1], np.diff(bounds))
        entries, misses = self._memo.find(hashes)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        raw = data.tobytes()
        unique_misses = misses[first_indices]
        words = [
            raw[start:end].decode()
            for start, end in zip(
                bounds[unique_misses].tolist(), bounds[unique_misses + 1].tolist()
            )
        ]
        entries[misses] = self._memo.add(new_hashes, *self._ask(words))[inverse]
        sizes = entries["size"].astype(np.int64)
        return (
            self._memo.ids[concat_ranges(entries["start"], sizes)],
            lengths_to_offsets(sizes)[np.searchsorted(bounds, offsets)],
        )


class _FragmentCache:
    """Direct-mapped cache from a fragment's hash to the location of its token ids in a shared pool."""

    _ENTRY = np.dtype([("hash", np.uint64), ("start", np.uint32), ("size", np.uint32)])

    def __init__(self):
        self._clear()

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the entry in each hash's slot and the indices of the cache misses."""
        if self._used > MEMO_IDS:
            self._clear()
        entries = self._slots.take(hashes.view(np.int64) & (MEMO_SLOTS - 1))
        return entries, np.flatnonzero(entries["hash"] != hashes)

    def add(
        self, hashes: np.ndarray, ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Cache the fragments' token ids and return their entries, which stay valid until the next ``find``."""
        entries = np.empty(len(hashes), self._ENTRY)
        entries["hash"], entries["start"], entries["size"] = (
            hashes,
            self._used + offsets[:-1],
            np.diff(offsets),
        )
        self._slots[hashes.view(np.int64) & (MEMO_SLOTS - 1)] = entries
        if self._used + len(ids) <= len(self.ids):
            self.ids[self._used : self._used + len(ids)] = ids
        else:
            self.ids = np.concatenate([self.ids[: self._used], ids])
        self._used += len(ids)
        return entries

    def _clear(self) -> None:
        self._slots, self.ids, self._used = (
            np.zeros(MEMO_SLOTS, self._ENTRY),
            np.empty(MEMO_IDS, np.uint32),
            0,
        )


def _find_fragment_boundaries(
    data: np.ndarray, offsets: np.ndarray, class_table: bytes
) -> np.ndarray:
    """Return split offsets: at text boundaries, before a word's leading space and before its trailing punctuation."""
    byte_classes = np.frombuffer(data.tobytes().translate(class_table), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (byte_classes[:-1] == _SPACE) & (byte_classes[1:] >= _LETTER)
    is_boundary[1:-1] |= (byte_classes[:-1] == _LETTER) & (
        byte_classes[1:] == _PUNCTUATION
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
