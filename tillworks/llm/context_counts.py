"""Exact, distributed byte n-gram counts for a corpus of any size.

An n-gram is a context plus the next byte, packed into a little-endian integer. That integer is used directly as the
key, so contexts never collide. The model is never collected on a single node:

- Each block of texts sends its distinct n-grams and their training counts to shards partitioned by context.
- Each shard sums the counts from all blocks and returns the log odds for the eight bits of each n-gram's last byte.

Each block receives only the part of the model it needs, and even the most frequent n-gram is shuffled once per block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm.arrays import (
    byte_windows,
    lengths_to_offsets,
    splitmix64_mix,
    encode_utf8,
    iter_text_chunks,
)
from tillworks.llm.perfect_hash import split_into_batches, slots_of

# Each text is prefixed with an all-zero context and terminated by a byte that never occurs in UTF-8.
HISTORY, END = bytes(7), b"\xff"
# Additive smoothing for the counts of both bit values, which keeps rare contexts close to even odds.
PRIOR_COUNT = 0.4
# Log odds are quantized to signed bytes with this step size.
LOG_ODDS_UNIT = 1 / 12

REQUEST_SCHEMA = (
    "block int, predictor int, shard int, n_grams long, grams binary, counts binary"
)
RESPONSE_SCHEMA = "block int, predictor int, shard int, n_grams long, odds binary"

# Cache size for deduplicating a block's n-grams. A smaller cache leaves more duplicates for the sort.
_RECENT_SLOTS = 1 << 20

# Distinct n-grams in ascending order, and their counts.
NgramCounts = tuple[np.ndarray, np.ndarray]


def extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a ragged array of n-grams: each text byte, including end markers, with its ``order`` preceding bytes."""
    data, offsets = encode_utf8(pc.ascii_lower(texts), HISTORY, END)
    ends_in_text = np.ones(len(data), bool)
    ends_in_text[offsets[1:, None] - 1 - np.arange(len(HISTORY))] = False
    grams = byte_windows(data)[:-1][ends_in_text]
    grams >>= 8 * (len(HISTORY) - order)
    return grams, offsets - len(HISTORY) * np.arange(len(offsets))


def build_odds_requests(
    block: pa.Table, orders: Sequence[int], n_shards: int
) -> pa.Table:
    """Build the ``REQUEST_SCHEMA`` rows for one ``block``, weighting the counts of each ``text`` by its ``copies``."""
    max_order_grams, counts = _tally(block, max(orders))
    requests = []
    for predictor, (grams, gram_starts) in enumerate(
        _iter_ngrams_by_order(max_order_grams, orders)
    ):
        sort_idx, shards = _partition_by_shard(grams, orders[predictor], n_shards)
        shard_starts = _run_starts(shards)
        offsets = np.append(shard_starts, len(shards))
        requests.append(
            pa.record_batch(
                {
                    "block": pa.repeat(block["block"][0], len(shard_starts)),
                    "predictor": np.full(len(shard_starts), predictor, np.int32),
                    "shard": shards[shard_starts].astype(np.int32),
                    "n_grams": np.diff(offsets),
                    "grams": _compress_rows(grams[sort_idx], offsets),
                    "counts": _compress_rows(
                        np.add.reduceat(counts, gram_starts)[sort_idx], offsets
                    ),
                }
            )
        )
    return pa.Table.from_batches(requests)


def build_odds_responses(requests: pa.Table, orders: Sequence[int]) -> pa.Table:
    """Build the ``RESPONSE_SCHEMA`` rows for all requests to one shard of one predictor, preserving n-gram positions."""
    order = orders[requests["predictor"][0].as_py()]
    grams = _decompress_rows(requests, "grams").view(np.uint64)
    # Move the last byte to the low bits, so n-grams sharing a context and that byte's leading bits sort together.
    keys, inverse_idx = np.unique(
        (_extract_contexts(grams, order) << 8) | (grams >> (8 * order)),
        return_inverse=True,
    )
    counts = np.zeros(len(keys), np.int64)
    np.add.at(counts, inverse_idx, _decompress_rows(requests, "counts"))
    odds = np.empty((len(keys), 8), np.int8)
    for bit in range(8):
        starts = _run_starts(keys >> (8 - bit))
        ones = np.add.reduceat(
            counts * ((keys >> (7 - bit)) & 1).view(np.int64), starts
        )
        zeros = np.add.reduceat(counts, starts) - ones
        quantized = np.rint(
            np.log((ones + PRIOR_COUNT) / (zeros + PRIOR_COUNT)) / LOG_ODDS_UNIT
        ).clip(-127, 127)
        odds[:, bit] = np.repeat(quantized, np.diff(starts, append=len(keys)))
    compressed = _compress_rows(
        odds.view(np.int64).ravel()[inverse_idx],
        lengths_to_offsets(requests["n_grams"].to_numpy()),
    )
    return requests.drop_columns(["grams", "counts"]).append_column("odds", compressed)


def assemble_block_odds(
    block: pa.Table, responses: pa.Table, orders: Sequence[int], n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's highest-order n-grams and their packed log odds, with shape (n-gram, predictor).

    The n-grams are recomputed from the texts, which halves the size of the responses.
    """
    max_order_grams = _distinct_ngrams(block, max(orders))
    odds = np.empty((len(max_order_grams), len(orders)), np.int64)
    for predictor, (grams, gram_starts) in enumerate(
        _iter_ngrams_by_order(max_order_grams, orders)
    ):
        predictor_responses = responses.filter(
            pc.equal(responses["predictor"], predictor)
        ).sort_by("shard")
        packed = np.empty(len(grams), np.int64)
        packed[_partition_by_shard(grams, orders[predictor], n_shards)[0]] = (
            _decompress_rows(predictor_responses, "odds")
        )
        odds[:, predictor] = np.repeat(
            packed, np.diff(gram_starts, append=len(max_order_grams))
        )
    return max_order_grams, odds


def _tally(block: pa.Table, order: int) -> NgramCounts:
    """Count the n-grams in a block. Those that occur only in held-out texts get a count of 0."""
    partial_counts: list[NgramCounts] = []
    for copies in pc.unique(block["copies"]).to_pylist():
        for chunk in iter_text_chunks(
            block.filter(pc.equal(block["copies"], copies)).to_batches()
        ):
            grams, _ = extract_byte_ngrams(chunk["text"], order)
            grams.sort()
            starts = _run_starts(grams)
            partial_counts.append(
                (grams[starts], copies * np.diff(starts, append=len(grams)))
            )
            if sum(len(unmerged) for unmerged, _ in partial_counts[1:]) > len(
                partial_counts[0][0]
            ):
                partial_counts = [_merge_counts(partial_counts)]
    return _merge_counts(partial_counts)


def _merge_counts(partial_counts: list[NgramCounts]) -> NgramCounts:
    grams, counts = map(np.concatenate, zip(*partial_counts))
    sort_idx = np.argsort(grams, kind="stable")
    grams = grams[sort_idx]
    starts = _run_starts(grams)
    return grams[starts], np.add.reduceat(counts[sort_idx], starts)


def _distinct_ngrams(block: pa.Table, order: int) -> np.ndarray:
    """Return the same sorted, distinct n-grams as ``_tally``, without the cost of counting them."""
    grams = np.concatenate(list(_iter_partially_deduplicated_ngrams(block, order)))
    grams.sort()
    return grams[_run_starts(grams)]


def _iter_partially_deduplicated_ngrams(
    block: pa.Table, order: int
) -> Iterator[np.ndarray]:
    """Yield every n-gram in a block at least once, skipping duplicates found in a direct-mapped cache."""
    cache = np.zeros(_RECENT_SLOTS, np.uint64)
    # N-gram 0 hashes to slot 0, so seed that slot with a value that hashes elsewhere to avoid a false cache hit.
    cache[0] = 1
    for chunk in iter_text_chunks(block.to_batches()):
        for grams in split_into_batches(extract_byte_ngrams(chunk["text"], order)[0]):
            slots = slots_of(grams, len(cache))
            miss_idx = np.flatnonzero(cache.take(slots) != grams)
            cache[slots[miss_idx]] = uncached = grams[miss_idx]
            yield uncached


def _iter_ngrams_by_order(
    max_order_grams: np.ndarray, orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each order's distinct n-grams and where each first occurs as a suffix in the sorted ``max_order_grams``."""
    for order in orders:
        grams = max_order_grams >> (8 * (max(orders) - order))
        starts = _run_starts(grams)
        yield grams[starts], starts


def _partition_by_shard(
    grams: np.ndarray, order: int, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash-partition n-grams by context. Return the indices that sort them by shard, and the sorted shard IDs."""
    shards = (splitmix64_mix(_extract_contexts(grams, order)) % n_shards).astype(
        np.min_scalar_type(n_shards)
    )
    sort_idx = np.argsort(shards, kind="stable")
    return sort_idx, shards[sort_idx]


def _compress_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compress each row of a ragged 64-bit integer array, grouping bytes by significance since they are similar."""
    byte_matrix = values.view(np.uint8).reshape(-1, 8)
    codec = pa.Codec("zstd")
    return pa.array(
        [
            codec.compress(byte_matrix[start:end].T.tobytes(), asbytes=True)
            for start, end in pairwise(offsets)
        ]
    )


def _decompress_rows(rows: pa.Table, column: str) -> np.ndarray:
    """Decompress a column produced by ``_compress_rows`` into a flat integer array, in row order."""
    codec = pa.Codec("zstd")
    sizes = rows["n_grams"].to_pylist()
    parts = [
        codec.decompress(row.as_buffer(), 8 * size)
        for row, size in zip(rows[column], sizes)
    ]
    return (
        np.hstack([np.frombuffer(part, np.uint8).reshape(8, -1) for part in parts])
        .T.copy()
        .view(np.int64)
        .ravel()
    )


def _extract_contexts(grams: np.ndarray, order: int) -> np.ndarray:
    return grams & ((1 << (8 * order)) - 1)


def _run_starts(values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_first)
