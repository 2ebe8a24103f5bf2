"""A bit-sliced index over a block of integer vectors (Rinfret, O'Neil and O'Neil, "Bit-sliced index arithmetic", 2001).

A slice is a bitmap with one bit per row, 64 rows per word; slice ``s`` of an attribute stores bit ``s`` of its values.
Weighted sums of attributes are computed with AND, OR and XOR on whole slices, and are themselves bit-sliced.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Queries are batched so that each bitmap operation covers about this many words.
_WORDS_PER_BATCH = 256


@dataclass(frozen=True)
class BitSlicedIndex:
    """Vectors stored as ``slices`` of shape (bit, attribute, word), relative to the attribute minimums in ``floors``."""

    floors: np.ndarray
    slices: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> BitSlicedIndex:
        min_values = vectors.min(axis=0)
        deltas = np.ascontiguousarray((vectors - min_values).T)
        n_bits = max(int(deltas.max()).bit_length(), 1)
        return cls(
            min_values,
            np.stack([_pack_bits((deltas >> bit) & 1 == 1) for bit in range(n_bits)]),
        )

    @property
    def queries_at_once(self) -> int:
        return max(_WORDS_PER_BATCH // self.slices.shape[2], 1)

    def top_k(
        self, queries: np.ndarray, eligible: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top ``k`` eligible rows by inner product, as (query index, row index, product) arrays.

        ``eligible`` holds one boolean mask per query. Ties go to the lowest row index. Products must fit in 64 bits.
        """
        sums = self._weighted_sums(queries)
        tied = _pack_bits(eligible)
        selected = np.zeros_like(tied)
        for bitmap in sums[::-1]:
            # Tied rows with this bit set rank higher. Select them all if they fit in k; otherwise only they stay tied.
            candidates = selected | (tied & bitmap)
            within_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) <= k
            selected = np.where(within_k, candidates, selected)
            tied = tied & np.where(within_k, ~bitmap, bitmap)
        top_k_mask = _unpack_bits(selected)
        tie_mask = _unpack_bits(tied)
        # Rows that are still tied have identical products, so fill the remaining slots in row order.
        top_k_mask |= tie_mask & (
            tie_mask.cumsum(axis=1, dtype=np.int32)
            <= k - top_k_mask.sum(axis=1, keepdims=True)
        )
        query_idx, row_idx = np.nonzero(top_k_mask)
        bits = (
            sums[:64, query_idx, row_idx >> 6] >> (row_idx & 63).astype(np.uint64)
        ) & 1
        products = (
            (bits << np.arange(len(bits), dtype=np.uint64)[:, None])
            .sum(axis=0, dtype=np.uint64)
            .view(np.int64)
        )
        return query_idx, row_idx, products + self._offsets(queries)[query_idx]

    @cached_property
    def _addends(self) -> np.ndarray:
        """The attribute slices, followed by their complements (for negative weights) and zero slices (for padding)."""
        return np.concatenate(
            [self.slices, ~self.slices, np.zeros_like(self.slices[:, :1])], axis=1
        )

    def _offsets(self, queries: np.ndarray) -> np.ndarray:
        """Return the per-query constant that corrects products for the subtracted minimums and the complements."""
        return queries @ self.floors + np.minimum(queries, 0).sum(axis=1) * (
            (1 << len(self.slices)) - 1
        )

    def _weighted_sums(self, queries: np.ndarray) -> np.ndarray:
        """Compute the inner products minus their offsets by shift-and-add, as slices of shape (bit, query, word)."""
        n_bits, n_attrs, n_words = self.slices.shape
        magnitudes = np.abs(queries)
        addend_idx = np.arange(n_attrs) + n_attrs * (queries < 0)
        # Each query's addend indices for each weight bit, padded with the index of the zero slice.
        addends_by_bit = []
        for bit in range(int(magnitudes.max()).bit_length()):
            has_bit = (magnitudes >> bit) & 1 == 1
            addends_by_bit.append(
                np.sort(np.where(has_bit, addend_idx, 2 * n_attrs), axis=1)[
                    :, : has_bit.sum(axis=1).max()
                ].T
            )
        sums = []
        carries = [np.zeros((1, len(queries), n_words), np.uint64)]
        while carries or len(sums) < n_bits + len(addends_by_bit):
            sum_bit = len(sums)
            shifted = [
                self._addends[sum_bit - bit][idx]
                for bit, idx in enumerate(addends_by_bit)
                if 0 <= sum_bit - bit < n_bits
            ]
            sum_slice, carries = _add_bitmaps(
                np.concatenate([*carries, *shifted] or [np.zeros_like(sums[0][None])])
            )
            sums.append(sum_slice)
        return np.stack(sums)


def _add_bitmaps(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sum bitmaps of equal significance in place by carry-save addition. Return the lowest slice and the carries."""
    carries = []
    while len(bitmaps) > 2:
        third = len(bitmaps) // 3
        acc = bitmaps[-3 * third : -2 * third]
        left = bitmaps[-2 * third : -third]
        right = bitmaps[-third:]
        carry = left & right
        left ^= right
        carry |= np.bitwise_and(acc, left, out=right)
        acc ^= left
        carries.append(carry)
        bitmaps = bitmaps[: -2 * third]
    if len(bitmaps) == 2:
        carries.append(bitmaps[:1] & bitmaps[1:])
    return np.bitwise_xor.reduce(bitmaps, axis=0), carries


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    padded = np.zeros((len(flags), -(-flags.shape[1] // 64) * 64), bool)
    padded[:, : flags.shape[1]] = flags
    return np.packbits(padded, axis=1, bitorder="little").view("<u8")


def _unpack_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=1, bitorder="little").view(bool)
