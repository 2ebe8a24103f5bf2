"""A size-bounded Bloom filter for dropping non-matching rows before a join's shuffle."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, call_function, lit, shiftright

# Caps the filter at 32 MiB. More keys raise the false positive rate, but the downstream join stays exact.
MAX_WORDS = 1 << 22
KEYS_PER_WORD = 4
# A key's low bits select a 64-bit word, and the six bits at each of these offsets select a bit within it.
_HASH_BIT_OFFSETS = (40, 46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    words: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame) -> BloomFilter:
        """Build a filter from a single-column DataFrame of well-distributed 64-bit hashes. Scans the input twice."""
        key = hashes[0]
        n_words = min(1 << (hashes.count() // KEYS_PER_WORD).bit_length(), MAX_WORDS)
        bit_positions = [
            shiftright(key, offset).bitwiseAND(63).cast("int")
            for offset in _HASH_BIT_OFFSETS
        ]
        mask = reduce(
            lambda acc, bit: acc.bitwiseOR(bit), map(_bit_mask, bit_positions)
        )
        nonzero_words = (
            hashes.groupBy(key.bitwiseAND(n_words - 1)).agg(bit_or(mask)).toArrow()
        )
        words = np.zeros(n_words, np.int64)
        words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        return cls(words.view(np.uint64))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible, but false negatives are not."""
        keys = hashes.view(np.uint64)
        masks = reduce(
            np.bitwise_or,
            [np.uint64(1) << ((keys >> offset) & 63) for offset in _HASH_BIT_OFFSETS],
        )
        return (
            self.words.take(keys.view(np.int64) & (len(self.words) - 1)) & masks
            == masks
        )


def _bit_mask(place: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), place)
