"""Perfect hashing of known keys to their array positions using multi-level hash tables (Limasset et al., 2017).

A slot that exactly one key hashes to stores that key's position. Colliding keys fall through to the next table until
none remain. Lookups are therefore exact without comparing keys, and most need only a single memory read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillworks.llm.arrays import GOLDEN_RATIO_64

# With at least this many slots per key, each table resolves about 80% of its keys or more.
_SLOTS_PER_KEY = 4
_COLLISION_MARKER = -1
# Small enough for a batch of keys and their slots to fit in the CPU cache.
_HASH_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class PerfectHash:
    tables: list[np.ndarray]

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Build an index of unsigned 64-bit ``keys``, which must be distinct and sorted in ascending order."""
        if (keys[1:] <= keys[:-1]).any():
            raise ValueError("keys must be distinct and in ascending order")
        tables = []
        positions = np.arange(len(keys), dtype=np.min_scalar_type(-len(keys) - 1))
        while len(keys):
            table = np.full(
                1 << (_SLOTS_PER_KEY * len(keys)).bit_length(),
                _COLLISION_MARKER,
                positions.dtype,
            )
            slots = slots_of(keys, len(table), len(tables))
            table[slots] = positions
            table[slots[table.take(slots) != positions]] = _COLLISION_MARKER
            collisions = np.flatnonzero(table.take(slots) == _COLLISION_MARKER)
            keys = keys[collisions]
            positions = positions[collisions]
            tables.append(table)
        return cls(tables)

    def positions(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's position in the original array. All ``keys`` must be present in the index."""
        return np.concatenate(
            [self._from_level(batch, 0) for batch in split_into_batches(keys)]
        )

    def _from_level(self, keys: np.ndarray, level: int) -> np.ndarray:
        if not len(keys):
            return np.empty(0, np.intp)
        table = self.tables[level]
        positions = table.take(slots_of(keys, len(table), level))
        collisions = np.flatnonzero(positions == _COLLISION_MARKER)
        positions[collisions] = self._from_level(keys[collisions], level + 1)
        return positions


def split_into_batches(keys: np.ndarray) -> list[np.ndarray]:
    return np.split(keys, range(_HASH_BATCH_SIZE, len(keys), _HASH_BATCH_SIZE))


def slots_of(keys: np.ndarray, n_slots: int, level: int = 0) -> np.ndarray:
    """Map keys to slots by multiply-shift hashing with an odd multiplier per level. ``n_slots`` must be a power of 2."""
    products = keys * np.uint64(pow(int(GOLDEN_RATIO_64), level + 1, 1 << 64))
    products >>= 65 - n_slots.bit_length()
    return products.view(np.int64)
