"""Text shingling, one-permutation MinHash signatures and LSH banding.

All shingles are hashed with one function whose range is split into bins, and the signature is the minimum hash in each
bin (Li, Owen and Zhang, 2012). Each empty bin follows its own probe sequence and copies the value of the first
non-empty bin (Shrivastava, "Optimal densification for fast and accurate minwise hashing", 2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillworks.llm.arrays import GOLDEN_RATIO_64, splitmix64_mix, hash_words


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct shingle hashes. Fewer than ``shingle_size`` words form a single shingle."""
    words, offsets = hash_words(texts)
    hashes = _hash_shingles(words, shingle_size)
    for start, end in pairwise(offsets.tolist()):
        if end - start < shingle_size:
            yield _hash_shingles(words[start:end], max(end - start, 1))
        else:
            sorted_hashes = np.sort(hashes[start : end - shingle_size + 1])
            yield sorted_hashes[
                np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
            ]


def _hash_shingles(words: np.ndarray, shingle_size: int) -> np.ndarray:
    n_shingles = max(len(words) - shingle_size + 1, 0)
    hashes = np.zeros(n_shingles, np.uint64)
    for offset in range(shingle_size):
        hashes = splitmix64_mix(hashes + words[offset : offset + n_shingles])
    return hashes


@dataclass(frozen=True)
class LshBanding:
    """LSH banding scheme for MinHash signatures.

    Two sets with Jaccard similarity ``s`` share a bucket with probability ``1 - (1 - s ** rows) ** bands``. With the
    defaults, the false negative rate is about 1 in 17,000 at a similarity of 0.8, and 1 in 4 million at 0.85.
    """

    bands: int = 32
    rows: int = 6

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the densified signature of a sorted, non-empty shingle set."""
        bin_starts = shingles.searchsorted(self._bin_floors)
        non_empty_bins = np.flatnonzero(
            bin_starts < np.append(bin_starts[1:], len(shingles))
        )
        source_bins = self._probe_order[non_empty_bins].min(axis=0) % len(bin_starts)
        return shingles[bin_starts[source_bins]]

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each signature to one 64-bit bucket per band."""
        salted = splitmix64_mix(
            signatures
            + GOLDEN_RATIO_64 * np.arange(signatures.shape[1], dtype=np.uint64)
        )
        return (
            salted.reshape(-1, self.bands, self.rows)
            .sum(axis=2, dtype=np.uint64)
            .view(np.int64)
        )

    @property
    def n_bins(self) -> int:
        return self.bands * self.rows

    @cached_property
    def _bin_floors(self) -> np.ndarray:
        return np.array(
            [(bin_idx << 64) // self.n_bins for bin_idx in range(self.n_bins)],
            np.uint64,
        )

    @cached_property
    def _probe_order(self) -> np.ndarray:
        """Densification lookup table, where entry ``[source, bin]`` is ``rank * n_bins + source``.

        ``rank`` is the position of ``source`` in the bin's probe sequence. Each bin probes itself first. Independent
        probes then reach the other bins in a random order, which is precomputed here.
        """
        sort_keys = splitmix64_mix(
            GOLDEN_RATIO_64 * np.arange(1, self.n_bins**2 + 1, dtype=np.uint64)
        ).reshape(self.n_bins, -1)
        np.fill_diagonal(sort_keys, 0)
        ranks = sort_keys.argsort(axis=0).argsort(axis=0)
        return (ranks * self.n_bins + np.arange(self.n_bins)[:, None]).astype(
            np.min_scalar_type(self.n_bins**2)
        )
