"""A read-only string-to-string map shared between tasks through memory-mapped files.

Entries are sorted by the 64-bit xxhash of their key and range-partitioned into part files. Each executor fetches the
files once and all its workers map the same pages, so even millions of entries add no heap usage or load time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from tillworks.llm.arrays import concat_ranges
from tillworks.llm.shipping import ship_library
from tillworks.sources.scratch import new_scratch_path

PART_BYTES = 64 << 20
# Per-entry overhead on top of the key and value strings: the digest and two offsets.
ENTRY_BYTES = 16
# Matches the seed of Spark's built-in xxhash64.
_HASH_SEED = 42


@dataclass(frozen=True)
class DigestArray:
    """A handle that tasks use to look up keys. ``mask`` selects the hash bits that form the digest."""

    parts: tuple[str, ...]
    mask: int = -1

    @classmethod
    def build(cls, entries: DataFrame, n_bytes: int, mask: int = -1) -> DigestArray:
        """Write entries to sorted part files and distribute them for the executors to memory-map.

        ``entries`` must have a unique ``key`` and a ``value``. ``n_bytes`` is their approximate total size.
        """
        spark = entries.sparkSession
        ship_library(spark)
        output_dir = new_scratch_path(spark, "digests")
        hashed = entries.selectExpr(
            f"xxhash64(key) & {mask}L AS digest", "key", "value"
        )
        sorted_entries = hashed.repartitionByRange(
            n_bytes // PART_BYTES + 1, "digest"
        ).sortWithinPartitions("digest")
        # The text writer stores a single value byte for byte, and the Arrow stream reader ignores the trailing newline.
        parts = sorted_entries.mapInArrow(_serialize_to_arrow_stream, "part binary")
        parts.selectExpr("cast(part AS string)").write.text(
            output_dir, compression="none"
        )
        paths = sorted(spark.read.text(output_dir).inputFiles())
        for path in paths:
            spark.sparkContext.addFile(path)
        return cls(tuple(path.rpartition("/")[2] for path in paths), mask)

    def get(self, keys: Sequence[str]) -> np.ndarray:
        """Return the value for each key, or None if the key is not found."""
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(key.encode(), _HASH_SEED) for key in keys),
            np.uint64,
            len(keys),
        )
        digests = hashes.view(np.int64) & self.mask
        lookup_keys = pa.array(keys, pa.large_string())
        values = np.full(len(keys), None, object)
        for part in self._mapped:
            part_digests = part["digest"].to_numpy()
            in_range_idx = np.flatnonzero(
                (part_digests[0] <= digests) & (digests <= part_digests[-1])
            )
            starts = np.searchsorted(part_digests, digests[in_range_idx], "left")
            n_candidates = (
                np.searchsorted(part_digests, digests[in_range_idx], "right") - starts
            )
            key_idx = np.repeat(in_range_idx, n_candidates)
            entry_idx = concat_ranges(starts, n_candidates)
            # Digests can collide, so confirm each match against the stored key.
            is_match = pc.equal(
                part["key"].take(entry_idx), lookup_keys.take(key_idx)
            ).to_numpy(zero_copy_only=False)
            values[key_idx[is_match]] = (
                part["value"].take(entry_idx[is_match]).to_numpy(zero_copy_only=False)
            )
        return values

    @cached_property
    def _mapped(self) -> list[pa.RecordBatch]:
        files = [pa.memory_map(SparkFiles.get(name)) for name in self.parts]
        return [
            pa.ipc.open_stream(file).read_next_batch() for file in files if file.size()
        ]


def _serialize_to_arrow_stream(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Serialize a sorted partition as one uncompressed record batch. Empty partitions yield nothing."""
    if non_empty_batches := [batch for batch in batches if batch.num_rows]:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, non_empty_batches[0].schema) as writer:
            writer.write_table(
                pa.Table.from_batches(non_empty_batches).combine_chunks()
            )
        yield pa.record_batch({"part": [sink.getvalue().to_pybytes()]})
