"""Pack document pieces into training sequences using best-fit decreasing bin packing to reduce truncation.

See Ding et al., "Fewer truncations improve language modeling", 2024.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillworks.llm.shipping import ship_library
from tillworks.session import shuffle_partitions
from tillworks.sources.scratch import materialize


def pack_pieces(
    pieces: DataFrame, max_length: int = 2048, shard_pieces: int = 16_384
) -> DataFrame:
    """Assign each row of ``tokenizing.tokenize_into_pieces`` a ``sequence_id`` and a gapless, zero-based ``offset``.

    Pieces are hashed into shards of about ``shard_pieces`` rows, so every shard has the same length distribution, and
    the shards are packed in parallel. This costs about one extra sequence per shard compared with global packing. Spark
    sorts each shard by descending length, and a task keeps only the current shard's open sequences in memory.

    - Only ``doc_id``, ``piece`` and ``length`` are read. Other columns are passed through, so drop any you don't need.
      Existing ``sequence_id`` and ``offset`` columns are replaced.
    - Pieces of equal length are ordered by ``doc_id`` and ``piece``, nulls first. Duplicate rows are each packed, and
      are distributed across shards by their input partition.
    - A length that is null or outside 1 to ``max_length`` gets a null ``sequence_id`` and ``offset``.
    - Empty input returns no rows.
    """
    ship_library(pieces.sparkSession)
    materialized = materialize(pieces.drop("sequence_id", "offset"))
    n_shards = max(1, round(materialized.count() / shard_pieces))
    length = when(col("length").between(1, max_length), col("length")).otherwise(0)
    shard = pmod(
        xxhash64("doc_id", "piece", "length", spark_partition_id()), lit(n_shards)
    ).cast("int")
    sharded = materialized.select(
        struct("*").alias("row"), shard.alias("shard"), length.alias("length")
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, packer = None, None
        for batch in batches:
            shards = batch["shard"].to_numpy()
            lengths = batch["length"].to_numpy()
            placements = np.zeros((batch.num_rows, 2), np.int64)
            for row in np.flatnonzero(lengths).tolist():
                if shards[row] != current_shard:
                    current_shard = shards[row]
                    packer = BestFitPacker(max_length)
                placements[row] = packer.place(int(lengths[row]))
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "sequence_id": pa.array(
                        placements[:, 0] * n_shards + shards, mask=lengths == 0
                    ),
                    "offset": pa.array(placements[:, 1], mask=lengths == 0),
                }
            )

    # Assign shards to partitions round-robin; hash partitioning would cause skew.
    partitioned = sharded.repartitionById(
        min(n_shards, shuffle_partitions(pieces.sparkSession)), "shard"
    )
    ordered = partitioned.sortWithinPartitions(
        "shard", desc("length"), "row.doc_id", "row.piece"
    )
    schema = (
        StructType([sharded.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return ordered.mapInArrow(pack_batches, schema).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate ``pack_pieces`` output into one row per sequence with ``length``, ``ids``, ``doc_ids`` and ``offsets``."""
    grouped = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts"),
    )
    return grouped.select(
        "sequence_id",
        "length",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


class BestFitPacker:
    """Best-fit packer for equal-capacity bins, backed by a segment tree over their free space.

    Leaf ``r`` holds ``r`` if some bin has exactly that much free space and 0 otherwise, and each internal node holds the
    maximum of its children. One root-to-leaf traversal finds the best-fitting bin, regardless of how many bins are open.
    """

    def __init__(self, capacity: int):
        self.capacity, self.n_bins = capacity, 0
        self._first_leaf = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._first_leaf)
        self._bins_by_room: dict[int, list[int]] = defaultdict(list)

    def place(self, size: int) -> tuple[int, int]:
        """Add an item to the fullest bin it fits in, or to a new bin, and return the bin id and the item's offset."""
        if self._tree[1] < size:
            bin_id, free_space = self.n_bins, self.capacity
            self.n_bins += 1
        else:
            free_space = self._least_room_for(size)
            bin_id = self._bins_by_room[free_space].pop()
            self._refresh(free_space)
        if free_space > size:
            self._bins_by_room[free_space - size].append(bin_id)
            self._refresh(free_space - size)
        return bin_id, self.capacity - free_space

    def _least_room_for(self, size: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._tree[2 * node] < size)
        return self._tree[node]

    def _refresh(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        value = free_space if self._bins_by_room[free_space] else 0
        while node and self._tree[node] != value:
            self._tree[node] = value
            node, value = node // 2, max(value, self._tree[node ^ 1])
