"""Exact top-k inner product search over quantised vectors, using a bit-sliced index."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    transform,
    xxhash64,
    zeroifnull,
)

from tillworks.llm.arrays import to_padded_matrix
from tillworks.llm.bit_slices import BitSlicedIndex
from tillworks.llm.shipping import ship_library
from tillworks.operators.ordered import top_k_per_group
from tillworks.session import shuffle_partitions
from tillworks.sources.scratch import materialize

# Each task searches one index block with one query block. These are approximate block size limits, in vector
# components. Index blocks shrink, down to the minimum, if cores would otherwise be idle.
MAX_BLOCK_VALUES = 1 << 22
MIN_BLOCK_VALUES = 1 << 17
QUERY_BLOCK_VALUES = 1 << 18


def top_k_by_inner_product(
    vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0
) -> DataFrame:
    """Return the ``k`` highest-scoring vectors per query as ``query_id``, ``rank`` (1-based), ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``embedding`` columns. Each component ``x`` is quantised to ``floor(scale * x)``,
    and the score is the inner product of these integers. Neither input is broadcast: every query block is paired with
    every index block, and each such tile emits at most ``k`` rows per query.

    - A query never matches a row with its own id. Ties go to the smaller id. If there are fewer than ``k`` candidates,
      all are returned.
    - A row is skipped if its id or vector is null, if a component is null or not finite, or if its score with itself
      is 2^62 or more, which prevents overflow. Shorter vectors are zero-padded.
    - Duplicate vectors and duplicate queries are treated as separate rows.
    - Either input may be empty. Extra columns are ignored.
    """
    if k < 1:
        raise ValueError("k is at least 1")
    ship_library(vectors.sparkSession)
    index_rows = _quantise_vectors(vectors, scale)
    query_rows = _quantise_vectors(queries, scale)
    n_tasks = shuffle_partitions(vectors.sparkSession)
    n_values = _count_values(index_rows)
    n_blocks = max(
        math.ceil(n_values / MAX_BLOCK_VALUES),
        min(n_values // MIN_BLOCK_VALUES, n_tasks),
        1,
    )
    n_query_blocks = max(math.ceil(_count_values(query_rows) / QUERY_BLOCK_VALUES), 1)

    # Blocks and tiles are few and evenly sized, so assign them round-robin; hash partitioning would cause skew.
    def group_by_tile(df: DataFrame) -> GroupedData:
        task = (
            (col("block").cast("long") * n_query_blocks + col("query_block")) % n_tasks
        ).cast("int")
        partitioned = df.withColumn("task", task).repartitionById(
            min(n_tasks, n_blocks * n_query_blocks), "task"
        )
        return partitioned.groupBy("task", "block", "query_block")

    blocks = (
        _assign_blocks(index_rows, "block", n_blocks)
        .repartitionById(min(n_tasks, n_blocks), "block")
        .groupBy("block")
    )
    schema = "block int, ids array<long>, floors array<long>, slices binary"
    index = _replicate_across_blocks(
        materialize(blocks.applyInArrow(_build_block_index, schema)),
        "query_block",
        n_query_blocks,
    )
    replicated_queries = _replicate_across_blocks(
        _assign_blocks(query_rows, "query_block", n_query_blocks), "block", n_blocks
    )
    candidates = (
        group_by_tile(index)
        .cogroup(group_by_tile(replicated_queries))
        .applyInArrow(
            lambda block, query_block: _search_tile(block, query_block, k),
            "row long, query_id long, vec_id long, score long",
        )
    )
    top_matches = top_k_per_group(
        candidates, ["row"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _quantise_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """Drop invalid rows, assign unique row ids and quantise the components to integers."""
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    # Also rejects null and NaN components: a null makes the sum null, and NaN compares greater than any number.
    is_in_range = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x) < 2.0**62
    return materialize(
        vectors.filter(col("vec_id").isNotNull() & is_in_range).select(
            monotonically_increasing_id().alias("row"),
            col("vec_id").cast("long"),
            transform(scaled, lambda x: floor(x)).alias("values"),
        )
    )


def _count_values(rows: DataFrame) -> int:
    return rows.agg(zeroifnull(F.sum(size("values") + 1))).first()[0]


def _assign_blocks(rows: DataFrame, name: str, n_blocks: int) -> DataFrame:
    return rows.withColumn(name, pmod(xxhash64("row"), lit(n_blocks)).cast("int"))


def _replicate_across_blocks(rows: DataFrame, name: str, n_blocks: int) -> DataFrame:
    return rows.withColumn(name, explode(sequence(lit(0), lit(n_blocks - 1))))


def _build_block_index(rows: pa.Table) -> pa.Table:
    """Build a block's index and return it as a single row. Vectors are sorted by id to break ties."""
    rows = rows.sort_by("vec_id")
    values = rows["values"].combine_chunks()
    index = BitSlicedIndex.of(
        to_padded_matrix(values, max(pc.max(pc.list_value_length(values)).as_py(), 1))
    )
    return pa.table(
        {
            "block": rows["block"][:1],
            "ids": [rows["vec_id"].to_numpy()],
            "floors": [index.floors],
            "slices": [index.slices.tobytes()],
        }
    )


def _search_tile(block: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    results = [np.empty((4, 0), np.int64)]
    if block.num_rows and queries.num_rows:
        ids, floors = (block[name][0].values.to_numpy() for name in ("ids", "floors"))
        slices = np.frombuffer(block["slices"][0].as_py(), "<u8").reshape(
            -1, len(floors), math.ceil(len(ids) / 64)
        )
        index = BitSlicedIndex(floors, slices)
        row_ids = queries["row"].to_numpy()
        query_ids = queries["vec_id"].to_numpy()
        weights = to_padded_matrix(queries["values"].combine_chunks(), len(floors))
        for start in range(0, len(row_ids), index.queries_at_once):
            batch = slice(start, start + index.queries_at_once)
            query_idx, vector_idx, scores = index.top_k(
                weights[batch], ids != query_ids[batch, None], k
            )
            results.append(
                np.stack(
                    [
                        row_ids[batch][query_idx],
                        query_ids[batch][query_idx],
                        ids[vector_idx],
                        scores,
                    ]
                )
            )
    return pa.table(
        list(np.concatenate(results, axis=1)), ["row", "query_id", "vec_id", "score"]
    )
