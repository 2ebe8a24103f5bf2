"""Per-document sums of word or n-gram weights from a model table of any size.

Word frequencies are so skewed that a plain join would shuffle several times the corpus size and send every "the" to
one task. Features are therefore handled in three ways:

- Features missing from the table are dropped map-side by a Bloom filter.
- The most frequent features, up to ``MAX_FREQUENT``, are broadcast and summed map-side.
- The rest, a few percent of all occurrences, go through a shuffle join with the table.

Weights are integers, so the sum does not depend on which path a feature takes or how the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    lit,
    log2,
    rint,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tillworks.llm.arrays import CHUNK_BYTES, to_list_array, row_sums, iter_text_chunks
from tillworks.llm.bloom import BloomFilter
from tillworks.llm.shipping import ship_library
from tillworks.operators.joins import lookup
from tillworks.sources.scratch import materialize

# Caps the broadcast features and their weights at 32 MiB.
MAX_FREQUENT = 1 << 21
# Below this many uses, joining a feature is cheaper than broadcasting it.
MIN_FREQUENT_USES = 5
# Fixed-point scale: the integer that represents a weight of 1.
WEIGHT_SCALE = 1 << 30


@dataclass(frozen=True)
class Features:
    """Feature hashes for a batch of documents as a ragged array, plus any extra columns computed during extraction."""

    hashes: np.ndarray
    offsets: np.ndarray
    measures: dict[str, np.ndarray]


def quantize_weight(value: Column) -> Column:
    return rint(value * WEIGHT_SCALE).cast("long")


def sum_weights(
    docs: DataFrame,
    model: DataFrame,
    extract_features: Callable[[pa.RecordBatch], Features],
    measures_schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace each document's text with its number of matched features, ``n_found``, and their ``total`` weight.

    ``docs`` has the columns ``text`` and ``key`` (see ``documents.row_key``). ``model`` is a materialized table with
    one row per ``feature``, its ``weight`` from ``quantize_weight``, and ``uses``, its estimated lookup count.
    ``extract_features`` is called on chunks of ``docs``, and ``measures_schema`` is the DDL schema of the extra columns
    it returns.
    """
    ship_library(docs.sparkSession)
    sc = docs.sparkSession.sparkContext
    model_broadcast = sc.broadcast(
        (BloomFilter.of(model.select("feature")), _collect_frequent_weights(model))
    )

    def sum_frequent_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bloom_filter, frequent_weights = model_broadcast.value
        # get_indexer returns -1 for rare features, which selects this trailing zero weight.
        weights = np.append(frequent_weights.to_numpy(), 0)
        for chunk in iter_text_chunks(batches, chunk_bytes):
            features = extract_features(chunk)
            candidates = np.flatnonzero(bloom_filter.may_hold(features.hashes))
            hashes = features.hashes.view(np.int64)[candidates]
            offsets = np.searchsorted(candidates, features.offsets)
            weight_idx = frequent_weights.index.get_indexer(hashes)
            rare_idx = np.flatnonzero(weight_idx < 0)
            rare_offsets = np.searchsorted(rare_idx, offsets)
            yield pa.record_batch(
                {
                    **{
                        name: chunk[name]
                        for name in chunk.schema.names
                        if name != "text"
                    },
                    **features.measures,
                    "n_found": np.diff(offsets - rare_offsets),
                    "weight": row_sums(weights[weight_idx], offsets),
                    "rare": to_list_array(hashes[rare_idx], rare_offsets),
                }
            )

    new_fields = StructType.fromDDL(
        f"{measures_schema}, n_found long, weight long, rare array<long>"
    )
    partial_sums = materialize(
        docs.mapInArrow(
            sum_frequent_weights, StructType([*docs.drop("text").schema, *new_fields])
        )
    )
    model_broadcast.destroy()
    joined = lookup(
        partial_sums.drop("rare"),
        materialize(_sum_rare_weights(partial_sums, model)),
        "key",
        "left",
    )
    totals = {
        "n_found": col("n_found") + zeroifnull("n_rare"),
        "total": (col("weight") + zeroifnull("rare_weight")) / WEIGHT_SCALE,
    }
    return joined.withColumns(totals).drop("weight", "n_rare", "rare_weight")


def _collect_frequent_weights(model: DataFrame) -> pd.Series:
    """Collect the most frequent features' weights, indexed by feature, using a histogram to pick the cutoff first."""
    candidates = model.where(col("uses") >= MIN_FREQUENT_USES)
    frequency_bucket = floor(4 * log2("uses"))
    histogram = dict(candidates.groupBy(frequency_bucket).count().collect())
    remaining, is_frequent = MAX_FREQUENT, lit(True)
    for bucket, size in sorted(histogram.items(), reverse=True):
        if size > remaining:
            # Features are hashes, so a hash range samples the fraction of this bucket that still fits.
            is_frequent = (frequency_bucket > bucket) | (
                (frequency_bucket == bucket)
                & (col("feature") < (remaining << 64) // size - (1 << 63))
            )
            break
        remaining -= size
    rows = (
        candidates.where(is_frequent)
        .select("feature", "weight")
        .toArrow()[:MAX_FREQUENT]
    )
    return pd.Series(rows["weight"].to_numpy(), rows["feature"].to_numpy(), np.int64)


def _sum_rare_weights(partial_sums: DataFrame, model: DataFrame) -> DataFrame:
    """Return the count and total weight of matched rare features per key, counting duplicate rows once."""
    rare_features = partial_sums.select("key.*", explode("rare").alias("feature"))
    # A rare feature can still be a hot key if its text is heavily duplicated. No aggregation on the join key follows,
    # so Spark can split skewed partitions in this join.
    matched = rare_features.join(model, "feature").select("doc_id", "digest", "weight")
    # Add one null weight per input row to count the rows that share a key.
    sums = (
        matched.unionByName(partial_sums.select("key.*"), allowMissingColumns=True)
        .groupBy("doc_id", "digest")
        .agg(
            expr("count(weight) div count_if(weight IS NULL)").alias("n_rare"),
            expr("sum(cast(weight AS decimal(18))) div count_if(weight IS NULL)").alias(
                "rare_weight"
            ),
        )
    )
    return sums.select(struct("doc_id", "digest").alias("key"), "n_rare", "rare_weight")
