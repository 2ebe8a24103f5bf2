"""Deterministic stratified sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    least,
    lit,
    log,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from tillworks.functions.columns import row_fingerprint, named, nan_to_null
from tillworks.operators.joins import lookup_aggregate
from tillworks.operators.ordered import top_k_per_group

_MANTISSA = 1 << 52


def sample_per_group(
    df: DataFrame, group_column: str, sample_size: int, seed: int, count_as: str
) -> DataFrame:
    """Sample exactly ``sample_size`` rows per group, adding the group's total row count as ``count_as``.

    Smaller groups are returned in full. Null forms its own group, and each duplicate row is a separate candidate.
    The sample depends only on the seed and row content, not on partitioning. Sampling runs on row fingerprints,
    and only the selected rows are fetched in full.
    """
    hashed_df = df.select(
        *[nan_to_null(field).alias(field.name) for field in df.schema],
        row_fingerprint(df.schema).alias("_row"),
    )
    # Wrap the group key in a struct to make the join null-safe.
    stratum = struct(named(group_column)).alias("_group")
    duplicate_counts = hashed_df.groupBy(stratum, "_row").agg(
        count("*").alias("_copies")
    )
    sample_keys = duplicate_counts.select(
        "_group",
        "_row",
        explode(_smallest_sample_keys(sample_size, seed)).alias("_ticket"),
    )
    sampled_fingerprints = (
        top_k_per_group(
            sample_keys, ["_group"], ["_ticket", "_row"], sample_size, "_rank"
        )
        .groupBy("_group", "_row")
        .agg(count("*").alias("_times"))
        .join(df.groupBy(stratum).agg(count("*").alias(count_as)), "_group")
        .drop("_group")
    )
    sampled_df = lookup_aggregate(hashed_df, sampled_fingerprints, "_row").distinct()
    return sampled_df.withColumn("_times", explode(sequence(lit(1), "_times"))).drop(
        "_row", "_times"
    )


def _smallest_sample_keys(sample_size: int, seed: int) -> Column:
    """Generate the smallest ``sample_size`` exponentially distributed sample keys among a row's duplicates.

    The gaps between consecutive order statistics are also exponential, with a rate equal to the number of remaining
    duplicates (Rényi, 1953). A row with a billion duplicates therefore needs only ``sample_size`` random draws.
    """

    def add_gap(acc: Column, index: Column) -> Column:
        uniform = (
            pmod(xxhash64("_row", index, lit(seed)), lit(_MANTISSA)) + 0.5
        ) / _MANTISSA
        return acc - log(uniform) / (col("_copies") - index)

    indexes = sequence(lit(0), least("_copies", lit(sample_size)) - 1)
    return transform(
        indexes,
        lambda end_index: aggregate(sequence(lit(0), end_index), lit(0.0), add_gap),
    )
