"""Sigma clipping: iteratively remove outliers from each group until none remain."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, sqrt, struct, when

from tillworks.operators.joins import lookup, union_all
from tillworks.sources.scratch import ScratchTable, materialize

# A group with at most this many distinct values runs all its iterations in a single task.
MAX_VALUES_PER_TASK = 500_000
# Relative tolerance for floating-point error. Values that exceed the limit by less than this fraction are kept.
TOLERANCE = 1e-9

_RESULT_SCHEMA = "kept_count bigint, mean double, lowest double, highest double"


def sigma_clip(
    df: DataFrame,
    group_col: str,
    value_col: str,
    n_sigma: float,
    max_values: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Return per-group ``kept_count``, ``discarded_count`` and the ``mean``, ``lowest`` and ``highest`` kept value.

    Each iteration discards finite values more than ``n_sigma`` population standard deviations from the mean of the
    remaining values. Null keys form their own group. All work is done on counts of distinct values. Groups with more
    than ``max_values`` distinct values are clipped using distributed aggregations.
    """
    if n_sigma < 1:
        raise ValueError("fewer than one standard deviation could discard every value")
    finite_df = df.where(F.abs(value_col) < float("inf"))
    # Wrap the group key in a struct to make joins on it null-safe.
    distinct_values = finite_df.groupBy(
        struct(group_col).alias("group"), col(value_col).alias("value")
    )
    histogram = materialize(distinct_values.agg(F.count("*").alias("copies")))
    sizes = histogram.groupBy("group").agg(
        F.sum("copies").alias("total"), F.count("*").alias("distinct_values")
    )
    large_groups = sizes.where(col("distinct_values") > max_values).select("group")

    max_z_score = n_sigma * (1 + TOLERANCE)
    results = []
    if not large_groups.isEmpty():
        large_groups = materialize(large_groups)
        results.append(
            _clip_distributed(
                lookup(histogram, large_groups, "group", "left_semi"), max_z_score
            )
        )
        histogram = lookup(histogram, large_groups, "group", "left_anti")
    schema = f"key {df.schema[group_col].dataType.simpleString()}, {_RESULT_SCHEMA}"
    small_groups = histogram.select(
        col("group")[group_col].alias("key"), "value", "copies"
    )
    clipped = small_groups.groupBy("key").applyInPandas(
        _make_group_clipper(max_z_score), schema
    )
    results.append(
        clipped.withColumn("group", struct(col("key").alias(group_col))).drop("key")
    )

    discarded_count = (col("total") - col("kept_count")).alias("discarded_count")
    stats_df = union_all(results).join(sizes, "group")
    return stats_df.select(
        "group.*", "kept_count", discarded_count, "mean", "lowest", "highest"
    )


def _make_group_clipper(max_z_score: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build the function that clips one group's histogram. As a closure, it runs on executors without this package."""

    def clip(histogram: pd.DataFrame) -> pd.DataFrame:
        ordered = histogram.sort_values("value")
        values = ordered["value"].to_numpy()
        counts = ordered["copies"].to_numpy()
        while True:
            weights = counts / counts.sum()
            mean = (weights * values).sum()
            distance = abs(values - mean)
            is_inlier = distance <= max_z_score * (weights * distance**2).sum() ** 0.5
            if is_inlier.all() or not is_inlier.any():
                stats = {
                    "kept_count": counts.sum(),
                    "mean": mean,
                    "lowest": values[0],
                    "highest": values[-1],
                }
                return ordered[["key"]].head(1).assign(**stats)
            values = values[is_inlier]
            counts = counts[is_inlier]

    return clip


def _clip_distributed(histogram: DataFrame, max_z_score: float) -> DataFrame:
    """Sigma clip using distributed aggregations. Kept values always form a range, so only its bounds are tracked."""
    value, count = col("value"), col("copies")

    def compute_stats(inliers: DataFrame) -> DataFrame:
        # Sums are centered on the previous iteration's mean. If that is far from the new mean they are not
        # ``precise``, and the next iteration recomputes them without clipping.
        shift = F.sum(count * (value - col("mean"))) / F.sum(count)
        variance = (
            F.sum(count * F.pow(value - col("mean"), 2)) / F.sum(count) - shift * shift
        )
        return inliers.groupBy("group").agg(
            F.sum(count).alias("kept_count"),
            (F.max("mean") + shift).alias("mean"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
            (max_z_score * sqrt(greatest(variance, lit(0.0)))).alias("limit"),
            (
                (shift * shift <= variance) | (F.max("mean") + shift == F.max("mean"))
            ).alias("precise"),
        )

    def is_outlier(column_name: str) -> Column:
        return col("precise") & (F.abs(col(column_name) - col("mean")) > col("limit"))

    has_variance = col("lowest") < col("highest")
    needs_iteration = has_variance & (
        ~col("precise") | is_outlier("lowest") | is_outlier("highest")
    )
    state = ScratchTable(compute_stats(histogram.withColumn("mean", lit(0.0))))
    while not state.rows.where(needs_iteration).isEmpty():
        candidates = lookup(histogram, state.rows.where(needs_iteration), "group")
        inliers = candidates.where(
            value.between(col("lowest"), col("highest")) & ~is_outlier("value")
        )
        prev_state = state
        state = ScratchTable(
            compute_stats(inliers).unionByName(state.rows.where(~needs_iteration))
        )
        prev_state.discard()
    mean = when(has_variance, col("mean")).otherwise(col("lowest"))
    return state.rows.select(
        "group", "kept_count", mean.alias("mean"), "lowest", "highest"
    )
