"""Skew-resistant running totals, lag/lead values, top-k and latest-row selection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from tillworks.operators.skew import build_hot_key_predicate
from tillworks.sources.scratch import materialize

Expressions = Mapping[str, Column]


def add_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    totals: Expressions | None = None,
    previous: Expressions | None = None,
    following: Expressions | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add window columns partitioned by ``keys`` in ascending ``order``, which must have no ties within a group.

    ``totals`` are running sums of non-null values, up to and including the current row. ``previous`` and ``following``
    are lag and lead values. Without keys the whole table is one group.

    Unskewed groups use a plain window. Hot groups are range-partitioned; each range is windowed independently and then
    adjusted with carry-over values from the group's other ranges. ``df`` is scanned several times, so materialize
    expensive input first, or pass the source table of its keys as ``keys_from``.
    """
    window_columns = _WindowColumns(totals or {}, previous or {}, following or {})
    # Wrap the keys in a struct to make the join null-safe.
    keyed = df.withColumns(
        {"_group": struct(*keys) if keys else lit(0), "_place": struct(*order)}
    )
    if not keys:
        windowed = window_columns.range_by_range(keyed)
    elif (
        is_hot := build_hot_key_predicate(df if keys_from is None else keys_from, keys)
    ) is None:
        windowed = window_columns.within(keyed, keys, order)
    else:
        windowed = window_columns.within(
            keyed.filter(~is_hot), keys, order
        ).unionByName(window_columns.range_by_range(keyed.filter(is_hot)))
    return windowed.drop("_group", "_place")


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_column``.

    For ``k`` under 1,000 Spark applies the limit in every task before the shuffle, so large groups do not cause skew.
    """
    ranked = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(rank_column) <= k)


def latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the row with the greatest ``order`` for each key, using partial aggregation before the shuffle."""
    value_columns = [name for name in df.columns if name != key]
    latest = df.groupBy(key).agg(
        max_by(struct(*value_columns), struct(*order)).alias("_latest")
    )
    return latest.select(key, "_latest.*").select(*df.columns)


@dataclass(frozen=True)
class _WindowColumns:
    """Running total, lag and lead expressions, keyed by output column name."""

    totals: Expressions
    previous: Expressions
    following: Expressions

    def within(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
    ) -> DataFrame:
        """Add the columns using a plain window partitioned by ``keys``."""
        window = Window.partitionBy(*keys).orderBy(*order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.select(
            "*",
            *[
                F.sum(value).over(running_window).alias(name)
                for name, value in self.totals.items()
            ],
            *[
                lag(value).over(window).alias(name)
                for name, value in self.previous.items()
            ],
            *[
                lead(value).over(window).alias(name)
                for name, value in self.following.items()
            ],
        )

    def range_by_range(self, df: DataFrame) -> DataFrame:
        """Add the columns for hot groups by windowing each range partition and applying carry-over values."""
        # Range boundaries are sampled, so materialize the rows to keep them stable across the two passes below.
        partitioned = materialize(
            df.repartitionByRange("_group", "_place").withColumn(
                "_range", spark_partition_id()
            )
        )
        # Wrap lag and lead values in a struct to distinguish "no such row in this range" from a null value.
        wrapped = replace(
            self,
            previous=_wrap_in_structs(self.previous),
            following=_wrap_in_structs(self.following),
        )
        windowed = wrapped.within(partitioned, ["_group", "_range"], ["_place"])
        # There is at most one carry-over row per shuffle partition plus one per hot key, which bounds the broadcast.
        joined = windowed.join(
            broadcast(wrapped.carries(partitioned)), ["_group", "_range"]
        )
        carry = col("_carry")
        return joined.select(
            *df.columns,
            *[
                (col(name) + coalesce(carry[name], lit(0))).alias(name)
                for name in self.totals
            ],
            *[
                coalesce(name, carry[name])["value"].alias(name)
                for name in (*self.previous, *self.following)
            ],
        )

    def carries(self, partitioned: DataFrame) -> DataFrame:
        """Compute carry-over values per group and range: preceding totals and adjacent ranges' boundary values."""
        range_summaries = partitioned.groupBy("_group", "_range").agg(
            *[F.sum(value).alias(name) for name, value in self.totals.items()],
            *[
                max_by(value, "_place").alias(name)
                for name, value in self.previous.items()
            ],
            *[
                min_by(value, "_place").alias(name)
                for name, value in self.following.items()
            ],
        )
        window = Window.partitionBy("_group").orderBy("_range")
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        carry = struct(
            *[F.sum(name).over(preceding_window).alias(name) for name in self.totals],
            *[lag(name).over(window).alias(name) for name in self.previous],
            *[lead(name).over(window).alias(name) for name in self.following],
        )
        return range_summaries.select("_group", "_range", carry.alias("_carry"))


def _wrap_in_structs(expressions: Expressions) -> Expressions:
    return {name: struct(value.alias("value")) for name, value in expressions.items()}
