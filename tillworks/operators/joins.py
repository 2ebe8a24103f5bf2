"""Many-to-one joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
)
from pyspark.sql.types import IntegralType

from tillworks.functions.columns import any_of
from tillworks.operators.skew import (
    HotValues,
    fits_broadcast,
    build_hot_key_predicate,
    is_small,
)
from tillworks.session import shuffle_partitions
from tillworks.sources.scratch import materialize

# Salts are hash-partitioned, so several per task are needed to balance the load.
SALTS_PER_TASK = 4
MAX_KEY_RANGES = 32

_SALT = "_salt"
# Ids are grouped into buckets of width 2 ** bits, which are widened until at most _MAX_CELLS need to be collected.
_CELL_BITS, _MAX_CELLS = 10, 50_000


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | HotValues | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one or a few rows per key. ``how`` is inner, left, left_semi or left_anti.

    A lookup table within Spark's broadcast threshold needs no shuffle. Otherwise ``df`` is sampled to detect hot keys,
    including null. Their rows are salted across all tasks, and only the matching lookup rows are replicated.
    Adaptive query execution alone would miss this skew when the lookup table is itself an aggregate. Filter ``df``
    first, as Spark does not push predicates below the salt.

    If ``df`` is the output of another join, pass the source table of its keys as ``keys_from`` to size and sample
    that instead. For several joins on keys of one table, pass its ``HotValues`` so that it is sampled only once.

    Spark sizes a join's tasks by their input. If the output is much larger, set ``tasks`` to control parallelism.
    """

    def maybe_repartition(side: DataFrame, *columns: str) -> DataFrame:
        return side.repartition(tasks, *columns) if tasks else side

    keys = [on] if isinstance(on, str) else list(on)
    hot_values = keys_from if isinstance(keys_from, HotValues) else None
    key_source = df if keys_from is None or hot_values else keys_from
    if is_small(hot_values.table if hot_values else key_source):
        # Spark can broadcast the left side only for an inner join; the others would shuffle the whole lookup table.
        return df.join(
            (
                lookup_df
                if how == "inner"
                else prefilter_by_keys(key_source, lookup_df, *keys)
            ),
            keys,
            how,
        )
    # Equal keys of different types hash differently, so they cannot be salted consistently.
    if (
        fits_broadcast(lookup_df)
        or df.select(*keys).dtypes != lookup_df.select(*keys).dtypes
    ):
        return maybe_repartition(df).join(lookup_df, keys, how)
    is_hot = (
        hot_values.test(*keys)
        if hot_values
        else build_hot_key_predicate(key_source, keys)
    )
    if is_hot is None:
        return maybe_repartition(df, *keys).join(lookup_df, keys, how)

    num_salts = when(
        is_hot, SALTS_PER_TASK * shuffle_partitions(df.sparkSession)
    ).otherwise(1)
    # Salting by input partition id spreads even identical rows and, unlike a random salt, is stable across retries.
    salted = df.withColumn(_SALT, pmod(spark_partition_id(), num_salts))
    replicated = lookup_df.withColumn(_SALT, explode(sequence(lit(0), num_salts - 1)))
    return (
        maybe_repartition(salted, *keys, _SALT)
        .join(replicated, [*keys, _SALT], how)
        .drop(_SALT)
    )


def lookup_aggregate(
    df: DataFrame,
    aggregate_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | HotValues | None = None,
) -> DataFrame:
    """Run ``lookup`` against an aggregate that is likely, but not guaranteed, to be much smaller than its input.

    Spark estimates an aggregate's size from its input and would plan a shuffle join. Before a large join the
    aggregate is therefore materialized, so that its actual size determines whether it is broadcast.
    """
    return lookup(
        df,
        aggregate_df if is_small(df) else materialize(aggregate_df),
        on,
        how,
        keys_from,
    )


def prefilter_by_keys(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Semi-join a large, unskewed table to the keys in ``df``. For a small ``df``, it is scanned but not shuffled."""
    if is_small(lookup_df) or fits_broadcast(lookup_df):
        return lookup_df
    distinct_keys = materialize(df.select(*keys).distinct())
    return filter_by_key_ranges(distinct_keys, lookup_df, keys[-1]).join(
        distinct_keys, list(keys), "left_semi"
    )


def filter_by_key_ranges(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Filter a large table to a few key ranges covering all ids in ``df``, to enable file skipping.

    Ranges are split at the widest gaps between ids, so a late-arriving row among recent ones gets its own range.
    """
    if is_small(lookup_df) or not isinstance(
        lookup_df.schema[key].dataType, IntegralType
    ):
        return lookup_df
    ids = df.select(col(key).cast("long")).dropna()
    for bits in range(_CELL_BITS, 64, _CELL_BITS):
        buckets = (
            ids.groupBy(shiftright(key, bits))
            .agg(F.min(key), F.max(key))
            .take(_MAX_CELLS + 1)
        )
        if len(buckets) <= _MAX_CELLS:
            break
    if not buckets:
        return lookup_df.limit(0)
    _, min_ids, max_ids = zip(*sorted(buckets))
    starts = sorted(
        nlargest(
            MAX_KEY_RANGES - 1,
            range(1, len(buckets)),
            key=lambda i: min_ids[i] - max_ids[i - 1],
        )
    )
    spans = pairwise([0, *starts, len(buckets)])
    return lookup_df.filter(
        any_of(
            col(key).between(min_ids[start], max_ids[end - 1]) for start, end in spans
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_labelled(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, adding each one's name in a leading ``label_column``."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )
