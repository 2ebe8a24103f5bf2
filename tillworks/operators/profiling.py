"""Data profiling for tables with any schema. The number of scans is independent of the number of columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    posexplode,
    stddev_samp,
    struct,
    when,
    xxhash64,
)

from tillworks.functions.columns import (
    normalize_for_hashing,
    named,
    numeric_columns,
    nan_to_null,
    text_columns,
)
from tillworks.operators.joins import lookup_aggregate
from tillworks.operators.ordered import add_window_columns
from tillworks.operators.skew import HotValues
from tillworks.sources.scratch import materialize

# HyperLogLog sketches with 2^14 registers take 16 KB at most and have a standard error of 0.8%.
HLL_PRECISION = 14
# Parallelism is increased so that each task handles at most about this many distinct values.
VALUES_PER_TASK = 2_000_000


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``. Without it the rows are arbitrary, as DataFrames are unordered."""
    return (df.orderBy(*map(named, order_by)) if order_by else df).limit(n)


def shape(df: DataFrame) -> DataFrame:
    """Return one row with the row and column counts."""
    return df.agg(
        count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
    )


def schema_table(df: DataFrame) -> DataFrame:
    """Return the name, position and type of each column without reading any data."""
    columns = [
        (name, position, dtype)
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    return df.sparkSession.createDataFrame(
        columns, "column_name string, position int, dtype string"
    )


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Select either the ``numeric`` columns or the ``text`` columns, which include booleans."""
    selector = {"numeric": numeric_columns, "text": text_columns}[kind]
    return df.select(*map(named, selector(df)))


def aggregate_per_column(
    df: DataFrame, **aggregates: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per column with its name, position and type, the table's ``row_count`` and the given aggregates.

    Each aggregate receives the column with missing values as null, and must return the same type for all columns.
    """
    profiles = [
        struct(
            lit(field.name).alias("column_name"),
            lit(position).alias("position"),
            lit(field.dataType.simpleString()).alias("dtype"),
            count("*").alias("row_count"),
            *[
                agg_fn(normalize_for_hashing(field)).alias(name)
                for name, agg_fn in aggregates.items()
            ],
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def info(df: DataFrame) -> DataFrame:
    """Return each column's type, non-null count and null count."""
    column_stats = aggregate_per_column(df, non_null_count=count)
    return column_stats.withColumn(
        "null_count", col("row_count") - col("non_null_count")
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return the number of missing values in each column."""
    return info(df).select("column_name", "null_count")


def distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's null count and exact count of distinct non-null values.

    With ``count_distinct``, a task holds every distinct value it reads. Here only low-cardinality columns and the hot
    values of other columns are deduplicated map-side. Values are then repartitioned according to their total
    cardinality. An initial scan estimates that cardinality, which affects partitioning but never the result.
    """
    column_stats = materialize(
        aggregate_per_column(
            df,
            null_count=lambda value: count_if(value.isNull()),
            estimate=approx_count_distinct,
        )
    )
    estimates = {str(row.position): row.estimate for row in column_stats.collect()}
    normalized = df.select(
        *[
            normalize_for_hashing(field).alias(str(position))
            for position, field in enumerate(df.schema, start=1)
        ]
    )
    high_cardinality = [
        name
        for name, estimate in estimates.items()
        if estimate * len(estimates) > VALUES_PER_TASK
    ]
    hot_values, dedup_predicates = HotValues(normalized, high_cardinality), {
        name: lit(name not in high_cardinality) for name in normalized.columns
    }
    dedup_predicates |= {
        name: is_hot
        for name in high_cardinality
        if (is_hot := hot_values.test(name)) is not None
    }

    unpivoted = _unpivot_values(normalized, dedup_predicates).distinct()
    if high_cardinality:
        num_partitions = max(
            df.sparkSession.sparkContext.defaultParallelism,
            1 + sum(estimates.values()) // VALUES_PER_TASK,
        )
        unpivoted = unpivoted.union(
            _unpivot_values(
                normalized, {name: ~dedup_predicates[name] for name in high_cardinality}
            )
        )
        unpivoted = unpivoted.repartition(num_partitions, *unpivoted.columns).distinct()
    profiles = column_stats.join(
        unpivoted.groupBy("position").count(), "position", "left"
    )
    distinct_count = coalesce("count", lit(0)).alias("distinct_count")
    return profiles.select(
        "column_name", "position", "row_count", "null_count", distinct_count
    ).orderBy("position")


def _unpivot_values(df: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """Unpivot the non-null values that match their column's predicate. Input columns are named by ``position``.

    The result has one value column per data type, so values keep their original comparison semantics.
    """
    dtypes = list(dict.fromkeys(field.dataType for field in df.schema))

    def build_value_struct(name: str) -> Column:
        position = when(named(name).isNotNull() & predicates[name], int(name)).alias(
            "position"
        )
        typed_values = [
            named(name) if dtype == df.schema[name].dataType else lit(None).cast(dtype)
            for dtype in dtypes
        ]
        return struct(
            position,
            *[
                value.alias(f"value_{index}")
                for index, value in enumerate(typed_values)
            ],
        )

    return df.select(inline(array(*map(build_value_struct, predicates)))).filter(
        col("position").isNotNull()
    )


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's non-null count and approximate distinct count. Only sketches are shuffled."""

    def estimate_cardinality(value: Column) -> Column:
        # Hash the values first, because the sketch supports few types and ignores empty strings.
        sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), HLL_PRECISION)
        return least(hll_sketch_estimate(sketch), count(value))

    column_stats = aggregate_per_column(
        df, present_count=count, distinct_estimate=estimate_cardinality
    )
    return column_stats.select("column_name", "present_count", "distinct_estimate")


def describe_numeric(df: DataFrame) -> DataFrame:
    """Return the count, mean, sample standard deviation, minimum, exact median and maximum of each numeric column."""
    names = numeric_columns(df)
    if not names:
        raise ValueError("the table has no numeric column")
    numeric_df = df.select(
        *[nan_to_null(df.schema[name]).cast("double").alias(name) for name in names]
    )
    summary = aggregate_per_column(
        numeric_df,
        present_count=count,
        mean_value=avg,
        stddev_value=stddev_samp,
        min_value=F.min,
        max_value=F.max,
    )
    unpivoted = numeric_df.select(
        posexplode(array(*map(named, names))).alias("index", "value")
    )
    medians = exact_medians(unpivoted, "index", "value").select(
        (col("index") + 1).alias("position"), "median"
    )
    return summary.join(medians, "position", "left").select(
        "column_name",
        "present_count",
        (col("row_count") - col("present_count")).alias("missing_count"),
        "mean_value",
        "stddev_value",
        "min_value",
        col("median").alias("median_value"),
        "max_value",
    )


def exact_medians(rows: DataFrame, key: str, value_column: str) -> DataFrame:
    """Return the exact ``median`` of the non-null values for each non-null key.

    Spark's built-in ``median`` collects a key's distinct values in one task. This ranks them across tasks instead.
    """
    value_counts = (
        rows.filter(col(value_column).isNotNull())
        .groupBy(key, value_column)
        .agg(count("*").alias("copies"))
    )
    histogram = materialize(value_counts)
    ranked = add_window_columns(
        histogram, [key], [value_column], totals={"last_rank": col("copies")}
    )
    group_sizes = histogram.groupBy(key).agg(F.sum("copies").alias("size"))
    reaches_midpoint = 2 * col("last_rank") >= col("size")
    starts_by_midpoint = 2 * (col("last_rank") - col("copies")) <= col("size")
    middle_values = lookup_aggregate(
        ranked, group_sizes, key, keys_from=histogram
    ).filter(reaches_midpoint & starts_by_midpoint)
    return middle_values.groupBy(key).agg(avg(value_column).alias("median"))
