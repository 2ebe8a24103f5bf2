"""Missing value imputation: the mean for numeric columns, the mode for text and boolean columns.

Fill values are computed once per column and embedded in the query plan as literals. Imputation is then a plain
projection and is deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    isnan,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import BooleanType

from tillworks.functions.columns import (
    matching_labels,
    named,
    numeric_columns,
    nan_to_null,
    text_columns,
)
from tillworks.operators.joins import lookup_aggregate

FillValues = Mapping[str, float | str | bool | None]


def column_means(df: DataFrame, columns: Sequence[str]) -> FillValues:
    """Return the mean of each column's non-missing values, or None if it has none."""
    if not columns:
        return {}
    return dict(zip(columns, df.agg(*[_mean(df, name) for name in columns]).first()))


def column_modes(df: DataFrame, columns: Sequence[str]) -> FillValues:
    """Return each column's mode, or None if it has no values. Ties resolve to the smallest value."""
    if not columns:
        return {}
    modes_by_index = {
        row["_index"]: row["_mode"] for row in _modes(df, columns).collect()
    }
    modes = {name: modes_by_index.get(index) for index, name in enumerate(columns)}
    boolean_names = [
        name
        for name in columns
        if isinstance(df.schema[name].dataType, BooleanType) and modes[name]
    ]
    return {**modes, **{name: modes[name] == "true" for name in boolean_names}}


def compute_fill_values(
    df: DataFrame, columns: Sequence[str] | None = None
) -> FillValues:
    """Compute the mean or mode of each given column, depending on its type. Defaults to all columns."""
    selected = df if columns is None else df.select(*map(named, columns))
    return {
        **column_means(df, numeric_columns(selected)),
        **column_modes(df, text_columns(selected)),
    }


def compute_fill_values_for_missing(
    df: DataFrame, columns: Sequence[str] | None = None
) -> FillValues:
    """Compute fill values as ``compute_fill_values`` does, but only for columns with missing values.

    Skipping complete columns keeps ids as integers and avoids shuffling text to compute unused modes.
    """
    selected = df if columns is None else df.select(*map(named, columns))
    numeric_names = numeric_columns(selected)
    text_names = text_columns(selected)
    incomplete_expr = matching_labels(
        {
            name: bool_or(nan_to_null(df.schema[name]).isNull())
            for name in (*numeric_names, *text_names)
        }
    )
    incomplete_names, *means = df.agg(
        incomplete_expr, *[_mean(df, name) for name in numeric_names]
    ).first()
    modes = column_modes(df, [name for name in text_names if name in incomplete_names])
    return {
        **{
            name: mean
            for name, mean in zip(numeric_names, means)
            if name in incomplete_names
        },
        **modes,
    }


def fill_missing(df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Replace nulls and NaNs with ``fill_values``, casting the filled numeric columns to double."""
    numeric_names = numeric_columns(df)
    columns = []
    for field in df.schema:
        value = nan_to_null(field)
        if field.name in fill_values:
            value = coalesce(
                value.cast("double") if field.name in numeric_names else value,
                lit(fill_values[field.name]),
            )
        columns.append(value.alias(field.name))
    return df.select(*columns)


def impute(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Impute missing values in the given columns from table-wide statistics. Defaults to all columns."""
    return fill_missing(df, compute_fill_values_for_missing(df, columns))


def impute_mean(df: DataFrame) -> DataFrame:
    """Impute missing values in every numeric column with its unrounded mean."""
    return impute(df, numeric_columns(df))


def impute_mode(df: DataFrame) -> DataFrame:
    """Impute missing values in every text and boolean column with its mode."""
    return impute(df, text_columns(df))


def impute_by_group(df: DataFrame, group_key: str, columns: Sequence[str]) -> DataFrame:
    """Impute per group, falling back to table-wide statistics if the group key is null or the group has no values."""
    selected = df.select(*map(named, columns))
    numeric_names = numeric_columns(selected)
    text_names = text_columns(selected)
    rows_with_group = df.filter(col(group_key).isNotNull())
    joined, fill_exprs = df, {}
    if numeric_names:
        means = rows_with_group.groupBy(group_key).agg(
            array(*[_mean(df, name) for name in numeric_names]).alias("_means")
        )
        joined = lookup_aggregate(joined, means, group_key, "left", keys_from=df)
        for index, name in enumerate(numeric_names):
            fill_exprs[name] = coalesce(
                nan_to_null(df.schema[name]).cast("double"), col("_means")[index]
            )
    if text_names:
        mode_exprs = [
            F.max(when(col("_index") == index, col("_mode")))
            for index in range(len(text_names))
        ]
        modes = (
            _modes(rows_with_group, text_names, [group_key])
            .groupBy(group_key)
            .agg(array(*mode_exprs).alias("_modes"))
        )
        joined = lookup_aggregate(joined, modes, group_key, "left", keys_from=df)
        for index, name in enumerate(text_names):
            fill_exprs[name] = coalesce(
                named(name), col("_modes")[index].cast(df.schema[name].dataType)
            )
    group_imputed = joined.select(
        *[fill_exprs.get(name, named(name)).alias(name) for name in df.columns]
    )
    return fill_missing(group_imputed, compute_fill_values(df, columns))


def cast_numeric_to_double(df: DataFrame) -> DataFrame:
    """Cast every numeric column to double, so the output schema does not depend on which columns were imputed."""
    return df.withColumns(
        {name: named(name).cast("double") for name in numeric_columns(df)}
    )


def _mean(df: DataFrame, name: str) -> Column:
    value = nan_to_null(df.schema[name]).cast("double")
    # Use the exact value for a constant column: floating-point error would stop imputed rows from deduplicating.
    mean = when(F.min(value) == F.max(value), F.min(value)).otherwise(avg(value))
    return when(~isnan(mean), mean)


def _modes(
    df: DataFrame, columns: Sequence[str], group_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the ``_mode`` as a string for each group and column ``_index``.

    Spark's built-in ``mode`` collects a column's distinct values in one task, which does not scale to
    high-cardinality text such as titles.
    """
    string_values = array(*[named(name).cast("string") for name in columns])
    return (
        df.select(*group_keys, posexplode(string_values).alias("_index", "_value"))
        .filter(col("_value").isNotNull())
        .groupBy(*group_keys, "_index", "_value")
        .agg((-count("*")).alias("_rarity"))
        .groupBy(*group_keys, "_index")
        .agg(F.min(struct("_rarity", "_value"))["_value"].alias("_mode"))
    )
