"""Database constraints as distributed checks. Parquet tables enforce none, so each check returns the violations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from tillworks.functions.columns import any_of, matching_labels
from tillworks.functions.literals import cast_literal, is_invalid_literal
from tillworks.functions.text import with_collation
from tillworks.operators.joins import lookup
from tillworks.schema import TableSpec


def check_primary_key(
    df: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return null or duplicate keys with their ``row_count`` and any extra aggregates."""
    key_counts = df.groupBy(*columns).agg(count("*").alias("row_count"), *extra_aggs)
    return key_counts.filter(
        (col("row_count") > 1) | any_of(col(name).isNull() for name in columns)
    )


def check_unique(df: DataFrame, column: str, collation: str | None = None) -> DataFrame:
    """Return duplicate non-null values with their ``row_count``."""
    grouped = df.filter(col(column).isNotNull()).groupBy(
        with_collation(column, collation).alias(column)
    )
    return grouped.agg(count("*").alias("row_count")).filter(col("row_count") > 1)


def check_unique_against(
    incoming: DataFrame, stored: DataFrame, column: str
) -> DataFrame:
    """Return non-null incoming values that occur more than once across the incoming and stored rows."""
    combined = incoming.select(column, lit(True).alias("is_new")).union(
        stored.select(column, lit(False))
    )
    counts = (
        combined.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(
            count_if("is_new").alias("incoming_count"),
            count_if(~col("is_new")).alias("stored_count"),
        )
    )
    return counts.filter(
        (col("incoming_count") > 0) & (col("incoming_count") + col("stored_count") > 1)
    )


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per NOT NULL violation, with the violating column in ``column_name``."""
    null_checks = {name: col(name).isNull() for name in columns}
    return df.filter(any_of(null_checks.values())).withColumn(
        "column_name", explode(matching_labels(null_checks))
    )


def check_foreign_key(
    child: DataFrame, column: str, parent: DataFrame, parent_key: str | None = None
) -> DataFrame:
    """Return child rows whose non-null foreign key has no parent row. ``parent_key`` defaults to ``column``."""
    parent_keys = parent.select(col(parent_key or column).alias(column))
    return lookup(
        child.filter(col(column).isNotNull()), parent_keys, column, "left_anti"
    ).select(*child.columns)


def check_types(literals: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each row once per literal that is invalid for its declared type, with ``column_name`` and ``literal``."""
    violations = []
    for column in spec.columns:
        details = struct(
            lit(column.name).alias("column_name"),
            col(column.name).cast("string").alias("literal"),
        )
        violations.append(when(is_invalid_literal(column), details))
    return literals.select("*", inline(array(*violations))).filter(
        col("column_name").isNotNull()
    )


def has_invalid_literal(spec: TableSpec) -> Column:
    """Return a predicate matching rows with any literal that is invalid for its declared type."""
    return any_of(is_invalid_literal(column) for column in spec.columns)


def apply_defaults(literals: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the declared columns omitted from an insert, set to their default value or null."""
    omitted = [column for column in spec.columns if column.name not in literals.columns]
    return literals.withColumns(
        {column.name: lit(column.default).cast(column.data_type) for column in omitted}
    )


def cast_literals(
    literals: DataFrame, spec: TableSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Apply defaults and cast literals to their declared types, placing the ``keep`` columns first.

    Invalid literals become null, so validate them before casting.
    """
    typed_columns = [cast_literal(column).alias(column.name) for column in spec.columns]
    return apply_defaults(literals, spec).select(*keep, *typed_columns)
