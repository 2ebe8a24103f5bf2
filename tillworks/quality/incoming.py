"""Pre-load constraint checks, evaluated as a dry run across all pending insert batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from tillworks.operators import constraints
from tillworks.operators.joins import union_labelled
from tillworks.schema import SHOP_TABLES, TableSpec
from tillworks.sources.tables import Tables


def invalid_primary_keys(incoming: Tables) -> DataFrame:
    """Return each table's null and duplicate primary keys, with the affected batch count and the first row id."""
    aggregations = count_distinct("batch_id").alias("batch_count"), F.min(
        "row_id"
    ).alias("first_row_id")

    def check_table(df: DataFrame, spec: TableSpec) -> DataFrame:
        return constraints.check_primary_key(
            df, [spec.key], *aggregations
        ).withColumnRenamed(spec.key, "key_value")

    return _check_each_table(incoming, check_table)


def missing_required_values(incoming: Tables) -> DataFrame:
    """Return one row per null value in a required column."""

    def check_table(df: DataFrame, spec: TableSpec) -> DataFrame:
        return constraints.check_not_null(df, spec.required).select(
            "row_id", "column_name", "batch_id"
        )

    return _check_each_table(incoming, check_table)


def invalid_literals(incoming: Tables) -> DataFrame:
    """Return one row per literal that violates its column's length, precision or type."""

    def check_table(df: DataFrame, spec: TableSpec) -> DataFrame:
        return constraints.check_types(df, spec).select(
            "row_id", "column_name", "literal"
        )

    return _check_each_table(incoming, check_table)


def cast_valid_rows(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Drop rows with invalid literals and cast the rest to the schema, applying defaults and keeping ``row_id``."""
    return constraints.cast_literals(
        raw_df.filter(~constraints.has_invalid_literal(spec)), spec, keep=["row_id"]
    )


def _check_each_table(
    incoming: Tables, check_table: Callable[[DataFrame, TableSpec], DataFrame]
) -> DataFrame:
    return union_labelled(
        "table_name",
        {spec.name: check_table(incoming[spec.name], spec) for spec in SHOP_TABLES},
    )
