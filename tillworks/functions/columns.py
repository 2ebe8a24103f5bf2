"""Helpers for referencing, classifying and comparing columns when the schema is only known at runtime."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    isnan,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

# JSON options that preserve microsecond precision in timestamps.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def quote_identifier(name: str) -> str:
    """Quote an identifier so Spark treats dots, spaces and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return col(quote_identifier(name))


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of categorical (string and boolean) columns, which have a mode but no mean."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (StringType, BooleanType))
    ]


def nan_to_null(field: StructField) -> Column:
    """Replace NaN with null in a floating-point column. Other types are returned unchanged."""
    column = named(field.name)
    return when(~isnan(column), column) if _is_float(field) else column


def normalize_for_hashing(field: StructField) -> Column:
    """Apply ``nan_to_null`` and normalize -0.0 to 0.0 so equal values have the same hash."""
    return nan_to_null(field) + 0.0 if _is_float(field) else nan_to_null(field)


def row_fingerprint(fields: Iterable[StructField]) -> Column:
    """Return a 32-byte SHA-256 digest to use in place of the full row in shuffles and streaming state."""
    row = struct(
        *[
            normalize_for_hashing(field).alias(str(position))
            for position, field in enumerate(fields)
        ]
    )
    return unhex(sha2(to_json(row, _LOSSLESS_JSON_OPTIONS), 256))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression in a generator so Spark cannot inline it into downstream filters."""
    return explode(array(expr))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the given order."""
    return array_compact(
        array(*[when(condition, label) for label, condition in conditions.items()])
    )


def _is_float(field: StructField) -> bool:
    return isinstance(field.dataType, (DoubleType, FloatType))
