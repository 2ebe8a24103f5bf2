"""Strict conversion of the string literals in insert batches to their declared types.

Spark's casts are lenient: they trim spaces, parse ``y`` as true and ``2024-3`` as a date. Each literal is
therefore validated against its type's format before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, length, lit, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    VarcharType,
)

from tillworks.functions.dates import parse_iso_date
from tillworks.functions.text import matches_fully
from tillworks.schema import ColumnSpec


def cast_literal(spec: ColumnSpec) -> Column:
    """Cast a column's literal to its declared type, returning null if it is invalid.

    If the column has a default, the ``DEFAULT`` keyword resolves to it. An explicit null stays null.
    """
    if spec.is_id:
        return col(spec.name).cast(spec.data_type)
    literal = col(spec.name).cast("string")
    value = _parse_literal(literal, spec.declared_type)
    if spec.default is None:
        return value
    return when(
        matches_fully(literal, "(?i)default"), lit(spec.default).cast(spec.data_type)
    ).otherwise(value)


def is_invalid_literal(spec: ColumnSpec) -> Column:
    """Check whether the literal violates the column's length, precision or type. Null is always valid."""
    return col(spec.name).isNotNull() & cast_literal(spec).isNull()


def _parse_literal(literal: Column, declared_type: DataType) -> Column:
    if isinstance(declared_type, VarcharType):
        return when(length(literal) <= declared_type.length, literal)
    if isinstance(declared_type, DateType):
        return parse_iso_date(literal)
    if isinstance(declared_type, IntegerType):
        return when(
            matches_fully(literal, "[+-]?[0-9]+"), literal.try_cast(declared_type)
        )
    if isinstance(declared_type, DecimalType):
        return when(
            matches_fully(literal, r"[+-]?[0-9]+(?:\.[0-9]+)?"),
            literal.try_cast(declared_type),
        )
    if isinstance(declared_type, BooleanType):
        return when(matches_fully(literal, "(?i)true|1"), True).when(
            matches_fully(literal, "(?i)false|0"), False
        )
    raise TypeError(
        f"literals of type {declared_type.simpleString()} are not supported"
    )
