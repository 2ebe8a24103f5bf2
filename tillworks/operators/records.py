"""Parse raw CSV records into typed columns, using a declared schema or one inferred from all values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count,
    get,
    lit,
    posexplode,
    size,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructType

from tillworks.functions.columns import any_of, evaluate_once, named
from tillworks.functions.csv_fields import (
    parse_fields,
    is_well_formed_record,
    cast_field,
)
from tillworks.operators.profiling import preview
from tillworks.sources.tables import single_row_table

# Valid records produce a row and invalid records are quarantined. The only other outcome is "empty".
VALID_OUTCOMES = ("ok", "padded")
INVALID_OUTCOMES = ("malformed", "unfit")


def split_records(records: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Split ``record_text``, adding an ``outcome`` column and, for valid records, a ``fields`` struct of strings.

    The outcome is ``empty``, ``malformed`` (invalid quoting or too many fields), ``padded`` (too few fields) or ``ok``.
    Missing-value tokens and absent fields become null.
    """
    record_text = col("record_text")
    raw_values = col("_texts")
    split_df = records.withColumn(
        "_texts",
        evaluate_once(
            when(_is_parsable_record(len(column_names)), parse_fields(record_text))
        ),
    )
    outcome = (
        when(record_text == "", "empty")
        .when(raw_values.isNull(), "malformed")
        .when(size(raw_values) < len(column_names), "padded")
        .otherwise("ok")
    )
    fields = struct(
        *[get(raw_values, index).alias(name) for index, name in enumerate(column_names)]
    )
    return split_df.select(
        *records.columns,
        outcome.alias("outcome"),
        when(raw_values.isNotNull(), fields).alias("fields"),
    )


def first_records(records: DataFrame, column_names: Sequence[str], n: int) -> DataFrame:
    """Return ``record_no`` and the string fields of the first ``n`` valid records, splitting only those records."""
    preview_df = preview(
        records.filter(_is_parsable_record(len(column_names))),
        n,
        order_by=["record_no"],
    )
    return (
        split_records(preview_df, column_names)
        .select("record_no", "fields.*")
        .orderBy("record_no")
    )


def parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Apply ``split_records`` and cast ``fields`` to the schema. Records with a failed cast are marked ``unfit``."""
    raw_values = {field.name: col("fields")[field.name] for field in schema}
    typed_values = {
        field.name: cast_field(raw_values[field.name], field.dataType)
        for field in schema
    }
    non_string_columns = [
        field.name for field in schema if not isinstance(field.dataType, StringType)
    ]
    has_cast_error = any_of(
        raw_values[name].isNotNull() & typed_values[name].isNull()
        for name in non_string_columns
    )
    split_df = split_records(records, schema.names)
    validated_df = split_df.withColumn(
        "outcome", when(has_cast_error, "unfit").otherwise(col("outcome"))
    )
    fields = struct(*[value.alias(name) for name, value in typed_values.items()])
    return validated_df.withColumn(
        "fields", when(col("outcome").isin(*VALID_OUTCOMES), fields)
    )


def select_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the fields of the valid records as top-level columns."""
    return parsed_df.filter(col("outcome").isin(*VALID_OUTCOMES)).select("fields.*")


def select_invalid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the ``malformed`` and ``unfit`` records with their source position, raw text and outcome."""
    return parsed_df.filter(col("outcome").isin(*INVALID_OUTCOMES)).drop("fields")


def infer_types(raw_df: DataFrame) -> DataFrame:
    """Profile string columns in one pass, returning each column's ``inferred_type`` and null and non-null counts.

    The type is ``bigint`` for integers with no nulls, ``double`` for other numeric columns and columns with no values,
    ``boolean`` for true/false, and ``string`` otherwise. A single mismatched value makes the column a string.
    """
    # A zero-weight placeholder row keeps every column in the result when the input is empty.
    placeholder_df = single_row_table(
        raw_df.sparkSession, array_repeat(lit(None), len(raw_df.columns)), lit(0)
    )
    weighted_df = raw_df.select(
        array(*map(named, raw_df.columns)).alias("texts"), lit(1).alias("weight")
    ).union(placeholder_df)
    raw_value = col("text")
    row_count = F.sum("weight")
    integer_count, numeric_count, boolean_count = (
        count(cast_field(raw_value, data_type()))
        for data_type in (LongType, DoubleType, BooleanType)
    )
    inferred_type = (
        when((integer_count > 0) & (integer_count == row_count), "bigint")
        .when(numeric_count == count(raw_value), "double")
        .when(boolean_count == count(raw_value), "boolean")
        .otherwise("string")
    )
    values_by_column = weighted_df.select(
        "weight", posexplode("texts").alias("index", "text")
    ).groupBy("index")
    return values_by_column.agg(
        lit(raw_df.columns)[col("index")].alias("column_name"),
        (col("index") + 1).alias("position"),
        inferred_type.alias("inferred_type"),
        row_count.alias("row_count"),
        count(raw_value).alias("non_null_count"),
        (row_count - count(raw_value)).alias("null_count"),
    ).drop("index")


def cast_to_schema(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to the schema's types. Values that cannot be parsed become null."""
    return raw_df.select(
        *[
            cast_field(named(field.name), field.dataType).alias(field.name)
            for field in schema
        ]
    )


def _is_parsable_record(column_count: int) -> Column:
    return (col("record_text") != "") & is_well_formed_record(
        col("record_text"), column_count
    )
