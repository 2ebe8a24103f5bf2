"""Column expressions for CSV parsing: quoting, missing values and numeric formats.

Fields are comma-delimited and may be double-quoted. In a quoted field, quotes are escaped by doubling, and commas
and line breaks are literal. Backslashes are not escape characters and whitespace is not trimmed. Spark's ``from_csv``
silently repairs malformed quoting, so it cannot identify the records to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    transform,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
)

from tillworks.functions.dates import parse_iso_date
from tillworks.functions.text import matches_fully

# Field values parsed as null, matching the default NA values in pandas.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_INTEGER = "[+-]?[0-9]++"
_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_BOOLEAN = "(?i)true|false"

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_QUOTED_TEXT = '[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'"{_QUOTED_TEXT}"|[^",\r\n]*+'


def is_well_formed_record(record: Column, max_fields: int | None = None) -> Column:
    """Check whether a record has valid quoting and, if a limit is given, at most ``max_fields`` fields."""
    quantifier = "*" if max_fields is None else f"{{0,{max_fields - 1}}}"
    return matches_fully(record, f"(?:{_FIELD})(?:,(?:{_FIELD})){quantifier}+")


def parse_fields(record: Column) -> Column:
    """Split a well-formed record into unquoted fields, replacing missing-value tokens with null."""
    missing_tokens = [*MISSING_TOKENS, *(f'"{token}"' for token in MISSING_TOKENS)]

    def parse_field(raw: Column) -> Column:
        unquoted = replace(raw.substr(lit(2), length(raw) - 2), lit('""'), lit('"'))
        return (
            when(raw.isin(missing_tokens), None)
            .when(raw.startswith('"'), unquoted)
            .otherwise(raw)
        )

    return transform(
        regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1),
        parse_field,
    )


def opens_quoted_field(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field.

    Only a quote at the start of a field opens a quoted field, so a stray quote invalidates only its own record.
    """
    return line.contains('"') & matches_fully(
        line, f'(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}'
    )


def continues_quoted_field(line: Column) -> Column:
    """Check whether a line that starts inside a quoted field is well formed so far and also ends inside one."""
    return ~line.contains('"') | matches_fully(
        concat(lit('"'), line), f'(?:(?:{_FIELD}),)*+"{_QUOTED_TEXT}'
    )


def ends_record(line: Column) -> Column:
    """Check whether a line that starts inside a quoted field closes it and completes a well-formed record."""
    return line.contains('"') & matches_fully(
        concat(lit('"'), line), rf"(?:{_FIELD})(?:,(?:{_FIELD}))*+\r?"
    )


def cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a field to the given type, returning null if it is not a valid value of that type."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DateType):
        return parse_iso_date(text)
    for type_class, pattern in (
        (IntegralType, _INTEGER),
        (FractionalType, _NUMBER),
        (BooleanType, _BOOLEAN),
    ):
        if isinstance(data_type, type_class):
            return when(matches_fully(text, pattern), text.try_cast(data_type))
    raise TypeError(f"CSV fields of type {data_type.simpleString()} are not supported")
