"""Tests comparing column expressions with pure Python references on all short strings of edge-case characters."""

from __future__ import annotations

from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

from pyspark.sql.functions import col, when
from pyspark.sql.types import DateType, DecimalType, IntegerType

from tests.support import assert_same_rows, make_df
from tillworks.functions.csv_fields import (
    parse_fields,
    is_well_formed_record,
    opens_quoted_field,
)
from tillworks.functions.literals import cast_literal
from tillworks.functions.money import net_amount
from tillworks.schema import ColumnSpec

CENT = Decimal("0.01")


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def parse_csv_record(text: str) -> tuple[list[str | None] | None, bool]:
    """Return the record's fields (None if its quoting is malformed) and whether it ends inside a quoted field."""
    fields, state, is_valid = [""], "start", True
    for char in text:
        if state == "quoted" and char == '"':
            state = "closed"
        elif state == "quoted" or (state == "closed" and char == '"'):
            fields[-1], state = fields[-1] + char, "quoted"
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif state == "start" and char == '"':
            state = "quoted"
        else:
            is_valid = is_valid and state != "closed" and char not in '"\n'
            fields[-1], state = fields[-1] + char, "plain"
    return (
        [field or None for field in fields] if is_valid and state != "quoted" else None
    ), state == "quoted"


def test_field_parsing_matches_reference_parser(spark):
    records = generate_all_strings('a,"\n', 7)
    text_col = col("text")
    result = make_df(spark, zip(records), "text string").select(
        text_col,
        when(is_well_formed_record(text_col), parse_fields(text_col)),
        opens_quoted_field(text_col),
    )
    assert_same_rows(
        result, [(record, *parse_csv_record(record)) for record in records]
    )


def test_casts_numeric_literals(spark):
    def parse_number(text: str) -> tuple[int | None, Decimal | None]:
        integer_part, point, fractional_part = (
            text[1:] if text[:1] in ("+", "-") else text
        ).partition(".")
        if not integer_part.isdigit() or (point and not fractional_part.isdigit()):
            return None, None
        amount = Decimal(text).quantize(CENT, ROUND_HALF_UP)
        return None if point else int(text), amount + 0 if abs(amount) < 10 else None

    literals = generate_all_strings("-+.059 ", 5) + [
        "-9.995",
        "-9.994",
        "-0.005",
        "-0.004",
    ]
    cast_cols = [
        cast_literal(ColumnSpec("text", dtype))
        for dtype in (IntegerType(), DecimalType(3, 2))
    ]
    result = make_df(spark, zip(literals), "text string").select("text", *cast_cols)
    assert_same_rows(result, [(text, *parse_number(text)) for text in literals])


def test_casts_only_valid_date_literals(spark):
    def try_make_date(year: int, month: int, day: int) -> date | None:
        try:
            return date(year, month, day) if year >= 1000 else None
        except ValueError:
            return None

    date_parts = product(
        [999, 1000, 1582, 1900, 2000, 2023, 2024, 9999], range(14), range(33)
    )
    cases = [
        (f"{year:04}-{month:02}-{day:02}", try_make_date(year, month, day))
        for year, month, day in date_parts
    ]
    literals_df = make_df(spark, [(text,) for text, _ in cases], "text string")
    assert_same_rows(
        literals_df.select("text", cast_literal(ColumnSpec("text", DateType()))), cases
    )


def test_net_amount_is_exact_at_type_boundaries(spark):
    quantities = [1, -1, 3, 2**31 - 1, -(2**31)]
    prices = map(Decimal, ["0.01", "0.05", "-0.15", "99999999.99"])
    discounts = [None, *map(Decimal, ["10", "33.33", "50", "999.99", "-999.99"])]
    order_items = list(product(quantities, prices, discounts))
    expected = [
        (
            quantity,
            price,
            discount,
            (quantity * price * (100 - (discount or 0)) / 100).quantize(
                CENT, ROUND_HALF_UP
            ),
        )
        for quantity, price, discount in order_items
    ]
    df = make_df(
        spark,
        order_items,
        "quantity int, unit_price decimal(10,2), discount_pct decimal(5,2)",
    )
    assert_same_rows(df.select("*", net_amount()), expected)
