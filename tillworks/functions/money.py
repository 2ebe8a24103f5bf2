"""Exact decimal arithmetic for monetary amounts. Rounding is always HALF_UP (ties round away from zero)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    regexp_extract,
    replace,
    try_divide,
)

# Decimal types for totals and for sums of totals.
TOTAL_TYPE = "decimal(22,2)"
GRAND_TOTAL_TYPE = "decimal(32,2)"


def gross_amount() -> Column:
    """Return an order line's quantity multiplied by its unit price."""
    return (col("quantity") * col("unit_price")).cast(TOTAL_TYPE)


def net_amount() -> Column:
    """Return an order line's amount after its percentage discount, rounded to the cent. A null discount counts as 0."""
    discount_multiplier = (100 - coalesce("discount_pct", lit(Decimal(0)))) * lit(
        Decimal("0.01")
    )
    return F.round(col("quantity") * col("unit_price") * discount_multiplier, 2).cast(
        TOTAL_TYPE
    )


def sum_or_zero(amount: Column | str, data_type: str = TOTAL_TYPE) -> Column:
    """Sum a group's amounts, returning 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(data_type)


def exact_mean(amount: str) -> Column:
    """Return the mean of a decimal column to six places. Spark's ``avg`` would use doubles for low-precision decimals."""
    return F.round(try_divide(F.sum(amount), count(amount)), 6)


def parse_display_price(text: Column) -> Column:
    """Parse a display price such as ``₹1,240.00`` or ``Rs. 780`` as a decimal, returning null if it is invalid."""
    digits = regexp_extract(
        text, r"\A(?:₹|Rs\.)? ?([0-9][0-9,]*+(?:\.[0-9]{1,2})?)\z", 1
    )
    return replace(digits, lit(","), lit("")).try_cast("decimal(12,2)")
