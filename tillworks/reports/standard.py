"""Standard shop reports: filters, aggregations, joins and rankings.

String comparisons are exact by default. Reports that compare or group strings accept a Spark ``collation``, such as
``UNICODE_CI_AI``, to ignore case and accents as many databases do; this prevents Parquet predicate pushdown.
Revenue is always the order's ``total_amount``, which may differ from the sum of its lines.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, desc, lit

from tillworks.functions.dates import format_month_index, month_index
from tillworks.functions.money import exact_mean
from tillworks.functions.text import with_collation
from tillworks.operators.joins import lookup
from tillworks.operators.skew import HotValues


@dataclass(frozen=True)
class ReportParameters:
    """Parameters and default values for the standard reports."""

    status: str = "Delivered"
    category: str = "Electronics"
    price: Decimal = Decimal(2000)
    state: str = "Maharashtra"
    joined_from: date = date(2024, 1, 1)
    joined_to: date = date(2024, 12, 31)
    ordered_from: date = date(2024, 8, 10)
    ordered_to: date = date(2024, 8, 25)
    excluded_status: str = "Cancelled"
    top: int = 5
    collation: str | None = None


DEFAULTS = ReportParameters()


def row_count(df: DataFrame, output_col: str) -> DataFrame:
    """Return a single-row DataFrame with the row count in ``output_col``."""
    return df.agg(count("*").alias(output_col))


def orders_with_status(
    orders: DataFrame, status: str = DEFAULTS.status, collation: str | None = None
) -> DataFrame:
    """Return orders with the given status."""
    return orders.filter(with_collation("status", collation) == status)


def products_above_price(
    products: DataFrame,
    category: str = DEFAULTS.category,
    price: Decimal = DEFAULTS.price,
    collation: str | None = None,
) -> DataFrame:
    """Return products in ``category`` with a unit price strictly greater than ``price``."""
    condition = (with_collation("category", collation) == category) & (
        col("unit_price") > price
    )
    return products.filter(condition).select("product_name", "category", "unit_price")


def customers_joined_in(
    customers: DataFrame,
    state: str = DEFAULTS.state,
    start: date = DEFAULTS.joined_from,
    end: date = DEFAULTS.joined_to,
    collation: str | None = None,
) -> DataFrame:
    """Return customers in ``state`` who joined between ``start`` and ``end``, inclusive."""
    condition = (with_collation("state", collation) == state) & col(
        "join_date"
    ).between(start, end)
    return customers.filter(condition).select(
        "first_name", "last_name", "state", "join_date"
    )


def orders_in_range(
    orders: DataFrame,
    start: date = DEFAULTS.ordered_from,
    end: date = DEFAULTS.ordered_to,
    exclude: str = DEFAULTS.excluded_status,
    collation: str | None = None,
) -> DataFrame:
    """Return orders between ``start`` and ``end``, inclusive, with a non-null status other than ``exclude``."""
    return orders.filter(
        col("order_date").between(start, end)
        & (with_collation("status", collation) != exclude)
    )


def delivered_revenue(
    orders: DataFrame, status: str = DEFAULTS.status, collation: str | None = None
) -> DataFrame:
    """Return a single row with total revenue from delivered orders. The total is null if none has an amount."""
    return orders_with_status(orders, status, collation).agg(
        F.sum("total_amount").alias("delivered_revenue")
    )


def avg_price_by_category(
    products: DataFrame, above: Decimal | None = None, collation: str | None = None
) -> DataFrame:
    """Return the average catalog price per category, rounded to two decimal places.

    If ``above`` is set, keep only categories whose average exceeds it. The comparison uses six decimal places, so an
    average of 2000.004 exceeds 2000 even though it is reported as 2000.00.
    """
    by_category = products.groupBy(
        with_collation("category", collation).alias("category")
    )
    avg_prices = by_category.agg(exact_mean("unit_price").alias("mean"))
    if above is not None:
        avg_prices = avg_prices.filter(col("mean") > above)
    return avg_prices.select(
        "category", F.round("mean", 2).cast("decimal(11,2)").alias("avg_price")
    )


def revenue_by_status(orders: DataFrame, collation: str | None = None) -> DataFrame:
    """Return order count and revenue per status, sorted by revenue descending."""
    return (
        orders.groupBy(with_collation("status", collation).alias("status"))
        .agg(count("*").alias("total_orders"), F.sum("total_amount").alias("revenue"))
        .orderBy(desc("revenue"), "status")
    )


def price_range_by_category(
    products: DataFrame, collation: str | None = None
) -> DataFrame:
    """Return the maximum and minimum catalog price per category."""
    by_category = products.groupBy(
        with_collation("category", collation).alias("category")
    )
    return by_category.agg(
        F.max("unit_price").alias("highest_price"),
        F.min("unit_price").alias("lowest_price"),
    )


def orders_with_customer(
    customers: DataFrame, orders: DataFrame, hot: HotValues | None = None
) -> DataFrame:
    """Join orders to customer names, dropping orders with no matching customer."""
    joined = lookup(
        orders,
        customers.select("customer_id", "first_name", "last_name"),
        "customer_id",
        keys_from=hot,
    )
    return joined.select(
        "order_id", "order_date", "first_name", "last_name", "total_amount"
    )


def customers_with_orders(
    customers: DataFrame, orders: DataFrame, hot: HotValues | None = None
) -> DataFrame:
    """Left join customers to orders. A customer with no orders gets one row with null order columns."""
    names = customers.select("customer_id", "first_name", "last_name")
    # An outer join cannot split a hot customer key across tasks, so build matched and unmatched rows separately.
    matched = lookup(
        orders.select("customer_id", "order_id", "status"),
        names,
        "customer_id",
        keys_from=hot,
    )
    unmatched = names.join(
        orders.select("customer_id").distinct(), "customer_id", "left_anti"
    )
    return unmatched.unionByName(matched, allowMissingColumns=True)


def order_line_details(
    products: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Return order lines that match an order and a product, with the product name and the line-level price."""
    hot_keys = HotValues(order_items, ["order_id", "product_id"])
    matched_items = lookup(
        order_items,
        orders.select("order_id"),
        "order_id",
        "left_semi",
        keys_from=hot_keys,
    )
    joined = lookup(
        matched_items,
        products.select("product_id", "product_name"),
        "product_id",
        keys_from=hot_keys,
    )
    return joined.select(
        "order_id", "product_name", "quantity", "unit_price", "discount_pct"
    )


def top_customers(
    customers: DataFrame, orders: DataFrame, k: int = DEFAULTS.top
) -> DataFrame:
    """Return the top ``k`` customers by spending across all order statuses, breaking ties by lowest customer ID."""
    spending = orders.groupBy("customer_id").agg(
        F.sum("total_amount").alias("total_spending")
    )
    full_name = concat("first_name", lit(" "), "last_name")
    return (
        spending.join(customers, "customer_id")
        .select("customer_id", full_name.alias("customer_name"), "total_spending")
        .orderBy(desc("total_spending"), "customer_id")
        .limit(k)
    )


def monthly_sales(orders: DataFrame) -> DataFrame:
    """Return revenue for each month with orders, chronologically. Undated orders come first, under a null month."""
    totals = orders.groupBy(month_index("order_date").alias("month")).agg(
        F.sum("total_amount").alias("total_sales")
    )
    return totals.orderBy("month").withColumn("month", format_month_index("month"))


def top_products(
    products: DataFrame,
    order_items: DataFrame,
    k: int = DEFAULTS.top,
    collation: str | None = None,
) -> DataFrame:
    """Sum units sold by product name and return the top ``k``, breaking ties by name."""
    units = order_items.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    return (
        units.join(products, "product_id")
        .groupBy(with_collation("product_name", collation).alias("product_name"))
        .agg(F.sum("units").alias("units_sold"))
        .orderBy(desc("units_sold"), "product_name")
        .limit(k)
    )
