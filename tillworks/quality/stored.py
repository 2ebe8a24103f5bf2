"""Data quality checks for the stored shop tables: invalid values, referential integrity and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    when,
)

from tillworks.functions.money import net_amount, sum_or_zero
from tillworks.operators.constraints import check_foreign_key
from tillworks.operators.duplicates import find_duplicate_rows
from tillworks.operators.joins import lookup, union_all, union_labelled
from tillworks.operators.profiling import distinct_counts, shape
from tillworks.schema import SHOP_TABLES
from tillworks.sources.tables import Tables


def table_sizes(shop: Tables) -> DataFrame:
    """Return row and column counts for each table."""
    return union_labelled("table_name", {name: shape(df) for name, df in shop.items()})


def column_profiles(shop: Tables) -> DataFrame:
    """Return null counts and exact distinct counts for every column of every table."""
    return union_labelled(
        "table_name", {name: distinct_counts(df) for name, df in shop.items()}
    )


def invalid_prices(products: DataFrame) -> DataFrame:
    """Return products with a zero or negative price. Null prices are not flagged."""
    return products.filter(col("unit_price") <= 0)


def orphan_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return orders with no matching customer. Unlike a foreign key check, this includes null customer ids."""
    return lookup(
        orders, customers.select("customer_id"), "customer_id", "left_anti"
    ).select(*orders.columns)


def orders_before_joining(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return orders dated before the customer's signup date, with the difference in days."""
    with_signup_date = lookup(
        orders, customers.select("customer_id", "join_date"), "customer_id"
    )
    days_early = datediff("join_date", "order_date")
    return with_signup_date.filter(days_early > 0).select(
        *orders.columns, "join_date", days_early.alias("days_early")
    )


def resubmitted_orders(orders: DataFrame) -> DataFrame:
    """Return likely duplicate orders: those with the same customer, date and amount as an earlier order."""
    match_columns = ["customer_id", "order_date", "total_amount"]
    return find_duplicate_rows(
        orders.dropna(subset=match_columns), "order_id", match_columns, "first_order_id"
    )


def repeated_order_lines(order_items: DataFrame) -> DataFrame:
    """Return lines that match an earlier line of the same order on every column except ``item_id``."""
    match_columns = [name for name in order_items.columns if name != "item_id"]
    return find_duplicate_rows(
        order_items.dropna(subset=["order_id", "product_id"]),
        "item_id",
        match_columns,
        "first_item_id",
    )


def foreign_key_violations(shop: Tables) -> DataFrame:
    """Return one row per non-null value of a declared foreign key that has no matching parent row."""
    return union_all(
        check_foreign_key(shop[spec.name], column, shop[parent]).select(
            lit(spec.name).alias("table_name"),
            col(spec.key).alias("child_id"),
            lit(column).alias("column_name"),
            col(column).alias("missing_id"),
        )
        for spec in SHOP_TABLES
        for column, parent in spec.foreign_keys.items()
    )


def audit_relationships(shop: Tables) -> DataFrame:
    """Report matched, null and orphaned child rows, unreferenced parents and maximum fan-out per foreign key."""
    audits = {
        f"{spec.name}.{column}": _audit_relationship(
            shop[spec.name], shop[parent], column
        )
        for spec in SHOP_TABLES
        for column, parent in spec.foreign_keys.items()
    }
    return union_labelled("relationship", audits)


def reconcile_order_totals(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Compare each order's recorded total with the sum of its net line amounts.

    ``verdict`` is ``no_lines``, ``incomplete`` (the total or any line amount is null), ``match`` or ``mismatch``.
    """
    line_totals = (
        order_items.select("order_id", net_amount().alias("net"))
        .groupBy("order_id")
        .agg(
            count("*").alias("lines"),
            when(count("net") == count("*"), F.sum("net")).alias("lines_amount"),
        )
    )
    difference = col("total_amount") - col("lines_amount")
    verdict = (
        when(col("lines").isNull(), "no_lines")
        .when(difference.isNull(), "incomplete")
        .when(difference == 0, "match")
        .otherwise("mismatch")
    )
    return orders.join(line_totals, "order_id", "left").select(
        "order_id",
        "total_amount",
        coalesce("lines", lit(0)).alias("line_count"),
        "lines_amount",
        difference.alias("difference"),
        verdict.alias("verdict"),
    )


def _audit_relationship(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    key_stats = (
        child.select(key, lit(False).alias("is_parent"))
        .union(parent.select(key, lit(True)))
        .groupBy(key)
        .agg(
            count_if(~col("is_parent")).alias("children"),
            bool_or("is_parent").alias("has_parent"),
        )
    )
    child_count = col("children")
    has_parent = col("has_parent")
    return key_stats.agg(
        sum_or_zero(when(has_parent, child_count), "bigint").alias("matched_children"),
        sum_or_zero(when(col(key).isNull(), child_count), "bigint").alias(
            "null_children"
        ),
        sum_or_zero(
            when(col(key).isNotNull() & ~has_parent, child_count), "bigint"
        ).alias("orphan_children"),
        count_if(has_parent & (child_count == 0)).alias("childless_parents"),
        coalesce(F.max(when(has_parent, child_count)), lit(0)).alias("max_children"),
    )
