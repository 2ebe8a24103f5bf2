"""Product sales reports for assortment and inventory planning. Orders of all statuses are included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    get,
    lit,
    when,
)

from tillworks.functions.dates import format_month_index, month_index
from tillworks.functions.money import GRAND_TOTAL_TYPE, gross_amount, net_amount
from tillworks.operators.itemsets import find_frequent_itemsets
from tillworks.operators.joins import lookup, filter_by_key_ranges
from tillworks.operators.ordered import top_k_per_group, add_window_columns
from tillworks.session import run_concurrently
from tillworks.sources.scratch import materialize

# A product is in class A or B if higher-ranked products account for less than this percentage of total revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def monthly_units(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Sum units sold by product id and month index, excluding lines without a quantity or an order date."""
    order_months = orders.filter(col("order_date").isNotNull()).select(
        "order_id", month_index("order_date").alias("month")
    )
    lines = lookup(
        order_items.filter(col("quantity").isNotNull()), order_months, "order_id"
    )
    return lines.groupBy("product_id", "month").agg(
        F.sum("quantity").alias("units_sold")
    )


def top_products_by_category_month(
    products: DataFrame, orders: DataFrame, order_items: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top ``k`` products by units sold per category and month, breaking ties by lowest product id."""
    sales = monthly_units(orders, order_items).join(products, "product_id")
    top_products = top_k_per_group(
        sales,
        ["category", "month"],
        [desc("units_sold"), "product_id"],
        k,
        "sales_rank",
    )
    month = format_month_index("month").alias("month")
    return top_products.select(
        "category", month, "sales_rank", "product_id", "product_name", "units_sold"
    )


def product_abc_classes(products: DataFrame, order_items: DataFrame) -> DataFrame:
    """Rank and classify products by net revenue: class A covers the first 80%, B the next 15% and C the rest."""
    sales = order_items.groupBy("product_id").agg(F.sum(net_amount()).alias("earned"))
    revenues = materialize(
        products.join(sales, "product_id", "left").select(
            "product_id",
            coalesce("earned", lit(0)).cast(GRAND_TOTAL_TYPE).alias("net_revenue"),
        )
    )
    revenue = col("net_revenue")
    ranked = add_window_columns(
        revenues,
        [],
        [-revenue, "product_id"],
        totals={"revenue_rank": lit(1), "so_far": revenue},
    )
    preceding_revenue = col("so_far").cast(GRAND_TOTAL_TYPE) - revenue
    total_revenue = (
        revenues.filter(revenue > 0).agg(F.sum(revenue).cast(GRAND_TOTAL_TYPE)).scalar()
    )
    abc_class = (
        when(revenue <= 0, "C")
        .when(preceding_revenue * 100 < total_revenue * CLASS_A_PERCENT, "A")
        .when(preceding_revenue * 100 < total_revenue * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id", "net_revenue", "revenue_rank", abc_class.alias("abc_class")
    )


def stock_cover(
    products: DataFrame, orders: DataFrame, order_items: DataFrame, days: int = 90
) -> DataFrame:
    """Compute each product's days of cover from its sales rate over the ``days`` ending on the latest order date."""
    cutoff_date = orders.agg(date_sub(F.max("order_date"), days)).scalar()
    recent_orders = orders.filter(col("order_date") > cutoff_date).select("order_id")
    recent_lines = lookup(
        filter_by_key_ranges(recent_orders, order_items, "order_id"),
        recent_orders,
        "order_id",
        "left_semi",
    )
    units_sold = recent_lines.groupBy("product_id").agg(F.sum("quantity").alias("sold"))
    stock = when(col("stock_qty") < 0, 0).otherwise(col("stock_qty")).cast("double")
    return products.join(units_sold, "product_id", "left").select(
        "product_id",
        "stock_qty",
        coalesce("sold", lit(0)).alias("units_sold"),
        when(col("sold") > 0, stock * days / col("sold")).alias("days_of_cover"),
    )


def discount_cost_by_category(products: DataFrame, order_items: DataFrame) -> DataFrame:
    """Compute gross revenue, net revenue and discount cost per category from the order lines."""
    measures = {
        "line_count": count("*"),
        "discounted_lines": count_if(col("discount_pct") > 0),
        "gross_revenue": F.sum(gross_amount()),
        "net_revenue": F.sum(net_amount()),
    }
    priced_lines = order_items.filter(
        col("quantity").isNotNull() & col("unit_price").isNotNull()
    )
    per_product = priced_lines.groupBy("product_id").agg(
        *[expr.alias(name) for name, expr in measures.items()]
    )
    per_category = (
        per_product.join(products, "product_id")
        .groupBy("category")
        .agg(
            *[
                F.sum(name).cast(per_product.schema[name].dataType).alias(name)
                for name in measures
            ]
        )
    )
    return per_category.withColumn(
        "discount_cost",
        (col("gross_revenue") - col("net_revenue")).cast(GRAND_TOTAL_TYPE),
    )


def products_bought_together(order_items: DataFrame, min_orders: int = 5) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders, with ``lift`` (observed / expected count)."""
    basket_items = _to_basket_items(order_items)
    itemsets, item_support, total_orders = run_concurrently(
        basket_items.sparkSession,
        [
            lambda: find_frequent_itemsets(basket_items, min_orders, sizes=[2]),
            lambda: materialize(basket_items.distinct().groupBy("item").count()),
            lambda: basket_items.select("basket").distinct().count(),
        ],
    )
    pairs = _with_product_columns(itemsets, "ab")
    with_support_a = lookup(
        pairs, item_support.toDF("product_a", "orders_a"), "product_a"
    )
    with_supports = lookup(
        with_support_a,
        item_support.toDF("product_b", "orders_b"),
        "product_b",
        keys_from=pairs,
    )
    lift = (
        col("order_count").cast("double")
        * total_orders
        / (col("orders_a").cast("double") * col("orders_b"))
    )
    return with_supports.select(
        "product_a", "product_b", "order_count", lift.alias("lift")
    )


def frequent_product_bundles(order_items: DataFrame, min_orders: int = 5) -> DataFrame:
    """Find itemsets of three or four products that co-occur in at least ``min_orders`` orders, with ids ascending."""
    return _with_product_columns(
        find_frequent_itemsets(_to_basket_items(order_items), min_orders, sizes=[3, 4]),
        "abcd",
    )


def _with_product_columns(itemsets: DataFrame, suffixes: str) -> DataFrame:
    product_columns = [
        get("items", index).alias(f"product_{suffix}")
        for index, suffix in enumerate(suffixes)
    ]
    return itemsets.select(*product_columns, col("support").alias("order_count"))


def _to_basket_items(order_items: DataFrame) -> DataFrame:
    basket_items = order_items.select(
        col("order_id").alias("basket"), col("product_id").alias("item")
    )
    return basket_items.filter(col("basket").isNotNull() & col("item").isNotNull())
