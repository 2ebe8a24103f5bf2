"""Named report queries over a data directory. Keyword arguments are forwarded to the underlying report."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillworks.reports import customers, estimates, products, standard, trends
from tillworks.sources.tables import read_stored, read_table


def scan_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customers table."""
    return read_table(spark, data_dir, "shop_customers")


def scan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the products table."""
    return read_table(spark, data_dir, "shop_products")


def scan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the orders table."""
    return read_table(spark, data_dir, "shop_orders")


def scan_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order items table."""
    return read_table(spark, data_dir, "shop_order_items")


def count_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of customers."""
    return standard.row_count(scan_customers(spark, data_dir), "total_customers")


def count_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of products."""
    return standard.row_count(scan_products(spark, data_dir), "total_products")


def count_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of orders."""
    return standard.row_count(scan_orders(spark, data_dir), "total_orders")


def count_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of order lines."""
    return standard.row_count(scan_order_items(spark, data_dir), "total_order_items")


def orders_with_status(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Return orders with the given status (delivered by default)."""
    return standard.orders_with_status(scan_orders(spark, data_dir), **parameters)


def products_above_price(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Return products in a category priced above a threshold (electronics above 2000 by default)."""
    return standard.products_above_price(scan_products(spark, data_dir), **parameters)


def customers_joined_in(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Return customers in a state who joined within a date range."""
    return standard.customers_joined_in(scan_customers(spark, data_dir), **parameters)


def orders_in_range(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Return orders within a date range, excluding cancelled orders by default."""
    return standard.orders_in_range(scan_orders(spark, data_dir), **parameters)


def delivered_revenue(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Return total revenue from delivered orders."""
    return standard.delivered_revenue(scan_orders(spark, data_dir), **parameters)


def avg_price_by_category(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Return the average catalog price per category."""
    return standard.avg_price_by_category(scan_products(spark, data_dir), **parameters)


def categories_above_avg_price(
    spark: SparkSession,
    data_dir: str,
    price: Decimal = standard.DEFAULTS.price,
    **parameters,
) -> DataFrame:
    """Return categories whose average catalog price exceeds a threshold."""
    return standard.avg_price_by_category(
        scan_products(spark, data_dir), above=price, **parameters
    )


def revenue_by_status(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Return order count and revenue per status, sorted by revenue descending."""
    return standard.revenue_by_status(scan_orders(spark, data_dir), **parameters)


def price_range_by_category(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Return the maximum and minimum catalog price per category."""
    return standard.price_range_by_category(
        scan_products(spark, data_dir), **parameters
    )


def orders_with_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders to customer names."""
    return standard.orders_with_customer(
        *read_stored(spark, data_dir, "customers", "orders")
    )


def customers_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join customers to orders, keeping customers with no orders."""
    return standard.customers_with_orders(
        *read_stored(spark, data_dir, "customers", "orders")
    )


def order_line_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with their product names, quantities, prices and discounts."""
    return standard.order_line_details(
        *read_stored(spark, data_dir, "products", "orders", "order_items")
    )


def top_customers(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Return the top customers by total spending (five by default)."""
    return standard.top_customers(
        *read_stored(spark, data_dir, "customers", "orders"), **parameters
    )


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order revenue per calendar month."""
    return standard.monthly_sales(scan_orders(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Return the top product names by units sold (five by default)."""
    return standard.top_products(
        *read_stored(spark, data_dir, "products", "order_items"), **parameters
    )


def monthly_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales with a running total and growth rates, including months with no orders."""
    return trends.monthly_sales_growth(scan_orders(spark, data_dir))


def repeat_customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue from repeat and one-time customers, split by premium status."""
    return customers.repeat_customer_revenue(
        *read_stored(spark, data_dir, "customers", "orders")
    )


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's orders in sequence, with the time between orders and cumulative spending."""
    return customers.customer_order_history(scan_orders(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.customer_rfm_scores(
        *read_stored(spark, data_dir, "customers", "orders")
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each monthly cohort of new customers that orders in each subsequent month."""
    return customers.cohort_retention(
        *read_stored(spark, data_dir, "customers", "orders")
    )


def revenue_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up buyers, orders and revenue by state and city, with subtotals and a grand total."""
    return customers.revenue_by_place(
        *read_stored(spark, data_dir, "customers", "orders")
    )


def top_products_by_category_month(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Return the best-selling products per category and month (three by default)."""
    tables = read_stored(spark, data_dir, "products", "orders", "order_items")
    return products.top_products_by_category_month(*tables, **parameters)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by net revenue and assign ABC classes."""
    return products.product_abc_classes(
        *read_stored(spark, data_dir, "products", "order_items")
    )


def stock_cover(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Return each product's days of stock cover at its recent sales rate."""
    return products.stock_cover(
        *read_stored(spark, data_dir, "products", "orders", "order_items"), **parameters
    )


def discount_cost_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross and net line revenue and discount cost per category."""
    return products.discount_cost_by_category(
        *read_stored(spark, data_dir, "products", "order_items")
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Return product pairs that are frequently ordered together, with their lift."""
    return products.products_bought_together(
        scan_order_items(spark, data_dir), **parameters
    )


def frequent_product_bundles(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Return frequent itemsets of three or four products ordered together."""
    return products.frequent_product_bundles(
        scan_order_items(spark, data_dir), **parameters
    )


def approx_order_value_quantiles(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Estimate the median and upper percentiles of order value per status."""
    return estimates.order_value_quantiles(scan_orders(spark, data_dir), **parameters)


def approx_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct customer count per month and per trailing year."""
    return estimates.monthly_buyers(scan_orders(spark, data_dir))


def approx_frequent_products(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Return products with a significant share of all order lines (heavy hitters), with estimated line counts."""
    return estimates.frequent_products(scan_order_items(spark, data_dir), **parameters)
