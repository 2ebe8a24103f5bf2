"""Publish each standard report as a separate Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import DecimalType

from tillworks.functions.money import GRAND_TOTAL_TYPE
from tillworks.operators.joins import union_labelled
from tillworks.operators.skew import HotValues
from tillworks.reports import standard
from tillworks.reports.standard import DEFAULTS, ReportParameters
from tillworks.sources.tables import Tables, write_tables


def standard_reports(
    shop: Tables, parameters: ReportParameters = DEFAULTS
) -> dict[str, DataFrame]:
    """Build the sixteen standard reports, keyed by name."""
    customers, products, orders, order_items = (
        shop[name] for name in ("customers", "products", "orders", "order_items")
    )
    collation = parameters.collation
    price = parameters.price
    hot_customer_keys = HotValues(orders, ["customer_id"])
    return {
        "order_line_details": standard.order_line_details(
            products, orders, order_items
        ),
        "customers_with_orders": standard.customers_with_orders(
            customers, orders, hot_customer_keys
        ),
        "orders_with_customer": standard.orders_with_customer(
            customers, orders, hot_customer_keys
        ),
        "top_products": standard.top_products(
            products, order_items, parameters.top, collation
        ),
        "top_customers": standard.top_customers(customers, orders, parameters.top),
        "monthly_sales": standard.monthly_sales(orders),
        "revenue_by_status": standard.revenue_by_status(orders, collation),
        "delivered_revenue": standard.delivered_revenue(
            orders, parameters.status, collation
        ),
        "count_orders": standard.row_count(orders, "total_orders"),
        "orders_with_status": standard.orders_with_status(
            orders, parameters.status, collation
        ),
        "orders_in_range": standard.orders_in_range(
            orders,
            parameters.ordered_from,
            parameters.ordered_to,
            parameters.excluded_status,
            collation,
        ),
        "customers_joined_in": standard.customers_joined_in(
            customers,
            parameters.state,
            parameters.joined_from,
            parameters.joined_to,
            collation,
        ),
        "products_above_price": standard.products_above_price(
            products, parameters.category, price, collation
        ),
        "avg_price_by_category": standard.avg_price_by_category(
            products, collation=collation
        ),
        "categories_above_avg_price": standard.avg_price_by_category(
            products, price, collation
        ),
        "price_range_by_category": standard.price_range_by_category(
            products, collation
        ),
    }


def publish_reports(
    shop: Tables, output_dir: str, parameters: ReportParameters = DEFAULTS
) -> dict[str, DataFrame]:
    """Write each standard report in full to ``<output_dir>/<report>`` and return the written tables.

    ``shop`` comes from ``ShopDatabase.tables()`` or ``read_shop``. A rerun overwrites existing or partial reports.
    """
    return write_tables(standard_reports(shop, parameters), output_dir)


def describe_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Return control totals for each report: its row count and the sum of its first decimal column, if any."""

    def compute_control_totals(report: DataFrame) -> DataFrame:
        decimal_columns = [
            col(field.name)
            for field in report.schema
            if isinstance(field.dataType, DecimalType)
        ]
        total = F.sum(decimal_columns[0]) if decimal_columns else lit(None)
        return report.agg(
            count("*").alias("row_count"),
            total.cast(GRAND_TOTAL_TYPE).alias("amount_total"),
        )

    return union_labelled(
        "report_name",
        {name: compute_control_totals(report) for name, report in reports.items()},
    )
