"""Streaming jobs as named queries. Each processes the available files in a data directory and returns its final output.

When rerun with the same ``output_dir``, a job resumes from its checkpoint and processes only new files. If
``output_dir`` is omitted, the job starts with a new checkpoint in scratch space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.sources.scratch import new_scratch_path
from tillworks.sources.tables import read_stored, read_table, table_path
from tillworks.streaming import listings, order_feed, order_lines, sales


def stream_clean_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **parameters
) -> DataFrame:
    """Clean a stream of listing records, imputing missing values from the stored listings."""
    output_dir = output_dir or new_scratch_path(spark, "stream")
    source = table_path(data_dir, "listing_records")
    historical_listings = read_table(spark, data_dir, "listings")
    listings.start_cleaning(
        source, historical_listings, output_dir, **parameters
    ).awaitTermination()
    return listings.read_cleaned(spark, output_dir)


def stream_monthly_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **parameters
) -> DataFrame:
    """Incrementally update the monthly sales trend from the order stream."""
    output_dir = output_dir or new_scratch_path(spark, "stream")
    sales.start_monthly_sales(
        spark, table_path(data_dir, "shop_orders"), output_dir, **parameters
    ).awaitTermination()
    return sales.read_monthly_sales(spark, output_dir)


def stream_top_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **parameters
) -> DataFrame:
    """Incrementally update the five best-selling product names from the order line stream."""
    output_dir = output_dir or new_scratch_path(spark, "stream")
    source = table_path(data_dir, "shop_order_items")
    products = read_table(spark, data_dir, "shop_products")
    sales.start_top_products(
        source, products, output_dir, **parameters
    ).awaitTermination()
    return sales.read_top_products(spark, output_dir)


def stream_revenue_by_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **parameters
) -> DataFrame:
    """Incrementally update order counts and revenue per status from the order change feed."""
    output_dir = output_dir or new_scratch_path(spark, "stream")
    source = table_path(data_dir, "order_updates")
    order_feed.start_revenue_by_status(
        spark, source, output_dir, **parameters
    ).awaitTermination()
    return order_feed.read_revenue_by_status(spark, output_dir)


def stream_hourly_order_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **parameters
) -> DataFrame:
    """Count on-time and late messages in the order change feed per hour and status."""
    output_dir = output_dir or new_scratch_path(spark, "stream")
    source = table_path(data_dir, "order_updates")
    order_feed.start_hourly_updates(
        spark, source, output_dir, **parameters
    ).awaitTermination()
    return order_feed.read_hourly_updates(spark, output_dir)


def stream_validate_order_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **parameters
) -> DataFrame:
    """Validate a stream of order lines and return the quarantined lines."""
    output_dir = output_dir or new_scratch_path(spark, "stream")
    source = table_path(data_dir, "shop_order_items")
    parent_tables = read_stored(spark, data_dir, "products", "orders")
    order_lines.start_line_validation(
        source, *parent_tables, output_dir, **parameters
    ).awaitTermination()
    return order_lines.read_quarantined_lines(spark, output_dir).select(
        "item_id", "order_id", "product_id", "reason"
    )


def stream_order_line_details(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **parameters
) -> DataFrame:
    """Join the order line and order streams, and enrich the result with product names."""
    output_dir = output_dir or new_scratch_path(spark, "stream")
    sources = table_path(data_dir, "shop_orders"), table_path(
        data_dir, "shop_order_items"
    )
    products = read_table(spark, data_dir, "shop_products")
    order_lines.start_line_details(
        *sources, products, output_dir, **parameters
    ).awaitTermination()
    return order_lines.read_line_details(spark, output_dir)
