"""Named queries for the models. Each one trains on a data directory and returns its predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.models import (
    anomalies,
    cancellation,
    demand,
    gap_fillers,
    matching,
    recommendations,
    segments,
)
from tillworks.sources.tables import read_shop, read_stored, read_table


def learn_missing_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's rating from its other columns."""
    return gap_fillers.predict_ratings(read_table(spark, data_dir, "listings"))


def learn_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's category from its title."""
    return gap_fillers.predict_categories(read_table(spark, data_dir, "listings"))


def predict_order_cancellation(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Predict the cancellation probability of newer orders, training on earlier ones."""
    return cancellation.predict_cancellations(
        *read_stored(spark, data_dir, "customers", "orders"), **parameters
    )


def forecast_category_demand(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Forecast each category's unit demand for three months."""
    tables = read_stored(spark, data_dir, "products", "orders", "order_items")
    return demand.forecast_category_demand(*tables, **parameters)


def segment_customers(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Group the customers into five segments by recency, order count and spending."""
    return segments.segment_customers(
        *read_stored(spark, data_dir, "customers", "orders"), **parameters
    )


def recommend_products(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Recommend to each customer five products that they have not bought yet."""
    return recommendations.recommend_products(read_shop(spark, data_dir), **parameters)


def match_listings_to_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match listings to catalog products and compare their prices."""
    listings, products = (
        read_table(spark, data_dir, name) for name in ("listings", "shop_products")
    )
    return matching.match_listings(listings, products)


def flag_unusual_orders(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Flag orders with outlier amounts, quantities, discounts or prices."""
    tables = read_stored(spark, data_dir, "products", "orders", "order_items")
    return anomalies.flag_unusual_orders(*tables, **parameters)
