"""Data quality checks and audits exposed as named queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import constraints
from tillworks.quality import accounts, incoming, spellings, stored
from tillworks.reports.standard import orders_with_status, revenue_by_status, row_count
from tillworks.schema import CUSTOMERS
from tillworks.sources.tables import read_incoming, read_shop, read_stored, read_table


def explore_shop_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for the four shop tables. Use ``read_shop`` for the full data."""
    return stored.table_sizes(read_shop(spark, data_dir))


def profile_shop_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and exact distinct counts for every column of the shop tables."""
    return stored.column_profiles(read_shop(spark, data_dir))


def validate_customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored customers for reconciliation against the source."""
    return row_count(read_table(spark, data_dir, "shop_customers"), "customer_count")


def validate_product_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored products for reconciliation against the source."""
    return row_count(read_table(spark, data_dir, "shop_products"), "product_count")


def validate_delivered_count(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Count delivered orders."""
    return row_count(
        orders_with_status(read_table(spark, data_dir, "shop_orders"), **parameters),
        "delivered_orders",
    )


def duplicate_emails(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Return emails shared by multiple customers."""
    return accounts.duplicate_emails(
        read_table(spark, data_dir, "shop_customers"), **parameters
    )


def duplicate_emails_ignoring_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return emails shared by multiple customers, ignoring case and accents."""
    return accounts.duplicate_emails_ignoring_case(
        read_table(spark, data_dir, "shop_customers")
    )


def cluster_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer accounts that match transitively on email, or on name and location."""
    return accounts.cluster_duplicate_customers(
        read_table(spark, data_dir, "shop_customers")
    )


def invalid_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with a zero or negative price."""
    return stored.invalid_prices(read_table(spark, data_dir, "shop_products"))


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with no matching customer."""
    return stored.orphan_orders(*read_stored(spark, data_dir, "customers", "orders"))


def orders_before_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders dated before the customer's signup date."""
    return stored.orders_before_joining(
        *read_stored(spark, data_dir, "customers", "orders")
    )


def resubmitted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely duplicate orders resubmitted under a new id, which inflate revenue."""
    return stored.resubmitted_orders(read_table(spark, data_dir, "shop_orders"))


def repeated_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely duplicate order lines resubmitted under a new id, which inflate units sold."""
    return stored.repeated_order_lines(read_table(spark, data_dir, "shop_order_items"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spelling variants of statuses, categories, brands and locations, each with its canonical form."""
    return spellings.shop_spelling_variants(read_shop(spark, data_dir))


def revenue_by_unified_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue per status after normalizing spelling variants."""
    return revenue_by_status(
        spellings.normalize_spelling(
            read_table(spark, data_dir, "shop_orders"), "status"
        )
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign key violations in the stored orders and order lines."""
    return stored.foreign_key_violations(read_shop(spark, data_dir))


def audit_shop_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return referential integrity statistics for each foreign key relationship."""
    return stored.audit_relationships(read_shop(spark, data_dir))


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order's recorded total with the sum of its lines after discounts."""
    return stored.reconcile_order_totals(
        *read_stored(spark, data_dir, "orders", "order_items")
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and duplicate primary keys in the incoming rows."""
    return incoming.invalid_primary_keys(read_incoming(spark, data_dir))


def check_unique_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming emails that duplicate each other or an existing customer's email."""
    new_customers, existing_customers = (
        read_table(spark, data_dir, name)
        for name in ("incoming_customers", "shop_customers")
    )
    return constraints.check_unique_against(new_customers, existing_customers, "email")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return NOT NULL violations in the incoming rows."""
    return incoming.missing_required_values(read_incoming(spark, data_dir))


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming literals that are invalid for their column's declared type."""
    return incoming.invalid_literals(read_incoming(spark, data_dir))


def convert_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast valid incoming customers to the schema. Omitted values get their default; explicit nulls are preserved."""
    return incoming.cast_valid_rows(
        read_table(spark, data_dir, "incoming_customers"), CUSTOMERS
    )
