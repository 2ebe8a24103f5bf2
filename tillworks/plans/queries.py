"""Jobs exposed as named queries. Each reads a data directory, writes to new scratch space and returns its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans import sales_fact
from tillworks.plans.listing_files import import_records
from tillworks.plans.loading import copy_tables, load_batches, load_rows
from tillworks.plans.order_merge import OrderTable, split_into_deliveries
from tillworks.plans.order_summary import SALES_BY_MONTH
from tillworks.plans.product_merge import ProductTable
from tillworks.plans.publishing import describe_reports, publish_reports
from tillworks.plans.shop_run import run_shop_pipeline
from tillworks.plans.status_history import StatusHistory
from tillworks.plans.validation import validate_shop
from tillworks.schema import LISTINGS
from tillworks.sources.csv_files import read_export, write_csv
from tillworks.sources.database import trial_database
from tillworks.sources.scratch import new_scratch_path
from tillworks.sources.tables import read_incoming, read_shop, read_table

# Number of sequential deliveries the stored order feed is split into for merging.
DELIVERY_COUNT = 2


def read_listings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the raw listing records as a typed table, including each record's outcome."""
    return import_records(
        read_table(spark, data_dir, "listing_records"),
        LISTINGS,
        new_scratch_path(spark, "import"),
    )


def export_listings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the listings to CSV and read the files back."""
    export_path = new_scratch_path(spark, "export")
    write_csv(read_table(spark, data_dir, "listings"), export_path)
    return read_export(spark, export_path, LISTINGS)


def load_shop_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the insert batches into a new database and return each batch's acceptance status."""
    with trial_database(spark) as database:
        return load_batches(database, read_incoming(spark, data_dir)).drop("reasons")


def checked_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the insert batches to a copy of the stored tables and return each batch's acceptance status."""
    with trial_database(spark) as database:
        copy_tables(database, read_shop(spark, data_dir))
        return load_batches(database, read_incoming(spark, data_dir)).drop("reasons")


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the incoming rows into a new database and return each row's outcome."""
    with trial_database(spark) as database:
        return load_rows(database, read_incoming(spark, data_dir))


def publish_shop_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sixteen standard reports and return control totals for each."""
    return describe_reports(
        publish_reports(read_shop(spark, data_dir), new_scratch_path(spark, "reports"))
    )


def validate_shop_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validation suite on the stored tables."""
    return validate_shop(
        read_shop(spark, data_dir), new_scratch_path(spark, "validation")
    ).summary


def run_shop_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full shop pipeline on the insert batches and return its summary metrics."""
    with trial_database(spark) as database:
        output_dir = new_scratch_path(spark, "analysis")
        return run_shop_pipeline(
            spark,
            read_incoming(spark, data_dir),
            database.name,
            database.location,
            output_dir,
        )


def build_sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales fact table partitioned by month and read it back."""
    output_dir = new_scratch_path(spark, "warehouse")
    sales_fact.write_sales_fact(read_shop(spark, data_dir), output_dir)
    return sales_fact.read_sales_fact(spark, output_dir)


def upsert_orders(
    spark: SparkSession, data_dir: str, delivery_count: int = DELIVERY_COUNT
) -> DataFrame:
    """Upsert the order feed into a copy of the orders table, one delivery at a time."""
    table = OrderTable(
        new_scratch_path(spark, "orders"), read_table(spark, data_dir, "shop_orders")
    )
    for delivery in split_into_deliveries(
        read_table(spark, data_dir, "order_updates"), delivery_count
    ):
        table.merge(delivery)
    return table.read()


def refresh_monthly_sales(
    spark: SparkSession, data_dir: str, delivery_count: int = DELIVERY_COUNT
) -> DataFrame:
    """Materialize the monthly sales summary and update it incrementally for each delivery of the order feed."""
    path = new_scratch_path(spark, "monthly-sales")
    orders = read_table(spark, data_dir, "shop_orders").select(
        "order_id", "order_date", "total_amount"
    )
    table = OrderTable(path, orders, SALES_BY_MONTH)
    for delivery in split_into_deliveries(
        read_table(spark, data_dir, "order_updates"), delivery_count
    ):
        table.merge(delivery)
    return SALES_BY_MONTH.read(spark, path)


def order_status_history(
    spark: SparkSession, data_dir: str, delivery_count: int = DELIVERY_COUNT
) -> DataFrame:
    """Build the status history from the order feed, one delivery at a time."""
    feed = read_table(spark, data_dir, "order_updates")
    history = StatusHistory(spark, new_scratch_path(spark, "history"))
    for delivery in split_into_deliveries(feed, delivery_count):
        history.add(delivery)
    return history.read()


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming catalog rows into a copy of the products table and return each product with its action."""
    table = ProductTable(
        new_scratch_path(spark, "catalog"), read_table(spark, data_dir, "shop_products")
    )
    return table.merge(read_table(spark, data_dir, "incoming_products"))
