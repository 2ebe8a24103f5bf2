"""End-to-end shop pipeline: create and load the database, publish reports, validate and summarize."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from tillworks.plans.loading import content_fingerprint, load_batches
from tillworks.plans.publishing import publish_reports
from tillworks.plans.validation import validate_shop
from tillworks.reports.standard import DEFAULTS, ReportParameters
from tillworks.session import run_concurrently
from tillworks.sources.database import create_database
from tillworks.sources.tables import Tables, write_table


def run_shop_pipeline(
    spark: SparkSession,
    incoming: Tables,
    database_name: str,
    location: str,
    output_dir: str,
    parameters: ReportParameters = DEFAULTS,
    load_name: str | None = None,
) -> DataFrame:
    """Run all pipeline stages on raw insert batches and return one row of summary metrics.

    Writes ``refused_batches``, ``reports``, ``validation`` and ``summary`` under ``output_dir``. Every stage is
    idempotent, so retrying an interrupted run produces the same tables and reports. ``parameters.collation``
    also applies to the email uniqueness check during the load.
    """
    database = create_database(spark, database_name, location)
    batch_results = load_batches(
        database,
        incoming,
        load_name or content_fingerprint("run", incoming),
        parameters.collation,
    )
    shop = database.tables()
    reports, validation, _ = run_concurrently(
        spark,
        [
            lambda: publish_reports(shop, f"{output_dir}/reports", parameters),
            lambda: validate_shop(shop, f"{output_dir}/validation", parameters),
            lambda: write_table(
                batch_results.filter(~col("accepted")), f"{output_dir}/refused_batches"
            ),
        ],
    )
    return write_table(
        _collect_summary_metrics(shop, reports, validation.summary),
        f"{output_dir}/summary",
    )


def _collect_summary_metrics(
    shop: Tables, reports: Tables, check_results: DataFrame
) -> DataFrame:
    """Derive summary metrics from the published outputs so that they stay consistent with the reports."""

    def get_check_value(name: str) -> Column:
        return F.max(when(col("check_name") == name, col("value"))).alias(name)

    top_customer = (
        reports["top_customers"].orderBy(desc("total_spending"), "customer_id").limit(1)
    )
    check_names = (
        "customer_count",
        "product_count",
        "delivered_orders",
        "invalid_prices",
        "orphan_orders",
    )
    return check_results.agg(*map(get_check_value, check_names)).select(
        col("customer_count").alias("total_customers"),
        col("product_count").alias("total_products"),
        reports["count_orders"].scalar().alias("total_orders"),
        shop["order_items"].agg(count("*")).scalar().alias("total_order_items"),
        "delivered_orders",
        reports["delivered_revenue"].scalar().alias("delivered_revenue"),
        top_customer.select("customer_id").scalar().alias("top_customer_id"),
        top_customer.select("total_spending").scalar().alias("top_customer_spending"),
        reports["top_products"]
        .agg(F.max("units_sold"))
        .scalar()
        .alias("top_product_units"),
        "invalid_prices",
        "orphan_orders",
    )
