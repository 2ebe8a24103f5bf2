"""Denormalized fact table of order items with order, customer and product attributes, partitioned by month."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, last_day, lit
from pyspark.sql.types import StructType

from tillworks.functions.dates import format_year_month
from tillworks.functions.money import net_amount
from tillworks.operators.joins import lookup, filter_by_key_ranges
from tillworks.sources.files import validate_overwrite_path
from tillworks.sources.partitioned import repartition_for_write
from tillworks.sources.tables import Tables, write_table

_SALES_FACT_SCHEMA = (
    "item_id bigint, order_id bigint, product_id bigint, quantity int, customer_id bigint, status string, "
    "month string, state string, product_name string, category string, net_amount decimal(22,2)"
)
# The directory name Spark uses for a null partition value.
_NULL_MONTH_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def sales_fact(shop: Tables) -> DataFrame:
    """Return one row per order item. Attributes are null where there is no matching order, customer or product."""
    order_items = (
        shop["order_items"]
        .withColumn("net_amount", net_amount())
        .drop("unit_price", "discount_pct")
    )
    orders = shop["orders"].select(
        "order_id",
        "customer_id",
        "status",
        format_year_month("order_date").alias("month"),
    )
    # Join customers to orders first, since there are fewer orders than order items.
    enriched_orders = lookup(
        orders, shop["customers"].select("customer_id", "state"), "customer_id", "left"
    )
    products = shop["products"].select("product_id", "product_name", "category")
    fact_df = lookup(
        lookup(order_items, enriched_orders, "order_id", "left"),
        products,
        "product_id",
        "left",
        keys_from=order_items,
    )
    return fact_df.select(*StructType.fromDDL(_SALES_FACT_SCHEMA).names)


def write_sales_fact(shop: Tables, output_dir: str) -> None:
    """Write all month partitions to ``<output_dir>/sales_fact``, overwriting any existing table."""
    fact_df = repartition_for_write(sales_fact(shop), "month")
    writer = (
        fact_df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("month")
    )
    writer.parquet(
        validate_overwrite_path(fact_df.sparkSession, f"{output_dir}/sales_fact")
    )


def rebuild_month(shop: Tables, output_dir: str, month: str | None) -> None:
    """Rebuild only the partition for ``month`` (e.g. ``2024-08``). Pass None for items with no order date."""
    orders = shop["orders"]
    order_items = shop["order_items"]
    order_date = col("order_date")
    if month is None:
        order_items = lookup(
            order_items,
            orders.filter(order_date.isNotNull()).select("order_id"),
            "order_id",
            "left_anti",
        )
        orders = orders.filter(order_date.isNull())
        partition_value = _NULL_MONTH_PARTITION
    else:
        first_day = datetime.strptime(month, "%Y-%m").date()
        orders = orders.filter(order_date.between(first_day, last_day(lit(first_day))))
        partition_value = first_day.isoformat()[:7]
        order_items = lookup(
            filter_by_key_ranges(orders, order_items, "order_id"),
            orders.select("order_id"),
            "order_id",
            "left_semi",
        )
    fact_df = sales_fact({**shop, "orders": orders, "order_items": order_items}).drop(
        "month"
    )
    # Write directly to the partition directory so that a month with no remaining items is also cleared.
    write_table(
        fact_df.hint("rebalance"), f"{output_dir}/sales_fact/month={partition_value}"
    )


def read_sales_fact(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the sales fact table. Filtering on ``month`` enables partition pruning."""
    schema = StructType.fromDDL(_SALES_FACT_SCHEMA)
    return (
        spark.read.schema(schema)
        .parquet(f"{output_dir}/sales_fact")
        .select(*schema.names)
    )
