"""Streaming sales aggregations over new orders and order items.

Both outputs are small tables that each micro-batch overwrites from running totals, so replays are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, struct, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillworks.functions.dates import format_month_index, month_index
from tillworks.operators.joins import prefilter_by_keys
from tillworks.reports.standard import DEFAULTS
from tillworks.schema import ORDER_ITEMS, ORDERS
from tillworks.sources.change_log import ChangeLog
from tillworks.sources.scratch import materialize
from tillworks.sources.tables import read_table_or_empty, write_table
from tillworks.streaming import runner
from tillworks.streaming.runner import AVAILABLE_NOW_OPTIONS, StreamOptions


def start_monthly_sales(
    spark: SparkSession,
    source: str,
    output_dir: str,
    options: StreamOptions = AVAILABLE_NOW_OPTIONS,
) -> StreamingQuery:
    """Start a streaming query that updates ``<output_dir>/monthly_sales`` as order files arrive.

    There is no watermark: late-arriving orders are always counted, and the state is just one row per month.
    """
    orders = runner.read_parquet_stream(spark, source, ORDERS.schema, options)
    monthly_totals = orders.groupBy(month_index("order_date").alias("month")).agg(
        count("*").alias("order_count"), F.sum("total_amount").alias("total_sales")
    )

    def process_batch(totals: DataFrame, batch_id: int) -> None:
        write_table(
            totals.withColumn("month", format_month_index("month")),
            f"{output_dir}/monthly_sales",
        )

    return runner.start_stateful_query(
        monthly_totals, process_batch, output_dir, options, output_mode="complete"
    )


def read_monthly_sales(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the order count and total sales per month as of the latest micro-batch."""
    schema = StructType.fromDDL(
        "month string, order_count bigint, total_sales decimal(22,2)"
    )
    return read_table_or_empty(spark, f"{output_dir}/monthly_sales", schema)


def start_top_products(
    source: str,
    products: DataFrame,
    output_dir: str,
    k: int = DEFAULTS.top,
    options: StreamOptions = AVAILABLE_NOW_OPTIONS,
) -> StreamingQuery:
    """Start a streaming query that writes the top ``k`` product names by units sold to ``<output_dir>/top_products``.

    Each micro-batch of order items appends updated totals for its product names to ``<output_dir>/units``. Only those
    names can enter the top ``k``, unless returns reduce the total of a current top product. In that case, and when a
    batch is replayed after a restart, all product names are re-ranked.
    """
    spark = products.sparkSession
    # Wrapping the name in a struct makes the join key null-safe. Its hash is used for sorting and lookups.
    schema = StructType.fromDDL(
        "name struct<product_name: string>, name_hash bigint, units_sold bigint"
    )
    totals_log = ChangeLog(spark, f"{output_dir}/units", schema, ["name", "name_hash"])
    product_names = products.select("product_id", struct("product_name").alias("name"))
    product_names = product_names.withColumn("name_hash", xxhash64("name"))
    output_columns = "name.product_name", "units_sold"

    def sum_units_by_name(df: DataFrame) -> DataFrame:
        return df.groupBy(*totals_log.keys).agg(F.sum("units_sold").alias("units_sold"))

    def write_top_products(candidates: DataFrame | None) -> None:
        totals = (
            totals_log.current().select(*output_columns)
            if candidates is None
            else candidates
        )
        sort_order = desc("units_sold"), "product_name"
        # The unpartitioned window runs after the limit, so it processes at most k rows.
        rank = row_number().over(Window.orderBy(*sort_order)).alias("sales_rank")
        write_table(
            totals.orderBy(*sort_order).limit(k).select(rank, "*"),
            f"{output_dir}/top_products",
        )

    def process_batch(order_items: DataFrame, batch_id: int) -> None:
        if totals_log.last_change() >= batch_id:
            write_top_products(None)
            return
        totals_log.tidy()
        units_by_product = order_items.groupBy("product_id").agg(
            F.sum("quantity").alias("units_sold")
        )
        batch_units = materialize(
            sum_units_by_name(
                units_by_product.join(
                    prefilter_by_keys(order_items, product_names, "product_id"),
                    "product_id",
                )
            )
        )
        if not batch_units.isEmpty():
            totals_log.append(
                sum_units_by_name(
                    batch_units.unionByName(
                        totals_log.current_for(batch_units).select(*batch_units.columns)
                    )
                ),
                batch_id,
            )
            previous_top = read_top_products(spark, output_dir).drop("sales_rank")
            write_top_products(
                _get_top_product_candidates(
                    totals_log.change(batch_id).select(*output_columns), previous_top
                )
            )

    stream = runner.read_parquet_stream(spark, source, ORDER_ITEMS.schema, options)
    return runner.start(stream, process_batch, output_dir, options)


def read_top_products(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the best-selling product names as of the latest micro-batch."""
    schema = StructType.fromDDL(
        "sales_rank int, product_name string, units_sold bigint"
    )
    return read_table_or_empty(spark, f"{output_dir}/top_products", schema)


def _get_top_product_candidates(
    updated_totals: DataFrame, previous_top: DataFrame
) -> DataFrame | None:
    """Merge the updated totals with the previous top products, keeping one row per product name.

    Return None if the total of any previous top product has decreased, which requires a full re-ranking.
    """
    previous_totals = materialize(previous_top.toDF("listed_name", "listed_units"))
    same_name = col("product_name").eqNullSafe(col("listed_name"))
    if not updated_totals.join(
        previous_totals, same_name & (col("units_sold") < col("listed_units"))
    ).isEmpty():
        return None
    return (
        updated_totals.union(previous_totals)
        .groupBy("product_name")
        .agg(F.max("units_sold").alias("units_sold"))
    )
