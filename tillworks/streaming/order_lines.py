"""Streaming jobs that validate order lines and join them to their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructType

from tillworks.operators.joins import lookup, union_all, filter_by_key_ranges
from tillworks.operators.skew import HotValues, is_small
from tillworks.schema import ORDER_ITEMS, ORDERS
from tillworks.session import run_concurrently
from tillworks.sources.change_log import CHANGE_COLUMN, ChangeLog
from tillworks.sources.scratch import PartitionedScratchTable, materialize
from tillworks.streaming import runner
from tillworks.streaming.runner import (
    BATCH_ID_COLUMN,
    AVAILABLE_NOW_OPTIONS,
    StreamOptions,
)

_LINE_DETAILS_SCHEMA = (
    "item_id bigint, order_id bigint, order_date date, status string, product_name string, "
    "quantity int, unit_price decimal(10,2), discount_pct decimal(5,2)"
)


def validate_order_lines(
    lines: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Add a rejection ``reason`` column: unknown_order, unknown_product, invalid_price or null. Null inputs pass."""
    joined_df, reasons = lines, []
    for parent_df, join_key, entity in (
        (orders, "order_id", "order"),
        (products, "product_id", "product"),
    ):
        parent_keys = filter_by_key_ranges(lines, parent_df, join_key).select(
            join_key, lit(True).alias(entity)
        )
        joined_df = lookup(joined_df, parent_keys, join_key, "left", keys_from=lines)
        reasons.append(
            when(col(join_key).isNotNull() & col(entity).isNull(), f"unknown_{entity}")
        )
    reason = coalesce(*reasons, when(col("unit_price") <= 0, "invalid_price"))
    return joined_df.select(*lines.columns, reason.alias("reason"))


def start_line_validation(
    source: str,
    products: DataFrame,
    orders: DataFrame,
    output_dir: str,
    options: StreamOptions = AVAILABLE_NOW_OPTIONS,
) -> StreamingQuery:
    """Append valid lines to ``<output_dir>/accepted`` and invalid ones, with reasons, to ``<output_dir>/quarantine``."""

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        validated_df = materialize(validate_order_lines(lines, products, orders))
        is_valid = col("reason").isNull()
        outputs = {
            "accepted": validated_df.filter(is_valid).drop("reason"),
            "quarantine": validated_df.filter(~is_valid),
        }
        runner.append_batch(outputs, output_dir, batch_id)

    stream = runner.read_parquet_stream(
        orders.sparkSession, source, ORDER_ITEMS.schema, options
    )
    return runner.start(stream, process_batch, output_dir, options)


def read_quarantined_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the lines quarantined so far, with their rejection reasons."""
    schema = ORDER_ITEMS.schema.add("reason", StringType())
    return runner.read_batches(spark, output_dir, "quarantine", schema).drop(
        BATCH_ID_COLUMN
    )


def start_line_details(
    order_source: str,
    line_source: str,
    products: DataFrame,
    output_dir: str,
    options: StreamOptions = AVAILABLE_NOW_OPTIONS,
) -> StreamingQuery:
    """Append each line with a known product to ``<output_dir>/details`` once its order has also arrived.

    A line can arrive any time before or after its order. A native stream-stream join would keep every line in state
    indefinitely and send all lines of an order to one task. This job stores only orders and early-arriving lines, in
    tables sorted by order id. Each batch appends its rows to those tables and scans only the id ranges it references.
    """
    spark = products.sparkSession
    order_columns = "order_id", "order_date", "status"
    order_stream = runner.read_parquet_stream(
        spark, order_source, ORDERS.schema, options
    ).select(*order_columns)
    line_stream = runner.read_parquet_stream(
        spark, line_source, ORDER_ITEMS.schema, options
    ).dropna(subset="order_id")
    combined_stream = order_stream.withColumn("is_order", lit(True)).unionByName(
        line_stream.withColumn("is_order", lit(False)), allowMissingColumns=True
    )
    order_log = ChangeLog(
        spark,
        f"{output_dir}/orders_seen",
        order_stream.schema,
        ["order_id"],
        append_only=True,
    )
    enriched_schema = ORDER_ITEMS.schema.add("product_name", StringType())
    pending_line_log = ChangeLog(
        spark,
        f"{output_dir}/early_lines",
        enriched_schema,
        ["order_id"],
        append_only=True,
    )

    def get_unmatched_lines(lines: DataFrame) -> DataFrame:
        return lookup(lines, order_log.current_for(lines), "order_id", "left_anti")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Skip compaction on replay: the pending lines that match this batch's orders must remain available.
        if order_log.last_change() < batch_id:
            order_log.tidy()
            pending_line_log.tidy(keep=get_unmatched_lines)
        # Filters are not pushed down into a micro-batch, so each scan reads the new files of both streams in full.
        new_orders = materialize(batch_df.filter("is_order").select(*order_columns))
        new_lines = batch_df.filter(~col("is_order")).select(*line_stream.columns)
        # Only orders from previous batches need a lookup. On replay, the log already contains this batch's orders too.
        previous_orders = (
            [order_log.current_for(new_lines).filter(col(CHANGE_COLUMN) < batch_id)]
            if order_log.last_change() >= 0
            else []
        )
        order_log.append(new_orders, batch_id)
        orders = union_all([*previous_orders, order_log.change(batch_id)])

        # Sample large batches for hot keys once for both joins. Small batches skip sampling and prune orders by id.
        keys_from = (
            new_lines
            if is_small(new_lines)
            else HotValues(new_lines, ["product_id", "order_id"])
        )
        enriched_lines = lookup(
            new_lines,
            products.select("product_id", "product_name"),
            "product_id",
            keys_from=keys_from,
        )
        joined_df = lookup(
            enriched_lines, orders, "order_id", "left", keys_from=keys_from
        )
        partitioned_df = PartitionedScratchTable(
            joined_df.withColumn("has_order", col(CHANGE_COLUMN).isNotNull()),
            "has_order",
        ).rows
        matched_pending_lines = lookup(
            pending_line_log.current_for(new_orders), new_orders, "order_id"
        )
        has_order = col("has_order")
        columns = StructType.fromDDL(_LINE_DETAILS_SCHEMA).names
        details = (
            partitioned_df.filter(has_order)
            .select(*columns)
            .union(matched_pending_lines.select(*columns))
        )
        run_concurrently(
            spark,
            [
                lambda: runner.append_batch({"details": details}, output_dir, batch_id),
                lambda: pending_line_log.append(
                    partitioned_df.filter(~has_order), batch_id
                ),
            ],
        )

    return runner.start(combined_stream, process_batch, output_dir, options)


def read_line_details(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the lines that have been joined to their orders so far."""
    return runner.read_batches(
        spark, output_dir, "details", StructType.fromDDL(_LINE_DETAILS_SCHEMA)
    ).drop(BATCH_ID_COLUMN)
