"""Streaming aggregations over the order change feed, which can contain duplicate and out-of-order messages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillworks.functions.dates import truncate_to_hour, format_year_month
from tillworks.plans.order_merge import OrderTable
from tillworks.plans.order_summary import REVENUE_BY_STATUS
from tillworks.schema import ORDER_UPDATES
from tillworks.sources.partitioned import (
    PARTITION_COLUMN,
    TableFolder,
    collect_partition_values,
    read_partitioned,
)
from tillworks.sources.tables import empty_table
from tillworks.streaming import runner
from tillworks.streaming.runner import AVAILABLE_NOW_OPTIONS, StreamOptions

ALLOWED_DELAY = timedelta(hours=24)


def start_revenue_by_status(
    spark: SparkSession,
    source: str,
    output_dir: str,
    options: StreamOptions = AVAILABLE_NOW_OPTIONS,
) -> StreamingQuery:
    """Maintain order counts and revenue by current order status in ``<output_dir>/revenue_by_status``.

    Each batch is upserted into a table of the latest update per order, and the deltas are applied to the totals.
    A batch scans only the id ranges of its own orders. Replays are idempotent because they contain no newer updates.
    """
    empty_orders = empty_table(spark, ORDER_UPDATES).select(
        "order_id", "status", "total_amount"
    )
    order_table = OrderTable(output_dir, empty_orders, REVENUE_BY_STATUS)
    update_stream = runner.read_parquet_stream(spark, source, ORDER_UPDATES, options)
    return runner.start(
        update_stream,
        lambda updates, batch_id: order_table.merge(updates),
        output_dir,
        options,
    )


def read_revenue_by_status(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read order counts and revenue per status as of the latest batch."""
    return REVENUE_BY_STATUS.read(spark, output_dir)


def start_hourly_updates(
    spark: SparkSession,
    source: str,
    output_dir: str,
    allowed_delay: timedelta = ALLOWED_DELAY,
    options: StreamOptions = AVAILABLE_NOW_OPTIONS,
) -> StreamingQuery:
    """Count deduplicated on-time and late updates per event-time hour and status in ``<output_dir>/hourly``.

    An update received more than ``allowed_delay`` after the change is late and is also written to
    ``<output_dir>/late``. Lateness uses the message's own timestamps; a watermark would depend on batch boundaries.
    """
    output_tables = TableFolder(spark, output_dir)
    is_late = col("received_at") - col("changed_at") > lit(allowed_delay)

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        if output_tables.has_applied(batch_id):
            return
        runner.append_batch({"late": updates.filter(is_late)}, output_dir, batch_id)
        counts = updates.select(
            truncate_to_hour(col("changed_at")).alias("hour_start"),
            "status",
            (~is_late).cast("bigint").alias("on_time_count"),
            is_late.cast("bigint").alias("late_count"),
            format_year_month("changed_at").alias(PARTITION_COLUMN),
        )
        totals = (
            output_tables.read(
                "hourly", collect_partition_values(counts), if_absent=counts.schema
            )
            .unionByName(counts)
            .groupBy("hour_start", "status", PARTITION_COLUMN)
            .agg(
                F.sum("on_time_count").alias("on_time_count"),
                F.sum("late_count").alias("late_count"),
            )
        )
        output_tables.replace({"hourly": totals}, step=batch_id)

    update_stream = runner.read_parquet_stream(spark, source, ORDER_UPDATES, options)
    return runner.start_stateful_query(
        runner.deduplicate_by_key(update_stream, "update_id"),
        process_batch,
        output_dir,
        options,
    )


def read_hourly_updates(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read update counts per hour and status as of the latest batch."""
    schema = StructType.fromDDL(
        "hour_start timestamp_ntz, status string, on_time_count bigint, late_count bigint"
    )
    return read_partitioned(spark, output_dir, "hourly", if_absent=schema).select(
        *schema.names
    )
