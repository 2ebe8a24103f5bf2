"""Materialized order aggregates, updated incrementally without reading unchanged orders."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tillworks.functions.dates import format_year_month
from tillworks.functions.money import TOTAL_TYPE
from tillworks.sources.partitioned import (
    PARTITION_COLUMN,
    TableFolder,
    collect_partition_values,
    read_partitioned,
)


@dataclass(frozen=True)
class OrderSummary:
    """Order counts and totals per ``group``, stored in the table ``name`` and overwritten by ``partition``.

    ``columns`` holds the column names for the group key, order count and total amount.
    """

    name: str
    columns: tuple[str, str, str]
    group: Callable[[], Column]
    partition: Callable[[Column], Column]

    def of(self, orders: DataFrame) -> DataFrame:
        """Compute the initial summary from ``orders``."""
        return self._added_up(self._contributions(orders, 1))

    def corrected(
        self, folder: TableFolder, before_df: DataFrame, after_df: DataFrame
    ) -> DataFrame:
        """Return the affected summary partitions with ``before_df`` retracted and ``after_df`` added."""
        deltas = self._contributions(after_df, 1).unionByName(
            self._contributions(before_df, -1)
        )
        return self._added_up(
            folder.read(self.name, collect_partition_values(deltas)).unionByName(deltas)
        )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the stored summary, excluding groups with no remaining orders."""
        _, count_column, _ = self.columns
        return (
            read_partitioned(spark, path, self.name)
            .filter(col(count_column) > 0)
            .select(*self.columns)
        )

    def _contributions(self, orders: DataFrame, sign: int) -> DataFrame:
        """Return each order's contribution to its group's aggregates. A negative ``sign`` retracts the order."""
        group_column, count_column, total_column = self.columns
        return orders.select(
            self.group().alias(group_column),
            self.partition(self.group()).alias(PARTITION_COLUMN),
            lit(sign).alias(count_column),
            (col("total_amount") * sign).cast(TOTAL_TYPE).alias(total_column),
            when(col("total_amount").isNotNull(), sign)
            .otherwise(0)
            .alias("known_amounts"),
        )

    def _added_up(self, contributions: DataFrame) -> DataFrame:
        group_column, count_column, total_column = self.columns
        return contributions.groupBy(group_column, PARTITION_COLUMN).agg(
            F.sum(count_column).alias(count_column),
            # The total reverts to null, not zero, once all non-null amounts have been retracted.
            when(F.sum("known_amounts") > 0, F.sum(total_column))
            .cast(TOTAL_TYPE)
            .alias(total_column),
            F.sum("known_amounts").alias("known_amounts"),
        )


SALES_BY_MONTH = OrderSummary(
    name="monthly_sales",
    columns=("month", "order_count", "total_sales"),
    group=lambda: format_year_month("order_date"),
    partition=lambda month: coalesce(month, lit("undated")),
)
REVENUE_BY_STATUS = OrderSummary(
    name="revenue_by_status",
    columns=("status", "total_orders", "revenue"),
    group=lambda: col("status"),
    partition=lambda status: lit("all"),
)
