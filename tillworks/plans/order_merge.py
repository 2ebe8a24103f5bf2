"""Incrementally update the orders table and its summary from the order change feed.

An order's current state is its latest update by ``changed_at``, with ties broken by ``update_id``. Each order stores
this pair as its version, so duplicate and stale updates are ignored and merging a delivery is idempotent.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tillworks.functions.dates import from_epoch_micros, to_epoch_micros
from tillworks.operators.ordered import latest_per_key
from tillworks.plans.order_summary import OrderSummary
from tillworks.session import run_concurrently
from tillworks.sources.change_log import ChangeLog
from tillworks.sources.partitioned import TableFolder
from tillworks.sources.scratch import scratch_scope

VERSION_COLUMNS = ("changed_at", "update_id")


class OrderTable:
    """An orders table at ``<path>/orders`` that supports upserts from the change feed.

    ``initial_df`` contains ``order_id`` and the columns to track; its rows are used only when the table is created.
    A merge appends only changed orders to the ``log``, along with their previous values. These changes are applied
    to the summary immediately, or by the next run if this one is interrupted.
    """

    def __init__(
        self, path: str, initial_df: DataFrame, summary: OrderSummary | None = None
    ):
        spark = initial_df.sparkSession
        self._columns = initial_df.columns
        self._summary = summary
        self._summaries = TableFolder(spark, path)
        metadata_types = {
            "changed_at": "timestamp_ntz",
            "update_id": "bigint",
            "before": initial_df.schema.toNullable(),
        }
        snapshot_df = initial_df.withColumns(
            {
                name: lit(None).cast(data_type)
                for name, data_type in metadata_types.items()
            }
        )
        self.log = ChangeLog(spark, f"{path}/orders", snapshot_df.schema, ["order_id"])
        tasks = [partial(self.log.append, snapshot_df, 0)]
        if summary:
            tasks.append(
                partial(self._summaries.create, summary.name, summary.of(initial_df))
            )
        run_concurrently(spark, tasks)
        self._correct_summary()

    def read(self) -> DataFrame:
        """Return the current orders with the ``last_update_id`` applied to each, if any."""
        return self.log.current().select(
            *self._columns, col("update_id").alias("last_update_id")
        )

    @scratch_scope()
    def merge(self, updates: DataFrame) -> None:
        """Upsert a delivery: insert new orders and update existing ones to their latest state."""
        self._correct_summary()
        self.log.tidy()
        self.log.append(self._changes(updates.select(*self._columns, *VERSION_COLUMNS)))
        self._correct_summary()

    def _changes(self, updates: DataFrame) -> DataFrame:
        """Return each order's latest update if it is newer than the existing row, which is included as ``before``."""
        existing_df = self.log.current_for(updates).select(
            "order_id",
            struct(*self._columns).alias("before"),
            struct(*VERSION_COLUMNS).alias("version"),
        )
        joined_df = latest_per_key(updates, "order_id", VERSION_COLUMNS).join(
            existing_df, "order_id", "left"
        )
        # Nulls sort first, so any update is newer than an order that has never been updated.
        return joined_df.filter(
            col("before").isNull() | (struct(*VERSION_COLUMNS) > col("version"))
        )

    def _correct_summary(self) -> None:
        change_number = self.log.last_change()
        if (
            self._summary
            and change_number > 0
            and not self._summaries.has_applied(change_number)
        ):
            after_df = self.log.change(change_number)
            before_df = after_df.filter(col("before").isNotNull()).select("before.*")
            self._summaries.replace(
                {
                    self._summary.name: self._summary.corrected(
                        self._summaries, before_df, after_df
                    )
                },
                change_number,
            )


def split_into_deliveries(feed: DataFrame, delivery_count: int) -> list[DataFrame]:
    """Split a stored feed into ``delivery_count`` equal ``received_at`` intervals, to be merged sequentially."""
    received_at = col("received_at")
    min_micros, max_micros = feed.agg(
        to_epoch_micros(F.min(received_at)), to_epoch_micros(F.max(received_at))
    ).first()
    if min_micros is None:
        return [feed]
    deliveries, remaining_df = [], feed
    for index in range(1, delivery_count):
        boundary = from_epoch_micros(
            min_micros + (max_micros - min_micros) * index // delivery_count
        )
        deliveries.append(remaining_df.filter(received_at < boundary))
        remaining_df = feed.filter(received_at >= boundary)
    return [*deliveries, remaining_df]
