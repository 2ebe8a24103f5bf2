"""An SCD Type 2 history table that records the validity interval of each order status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, every, lit, struct
from pyspark.sql.types import StructType

from tillworks.operators.joins import lookup, union_labelled
from tillworks.operators.ordered import add_window_columns
from tillworks.plans.order_merge import VERSION_COLUMNS
from tillworks.sources.change_log import CHANGE_COLUMN, ChangeLog
from tillworks.sources.scratch import materialize, scratch_scope

_UPDATES_SCHEMA = (
    "order_id bigint, status string, changed_at timestamp_ntz, update_id bigint"
)
_INTERVALS_SCHEMA = "order_id bigint, version int, status string, valid_from timestamp_ntz, valid_to timestamp_ntz"


def build_status_intervals(updates: DataFrame) -> DataFrame:
    """Collapse an order's consecutive updates with the same status into one interval. ``update_id`` must be unique.

    ``version`` numbers an order's intervals from 1. Each is valid until the next one starts; the last is open-ended.
    """
    # Wrap the status in a struct to distinguish a null status from having no previous update.
    status = struct("status")
    with_previous = add_window_columns(
        updates, ["order_id"], VERSION_COLUMNS, previous={"earlier": status}
    )
    status_changes = with_previous.filter(~col("earlier").eqNullSafe(status))
    running_totals = {"number": lit(1)}
    lead_columns = {"valid_to": col("changed_at")}
    intervals = add_window_columns(
        status_changes,
        ["order_id"],
        VERSION_COLUMNS,
        totals=running_totals,
        following=lead_columns,
        keys_from=updates,
    )
    version = col("number").cast("int").alias("version")
    return intervals.select(
        "order_id", version, "status", col("changed_at").alias("valid_from"), "valid_to"
    )


class StatusHistory:
    """Incrementally maintain the status history in ``<path>/history`` from batches that may arrive out of order.

    A late-arriving update can split or shift existing intervals, so the raw updates are also stored, in
    ``<path>/updates``. Only orders with new updates in a batch are recomputed and appended to ``log``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.log = ChangeLog(
            spark,
            f"{path}/history",
            StructType.fromDDL(_INTERVALS_SCHEMA),
            ["order_id"],
        )
        schema = StructType.fromDDL(_UPDATES_SCHEMA)
        self._updates = ChangeLog(
            spark, f"{path}/updates", schema, ["order_id"], append_only=True
        )

    def read(self) -> DataFrame:
        """Return the stored status intervals for all orders."""
        return self.log.current().drop(CHANGE_COLUMN)

    @scratch_scope()
    def add(self, batch: DataFrame) -> None:
        """Ingest a batch of order updates. Idempotent and safe to retry after an interruption."""
        self.log.tidy()
        self._updates.tidy()
        incoming = batch.select(*self._updates.schema.names)
        combined = union_labelled(
            "origin",
            {
                "kept": self._updates.current_for(incoming).drop(CHANGE_COLUMN),
                "arrived": incoming,
            },
        )
        updates = materialize(
            combined.groupBy(*incoming.columns).agg(
                every(col("origin") == "arrived").alias("is_new")
            )
        )
        new_updates = updates.filter("is_new")
        if not new_updates.isEmpty():
            # Write the updates last so that a retry after an interruption still treats them as new.
            self.log.append(
                build_status_intervals(
                    lookup(
                        updates,
                        new_updates.select("order_id").distinct(),
                        "order_id",
                        "left_semi",
                    )
                )
            )
            self._updates.append(new_updates)
