"""Upsert incoming catalog rows into the products table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tillworks.operators.constraints import cast_literals, has_invalid_literal
from tillworks.operators.ordered import latest_per_key
from tillworks.schema import PRODUCTS
from tillworks.session import run_concurrently
from tillworks.sources.change_log import CHANGE_COLUMN, ChangeLog
from tillworks.sources.files import validate_folder_name
from tillworks.sources.scratch import scratch_scope
from tillworks.sources.tables import write_table


class ProductTable:
    """A writable product catalog at ``<path>/products``, seeded from ``initial_df`` only when first created."""

    def __init__(self, path: str, initial_df: DataFrame):
        snapshot_df = initial_df.withColumn("action", lit("inserted"))
        self._path = path
        self.log = ChangeLog(
            initial_df.sparkSession,
            f"{path}/products",
            snapshot_df.schema,
            ["product_id"],
        )
        self.log.append(snapshot_df, 0)

    def read(self) -> DataFrame:
        """Return the current products."""
        return self.log.current().drop("action", CHANGE_COLUMN)

    @scratch_scope()
    def merge(self, incoming_df: DataFrame, delivery_name: str = "latest") -> DataFrame:
        """Upsert the latest valid row for each product, appending only new or changed rows to the ``log``.

        Rows with a null key or an invalid literal are written to ``<path>/quarantine/<delivery_name>``. Returns the
        merged table with each product's ``action``: inserted, updated or unchanged.
        """
        rejection_reason = when(has_invalid_literal(PRODUCTS), "unfit").when(
            col("product_id").isNull(), "missing"
        )
        invalid_df = incoming_df.filter(rejection_reason.isNotNull()).withColumn(
            "outcome", rejection_reason
        )
        valid_df = cast_literals(
            incoming_df.filter(rejection_reason.isNull()), PRODUCTS, keep=["row_id"]
        )
        self.log.tidy()
        change_number = self.log.last_change() + 1
        run_concurrently(
            incoming_df.sparkSession,
            [
                lambda: self.log.append(self._changes(valid_df), change_number),
                lambda: write_table(
                    invalid_df,
                    f"{self._path}/quarantine/{validate_folder_name(delivery_name)}",
                ),
            ],
        )
        action = when(col(CHANGE_COLUMN) == change_number, col("action")).otherwise(
            "unchanged"
        )
        return self.log.current().withColumn("action", action).drop(CHANGE_COLUMN)

    def _changes(self, valid_df: DataFrame) -> DataFrame:
        product_struct = struct(*PRODUCTS.names)
        latest_df = latest_per_key(valid_df, "product_id", ["row_id"])
        existing_df = self.log.current_for(valid_df).select(
            "product_id", product_struct.alias("before")
        )
        changed_df = latest_df.join(existing_df, "product_id", "left").filter(
            ~col("before").eqNullSafe(product_struct)
        )
        return changed_df.withColumn(
            "action", when(col("before").isNull(), "inserted").otherwise("updated")
        )
