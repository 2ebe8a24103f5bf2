"""Small summary tables stored as plain Parquet directories and updated in place by partition overwrite.

Partition overwrites are not atomic, and an update reads the same rows it replaces. New data is therefore staged and
recorded as a pending commit before it is copied over the old data. If a run is interrupted during the copy, the next
run completes it, so no data is lost and tables updated together stay consistent. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tillworks.operators.skew import is_small
from tillworks.session import run_concurrently
from tillworks.sources import files
from tillworks.sources.tables import empty_table, write_tables

# The partition column of every table. Values must be strings that are safe to use in directory names.
PARTITION_COLUMN = "part"

_SALT_BUCKETS = 8


def collect_partition_values(df: DataFrame) -> list[str]:
    """Collect the distinct partition values. Cardinality is low: at most one value per calendar period."""
    return [
        row[PARTITION_COLUMN]
        for row in df.select(PARTITION_COLUMN).distinct().collect()
    ]


def repartition_for_write(df: DataFrame, column: str) -> DataFrame:
    """Repartition for a write partitioned by ``column``, limiting files per value while avoiding skewed tasks.

    Unless the input is small, each value is salted into a few buckets. AQE splits any that are still too large.
    """
    if is_small(df):
        return df.hint("rebalance", column)
    salted_df = df.withColumn("_slice", pmod(xxhash64("*"), lit(_SALT_BUCKETS)))
    return salted_df.hint("rebalance", column, "_slice").drop("_slice")


def read_partitioned(
    spark: SparkSession, path: str, name: str, if_absent: StructType | None = None
) -> DataFrame:
    """Read a table under ``path``. If it is missing, return an empty DataFrame with schema ``if_absent``, if given."""
    schema_json = files.read_metadata_file(spark, _schema_file_path(path, name))
    if schema_json:
        return spark.read.schema(StructType.fromJson(json.loads(schema_json))).parquet(
            f"{path}/{name}"
        )
    if if_absent is None:
        raise FileNotFoundError(f"{path} has no table {name}")
    return empty_table(spark, if_absent)


class TableFolder:
    """Writer for a set of tables stored at ``<path>/<name>``. Completes any pending commit before reading."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._finish_pending()

    def has_applied(self, step: int) -> bool:
        """Return whether ``step`` is the last committed step, so callers can make their updates idempotent."""
        self._finish_pending()
        return files.read_metadata_file(self.spark, f"{self.path}/_step") == str(step)

    def read(
        self,
        name: str,
        partitions: Sequence[str] | None = None,
        if_absent: StructType | None = None,
    ) -> DataFrame:
        """Read a table, optionally filtered to the given partitions."""
        self._finish_pending()
        df = read_partitioned(self.spark, self.path, name, if_absent)
        return (
            df
            if partitions is None
            else df.filter(col(PARTITION_COLUMN).isin(list(partitions)))
        )

    def create(self, name: str, df: DataFrame) -> None:
        """Create a table from ``df`` if it does not already exist."""
        if not files.read_metadata_file(self.spark, _schema_file_path(self.path, name)):
            table_dir = files.validate_overwrite_path(self.spark, f"{self.path}/{name}")
            repartition_for_write(df, PARTITION_COLUMN).write.mode(
                "overwrite"
            ).partitionBy(PARTITION_COLUMN).parquet(table_dir)
            files.write_metadata_file(
                self.spark, _schema_file_path(self.path, name), df.schema.json()
            )

    def replace(self, tables: Mapping[str, DataFrame], step: int | None = None) -> None:
        """For each table, overwrite only the partitions present in the corresponding DataFrame."""
        staging_dir = f"_staged/{uuid.uuid4().hex}"
        write_tables(
            {
                name: repartition_for_write(df, PARTITION_COLUMN)
                for name, df in tables.items()
            },
            f"{self.path}/{staging_dir}",
        )
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        manifest = {"staging": staging_dir, "schemas": schemas, "step": step}
        files.write_metadata_file(
            self.spark, f"{self.path}/_pending", json.dumps(manifest)
        )
        self._finish_pending()
        file_system, staging_path = files.hadoop_path(
            self.spark, f"{self.path}/{staging_dir}"
        )
        file_system.delete(staging_path, True)

    def _finish_pending(self) -> None:
        manifest_json = files.read_metadata_file(self.spark, f"{self.path}/_pending")
        if not manifest_json:
            return
        manifest = json.loads(manifest_json)
        staging_dir = manifest["staging"]
        schemas = manifest["schemas"]
        run_concurrently(
            self.spark,
            [
                partial(self._publish, staging_dir, name, schema)
                for name, schema in schemas.items()
            ],
        )
        if manifest["step"] is not None:
            files.write_metadata_file(
                self.spark, f"{self.path}/_step", str(manifest["step"])
            )
        files.write_metadata_file(self.spark, f"{self.path}/_pending", "")

    def _publish(self, staging_dir: str, name: str, schema: dict) -> None:
        staged_df = self.spark.read.schema(StructType.fromJson(schema)).parquet(
            f"{self.path}/{staging_dir}/{name}"
        )
        writer = staged_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(PARTITION_COLUMN).parquet(f"{self.path}/{name}")
        files.get_or_create_metadata_file(
            self.spark, _schema_file_path(self.path, name), json.dumps(schema)
        )


def _schema_file_path(path: str, name: str) -> str:
    """Return the path of a table's schema file, which marks the table as created and keeps it readable when empty."""
    return f"{path}/_schemas/{name}"
