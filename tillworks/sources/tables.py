"""Parquet table I/O. Each table is stored in the data directory as ``<name>.parquet``, either a file or a directory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillworks.schema import CSV_RECORDS, LISTINGS, ORDER_UPDATES, SHOP_TABLES
from tillworks.session import run_concurrently
from tillworks.sources import files

# DataFrames keyed by table name. Shop tables and their insert batches use customers, products, orders and order_items.
Tables = Mapping[str, DataFrame]

SCHEMAS = {
    **{f"shop_{spec.name}": spec.schema for spec in SHOP_TABLES},
    **{f"incoming_{spec.name}": spec.incoming_schema for spec in SHOP_TABLES},
    "order_updates": ORDER_UPDATES,
    "listings": LISTINGS,
    "listing_records": CSV_RECORDS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stored(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named shop tables from the data directory, in the order given."""
    return [read_table(spark, data_dir, f"shop_{name}") for name in names]


def read_shop(spark: SparkSession, data_dir: str) -> Tables:
    """Read all four shop tables without filtering or transformation."""
    return {
        spec.name: read_table(spark, data_dir, f"shop_{spec.name}")
        for spec in SHOP_TABLES
    }


def read_incoming(
    spark: SparkSession, data_dir: str, names: Sequence[str] | None = None
) -> Tables:
    """Read the unvalidated insert batches for the named shop tables (all four by default)."""
    table_names = names or [spec.name for spec in SHOP_TABLES]
    return {
        name: read_table(spark, data_dir, f"incoming_{name}") for name in table_names
    }


def single_row_table(spark: SparkSession, *literals: Column) -> DataFrame:
    """Create a single-row DataFrame from literal columns."""
    return spark.range(1, numPartitions=1).select(*literals)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can recognize as an empty relation."""
    return single_row_table(
        spark, *[lit(None).cast(field.dataType).alias(field.name) for field in schema]
    ).limit(0)


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a job's output table, or return an empty DataFrame if it has not been written yet."""
    return (
        spark.read.schema(schema).parquet(path)
        if files.exists(spark, path)
        else empty_table(spark, schema)
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to the path, overwriting any previous or partial output, and read it back."""
    rows.write.mode("overwrite").parquet(
        files.validate_overwrite_path(rows.sparkSession, path)
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(tables: Tables, output_dir: str) -> dict[str, DataFrame]:
    """Write tables concurrently, each to ``<output_dir>/<name>``, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    written_dfs = run_concurrently(
        spark,
        [
            partial(write_table, df, f"{output_dir}/{name}")
            for name, df in tables.items()
        ],
    )
    return dict(zip(tables, written_dfs))
