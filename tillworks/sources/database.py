"""The shop database: four typed Parquet tables in the Spark catalog, populated incrementally by named loads."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.columns import quote_identifier
from tillworks.schema import SHOP_TABLES, ColumnSpec, TableSpec
from tillworks.sources import files
from tillworks.sources.scratch import new_scratch_path
from tillworks.sources.tables import Tables


@dataclass(frozen=True)
class ShopDatabase:
    """A catalog database whose tables are stored in ``<location>/<table>``, with one subdirectory per load.

    Each load is committed to a table by a single directory rename, so readers never see partial writes. This requires
    a single writer and, like streaming checkpoints, a file system with atomic renames.
    """

    spark: SparkSession
    name: str
    location: str

    def use(self) -> None:
        """Set this as the session's current database so that SQL can use unqualified table names."""
        self.spark.catalog.setCurrentDatabase(self.name)

    def table(self, name: str) -> DataFrame:
        """Refresh and return a table, including loads committed by other applications."""
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.spark.table(self.qualified(name))

    def tables(self) -> Tables:
        """Return all four tables, keyed by name."""
        return {spec.name: self.table(spec.name) for spec in SHOP_TABLES}

    def qualified(self, table_name: str) -> str:
        return f"{quote_identifier(self.name)}.{quote_identifier(table_name)}"

    def create_table(self, spec: TableSpec) -> None:
        """Register an external table, preserving any existing data at its location."""
        table_dir = f"{self.location}/{spec.name}"
        files.make_folder(self.spark, table_dir)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(spec.name)} ({', '.join(map(_column_ddl, spec.columns))}) "
            f"USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION {_sql_string_literal(table_dir)}"
        )

    def has_load(self, spec: TableSpec, load_name: str) -> bool:
        """Return whether the load has been committed to the table."""
        return files.exists(self.spark, self._load_folder(spec, load_name))

    def append(self, spec: TableSpec, df: DataFrame, load_name: str) -> None:
        """Append typed rows without validation, skipping already committed loads. Columns must be in schema order."""
        if not self.has_load(spec, load_name):
            # Readers ignore directories whose names start with an underscore.
            staging_dir = f"{self.location}/{spec.name}/_unfinished-{load_name}"
            df.toDF(*spec.names).to(spec.schema).write.mode("overwrite").parquet(
                staging_dir
            )
            files.rename(self.spark, staging_dir, self._load_folder(spec, load_name))
        self.spark.catalog.refreshTable(self.qualified(spec.name))

    def log_folder(self, load_name: str) -> str:
        """Return the directory that stores a load's validation results."""
        return f"{self.location}/load_log/{files.validate_folder_name(load_name)}"

    def _load_folder(self, spec: TableSpec, load_name: str) -> str:
        return (
            f"{self.location}/{spec.name}/load-{files.validate_folder_name(load_name)}"
        )


def create_database(spark: SparkSession, name: str, location: str) -> ShopDatabase:
    """Create the database and its four tables, reusing any that already exist at the location."""
    database = ShopDatabase(
        spark, name, files.hadoop_path(spark, location)[1].toString()
    )
    # The shop tables are stored outside the database directory, so dropping the database never deletes their data.
    database_dir = f"{database.location}/other_tables"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)} LOCATION {_sql_string_literal(database_dir)}"
    )
    if not files.is_within(
        spark,
        unquote(spark.catalog.getDatabase(quote_identifier(name)).locationUri),
        database_dir,
    ):
        raise ValueError(f"the database {name} already exists at another location")
    for spec in SHOP_TABLES:
        database.create_table(spec)
    return database


def open_database(spark: SparkSession, name: str, location: str) -> ShopDatabase:
    """Open the existing database at the location, registering it in the catalog if necessary."""
    if not all(files.exists(spark, f"{location}/{spec.name}") for spec in SHOP_TABLES):
        raise FileNotFoundError(f"there is no shop database at {location}")
    return create_database(spark, name, location)


@contextmanager
def trial_database(spark: SparkSession) -> Iterator[ShopDatabase]:
    """Yield an empty database in scratch space and drop it from the catalog on exit. Its files remain readable."""
    database = create_database(
        spark, f"shop_{uuid.uuid4().hex}", new_scratch_path(spark, "database")
    )
    try:
        yield database
    finally:
        spark.sql(f"DROP DATABASE {quote_identifier(database.name)} CASCADE")


def _column_ddl(column: ColumnSpec) -> str:
    not_null_clause = " NOT NULL" if column.required else ""
    default_clause = "" if column.default is None else f" DEFAULT {column.default}"
    return f"{quote_identifier(column.name)} {column.declared_type.simpleString()}{not_null_clause}{default_clause}"


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
