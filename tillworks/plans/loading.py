"""Load raw insert batches into the shop database, enforcing constraints and loading parent tables first.

A load takes batches for any of the four tables and is identified by their content fingerprint. Loads are
idempotent: a rerun resumes an interrupted run and never inserts a row twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, xxhash64

from tillworks.operators.admission import LOADED, validate_batches, validate_rows
from tillworks.operators.constraints import apply_defaults, cast_literals
from tillworks.operators.joins import lookup, union_labelled
from tillworks.schema import SHOP_TABLES, TableSpec
from tillworks.session import run_concurrently
from tillworks.sources import files
from tillworks.sources.database import ShopDatabase
from tillworks.sources.scratch import materialize, scratch_scope
from tillworks.sources.tables import Tables, write_table

_BATCH_RESULTS_SCHEMA = (
    "batch_id bigint, row_count bigint, accepted boolean, reasons array<string>"
)
_ROW_OUTCOMES_SCHEMA = "row_id bigint, outcome string"


def load_batches(
    database: ShopDatabase,
    incoming: Tables,
    load_name: str | None = None,
    collation: str | None = None,
) -> DataFrame:
    """Append the batches that satisfy all constraints, and reject every other batch in full.

    Returns one row per table and batch with ``row_count``, ``accepted`` and any rejection ``reasons``. These results
    are also stored under ``<location>/load_log``. Batches resubmitted after a completed load are revalidated and
    conflict with the rows they already inserted; reusing the same ``load_name`` returns the original results instead.
    Unique constraints compare strings exactly unless ``collation`` is given.
    """

    def validate_and_log(spec: TableSpec, log_path: str) -> DataFrame:
        raw_df = apply_defaults(incoming[spec.name], spec)
        existing_tables = {
            name: database.table(name)
            for name in (spec.name, *spec.foreign_keys.values())
        }
        batch_results = write_table(
            validate_batches(raw_df, spec, existing_tables, collation), log_path
        )
        return lookup(
            raw_df,
            batch_results.filter(~col("accepted")).select("batch_id"),
            "batch_id",
            "left_anti",
        )

    fingerprint = content_fingerprint("batches", incoming)
    attempt_names = (f"{fingerprint}-{attempt}" for attempt in count(1))
    resolved_name = load_name or next(
        name
        for name in attempt_names
        if not database.has_load(_specs_in_load_order(incoming)[-1], name)
    )
    return _load_tables(
        database,
        incoming,
        resolved_name,
        fingerprint,
        validate_and_log,
        _BATCH_RESULTS_SCHEMA,
    )


def summarize_rejections(batch_results: DataFrame) -> DataFrame:
    """Count rejected batches and rows by table and reason. A batch is counted under each of its reasons."""
    reasons = batch_results.select(
        "table_name", explode("reasons").alias("reason"), "row_count"
    )
    return reasons.groupBy("table_name", "reason").agg(
        F.count("*").alias("batches"), F.sum("row_count").alias("rows")
    )


def load_rows(
    database: ShopDatabase,
    incoming: Tables,
    load_name: str | None = None,
    collation: str | None = None,
) -> DataFrame:
    """Bulk-load empty tables with row-level validation, loading every valid row regardless of its batch.

    Invalid rows are written unchanged to ``<location>/quarantine/<table>``. Returns the ``row_id`` and ``outcome``
    of every row in each table.
    """

    def validate_and_log(spec: TableSpec, log_path: str) -> DataFrame:
        if not database.table(spec.name).isEmpty():
            raise ValueError(
                f"a bulk load needs empty tables, but {database.qualified(spec.name)} has rows"
            )
        parent_tables = {
            name: database.table(name) for name in spec.foreign_keys.values()
        }
        validated_df = materialize(
            validate_rows(
                apply_defaults(incoming[spec.name], spec),
                spec,
                parent_tables,
                collation,
            )
        )
        is_valid = col("outcome") == LOADED
        run_concurrently(
            database.spark,
            [
                lambda: write_table(validated_df.select("row_id", "outcome"), log_path),
                lambda: write_table(
                    validated_df.filter(~is_valid),
                    f"{database.location}/quarantine/{spec.name}",
                ),
            ],
        )
        return validated_df.filter(is_valid)

    fingerprint = content_fingerprint("rows", incoming)
    return _load_tables(
        database,
        incoming,
        load_name or fingerprint,
        fingerprint,
        validate_and_log,
        _ROW_OUTCOMES_SCHEMA,
    )


def copy_tables(database: ShopDatabase, shop: Tables, load_name: str = "copy") -> None:
    """Copy typed tables into the database without validation."""
    run_concurrently(
        database.spark,
        [
            partial(database.append, spec, shop[spec.name], load_name)
            for spec in SHOP_TABLES
        ],
    )


def content_fingerprint(prefix: str, incoming: Tables) -> str:
    """Return an order-independent fingerprint built from each table's row count and sum of row hashes."""

    def compute_checksum(df: DataFrame) -> DataFrame:
        # xxhash64 skips nulls, so include null flags to capture their positions.
        columns = [df[name] for name in sorted(df.columns)]
        row_hash = xxhash64(
            lit(sorted(df.columns)), *columns, *[column.isNull() for column in columns]
        )
        return df.agg(
            F.count("*").alias("rows"),
            F.sum(row_hash.cast("decimal(28)")).alias("hashes"),
        )

    checksums = union_labelled(
        "table_name",
        {
            spec.name: compute_checksum(incoming[spec.name])
            for spec in _specs_in_load_order(incoming)
        },
    )
    serialized = ";".join(
        sorted(
            f"{table_name}:{row_count}:{hash_sum}"
            for table_name, row_count, hash_sum in checksums.collect()
        )
    )
    return f"{prefix}-{hashlib.sha256(serialized.encode()).hexdigest()[:24]}"


def _specs_in_load_order(incoming: Tables) -> list[TableSpec]:
    """Return the specs of the incoming tables, parent tables first."""
    specs = [spec for spec in SHOP_TABLES if spec.name in incoming]
    if not specs or len(specs) < len(incoming):
        raise ValueError(
            f"a load takes some of {[spec.name for spec in SHOP_TABLES]}, not {list(incoming)}"
        )
    return specs


def _load_tables(
    database: ShopDatabase,
    incoming: Tables,
    load_name: str,
    fingerprint: str,
    validate_and_log: Callable[[TableSpec, str], DataFrame],
    log_schema: str,
) -> DataFrame:
    """Load each table that has not yet committed this load, and return the combined logs.

    ``validate_and_log`` writes its log to the given path and returns the raw rows to append. The append happens
    last, so any table that has committed the load also has a complete log.
    """
    log_folder = database.log_folder(load_name)
    specs = _specs_in_load_order(incoming)
    if (
        files.get_or_create_metadata_file(
            database.spark, f"{log_folder}/_input", fingerprint
        )
        != fingerprint
    ):
        raise ValueError(
            f"the load {load_name} took other input; give this one a new name"
        )

    def load_table(spec: TableSpec) -> None:
        if not database.has_load(spec, load_name):
            with scratch_scope():
                valid_df = validate_and_log(spec, f"{log_folder}/{spec.name}")
                database.append(spec, cast_literals(valid_df, spec), load_name)

    run_concurrently(
        database.spark,
        [partial(load_table, spec) for spec in specs if not spec.foreign_keys],
    )
    for spec in specs:
        if spec.foreign_keys:
            load_table(spec)
    reader = database.spark.read.schema(log_schema)
    return union_labelled(
        "table_name",
        {spec.name: reader.parquet(f"{log_folder}/{spec.name}") for spec in specs},
    )
