"""Jobs that profile listing CSV files, clean them, or import them as a typed table."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from tillworks.listings.cleaning import clean_listings
from tillworks.operators.records import (
    VALID_OUTCOMES,
    select_invalid_records,
    parse_records,
)
from tillworks.session import run_concurrently
from tillworks.sources import files
from tillworks.sources.csv_files import read_csv, write_csv
from tillworks.sources.scratch import materialize, scratch_scope
from tillworks.sources.tables import write_table, write_tables


@dataclass(frozen=True)
class CleaningResult:
    """The outputs of a cleaning run and data quality metrics for its input."""

    export_path: str
    export_schema: StructType
    quarantine: DataFrame
    shape: tuple[int, int]
    inferred_types: dict[str, str]
    missing_values: dict[str, int]
    duplicates_removed: int

    def report(self) -> str:
        """Return the data quality metrics as JSON."""
        metric_names = "shape", "inferred_types", "missing_values", "duplicates_removed"
        return json.dumps(
            {name: getattr(self, name) for name in metric_names},
            indent=2,
            ensure_ascii=False,
        )


def profile_csv(spark: SparkSession, source: str) -> DataFrame:
    """Return the row count, column order, inferred types and null counts of the CSV files in a directory."""
    return read_csv(spark, source).profile


@scratch_scope()
def clean_csv(spark: SparkSession, source: str, target: str) -> CleaningResult:
    """Clean the listing CSV files in ``source``: infer types, fill nulls, deduplicate and add ``total_amount``.

    Writes ``cleaned`` (CSV with a header), ``quarantine`` (malformed records) and ``report.json`` under ``target``.
    The report contains the shape, types and null counts before filling, and the number of duplicates removed.
    A rerun overwrites only these three outputs.
    """
    export_path = f"{target}/cleaned"
    quarantine_path = f"{target}/quarantine"
    path_pairs = (target, source), (source, export_path), (source, quarantine_path)
    if any(files.is_within(spark, child, parent) for child, parent in path_pairs):
        raise ValueError(f"cleaning into {target} would write into its own source")

    table = read_csv(spark, source)
    columns_with_nulls = [
        column.column_name for column in table.columns if column.null_count
    ]
    # Materializing lets the row count come from file footers. An Observation on the export would avoid the extra table,
    # but it makes the session unserializable in Spark 4.1, which breaks ML models fitted later in that session.
    cleaned_df = materialize(clean_listings(table.rows, columns_with_nulls))
    _, quarantine_df = run_concurrently(
        spark,
        [
            lambda: write_csv(cleaned_df, export_path),
            lambda: write_table(table.rejected, quarantine_path),
        ],
    )
    rows_read = table.columns[0].row_count
    rows_exported = cleaned_df.count()
    result = CleaningResult(
        export_path,
        cleaned_df.schema,
        quarantine_df,
        shape=(rows_read, len(table.columns)),
        inferred_types={
            column.column_name: column.inferred_type for column in table.columns
        },
        missing_values={
            column.column_name: column.null_count for column in table.columns
        },
        duplicates_removed=rows_read - rows_exported,
    )
    files.write_metadata_file(spark, f"{target}/report.json", result.report())
    return result


def import_records(records: DataFrame, schema: StructType, target: str) -> DataFrame:
    """Import raw CSV records using a declared schema, and return every record's number, outcome and fields.

    Writes ``rows`` (valid records as a typed table) and ``quarantine`` (``malformed`` and ``unfit`` records with
    their raw text) under ``target``, overwriting the output of any previous run.
    """
    is_valid = col("outcome").isin(*VALID_OUTCOMES)
    invalid_record_text = when(~is_valid, col("record_text"))
    parsed_df = materialize(
        parse_records(records, schema).withColumn("record_text", invalid_record_text)
    )
    valid_df = parsed_df.filter(is_valid).select("record_no", "fields.*")
    write_tables(
        {"rows": valid_df, "quarantine": select_invalid_records(parsed_df)}, target
    )
    return parsed_df.select("record_no", "outcome", "fields.*")
