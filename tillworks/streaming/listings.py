"""Streaming job that cleans incoming listing records."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.columns import evaluate_once, row_fingerprint
from tillworks.listings.cleaning import with_total_amount
from tillworks.operators.imputation import FillValues, fill_missing, compute_fill_values
from tillworks.operators.records import INVALID_OUTCOMES, parse_records
from tillworks.schema import CLEANED_LISTINGS, CSV_RECORDS, LISTINGS
from tillworks.sources import files
from tillworks.streaming import runner
from tillworks.streaming.runner import (
    BATCH_ID_COLUMN,
    AVAILABLE_NOW_OPTIONS,
    StreamOptions,
)


def start_cleaning(
    source: str,
    historical_listings: DataFrame,
    output_dir: str,
    options: StreamOptions = AVAILABLE_NOW_OPTIONS,
) -> StreamingQuery:
    """Parse incoming CSV records, impute missing values from historical listings and deduplicate the rows.

    Valid rows are appended to ``<output_dir>/cleaned``, malformed and invalid records to ``<output_dir>/quarantine``.
    Duplicates can arrive arbitrarily late, so the state never expires; it stores one fingerprint per distinct row.
    """
    records = runner.read_parquet_stream(
        historical_listings.sparkSession, source, CSV_RECORDS, options
    )
    parsed_df = parse_records(records.filter(col("record_text") != ""), LISTINGS)
    # Only invalid records retain their record number and raw text, so they are never treated as duplicates.
    parse_error = when(
        col("outcome").isin(*INVALID_OUTCOMES), struct(*CSV_RECORDS.names, "outcome")
    )
    imputed_df = fill_missing(
        parsed_df.select("fields.*", parse_error.alias("fault")),
        _get_or_create_fill_values(historical_listings, output_dir),
    )
    fingerprinted_df = imputed_df.withColumn(
        "row", evaluate_once(row_fingerprint(imputed_df.schema))
    )
    deduplicated_df = runner.deduplicate_by_key(fingerprinted_df, "row").drop("row")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        outputs = {
            "cleaned": with_total_amount(
                batch_df.filter(col("fault").isNull()).drop("fault")
            ),
            "quarantine": batch_df.filter(col("fault").isNotNull()).select("fault.*"),
        }
        runner.append_batch(outputs, output_dir, batch_id)

    return runner.start_stateful_query(
        deduplicated_df, process_batch, output_dir, options
    )


def read_cleaned(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the cleaned, deduplicated listings written so far."""
    return runner.read_batches(spark, output_dir, "cleaned", CLEANED_LISTINGS).drop(
        BATCH_ID_COLUMN
    )


def _get_or_create_fill_values(
    historical_listings: DataFrame, output_dir: str
) -> FillValues:
    """Return the fill values, persisting them on the first run. Drift across restarts would break deduplication."""
    spark = historical_listings.sparkSession
    path = f"{output_dir}/_fill_values"
    values_json = files.read_metadata_file(spark, path) or json.dumps(
        compute_fill_values(historical_listings, LISTINGS.names)
    )
    return json.loads(files.get_or_create_metadata_file(spark, path, values_json))
