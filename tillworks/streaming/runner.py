"""Shared utilities for streaming jobs: a file source, checkpointing and idempotent batch writes."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tillworks.session import is_local, session_settings, shuffle_partitions
from tillworks.sources.scratch import ScratchTable, scratch_scope
from tillworks.sources.tables import read_table_or_empty, write_tables

# The partition column of append-only outputs: the id of the micro-batch that wrote the row.
BATCH_ID_COLUMN = "batch"

# State grows with the data, so store it on executor disks and upload only the changelog after each batch.
_ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, batch size and state settings for a streaming job.

    If ``interval`` is set (e.g. ``"1 minute"``), the job polls for new files; otherwise it processes the available
    files and stops. ``max_batch_bytes`` limits the micro-batch size. ``state_partitions`` is fixed for the lifetime of
    the checkpoint. It defaults to the number of shuffle partitions on a cluster, or the number of cores in local mode.
    """

    interval: str | None = None
    max_batch_bytes: int = 64 << 30
    state_partitions: int | None = None


AVAILABLE_NOW_OPTIONS = StreamOptions()


def read_parquet_stream(
    spark: SparkSession, source: str, schema: StructType, options: StreamOptions
) -> DataFrame:
    """Create a streaming DataFrame from a directory of Parquet files or a single file."""
    # Spark requires a directory unless the path is a glob, so turn the last path component into a single-choice glob.
    parent, separator, name = re.sub(
        r"[\\{}\[\]*?,]", r"\\\g<0>", source.rstrip("/")
    ).rpartition("/")
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", options.max_batch_bytes
    )
    # By default, Spark skips files more than a week older than the newest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(
        f"{parent}{separator}{{{name}}}"
    )


def deduplicate_by_key(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on a non-null key, however late duplicates arrive. Only the keys are kept in state.

    Unlike the batch version, streaming ``dropDuplicates`` does no partial aggregation before the shuffle, so a hot key
    would overload one task. Each Arrow batch is therefore deduplicated first; only the keys are sent to Python.
    """
    is_first_occurrence = pandas_udf(
        lambda keys: ~keys.duplicated(), "boolean"
    ).asNondeterministic()
    return stream.where(is_first_occurrence(key)).dropDuplicates([key])


def start(
    stream: DataFrame,
    batch_handler: BatchHandler,
    output_dir: str,
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query checkpointed at ``<output_dir>/_checkpoint``. A restart may replay a batch to ``batch_handler``."""
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{output_dir}/_checkpoint"
    )
    return (
        writer.trigger(**trigger).foreachBatch(scratch_scope()(batch_handler)).start()
    )


def start_stateful_query(
    stream: DataFrame,
    batch_handler: BatchHandler,
    output_dir: str,
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query with stateful operators, such as aggregation or deduplication. See ``start``.

    Each batch is materialized first, so state is updated only once however often ``batch_handler`` reads the batch.
    This also lets the handler's joins use adaptive query execution, which Spark disables in stateful streams.
    """
    spark = stream.sparkSession

    def process_stateful_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_handler(ScratchTable(batch_df).read_in(spark), batch_id)

    # A cluster may still be scaling up when the job starts, so its current core count is not a reliable default.
    default_partitions = (
        spark.sparkContext.defaultParallelism
        if is_local(spark)
        else shuffle_partitions(spark)
    )
    num_partitions = options.state_partitions or default_partitions
    with session_settings(
        spark,
        {
            **_ROCKSDB_STATE_STORE_CONFIG,
            "spark.sql.shuffle.partitions": str(num_partitions),
        },
    ):
        return start(stream, process_stateful_batch, output_dir, options, output_mode)


def append_batch(
    tables: Mapping[str, DataFrame], output_dir: str, batch_id: int
) -> None:
    """Write a batch to append-only tables idempotently. Each batch has its own partition, which a replay overwrites."""
    write_tables(
        {f"{name}/{BATCH_ID_COLUMN}={batch_id}": df for name, df in tables.items()},
        output_dir,
    )


def read_batches(
    spark: SparkSession, output_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read an append-only table, including the ``batch`` column that identifies the micro-batch that wrote each row."""
    return read_table_or_empty(
        spark,
        f"{output_dir}/{name}",
        StructType([*schema, StructField(BATCH_ID_COLUMN, LongType())]),
    )
