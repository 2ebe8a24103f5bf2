"""Streaming results must match batch results regardless of arrival order, even when a failed micro-batch is replayed."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamWriter

from tests.awkward_shop import write_edge_case_shop
from tests.support import (
    Stop,
    assert_matches_sql,
    assert_same_rows,
    make_df,
    run_sql,
    stopping,
    write_parquet_file,
)
from tillworks.sources.tables import SCHEMAS, read_stored, read_table
from tillworks.sql_specs import expand_placeholders, load_sql_spec
from tillworks.streaming import (
    listings,
    order_feed,
    order_lines,
    queries,
    runner,
    sales,
)
from tillworks.streaming.runner import StreamOptions

ONE_FILE_PER_BATCH = StreamOptions(max_batch_bytes=1, state_partitions=2)


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_edge_case_shop(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def stream(shop, tmp_path):
    """Run a job on tables randomly split into three files each. Fail the second batch after its writes, then restart."""

    def write_input_file(table: str, part: int) -> str:
        rows = pq.read_table(Path(shop, f"{table}.parquet"))
        shuffled_indices = random.Random(0).sample(range(len(rows)), len(rows))
        (tmp_path / table).mkdir(exist_ok=True)
        pq.write_table(
            rows.take(shuffled_indices[part::3]), tmp_path / table / f"{part}.parquet"
        )
        return str(tmp_path / table)

    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, on_batch):
        def write_then_fail(batch_df, batch_id):
            on_batch(batch_df, batch_id)
            if batch_id == 1:
                raise Stop

        return original_foreach_batch(writer, write_then_fail)

    def run(start_query, *tables: str) -> None:
        for part in range(2):
            sources = [write_input_file(table, part) for table in tables]
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stop"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            start_query(*sources).awaitTermination()
        resumed_query = start_query(*[write_input_file(table, 2) for table in tables])
        resumed_query.awaitTermination()
        assert [progress.batchId for progress in resumed_query.recentProgress] == [1, 2]

    return run


def test_cleaning_preserves_imputation_values_across_restart(
    spark, shop, stream, output
):
    reference_df = read_table(spark, shop, "listings")
    versions = iter([reference_df, reference_df.limit(5)])
    stream(
        lambda source: listings.start_cleaning(
            source, next(versions), output, ONE_FILE_PER_BATCH
        ),
        "listing_records",
    )
    assert_matches_sql(
        listings.read_cleaned(spark, output),
        shop,
        load_sql_spec("stream_clean_listings"),
    )
    outcomes_sql = "SELECT record_no, record_text, outcome FROM {{read_listings_csv}} JOIN listing_records USING (record_no)"
    quarantine_df = spark.read.parquet(f"{output}/quarantine").drop("batch")
    assert_matches_sql(
        quarantine_df,
        shop,
        expand_placeholders(f"{outcomes_sql} WHERE outcome IN ('malformed', 'unfit')"),
    )


def test_top_products(spark, shop, stream, output):
    products_df = read_table(spark, shop, "shop_products")
    stream(
        lambda source: sales.start_top_products(
            source, products_df, output, options=ONE_FILE_PER_BATCH
        ),
        "shop_order_items",
    )
    assert_matches_sql(
        sales.read_top_products(spark, output),
        shop,
        load_sql_spec("stream_top_products"),
    )


def test_revenue_by_status(spark, shop, stream, output):
    stream(
        lambda source: order_feed.start_revenue_by_status(
            spark, source, output, ONE_FILE_PER_BATCH
        ),
        "order_updates",
    )
    assert_matches_sql(
        order_feed.read_revenue_by_status(spark, output),
        shop,
        load_sql_spec("stream_revenue_by_status"),
    )


def test_hourly_updates_write_late_events_separately(spark, shop, stream, output):
    stream(
        lambda source: order_feed.start_hourly_updates(
            spark, source, output, options=ONE_FILE_PER_BATCH
        ),
        "order_updates",
    )
    assert_matches_sql(
        order_feed.read_hourly_updates(spark, output),
        shop,
        load_sql_spec("stream_hourly_order_updates"),
    )
    late_updates_sql = "SELECT DISTINCT * FROM order_updates WHERE received_at > changed_at + INTERVAL 24 HOUR"
    assert_matches_sql(
        spark.read.parquet(f"{output}/late").drop("batch"), shop, late_updates_sql
    )


def test_every_line_is_accepted_or_quarantined_once(spark, shop, stream, output):
    parent_tables = read_stored(spark, shop, "products", "orders")
    stream(
        lambda source: order_lines.start_line_validation(
            source, *parent_tables, output, ONE_FILE_PER_BATCH
        ),
        "shop_order_items",
    )
    quarantine_df = order_lines.read_quarantined_lines(spark, output)
    reasons_df = quarantine_df.select("item_id", "order_id", "product_id", "reason")
    assert_matches_sql(reasons_df, shop, load_sql_spec("stream_validate_order_lines"))
    all_lines_df = (
        spark.read.parquet(f"{output}/accepted")
        .drop("batch")
        .union(quarantine_df.drop("reason"))
    )
    assert_same_rows(all_lines_df, run_sql(shop, load_sql_spec("scan_order_items"))[1])


def test_join_without_broadcast_scans_later_batch_at_most_five_times(
    spark, shop, tmp_path, output
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    sources = [tmp_path / table for table in ("shop_orders", "shop_order_items")]
    for order_id in (1, 2):
        for source in sources:
            write_parquet_file(
                source / f"{order_id}.parquet",
                [{"order_id": order_id}],
                SCHEMAS[source.name],
            )
    products_df = read_table(session, shop, "shop_products")
    query = order_lines.start_line_details(
        *map(str, sources), products_df, output, ONE_FILE_PER_BATCH
    )
    query.awaitTermination()
    _, second_batch_progress = query.recentProgress
    assert 0 < second_batch_progress.numInputRows <= 5 * len(sources)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_join_handles_null_and_duplicate_keys_across_replay_and_empty_batch(
    spark, tmp_path, output, broadcast_limit
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    products_df = make_df(
        session,
        [(1, "mug"), (2, None), (None, "pen")],
        "product_id bigint, product_name string",
    )
    columns_by_table = {
        "shop_orders": ("order_id", "status"),
        "shop_order_items": ("item_id", "order_id", "product_id"),
    }

    def write_input_files(name: str, orders: list[tuple], lines: list[tuple]) -> None:
        for (table, columns), rows in zip(columns_by_table.items(), (orders, lines)):
            write_parquet_file(
                tmp_path / table / f"{name}.parquet",
                [dict(zip(columns, row)) for row in rows],
                SCHEMAS[table],
            )

    def process_available_files() -> None:
        sources = [str(tmp_path / table) for table in columns_by_table]
        order_lines.start_line_details(*sources, products_df, output).awaitTermination()

    unmatched_lines = [(90, None, 1), (91, 1, None), (92, 1, 9), (93, 9, 1)]
    write_input_files(
        "first",
        [(1, "new"), (2, None), (None, "new")],
        [(10, 1, 1), (11, 3, 2), (11, 3, 2), *unmatched_lines],
    )
    process_available_files()
    write_input_files(
        "second",
        [(1, "paid"), (3, "new"), (4, "new"), (4, "new")],
        [(20, 1, 1), (21, 2, 1), (22, 4, 1)],
    )
    with stopping(runner, "append_batch"), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        process_available_files()
    write_input_files("third", [], [])
    process_available_files()

    details_df = order_lines.read_line_details(session, output).select(
        "item_id", "order_id", "status", "product_name"
    )
    expected_once = [
        (10, 1, "new", "mug"),
        (20, 1, "new", "mug"),
        (20, 1, "paid", "mug"),
        (21, 2, None, "mug"),
    ]
    assert_same_rows(
        details_df, expected_once + 2 * [(11, 3, "new", None), (22, 4, "new", "mug")]
    )


def total_io_bytes(spark) -> int:
    """Return the total bytes this application has read from and written to Hadoop file systems."""
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(
        fs_stats.getBytesRead() + fs_stats.getBytesWritten() for fs_stats in statistics
    )


@pytest.mark.parametrize(
    "job",
    [
        queries.stream_revenue_by_status,
        queries.stream_top_products,
        queries.stream_order_line_details,
        queries.stream_validate_order_lines,
    ],
)
def test_small_batch_with_late_row_uses_fraction_of_initial_load_io(
    spark, tmp_path, output, job
):
    def write_input_file(table: str, ids: np.ndarray, file_name: str) -> None:
        # Space the keys unevenly so they do not compress to a negligible size.
        keys = ids * 1000 + ids**2 % 997
        column_values = {
            "changed_at": ids.astype("datetime64[us]"),
            "product_name": keys.astype(str),
            "quantity": ids % 9,
        }
        schema = to_arrow_schema(SCHEMAS[table])
        columns = [
            (
                keys
                if column.endswith("_id")
                else column_values.get(column, pa.nulls(len(ids)))
            )
            for column in schema.names
        ]
        (tmp_path / f"{table}.parquet").mkdir(exist_ok=True)
        pq.write_table(
            pa.table(columns, schema.names).cast(schema),
            tmp_path / f"{table}.parquet" / file_name,
            20_000,
        )

    session, io_bytes_per_run = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 100_000)
    # Vectored reads would bypass the Hadoop file system statistics.
    session.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    streaming_tables = ["shop_order_items", "order_updates"]
    historical_ids = np.arange(400_000)
    late_and_recent_ids = np.array([5, 399_999])
    for ids, tables in (
        (historical_ids, [*streaming_tables, "shop_orders", "shop_products"]),
        (late_and_recent_ids, streaming_tables),
    ):
        for table in tables:
            write_input_file(table, ids, f"{len(ids)}.parquet")
        bytes_before = total_io_bytes(spark)
        job(session, str(tmp_path), output)
        io_bytes_per_run.append(total_io_bytes(spark) - bytes_before)
    assert io_bytes_per_run[1] < 0.1 * io_bytes_per_run[0]
