"""Tests for the storage location and cleanup of scratch tables."""

from __future__ import annotations

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from tests.support import assert_same_rows, get_plan_metrics
from tillworks.session import run_concurrently
from tillworks.sources import files
from tillworks.sources.scratch import (
    PartitionedScratchTable,
    frees_scratch,
    materialize,
    new_scratch_path,
    scratch_scope,
)


def test_scratch_path_is_under_checkpoint_dir(spark):
    scratch_path = new_scratch_path(spark, "probe")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files.is_within(spark, scratch_path, checkpoint_dir)


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "probe")


def test_scope_deletes_only_its_own_tables_including_those_from_worker_threads(spark):
    (unscoped_file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    with scratch_scope():
        ((scoped_file,),) = run_concurrently(
            spark, [lambda: materialize(spark.range(1, numPartitions=1)).inputFiles()]
        )
        assert files.exists(spark, scoped_file)
    assert files.exists(spark, unscoped_file) and not files.exists(spark, scoped_file)


@pytest.mark.parametrize("size", [0, 1, 100])
def test_filter_on_partitioned_scratch_table_prunes_partitions(spark, size):
    with scratch_scope():
        table = PartitionedScratchTable(
            spark.range(size).withColumn("is_rare", col("id") % 10 == 1), "is_rare"
        )
        rare_df = table.rows.filter("is_rare")
        assert_same_rows(rare_df, [(i, True) for i in range(1, size, 10)])
        assert get_plan_metrics(rare_df, "Scan parquet ", "numOutputRows") == [
            size // 10
        ]
        assert table.rows.filter("NOT is_rare").count() == size - size // 10
    assert not files.exists(spark, table.path)


def test_frees_scratch_retains_only_tables_referenced_by_result(spark):
    @frees_scratch
    def build_query(session):
        unused_df, source_df, subquery_df = (
            materialize(session.range(1, numPartitions=1)) for _ in range(3)
        )
        created_files.extend(
            df.inputFiles()[0] for df in (unused_df, source_df, subquery_df)
        )
        return source_df.select(subquery_df.scalar())

    created_files = []
    with scratch_scope():
        assert build_query(spark).count() == 1
        assert [files.exists(spark, path) for path in created_files] == [
            False,
            True,
            True,
        ]
    assert not any(files.exists(spark, path) for path in created_files)
