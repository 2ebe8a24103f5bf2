"""Tests for schema-agnostic profiling, imputation and deduplication."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import array, col, concat, lit, when

from tests.support import assert_same_rows, make_df, get_plan_metrics, collect_rows
from tillworks.listings.cleaning import derive_product
from tillworks.operators import duplicates, imputation, profiling

NAN = float("nan")
DAY = date(2024, 1, 1)


@pytest.fixture
def table(spark):
    rows = [
        (1, 1, NAN, "b", True, None, DAY),
        (2, None, None, "a", False, None, None),
        (3, 2, NAN, None, None, None, DAY),
    ]
    return make_df(
        spark,
        rows,
        "id bigint, `unit.count` int, fee double, `the name` string, flag boolean, note string, day date",
    )


def test_profiling_reports_schema_and_column_statistics(table):
    assert collect_rows(profiling.shape(table)) == [(3, 7)]
    assert collect_rows(profiling.schema_table(table))[:2] == [
        ("id", 1, "bigint"),
        ("unit.count", 2, "int"),
    ]
    assert [row.null_count for row in profiling.null_counts(table).collect()] == [
        0,
        1,
        3,
        1,
        1,
        3,
        1,
    ]
    assert [
        row.distinct_count for row in profiling.distinct_counts(table).collect()
    ] == [3, 2, 0, 2, 2, 0, 1]
    stats_df = profiling.describe_numeric(table).orderBy("column_name")
    assert [row.median_value for row in stats_df.collect()] == [None, 2, 1.5]
    assert [
        row.id for row in profiling.preview(table, 2, order_by=["the name"]).collect()
    ] == [3, 2]
    assert profiling.select_by_type(table, "numeric").columns == [
        "id",
        "unit.count",
        "fee",
    ]
    assert profiling.select_by_type(table, "text").columns == [
        "the name",
        "flag",
        "note",
    ]


def test_high_cardinality_values_are_repartitioned_before_aggregation(
    spark, monkeypatch
):
    monkeypatch.setattr(profiling, "VALUES_PER_TASK", 10_000, raising=False)
    counts_df = profiling.distinct_counts(spark.range(300_000, numPartitions=1))
    assert collect_rows(counts_df) == [("id", 1, 300_000, 0, 300_000)]
    assert (
        max(get_plan_metrics(counts_df, "Exchange", "numPartitions"), default=1) >= 25
    )
    plan = counts_df._jdf.queryExecution().executedPlan().executedPlan().toString()
    pre_shuffle_stages = [
        fragment.rpartition("Exchange")[2] for fragment in plan.split("Range (")[:-1]
    ]
    assert any("Aggregate" not in stage for stage in pre_shuffle_stages)


@pytest.mark.parametrize("values_per_task", [2_000, 2_000_000])
def test_distinct_counts_are_exact_with_either_strategy(
    spark, monkeypatch, values_per_task
):
    monkeypatch.setattr(profiling, "VALUES_PER_TASK", values_per_task)
    id_col = col("id")
    df = spark.range(30_000, numPartitions=4).select(
        id_col,
        when(id_col < 15_000, 7).when(id_col < 16_000, id_col).alias("hot"),
        concat(
            (id_col % 500).cast("string"),
            when(id_col < 500, " ").when(id_col < 1000, "a").otherwise("A"),
        ).alias("text"),
        when(id_col == 1, -0.0)
        .when(id_col == 2, NAN)
        .otherwise(id_col % 800 / 3)
        .alias("number"),
        (id_col % 900 / 100).cast("decimal(10,2)").alias("price"),
        array(id_col % 700).alias("list"),
        lit("").alias("empty"),
        lit(None).cast("date").alias("missing"),
    )
    counts_df = profiling.distinct_counts(df).select("null_count", "distinct_count")
    assert collect_rows(counts_df) == [
        (0, 30_000),
        (14_000, 1001),
        (0, 1500),
        (1, 800),
        (0, 900),
        (0, 700),
        (0, 1),
        (30_000, 0),
    ]
    assert {
        row[2:] for row in collect_rows(profiling.distinct_counts(df.limit(0)))
    } == {(0, 0, 0)}


def test_imputation_preserves_integer_ids_and_breaks_ties_by_smallest_value(table):
    imputed_df = imputation.impute(table)
    assert imputed_df.dtypes[:2] == [("id", "bigint"), ("unit.count", "double")]
    expected = [
        (1, 1.0, None, "b", True, None, DAY),
        (2, 1.5, None, "a", False, None, None),
        (3, 2.0, None, "a", False, None, DAY),
    ]
    assert_same_rows(imputed_df, expected)
    assert_same_rows(imputation.impute(imputed_df), expected)


def test_imputation_handles_tables_without_numeric_or_text_columns(table):
    for column in ("day", "id", "note"):
        assert_same_rows(
            imputation.impute(table.select(column)), collect_rows(table.select(column))
        )


def test_mean_imputation_of_constant_column_creates_exact_duplicates(spark):
    df = make_df(spark, [(0.1,)] * 3 + [(None,)], "price double").coalesce(1)
    assert collect_rows(
        duplicates.duplicate_report(df, imputation.compute_fill_values_for_missing(df))
    ) == [(4, 1, 3, 1)]


def test_fingerprints_distinguish_rows_by_null_and_empty_string_position(spark):
    df = make_df(
        spark,
        [("a", None), (None, "a"), ("a", ""), ("", "a"), ("a", None)],
        "one string, other string",
    )
    assert collect_rows(duplicates.duplicate_report(df)) == [(5, 4, 1, 0)]


def test_product_of_columns_neither_overflows_nor_fails_on_text(spark):
    df = make_df(
        spark, [("4", 2**62), ("four", 1), (None, 1)], "price string, count bigint"
    )
    assert_same_rows(
        derive_product(df, "total", "price", "count").select("total"),
        [(2.0**64,), (None,), (None,)],
    )
