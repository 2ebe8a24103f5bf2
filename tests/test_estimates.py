"""Tests that sketches meet their error bounds and that samples are exact in size, unbiased and reproducible."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, floor, greatest, lit, when

from tests.awkward_shop import write_edge_case_shop
from tests.support import assert_same_rows, make_df, collect_rows, run_sql
from tillworks.listings import queries as listings
from tillworks.operators.profiling import approx_distinct_counts
from tillworks.operators.sampling import sample_per_group
from tillworks.reports import estimates
from tillworks.reports import queries as reports
from tillworks.schema import ORDERS
from tillworks.sql_specs import expand_placeholders, load_sql_spec


@pytest.fixture(scope="module", params=["sample", "awkward"])
def shop(request, sample_data, tmp_path_factory):
    if request.param == "sample":
        return str(sample_data / "sf0.1")
    return write_edge_case_shop(tmp_path_factory.mktemp("awkward"))


def test_order_value_quantiles_are_observed_values_within_rank_error(spark, shop):
    query = """SELECT status, list_sort(list(total_amount)) FROM shop_orders
                   WHERE total_amount IS NOT NULL GROUP BY ALL"""
    amounts = dict(run_sql(shop, query)[1])
    result = reports.approx_order_value_quantiles(spark, shop).collect()
    assert {row.status: row.order_count for row in result} == {
        status: len(values) for status, values in amounts.items()
    }
    for row in result:
        for name, quantile in estimates.ORDER_VALUE_QUANTILES.items():
            min_rank = bisect_left(amounts[row.status], row[name]) + 1
            max_rank = bisect_right(amounts[row.status], row[name])
            tolerance = 0.002 * row.order_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.order_count
                <= max_rank + tolerance
            )


def test_monthly_buyers_are_within_five_percent(spark, shop):
    _, exact = run_sql(
        shop,
        """WITH bought AS (SELECT customer_id, date_trunc('month', order_date) AS first_day FROM shop_orders)
           SELECT strftime(month, '%Y-%m'), count(customer_id) FILTER (first_day = month),
                  count(DISTINCT customer_id) FILTER (first_day = month), count(DISTINCT customer_id)
           FROM (SELECT DISTINCT first_day AS month FROM bought)
           JOIN bought ON first_day BETWEEN month - INTERVAL 11 MONTH AND month GROUP BY month ORDER BY month""",
    )
    result = sorted(collect_rows(reports.approx_monthly_buyers(spark, shop)))
    assert [row[:2] for row in result] == [row[:2] for row in exact]
    assert [row[2:] for row in result] == [
        pytest.approx(row[2:], rel=0.05) for row in exact
    ]


def test_trailing_year_window_uses_calendar_months_across_gaps(spark):
    dates = [date(2023, 1, 31), date(2023, 12, 1), date(2024, 1, 1), None]
    orders_df = make_df(
        spark,
        [(key, key, day, None, None) for key, day in enumerate(dates)],
        ORDERS.schema,
    )
    assert_same_rows(
        estimates.monthly_buyers(orders_df),
        [("2023-01", 1, 1, 1), ("2023-12", 1, 1, 2), ("2024-01", 1, 1, 2)],
    )


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    num_rows, row_id = 1_000_000, col("id")
    product_id = (
        when(row_id % 3 == 0, -1)
        .when(row_id % 500 == 1, -2)
        .when(row_id % 1500 == 2, -3)
        .otherwise(row_id)
    )
    product_id = when(row_id % 500 == 3, -4).otherwise(product_id)
    order_items_df = spark.range(num_rows, numPartitions=16).select(
        product_id.alias("product_id")
    )
    exact = dict(
        order_items_df.filter("product_id < 0").groupBy("product_id").count().collect()
    )
    result = dict(estimates.frequent_products(order_items_df).collect())
    assert {-1, -4} <= result.keys() <= {-1, -2, -4}
    assert all(
        abs(estimate - exact[key]) <= 0.001 * num_rows
        for key, estimate in result.items()
    )


def test_listing_cardinality_is_within_five_percent(spark, shop):
    _, (counts,) = run_sql(
        shop,
        expand_placeholders(
            "SELECT [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM {{listings_without_nan}}"
        ),
    )
    result = listings.approx_listing_cardinality(spark, shop).collect()
    for row, (non_null_count, distinct_count) in zip(result, counts, strict=True):
        assert (row.present_count, row.distinct_estimate) == (
            non_null_count,
            pytest.approx(distinct_count, rel=0.05),
        )


def test_cardinality_counts_empty_strings_and_ignores_nan_and_sign_of_zero(spark):
    df = make_df(
        spark,
        [("", 0.0), (" ", -0.0), (None, float("nan"))],
        "text string, number double",
    )
    assert collect_rows(approx_distinct_counts(df)) == [
        ("text", 2, 2),
        ("number", 2, 1),
    ]


def test_samples_up_to_twenty_source_rows_per_category(spark, shop):
    population = Counter(run_sql(shop, load_sql_spec("listings_without_nan"))[1])
    category_sizes = Counter(row[3] for row in population.elements())
    sample = collect_rows(listings.sample_listings_by_category(spark, shop))
    assert Counter(row[:-1] for row in sample) <= population
    assert Counter((row[3], row[-1]) for row in sample) == {
        (category, size): min(size, 20) for category, size in category_sizes.items()
    }


def test_sampling_is_uniform_with_duplicates_and_independent_of_row_order(spark):
    # In each group, 30 of the 40 rows are identical.
    row_id = col("id")
    df = spark.range(40_000).select(
        floor(row_id / 40).alias("group"),
        greatest(row_id % 40 - 29, lit(0)).alias("value"),
    )
    sample = collect_rows(sample_per_group(df, "group", 4, seed=1, count_as="rows"))
    shares = {
        value: count / len(sample)
        for value, count in Counter(row[1] for row in sample).items()
    }
    assert shares == {
        0: pytest.approx(0.75, abs=0.03),
        **dict.fromkeys(range(1, 11), pytest.approx(0.025, abs=0.01)),
    }
    assert_same_rows(
        sample_per_group(
            df.repartition(3, "value"), "group", 4, seed=1, count_as="rows"
        ),
        sample,
    )
    assert sorted(
        collect_rows(sample_per_group(df, "group", 4, seed=2, count_as="rows"))
    ) != sorted(sample)
