"""Tests for the standard reports: hand-computed expected results and query plan checks."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, make_df, collect_rows
from tillworks.catalog import discover_queries
from tillworks.functions.text import IGNORE_CASE_AND_ACCENTS
from tillworks.quality.accounts import duplicate_emails
from tillworks.reports import standard
from tillworks.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS


@pytest.fixture
def customers(spark):
    # Synthetic names and email addresses.
    emails = {1: "rené@x.example", 2: "RENE@x.example", 3: "rene@x.example "}
    rows = [
        {"customer_id": key, "first_name": "Ann", "last_name": "Lee", "email": email}
        for key, email in emails.items()
    ]
    return make_df(spark, rows, CUSTOMERS.schema)


@pytest.fixture
def orders(spark):
    rows = [
        (1, 2, date(2024, 8, 10), "Delivered", Decimal(10)),
        (2, 1, date(2024, 8, 25), "delivered", Decimal(4)),
        (3, 1, date(2024, 8, 20), "Cancelled", Decimal(6)),
        (4, None, date(2024, 8, 20), None, None),
        (5, 9, date(2023, 12, 31), "Placed", Decimal(50)),
        (6, 9, None, "Placed", Decimal(-1)),
    ]
    return make_df(spark, rows, ORDERS.schema)


def test_avg_price_threshold_is_applied_before_rounding(spark):
    prices = {
        "half": ["1.00", "1.01"],
        "barely": ["2000.02", *["2000"] * 4],
        "level": ["2000"],
        None: ["-1.00", "-1.01"],
    }
    rows = [
        {"category": category, "unit_price": Decimal(price)}
        for category in prices
        for price in prices[category]
    ]
    products = make_df(spark, [*rows, {"category": "unpriced"}], PRODUCTS.schema)
    expected = [
        ("half", Decimal("1.01")),
        ("barely", 2000),
        ("level", 2000),
        (None, Decimal("-1.01")),
        ("unpriced", None),
    ]
    assert_same_rows(standard.avg_price_by_category(products), expected)
    assert collect_rows(
        standard.avg_price_by_category(products, above=Decimal(2000))
    ) == [("barely", 2000)]


def test_filters_include_range_bounds_and_exclude_null_statuses(orders):
    assert_same_rows(standard.orders_in_range(orders).select("order_id"), [(1,), (2,)])
    assert collect_rows(standard.delivered_revenue(orders)) == [(10,)]
    assert collect_rows(standard.delivered_revenue(orders, status="Lost")) == [(None,)]


def test_collation_ignores_case_and_accents_but_not_spaces(customers, orders):
    assert collect_rows(
        standard.delivered_revenue(orders, collation=IGNORE_CASE_AND_ACCENTS)
    ) == [(14,)]
    assert duplicate_emails(customers).isEmpty()
    assert [
        row.email_count
        for row in duplicate_emails(customers, IGNORE_CASE_AND_ACCENTS).collect()
    ] == [2]


def test_sorted_reports_return_rows_in_expected_order(customers, orders):
    assert collect_rows(standard.monthly_sales(orders)) == [
        (None, -1),
        ("2023-12", 50),
        ("2024-08", 20),
    ]
    statuses = [row.status for row in standard.revenue_by_status(orders).collect()]
    assert statuses == ["Placed", "Delivered", "Cancelled", "delivered", None]
    assert collect_rows(standard.top_customers(customers, orders)) == [
        (1, "Ann Lee", 10),
        (2, "Ann Lee", 10),
    ]


def test_customer_without_orders_gets_one_row(customers, orders):
    pairs = standard.customers_with_orders(customers, orders).select(
        "customer_id", "order_id"
    )
    assert_same_rows(pairs, [(1, 2), (1, 3), (2, 1), (3, None)])


def test_top_products_groups_by_name_and_line_details_use_order_item_price(
    spark, orders
):
    products = make_df(
        spark,
        [
            (key, name, None, None, Decimal(9), 1)
            for key, name in enumerate(["mug", "mug", "pen"])
        ],
        PRODUCTS.schema,
    )
    order_items = make_df(
        spark,
        [
            (key, key, key, units, Decimal(7), None)
            for key, units in enumerate([2, 2, 3])
        ],
        ORDER_ITEMS.schema,
    )
    assert collect_rows(standard.top_products(products, order_items, k=1)) == [
        ("mug", 4)
    ]
    assert_same_rows(
        standard.order_line_details(products, orders, order_items),
        [(1, "mug", 2, 7, None), (2, "pen", 3, 7, None)],
    )


@pytest.mark.parametrize(
    "name, expected",
    [
        ("orders_with_status", "EqualTo(status,Delivered)"),
        ("products_above_price", "GreaterThan(unit_price,2000.00)"),
        ("customers_joined_in", "LessThanOrEqual(join_date,2024-12-31)"),
        ("orders_in_range", "GreaterThanOrEqual(order_date,2024-08-10)"),
        ("invalid_prices", "LessThanOrEqual(unit_price,0.00)"),
        (
            "monthly_sales",
            "ReadSchema: struct<order_date:date,total_amount:decimal(12,2)>",
        ),
        ("top_customers", "TakeOrderedAndProject"),
        ("top_products", "ReadSchema: struct<product_id:bigint,quantity:int>"),
        ("orphan_orders", "LeftAnti"),
        ("top_products_by_category_month", "row_number(), 3, Partial"),
    ],
)
def test_plans_use_pushdown_and_avoid_python_udfs_and_cross_joins(
    spark, sample_data, capsys, name, expected
):
    discover_queries()[name](spark, str(sample_data / "sf0.001")).explain("formatted")
    plan = capsys.readouterr().out
    assert expected in plan
    assert not any(
        node in plan for node in ("EvalPython", "CartesianProduct", "NestedLoopJoin")
    )
