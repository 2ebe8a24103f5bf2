"""Check queries against hand-computed results for ties, nulls and boundary values. All data is synthetic."""

from __future__ import annotations

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, write_data_folder
from tillworks.catalog import discover_queries

DAY = date(2024, 3, 31)


@pytest.fixture
def run(spark, tmp_path):
    """Run a named query on the given tables."""
    return lambda name, **tables: discover_queries()[name](
        spark, write_data_folder(tmp_path / name, **tables)
    )


def to_decimal(amount: int | str | None) -> Decimal | None:
    return None if amount is None else Decimal(amount)


def customer(
    key: int, joined: date = date(2024, 1, 31), state: str = "Goa", city: str = "Pune"
) -> dict:
    return {"customer_id": key, "join_date": joined, "state": state, "city": city}


def order(
    key: int,
    customer_id: int | None = 1,
    day: date | None = DAY,
    amount=None,
    status: str | None = None,
) -> tuple:
    return key, customer_id, day, status, to_decimal(amount)


def make_order_item(
    key: int,
    order_id: int | None,
    product_id: int | None,
    quantity: int | None,
    price=1,
    discount=None,
) -> tuple:
    return key, order_id, product_id, quantity, to_decimal(price), to_decimal(discount)


def test_size_is_counted_once_per_distinct_listing(run):
    shirt = {
        "listing_code": "1",
        "category": " Tops ",
        "sizes": "s, M,m,,",
        "in_stock": True,
    }
    listings = [
        shirt,
        shirt,
        {"category": "tops", "sizes": "M", "in_stock": False},
        {"category": "TOPS", "sizes": "M"},
        {"sizes": "one  size", "in_stock": True},
        {"category": "Tops", "sizes": " "},
        {"category": "Tops"},
    ]
    expected = [("tops", "S", 1, 1), ("tops", "M", 3, 1), (None, "ONE SIZE", 1, 1)]
    assert_same_rows(run("listing_size_availability", listings=listings), expected)


def test_orders_before_signup_excludes_signup_date(run):
    days = [date(2024, 2, 28), date(2024, 3, 1), None]
    orders = [
        *[order(key, 1, day) for key, day in enumerate(days)],
        order(8, 2, days[0]),
        order(9, None, days[0]),
    ]
    result_df = run(
        "orders_before_joining",
        shop_customers=[customer(1, date(2024, 3, 1))],
        shop_orders=orders,
    )
    assert_same_rows(result_df.select("order_id", "days_early"), [(0, 2)])


def test_resubmitted_orders_ignore_status_and_exclude_null_keys(run):
    orders = [
        order(5, amount=10, status="Placed"),
        order(3, amount=10),
        order(9, amount=10),
        order(10, amount="10.01"),
        order(11, 2, amount=10),
        order(12, day=DAY + timedelta(1), amount=10),
        order(13),
        order(14),
        order(15, None, amount=10),
        order(16, None, amount=10),
    ]
    result_df = run("resubmitted_orders", shop_orders=orders)
    assert_same_rows(result_df.select("order_id", "first_order_id"), [(5, 3), (9, 3)])


def test_duplicate_lines_require_order_and_product_ids_but_allow_other_nulls(run):
    lines = [
        make_order_item(2, 1, 1, None),
        make_order_item(1, 1, 1, None),
        make_order_item(3, 1, 1, None, discount=0),
        make_order_item(4, 2, 1, None),
        make_order_item(5, None, 1, 1),
        make_order_item(6, None, 1, 1),
        make_order_item(7, 1, None, 1),
        make_order_item(8, 1, None, 1),
    ]
    assert_same_rows(
        run("repeated_order_lines", shop_order_items=lines).select(
            "item_id", "first_item_id"
        ),
        [(2, 1)],
    )


def test_canonical_spelling_is_most_frequent_per_column_with_ties_to_smallest(run):
    locations = [("goa", "Pune"), ("goa", "Pùne"), ("GOA", "Goa"), (" Goa", "Puna")]
    result_df = run(
        "spelling_variants",
        shop_customers=[
            customer(key, DAY, *location) for key, location in enumerate(locations)
        ],
    )
    expected = [
        ("state", "GOA", 1, "goa"),
        ("state", " Goa", 1, "goa"),
        ("city", "Pùne", 1, "Pune"),
    ]
    assert_same_rows(result_df, [("customers", *row) for row in expected])


def test_revenue_groups_by_normalized_status_and_keeps_null_separate(run):
    sales = [
        (1, "In Transit"),
        (2, "In Transit"),
        (4, "in  transit "),
        (8, None),
        (None, "Placed"),
        (16, ""),
    ]
    orders = [
        order(key, amount=amount, status=status)
        for key, (amount, status) in enumerate(sales)
    ]
    expected = [("In Transit", 3, 7), (None, 1, 8), ("Placed", 1, None), ("", 1, 16)]
    assert_same_rows(run("revenue_by_unified_status", shop_orders=orders), expected)


def test_rfm_scores_use_minimum_rank_for_ties(run):
    sales = [
        (1, 0, 50),
        (1, 9, None),
        (2, 0, 20),
        (3, 5, 20),
        (4, 7, None),
        (5, 9, -1),
        (77, -30, 9),
    ]
    orders = [
        order(key, customer_id, DAY - timedelta(days_ago), amount)
        for key, (customer_id, days_ago, amount) in enumerate(sales)
    ]
    orders.append(order(9, 6, None))
    result_df = run(
        "customer_rfm_scores",
        shop_customers=map(customer, range(1, 7)),
        shop_orders=orders,
    )
    expected = [
        (1, 0, 2, 50, 4, 5, 5),
        (2, 0, 1, 20, 4, 1, 3),
        (3, 5, 1, 20, 3, 1, 3),
        (4, 7, 1, 0, 2, 1, 2),
        (5, 9, 1, -1, 1, 1, 1),
    ]
    assert_same_rows(result_df, expected)


def test_cohorts_use_calendar_months_and_include_customers_without_orders(run):
    sales = [
        (1, date(2024, 1, 1)),
        (1, date(2024, 2, 1)),
        (1, date(2024, 2, 9)),
        (2, date(2024, 2, 29)),
        (3, None),
    ]
    sales += [(3, date(2023, 12, 31)), (2, date(2025, 1, 1)), (77, date(2024, 2, 1))]
    orders = [order(key, *sale) for key, sale in enumerate(sales)]
    result_df = run(
        "cohort_retention",
        shop_customers=[*map(customer, range(1, 5)), customer(5, DAY)],
        shop_orders=orders,
    )
    assert_same_rows(
        result_df,
        [
            ("2024-01", 0, 4, 1, 0.25),
            ("2024-01", 1, 4, 2, 0.5),
            ("2024-01", 12, 4, 1, 0.25),
        ],
    )


@pytest.mark.parametrize(
    "revenues, classes",
    [(["40", "40", "15", "5", "0", "-30"], "AABCCC"), (["79.99", "15", "5.01"], "AAB")],
)
def test_abc_class_boundaries_are_exactly_80_and_95_percent(run, revenues, classes):
    products = [{"product_id": key} for key in range(len(revenues))]
    lines = [
        make_order_item(key, None, key, 1, revenue)
        for key, revenue in enumerate(revenues)
        if revenue != "0"
    ]
    result_df = run(
        "product_abc_classes",
        shop_products=products,
        shop_order_items=[*lines, make_order_item(9, 1, 77, 1, 500)],
    )
    assert_same_rows(
        result_df,
        [
            (key, Decimal(revenues[key]), key + 1, abc_class)
            for key, abc_class in enumerate(classes)
        ],
    )


def test_stock_cover_counts_day_90_but_not_day_91(run):
    orders = [
        order(1),
        order(90, day=DAY - timedelta(89)),
        order(91, day=DAY - timedelta(90)),
        order(99, day=None),
    ]
    sales = [
        (1, 1, 2),
        (90, 1, 1),
        (91, 1, 50),
        (99, 1, 50),
        (77, 1, 50),
        (1, 2, 4),
        (1, 3, 4),
        (1, 4, -1),
    ]
    products = [
        {"product_id": key, "stock_qty": stock}
        for key, stock in enumerate([10, -5, None, 10, 10], 1)
    ]
    lines = [make_order_item(key, *sale) for key, sale in enumerate(sales)]
    result_df = run(
        "stock_cover",
        shop_products=products,
        shop_orders=orders,
        shop_order_items=lines,
    )
    expected = [
        (1, 10, 3, 300.0),
        (2, -5, 4, 0.0),
        (3, None, 4, None),
        (4, 10, -1, None),
        (5, 10, 0, None),
    ]
    assert_same_rows(result_df, expected)


def test_sales_growth_includes_months_without_orders(run):
    sales = [
        (date(2023, 1, 31), 100),
        (date(2023, 2, 1), -20),
        (date(2023, 12, 5), 50),
        (date(2024, 1, 1), 125),
    ]
    orders = [
        order(key, 1, *sale)
        for key, sale in enumerate([*sales, (date(2024, 2, 1), None), (None, 999)])
    ]
    expected = [
        ("2023-01", 100, 100, None, None),
        ("2023-02", -20, 80, -1.2, None),
        *[(f"2023-{month:02}", 0, 80, None, None) for month in range(3, 12)],
        ("2023-12", 50, 130, None, None),
        ("2024-01", 125, 255, 1.5, 0.25),
        ("2024-02", 0, 255, -1.0, None),
    ]
    assert_same_rows(run("monthly_sales_growth", shop_orders=orders), expected)


def test_display_prices_and_dates_are_parsed_strictly(run):
    cases = [
        (
            ("\tRed \r\n lamp ", " DÉCOR ", "₹1,240.5", "29/02/2024", 5.0),
            ("Red lamp", "décor", "1240.50", date(2024, 2, 29), 5.0),
        ),
        ((" ", "", " Rs.  780 ", " 2024-03-31", 1.0), (None, None, "780", DAY, 1.0)),
        ((None, None, "1.005", "29/02/2023", 5.01), (None,) * 5),
        ((None, None, "10 - 20", "2024-3-31", 0.99), (None,) * 5),
        ((None, None, "10000000000", "0999-01-01", math.nan), (None,) * 5),
    ]
    columns = "title", "category", "final_price", "listed_on", "rating"
    result_df = run(
        "standardize_listings",
        listings=[dict(zip(columns, input_row)) for input_row, _ in cases],
    ).select(*columns)
    assert_same_rows(
        result_df,
        [
            (title, category, to_decimal(price), *rest)
            for _, (title, category, price, *rest) in cases
        ],
    )


def test_imputation_uses_exact_category_with_global_fallback(run):
    input_rows = [
        ("a", 1.0, None, "S"),
        ("a", 2.0, None, "M"),
        ("a", math.nan, None, None),
        ("A", 6.0, 10.0, ""),
        ("A", 6.0, 30.0, ""),
        (None, 5.0, None, None),
        (None, None, 50.0, "S"),
    ]
    expected = [
        ("a", 1.0, 30.0, "S"),
        ("a", 2.0, 30.0, "M"),
        ("a", 1.5, 30.0, "M"),
        ("A", 6.0, 10.0, ""),
        ("A", 6.0, 30.0, ""),
        (None, 5.0, 30.0, ""),
        (None, 4.0, 50.0, "S"),
    ]
    columns = "category", "rating", "initial_price", "sizes"
    result_df = run(
        "impute_by_category", listings=[dict(zip(columns, row)) for row in input_rows]
    )
    assert_same_rows(result_df.select(*columns), expected)


def test_null_conflicts_with_value_but_not_with_nan(run):
    versions = [
        ("a", "x", None),
        ("a", "x", math.nan),
        ("b", "x", 1.0),
        ("b", "x", 1.0),
        ("b", "X", None),
    ]
    listings = [
        dict(zip(["listing_code", "title", "rating"], row))
        for row in [*versions, (None, "p"), (None, "q")]
    ]
    assert_same_rows(
        run("listing_conflicts", listings=listings), [("b", 3, 2, "title,rating")]
    )


def test_reconciliation_rounds_each_line_before_summing(run):
    orders = [
        order(1, amount="0.06"),
        order(2, amount="0.05"),
        order(3, amount=1),
        order(4),
        order(5, amount=0),
    ]
    half_cent_lines = [
        make_order_item(key, 1 + key % 2, None, 1, "0.05", 50) for key in range(4)
    ]
    lines = [
        *half_cent_lines,
        make_order_item(5, 3, 1, 1),
        make_order_item(6, 3, 1, None),
        make_order_item(7, 4, 1, -1, "0.05", 50),
    ]
    cents = Decimal("0.01")
    expected = [
        (1, 6 * cents, 2, 6 * cents, 0, "match"),
        (2, 5 * cents, 2, 6 * cents, -cents, "mismatch"),
        (3, 1, 2, None, None, "incomplete"),
        (4, None, 1, -3 * cents, None, "incomplete"),
        (5, 0, 0, None, None, "no_lines"),
    ]
    assert_same_rows(
        run("reconcile_order_totals", shop_orders=orders, shop_order_items=lines),
        expected,
    )


def test_same_city_name_in_different_states_is_grouped_separately(run):
    locations = [("Goa", "Pune"), ("Goa", "pune"), ("Assam", "Pune"), ("Bihar", "Gaya")]
    orders = [
        order(1, 0, amount=5),
        order(2, 0, amount=6),
        order(3, 1, amount=1),
        order(4, 2),
        order(5, 77, amount=99),
    ]
    customers = [
        customer(key, DAY, *location) for key, location in enumerate(locations)
    ]
    expected = [
        ("city", "Goa", "Pune", 1, 2, 11),
        ("city", "Goa", "pune", 1, 1, 1),
        ("city", "Assam", "Pune", 1, 1, 0),
        ("state", "Goa", None, 2, 3, 12),
        ("state", "Assam", None, 1, 1, 0),
        ("all", None, None, 3, 4, 12),
    ]
    assert_same_rows(
        run("revenue_by_place", shop_customers=customers, shop_orders=orders), expected
    )
