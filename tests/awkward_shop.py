"""Generate a small, seeded shop dataset with nulls, ties, boundary values and malformed text.

All names, addresses and corrupt records are synthetic test data.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.support import write_data_folder

NAN = float("nan")
BASKET_EMOJI = "\N{BASKET}"
STATUSES = [
    "Delivered",
    "Delivered",
    "Cancelled",
    "delivered",
    "Cancelled ",
    "Placed",
    "",
    None,
]
CATEGORIES = [
    "Electronics",
    "Electronics",
    "electronics",
    "Electronics ",
    "Café",
    "",
    None,
]
# The last two names sort differently by code point than by UTF-16 code unit.
PRODUCT_NAMES = ["Lamp", "lamp", "Lamp ", "", None, "\N{FULLWIDTH TILDE}", BASKET_EMOJI]
# Dates on either side of the report range boundaries and model cutoffs.
BOUNDARY_DATES = [
    date.fromisoformat(day)
    for day in """2023-08-31 2023-12-31 2024-01-01 2024-02-29 2024-08-09 2024-08-10
                  2024-08-25 2024-08-26 2024-12-31 2025-01-01 2025-03-02 2025-05-31""".split()
]
INVALID_DATES = [
    "2024-02-30",
    "2023-02-29",
    "0999-12-31",
    "2024-1-05",
    " 2024-01-05",
    "2024-01-05\n",
    "٢٠٢٤-01-05",
    "",
]
INVALID_NUMBERS = [
    "1e3",
    " 5",
    "5.",
    ".5",
    "10%",
    "",
    "1,200",
    "٥",
    "5\n",
    "NaN",
    "2147483648",
    "99999999.995",
    "9" * 60,
]


def write_edge_case_shop(data_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    return write_data_folder(
        data_dir,
        shop_customers=[_make_customer(rng, key) for key in [*range(-2, 38), 2**62]],
        shop_products=[_make_product(rng, key) for key in range(1, 25)],
        shop_orders=[
            *(_make_order(rng, key) for key in range(1, 150)),
            (150, 2, BOUNDARY_DATES[0], "Delivered", Decimal("0.95")),
        ],
        shop_order_items=[
            *(_make_order_item(rng, key) for key in range(700)),
            (700, 150, 1, 1, Decimal(1), Decimal(5)),
        ],
        **_make_incoming_batches(rng),
        order_updates=_make_order_updates(rng),
        listings=_make_listings(rng),
        listing_records=_make_csv_records(rng),
    )


def _nullable_decimals(*values: str) -> list[Decimal | None]:
    return [*map(Decimal, values), None]


def _make_customer(rng: random.Random, customer_id: int) -> dict:
    shared_emails = [
        "a@x.example",
        "A@x.example",
        "á@x.example",
        "a@x.example ",
        "a.@x.example",
        "",
        " ",
    ]
    city, state = rng.choice(
        [
            ("Pune", "Maharashtra"),
            ("Pune", "Goa"),
            (" pune", "maharashtra"),
            ("", "Goa"),
        ]
    )
    return {
        "customer_id": customer_id,
        "first_name": rng.choice(["Ann", "ANN ", "Bo", "Cy", ""]),
        "last_name": rng.choice(["Lee", "Léé", "Roy"]),
        "email": rng.choice([rng.choice(shared_emails), f"{customer_id}@x.example"]),
        "city": city,
        "state": state,
        "join_date": rng.choice(BOUNDARY_DATES),
        "is_premium": rng.choice([True, False, None]),
    }


def _make_product(rng: random.Random, product_id: int) -> dict:
    return {
        "product_id": product_id,
        "product_name": rng.choice(PRODUCT_NAMES),
        "category": rng.choice(CATEGORIES),
        "brand": rng.choice(["Acme", None]),
        "unit_price": rng.choice(
            _nullable_decimals(
                "2000.00", "2000.01", "1.00", "1.01", "0.00", "-3.50", "99999999.99"
            )
        ),
        "stock_qty": rng.choice([0, -4, 7, 2**31 - 1, None]),
    }


def _make_order(rng: random.Random, order_id: int) -> dict:
    return {
        "order_id": order_id,
        "customer_id": rng.choice(
            [1, rng.choice([None, 999, 2**62]), rng.randrange(30)]
        ),
        "order_date": rng.choice([*BOUNDARY_DATES, None]),
        "status": rng.choice(STATUSES),
        "total_amount": rng.choice(
            _nullable_decimals(
                "0.00", "-5.00", "0.95", "100.00", "100.00", "9999999999.99"
            )
        ),
    }


def _make_order_item(rng: random.Random, item_id: int) -> dict:
    return {
        "item_id": item_id,
        "order_id": rng.choice([1, None, 999, *[rng.randrange(60)] * 5]),
        "product_id": rng.choice([1, 2, 3, 4, None, 999, rng.randrange(20)]),
        "quantity": rng.choice([1, 1, 1, 2, 3, 0, -1, 2**31 - 1, None]),
        "unit_price": rng.choice(
            _nullable_decimals("1.00", "0.05", "-0.05", "0.00", "99999999.99")
        ),
        "discount_pct": rng.choice(
            _nullable_decimals("0", "5", "10", "-999.99", "150")
        ),
    }


def _make_incoming_batches(rng: random.Random) -> dict[str, list[tuple]]:
    def sample_value(valid: list, invalid: list):
        return rng.choice(invalid if rng.random() < 0.04 else valid)

    def sample_key(limit: int) -> int | None:
        return sample_value([rng.randrange(limit)], [None])

    def sample_text(max_length: int) -> str | None:
        return sample_value(
            ["x", "", "NULL", "DEFAULT", BASKET_EMOJI * max_length],
            ["x" * max_length + " ", None],
        )

    def sample_date() -> str | None:
        return sample_value(
            ["2024-02-29", "1000-01-01", "1582-10-10", "9999-12-31"],
            [*INVALID_DATES, None],
        )

    def sample_integer() -> str | None:
        return sample_value(["3", "+007", "-0", "-2147483648", None], INVALID_NUMBERS)

    def sample_amount() -> str | None:
        return sample_value(
            ["1.005", "-1.005", "+007", "999.994", "0." + "0" * 45 + "9", None],
            [*INVALID_NUMBERS, "999.995"],
        )

    def make_customer_row() -> tuple:
        is_premium = sample_value(
            ["TRUE", "false", "1", "0", "Default", None], ["y", " 1", "", "2", "true\n"]
        )
        return (
            sample_key(250),
            sample_text(50),
            sample_text(50),
            f"{sample_key(250)}@x.example",
            sample_text(50),
            sample_text(50),
            sample_date(),
            is_premium,
        )

    def make_product_row() -> tuple:
        return (
            sample_key(60),
            sample_text(100),
            sample_text(50),
            sample_text(50),
            sample_amount(),
            sample_integer(),
        )

    def make_order_row() -> tuple:
        return (
            sample_key(400),
            rng.choice([None, sample_key(40)]),
            sample_date(),
            sample_value(STATUSES, ["x" * 21]),
            sample_amount(),
        )

    def make_order_item_row() -> tuple:
        return (
            rng.randrange(650, 950),
            rng.choice([None, sample_key(160)]),
            sample_key(60),
            sample_integer(),
            sample_amount(),
            sample_amount(),
        )

    def make_batches(make_row: Callable[[], tuple]) -> list[tuple]:
        return [(row_id, rng.randrange(-5, 110), *make_row()) for row_id in range(220)]

    row_factories = {
        "customers": make_customer_row,
        "products": make_product_row,
        "orders": make_order_row,
        "order_items": make_order_item_row,
    }
    return {
        f"incoming_{name}": make_batches(make_row)
        for name, make_row in row_factories.items()
    }


def _make_order_updates(rng: random.Random) -> list[dict]:
    # The first timestamp falls in New York's daylight saving time gap.
    timestamps = [
        "2025-03-09 02:30",
        "2025-07-01 00:00",
        "2025-07-01 00:59:59.999999",
        "2025-08-02 05:00",
    ]
    delays = [
        timedelta(0),
        timedelta(days=1),
        timedelta(days=1, microseconds=1),
        timedelta(days=200),
        timedelta(-1),
    ]
    messages = []
    for update_id in range(160):
        changed_at = datetime.fromisoformat(rng.choice(timestamps))
        message = {
            "update_id": update_id,
            "order_id": rng.choice(
                [1, rng.randrange(-9, 30), 5_000_000_000 + rng.randrange(9)]
            ),
            "customer_id": rng.choice([1, None]),
            "order_date": rng.choice([*BOUNDARY_DATES[:3], date(2030, 1, 1), None]),
            "status": rng.choice(STATUSES),
            "total_amount": rng.choice(_nullable_decimals("1.50", "-2")),
            "changed_at": changed_at,
            "received_at": changed_at + rng.choice(delays),
        }
        messages += [message] * rng.choice([1, 1, 3])
    return rng.sample(messages, len(messages))


def _make_listings(rng: random.Random) -> list[dict]:
    texts = [
        '"',
        '""',
        '"a"',
        'a"',
        " a ",
        "a,b",
        "a\nb",
        "\n",
        "a\r\nb",
        "\r",
        'x\\"y',
        "\t",
        "#1",
        "NA",
        "",
        None,
    ]
    prices = [
        "₹1,240.00",
        "Rs. 780",
        " Rs.\t 7,,8.5 ",
        "1.234",
        "5-9",
        ",5",
        "9999999999.99",
        "10000000000",
        "",
        None,
    ]
    dates = [
        "2024-02-29",
        " 31/12/2024\n",
        "30/02/2024",
        "1/2/2024",
        "0999-01-01",
        "12/31/2024",
        None,
    ]
    rows = [{}, {"rating": NAN}]
    for _ in range(130):
        row = {
            "listing_code": rng.choice([None, "", *[f"L{rng.randrange(90)}"] * 8]),
            "image_count": rng.choice([1, 2, 7]),
            "title": rng.choice([*PRODUCT_NAMES, " A  b\r\n"]),
            "category": rng.choice(CATEGORIES),
            "seller": rng.choice(texts),
            "model_no": rng.choice(["007", "7", None]),
            "rating": rng.choice([4.0, 4.5, 5.5, 0.0, -0.0, NAN, None]),
            "ratings_count": rng.choice([0, 3, 2**40, None]),
            "initial_price": rng.choice(
                [10.0, 10.5, 11.0, 12.0, -1.0, NAN, None, 4.0 ** rng.randrange(9)]
            ),
            "final_price": rng.choice(prices),
            "in_stock": rng.choice([True, False, None]),
            "sizes": rng.choice(["S,M", " s,,S", "L", "", None]),
            "listed_on": rng.choice(dates),
            "description": rng.choice([*texts, 'long "text",\n' * 3000]),
            "shipping_fee": rng.choice([None, NAN]),
        }
        rows += [row] * rng.choice([1, 1, 2]) + [
            {**row, "in_stock": None}
        ] * rng.choice([0, 0, 1])
    return rows


def _make_csv_records(rng: random.Random) -> list[tuple]:
    texts = [
        "plain",
        " padded ",
        '"a,b"',
        '"a\nb"',
        '"a\r\nb"',
        '""""',
        '"""x"" y"',
        '""',
        "NA",
        '"n/a"',
        " NA",
        "#\\",
    ]
    numbers = ["4", "-4.50", ".5", "1e3", '"4.0"', "", "NaN"] * 6 + [
        "12d",
        '"1,200"',
        " 4",
        "Infinity",
    ]
    integers = ["3", "+03", '"3"', "", "null"] * 8 + ["3.0", "9223372036854775808"]
    booleans = ["true", "FALSE", ""] * 6 + ["y"]
    constant_columns = ["t"], ["c"], ["s"], ["007"]
    columns = (
        texts,
        integers,
        *constant_columns,
        numbers,
        integers,
        numbers,
        ["9"],
        booleans,
        [""],
        ["day"],
        texts,
        [""],
        ["extra"],
    )
    records = [
        "",
        "",
        " ",
        ",",
        "," * 14,
        "," * 15,
        '"unclosed',
        'a,"b"c',
        'a"b',
        "a\nb",
    ]
    records.append('"' + 'long ""text"",\n' * 3000 + '"')
    for _ in range(120):
        fields = [
            rng.choice(column)
            for column in columns[: rng.choice([15] * 8 + [3, 14, 16])]
        ]
        records += [",".join(fields)] * rng.choice([1, 1, 2])
    return rng.sample(list(enumerate(records)), len(records))
