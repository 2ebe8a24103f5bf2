"""Tests for job outputs, failure recovery and idempotent reruns. All customer data is synthetic."""

from __future__ import annotations

import uuid
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tests.support import (
    Stop,
    assert_same_rows,
    make_df,
    collect_rows,
    stopping,
    write_data_folder,
)
from tillworks.operators.constraints import cast_literals
from tillworks.plans import sales_fact
from tillworks.plans.loading import load_batches, load_rows
from tillworks.plans.order_merge import OrderTable
from tillworks.plans.order_summary import SALES_BY_MONTH
from tillworks.plans.product_merge import ProductTable
from tillworks.plans.publishing import standard_reports
from tillworks.plans.shop_run import run_shop_pipeline
from tillworks.plans.status_history import StatusHistory
from tillworks.plans.validation import validate_shop
from tillworks.schema import CUSTOMERS, ORDER_UPDATES, ORDERS, PRODUCTS, SHOP_TABLES
from tillworks.sources import change_log, files
from tillworks.sources.database import create_database
from tillworks.sources.partitioned import TableFolder
from tillworks.sources.tables import read_incoming, read_shop

JANUARY, FEBRUARY, MARCH = (date(2024, month, 5) for month in (1, 2, 3))


def make_customer(
    key: int | None,
    email: str,
    joined: str = "2024-01-05",
    premium: str | None = "DEFAULT",
) -> tuple:
    return key, "Ann", "Lee", email, "Pune", "Goa", joined, premium


def add_row_ids(*rows: tuple) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def update(
    update_id: int,
    order_id: int,
    hour: int,
    status: str | None = None,
    day: date | None = None,
    amount: int = 0,
):
    return (
        update_id,
        order_id,
        None,
        day,
        status,
        Decimal(amount),
        datetime(2025, 7, 1, hour),
        datetime(2025, 7, 2),
    )


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


@pytest.fixture
def incoming(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path / "data",
        incoming_customers=add_row_ids(
            (1, *make_customer(1, "a")),
            (2, *make_customer(2, "b")),
            (2, *make_customer(None, "c", joined="2024-02-30")),
            (3, *make_customer(2, "b", premium=None)),
            (4, *make_customer(3, "a")),
            (5, *make_customer(4, "d")),
            (5, *make_customer(4, "e")),
        ),
        incoming_products=add_row_ids((1, 1, "mug", "Home", None, "1.005", "+3")),
        incoming_orders=add_row_ids(
            (1, 1, 1, "2024-01-05", "Delivered", "10"),
            (2, 2, 3, "2024-01-05", "Placed", "5"),
        ),
        incoming_order_items=add_row_ids(
            (1, 1, 1, 1, "2", "5", None), (2, 2, 2, 1, "1", "5", None)
        ),
    )
    return read_incoming(spark, data_dir)


@pytest.fixture
def database(spark, tmp_path):
    return create_database(
        spark, f"shop_{uuid.uuid4().hex}", str(tmp_path / "the shop's data")
    )


def test_database_registers_tables_and_supports_sql(spark, database):
    assert all(
        database.table(spec.name).dtypes == make_df(spark, [], spec.schema).dtypes
        for spec in SHOP_TABLES
    )
    session = spark.newSession()
    create_database(session, database.name, database.location).use()
    session.sql(
        "INSERT INTO customers VALUES (1, 'Ann', 'Lee', 'a', 'Pune', 'Goa', DATE '2024-01-05', DEFAULT)"
    )
    assert collect_rows(
        session.sql("SELECT customer_id, is_premium FROM customers")
    ) == [(1, False)]
    assert database.table("customers").count() == 1
    with pytest.raises(ValueError, match="another location"):
        create_database(spark, database.name, f"{database.location}-2")


def test_missing_column_uses_default_value(spark):
    literals_df = make_df(spark, [(1, "a")], "customer_id int, email string")
    assert collect_rows(cast_literals(literals_df, CUSTOMERS)) == [
        (1, None, None, "a", None, None, None, False)
    ]


def test_interrupted_load_resumes_and_rerun_accepts_no_batches(database, incoming):
    with stopping(
        files, "rename", when=lambda spark, source, target: "/orders/" in source
    ), pytest.raises(Stop):
        load_batches(database, incoming)
    assert database.table("orders").isEmpty()

    rejected_df = (
        load_batches(database, incoming)
        .filter("NOT accepted")
        .select("table_name", "batch_id", "reasons")
    )
    assert_same_rows(
        rejected_df,
        [
            (
                "customers",
                2,
                ["customer_id is missing", "join_date does not fit its type"],
            ),
            ("customers", 4, ["customer_id or email taken by an earlier batch"]),
            ("customers", 5, ["customer_id repeats in the batch"]),
            ("orders", 2, ["customer_id has no parent"]),
            ("order_items", 2, ["order_id has no parent"]),
        ],
    )
    assert load_batches(database, incoming).filter("accepted").isEmpty()
    assert_same_rows(
        database.table("customers"),
        [make_customer(1, "a", JANUARY, False), make_customer(2, "b", JANUARY, None)],
    )
    assert collect_rows(database.table("products")) == [
        (1, "mug", "Home", None, Decimal("1.01"), 3)
    ]
    assert collect_rows(database.table("orders")) == [(1, 1, JANUARY, "Delivered", 10)]
    assert collect_rows(database.table("order_items")) == [(1, 1, 1, 2, 5, None)]


def test_loads_with_equal_row_counts_are_distinguished_by_content(spark, database):
    rows = add_row_ids(*[(1, key, "mug", None, None, "1", "1") for key in (1, 2, 3)])
    input_1, input_2, input_3 = (
        {
            "products": make_df(spark, rows, PRODUCTS.incoming_schema).filter(
                f"product_id = {key}"
            )
        }
        for key in (1, 2, 3)
    )
    loads = [(input_1, None), (input_2, None), (input_3, "named"), (input_3, "named")]
    assert all(load_batches(database, *load).first().accepted for load in loads)
    with pytest.raises(ValueError, match="a new name"):
        load_batches(database, input_2, "named")
    with pytest.raises(ValueError, match="a load takes"):
        load_batches(database, {"prodcuts": input_1["products"]})
    assert_same_rows(
        database.table("products").select("product_id"), [(1,), (2,), (3,)]
    )


def test_email_uniqueness_supports_case_and_accent_insensitive_collation(
    spark, database
):
    def make_incoming_customers(*emails: tuple[int, str]) -> dict:
        rows = add_row_ids(
            *[(key // 10, *make_customer(key, email)) for key, email in emails]
        )
        return {"customers": make_df(spark, rows, CUSTOMERS.incoming_schema)}

    outcomes_df = load_rows(
        database,
        make_incoming_customers((1, "René"), (2, "rene")),
        collation="UNICODE_CI_AI",
    )
    assert_same_rows(outcomes_df.select("outcome"), [("loaded",), ("duplicate_email",)])
    batches = make_incoming_customers(
        (10, "RENE"), (20, "bo"), (21, "Bo"), (30, "cy"), (40, "CY")
    )
    assert_same_rows(
        load_batches(database, batches, collation="UNICODE_CI_AI").select(
            "batch_id", "reasons"
        ),
        [
            (1, ["email is already stored"]),
            (2, ["email repeats in the batch"]),
            (3, []),
            (4, ["customer_id or email taken by an earlier batch"]),
        ],
    )
    assert load_batches(database, make_incoming_customers((50, "Cy"))).first().accepted
    assert_same_rows(
        database.table("customers").select("email"), [("René",), ("cy",), ("Cy",)]
    )


def test_bulk_load_quarantines_raw_rows_and_is_idempotent(spark, database, incoming):
    assert_same_rows(
        load_rows(database, incoming), collect_rows(load_rows(database, incoming))
    )
    assert_same_rows(
        database.table("customers").select("customer_id", "email"),
        [(1, "a"), (2, "b"), (4, "d")],
    )
    assert_same_rows(
        spark.read.parquet(f"{database.location}/quarantine/customers"),
        [
            (2, 2, *make_customer(None, "c", joined="2024-02-30"), "unfit"),
            (3, 3, *make_customer(2, "b", premium=None), "duplicate_key"),
            (4, 4, *make_customer(3, "a"), "duplicate_email"),
            (6, 5, *make_customer(4, "e"), "duplicate_key"),
        ],
    )
    with pytest.raises(ValueError, match="empty tables"):
        load_rows(database, incoming, "another")
    with pytest.raises(ValueError, match="a name holds"):
        load_rows(database, incoming, "../elsewhere")


def test_pipeline_rerun_overwrites_partial_reports(spark, database, incoming, tmp_path):
    output = tmp_path / "output"
    first_run = collect_rows(
        run_shop_pipeline(
            spark, incoming, database.name, database.location, str(output)
        )
    )
    (output / "reports" / "monthly_sales" / "part-99.parquet").write_text("half a file")
    assert (
        collect_rows(
            run_shop_pipeline(
                spark, incoming, database.name, database.location, str(output)
            )
        )
        == first_run
    )
    assert first_run == [(2, 1, 1, 1, 1, 10, 1, 10, 2, 0, 0)]
    assert {path.name for path in (output / "reports").iterdir()} == standard_reports(
        database.tables()
    ).keys()
    assert collect_rows(
        spark.read.parquet(str(output / "reports" / "monthly_sales"))
    ) == [("2024-01", 10)]
    assert spark.read.parquet(str(output / "refused_batches")).count() == 5
    assert validate_shop(database.tables(), str(output / "validation")).passed


def test_validation_writes_failing_rows(spark, sample_data, tmp_path):
    validation = validate_shop(
        read_shop(spark, str(sample_data / "sf0.01")), str(tmp_path)
    )
    failure_counts = dict(
        validation.summary.filter("NOT passed").select("check_name", "value").collect()
    )
    assert not validation.passed
    assert {
        name: spark.read.parquet(str(tmp_path / name)).count()
        for name in validation.findings
    } == failure_counts


def test_rebuilding_sales_fact_months_preserves_other_partitions(spark, tmp_path):
    orders = [
        (1, None, JANUARY, None, None),
        (2, None, FEBRUARY, None, None),
        (3, None, None, None, None),
    ]
    order_items = [(key, key, None, 1, Decimal(1), None) for key in range(1, 5)]
    shop = read_shop(
        spark,
        write_data_folder(
            tmp_path / "data", shop_orders=orders, shop_order_items=order_items
        ),
    )
    for _ in range(2):
        sales_fact.write_sales_fact(shop, str(tmp_path))
    january_files = list_parquet_files(tmp_path / "sales_fact" / "month=2024-01")

    updated_shop = {
        **shop,
        "orders": shop["orders"].withColumn(
            "order_date", when(col("order_id") > 1, MARCH).otherwise(JANUARY)
        ),
    }
    for month in ("2024-02", "2024-03", None):
        sales_fact.rebuild_month(updated_shop, str(tmp_path), month)
    fact_df = sales_fact.read_sales_fact(spark, str(tmp_path))
    assert_same_rows(
        fact_df.select("item_id", "month"),
        [(1, "2024-01"), (2, "2024-03"), (3, "2024-03"), (4, None)],
    )
    assert (
        january_files
        and list_parquet_files(tmp_path / "sales_fact" / "month=2024-01")
        == january_files
    )


@pytest.mark.parametrize("restarted", [True, False])
def test_orders_and_summary_are_consistent_after_failure_recovery(
    spark, tmp_path, restarted
):
    initial_df = make_df(
        spark,
        [
            (1, 7, JANUARY, "Placed", Decimal(10)),
            (2, 7, FEBRUARY, "Placed", Decimal(20)),
        ],
        ORDERS.schema,
    )
    updates_df = make_df(
        spark,
        [update(5, 2, 9, day=MARCH, amount=25), update(6, 2**40, 9, amount=1)] * 2,
        ORDER_UPDATES,
    )
    stale_updates_df = make_df(
        spark,
        [update(9, 2, 8, day=JANUARY), update(4, 2, 9, day=JANUARY)],
        ORDER_UPDATES,
    )
    table = OrderTable(str(tmp_path), initial_df, SALES_BY_MONTH)
    january_files = list_parquet_files(tmp_path / "monthly_sales" / "part=2024-01")
    with stopping(
        TableFolder, "_publish", when=lambda *args: "monthly_sales" in args
    ), pytest.raises(Stop):
        table.merge(updates_df)

    if restarted:
        table = OrderTable(str(tmp_path), initial_df, SALES_BY_MONTH)
    else:
        table.merge(updates_df)
    written_files = list_parquet_files(tmp_path)
    table.merge(updates_df)
    table.merge(stale_updates_df)
    assert list_parquet_files(tmp_path) == written_files
    assert january_files and january_files <= written_files
    expected = [
        (1, 7, JANUARY, "Placed", 10, None),
        (2, None, MARCH, None, 25, 5),
        (2**40, None, None, None, 1, 6),
    ]
    assert_same_rows(table.read(), expected)
    assert_same_rows(
        SALES_BY_MONTH.read(spark, str(tmp_path)),
        [("2024-01", 1, 10), ("2024-03", 1, 25), (None, 1, 1)],
    )


def test_merging_one_order_writes_one_row_and_preserves_existing_files(
    spark, sample_data, tmp_path
):
    initial_df = read_shop(spark, str(sample_data / "sf0.1"))["orders"]
    table = OrderTable(str(tmp_path), initial_df)
    order_id = initial_df.first().order_id
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in list_parquet_files(tmp_path)
    }
    table.merge(make_df(spark, [update(1, order_id, 9, "Returned")], ORDER_UPDATES))
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in mtimes_before.items()
    )
    assert (
        spark.read.parquet(
            *map(str, list_parquet_files(tmp_path) - mtimes_before.keys())
        ).count()
        == 1
    )
    assert collect_rows(table.read().agg(count("*"), count("last_update_id"))) == [
        (initial_df.count(), 1)
    ]


def test_compaction_limits_folder_count_without_rewriting_base_data(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(change_log, "MAX_FOLDERS", 3)
    base_df = spark.range(20_000).withColumn("value", lit(0))
    log = change_log.ChangeLog(spark, str(tmp_path), base_df.schema, ["id"])
    log.append(base_df)
    for value in range(1, 7):
        log.tidy()
        log.append(make_df(spark, [(value % 4, value)], log.schema))
    log.append(make_df(spark, [(0, -1)], log.schema), number=6)
    expected = [(0, 4), (1, 5), (2, 6), (3, 3), (4, 0)]
    assert_same_rows(log.current_for(spark.range(5)).select("id", "value"), expected)
    active_folders = {str(path) for path in tmp_path.iterdir()} - set(
        log.superseded_folders()
    )
    assert len(active_folders) <= 4 and str(tmp_path / "changes=0-0") in active_folders
    log.compact()
    assert_same_rows(log.current().filter("id < 5").select("id", "value"), expected)
    assert spark.read.parquet(str(tmp_path / "changes=0-6")).count() == 20_000


@pytest.mark.parametrize(
    "stopped_table, runs_after_stop", [("history", 2), ("updates", 4)]
)
def test_late_arriving_update_splits_existing_status_interval(
    spark, tmp_path, stopped_table, runs_after_stop
):
    StatusHistory(spark, str(tmp_path)).add(
        make_df(
            spark,
            [update(1, 1, 1, "Placed"), update(3, 1, 3, "Placed"), update(4, 2, 1)],
            ORDER_UPDATES,
        )
    )
    late_updates_df = make_df(
        spark, [update(2, 1, 2), update(3, 1, 3, "Placed")], ORDER_UPDATES
    )
    with stopping(
        files, "rename", lambda spark, source, target: f"/{stopped_table}/" in target
    ), pytest.raises(Stop):
        StatusHistory(spark, str(tmp_path)).add(late_updates_df)
    history = StatusHistory(spark, str(tmp_path))
    assert history.read().count() == runs_after_stop
    history.add(late_updates_df)
    intervals_df = history.read().select(
        "order_id", "version", "status", F.hour("valid_from"), F.hour("valid_to")
    )
    assert_same_rows(
        intervals_df,
        [
            (1, 1, "Placed", 1, 2),
            (1, 2, None, 2, 3),
            (1, 3, "Placed", 3, None),
            (2, 1, None, 1, None),
        ],
    )


def test_product_merge_is_idempotent(spark, tmp_path):
    initial_df = make_df(
        spark,
        [(1, "mug", None, None, Decimal(1), 1), (2, "pen", None, None, None, 1)],
        PRODUCTS.schema,
    )
    rows = [
        (1, "mug", "1.004"),
        (2, "old", "1"),
        (2, None, "2"),
        (2, "unfit", "x"),
        (3, "new", "3"),
        (None, "keyless", "1"),
    ]
    incoming_df = make_df(
        spark,
        add_row_ids(
            *[(1, key, name, None, None, price, "1") for key, name, price in rows]
        ),
        PRODUCTS.incoming_schema,
    )
    merged_df = (
        ProductTable(str(tmp_path), initial_df)
        .merge(incoming_df)
        .select("product_id", "product_name", "action")
    )
    assert_same_rows(
        merged_df,
        [(1, "mug", "unchanged"), (2, None, "updated"), (3, "new", "inserted")],
    )

    written_files = list_parquet_files(tmp_path / "products")
    assert_same_rows(
        ProductTable(str(tmp_path), initial_df).merge(incoming_df).select("action"),
        [("unchanged",)] * 3,
    )
    assert list_parquet_files(tmp_path / "products") == written_files
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine" / "latest"))
    assert_same_rows(
        quarantine_df.select("row_id", "outcome"), [(3, "unfit"), (5, "missing")]
    )
