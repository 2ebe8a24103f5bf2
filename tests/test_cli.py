from __future__ import annotations

import re

import pytest

from tillworks.cli import main


def test_list_prints_query_names_and_descriptions(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("top_customers ") for line in lines)
    assert all(line.endswith(".") for line in lines)


def test_query_writes_full_result(spark, sample_data, tmp_path):
    assert (
        main(
            [
                "query",
                "top_customers",
                str(sample_data / "sf0.001"),
                "--output",
                str(tmp_path / "top"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 5


def test_validate_fails_on_dirty_tables(spark, sample_data, tmp_path):
    assert (
        main(["validate", "--data-dir", str(sample_data / "sf0.001"), str(tmp_path)])
        == 1
    )


def test_load_then_publish_with_parameters(spark, sample_data, tmp_path):
    location = str(tmp_path / "shop")
    database_args = ["--database", "command_line_shop"]
    assert (
        main(
            ["load", str(sample_data / "sf0.001"), location, "--by-row", *database_args]
        )
        == 0
    )
    options = [
        "--top",
        "2",
        "--price",
        "10.50",
        "--joined-from",
        "2020-01-01",
        "--collation",
        "UNICODE_CI_AI",
    ]
    assert (
        main(
            [
                "publish",
                "--location",
                location,
                str(tmp_path / "reports"),
                *database_args,
                *options,
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "reports" / "top_products")).count() == 2


def test_load_single_table_with_collation(spark, sample_data, tmp_path):
    options = [
        "--database",
        "one_table_shop",
        "--tables",
        "customers",
        "--collation",
        "UNICODE_CI_AI",
    ]
    assert main(["load", str(sample_data / "sf0.001"), str(tmp_path), *options]) == 0
    assert (
        spark.table("one_table_shop.products").isEmpty()
        and not spark.table("one_table_shop.customers").isEmpty()
    )


def test_preview_shows_first_rows(spark, tmp_path, capsys):
    (tmp_path / "a.csv").write_text("title\nlamp\ndesk\nmug\n")
    assert main(["preview-csv", str(tmp_path), "--rows", "2"]) == 0
    assert re.findall("[a-z]+", capsys.readouterr().out) == ["title", "lamp", "desk"]


def test_publish_rejects_location_without_database(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        main(
            [
                "publish",
                "--location",
                str(tmp_path / "mistyped"),
                str(tmp_path / "reports"),
            ]
        )


@pytest.mark.parametrize(
    "command, table",
    [
        (["merge-orders"], "monthly_sales"),
        (["merge-products"], "products"),
        (["status-history"], "history"),
        (["sales-fact", "--month", "2024-08", "--data-dir"], "sales_fact"),
        (["stream", "stream_top_products"], "top_products"),
    ],
)
def test_maintenance_jobs_write_plain_parquet_tables(
    spark, sample_data, tmp_path, command, table
):
    assert main([*command, str(sample_data / "sf0.001"), str(tmp_path)]) == 0
    assert not spark.read.parquet(str(tmp_path / table)).isEmpty()
