"""Post-load validation suite for the shop tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillworks.operators.joins import union_labelled
from tillworks.quality.accounts import duplicate_emails
from tillworks.quality.stored import invalid_prices, orphan_orders
from tillworks.reports.standard import (
    DEFAULTS,
    ReportParameters,
    orders_with_status,
    row_count,
)
from tillworks.sources.tables import Tables, write_table, write_tables


@dataclass(frozen=True)
class ValidationResult:
    """``summary`` has each check's ``value`` and whether it ``passed``; ``findings`` has the offending rows in full."""

    summary: DataFrame
    findings: dict[str, DataFrame]

    @property
    def passed(self) -> bool:
        """True if no check failed. Informational row counts neither pass nor fail."""
        return self.summary.filter(~col("passed")).isEmpty()


def validate_shop(
    shop: Tables, output_dir: str, parameters: ReportParameters = DEFAULTS
) -> ValidationResult:
    """Run all checks without failing fast, and write ``summary`` and the findings under ``output_dir``."""
    customers = shop["customers"]
    products = shop["products"]
    orders = shop["orders"]
    checks = {
        "duplicate_emails": duplicate_emails(customers, parameters.collation),
        "invalid_prices": invalid_prices(products),
        "orphan_orders": orphan_orders(customers, orders),
    }
    findings = write_tables(checks, output_dir)
    tables_to_count = {
        "customer_count": customers,
        "product_count": products,
        **findings,
        "delivered_orders": orders_with_status(
            orders, parameters.status, parameters.collation
        ),
    }
    counts = union_labelled(
        "check_name",
        {name: row_count(df, "value") for name, df in tables_to_count.items()},
    )
    summary = counts.withColumn(
        "passed", when(col("check_name").isin(*findings), col("value") == 0)
    )
    return ValidationResult(
        write_table(summary.coalesce(1), f"{output_dir}/summary"), findings
    )
