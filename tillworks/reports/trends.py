"""Sales trend reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lag, lead, sequence, when

from tillworks.functions.dates import format_month_index, month_index
from tillworks.functions.money import GRAND_TOTAL_TYPE, TOTAL_TYPE, sum_or_zero


def monthly_sales_growth(orders: DataFrame) -> DataFrame:
    """Return monthly sales with a running total and month-over-month and year-over-year growth.

    Missing months between the first and last order are filled with zero sales. Growth is null when the comparison
    month precedes the first month or its sales are not positive.
    """
    dated = orders.filter(col("order_date").isNotNull())
    totals = dated.groupBy(month_index("order_date").alias("sold_in")).agg(
        sum_or_zero("total_amount").alias("sales")
    )
    # After aggregation there is only one row per calendar month, so unpartitioned windows are safe.
    fill_end = coalesce(lead("sold_in").over(Window.orderBy("sold_in")) - 1, "sold_in")
    calendar = totals.withColumn("until", fill_end).withColumn(
        "number", explode(sequence("sold_in", "until"))
    )
    sales = (
        when(col("number") == col("sold_in"), col("sales"))
        .otherwise(0)
        .cast(TOTAL_TYPE)
    )
    month_window = Window.orderBy("number")

    def growth_rate(lag_months: int) -> Column:
        prior_sales = lag(sales, lag_months).over(month_window)
        return when(
            prior_sales > 0,
            (sales - prior_sales).cast("double") / prior_sales.cast("double"),
        )

    return calendar.select(
        format_month_index("number").alias("month"),
        sales.alias("total_sales"),
        F.sum(sales).over(month_window).cast(GRAND_TOTAL_TYPE).alias("running_sales"),
        growth_rate(1).alias("month_growth"),
        growth_rate(12).alias("year_growth"),
    )
