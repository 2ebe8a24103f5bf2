"""Approximate aggregates from mergeable sketches. Each takes one pass and shuffles fixed-size sketches, not rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    when,
)

from tillworks.functions.dates import format_month_index, month_index
from tillworks.operators.profiling import HLL_PRECISION

ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The count error of a frequent-items sketch that tracks m items is at most this factor times N / m.
_FREQUENT_ITEMS_ERROR = 3.5


def order_value_quantiles(orders: DataFrame, rank_error: float = 0.0001) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per status, without interpolation."""
    quantiles = percentile_approx(
        "total_amount", list(ORDER_VALUE_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    per_status = (
        orders.filter(col("total_amount").isNotNull())
        .groupBy("status")
        .agg(count("*").alias("order_count"), quantiles.alias("quantiles"))
    )
    quantile_columns = [
        col("quantiles")[index].alias(name)
        for index, name in enumerate(ORDER_VALUE_QUANTILES)
    ]
    return per_status.select("status", "order_count", *quantile_columns)


def monthly_buyers(orders: DataFrame) -> DataFrame:
    """Estimate distinct customers per month, and over the trailing 12 months by merging the monthly HLL sketches."""
    monthly_sketches = (
        orders.filter(col("order_date").isNotNull() & col("customer_id").isNotNull())
        .groupBy(month_index("order_date").alias("ordered_in"))
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg("customer_id", HLL_PRECISION).alias("buyers"),
        )
    )
    windowed_sketches = monthly_sketches.withColumn(
        "month", explode(sequence("ordered_in", col("ordered_in") + 11))
    )
    is_order_month = col("month") == col("ordered_in")
    estimates = windowed_sketches.groupBy("month").agg(
        F.max(when(is_order_month, col("orders"))).alias("order_count"),
        F.max(when(is_order_month, hll_sketch_estimate("buyers"))).alias(
            "buyers_estimate"
        ),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("yearly_buyers_estimate"),
    )
    return estimates.filter(col("order_count").isNotNull()).withColumn(
        "month", format_month_index("month")
    )


def frequent_products(
    order_items: DataFrame, share: float = 0.002, error: float = 0.001
) -> DataFrame:
    """Find products on at least ``share`` of all order lines (heavy hitters), with their estimated line counts.

    Every such product is returned, and none with a share below ``share - error``. The count error is less than
    ``error`` times the total number of lines.
    """
    if not 0 < error < share:
        raise ValueError("error must lie between 0 and share")
    k = math.ceil(1 / (share - error))
    max_items_tracked = max(math.ceil(2 * _FREQUENT_ITEMS_ERROR / error), k)
    top_k = call_function(
        "approx_top_k", col("product_id"), lit(k), lit(max_items_tracked)
    )
    sketch = order_items.filter(col("product_id").isNotNull()).agg(
        count("*").alias("lines"), top_k.alias("top")
    )
    return (
        sketch.select("lines", inline("top"))
        .filter(col("count") >= col("lines") * (share - error / 2))
        .select(col("item").alias("product_id"), col("count").alias("lines_estimate"))
    )
