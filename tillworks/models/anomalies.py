"""Flag orders that pass rule-based validation but are statistical outliers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asinh,
    col,
    count,
    greatest,
    lit,
    percentile_approx,
    struct,
    when,
    zip_with,
)

from tillworks.functions.columns import matching_labels
from tillworks.functions.money import net_amount
from tillworks.operators.joins import lookup, lookup_aggregate
from tillworks.sources.scratch import frees_scratch, materialize

# Lower bound, median and upper bound of a measure's normal range. Quantiles are robust to the outliers being detected.
BASELINE_QUANTILES = [0.025, 0.5, 0.975]
# Prior weight, in order lines, for shrinking each category's baseline towards the global baseline.
PRIOR_LINES = 40
# Minimum spread around the median for each measure, for cases where nearly all values are equal.
LINE_MEASURES = {"quantity": 0.3, "discount": 1.0, "price_against_catalog": 0.05}
ORDER_MEASURES = {"amount": 0.25, "amount_against_lines": 0.25}


@frees_scratch
def flag_unusual_orders(
    products: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    threshold: float = 3.0,
) -> DataFrame:
    """Return orders where any measure deviates from its median by more than ``threshold`` times the baseline spread.

    Line quantities, discounts and prices are compared with the product category's baseline; order totals are compared
    with all totals and with the sum of the order's lines. ``score`` is the largest such ratio, ``reasons`` lists the
    measures above the threshold, and ``item_id`` is the most anomalous line, if any exceeds the threshold.
    """
    lines = _score_order_lines(products, order_items)
    line_score = greatest(*LINE_MEASURES)
    per_order = lines.groupBy("order_id").agg(
        *[F.max(name).alias(name) for name in LINE_MEASURES],
        F.max(
            when(line_score > threshold, struct(line_score.alias("score"), "item_id"))
        )["item_id"].alias("item_id"),
        when(count("net") == count("*"), F.sum("net")).alias("lines_amount"),
    )
    # Amounts span orders of magnitude. asinh acts like a log transform but also handles zero and negative values.
    amount = asinh("total_amount")
    measures = {
        "amount": amount,
        "amount_against_lines": amount - asinh("lines_amount"),
    }
    with_measures = materialize(
        orders.join(per_order, "order_id", "left").withColumns(measures)
    )
    scored = with_measures.withColumns(
        _anomaly_scores(
            ORDER_MEASURES,
            with_measures.agg(_baseline_quantiles(ORDER_MEASURES)).scalar(),
        )
    )

    measure_names = [*ORDER_MEASURES, *LINE_MEASURES]
    reasons = array_join(
        matching_labels({name: col(name) > threshold for name in measure_names}), ","
    )
    score = greatest(*measure_names)
    flagged = scored.filter(score > threshold).select(
        *orders.columns,
        "lines_amount",
        F.round(score, 2).alias("score"),
        reasons.alias("reasons"),
        "item_id",
    )
    return materialize(flagged)


def _score_order_lines(products: DataFrame, order_items: DataFrame) -> DataFrame:
    list_price = when(col("unit_price") > 0, col("unit_price"))
    catalog = products.select("product_id", "category", list_price.alias("listed"))
    lines = materialize(
        lookup(order_items, catalog, "product_id", "left").select(
            "order_id",
            "item_id",
            # Wrap the category in a struct to make the join key null-safe.
            struct("category").alias("category"),
            net_amount().alias("net"),
            col("quantity").cast("double").alias("quantity"),
            col("discount_pct").cast("double").alias("discount"),
            (asinh("unit_price") - asinh("listed")).alias("price_against_catalog"),
        )
    )
    categories = lines.groupBy("category").agg(
        _baseline_quantiles(LINE_MEASURES).alias("norms"), count("*").alias("lines")
    )
    category_weight = col("lines") / (col("lines") + PRIOR_LINES)

    def shrink_quantiles(name: str) -> Column:
        category_quantiles = col("norms")[name]
        global_quantiles = col("shop")[name]
        return zip_with(
            category_quantiles,
            global_quantiles,
            lambda q, prior: prior + category_weight * (q - prior),
        ).alias(name)

    with_global = categories.withColumn(
        "shop", lines.agg(_baseline_quantiles(LINE_MEASURES)).scalar()
    )
    baselines = with_global.select(
        "category", struct(*map(shrink_quantiles, LINE_MEASURES)).alias("norms")
    )
    return lookup_aggregate(lines, baselines, "category").withColumns(
        _anomaly_scores(LINE_MEASURES, col("norms"))
    )


def _baseline_quantiles(measures: Mapping[str, float]) -> Column:
    """Return an aggregate expression for the baseline quantiles of each measure."""
    return struct(
        *[
            percentile_approx(name, BASELINE_QUANTILES, 1000).alias(name)
            for name in measures
        ]
    )


def _anomaly_scores(
    measures: Mapping[str, float], baselines: Column
) -> dict[str, Column]:
    """Return each measure's absolute deviation from its median, divided by the baseline spread on that side."""
    scores = {}
    for name, min_spread in measures.items():
        value, (low, median, high) = col(name), (
            baselines[name][index] for index in range(3)
        )
        spread = greatest(
            when(value < median, median - low).otherwise(high - median), lit(min_spread)
        )
        scores[name] = F.abs(value - median) / spread
    return scores
