"""Customer segmentation, retention and location reports. Orders of all statuses are included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    count,
    datediff,
    grouping,
    lit,
    posexplode,
    when,
)

from tillworks.functions.dates import format_month_index, month_index
from tillworks.functions.money import TOTAL_TYPE, sum_or_zero
from tillworks.operators.ordered import add_window_columns
from tillworks.sources.scratch import materialize
from tillworks.sources.tables import single_row_table

RFM_LEVELS = 5


def repeat_customer_revenue(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate customers, orders and revenue by buyer type (none, one-time or repeat) and premium status."""
    customer_totals = customers.join(
        _totals_per_customer(orders), "customer_id", "left"
    )
    order_count = col("order_count")
    buyer_type = (
        when(order_count > 1, "repeat")
        .when(order_count == 1, "one_time")
        .otherwise("none")
    )
    segments = customer_totals.groupBy(
        buyer_type.alias("buyer_type"), "is_premium"
    ).agg(
        count("*").alias("customer_count"),
        sum_or_zero(order_count, "bigint").alias("order_count"),
        sum_or_zero("total_spending").alias("revenue"),
    )
    return segments.withColumn(
        "revenue_per_customer", col("revenue").cast("double") / col("customer_count")
    )


def customer_order_history(orders: DataFrame) -> DataFrame:
    """Number each customer's dated orders, adding the days since the previous order and cumulative spending."""
    history = add_window_columns(
        orders.filter(col("customer_id").isNotNull() & col("order_date").isNotNull()),
        keys=["customer_id"],
        order=["order_date", "order_id"],
        totals={"order_number": lit(1), "spending": coalesce("total_amount", lit(0))},
        previous={"previous_date": col("order_date")},
    )
    return history.select(
        "order_id",
        "customer_id",
        "order_date",
        "order_number",
        datediff("order_date", "previous_date").alias("days_since_previous"),
        col("spending").cast(TOTAL_TYPE).alias("spending_to_date"),
    )


def customer_rfm_metrics(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute recency, order count and spending for each known customer with a dated order.

    Recency is the number of days from the customer's latest order to the latest order across all these customers.
    """
    totals = _totals_per_customer(orders.filter(col("order_date").isNotNull()))
    buyers = materialize(totals.join(customers, "customer_id", "left_semi"))
    recency = datediff(buyers.agg(F.max("latest_order")).scalar(), "latest_order")
    return buyers.select(
        "customer_id", recency.alias("recency_days"), "order_count", "total_spending"
    )


def customer_rfm_scores(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spending, by the exact fraction of buyers ranked lower."""
    buyers = customer_rfm_metrics(customers, orders)
    metrics = {
        "recency_score": (-col("recency_days")).cast(TOTAL_TYPE),
        "frequency_score": col("order_count").cast(TOTAL_TYPE),
        "spending_score": col("total_spending"),
    }
    metric_values = buyers.select(
        posexplode(array(*metrics.values())).alias("measure", "merit")
    )
    histogram = materialize(
        metric_values.groupBy("measure", "merit").agg(count("*").alias("buyers"))
    )
    cumulative = add_window_columns(
        histogram, ["measure"], ["merit"], totals={"not_better": col("buyers")}
    )
    count_below = col("not_better") - col("buyers")
    score = 1 + call_function(
        "div", RFM_LEVELS * count_below, buyers.agg(count("*")).scalar()
    )
    # Scores are monotonic in each metric, so the driver only needs each score's lower bound (at most 15 values).
    cutoffs = (
        cumulative.groupBy("measure", score.alias("score"))
        .agg(F.min("merit").alias("least"))
        .collect()
    )

    scores = {}
    for metric_index, (name, metric) in enumerate(metrics.items()):
        candidate_scores = [
            when(metric >= cutoff.least, cutoff.score)
            for cutoff in cutoffs
            if cutoff.measure == metric_index
        ]
        scores[name] = array_max(array(lit(1), *candidate_scores))
    return buyers.withColumns(scores)


def cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the fraction of each monthly signup cohort that orders in the signup month and in each later month."""
    customer_cohorts = customers.select(
        "customer_id", month_index("join_date").alias("cohort")
    )
    cohort_sizes = customer_cohorts.groupBy("cohort").agg(
        count("*").alias("cohort_size")
    )
    active_counts = (
        orders.select("customer_id", month_index("order_date").alias("month"))
        .distinct()
        .join(customer_cohorts, "customer_id")
        .filter(col("month") >= col("cohort"))
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_customers"))
    )
    return active_counts.join(cohort_sizes, "cohort").select(
        format_month_index("cohort").alias("cohort_month"),
        (col("month") - col("cohort")).alias("month_offset"),
        "cohort_size",
        "active_customers",
        (col("active_customers") / col("cohort_size")).alias("retention"),
    )


def revenue_by_place(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Roll up buyer count, order count and revenue by city and state, with a grand total."""
    buyers = _totals_per_customer(orders).join(customers, "customer_id")
    # A rollup of empty input has no grand total, so always add a placeholder row that does not affect the aggregates.
    placeholder = single_row_table(
        buyers.sparkSession, lit(None).cast("bigint").alias("customer_id")
    )
    location_totals = (
        buyers.unionByName(placeholder, allowMissingColumns=True)
        .rollup("state", "city")
        .agg(
            when(grouping("state") == 1, "all")
            .when(grouping("city") == 1, "state")
            .otherwise("city")
            .alias("level"),
            count("customer_id").alias("buyer_count"),
            sum_or_zero("order_count", "bigint").alias("order_count"),
            sum_or_zero("total_spending").alias("revenue"),
        )
    )
    report = location_totals.filter((col("buyer_count") > 0) | (col("level") == "all"))
    return report.select(
        "level", "state", "city", "buyer_count", "order_count", "revenue"
    )


def _totals_per_customer(orders: DataFrame) -> DataFrame:
    """Aggregate orders to one row per customer id. Pre-aggregating avoids join skew from high-volume customers."""
    return orders.groupBy("customer_id").agg(
        count("*").alias("order_count"),
        sum_or_zero("total_amount").alias("total_spending"),
        F.max("order_date").alias("latest_order"),
    )
