"""Predict the probability that an order will be cancelled."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    datediff,
    lit,
    log,
    log1p,
    when,
)

from tillworks.operators.joins import lookup, lookup_aggregate
from tillworks.sources.scratch import frees_scratch, materialize

TRAINING_CUTOFF_DATE = date(2025, 1, 1)
# Prior weight, in orders, for shrinking a customer's or state's cancellation rate towards the overall rate.
PRIOR_ORDERS = {"customer_id": 10, "state": 100}


@frees_scratch
def predict_cancellations(
    customers: DataFrame, orders: DataFrame, cut_off: date = TRAINING_CUTOFF_DATE
) -> DataFrame:
    """Return ``cancel_probability`` for each order on or after the cut-off, along with ``was_cancelled`` if known.

    Trains a logistic regression on earlier orders that were cancelled or delivered. The features are the order amount,
    account age, premium status, and the customer's and state's cancellation rates before the cut-off.
    """
    outcome = when(col("status") == "Cancelled", True).when(
        col("status") == "Delivered", False
    )
    labelled = orders.filter(col("order_date").isNotNull()).withColumns(
        {
            "was_cancelled": outcome,
            "label": when(col("order_date") < cut_off, outcome.cast("int")),
        }
    )
    is_training = col("label").isNotNull()
    is_scoring = col("order_date") >= cut_off
    n_examples, base_rate = labelled.agg(count("label"), avg("label")).first()
    if not n_examples or base_rate in (0, 1):
        fallback_probability = lit(base_rate if n_examples else 0.5).alias(
            "cancel_probability"
        )
        return labelled.filter(is_scoring).select(
            "order_id", "was_cancelled", fallback_probability
        )

    enriched = lookup(
        labelled.filter(is_training | is_scoring),
        _cancellation_history(customers, labelled),
        "customer_id",
        "left",
    )
    features = [
        *_feature_columns(),
        *[_smoothed_log_odds_ratio(group_col, base_rate) for group_col in PRIOR_ORDERS],
    ]
    values = array(
        *[coalesce(feature.cast("double"), lit(0.0)) for feature in features]
    )
    dataset = materialize(
        enriched.select(
            "order_id", "order_date", "was_cancelled", "label", values.alias("values")
        )
    )
    dataset = dataset.withColumn("features", array_to_vector("values"))
    # Within a group, the leave-one-out rate is slightly lower exactly when the order was cancelled.
    # Standardisation would amplify that difference and leak the label to the model.
    model = LogisticRegression(regParam=1 / n_examples, standardization=False).fit(
        dataset.filter(is_training)
    )
    probability = F.round(vector_to_array("probability")[1], 6).alias(
        "cancel_probability"
    )
    return model.transform(dataset.filter(is_scoring)).select(
        "order_id", "was_cancelled", probability
    )


def _cancellation_history(customers: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return each account with customer- and state-level counts of total and cancelled training orders."""
    customer_counts = labelled.groupBy("customer_id").agg(
        count("label").alias("customer_id_ended"),
        F.sum("label").alias("customer_id_cancelled"),
    )
    accounts = customers.select("customer_id", "state", "join_date", "is_premium").join(
        customer_counts, "customer_id", "left"
    )
    state_counts = accounts.groupBy("state").agg(
        F.sum("customer_id_ended").alias("state_ended"),
        F.sum("customer_id_cancelled").alias("state_cancelled"),
    )
    return lookup_aggregate(
        accounts, state_counts, "state", "left", keys_from=customers
    )


def _feature_columns() -> list[Column]:
    """Return the order amount, account age and premium status features, each with a missing-value indicator."""
    features = [
        log("total_amount"),
        log1p(datediff("order_date", "join_date")),
        col("is_premium"),
    ]
    return [*features, *[feature.isNull() for feature in features]]


def _smoothed_log_odds_ratio(group_col: str, base_rate: float) -> Column:
    """Approximate the group's cancellation log odds ratio against the base rate, leave-one-out for training orders."""
    n_orders = col(f"{group_col}_ended") - col("label").isNotNull().cast("int")
    n_cancelled = col(f"{group_col}_cancelled") - coalesce("label", lit(0))
    excess_rate = (n_cancelled - base_rate * n_orders) / (
        n_orders + PRIOR_ORDERS[group_col]
    )
    return excess_rate / (base_rate * (1 - base_rate))
