"""Customer segmentation based on purchase behavior."""

from __future__ import annotations

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    lit,
    log1p,
    stddev_pop,
)

from tillworks.reports.customers import customer_rfm_metrics

RFM_FEATURES = ("recency_days", "order_count", "total_spending")
MAX_ITERATIONS = 200


def segment_customers(
    customers: DataFrame, orders: DataFrame, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each paying customer's RFM metrics (recency, order count, spending) and k-means ``segment``.

    The metrics are heavily skewed, so they are log-transformed and standardized before clustering.
    Segments are numbered in ascending order of centroid spending.
    """
    rfm_df = customer_rfm_metrics(customers, orders.filter(col("total_amount") > 0))
    log_features = [log1p(name) for name in RFM_FEATURES]
    means, stddevs = rfm_df.agg(
        array(*map(avg, log_features)), array(*map(stddev_pop, log_features))
    ).first()
    if not any(stddevs):
        return rfm_df.withColumn("segment", lit(0))

    # A zero-variance feature is centered but not scaled, so it is 0 for every customer.
    scaled = [
        (feature - mean) / (stddev or 1.0)
        for feature, mean, stddev in zip(log_features, means, stddevs)
    ]
    features_df = rfm_df.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=segments, seed=seed, maxIter=MAX_ITERATIONS, tol=0.01).fit(
        features_df
    )
    if model.summary.numIter == MAX_ITERATIONS:
        warnings.warn(
            f"the segments were still moving after {MAX_ITERATIONS} steps",
            RuntimeWarning,
            stacklevel=2,
        )
    spending = [
        center[RFM_FEATURES.index("total_spending")]
        for center in model.clusterCenters()
    ]
    clusters_by_spending = sorted(range(len(spending)), key=spending.__getitem__)
    segment = (
        array_position(lit(clusters_by_spending), col("prediction")).cast("int") - 1
    )
    return model.transform(features_df).select(
        *rfm_df.columns, segment.alias("segment")
    )
