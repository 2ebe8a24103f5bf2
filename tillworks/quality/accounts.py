"""Duplicate email detection and entity resolution for customer accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by

from tillworks.functions.text import (
    IGNORE_CASE_AND_ACCENTS,
    with_collation,
    normalize_text,
)
from tillworks.operators.components import connected_components
from tillworks.operators.constraints import check_unique
from tillworks.operators.duplicates import find_duplicate_rows
from tillworks.operators.joins import lookup, union_all

# Match keys: accounts that match on every column of any one set are treated as the same person.
IDENTIFYING_COLUMNS = (("email",), ("first_name", "last_name", "city", "state"))


def duplicate_emails(customers: DataFrame, collation: str | None = None) -> DataFrame:
    """Return emails shared by multiple customers, with the customer count for each."""
    return check_unique(customers, "email", collation).withColumnRenamed(
        "row_count", "email_count"
    )


def duplicate_emails_ignoring_case(customers: DataFrame) -> DataFrame:
    """Return duplicate emails, ignoring case and accents. The customer with the lowest id represents each group."""
    # Pre-aggregate exact spellings with a hash aggregate, because grouping under a collation requires a sort.
    spelling_counts = customers.groupBy("email").agg(
        F.min("customer_id").alias("first_id"), count("*").alias("customers")
    )
    email_groups = spelling_counts.groupBy(
        with_collation("email", IGNORE_CASE_AND_ACCENTS).alias("address")
    ).agg(
        F.min("first_id").alias("first_customer_id"),
        min_by("email", "first_id").alias("email"),
        F.sum("customers").alias("email_count"),
        count("*").alias("spelling_count"),
    )
    return email_groups.filter(col("email_count") > 1).drop("address")


def cluster_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Assign each customer a ``cluster_id`` (the lowest id in its connected component) and a ``cluster_size``.

    Accounts are linked if they match on email, or on both name and location. Matching ignores case and
    surrounding spaces, and empty strings never match.
    """
    edges = union_all(
        _build_duplicate_edges(customers, columns) for columns in IDENTIFYING_COLUMNS
    )
    non_roots = connected_components(edges).toDF("customer_id", "cluster_id")
    cluster_sizes = non_roots.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    roots = cluster_sizes.withColumn("customer_id", col("cluster_id"))
    members = lookup(non_roots, cluster_sizes, "cluster_id").unionByName(roots)
    return customers.join(members, "customer_id", "left").select(
        "customer_id",
        coalesce("cluster_id", "customer_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def _build_duplicate_edges(customers: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    normalized = customers.select(
        "customer_id", *[normalize_text(col(name)).alias(name) for name in columns]
    ).dropna()
    return find_duplicate_rows(normalized, "customer_id", columns, "first_id").select(
        "customer_id", "first_id"
    )
