"""Cleaning transformations and summaries for product listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    explode,
    isnan,
    lower,
    split,
    transform,
    upper,
    when,
)
from pyspark.sql.types import DoubleType

from tillworks.functions.columns import named, numeric_columns, nan_to_null
from tillworks.functions.csv_fields import cast_field
from tillworks.functions.dates import parse_display_date
from tillworks.functions.money import parse_display_price
from tillworks.functions.text import tidy
from tillworks.operators.duplicates import drop_duplicates
from tillworks.operators.imputation import impute

LOWEST_RATING, HIGHEST_RATING = 1.0, 5.0
# A listing is highly rated if its rating is strictly above this threshold.
HIGH_RATING_THRESHOLD = 4.0


def clean_listings(
    listings: DataFrame, impute_columns: Sequence[str] | None = None
) -> DataFrame:
    """Impute missing values, deduplicate and add ``total_amount``.

    Pass ``impute_columns`` if the columns with missing values are already known.
    Step order matters: means and modes include duplicate rows, and imputation can create new duplicates.
    """
    return with_total_amount(drop_duplicates(impute(listings, impute_columns)))


def with_total_amount(listings: DataFrame) -> DataFrame:
    """Add ``total_amount``, the list price times the number of ratings, as a proxy for sales."""
    return derive_product(listings, "total_amount", "initial_price", "ratings_count")


def derive_product(
    df: DataFrame, output_col: str, left_col: str, right_col: str
) -> DataFrame:
    """Add the product of two columns as a double. String values are parsed as numbers where possible."""

    def to_double(column: str) -> Column:
        if column in numeric_columns(df):
            return nan_to_null(df.schema[column]).cast("double")
        return cast_field(named(column).cast("string"), DoubleType())

    return df.withColumn(output_col, to_double(left_col) * to_double(right_col))


def is_high_rated(threshold: float = HIGH_RATING_THRESHOLD) -> Column:
    """Return whether the rating exceeds the threshold. Excludes NaN, which Spark sorts above every number."""
    return (col("rating") > threshold) & ~isnan("rating")


def valid_rating() -> Column:
    """Return the rating if it is within the valid range, otherwise null."""
    return when(col("rating").between(LOWEST_RATING, HIGHEST_RATING), col("rating"))


def standardize(listings: DataFrame) -> DataFrame:
    """Normalize titles and categories, and parse display prices and dates. Invalid values become null."""
    normalized_columns = {
        name: tidy(col(name))
        for name in ("title", "category", "final_price", "listed_on")
    }
    return listings.withColumns(normalized_columns).select(
        "listing_code",
        "title",
        lower("category").alias("category"),
        parse_display_price(col("final_price")).alias("final_price"),
        parse_display_date(col("listed_on")).alias("listed_on"),
        valid_rating().alias("rating"),
    )


def summarize_size_availability(listings: DataFrame) -> DataFrame:
    """Count distinct listings, and those known to be in stock, per category and size.

    Categories are normalized and lowercased; sizes are normalized and uppercased.
    """
    sizes = array_distinct(array_compact(transform(split(upper("sizes"), ","), tidy)))
    exploded = drop_duplicates(listings).withColumn("size", explode(sizes))
    return exploded.groupBy(lower(tidy(col("category"))).alias("category"), "size").agg(
        count("*").alias("listing_count"), count_if("in_stock").alias("in_stock_count")
    )


def summarize_categories(cleaned: DataFrame) -> DataFrame:
    """Aggregate cleaned listings by category: counts, mean rating, mean list price and total amount."""
    return cleaned.groupBy("category").agg(
        count("*").alias("listing_count"),
        count_if(is_high_rated()).alias("high_rated_count"),
        avg("rating").alias("avg_rating"),
        avg("initial_price").alias("avg_initial_price"),
        F.sum("total_amount").alias("total_amount"),
    )
