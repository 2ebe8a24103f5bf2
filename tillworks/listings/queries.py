"""Named queries for profiling and cleaning the listings in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.listings import cleaning
from tillworks.operators import duplicates, imputation, profiling
from tillworks.operators.clipping import sigma_clip
from tillworks.operators.records import first_records
from tillworks.operators.sampling import sample_per_group
from tillworks.schema import LISTINGS
from tillworks.sources.tables import read_table


def preview_listings(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` raw listing records in file order, with their fields as strings."""
    return first_records(
        read_table(spark, data_dir, "listing_records"), LISTINGS.names, n
    )


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the listings table."""
    return profiling.shape(_read_listings(spark, data_dir))


def profile_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, position, type and non-missing value count of each listing column."""
    return profiling.info(_read_listings(spark, data_dir))


def profile_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each listing column."""
    return profiling.null_counts(_read_listings(spark, data_dir))


def select_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric listing columns, which use mean imputation."""
    return profiling.select_by_type(_read_listings(spark, data_dir), "numeric")


def select_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the text listing columns, which use mode imputation."""
    return profiling.select_by_type(_read_listings(spark, data_dir), "text")


def describe_listing_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each numeric listing column, to check whether mean imputation is suitable."""
    return profiling.describe_numeric(_read_listings(spark, data_dir))


def approx_listing_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each listing column, to distinguish categorical columns from free text."""
    return profiling.approx_distinct_counts(_read_listings(spark, data_dir))


def sample_listings_by_category(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample from each category for inspection."""
    return sample_per_group(
        _read_listings(spark, data_dir),
        "category",
        size,
        seed,
        count_as="category_rows",
    )


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in each numeric listing column with its mean."""
    return imputation.cast_numeric_to_double(
        imputation.impute_mean(_read_listings(spark, data_dir))
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in each string and boolean listing column with its mode."""
    return imputation.impute_mode(_read_listings(spark, data_dir))


def impute_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ratings, list prices and sizes within each category."""
    impute_columns = ["rating", "initial_price", "sizes"]
    listings = _read_listings(spark, data_dir).select(
        "listing_code", "category", *impute_columns
    )
    return imputation.impute_by_group(listings, "category", impute_columns)


def trim_price_outliers(
    spark: SparkSession, data_dir: str, deviations: float = 3.0
) -> DataFrame:
    """Compute a robust mean list price per category by sigma clipping until no outliers remain."""
    clipped = sigma_clip(
        _read_listings(spark, data_dir), "category", "initial_price", deviations
    )
    return clipped.withColumnsRenamed(
        {name: f"{name}_price" for name in ("mean", "lowest", "highest")}
    )


def listing_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The title, rating and asked price of every listing, with gaps filled."""
    return imputation.impute(
        _read_listings(spark, data_dir).select("title", "rating", "final_price")
    )


def listing_high_rated(
    spark: SparkSession,
    data_dir: str,
    threshold: float = cleaning.HIGH_RATING_THRESHOLD,
) -> DataFrame:
    """Return the listings rated above the threshold after imputation."""
    imputed = imputation.cast_numeric_to_double(
        imputation.impute(_read_listings(spark, data_dir))
    )
    return imputed.filter(cleaning.is_high_rated(threshold))


def derive_total_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``total_amount``, the list price times the number of ratings, for each cleaned listing."""
    cleaned = imputation.cast_numeric_to_double(
        cleaning.clean_listings(_read_listings(spark, data_dir))
    )
    return cleaned.select("title", "initial_price", "ratings_count", "total_amount")


def drop_duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the listings on all columns."""
    return duplicates.drop_duplicates(_read_listings(spark, data_dir))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many duplicate listings cleaning removes, and how many of those imputation introduces."""
    listings = _read_listings(spark, data_dir)
    return duplicates.duplicate_report(
        listings, imputation.compute_fill_values_for_missing(listings)
    )


def listing_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listing codes with conflicting versions, and the columns that differ between them."""
    return duplicates.find_conflicting_versions(
        _read_listings(spark, data_dir), "listing_code"
    )


def standardize_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize listing titles and categories, and parse display prices and dates into typed values."""
    return cleaning.standardize(_read_listings(spark, data_dir))


def listing_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize listing counts, ratings, list price and total amount per category after cleaning."""
    return cleaning.summarize_categories(
        cleaning.clean_listings(_read_listings(spark, data_dir))
    )


def listing_size_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and in-stock listings per category and size."""
    return cleaning.summarize_size_availability(_read_listings(spark, data_dir))


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")
