"""Duplicate detection, reporting and removal. Comparisons are null-safe and treat NaN as null.

Duplicates are aggregated map-side before the shuffle, so heavily duplicated rows do not cause skew.
For conflict detection this costs a second shuffle, so there it is reserved for heavily duplicated keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    dense_rank,
    lit,
    struct,
)
from pyspark.sql.types import StringType, StructField

from tillworks.functions.columns import (
    row_fingerprint,
    matching_labels,
    named,
    nan_to_null,
    quote_identifier,
)
from tillworks.functions.text import compact_text_key
from tillworks.operators.imputation import FillValues, fill_missing
from tillworks.operators.joins import lookup_aggregate
from tillworks.operators.skew import build_hot_key_predicate, is_small


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows on all columns."""
    return df.select(
        *[nan_to_null(field).alias(field.name) for field in df.schema]
    ).distinct()


def duplicate_report(df: DataFrame, fill_values: FillValues | None = None) -> DataFrame:
    """Return a one-row summary of the rows removed by imputing with ``fill_values`` and then deduplicating.

    ``caused_by_filling`` counts the rows that became duplicates only after imputation.
    Only row fingerprints are shuffled.
    """
    filled = fill_missing(
        df.withColumn("_before", row_fingerprint(df.schema)), fill_values or {}
    )
    filled_fingerprint = row_fingerprint(
        field for field in filled.schema if field.name != "_before"
    )
    versions = filled.groupBy(filled_fingerprint.alias("_after"), "_before").agg(
        count("*").alias("copies")
    )
    rows_before = coalesce(F.sum("copies"), lit(0))
    rows_after = count_distinct("_after")
    return versions.agg(
        rows_before.alias("rows_before"),
        rows_after.alias("rows_after"),
        (rows_before - rows_after).alias("duplicates_removed"),
        (count("*") - rows_after).alias("caused_by_filling"),
    )


def find_conflicting_versions(df: DataFrame, key: str) -> DataFrame:
    """Return the non-null keys that have multiple distinct rows, with the columns in which those rows differ.

    Rows are normally shuffled once, by key. Hot keys are pre-aggregated by version, as are all keys when duplication
    is high. Estimates from the key column select the strategy but never affect the result.
    """
    value_columns = [
        _comparison_key(field).alias(field.name)
        for field in df.schema
        if field.name != key
    ]
    normalized = df.filter(named(key).isNotNull()).select(named(key), *value_columns)
    if is_small(normalized):
        return _find_conflicts_single_shuffle(normalized, key)
    # Keys that are equal only under a collation hash differently, so a hot-key predicate would split their rows.
    if "collate" in df.schema[key].dataType.simpleString() or _has_high_duplication(
        normalized, key
    ):
        return _find_conflicts_two_stage(normalized, key)
    is_hot = build_hot_key_predicate(normalized, [quote_identifier(key)])
    if is_hot is None:
        return _find_conflicts_single_shuffle(normalized, key)
    non_hot_conflicts = _find_conflicts_single_shuffle(normalized.filter(~is_hot), key)
    return non_hot_conflicts.union(
        _find_conflicts_two_stage(normalized.filter(is_hot), key)
    )


def find_duplicate_rows(
    df: DataFrame, key: str, columns: Sequence[str], min_key_column: str
) -> DataFrame:
    """Return rows that match a row with a smaller key on ``columns``, with the smallest such key in ``min_key_column``.

    A group of n duplicates yields n - 1 rows rather than every pair.
    """
    # Wrap the columns in a struct to make the join null-safe.
    keyed = df.withColumn("_values", struct(*columns))
    groups = keyed.groupBy("_values").agg(
        F.min(key).alias(min_key_column), count("*").alias("_rows")
    )
    duplicates = lookup_aggregate(
        keyed, groups.filter(col("_rows") > 1).drop("_rows"), "_values"
    )
    return duplicates.filter(col(key) > col(min_key_column)).select(
        *df.columns, min_key_column
    )


def _has_high_duplication(df: DataFrame, key: str) -> bool:
    """Return whether keys average over two rows. Only then can the two-stage strategy shuffle fewer rows."""
    row_count, key_count = df.agg(count("*"), approx_count_distinct(named(key))).first()
    return row_count > 2 * key_count


def _find_conflicts_single_shuffle(df: DataFrame, key: str) -> DataFrame:
    """Rank each key's versions in one sort, and compare columns only for keys with multiple rows."""
    rank_window = Window.partitionBy(named(key)).orderBy(*map(named, df.columns))
    key_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = df.withColumns(
        {
            "_version_no": dense_rank().over(rank_window),
            "_rows": count("*").over(key_window),
        }
    )
    duplicates = ranked.filter(col("_rows") > 1)
    return _summarize_conflicts(
        duplicates, key, df.columns, count("*"), F.max("_version_no").cast("long")
    )


def _find_conflicts_two_stage(df: DataFrame, key: str) -> DataFrame:
    """Pre-aggregate exact duplicates. This adds a shuffle but avoids sending all rows of a key to one task."""
    versions = df.groupBy(*map(named, df.columns)).agg(count("*").alias("_copies"))
    return _summarize_conflicts(versions, key, df.columns, F.sum("_copies"), count("*"))


def _summarize_conflicts(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    row_count: Column,
    version_count: Column,
) -> DataFrame:
    differing_columns = matching_labels(
        {name: _has_multiple_values(named(name)) for name in columns if name != key}
    )
    summary = df.groupBy(named(key)).agg(
        row_count.alias("row_count"),
        version_count.alias("version_count"),
        array_join(differing_columns, ",").alias("differing_columns"),
    )
    return summary.filter(col("version_count") > 1)


def _comparison_key(field: StructField) -> Column:
    return (
        compact_text_key(named(field.name))
        if isinstance(field.dataType, StringType)
        else nan_to_null(field)
    )


def _has_multiple_values(value: Column) -> Column:
    is_partially_null = count(value).between(1, count("*") - 1)
    return is_partially_null | (F.min(value) != F.max(value))
