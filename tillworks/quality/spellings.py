"""Detect and normalize spelling variants, which split one status or category across multiple report rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lower, struct

from tillworks.functions.text import tidy, strip_accents
from tillworks.operators.joins import lookup, lookup_aggregate, union_labelled
from tillworks.sources.scratch import materialize
from tillworks.sources.tables import Tables

# Categorical columns that reports filter and group by.
LABEL_COLUMNS = {
    "customers": ["city", "state"],
    "products": ["category", "brand"],
    "orders": ["status"],
}


def shop_spelling_variants(shop: Tables) -> DataFrame:
    """Return the spelling variants in all ``LABEL_COLUMNS``, by ``table_name`` and ``column_name``."""
    labels = {
        name: shop[name].unpivot([], columns, "column_name", "spelling")
        for name, columns in LABEL_COLUMNS.items()
    }
    return spelling_variants(union_labelled("table_name", labels))


def spelling_variants(labels: DataFrame) -> DataFrame:
    """Return each ``spelling`` that differs from its canonical form only in case, accents or whitespace.

    Each row includes ``row_count`` and the canonical ``usual_spelling``: the most frequent spelling, with ties broken
    by ascending sort order. Any other columns of ``labels`` are used as grouping keys.
    """
    group_keys = [name for name in labels.columns if name != "spelling"]
    counts = labels.groupBy(*labels.columns).agg(count("*").alias("row_count"))
    spellings = materialize(
        counts.withColumn("plain", lower(strip_accents(tidy(col("spelling")))))
    )
    most_frequent = F.min(struct(-col("row_count"), "spelling"))["spelling"]
    canonical = spellings.groupBy(*group_keys, "plain").agg(
        most_frequent.alias("usual_spelling")
    )
    variants = lookup(spellings, canonical, [*group_keys, "plain"]).filter(
        col("spelling") != col("usual_spelling")
    )
    return variants.select(*group_keys, "spelling", "row_count", "usual_spelling")


def normalize_spelling(df: DataFrame, column: str) -> DataFrame:
    """Replace each spelling variant in ``column`` with its canonical form."""
    variants = spelling_variants(df.select(col(column).alias("spelling")))
    corrections = variants.select(
        col("spelling").alias(column), col("usual_spelling").alias("_usual")
    )
    corrected = lookup_aggregate(df, corrections, column, "left").withColumn(
        column, coalesce("_usual", column)
    )
    return corrected.select(*df.columns)
