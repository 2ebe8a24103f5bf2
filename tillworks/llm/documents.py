"""Row keys for document tables, and helpers for joining key-only sampling results back to the full rows."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    lower,
    octet_length,
    sequence,
    struct,
    translate,
    when,
    xxhash64,
)

from tillworks.sources.scratch import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def row_key(docs: DataFrame, *extra_columns: str) -> Column:
    """Build a struct key from ``doc_id`` and a ``digest`` of the text and any ``extra_columns``.

    The key is never null and distinguishes rows with null or duplicate IDs. Only duplicate rows share a key.
    """
    digest = xxhash64(
        docs["text"], docs["text"].isNull(), *[docs[name] for name in extra_columns]
    )
    return struct(docs["doc_id"].cast("long").alias("doc_id"), digest.alias("digest"))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def select_sampled_rows(
    docs: DataFrame, key: Column, sampled_keys: DataFrame
) -> DataFrame:
    """Return the sampled documents with all their columns, each repeated ``copies`` times.

    ``sampled_keys`` has one row per ``key``, with its row count in ``docs`` (``n_rows``) and the ``copies`` to output.
    Only rows with duplicate keys incur the cost of deduplication.
    """
    sampled_keys = materialize(sampled_keys.filter(col("copies") > 0))
    keyed_docs = docs.select(key.alias("key"), struct("*").alias("row"))
    sampled_docs = keyed_docs.join(sampled_keys.filter(col("n_rows") == 1), "key")
    duplicate_keys = sampled_keys.filter(col("n_rows") > 1)
    if not duplicate_keys.isEmpty():
        duplicate_docs = keyed_docs.join(duplicate_keys, "key", "left_semi").select(
            struct("key").alias("wrapped"), "row"
        )
        # Group by an expression other than the join key so Spark can still split the join's skewed partitions.
        deduplicated = duplicate_docs.dropDuplicates(["wrapped"]).select(
            "wrapped.key", "row"
        )
        sampled_docs = sampled_docs.unionByName(
            deduplicated.join(duplicate_keys, "key")
        )
    return sampled_docs.select("row", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )
