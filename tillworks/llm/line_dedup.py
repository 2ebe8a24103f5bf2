"""Line-level deduplication: keep each boilerplate line in one document and remove it from the others.

Lines are shuffled only as hashes, and the result is a small bitmap per document of the lines to keep. Everything
uses built-in DataFrame functions and runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    count_if,
    desc_nulls_last,
    first,
    flatten,
    lag,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tillworks.llm.documents import WHITE_SPACE, lower_ascii, row_key
from tillworks.operators.skew import build_hot_key_predicate
from tillworks.session import shuffle_partitions
from tillworks.sources.scratch import frees_scratch, materialize

# Unlike a salted join, salting a window partition replicates no rows, so it is worthwhile for far less frequent keys.
MIN_SLICED_LINES = 200


@frees_scratch
def keep_bitmaps(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Build a run-length encoded bitmap of the lines to keep for each document that has lines to drop.

    Texts are split on line feeds. Lines are compared by 128-bit hash after trimming ASCII whitespace and lowercasing
    ASCII letters. If a normalized line has at least ``min_length`` code points and appears in at least
    ``min_documents`` documents, only the document with the largest ``doc_id`` keeps it, including any repeats.

    The result has the document's ``key`` (see ``documents.row_key``), ``n_dropped`` and ``keep_runs``, the zero-based
    ``start`` and the ``length`` of each run of kept lines. Documents that keep every line are omitted.

    - A null or empty text is treated as one empty line. Texts and lines are never truncated.
    - Rows with the same ``doc_id`` count as one document and keep or drop a line together. Null is the smallest id.
    - Empty input returns no rows. Extra columns are ignored.
    """
    lines = materialize(_hash_lines(docs, min_length))
    ranked = _with_first_document(lines)
    dropped = ranked.filter(
        (col("n_documents") >= min_documents)
        & ~col("doc_id").eqNullSafe(col("first_id"))
    )
    dropped_positions = sort_array(collect_set("position"))
    dropped_by_doc = dropped.groupBy("doc_id", "digest", "n_lines").agg(
        dropped_positions.alias("gaps")
    )
    return materialize(
        dropped_by_doc.select(
            struct("doc_id", "digest").alias("key"),
            size("gaps").cast("long").alias("n_dropped"),
            _runs_between(col("gaps"), col("n_lines")).alias("keep_runs"),
        )
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each row of ``docs`` as the struct ``row``, with ``n_lines``, ``n_dropped`` and ``kept_text``."""
    joined = docs.select(row_key(docs).alias("key"), struct("*").alias("row")).join(
        bitmaps, "key", "left"
    )
    text, runs = col("row.text"), col("keep_runs")

    def join_kept_lines(lines: Column) -> Column:
        return array_join(
            flatten(
                transform(runs, lambda run: F.slice(lines, run.start + 1, run.length))
            ),
            "\n",
        )

    # Passing the lines as an argument makes Spark split the text once instead of once per run.
    filtered_text = transform(array(_split_lines(text)), join_kept_lines)[0]
    return joined.select(
        "row",
        size(_split_lines(text)).cast("long").alias("n_lines"),
        zeroifnull("n_dropped").alias("n_dropped"),
        when(runs.isNull(), text).otherwise(filtered_text).alias("kept_text"),
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_length: int = 40,
    min_documents: int = 5,
    length_column: str = "n_chars",
) -> DataFrame:
    """Remove the duplicate lines found by ``keep_bitmaps``, preserving all rows and columns. Null text stays null.

    If ``length_column`` exists, it is recomputed for rows whose text changed.
    """
    deduplicated = apply_bitmaps(docs, keep_bitmaps(docs, min_length, min_documents))
    row = col("row").withField("text", col("kept_text"))
    if length_column in docs.columns:
        length = when(col("n_dropped") > 0, F.length("kept_text")).otherwise(
            col("row")[length_column]
        )
        row = row.withField(length_column, length)
    return deduplicated.select(row.alias("row")).select("row.*")


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the position and two 64-bit hashes of each normalized line that meets ``min_length``."""
    doc_lines = docs.select(
        row_key(docs).alias("key"), _split_lines(col("text")).alias("lines")
    )
    with_counts = doc_lines.select("key.*", size("lines").alias("n_lines"), "lines")
    lines = with_counts.select(
        "doc_id", "digest", "n_lines", posexplode("lines").alias("position", "line")
    )
    stripped = btrim("line", lit(WHITE_SPACE))
    eligible = lines.filter(F.length(stripped) >= min_length).withColumn(
        "line", lower_ascii(stripped)
    )
    return eligible.withColumns(
        {"hash": xxhash64("line"), "check": xxhash64(lit(1), "line")}
    ).drop("line")


def _with_first_document(lines: DataFrame) -> DataFrame:
    """Add the number of documents containing each line, ``n_documents``, and their largest id, ``first_id``.

    Lines are range-partitioned by hash and sorted by descending ``doc_id``, then position, so the occurrence to keep
    comes first. Hot keys are salted by document, and the per-slice counts and largest ids are then merged.
    """
    is_hot = build_hot_key_predicate(lines, ["hash"], MIN_SLICED_LINES)
    n_slices = (
        lit(1)
        if is_hot is None
        else when(is_hot, 4 * shuffle_partitions(lines.sparkSession)).otherwise(1)
    )
    salted = lines.withColumn("slice", pmod(xxhash64("doc_id"), n_slices))
    line_keys = ["hash", "check"]
    window = Window.partitionBy(*line_keys, "slice").orderBy(
        desc_nulls_last("doc_id"), "position"
    )
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_new_document = ~lag(struct("doc_id")).over(window).eqNullSafe(struct("doc_id"))
    ranked = (
        salted.repartitionByRange(*line_keys, "slice")
        .withColumn("opens_document", is_new_document)
        .withColumns(
            {
                "first_id": first("doc_id").over(full_window),
                "n_documents": count_if("opens_document").over(full_window),
            }
        )
    )
    if is_hot is None:
        return ranked
    slice_stats = ranked.filter(
        is_hot & col("opens_document") & col("doc_id").eqNullSafe(col("first_id"))
    )
    merged = slice_stats.groupBy(*line_keys).agg(
        F.max("first_id").alias("hot_id"), F.sum("n_documents").alias("hot_documents")
    )
    # At most two lines per shuffle partition can be hot keys, which bounds the broadcast size.
    return ranked.join(broadcast(merged), line_keys, "left").withColumns(
        {
            "first_id": coalesce("hot_id", "first_id"),
            "n_documents": coalesce("hot_documents", "n_documents"),
        }
    )


def _runs_between(dropped_positions: Column, n_lines: Column) -> Column:
    """Return the contiguous runs of positions below ``n_lines``, excluding the sorted ``dropped_positions``."""
    runs = zip_with(
        array_prepend(dropped_positions, -1),
        array_append(dropped_positions, n_lines),
        lambda prev_pos, next_pos: struct(
            (prev_pos + 1).alias("start"), (next_pos - prev_pos - 1).alias("length")
        ),
    )
    return F.filter(runs, lambda run: run.length > 0)
