"""Interpolated modified Kneser-Ney word models (Chen and Goodman, 1998), one per language, stored in one table.

For a word ``w`` following the context ``h``, with lower-order context ``h'``::

    P(w | h) = (count(hw) - discount) / count(h) + backoff(h) * P(w | h')

So ``log P(w | h)`` is ``log P(w | h')``, plus ``log backoff(h)`` if ``h`` was seen, plus a gain if ``hw`` was seen.
Each n-gram therefore needs only one weight, its gain plus its log backoff as a context, and a text's log probability is
the sum of its n-gram weights. Scoring reduces to one join and one sum, with no need to restore token order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    element_at,
    least,
    lit,
    log10,
    shiftleft,
    shiftrightunsigned,
    try_divide,
    when,
)

from tillworks.llm.arrays import (
    GOLDEN_RATIO_64,
    concat_ranges,
    iter_text_chunks,
    hash_words,
)
from tillworks.llm.feature_sums import Features, quantize_weight, sum_weights
from tillworks.llm.shipping import ship_library
from tillworks.operators.joins import lookup, union_all
from tillworks.sources.scratch import frees_scratch, materialize

# Discounts for counts of 1, 2 and 3+, used when there is too little training data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Arbitrary hashes for the start-of-text and end-of-text tokens.
_START = np.uint64(0x243F6A8885A308D3)
_END = np.uint64(0x13198A2E03707344)


@frees_scratch
def train(texts: DataFrame, order: int = 3) -> DataFrame:
    """Train one model per ``language`` (a 64-bit hash) on the ``text`` column.

    The result has one row per n-gram, with its hash as ``feature``, its ``weight`` and its ``uses``. It can be saved
    and reused. Tokenization follows ``arrays.hash_words``, except that each consecutive repeat of a word is a distinct
    token, so "the the the" is only as likely as such repetitions are in the training data.
    """
    if order < 1:
        raise ValueError("the order is at least 1")
    ship_library(texts.sparkSession)
    counts = _adjusted_counts(texts, order)
    discounts = materialize(
        union_all(
            _estimate_discounts(df).withColumn("n", lit(n)) for n, df in counts.items()
        )
    )
    # The empty n-gram, keyed by the language hash, is a uniform distribution over the vocabulary plus one unknown word.
    uniform_prob = 1 / (col("n_grams") + 1)
    lower_order = discounts.filter(col("n") == 1).select(
        col("language").alias("feature"),
        uniform_prob.alias("probability"),
        log10(uniform_prob).alias("gain"),
        "uses",
    )
    weight_tables = []
    for n in range(1, order + 1):
        ngrams = _apply_discounts(counts[n], discounts.filter(col("n") == n), n)
        contexts = materialize(
            ngrams.groupBy("context").agg(
                F.sum("count").alias("context_count"),
                (F.sum("discount") / F.sum("count")).alias("backoff"),
            )
        )
        weight_tables.append(_build_feature_weights(lower_order, contexts))
        lower_order = _interpolate_probabilities(ngrams, contexts, lower_order)
        lower_order = materialize(lower_order) if n < order else lower_order
    weight_tables.append(
        lower_order.select(
            "feature", quantize_weight(col("gain")).alias("weight"), "uses"
        )
    )
    return materialize(union_all(weight_tables))


def log_probabilities(docs: DataFrame, model: DataFrame, order: int = 3) -> DataFrame:
    """Compute ``n_tokens`` and ``log10_probability`` for each row of ``docs`` (``key``, ``language``, ``text``).

    The end-of-text token is included in the count. The probability is null for languages missing from the model.
    """

    def extract_ngrams(chunk: pa.RecordBatch) -> Features:
        languages, words, offsets = _token_windows(chunk, order)
        hashes = np.empty((len(languages), order + 1), np.uint64)
        hashes[:, 0] = running_hash = languages
        for lag, word in enumerate(words):
            hashes[:, lag + 1] = running_hash = running_hash ^ (
                (word << (lag + 1)) | (word >> (63 - lag))
            )
        # Add the start tokens explicitly: they are the first token's context, but no n-gram of the text ends in one.
        start_hashes = np.bitwise_xor.accumulate(
            [
                (_START << shift) | (_START >> (64 - shift))
                for shift in range(1, order + 1)
            ]
        )
        start_contexts = (languages[offsets[:-1], None] ^ start_hashes).ravel()
        features = np.insert(
            hashes.ravel(), np.repeat(offsets[:-1] * (order + 1), order), start_contexts
        )
        feature_offsets = offsets * (order + 1) + order * np.arange(len(offsets))
        return Features(features, feature_offsets, {"n_tokens": np.diff(offsets)})

    totals = sum_weights(
        docs, model, extract_ngrams, "n_tokens long", chunk_bytes=1 << 18
    )
    return totals.withColumn(
        "log10_probability", when(col("n_found") > 0, col("total"))
    ).drop("n_found", "total")


def _token_windows(
    chunk: pa.RecordBatch, order: int
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Return each token's language, the tokens at lags 0 to ``order - 1``, and the document offsets."""
    words, word_offsets = hash_words(chunk["text"])
    tokens = np.insert(words, word_offsets[1:], _END)
    offsets = word_offsets + np.arange(len(word_offsets))
    positions = np.arange(len(tokens))
    is_run_start = np.append(True, tokens[1:] != tokens[:-1]) | (tokens == _END)
    tokens += (positions - np.maximum.accumulate(positions * is_run_start)).view(
        np.uint64
    ) * GOLDEN_RATIO_64
    lengths, windows = np.diff(offsets), [tokens]
    for lag in range(1, order):
        windows.append(np.roll(tokens, lag))
        windows[-1][concat_ranges(offsets[:-1], np.minimum(lengths, lag))] = _START
    return (
        np.repeat(chunk["language"].to_numpy().view(np.uint64), lengths),
        windows,
        offsets,
    )


def _ngram_columns(n: int) -> list[str]:
    """Return the column names for an n-gram's words, last word first."""
    return [f"back_{lag}" for lag in range(n)]


def _ngram_hash(word_cols: Sequence[str]) -> Column:
    """Compute the cyclic polynomial hash of an n-gram. Must match the hash in ``log_probabilities``."""
    running_hash = col("language")
    for lag, word in enumerate(word_cols):
        running_hash = running_hash.bitwiseXOR(
            shiftleft(word, lag + 1).bitwiseOR(shiftrightunsigned(word, 63 - lag))
        )
    return running_hash


def _adjusted_counts(texts: DataFrame, order: int) -> dict[int, DataFrame]:
    """Return n-gram counts by order: occurrences for the highest order, distinct preceding words for the others."""
    names = ["language", *_ngram_columns(order)]

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            languages, words, _ = _token_windows(chunk, order)
            yield pa.record_batch(
                [column.view(np.int64) for column in (languages, *words)], names
            )

    ngrams = texts.select("language", "text").mapInArrow(
        extract_ngrams, ", ".join(f"{name} long" for name in names)
    )
    higher_order = ngrams.withColumn("uses", lit(1))
    counts = {}
    for n in range(order, 0, -1):
        # Boost lower orders: at equal training frequency, a shorter n-gram is more likely to recur.
        uses = (4 * F.sum("uses")).alias("uses")
        counts[n] = higher_order = materialize(
            higher_order.groupBy("language", *_ngram_columns(n)).agg(
                F.count("*").alias("count"), uses
            )
        )
    return counts


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate each language's three ``discounts`` from the number of n-grams with counts of 1 to 4."""
    count_of_counts = {count: count_if(col("count") == count) for count in (1, 2, 3, 4)}
    base_discount = try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )
    discounts = []
    for count, fallback in enumerate(FALLBACK_DISCOUNTS, 1):
        estimate = count - (count + 1) * base_discount * try_divide(
            count_of_counts[count + 1], count_of_counts[count]
        )
        discounts.append(
            when((estimate > 0) & (estimate < count), estimate).otherwise(fallback)
        )
    return counts.groupBy("language").agg(
        array(*discounts).alias("discounts"),
        F.count("*").alias("n_grams"),
        F.sum("uses").alias("uses"),
    )


def _apply_discounts(counts: DataFrame, discounts: DataFrame, n: int) -> DataFrame:
    words = _ngram_columns(n)
    return lookup(counts, discounts.select("language", "discounts"), "language").select(
        _ngram_hash(words).alias("feature"),
        _ngram_hash(words[1:]).alias("context"),
        _ngram_hash(words[:-1]).alias("suffix"),
        element_at("discounts", least("count", lit(3)).cast("int")).alias("discount"),
        "count",
        "uses",
    )


def _interpolate_probabilities(
    ngrams: DataFrame, contexts: DataFrame, lower_order: DataFrame
) -> DataFrame:
    """Compute each n-gram's interpolated ``probability`` and its log10 ``gain`` over backoff alone."""
    suffixes = lower_order.select(
        col("feature").alias("suffix"), col("probability").alias("suffix_probability")
    )
    joined = lookup(
        lookup(ngrams, contexts, "context"), suffixes, "suffix", keys_from=ngrams
    )
    backoff_prob = col("backoff") * col("suffix_probability")
    probability = (col("count") - col("discount")) / col("context_count") + backoff_prob
    gain = log10(probability / backoff_prob)
    return joined.select(
        "feature", probability.alias("probability"), gain.alias("gain"), "uses"
    )


def _build_feature_weights(ngrams: DataFrame, contexts: DataFrame) -> DataFrame:
    backoffs = contexts.select("context", log10("backoff"), lit(1)).toDF(
        "feature", "gain", "uses"
    )
    combined = ngrams.select("feature", "gain", "uses").unionByName(backoffs)
    return combined.groupBy("feature").agg(
        quantize_weight(F.sum("gain")).alias("weight"), F.max("uses").alias("uses")
    )
