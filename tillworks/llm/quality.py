"""Classify document quality by perplexity under a per-language model trained on trusted text."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, percentile, sqrt, xxhash64

from tillworks.llm import kneser_ney
from tillworks.llm.documents import row_key
from tillworks.operators.joins import lookup, lookup_aggregate
from tillworks.operators.ordered import top_k_per_group
from tillworks.sources.scratch import frees_scratch, materialize

# Log perplexities are binned at this resolution, so exact quantiles need only a few thousand counters per language.
_BINS_PER_DECADE = 1000


@dataclass(frozen=True)
class QualitySettings:
    """Settings for model training and the perplexity threshold.

    Each language's model uses n-grams up to ``order`` and is trained on at most ``max_training_docs`` full trusted texts,
    sampled by hash. Its threshold is ``tolerance`` times the ``quantile`` of its documents' perplexities. A mean over few
    tokens is noisy, so a text may exceed the threshold by ``token_spread / sqrt(n_tokens)`` on a log10 scale.
    The defaults reject only outliers, so a clean corpus loses almost no documents. Set the tolerance to 1 and the spread
    to 0 to keep a fixed fraction instead.
    """

    order: int = 3
    max_training_docs: int = 1000
    quantile: float = 0.6
    tolerance: float = 3.0
    token_spread: float = 1.5


@frees_scratch
def score_quality(
    docs: DataFrame, trusted: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Compute the perplexity of each row of ``docs`` (``doc_id``, ``text``, ``lang``) and flag the rows to keep.

    ``trusted`` lists the ``doc_id`` of known high-quality documents. The result has ``doc_id``, ``lang``, ``n_tokens``,
    ``perplexity``, ``threshold``, ``trained_on`` and ``kept``. Quantiles are exact and computed over each language's
    distinct held-out texts, so duplicates cannot skew them.

    - Texts are scored in full. Null, empty or blank text has only the end-of-text token and is rejected.
    - A null ``lang`` is treated as its own language. A language with no trusted text has a null perplexity, and one with
      no held-out text has a null threshold; in both cases its documents are kept. The threshold is inclusive.
    - A null ``doc_id`` is scored but never trusted. Duplicate rows get the same result and count once in training.
    - Empty ``docs`` returns no rows, and empty ``trusted`` trains no models. Extra columns are ignored.
    """
    classified = _classify_documents(docs, trusted, settings)
    return classified.select(
        "key.doc_id",
        "lang",
        "n_tokens",
        "perplexity",
        "threshold",
        "trained_on",
        "kept",
    )


@frees_scratch
def drop_low_quality(
    docs: DataFrame, trusted: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return the rows of ``docs`` that ``score_quality`` marks as ``kept``, preserving all columns."""
    rejected = materialize(
        _classify_documents(docs, trusted, settings)
        .filter(~col("kept"))
        .select("key")
        .distinct()
    )
    return docs.join(rejected, row_key(docs, "lang") == rejected["key"], "left_anti")


def _classify_documents(
    docs: DataFrame, trusted: DataFrame, settings: QualitySettings
) -> DataFrame:
    texts = docs.select(
        row_key(docs, "lang").alias("key"),
        "lang",
        xxhash64("lang").alias("language"),
        "text",
    )
    sample = _sample_training_texts(texts, trusted, settings.max_training_docs)
    training = texts.withColumn("digest", col("key.digest")).join(
        sample, "digest", "left_semi"
    )
    model = kneser_ney.train(
        training.select("language", "text").distinct(), settings.order
    )

    scored = kneser_ney.log_probabilities(texts, model, settings.order).withColumn(
        "digest", col("key.digest")
    )
    scored = materialize(
        scored.join(
            sample.withColumn("trained_on", lit(True)), "digest", "left"
        ).withColumns(
            {
                "trained_on": col("trained_on").isNotNull(),
                "surprise": -col("log10_probability") / col("n_tokens"),
            }
        )
    )
    score_bin = floor(col("surprise") * _BINS_PER_DECADE)
    has_words = col("n_tokens") > 1
    held_out = (
        scored.filter(has_words & ~col("trained_on"))
        .select("language", "digest", score_bin.alias("step"))
        .distinct()
    )
    threshold = (
        percentile("step", settings.quantile)
        + math.log10(settings.tolerance) * _BINS_PER_DECADE
    )
    language_thresholds = materialize(
        held_out.groupBy("language").agg(floor(threshold).alias("limit"))
    )
    doc_threshold = col("limit") + floor(
        settings.token_spread * _BINS_PER_DECADE / sqrt("n_tokens")
    )
    return lookup(scored, language_thresholds, "language", "left").withColumns(
        {
            "perplexity": F.pow(10, "surprise"),
            "threshold": F.pow(10, (doc_threshold + 1) / _BINS_PER_DECADE),
            "kept": has_words & coalesce(score_bin <= doc_threshold, lit(True)),
        }
    )


def _sample_training_texts(
    texts: DataFrame, trusted: DataFrame, sample_size: int
) -> DataFrame:
    """Return the ``sample_size`` smallest ``digest`` values among each language's trusted texts."""
    trusted_ids = trusted.select("doc_id").filter(col("doc_id").isNotNull())
    trusted_keys = texts.select("key.*", "language").join(
        trusted_ids, "doc_id", "left_semi"
    )
    candidates = materialize(trusted_keys.select("language", "digest").distinct())
    # Digests are uniformly distributed, so the smallest fall in a known range. Prefilter to that range to avoid ranking
    # an entire language in one task.
    with_counts = lookup_aggregate(
        candidates, candidates.groupBy("language").count(), "language"
    )
    prefiltered = with_counts.filter(
        (col("digest") / 2.0**64 + 0.5) * col("count")
        < sample_size + 8 * math.sqrt(sample_size) + 16
    )
    return materialize(
        top_k_per_group(
            prefiltered, ["language"], ["digest"], sample_size, "rank"
        ).select("digest")
    )
