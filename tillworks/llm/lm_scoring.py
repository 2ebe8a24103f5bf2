"""Document scoring with language models trained on the corpus itself."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log10, zeroifnull

from tillworks.llm.arrays import iter_text_chunks, hash_words
from tillworks.llm.context_mixing import ContextSettings, compute_code_lengths
from tillworks.llm.documents import row_key
from tillworks.llm.feature_sums import Features, quantize_weight, sum_weights
from tillworks.llm.shipping import ship_library
from tillworks.operators.joins import lookup
from tillworks.sources.scratch import frees_scratch, materialize

# Additive smoothing constant for the unigram baseline.
SMOOTHING = 0.5
# Arbitrary hash for the end-of-text token.
_END_TOKEN_HASH = np.uint64(0xA4093822299F31D0)


@frees_scratch
def score_documents(
    docs: DataFrame, held_out: Column, contexts: ContextSettings = ContextSettings()
) -> DataFrame:
    """Score each full ``text`` with a context-mixing model and a unigram baseline, trained on rows not ``held_out``.

    ASCII letters are lowercased. The result has ``doc_id`` and ``held_out``, followed by:

    - ``n_tokens``, the word count plus one end token; ``n_known``, how many were seen in training; ``train_tokens``,
      the total training token count; and ``base_score``, the log10 probability under the smoothed unigram model.
    - ``score``, the log10 probability of the text's bytes plus an end marker under ``context_mixing``; their count,
      ``n_bytes``; and ``bits_per_byte``.

    Null text is treated as empty. Rows where ``held_out`` is null are used for training. Every row is counted and
    scored, including duplicates and rows with a null id, and identical texts get identical scores. With no training
    data, the baseline score is 0 and the mixer starts from a uniform prior. Empty input returns no rows. Extra columns
    are ignored.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(
        row_key(docs).alias("key"),
        coalesce(held_out, lit(False)).alias("held_out"),
        "text",
    )
    train_texts = texts.filter(~col("held_out"))
    vocabulary = materialize(_build_vocabulary(train_texts))
    vocab_size, n_train_tokens = vocabulary.agg(
        F.count("*"), zeroifnull(F.sum("uses"))
    ).first()
    code_lengths = materialize(compute_code_lengths(texts, contexts))

    def extract_unigrams(chunk: pa.RecordBatch) -> Features:
        tokens, offsets = _hash_tokens(chunk["text"])
        return Features(tokens, offsets, {"n_tokens": np.diff(offsets)})

    scored = lookup(
        sum_weights(texts, vocabulary, extract_unigrams, "n_tokens long"),
        code_lengths,
        "key",
    )
    oov_log_prob = math.log10(
        SMOOTHING / (n_train_tokens + SMOOTHING * (vocab_size + 1))
    )
    return scored.select(
        "key.doc_id",
        "held_out",
        "n_tokens",
        col("n_found").alias("n_known"),
        lit(n_train_tokens).cast("long").alias("train_tokens"),
        (col("total") + col("n_tokens") * oov_log_prob).alias("base_score"),
        (-math.log10(2) * col("bits")).alias("score"),
        "n_bytes",
        (col("bits") / col("n_bytes")).alias("bits_per_byte"),
    )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = hash_words(texts)
    return np.insert(words, offsets[1:], _END_TOKEN_HASH), offsets + np.arange(
        len(offsets)
    )


def _build_vocabulary(texts: DataFrame) -> DataFrame:
    """Return each token's count as ``uses`` and its log10 probability ratio to an unseen token as ``weight``."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches, 16 << 20):
            tokens = np.concatenate(
                [_hash_tokens(chunk["text"])[0] for chunk in iter_text_chunks([batch])]
            )
            yield pa.record_batch(
                list(np.unique(tokens.view(np.int64), return_counts=True)),
                ["feature", "uses"],
            )

    partial_counts = texts.select("text").mapInArrow(
        count_tokens, "feature long, uses long"
    )
    count = F.sum("uses")
    return partial_counts.groupBy("feature").agg(
        count.alias("uses"),
        quantize_weight(log10(count / SMOOTHING + 1)).alias("weight"),
    )
