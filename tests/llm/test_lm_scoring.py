from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_close,
    lower_ascii,
    generate_zipf_text,
    table,
    split_words,
)
from tillworks.llm import context_counts as cc
from tillworks.llm import context_mixing as cm
from tillworks.llm import feature_sums, queries
from tillworks.llm.context_counts import END, HISTORY, PRIOR_COUNT
from tillworks.llm.lm_scoring import score_documents

SMALL_CONTEXT_SETTINGS = cm.ContextSettings(orders=(1, 3))


def get_bit_contexts(
    text: str | None, contexts: cm.ContextSettings = SMALL_CONTEXT_SETTINGS
) -> list[list[tuple[list[tuple], int]]]:
    """Return a (context key per predictor, bit value) pair for each bit of the text, grouped by byte."""
    data = HISTORY + lower_ascii(text).encode() + END
    return [
        [
            (
                [
                    (data[i - order : i], f"{byte:08b}"[:bit_index])
                    for order in contexts.orders
                ],
                (byte >> (7 - bit_index)) & 1,
            )
            for bit_index in range(8)
        ]
        for i, byte in enumerate(data[len(HISTORY) :], len(HISTORY))
    ]


def reference_log_probability(
    text: str | None,
    counts: Counter,
    contexts: cm.ContextSettings = SMALL_CONTEXT_SETTINGS,
) -> float:
    """Compute the log10 probability of a text with a naive loop over its bits."""
    bit_contexts = get_bit_contexts(text, contexts)
    log_prob = 0.0
    n_inputs = len(contexts.orders)
    weights = np.full((8, n_inputs), 1 / n_inputs)
    corrections = defaultdict(float)
    for start in range(0, len(bit_contexts), cm.SEGMENT_LENGTH):
        next_weights = weights.copy()
        next_corrections = corrections.copy()
        for byte in bit_contexts[start : start + cm.SEGMENT_LENGTH]:
            for bit_index, (context_keys, bit) in enumerate(byte):
                odds = [
                    (counts[key, 1] + PRIOR_COUNT) / (counts[key, 0] + PRIOR_COUNT)
                    for key in context_keys
                ]
                inputs = (
                    np.rint(np.log(odds) / cm.LOG_ODDS_UNIT).clip(-127, 127)
                    * cm.LOG_ODDS_UNIT
                )
                logit = weights[bit_index] @ inputs
                bucket = bit_index, min(
                    max(math.floor(logit), -cm.MAP_STEPS // 2), cm.MAP_STEPS // 2 - 1
                )
                probability = 1 / (1 + math.exp(-logit - corrections[bucket]))
                log_prob += math.log10(probability if bit else 1 - probability)
                next_weights[bit_index] += (
                    cm.MIXER_LEARNING_RATE * (bit - probability) * inputs
                )
                next_corrections[bucket] += cm.MAP_LEARNING_RATE * (bit - probability)
        weights = next_weights
        corrections = next_corrections
    return log_prob


def expected_unigram_scores(rows: list[tuple], held_out: list[bool]) -> list[tuple]:
    tokens = [[*split_words(text), None] for _, text in rows]
    counts = Counter(
        token
        for doc_tokens, is_held_out in zip(tokens, held_out)
        if not is_held_out
        for token in doc_tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    return [
        (
            doc_id,
            is_held_out,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            counts.total(),
            sum(
                math.log10((counts[token] + 0.5) / smoothed_total)
                for token in doc_tokens
            ),
        )
        for (doc_id, _), doc_tokens, is_held_out in zip(rows, tokens, held_out)
    ]


def make_text_block(texts: list[str | None]) -> pa.Table:
    return pa.table(
        {
            "block": np.zeros(len(texts), np.int32),
            "text": texts,
            "copies": np.arange(len(texts)) % 3,
        }
    )


def distinct_ngrams(texts: list[str | None], order: int) -> list[int]:
    encoded_texts = [HISTORY + lower_ascii(text).encode() + END for text in texts]
    ngrams = {
        data[i - order : i + 1]
        for data in encoded_texts
        for i in range(len(HISTORY), len(data))
    }
    return sorted(int.from_bytes(ngram, "little") for ngram in ngrams)


def test_both_scores_match_reference_trained_without_held_out_texts(
    cluster, monkeypatch
):
    monkeypatch.setattr(feature_sums, "MAX_FREQUENT", 10)
    rng = random.Random(1)
    rows = [
        *EDGE_CASE_TEXTS,
        *[
            (doc_id, generate_zipf_text(rng, rng.choice([1, 5, 40, 120])))
            for doc_id in range(60)
        ],
    ]
    held_out = [doc_id is not None and doc_id % 4 == 1 for doc_id, _ in rows]
    result = score_documents(
        table(cluster, rows), col("doc_id") % 4 == 1, SMALL_CONTEXT_SETTINGS
    ).collect()
    assert_close(
        [row[:6] for row in result], expected_unigram_scores(rows, held_out), 1e-8
    )

    train_texts = [
        text for (_, text), is_held_out in zip(rows, held_out) if not is_held_out
    ]
    observations = [
        observation
        for text in train_texts
        for byte in get_bit_contexts(text)
        for observation in byte
    ]
    counts = Counter(
        (key, bit) for context_keys, bit in observations for key in context_keys
    )
    expected = [
        (
            doc_id,
            len((text or "").encode()) + 1,
            reference_log_probability(text, counts),
        )
        for doc_id, text in rows
    ]
    assert_close(
        [(row.doc_id, row.n_bytes, row.score) for row in result], expected, 1e-3
    )


@pytest.mark.parametrize(
    "contexts", [cm.ContextSettings(), cm.ContextSettings(orders=(7, 2))]
)
def test_counts_are_aggregated_across_blocks(cluster, monkeypatch, contexts):
    monkeypatch.setattr(cm, "BLOCK_BYTES", 1000)
    rng = random.Random(2)
    rows = [
        *EDGE_CASE_TEXTS,
        *[(doc_id, generate_zipf_text(rng, 40)) for doc_id in range(30)],
    ]
    result = score_documents(
        table(cluster, rows), col("doc_id") < 10, contexts
    ).collect()
    train_texts = [text for doc_id, text in rows if doc_id is None or doc_id >= 10]
    observations = [
        observation
        for text in train_texts
        for byte in get_bit_contexts(text, contexts)
        for observation in byte
    ]
    counts = Counter(
        (key, bit) for context_keys, bit in observations for key in context_keys
    )
    expected = [
        (doc_id, reference_log_probability(text, counts, contexts))
        for doc_id, text in rows
    ]
    assert_close([(row.doc_id, row.score) for row in result], expected, 1e-3)


def test_score_is_unaffected_by_many_unrelated_contexts(spark):
    rng = random.Random(3)
    probe = "".join(rng.choices("abcdefghijklm", k=300))
    # The synthetic noise has no characters in common with the probe, so only its first byte shares a context with it.
    noise = "".join(rng.choices("nopqrstuvwxyz0123456789", k=1_000_000))
    result = score_documents(table(spark, [(1, probe), (2, noise)]), lit(False))
    observations = [
        observation
        for text in (probe, noise[0])
        for byte in get_bit_contexts(text, cm.ContextSettings())
        for observation in byte
    ]
    counts = Counter(
        (key, bit) for context_keys, bit in observations for key in context_keys
    )
    assert result.filter("doc_id = 1").first().score == pytest.approx(
        reference_log_probability(probe, counts, cm.ContextSettings()), abs=1e-3
    )


def test_block_is_counted_once_although_ngrams_are_listed_twice():
    texts = [text for _, text in EDGE_CASE_TEXTS]
    with patch.object(cc, "_tally", wraps=cc._tally) as tally_spy:
        requests = cc.build_odds_requests(
            make_text_block(texts), SMALL_CONTEXT_SETTINGS.orders, 3
        )
        responses = [
            cc.build_odds_responses(requests.slice(i, 1), SMALL_CONTEXT_SETTINGS.orders)
            for i in range(len(requests))
        ]
        ngrams, _ = cc.assemble_block_odds(
            make_text_block(texts),
            pa.concat_tables(responses),
            SMALL_CONTEXT_SETTINGS.orders,
            3,
        )
    assert ngrams.tolist() == distinct_ngrams(texts, 3)
    assert tally_spy.call_count == 1


@pytest.mark.parametrize("order", [1, 6, 7])
@pytest.mark.parametrize("n_slots", [2, 1 << 20])
def test_finds_all_distinct_ngrams_regardless_of_cache_size(
    monkeypatch, order, n_slots
):
    monkeypatch.setattr(cc, "_RECENT_SLOTS", n_slots)
    # These synthetic control characters produce the n-grams encoded as 1 and 0.
    texts = [
        "\x01" + "\x00" * 9,
        None,
        "",
        generate_zipf_text(random.Random(4), 30_000),
    ]
    assert cc._distinct_ngrams(
        make_text_block(texts), order
    ).tolist() == distinct_ngrams(texts, order)


def test_most_duplicate_ngrams_are_dropped_before_sorting():
    text = generate_zipf_text(random.Random(5), 500) * 500
    assert (
        sum(
            map(len, cc._iter_partially_deduplicated_ngrams(make_text_block([text]), 6))
        )
        < len(text) / 10
    )


def test_mixer_adapts_within_long_text_without_training(spark):
    docs = table(spark, [(1, "z"), (2, "z" * 500_000)])
    short_doc, long_doc = (
        score_documents(docs, lit(True), SMALL_CONTEXT_SETTINGS)
        .orderBy("doc_id")
        .collect()
    )
    assert (short_doc.bits_per_byte, short_doc.base_score, short_doc.train_tokens) == (
        pytest.approx(8),
        0,
        0,
    )
    assert long_doc.n_bytes == 500_001 and long_doc.bits_per_byte < 0.1


def test_model_compresses_held_out_sample_texts_better_than_deflate(spark, sample_data):
    docs = pq.read_table(sample_data / "sf0.01" / "documents.parquet").to_pylist()
    rows = [(doc["doc_id"], doc["text"]) for doc in docs]
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in rows]
    result = queries.document_likelihoods(spark, str(sample_data / "sf0.01")).collect()
    assert_close(
        [row[:6] for row in result], expected_unigram_scores(rows, held_out), 1e-8
    )
    held_out_bytes = lower_ascii(
        "".join(text for (_, text), is_held_out in zip(rows, held_out) if is_held_out)
    ).encode()
    assert sum(
        row.bits_per_byte * row.n_bytes for row in result if row.held_out
    ) < 8 * len(zlib.compress(held_out_bytes, 9))


def test_empty_input(spark):
    assert (
        score_documents(table(spark, []), lit(False), SMALL_CONTEXT_SETTINGS).collect()
        == []
    )
