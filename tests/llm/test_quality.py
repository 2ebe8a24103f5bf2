from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.sql.functions import avg, col, xxhash64

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_close,
    check_and_drop_passthrough_columns,
    generate_zipf_text,
    table,
    split_words,
)
from tests.support import assert_same_rows
from tillworks.llm import feature_sums, kneser_ney, queries
from tillworks.llm.documents import row_key
from tillworks.llm.quality import QualitySettings, drop_low_quality, score_quality
from tillworks.llm.recipe import read_corpus_table

TEXT_WITH_LANGUAGE_SCHEMA = "doc_id long, text string, lang string"


class ReferenceKneserNeyModel:
    """Interpolated modified Kneser-Ney trigram model, implemented with the recursive formula."""

    def __init__(self, texts: list[str]):
        counts = {3: Counter(ngram for text in texts for ngram in self.grams(text))}
        for n in (2, 1):
            counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])
        self.vocabulary = [word for (word,) in counts[1]]
        self.followers = defaultdict(dict)
        for ngram_counts in counts.values():
            count_of_counts = Counter(ngram_counts.values())
            base_discount = count_of_counts[1] / (
                count_of_counts[1] + 2 * count_of_counts[2]
            )
            estimates = {
                count: count
                - (count + 1)
                * base_discount
                * count_of_counts[count + 1]
                / count_of_counts[count]
                for count in (1, 2, 3)
            }
            discounts = [
                value if 0 < value < count else count / 2
                for count, value in estimates.items()
            ]
            for ngram, count in ngram_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = (
                    count,
                    discounts[min(count, 3) - 1],
                )
        self.totals = {
            context: list(map(sum, zip(*successors.values())))
            for context, successors in self.followers.items()
        }

    @staticmethod
    def grams(text: str | None) -> list[tuple]:
        words = [
            (word, repeat_index)
            for word, run in groupby(split_words(text))
            for repeat_index, _ in enumerate(run)
        ]
        tokens = ["start", "start", *words, "end"]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def probability(self, ngram: tuple) -> float:
        lower_order_prob = (
            self.probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(self.vocabulary) + 1)
        )
        if ngram[:-1] not in self.totals:
            return lower_order_prob
        (total_count, total_discount), (count, discount) = self.totals[
            ngram[:-1]
        ], self.followers[ngram[:-1]].get(ngram[-1], (0, 0))
        return (count - discount + total_discount * lower_order_prob) / total_count


def test_sharded_log_probabilities_match_reference_model(cluster, monkeypatch):
    monkeypatch.setattr(feature_sums, "MAX_FREQUENT", 50)
    rng = random.Random(1)
    training_texts = {
        lang_id: [generate_zipf_text(rng, rng.randint(0, 150)) for _ in range(150)]
        for lang_id in (11, -12)
    }
    reference_models = {
        lang_id: ReferenceKneserNeyModel(texts)
        for lang_id, texts in training_texts.items()
    }
    context = (("w0", 0), ("w1", 0))
    vocabulary = [*reference_models[11].vocabulary, "unknown"]
    assert sum(
        reference_models[11].probability((*context, word)) for word in vocabulary
    ) == pytest.approx(1)

    eval_rows = [
        *EDGE_CASE_TEXTS,
        (1, "W1"),
        (2, "w0 w0 w0 new w0"),
        *[(3, generate_zipf_text(rng, 300))] * 3,
        (4, training_texts[11][0]),
    ]
    rows = [(*row, 11) for row in eval_rows] + [
        (5, generate_zipf_text(rng, 50_000), -12),
        (6, "w0", 13),
    ]
    docs_df = table(cluster, rows, "doc_id long, text string, tongue long")
    training_df = table(
        cluster,
        [
            (text, lang_id)
            for lang_id in training_texts
            for text in training_texts[lang_id]
        ],
        "text string, tongue long",
    )
    language_col = xxhash64("tongue").alias("language")
    model = kneser_ney.train(training_df.select(language_col, "text"))
    scored_df = kneser_ney.log_probabilities(
        docs_df.select(row_key(docs_df).alias("key"), language_col, "text"), model
    )

    def compute_expected_row(
        doc_id: int | None, text: str | None, lang_id: int
    ) -> tuple:
        ngrams = ReferenceKneserNeyModel.grams(text)
        reference = reference_models.get(lang_id)
        return (
            doc_id,
            len(ngrams),
            reference
            and sum(math.log10(reference.probability(ngram)) for ngram in ngrams),
        )

    actual = scored_df.select("key.doc_id", "n_tokens", "log10_probability").collect()
    assert_close(actual, [compute_expected_row(*row) for row in rows], 1e-7)


def test_quality_filter_agrees_with_sample_labels(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    labeled_df = queries.document_quality(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        labeled_df.where("NOT trained_on")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.05


def test_applies_per_language_thresholds_and_handles_edge_cases(spark):
    rng = random.Random(2)
    vocab_params = {"plain": ("p", 30), None: ("n", 300)}
    clean_rows = [
        (2 * n + lang_index, generate_zipf_text(rng, 400, *vocab_params[lang]), lang)
        for n in range(60)
        for lang_index, lang in enumerate(vocab_params)
    ]
    good_rows = [
        *clean_rows,
        clean_rows[-1],
        (None, generate_zipf_text(rng, 400, "p", 30), "plain"),
        (500, "no model for this", "other"),
    ]
    # Synthetic low-quality rows: a repeated word, text in the wrong language, and texts without words.
    bad_rows = [(501, "p1 " * 200, "plain"), (502, clean_rows[1][1], "plain")]
    bad_rows += [(0, None, "plain"), (None, " ", None), (503, "", "other")]
    bad_rows += [bad_rows[0]] * 70
    docs_df = table(spark, good_rows + bad_rows, TEXT_WITH_LANGUAGE_SCHEMA)
    trusted_df = table(spark, [(None,), *zip(range(80)), (1,)], "doc_id long")
    settings = QualitySettings(order=2, max_training_docs=25)
    assert_same_rows(
        check_and_drop_passthrough_columns(
            drop_low_quality(docs_df, trusted_df, settings)
        ),
        good_rows,
    )

    median_settings = QualitySettings(
        order=1, max_training_docs=25, quantile=0.5, tolerance=1, token_spread=0
    )
    scores_df = score_quality(docs_df, trusted_df, median_settings)
    null_lang_scores = (
        scores_df.where("lang IS NULL AND n_tokens > 1").distinct().toPandas()
    )
    counts_by_split = null_lang_scores.groupby("trained_on").kept.agg(["size", "sum"])
    assert counts_by_split.loc[True, "size"] == 25 and counts_by_split.loc[
        False, "sum"
    ] == pytest.approx(18, abs=1)


def test_empty_tables(spark):
    empty_trusted_df = table(spark, [], "doc_id long")
    assert (
        score_quality(
            table(spark, [], TEXT_WITH_LANGUAGE_SCHEMA),
            empty_trusted_df,
            QualitySettings(order=1),
        ).collect()
        == []
    )
