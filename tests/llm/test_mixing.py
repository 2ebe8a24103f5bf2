from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    check_and_drop_passthrough_columns,
    table,
    split_words,
)
from tests.support import assert_same_rows, make_df
from tillworks.llm import mixing
from tillworks.llm.mixing import (
    MixSettings,
    cyclic_weights,
    mix_documents,
    plan_mix,
    allocate_sainte_lague,
)

SOURCED = "doc_id long, text string, source string"
WEIGHTS = "source string, weight double"


def expected_source_targets(word_counts: Counter, weights: dict) -> dict:
    """Allocate 1.5x the total word count by weight, cap each source at 2x its size, and redistribute the excess."""
    capped: dict = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (1.5 * word_counts.total() - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            source: 2 * word_counts[source]
            for source, weight in uncapped.items()
            if scale * weight > 2 * word_counts[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_sainte_lague_matches_sequential_allocation(spark):
    rng, parties, expected = random.Random(1), [], []
    for house in range(200):
        votes, house_size = rng.choices(
            [1, 1, 3, 5, 9, 40, 1000], k=rng.randint(1, 25)
        ), rng.choice([0, 1, 7, 300])
        seats = [0] * len(votes)
        for _ in range(house_size):
            seats[
                max(
                    range(len(votes)),
                    key=lambda party: Fraction(votes[party], 2 * seats[party] + 1),
                )
            ] += 1
        parties += [
            (house, party, n_votes, house_size) for party, n_votes in enumerate(votes)
        ]
        expected += [(house, party, n_seats) for party, n_seats in enumerate(seats)]
    result = allocate_sainte_lague(
        make_df(spark, parties, "house int, party int, votes long, house_size long"),
        "house",
        "party",
    )
    assert_same_rows(result.select("house", "party", "seats"), expected)


def test_sources_meet_targets_regardless_of_row_order(spark, cluster, monkeypatch):
    monkeypatch.setattr(mixing, "MIN_SHARD_DOCS", 50)
    rng = random.Random(2)
    source_frequencies = {"B": 1, "a": 30, "b": 8, "é": 10, "\U0001f9fa": 3, None: 6}
    sources = rng.choices(
        list(source_frequencies), list(source_frequencies.values()), k=1200
    )
    rows = [
        (doc_id, "w " * rng.choice([0, 3, 80, 900]), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(*row, "b") for row in EDGE_CASE_TEXTS] + [(7, "the same row", "a")] * 600
    rows += [(8, "w " * 200_000, "a"), (9, "", "c")]
    weights = dict(zip(["B", "a", "b", "c", "é", "\U0001f9fa", None], [3, 1, 2] * 3))
    word_counts = Counter()
    for _, text, source in rows:
        word_counts[source] += len(split_words(text))

    docs = table(cluster, rows, SOURCED)
    settings = MixSettings(volume=1.5)
    plan = plan_mix(docs, cyclic_weights(docs, [3, 1, 2]), settings).collect()
    expected_sizes = [
        (doc_id, len(split_words(text)), word_counts[source])
        for doc_id, text, source in rows
    ]
    assert_same_rows([row[:3] for row in plan], expected_sizes)
    assert all(0 <= row.taken <= 2 * row.size for row in plan)
    for source, target in expected_source_targets(word_counts, weights).items():
        source_rows = [row for row in plan if row.source == source]
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(target, rel=0.002)
        assert sum(
            row.taken % row.size > 0 for row in source_rows if row.size
        ) <= 2 * len({row.shard for row in source_rows})

    reversed_input_plan = plan_mix(
        table(spark, rows[::-1], SOURCED),
        make_df(spark, weights.items(), WEIGHTS),
        settings,
    )
    assert_same_rows(reversed_input_plan, map(tuple, plan))


def test_mix_upsamples_whole_rows_and_excludes_unweighted_sources(spark):
    sampled_twice = [(1, "a b", None), (1, "a b", None), (None, "c", None)]
    sampled_once = [(doc_id, "x y z", "big") for doc_id in range(2, 12)]
    excluded = [(20, "a", "unnamed"), (21, "a", "zero"), (22, None, "big")]
    weights_df = make_df(
        spark,
        [(None, 50.0), ("big", 0.5), ("big", 0.5), ("zero", 0.0), ("absent", 9.0)],
        WEIGHTS,
    )
    mixed_df = mix_documents(
        table(spark, sampled_twice + sampled_once + excluded, SOURCED),
        weights_df,
        MixSettings(volume=40 / 37),
    )
    assert_same_rows(
        check_and_drop_passthrough_columns(mixed_df), sampled_twice * 2 + sampled_once
    )


def test_empty_input(spark):
    docs = table(spark, [], SOURCED)
    assert plan_mix(docs, cyclic_weights(docs, [1])).collect() == []
