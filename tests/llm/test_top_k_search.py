from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tests.llm.support import table
from tests.support import assert_same_rows
from tillworks.llm import top_k_search
from tillworks.llm.bit_slices import BitSlicedIndex
from tillworks.llm.top_k_search import top_k_by_inner_product

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (
                -sum(
                    math.floor(256 * x) * math.floor(256 * y)
                    for x, y in zip(query, vector)
                ),
                vec_id,
            )
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


@pytest.mark.parametrize(
    "n_rows, width, reach",
    [(1, 1, 1), (64, 3, 1), (65, 2, 2), (300, 40, 200), (130, 5, 1 << 29)],
)
def test_bit_sliced_top_k_matches_full_sort(n_rows, width, reach):
    rng = np.random.default_rng(n_rows)
    vectors, queries = (
        rng.integers(-reach, reach + 1, (count, width)) for count in (n_rows, 9)
    )
    queries[0], queries[1] = 0, reach // 2 * 2
    eligible = rng.random((9, n_rows)) < 0.8
    for batch in (slice(0, 1), slice(1, 2), slice(None)):
        scores = queries[batch] @ vectors.T
        expected = [
            (query, row, scores[query, row])
            for query, mask in enumerate(eligible[batch])
            for row in sorted(
                np.flatnonzero(mask), key=lambda row: -scores[query, row]
            )[:4]
        ]
        assert sorted(
            zip(*BitSlicedIndex.of(vectors).top_k(queries[batch], eligible[batch], 4))
        ) == sorted(expected)


def test_matches_brute_force_with_ties_across_blocks(cluster, monkeypatch):
    monkeypatch.setattr(top_k_search, "MAX_BLOCK_VALUES", 500)
    monkeypatch.setattr(top_k_search, "QUERY_BLOCK_VALUES", 60)
    rng = random.Random(1)
    rows = [
        (vec_id, [0.01 if vec_id % 3 else rng.uniform(-0.02, 0.02) for _ in range(4)])
        for vec_id in range(-50, 550)
    ]
    result = top_k_by_inner_product(
        table(cluster, rows, VECTOR_SCHEMA), table(cluster, rows[::20], VECTOR_SCHEMA)
    )
    assert_same_rows(result, brute_force_top_k(rows, rows[::20], 5))


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [0.5, -0.001]),
        (2, [-3000.0]),
        (3, []),
        (4, [0.0, 0.0, 9.0]),
        (5, [1.0, 1.0]),
        (5, [1.0, 1.0]),
    ]
    invalid_rows = [
        (None, [1.0]),
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (10, [1e300]),
    ]
    vectors_df = table(spark, valid_rows + invalid_rows, VECTOR_SCHEMA)
    assert_same_rows(
        top_k_by_inner_product(vectors_df, vectors_df, k=10),
        brute_force_top_k(valid_rows, valid_rows, 10),
    )


def test_empty_tables(spark):
    vectors_df = table(spark, [(1, [1.0])], VECTOR_SCHEMA)
    empty_df = table(spark, [], VECTOR_SCHEMA)
    assert (
        top_k_by_inner_product(vectors_df, empty_df).collect()
        == top_k_by_inner_product(empty_df, vectors_df).collect()
        == []
    )
