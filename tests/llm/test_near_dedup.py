from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    min_component_ids,
    check_and_drop_passthrough_columns,
    generate_zipf_text,
    table,
    split_words,
)
from tests.support import assert_same_rows, make_df
from tillworks.llm import star_links
from tillworks.llm.minhash import LshBanding
from tillworks.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from tillworks.llm.shipping import ship_library


def brute_force_near_dedup(rows: list[tuple], shingle_words: int) -> list[tuple]:
    ids = [row[0] for row in rows]
    words_per_doc = [split_words(row[1]) for row in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words + 1, bool(words)))
        }
        for words in words_per_doc
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if shingle_sets[a]
        and 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for doc_id, shingles, min_id in zip(
            ids, shingle_sets, min_component_ids(ids, edges)
        )
    ]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10 ** 6)}"
    return " ".join(words)


@pytest.mark.parametrize("size", [5, 40, 2000])
def test_signatures_estimate_jaccard_similarity_regardless_of_bin_sparsity(size):
    rng = np.random.default_rng(size)
    banding = LshBanding()
    estimates = []
    for _ in range(200):
        union = rng.integers(0, 2**64, size, np.uint64)
        signatures = np.array(
            [
                banding.signature(np.sort(subset))
                for subset in (union, union[: size * 4 // 5])
            ]
        )
        estimates.append(np.mean(signatures[0] == signatures[1]))
        assert np.equal(*banding.buckets(signatures)).any()
    assert (
        np.mean(estimates) == pytest.approx(0.8, abs=0.01) and np.std(estimates) < 0.05
    )


def test_matches_brute_force_with_edit_chains_and_skewed_groups(cluster, monkeypatch):
    monkeypatch.setattr(star_links, "MAX_BLOCK_SHINGLES", 3000)
    rng = random.Random(1)
    original = generate_zipf_text(rng, 200)
    edit_chain = [generate_zipf_text(rng, 200)]
    for _ in range(25):
        edit_chain.append(
            apply_random_edits(rng, edit_chain[-1], rng.choice([2, 9, 14]))
        )
    near_duplicates = [
        apply_random_edits(rng, original, rng.randint(1, 16)) for _ in range(80)
    ]
    texts = edit_chain + near_duplicates + [generate_zipf_text(rng, 50)] * 60
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    assert_same_rows(
        near_duplicate_groups(table(cluster, rows), shingle_words=2),
        brute_force_near_dedup(rows, 2),
    )


def test_links_similar_members_when_neither_matches_star_centre(spark, monkeypatch):
    monkeypatch.setattr(star_links, "MAX_BLOCK_SHINGLES", 3000)
    shared_shingles = list(range(150))
    shingles_by_node = {
        node: [*shared_shingles, *range(1000 * node, 1000 * node + 35)]
        for node in range(1, 300)
    }
    shingles_by_node |= {
        300: shingles_by_node[7][:-2],
        301: shingles_by_node[1][:-30],
        302: shingles_by_node[1][:-30][25:],
    }
    tile_row_counts = []
    original_tiles = star_links._tiles

    def spy_on_tiles(*args):
        tiles_df = original_tiles(*args)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(star_links, "_tiles", spy_on_tiles)
    ship_library(spark)
    edges_df = make_df(
        spark,
        [(1, node) for node in shingles_by_node if node != 1],
        "centre long, node long",
    )
    shingles_df = make_df(
        spark, shingles_by_node.items(), "node long, shingles array<long>"
    )
    roots_df = star_links.connect_stars(edges_df, shingles_df, Fraction(4, 5))
    shingle_sets = {node: set(shingles) for node, shingles in shingles_by_node.items()}
    similar_pairs = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    assert similar_pairs == [(1, 301), (7, 300), (301, 302)]
    assert_same_rows(roots_df, [(300, 7), (301, 1), (302, 1)])
    assert tile_row_counts[0] < 2 * len(shingles_by_node)


def test_edge_case_rows(spark):
    long_text = generate_zipf_text(random.Random(3), 200_000, n_distinct=5000)
    rows = [
        *EDGE_CASE_TEXTS,
        (1, "a b c d e f g h"),
        (2, "A\tb c\n d e f g h i"),
        (3, "z a b c d e f g"),
        (4, "ONE  ID"),
        (5, "A text without an ID"),
        (6, long_text),
        (7, f"{long_text} and an ending"),
        (8, long_text[: len(long_text) // 2]),
    ]
    docs = table(spark, rows)
    expected = brute_force_near_dedup(rows, 5)
    assert [row[2] for row in expected[-8:]] == [1, 1, 3, 4, 5, 6, 6, 8]
    assert_same_rows(near_duplicate_groups(docs), expected)

    tied_rows = [
        (None, "no id at all"),
        (None, "NO ID AT ALL"),
        (20, "the same id"),
        (20, "THE SAME ID"),
    ]
    deduplicated_rows = check_and_drop_passthrough_columns(
        drop_near_duplicates(table(spark, rows + tied_rows))
    )
    assert_same_rows(
        [
            (doc_id,)
            for doc_id, text in deduplicated_rows
            if (doc_id, text) in tied_rows
        ],
        [(None,), (20,)],
    )
    expected_retained = {
        row for row, expected_row in zip(rows, expected) if expected_row[3]
    }
    assert_same_rows(
        [row for row in deduplicated_rows if row not in tied_rows], expected_retained
    )


def test_empty_input(spark):
    assert near_duplicate_groups(table(spark, [])).collect() == []
