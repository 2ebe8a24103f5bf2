from __future__ import annotations

import math
import random
from collections import defaultdict

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    lower_ascii,
    check_and_drop_passthrough_columns,
    table,
)
from tests.support import assert_same_rows
from tillworks.llm.line_dedup import drop_repeated_lines, keep_bitmaps

FOOTER = "This made-up footer has forty characters"


def brute_force_line_dedup(rows: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return lower_ascii(line.strip(" \t\n\x0b\x0c\r"))

    def should_keep(rank: float, line: str) -> bool:
        return (
            len(normalize(line)) < 40
            or len(docs_by_line[normalize(line)]) < 5
            or rank == max(docs_by_line[normalize(line)])
        )

    docs_by_line = defaultdict(set)
    ranks = [-math.inf if doc_id is None else doc_id for doc_id, _ in rows]
    for rank, (_, text) in zip(ranks, rows):
        for line in (text or "").split("\n"):
            docs_by_line[normalize(line)].add(rank)
    return [
        (
            doc_id,
            text
            and "\n".join(line for line in text.split("\n") if should_keep(rank, line)),
        )
        for rank, (doc_id, text) in zip(ranks, rows)
    ]


def test_bitmaps_encode_runs_of_retained_lines(spark):
    rows = [
        (1, f"{FOOTER}\na\nb\n {FOOTER.upper()}\r\n{FOOTER}\n"),
        *[(doc_id, FOOTER) for doc_id in (2, 3, 4, 5)],
    ]
    result = keep_bitmaps(table(spark, rows)).select(
        "key.doc_id", "n_dropped", "keep_runs.start", "keep_runs.length"
    )
    assert_same_rows(
        result, [(1, 3, [1, 5], [2, 1]), (2, 1, [], []), (3, 1, [], []), (4, 1, [], [])]
    )


def test_matches_brute_force_with_skewed_lines_and_edge_cases(cluster):
    rng = random.Random(1)
    line_pool = [
        "",
        FOOTER[1:],
        "é" * 39,
        "é" * 40,
        "É" * 40,
        f"\x0b{FOOTER}\t",
        f"\u00a0{FOOTER}",
        *[FOOTER] * 8,
    ]

    def sample_line() -> str:
        return (
            rng.choice(line_pool)
            if rng.random() < 0.6
            else f"{FOOTER} {rng.randrange(150)}"
        )

    rows = [
        (doc_id, "\n".join(sample_line() for _ in range(rng.randint(1, 6))))
        for doc_id in range(-200, 300)
    ]
    line_in_four_docs = f"{FOOTER}, in four documents of which one comes twice"
    rows += [
        *EDGE_CASE_TEXTS,
        (None, FOOTER),
        *[(doc_id, line_in_four_docs) for doc_id in (1, 2, 3, 4, 4)],
    ]
    rows += [(9999, f"{FOOTER}\n{FOOTER}")] * 2
    rows.append((5000, f"{FOOTER}\nshort\n" * 50_000 + "x" * 1_000_000))
    deduplicated_df = drop_repeated_lines(table(cluster, rows))
    assert_same_rows(
        check_and_drop_passthrough_columns(deduplicated_df),
        brute_force_line_dedup(rows),
    )


def test_empty_input(spark):
    assert (
        check_and_drop_passthrough_columns(drop_repeated_lines(table(spark, []))) == []
    )
