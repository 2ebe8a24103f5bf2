"""Tests for URL filtering. All URLs are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from tests.llm.support import lower_ascii, check_and_drop_passthrough_columns, table
from tests.support import assert_same_rows, make_df
from tillworks.llm import digest_array, url_filter
from tillworks.llm.url_filter import drop_blocked, judge_urls

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def brute_force_url_filter(
    url: str | None, rules: list[tuple], blocklist: list[tuple]
) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, rest = host_and_path.partition("/")
    host, path = lower_ascii(host), slash + rest

    def find_longest_match(entries: list[tuple]) -> tuple:
        matches = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for domain, prefix, verdict in entries
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return max(matches)[2:] if matches else (None, None)

    (rule, verdict), (blocklist_match, _) = find_longest_match(
        rules
    ), find_longest_match(blocklist)
    return (
        host,
        path,
        rule,
        verdict or ("block" if blocklist_match else "allow"),
        blocklist_match,
    )


def test_multipart_digest_array_resolves_collisions_by_key(spark):
    entries_df = make_df(
        spark,
        [(f"kéy{number}", str(number)) for number in range(500)],
        "key string, value string",
    )
    array = digest_array.DigestArray.build(
        entries_df, 3 * digest_array.PART_BYTES, mask=15
    )
    assert len(array.parts) > 1
    assert array.get([f"kéy{number}" for number in range(600)]).tolist() == [
        *map(str, range(500)),
        *[None] * 100,
    ]


@pytest.mark.parametrize("mapped_bytes", [url_filter.MAX_MAPPED_BYTES, 0])
def test_mapped_and_join_lookups_match_brute_force(spark, monkeypatch, mapped_bytes):
    monkeypatch.setattr(url_filter, "MAX_MAPPED_BYTES", mapped_bytes)
    rng = random.Random(1)

    def generate_host(labels: list[str], max_labels: int) -> str:
        return ".".join(rng.choices(labels, k=rng.randint(1, max_labels)))

    def generate_path(alphabet: str) -> str:
        return ("/" + "".join(rng.choices(alphabet, k=4)))[: rng.randint(0, 5)]

    rules = [
        (
            f"{generate_host(['a', 'ab', 'é'], 2)}.b",
            generate_path("xé/"),
            rng.choice(["allow", "block"]),
        )
        for _ in range(60)
    ]
    blocklist = [
        (generate_host(["a", "b"], 3), generate_path("xy"), "block") for _ in range(8)
    ]
    urls = [
        f"http://{generate_host(['a', 'A', 'b', 'b', 'ab', 'é', 'É', ''], 5)}{generate_path('xxyé/?#')}"
        for _ in range(3000)
    ]
    urls += [None, "", "a.b/x", "://", "x?y=http://a.b/x://c", "ftp://a.b\n/x"]
    urls.append(f"s://{'a.' * 200_000}b/{'x' * 400_000}")
    pages = [*enumerate(urls), *[(None, urls[0])] * 1500]
    invalid_rules = [(None, "/", "block"), ("b", "/", None), ("", "", "block")]
    rules_df = make_df(spark, [*rules, *invalid_rules, ("B.B", None, "allow")], RULES)
    result = judge_urls(
        table(spark, pages, PAGES), rules_df, make_df(spark, blocklist, RULES)
    )
    rules.append(("b.b", "", "allow"))
    assert_same_rows(
        result,
        [
            (page_id, *brute_force_url_filter(url, rules, blocklist))
            for page_id, url in pages
        ],
    )


def test_filtering_preserves_columns_and_handles_empty_tables(spark):
    pages = [
        (1, "http://ads.example.com/"),
        (2, "http://roads.example.com/"),
        (3, None),
    ]
    rules_df = make_df(spark, [("ads.example.com", "", "block")], RULES)
    empty_rules_df = make_df(spark, [], RULES)
    assert_same_rows(
        check_and_drop_passthrough_columns(
            drop_blocked(table(spark, pages, PAGES), empty_rules_df, rules_df)
        ),
        pages[1:],
    )
    assert judge_urls(table(spark, [], PAGES), rules_df).collect() == []
