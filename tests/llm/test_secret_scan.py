"""Tests for secret scanning. All credentials are fake and grant no access."""

from __future__ import annotations

import hashlib
import random
import re
import string
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, table
from tests.support import assert_same_rows
from tillworks.llm import queries
from tillworks.llm.recipe import SCAN_VOCABULARY
from tillworks.llm.secret_scan import SecretScanner, find_secrets
from tillworks.llm.vocabularies import resolve_vocabulary_path

FAKE_SECRET = "q7Zx2Lk9Vb4Nw8Rt1Yp6Hs3D"
FAKE_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
ALPHANUMERIC = string.ascii_letters + string.digits


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner(resolve_vocabulary_path(SCAN_VOCABULARY).read_bytes(), 2.0)


def shaped_secrets(text: str) -> list[tuple[str, int, int]]:
    """Find all matches of the unbounded regex patterns, then filter them by minimum length."""
    assignment_pattern = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_detection_matches_reference_regex_on_random_texts(scanner):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_key",
        "to\u212aen",
        "AKIA",
        "A1B2C3D4",
        "abc",
        "0123456789ab",
        *'=: "\n\U0001f9fa',
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(3000)]
    actual = [
        [span[:3] for span in spans if span[0] != "random"]
        for spans in scanner.scan(pa.array(texts))
    ]
    assert actual == list(map(shaped_secrets, texts))
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_flags_random_keys_but_not_digests_or_identifiers(scanner):
    rng = random.Random(2)
    keys = [
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 64))
        )
        for _ in range(500)
    ]
    assert sum(map(scanner.looks_random, keys)) > 0.97 * len(keys)
    non_secrets = [
        hashlib.sha256(b"a").hexdigest().upper(),
        str(uuid.UUID(int=rng.getrandbits(128))),
        f"sha384-{FAKE_SECRET}{FAKE_SECRET}",
        "AbstractSingletonProxyFactoryBean",
        "MAX_RETRY_COUNT_PER_HOST_2",
        "org/wiki/List_of_lists_of_lists",
        "getXAtIndexOfAToBeOrIs",
        "1-2-3-4-5-6-7-8-9-0-1-2",
        "-" * 80,
        "ththerontionwhhaheedtish",
    ]
    assert not any(map(scanner.looks_random, non_secrets))


@pytest.mark.parametrize(
    ("form", "alphabet", "length"),
    [
        ("{key}", string.ascii_uppercase + "234567", 32),
        ("{key}", string.ascii_lowercase + string.digits, 32),
        ("{key}", string.ascii_uppercase, 32),
        ("xoxb-{number:012}-{number:013}-{key}", ALPHANUMERIC, 24),
        ("https://example.com/services/webhooks/incoming/{key}", ALPHANUMERIC, 24),
        (
            "https://example.com/services/webhooks/incoming/{key}/messages",
            ALPHANUMERIC + "+/",
            32,
        ),
        (
            "production_deployment_credential_{key}",
            string.ascii_lowercase + string.digits,
            24,
        ),
    ],
)
def test_detects_keys_across_alphabets_and_embedded_in_text(
    scanner, form, alphabet, length
):
    rng = random.Random(3)
    # These are fake keys generated for the test.
    keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(500)]
    texts = [form.format(key=key, number=rng.randrange(10**12)) for key in keys]
    scan_results = zip(keys, texts, scanner.scan(pa.array(texts)))
    detected = [
        any(key in text[start:end] for _, _, end, start in spans)
        for key, text, spans in scan_results
    ]
    assert sum(detected) > 0.97 * len(keys)


def test_does_not_flag_paths_of_words_numbers_and_digests(scanner):
    non_secrets = [
        "com/services/webhooks/incoming/messages",
        "report_2024_01_15_part_3_of_7",
        "orders/123456789012345678901234",
        f"org/project/commit/{hashlib.sha1(b'a').hexdigest()}",
        f"files/{uuid.uuid5(uuid.NAMESPACE_DNS, 'a')}/preview",
    ]
    assert not any(map(scanner.looks_random, non_secrets))


def test_handles_edge_case_rows(spark):
    filler = "é " * 1_000_000
    cases = {
        f"{filler}{FAKE_SECRET}": [
            ("random", len(filler), len(filler) + 24, len(filler))
        ],
        f'Token = "{FAKE_SECRET}" passwd=short': [("assign", 0, 33, 9)],
        f"\U0001f9fa {FAKE_ACCESS_KEY} {FAKE_ACCESS_KEY[:-1]}": [("access", 2, 22, 2)],
        "secret:" + "0f" * 12: [("assign", 0, 31, 7), ("hex", 7, 31, 7)],
        FAKE_SECRET * 20_000: [("random", 0, 480_000, 0)],
    }
    result = find_secrets(
        table(spark, [*EDGE_CASE_TEXTS, *enumerate(cases)]),
        resolve_vocabulary_path(SCAN_VOCABULARY),
    )
    actual = [(row.doc_id, list(map(tuple, row.spans))) for row in result.collect()]
    assert_same_rows(
        actual,
        [*[(doc_id, []) for doc_id, _ in EDGE_CASE_TEXTS], *enumerate(cases.values())],
    )
    assert (
        find_secrets(
            table(spark, []), resolve_vocabulary_path(SCAN_VOCABULARY)
        ).collect()
        == []
    )


def test_sample_data_secrets_match_reference_regex(spark, sample_data):
    expected = []
    for doc in pq.read_table(sample_data / "sf0.01" / "documents.parquet").to_pylist():
        spans = shaped_secrets(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_same_rows(
        queries.document_secrets(spark, str(sample_data / "sf0.01")), expected
    )
