"""Detect credentials in text using regex patterns and the tokenizer compression ratio.

A BPE vocabulary trained on natural language and code encodes either at three or four characters per token, but needs
nearly one token per character for a random key.
"""

from __future__ import annotations

import base64
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import cached_property
from itertools import accumulate, groupby
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillworks.llm.arrays import iter_text_chunks
from tillworks.llm.shipping import ship_library

Span = tuple[str, int, int, int]

# Patterns for known secret formats, by kind. The secret is the last capture group, or the full match if there is none.
SECRET_PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
MIN_ASSIGNED_LENGTH = 6
RANDOM_KIND = "random"
SECRET_KINDS = (*SECRET_PATTERNS, RANDOM_KIND)

# Patterns for strings long enough to be a key, and for the non-secret formats among them: hex digests of common
# lengths, UUIDs and subresource integrity values.
MIN_KEY_LENGTH = 20
CANDIDATE_PATTERN = rf"[A-Za-z0-9+/_-]{{{MIN_KEY_LENGTH},}}={{0,2}}"
DIGEST_PATTERN = (
    r"(?i:(?:0x)?(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|(?:md5|sha1|sha256|sha384|sha512)-.+)"
)
# Identifiers and paths consist of words and numbers. Letters count as words if, after splitting on case changes, they
# average at least MIN_WORD_CHARS_PER_TOKEN characters per token; random letters average about 1.7.
WORD_PATTERN = r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])"
MIN_WORD_CHARS_PER_TOKEN = 2.5
# A segment of a path or prefixed key, including trailing separators. A digest is one segment even if it has hyphens.
SEPARATORS = "/_-"
SEGMENT_PATTERN = rf"(?:{DIGEST_PATTERN}|[^{SEPARATORS}]+)(?:[{SEPARATORS}]+|$)"

# Pre-tokenization pattern used by the byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging is quadratic in pre-token length, so long candidates are tokenized in chunks of this many characters.
_STRETCH = 512

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "value_start": pa.int64(),
        }
    )
)


def find_secrets(
    docs: DataFrame, ranks_file: str | Path, max_chars_per_token: float = 2.0
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` of all secrets in its full ``text``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``value_start`` where masking must
    begin; only assignment spans start earlier, at their keyword. Matches of ``SECRET_PATTERNS`` are leftmost and do not
    overlap within a kind. Any other long string is reported as "random" if it is neither a known digest nor an
    identifier and averages fewer than ``max_chars_per_token`` characters per token under ``ranks_file``, a tiktoken rank
    file. The entire string is also reported if a long substring delimited by ``SEPARATORS`` meets these conditions.

    - Spans are sorted by start, with ties in ``SECRET_KINDS`` order. Null or empty text has no spans.
    - Rows are scanned independently, without a shuffle, so null ids and duplicate rows are passed through.
    - Empty input returns no rows. Extra columns are ignored.
    """
    ship_library(docs.sparkSession)
    scanner = docs.sparkSession.sparkContext.broadcast(
        SecretScanner(Path(ranks_file).read_bytes(), max_chars_per_token)
    )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            spans = pa.array(scanner.value.scan(chunk["text"]), _SPANS_TYPE)
            yield pa.record_batch({"doc_id": chunk["doc_id"], "spans": spans})

    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long, value_start: long>>"
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        scan_batches, schema
    )


class SecretScanner:
    """Scans a batch of texts for the secret spans described in ``find_secrets``."""

    def __init__(self, ranks: bytes, max_chars_per_token: float):
        self._ranks = ranks
        self._max_chars_per_token = max_chars_per_token

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
        for kind, pattern in {
            **SECRET_PATTERNS,
            RANDOM_KIND: CANDIDATE_PATTERN,
        }.items():
            # Arrow's regex engine filters out most texts at a few nanoseconds per byte; only matching rows are decoded.
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, pattern)
            ).to_pylist():
                for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
                    value_group = match.lastindex or 0
                    if (
                        self.looks_random(match[0])
                        if kind == RANDOM_KIND
                        else len(match[value_group]) >= MIN_ASSIGNED_LENGTH
                    ):
                        spans_by_row[row].append(
                            (kind, *match.span(), match.start(value_group))
                        )
        return [
            _deduplicate_spans(spans) if len(spans) > 1 else spans
            for spans in spans_by_row
        ]

    def looks_random(self, candidate: str) -> bool:
        if re.fullmatch(DIGEST_PATTERN, candidate):
            return False
        # Surrounding words can mask a key in the average, so also check each segment and each run of non-word segments.
        segments = re.findall(SEGMENT_PATTERN, candidate)
        runs = [
            "".join(run)
            for is_plain, run in groupby(segments, self._is_plain)
            if not is_plain
        ]
        parts = {part.rstrip(SEPARATORS) for part in (*segments, *runs)}
        if not any(map(_is_digest, segments)):
            parts.add(candidate)
        return any(map(self._is_key, parts))

    def _is_key(self, part: str) -> bool:
        if len(part) < MIN_KEY_LENGTH or not re.search(WORD_PATTERN, part):
            return False
        return len(part) < self._max_chars_per_token * self._n_tokens(
            part
        ) and not self._is_plain(part)

    def _is_plain(self, part: str) -> bool:
        """Return whether the string is a digest or its letters tokenize like natural-language words."""
        words = re.findall(WORD_PATTERN, part)
        n_tokens = self._n_tokens("".join(f" {word.lower()}" for word in words))
        return _is_digest(part) or 0 < MIN_WORD_CHARS_PER_TOKEN * n_tokens <= sum(
            map(len, words)
        )

    def _n_tokens(self, text: str) -> int:
        chunks = (
            text[start : start + _STRETCH] for start in range(0, len(text), _STRETCH)
        )
        return sum(len(self._encoding.encode_ordinary(chunk)) for chunk in chunks)

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        entries = (line.split() for line in self._ranks.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        return tiktoken.Encoding(
            "secret-scan",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )


def _is_digest(piece: str) -> bool:
    return bool(re.fullmatch(DIGEST_PATTERN, piece.rstrip(SEPARATORS)))


def _deduplicate_spans(spans: list[Span]) -> list[Span]:
    """Drop "random" spans contained in a match of a known secret pattern, and sort the remaining spans."""
    known_ranges = sorted(
        (start, end) for kind, start, end, _ in spans if kind != RANDOM_KIND
    )
    starts = [start for start, _ in known_ranges]
    max_ends = [0, *accumulate((end for _, end in known_ranges), max)]
    deduplicated = [
        span
        for span in spans
        if span[0] != RANDOM_KIND or max_ends[bisect_right(starts, span[1])] < span[2]
    ]
    return sorted(deduplicated, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))
