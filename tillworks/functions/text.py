"""Column expressions for matching, normalizing and comparing strings."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    collate,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sha2,
    translate,
    trim,
    when,
)

# Case- and accent-insensitive collation.
IGNORE_CASE_AND_ACCENTS = "UNICODE_CI_AI"

_DIGEST_LENGTH = 64


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, the end anchor does not match before a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def with_collation(name: str, collation: str | None) -> Column:
    """Apply a Spark collation to a string column, or keep exact comparison if none is given."""
    return collate(name, collation) if collation else col(name)


def empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def tidy(text: Column) -> Column:
    """Collapse consecutive spaces, tabs and line breaks into one space, then trim. Empty strings become null."""
    return empty_to_null(trim(regexp_replace(text, r"[ \t\r\n]+", " ")))


def normalize_text(text: Column) -> Column:
    """Trim and lowercase a string. Empty strings become null."""
    return empty_to_null(lower(trim(text)))


def strip_accents(text: Column) -> Column:
    """Replace accented Latin letters with their base letters."""
    letters = map(chr, (*range(0xC0, 0x250), *range(0x1E00, 0x1F00)))
    accent_map = {
        letter: base
        for letter in letters
        if (base := unicodedata.normalize("NFD", letter)[0]) != letter
    }
    return translate(
        regexp_replace(text, r"[\u0300-\u036f]", ""),
        "".join(accent_map),
        "".join(accent_map.values()),
    )


def words(text: Column) -> Column:
    """Tokenize a string into lowercase alphanumeric words."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def compact_text_key(text: Column) -> Column:
    """Build an equality key that is cheap to shuffle by hashing long strings with SHA-256 and keeping short ones as is."""
    return when(octet_length(text) < _DIGEST_LENGTH, text).otherwise(sha2(text, 256))
