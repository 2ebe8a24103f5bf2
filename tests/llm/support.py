"""Small test corpora and assertion helpers. All texts are synthetic."""

from __future__ import annotations

import math
import random
import re
import string
from collections.abc import Hashable, Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, make_df
from tillworks.sources.scratch import materialize
from tillworks.sql_specs import load_sql_spec

TEXT_SCHEMA = "doc_id long, text string"
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Edge cases every text operator must handle: null ids, null or blank text, duplicate ids and duplicate rows.
EDGE_CASE_TEXTS = [
    (None, "a text without an id"),
    (None, None),
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "one id"),
    (9004, "for two texts"),
    (9005, "ÉCOLE École\u00a0école 東京 \U0001f9fa\x00"),
    (9006, "a repeated row"),
    (9006, "a repeated row"),
]
# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = """
    key row digest hash line lines position size kept component_id n_links n_shingles node root rank score verdict host
    path rule shard weight taken target copies n_rows language limit held_out spans values n_dropped the.dotted
""".split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def generate_zipf_text(
    rng: random.Random, n_words: int, prefix: str = "w", n_distinct: int = 400
) -> str:
    """Generate text with Zipf-like word frequencies, as in natural language."""
    ranks = rng.choices(
        range(n_distinct), [1 / (rank + 3) for rank in range(n_distinct)], k=n_words
    )
    return " ".join(f"{prefix}{rank}" for rank in ranks)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = TEXT_SCHEMA
) -> DataFrame:
    """Materialize the rows in three partitions and append ``CONFLICTING_COLUMNS`` as passthrough columns."""
    extra_columns = [lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return materialize(make_df(spark, rows, schema).repartition(3)).select(
        "*", *extra_columns
    )


def check_and_drop_passthrough_columns(df: DataFrame) -> list[tuple]:
    """Assert that ``CONFLICTING_COLUMNS`` passed through unchanged, and return the rows without those columns."""
    rows = [tuple(row) for row in df.collect()]
    n_extras = len(CONFLICTING_COLUMNS)
    assert df.columns[-n_extras:] == CONFLICTING_COLUMNS and all(
        list(row[-n_extras:]) == CONFLICTING_COLUMNS for row in rows
    )
    return [row[:-n_extras] for row in rows]


def min_component_ids(
    ids: list[int | None], edges: Iterable[tuple[Hashable, Hashable]]
) -> list[int | None]:
    """Return the minimum id in each row's connected component. Edges are pairs of row indices."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]


def assert_close(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float
) -> None:
    """Assert that the rows match in any order, allowing a relative tolerance on the last column."""
    for actual_row, expected_row in zip(
        sorted(map(tuple, actual), key=str), sorted(expected, key=str), strict=True
    ):
        assert actual_row[:-1] == expected_row[:-1]
        assert actual_row[-1] == expected_row[-1] or math.isclose(
            actual_row[-1], expected_row[-1], rel_tol=tolerance
        ), f"{actual_row} is not {expected_row}"


def assert_matches_spec(result: DataFrame, data_dir: Path, spec_name: str) -> None:
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings", "pages"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir / table_name}.parquet'"
            )
        expected = connection.sql(load_sql_spec(spec_name))
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())
