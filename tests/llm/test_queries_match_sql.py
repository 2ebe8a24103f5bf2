"""Check that corpus queries with a single correct result match their reference SQL on the sample tables."""

from __future__ import annotations

import pytest

from tests.llm.support import assert_matches_spec
from tillworks.llm import queries


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_vectors,
        queries.document_duplicates,
        queries.deduplicated_lines,
        queries.page_verdicts,
    ],
)
def test_query_matches_reference_sql(spark, sample_data, query):
    data_dir = sample_data / "sf0.01"
    assert_matches_spec(query(spark, str(data_dir)), data_dir, query.__name__)
