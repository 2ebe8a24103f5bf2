"""Reference SQL that specifies each query's expected result, stored in each package's ``sql`` directory.

The statements use the DuckDB dialect and refer to the tables in the data directory by name. The library never
executes them; the tests compare each query's output against its SQL spec.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql_spec(name: str) -> str:
    """Load ``<package>/sql/<name>.sql`` and expand its placeholders."""
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    return expand_placeholders(path.read_text(encoding="utf-8"))


def expand_placeholders(statement: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named SQL spec, inlined as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql_spec(match[1])})", statement
    )


def has_sql_spec(name: str) -> bool:
    """Return whether the query has a SQL spec. Estimates, samples and models have no exact result to specify."""
    return any(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"))
