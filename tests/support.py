"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.session import build_session
from tillworks.sources.tables import SCHEMAS

_DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


class Stop(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping(
    owner: object, name: str, when: Callable[..., bool] = lambda *args: True
) -> Iterator[None]:
    """Temporarily patch the named function to raise ``Stop`` if its positional arguments satisfy ``when``."""
    original = getattr(owner, name)

    def wrapper(*args, **kwargs):
        if when(*args):
            raise Stop
        return original(*args, **kwargs)

    with patch.object(owner, name, wrapper):
        yield


def start_session(warehouse_dir: Path) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(warehouse_dir),
        "spark.driver.memory": "4g",
    }
    spark = build_session("tillworks-tests", "local[*]", spark_conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def make_arrow_table(
    rows: Iterable[Sequence | Mapping], schema: StructType
) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_parquet_file(
    path: Path, rows: Iterable[Sequence | Mapping], schema: StructType
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def write_data_folder(data_dir: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write one Parquet file per table and return the directory path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet_file(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def get_plan_metrics(df: DataFrame, operator: str, metric: str) -> list[int]:
    """Return ``metric`` for each matching operator in the executed plan. ``df`` must already have been collected."""
    values = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == operator:
            values.append(node.metrics().apply(metric).value())
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            nodes.extend(
                node.children().apply(index) for index in range(node.children().size())
            )
    return values


def run_sql(
    data_dir: str | Path, statement: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a SQL statement over ``data_dir`` in DuckDB and return the schema (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(statement)
        types = [
            _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    ordered: bool = False,
) -> None:
    """Assert that the rows are equal as multisets, or as lists if ``ordered``. Floats are compared with a tolerance."""
    actual_rows = (
        collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    )
    expected_rows = list(expected)
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(
    result: DataFrame, data_dir: str | Path, statement: str, ordered: bool = False
) -> None:
    expected_dtypes, expected_rows = run_sql(data_dir, statement)
    assert result.dtypes == expected_dtypes, f"{result.dtypes} is not {expected_dtypes}"
    assert_same_rows(result, expected_rows, ordered)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.7g}" if isinstance(value, float) else repr(value)
        for value in row
    ]
