"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A written table survives the loss of executors, cuts the lineage of iterative jobs and tells Spark its true size.
Each application works in a folder of its own below the shared one, and removes only that folder when it ends.
"""

from __future__ import annotations

import atexit
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from tillworks.session import is_local, session_settings
from tillworks.sources.files import hadoop_path
from tillworks.sources.tables import Tables, write_table

P = ParamSpec("P")

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# A task falls back to sorting by partition once it has this many open writers, so two partitions need no sort.
# With half the default row group size, two writers buffer no more than a single writer normally would.
_CONCURRENT_WRITER_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    "parquet.block.size": str(64 << 20),
}

_app_scratch_folders: dict[str, str] = {}
_lock = threading.Lock()
_scope: ContextVar[list[ScratchTable]] = ContextVar("scratch_scope")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors. It is deleted when the application exits."""
    with _lock:
        shared_dir = _shared_folder(spark)
        if shared_dir not in _app_scratch_folders:
            file_system, app_dir = hadoop_path(
                spark, f"{shared_dir}/tillworks-{uuid.uuid4().hex}"
            )
            _app_scratch_folders[shared_dir] = app_dir.toString()
            atexit.register(_remove_at_exit, file_system, app_dir)
    return f"{_app_scratch_folders[shared_dir]}/{prefix}-{uuid.uuid4().hex}"


class ScratchTable:
    """A DataFrame materialized to a new scratch directory. The ``rows`` attribute reads the stored data."""

    def __init__(self, rows: DataFrame):
        self._spark = rows.sparkSession
        self.path = new_scratch_path(rows.sparkSession, "table")
        _scope.get([]).append(self)
        self.rows = write_table(rows, self.path)

    def read_in(self, spark: SparkSession) -> DataFrame:
        """Read the table using another session and its configuration."""
        return spark.read.schema(self.rows.schema).parquet(self.path)

    def discard(self) -> None:
        """Delete the files early to free space, as iterative jobs should. ``rows`` must not be read afterwards."""
        file_system, jvm_path = hadoop_path(self._spark, self.path)
        file_system.delete(jvm_path, True)


class PartitionedScratchTable(ScratchTable):
    """A scratch table partitioned by a boolean column, so filters on that column benefit from partition pruning."""

    def __init__(self, rows: DataFrame, flag: str):
        self._spark = rows.sparkSession
        self.path = new_scratch_path(rows.sparkSession, "table")
        _scope.get([]).append(self)
        with session_settings(self._spark, _CONCURRENT_WRITER_CONF):
            rows.write.partitionBy(flag).parquet(self.path)
        self.rows = self._spark.read.schema(rows.schema).parquet(self.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, avoiding recomputation when a plan reuses it."""
    return ScratchTable(rows).rows


@contextmanager
def scratch_scope() -> Iterator[list[ScratchTable]]:
    """Delete the scratch tables created in this context on exit, so they do not accumulate in long-running jobs."""
    tables: list[ScratchTable] = []
    token = _scope.set(tables)
    try:
        yield tables
    finally:
        _scope.reset(token)
        for table in tables:
            table.discard()


def frees_scratch(build: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to delete the scratch tables it creates, except those that its result depends on.

    Shuffle files are also removed as soon as each of its queries finishes, without waiting for JVM garbage collection.
    """

    @wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_scope = _scope.get([])
        with scratch_scope() as tables, session_settings(
            _find_session(*args, *kwargs.values()), _SHUFFLE_CLEANUP_CONF
        ):
            result = build(*args, **kwargs)
            input_paths = _get_input_paths(result)
            outer_scope.extend(table for table in tables if table.path in input_paths)
            tables[:] = [table for table in tables if table.path not in input_paths]
        return result

    return wrapper


def _find_session(
    first: SparkSession | DataFrame | Tables, *rest: object
) -> SparkSession:
    if isinstance(first, (SparkSession, DataFrame)):
        return first if isinstance(first, SparkSession) else first.sparkSession
    return _find_session(*(first.values() if isinstance(first, Mapping) else rest))


def _get_input_paths(rows: DataFrame) -> set[str]:
    """Return the root paths of all file-based relations in a plan and its subqueries, without running a Spark job."""
    plan = rows._jdf.queryExecution().analyzed()
    leaves = [
        leaf
        for subplan in (plan, *_scala_seq_to_list(plan.subqueriesAll()))
        for leaf in _scala_seq_to_list(subplan.collectLeaves())
    ]
    relations = [
        leaf.relation() for leaf in leaves if leaf.nodeName() == "LogicalRelation"
    ]
    file_relations = [
        relation
        for relation in relations
        if relation.getClass().getSimpleName() == "HadoopFsRelation"
    ]
    return {
        path.toString()
        for relation in file_relations
        for path in _scala_seq_to_list(relation.location().rootPaths())
    }


def _scala_seq_to_list(scala_sequence) -> list:
    return [scala_sequence.apply(index) for index in range(scala_sequence.size())]


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillworks-"))
    return sc.getCheckpointDir()


def _remove_at_exit(file_system, own_folder) -> None:
    # The JVM may already have shut down.
    with suppress(Py4JError, OSError):
        file_system.delete(own_folder, True)
