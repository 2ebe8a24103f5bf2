"""File utilities that complement Spark's readers and writers on any Hadoop-compatible file system."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for a path string."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(jvm_path)


def validate_folder_name(name: str) -> str:
    """Validate and return a single directory name, rejecting hidden names and path traversal."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", name):
        raise ValueError(
            f"a name holds letters and digits, and after the first also '_' and '-': {name!r}"
        )
    return name


def exists(spark: SparkSession, path: str) -> bool:
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's immediate children, or an empty list if it does not exist."""
    file_system, jvm_path = hadoop_path(spark, folder)
    entries = file_system.listStatus(jvm_path) if file_system.exists(jvm_path) else []
    return [entry.getPath().getName() for entry in entries]


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.getContentSummary(jvm_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.mkdirs(jvm_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, failing if the target exists. The rename is atomic on HDFS-like file systems."""
    file_system, jvm_path = hadoop_path(spark, source)
    if exists(spark, target) or not file_system.rename(
        jvm_path, hadoop_path(spark, target)[1]
    ):
        raise OSError(f"cannot rename {source} to {target}")


def validate_overwrite_path(spark: SparkSession, path: str) -> str:
    """Return the path after checking that it contains only Spark output, so a typo cannot delete unrelated files."""
    file_system, jvm_path = hadoop_path(spark, path)
    if file_system.exists(jvm_path):
        output_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(
            "{part-*,_SUCCESS,_temporary,.spark-staging-*,*=*}"
        )
        if len(file_system.listStatus(jvm_path, output_filter)) < len(
            file_system.listStatus(jvm_path)
        ):
            raise FileExistsError(f"{path} holds files that are not an earlier output")
    return path


def is_within(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` is ``folder`` or one of its descendants."""
    path_uri, folder_uri = (
        hadoop_path(spark, p)[1].toString().rstrip("/") + "/" for p in (path, folder)
    )
    return path_uri.startswith(folder_uri)


def read_metadata_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small metadata file, or an empty string if it does not exist."""
    file_system, jvm_path = hadoop_path(spark, path)
    if not file_system.exists(jvm_path):
        return ""
    stream = file_system.open(jvm_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_metadata_file(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    file_system, jvm_path = hadoop_path(spark, path)
    stream = file_system.create(jvm_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def get_or_create_metadata_file(spark: SparkSession, path: str, text: str) -> str:
    """Return the contents of a metadata file, initializing it with ``text`` if it is missing or empty."""
    existing_text = read_metadata_file(spark, path)
    if not existing_text:
        write_metadata_file(spark, path, text)
    return existing_text or text
