"""Ship this package to the executors so that tasks can import it without it being installed there."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tillworks.sources.files import write_bytes
from tillworks.sources.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Zip the package source and send it to the executors via the shared scratch directory, once per application."""
    sc = spark.sparkContext
    # If the package is not a directory, it was submitted as an archive that Spark has already distributed.
    if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in _PACKAGE_DIR.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'library')}.zip"
    write_bytes(spark, path, archive.getvalue())
    sc.addPyFile(path)
    _shipped_app_ids.add(sc.applicationId)
