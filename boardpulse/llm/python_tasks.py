"""Session setup required to run this package's Python code on executors."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from boardpulse.sources.files import Files
from boardpulse.sources.workspace import new_scratch_path

# Lower than Spark's 64 MB default, as every Python worker holds several copies of a batch off-heap.
BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def prepare_tasks(spark: SparkSession) -> None:
    """Make the package importable on executors and cap the Arrow batch size unless already set."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Distribute the package source to executors via shared storage, once per application.

    Skipped if the package was imported from an archive (e.g. ``--py-files``), as executors have it.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
        path = f"{new_scratch_path(spark, 'library')}.zip"
        filesystem = Files(spark, path)
        filesystem.publish_bytes(path, zip_buffer.getvalue())
        filesystem.remove_own_at_exit(path)
        sc.addPyFile(filesystem.qualified(path))
        _shipped_app_ids.add(sc.applicationId)
