"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

from boardpulse.exceptions import WriteConflictError


def unique_name(prefix: str) -> str:
    """Generate a file or directory name that is unique across runs."""
    return f"{prefix}-{uuid.uuid4().hex}"


class Files:
    """Wrapper for the Hadoop file system at ``location``: HDFS, an object store or local disk."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Qualify ``path`` with its scheme and authority so it resolves the same on every node."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._system.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self, directory: str) -> None:
        self._system.mkdirs(self._path(directory))

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, path: str, text: str) -> None:
        self.publish_bytes(path, text.encode())

    def publish_bytes(self, path: str, content: bytes) -> None:
        """Write a small file atomically by staging it and then renaming it."""
        staging_path = posixpath.join(posixpath.dirname(path), unique_name("_draft"))
        try:
            with closing(
                self._system.create(self._path(staging_path), False)
            ) as stream:
                stream.write(content)
            self.publish(staging_path, path)
        finally:
            self.remove_own(staging_path)

    def publish(self, staging_path: str, path: str) -> None:
        """Rename a staged file or directory to ``path``, which must not already exist."""
        if self.exists(path) or not self._system.rename(
            self._path(staging_path), self._path(path)
        ):
            raise WriteConflictError(
                f"cannot publish {path}: it exists or cannot be created"
            )

    def remove_own(self, path: str) -> None:
        """Recursively delete a uniquely named path that the caller created during this run."""
        self._system.delete(self._path(path), True)

    def remove_own_at_exit(self, directory: str) -> None:
        """Like :meth:`remove_own`, but defer deletion until the application exits."""
        self._system.deleteOnExit(self._path(directory))
