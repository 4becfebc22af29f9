"""Helpers for tasks to write files to shared storage in formats that Spark has no writer for.

A file is renamed to its final name, which ends in a content digest, only once it is complete. A
retried task therefore either overwrites an identical file or leaves the earlier one intact. Readers
use the manifest published at the end of the job, which lists the files of one attempt per task.
"""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from boardpulse.exceptions import WriteConflictError
from boardpulse.sources.files import Files


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI, so tasks and Spark resolve the same location."""
    return Files(spark, folder).qualified(folder)


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder, which must be new or empty, and return its fully qualified URI."""
    filesystem = Files(spark, folder)
    if filesystem.names_in(folder):
        raise WriteConflictError(f"{folder} is not empty")
    filesystem.make_folder(folder)
    return filesystem.qualified(folder)


def prevent_broadcast(contents: DataFrame) -> DataFrame:
    """Prevent a broadcast join, as Spark estimates the contents' size from the small manifest."""
    return contents.hint("merge")


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def get_partition_label() -> str:
    """Return the current task's partition id, zero-padded so that it sorts numerically."""
    return f"{TaskContext.get().partitionId():08d}"


class TaskFile:
    """A task's output file, written to a temporary path until it is published."""

    def __init__(self, folder: str) -> None:
        self._system, self._folder = _resolve_filesystem(folder)
        self._draft = f"{self._folder}/_draft-{uuid.uuid4().hex}"
        self._stream = self._system.open_output_stream(
            self._draft, None, buffer_size=1 << 20
        )
        self._digest = xxhash.xxh3_64()
        self.size = 0

    def write(self, data: bytes) -> None:
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)

    def publish(self, stem: str, extension: str) -> str:
        """Close the file, rename it to its final name and return that name."""
        self._stream.close()
        name = f"{stem}-{self._digest.hexdigest()}.{extension}"
        self._system.move(self._draft, f"{self._folder}/{name}")
        return name
