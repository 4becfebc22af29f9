"""Versioned Parquet tables with atomic commits.

Spark's ``overwrite`` mode deletes before writing, and ``append`` exposes files one at a time, so a
failed job can lose rows or leave a partial write visible. Here each write goes to its own
directories and is then committed by publishing a small manifest of the active directories::

    logs/log_month=2026-06/write=<id>/part-*.parquet
    logs/_versions/0000000007.json
"""

from __future__ import annotations

import json
import secrets
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boardpulse.model import require_columns
from boardpulse.sources.files import Files
from boardpulse.sources.workspace import empty_dataframe, parquet_writer

VERSIONS_DIR = "_versions"


class MicroBatchId(NamedTuple):
    """Identifier for a streaming query's micro-batch, stable across restarts."""

    query_id: str
    number: int


class VersionedTable:
    """A versioned Parquet table, optionally partitioned by ``partition_column``.

    An instance sees the snapshot it opened plus its own commits. Only one writer is supported at a
    time: committing from a stale version raises ``WriteConflictError``.
    ``prepare`` transforms each DataFrame before it is written, and ``sort_by`` sorts each file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_column: str | None = None,
        sort_by: Sequence[str] = (),
        prepare: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._partition_column = partition_column
        self._sort_by = sort_by
        self._prepare = prepare
        self._files = Files(spark, self.path)
        self._own_folders: set[str] = set()
        self._listing = {"version": 0, "folders": [], "streams": {}}
        manifests = [
            name
            for name in self._files.names_in(self._versions)
            if name.endswith(".json")
        ]
        if manifests:
            self._listing = json.loads(
                self._files.read_text(f"{self._versions}/{manifests[-1]}")
            )

    @property
    def _versions(self) -> str:
        return f"{self.path}/{VERSIONS_DIR}"

    @property
    def folders(self) -> list[str]:
        """The active data directories, relative to the table path."""
        return list(self._listing["folders"])

    @property
    def writes_by_partition(self) -> Counter[str]:
        """The number of active data directories per partition."""
        return Counter(sorted(map(self._partition_of, self.folders)))

    @property
    def partitions(self) -> list[str]:
        return list(self.writes_by_partition)

    def count_files(self) -> Counter[str]:
        """Count the active data files in each partition."""
        return Counter(
            self._partition_of(folder)
            for folder in self.folders
            for name in self._files.names_in(f"{self.path}/{folder}")
            if name.endswith(".parquet")
        )

    def has_applied(self, batch: MicroBatchId) -> bool:
        """Return whether this micro-batch has already been committed to the table."""
        return self._listing["streams"].get(batch.query_id, -1) >= batch.number

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        if not self.folders:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        paths = [f"{self.path}/{folder}" for folder in self.folders]
        return reader.parquet(*paths).select(*self.schema.names)

    def append(self, df: DataFrame, batch: MicroBatchId | None = None) -> None:
        """Append ``df`` without modifying existing files."""
        self.replace_partitions(df, (), batch)

    def replace(self, df: DataFrame, batch: MicroBatchId | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from :meth:`read`."""
        self.replace_partitions(df, self.partitions, batch)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[object],
        batch: MicroBatchId | None = None,
    ) -> None:
        """Atomically drop ``partitions`` and append ``df``.

        The write is skipped if ``batch`` has already been committed.
        """
        if batch is None or not self.has_applied(batch):
            self._publish(self._folders_outside(partitions) + self._write(df), batch)

    def drop_partitions(self, partitions: Collection[object]) -> None:
        """Drop ``partitions`` from the table."""
        if (remaining_folders := self._folders_outside(partitions)) != self.folders:
            self._publish(remaining_folders, None)

    def discard_unused(self) -> None:
        """Delete directories written by this instance that are not in the current manifest."""
        for folder in self._own_folders - set(self.folders):
            self._files.remove_own(f"{self.path}/{folder}")
            self._own_folders.remove(folder)

    def unused_folders(self) -> list[str]:
        """Return the paths of replaced, dropped or uncommitted data that is still on disk."""
        existing_folders = [
            f"{parent}{name}"
            for parent in self._parents()
            for name in self._files.names_in(f"{self.path}/{parent}")
            if name.startswith("write=")
        ]
        return [
            f"{self.path}/{folder}"
            for folder in sorted(set(existing_folders) - set(self.folders))
        ]

    @staticmethod
    def _partition_of(folder: str) -> str:
        return folder.rpartition("/")[0].partition("=")[2]

    def _folders_outside(self, partitions: Collection[object]) -> list[str]:
        excluded = {str(partition) for partition in partitions}
        return [
            folder
            for folder in self.folders
            if self._partition_of(folder) not in excluded
        ]

    def _parents(self) -> list[str]:
        """Return the relative partition paths, or an empty prefix for an unpartitioned table."""
        if not self._partition_column:
            return [""]
        prefix = f"{self._partition_column}="
        return [
            f"{name}/"
            for name in self._files.names_in(self.path)
            if name.startswith(prefix)
        ]

    def _write(self, df: DataFrame) -> list[str]:
        df = self._prepare(df) if self._prepare else df
        require_columns(df.schema, self.schema, self.path)
        write_id = secrets.randbits(63)
        partition_columns = (
            [self._partition_column, "write"] if self._partition_column else ["write"]
        )
        output_df = df.select(*self.schema.names, F.lit(write_id).alias("write"))
        if self._sort_by:
            output_df = output_df.sortWithinPartitions(
                *partition_columns, *self._sort_by
            )
        parquet_writer(output_df).partitionBy(*partition_columns).mode(
            "append"
        ).parquet(self.path)
        candidates = [f"{parent}write={write_id}" for parent in self._parents()]
        new_folders = [
            folder
            for folder in candidates
            if self._files.exists(f"{self.path}/{folder}")
        ]
        self._own_folders.update(new_folders)
        return new_folders

    def _publish(self, folders: list[str], batch: MicroBatchId | None) -> None:
        version = self._listing["version"] + 1
        committed_batches = self._listing["streams"] | (
            {batch.query_id: batch.number} if batch else {}
        )
        manifest = {
            "version": version,
            "folders": folders,
            "streams": committed_batches,
        }
        self._files.publish_text(
            f"{self._versions}/{version:010d}.json", json.dumps(manifest)
        )
        self._listing = manifest
