"""Base classes and helpers for reading inboxes, running micro-batches and storing updates.

Every job reads from an inbox, a directory into which complete Parquet files or folders are moved.
By default a job processes the available data and stops, which suits scheduled runs; with ``every``
it keeps running. In both modes it resumes from its checkpoint.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from boardpulse.exceptions import ConfigurationError
from boardpulse.model import INTEGER, LOGS, select_fields, build_schema
from boardpulse.operators.skew import deduplicate_by_key
from boardpulse.sources.atomic import MicroBatchId, VersionedTable

# Defaults that the session can override. RocksDB keeps state on executor disks rather than on the
# heap, and changelog checkpointing saves only each micro-batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Compact an update table to one row per key once it has this many data folders.
COMPACT_AFTER = 20


def log_record_schema(*columns: str) -> StructType:
    """Return the incoming log schema with only ``record_no``, ``received_at`` and ``columns``."""
    return select_fields(LOGS.incoming_schema, "record_no", "received_at", *columns)


def read_inbox(
    spark: SparkSession,
    inbox: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files under ``inbox`` as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(inbox)


@contextmanager
def _default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """Base class for streaming jobs that keep their tables and checkpoint under ``folder``.

    ``inputs`` declares the read schema for each inbox. Spark retries interrupted micro-batches,
    so :meth:`store` must be idempotent.
    """

    inputs: Sequence[StructType]
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        (stream,) = streams
        return stream

    @abstractmethod
    def store(self, rows: DataFrame, batch: MicroBatchId) -> None:
        """Update the stored tables with one micro-batch of :meth:`transform` output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(
        self,
        *inboxes: str,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the job. With a trigger interval such as ``"1 minute"``, it runs until stopped."""
        if len(inboxes) != len(self.inputs):
            raise ConfigurationError(
                f"{type(self).__name__} reads {len(self.inputs)} inbox(es)"
            )

        def store_batch(rows: DataFrame, batch_id: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            self.store(rows, MicroBatchId(query_id, batch_id))

        streams = [
            read_inbox(self.spark, inbox, schema, files_per_batch)
            for inbox, schema in zip(inboxes, self.inputs)
        ]
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _default_settings(self.spark, STATE_SETTINGS):
            return (
                self.transform(*streams)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .foreachBatch(store_batch)
                .trigger(**trigger)
                .start()
            )


class AggregateJob(StreamJob):
    """A streaming aggregation whose results are upserted by ``keys`` into a merge-on-read table.

    Each micro-batch appends only the changed groups, so its cost is independent of table size.
    Reads select the latest row per key, and periodic compaction removes the older rows.
    """

    output_mode = "update"
    schema: StructType
    keys: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = VersionedTable(
            spark, f"{self.folder}/table", build_schema(self.schema, batch=INTEGER)
        )

    def store(self, rows: DataFrame, batch: MicroBatchId) -> None:
        if self.table.has_applied(batch):
            force_evaluation(rows)
            return
        self.table.append(
            rows.withColumn("batch", F.lit(batch.number).cast("long")), batch
        )
        if len(self.table.folders) >= COMPACT_AFTER:
            self.table.discard_unused()
            self.table.replace(self._newest())

    def _newest(self) -> DataFrame:
        return deduplicate_by_key(self.table.read(), self.keys, lowest=-F.col("batch"))

    def result(self) -> DataFrame:
        return self._newest().drop("batch")


def force_evaluation(rows: DataFrame) -> None:
    """Evaluate an already stored micro-batch, since Spark only commits state on evaluation."""
    rows.write.format("noop").mode("append").save()
