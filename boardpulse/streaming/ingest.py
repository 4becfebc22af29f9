"""Streaming ingestion of raw log records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boardpulse.model import LOGS
from boardpulse.operators.deliveries import check_log_records
from boardpulse.plans.log_loads import append_records
from boardpulse.sources.atomic import MicroBatchId
from boardpulse.sources.store import ForumStore
from boardpulse.sources.workspace import Workspace
from boardpulse.streaming.runner import StreamJob


class LogIngest(StreamJob):
    """Appends a stream's valid records to the target log table and quarantines the rest.

    The first record per key is kept, however late a duplicate arrives. Each micro-batch is
    deduplicated against the log table, reading only the keys for its own days, so there is no
    streaming state to grow. The same check makes micro-batch retries idempotent.
    """

    inputs = (LOGS.incoming_schema,)

    def __init__(self, spark: SparkSession, folder: str, target: ForumStore) -> None:
        super().__init__(spark, folder)
        self.target = target

    def store(self, rows: DataFrame, batch: MicroBatchId) -> None:
        with Workspace(self.spark) as workspace:
            append_records(self.target, check_log_records(rows), workspace)

    def result(self) -> DataFrame:
        return self.target.logs.read()
