"""Incrementally update the daily report as log files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardpulse.model import LOGS, REPORT_SCHEMA
from boardpulse.operators.calendar import expand_days
from boardpulse.operators.report import (
    days_affected_by,
    report_for_days,
    prune_logs_for_report,
)
from boardpulse.operators.sequence_rules import STANDARD_POLICY, ValidationPolicy
from boardpulse.sources.atomic import MicroBatchId, VersionedTable
from boardpulse.sources.workspace import Workspace
from boardpulse.streaming.runner import StreamJob
from boardpulse.streaming.seen import DeduplicationStore


class IncrementalReport(StreamJob):
    """Stores a stream of log rows and refreshes the report for the affected days.

    A late login can change the validity of a logout that was already counted, so running totals
    would become incorrect. Instead, the affected days are recomputed from the stored rows. This
    needs no watermark, accepts arbitrarily late data and counts redelivered rows only once.
    """

    inputs = (LOGS.schema,)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        users: DataFrame,
        policy: ValidationPolicy = STANDARD_POLICY,
    ) -> None:
        super().__init__(spark, folder)
        self.users, self.policy = users, policy
        self.logs = DeduplicationStore(
            spark, f"{self.folder}/logs", LOGS.schema, LOGS.key
        )
        self.report = VersionedTable(spark, f"{self.folder}/report", REPORT_SCHEMA)

    def transform(self, logs: DataFrame) -> DataFrame:
        return prune_logs_for_report(logs)

    def store(self, rows: DataFrame, batch: MicroBatchId) -> None:
        affected_days = days_affected_by(self.logs.add(rows, batch), self.policy)
        logs = self.logs.on(
            expand_days(affected_days, before=self.policy.lookback_days)
        )
        unchanged = self.report.read().filter(~F.col("day").isin(sorted(affected_days)))
        self.report.discard_unused()
        with Workspace(self.spark) as workspace:
            refreshed = report_for_days(
                logs, self.users, affected_days, self.policy, workspace.save
            )
            self.report.replace(
                unchanged.unionByName(refreshed).hint("rebalance"), batch
            )

    def result(self) -> DataFrame:
        return self.report.read()
