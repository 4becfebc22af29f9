"""Streaming job that raises hourly anomaly alerts from incoming logs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardpulse.functions.times import to_day, truncate_to_hour
from boardpulse.model import (
    INTEGER,
    LOGS,
    REAL,
    SERVER_RESPONSES,
    TEXT,
    TIME,
    build_schema,
)
from boardpulse.operators.alerts import THRESHOLDS, threshold_breaches, traffic_totals
from boardpulse.operators.report import TRAFFIC_COUNTS
from boardpulse.sources.atomic import MicroBatchId, VersionedTable
from boardpulse.streaming.runner import StreamJob, log_record_schema
from boardpulse.streaming.seen import DeduplicationStore

HOURLY_TOTALS_SCHEMA = build_schema(
    hour_start=TIME, **dict.fromkeys(TRAFFIC_COUNTS, INTEGER)
)
HOURLY_ALERTS_SCHEMA = build_schema(
    hour_start=TIME, rule=TEXT, value=REAL, threshold=REAL, base_count=INTEGER
)


class HourlyAlerts(StreamJob):
    """Maintains a table of hours whose anonymous message share or error rate exceeds a threshold.

    Each micro-batch recomputes the stored hourly totals for the days it affects, then rebuilds the
    alert table from the totals. An alert is retracted if later rows bring its ratio back down.
    """

    inputs = (
        log_record_schema("user_id", "event_type", "server_response", "log_time"),
    )

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        member_ids: DataFrame,
        thresholds: Mapping[str, float] = THRESHOLDS,
    ) -> None:
        super().__init__(spark, job_dir)
        self.member_ids = member_ids
        self.thresholds = thresholds
        self.seen = DeduplicationStore(
            spark, f"{self.folder}/records", self.inputs[0], ["record_no"]
        )
        self.totals = VersionedTable(
            spark, f"{self.folder}/totals", HOURLY_TOTALS_SCHEMA
        )
        self.alerts = VersionedTable(
            spark, f"{self.folder}/alerts", HOURLY_ALERTS_SCHEMA
        )

    def transform(self, incoming_logs: DataFrame) -> DataFrame:
        has_valid_response = F.col("server_response").isin(*SERVER_RESPONSES)
        return incoming_logs.dropna(subset=list(LOGS.key)).filter(has_valid_response)

    def store(self, batch_df: DataFrame, batch: MicroBatchId) -> None:
        affected_days = sorted(self.seen.add(batch_df, batch))
        for table in (self.totals, self.alerts):
            table.discard_unused()
        recomputed_df = traffic_totals(
            self.seen.on(affected_days),
            self.member_ids,
            "hour_start",
            truncate_to_hour(),
        )
        unchanged_df = self.totals.read().filter(
            ~to_day("hour_start").isin(affected_days)
        )
        self.totals.replace(
            unchanged_df.unionByName(recomputed_df).hint("rebalance"), batch
        )
        breaches = threshold_breaches(self.totals.read(), "hour_start", self.thresholds)
        self.alerts.replace(breaches, batch)

    def result(self) -> DataFrame:
        return self.alerts.read()
