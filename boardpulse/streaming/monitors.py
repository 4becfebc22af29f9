"""Streaming log monitors for high-traffic topics and rows that miss their report deadline."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardpulse.functions.events import is_topic_view
from boardpulse.functions.times import (
    to_day,
    interval_literal,
    micros_between,
    truncate_to_day,
)
from boardpulse.model import DAY, INTEGER, TEXT, TIME, build_schema
from boardpulse.operators.calendar import expand_days
from boardpulse.sources.atomic import MicroBatchId
from boardpulse.streaming.runner import AggregateJob, log_record_schema
from boardpulse.streaming.seen import DeduplicationStore


class BusyTopicMonitor(AggregateJob):
    """Tracks the sliding windows in which a topic has at least ``min_views`` views.

    Counts never decrease, so a window is stored as soon as it reaches the threshold.
    """

    inputs = (
        log_record_schema("event_type", "object_id", "server_response", "log_time"),
    )
    schema = build_schema(
        window_start=TIME, topic_id=TEXT, views=INTEGER, last_view=TIME
    )
    keys = ("window_start", "topic_id")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: timedelta = timedelta(hours=6),
        slide: timedelta = timedelta(hours=2),
        min_views: int = 5,
    ) -> None:
        super().__init__(spark, folder)
        self.length = length
        self.slide = slide
        self.min_views = min_views
        view_schema = log_record_schema("object_id", "log_time")
        self.seen = DeduplicationStore(
            spark, f"{self.folder}/records", view_schema, ["record_no"]
        )

    def transform(self, incoming_logs: DataFrame) -> DataFrame:
        return incoming_logs.filter(is_topic_view()).drop(
            "event_type", "server_response"
        )

    def store(self, rows: DataFrame, batch: MicroBatchId) -> None:
        batch_days = self.seen.add(rows, batch)
        padding_days = math.ceil(self.length / timedelta(days=1))
        length, slide = (
            f"{span.total_seconds():f} seconds" for span in (self.length, self.slide)
        )
        windows = (
            self.seen.on(
                expand_days(batch_days, before=padding_days, after=padding_days)
            )
            .groupBy(
                F.window("log_time", length, slide),
                F.col("object_id").alias("topic_id"),
            )
            .agg(
                F.count("*").alias("views"),
                F.max("log_time").alias("last_view"),
                F.max(F.col("log_date").isin(sorted(batch_days))).alias("touched"),
            )
            .filter(F.col("touched") & (F.col("views") >= self.min_views))
        )
        super().store(windows.withColumn("window_start", F.col("window.start")), batch)


class LateRowMonitor(AggregateJob):
    """Counts, for each log day, the records received before and after its report deadline.

    ``due_after`` is measured from the start of the day. A day with late records needs a rerun.
    """

    inputs = (log_record_schema("log_time"),)
    schema = build_schema(
        day=DAY,
        on_time=INTEGER,
        late=INTEGER,
        clock_ahead=INTEGER,
        max_delay_us=INTEGER,
        complete_at=TIME,
    )
    keys = ("day",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        due_after: timedelta = timedelta(days=1, hours=6),
    ) -> None:
        super().__init__(spark, folder)
        self.due_after = due_after
        self.seen = DeduplicationStore(
            spark, f"{self.folder}/records", self.inputs[0], ["record_no"]
        )

    def store(self, rows: DataFrame, batch: MicroBatchId) -> None:
        received_at = F.col("received_at")
        deadline = truncate_to_day("log_time") + interval_literal(self.due_after)
        daily_stats = (
            self.seen.on(self.seen.add(rows, batch))
            .groupBy(to_day().alias("day"))
            .agg(
                F.count_if(received_at <= deadline).alias("on_time"),
                F.count_if(received_at > deadline).alias("late"),
                F.count_if(F.col("log_time") > received_at).alias("clock_ahead"),
                F.max(micros_between("log_time", received_at)).alias("max_delay_us"),
                F.max(received_at).alias("complete_at"),
            )
        )
        super().store(daily_stats, batch)
