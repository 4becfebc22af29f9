"""Streaming sessionization and login state tracking."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardpulse.functions.events import is_auth, is_event, succeeded
from boardpulse.functions.times import micros_between, timestamp_ntz_literal
from boardpulse.model import (
    FLAG,
    INTEGER,
    LOGS,
    TEXT,
    TIME,
    select_fields,
    build_schema,
)
from boardpulse.operators.extracts import auth_events
from boardpulse.operators.histories import user_timeline, with_previous_row
from boardpulse.operators.sessions import is_recent
from boardpulse.operators.skew import union_all
from boardpulse.sources.atomic import MicroBatchId, VersionedTable
from boardpulse.streaming.runner import AggregateJob, StreamJob, log_record_schema

logger = logging.getLogger(__name__)

# Sentinel partition whose single row stores the event-time high-water mark in ``end_time``.
CLOCK_MARKER = "clock"

TRACKED_SESSIONS_SCHEMA = build_schema(
    user_id=TEXT, login_time=TIME, end_time=TIME, outcome=TEXT, duration_us=INTEGER
)


class SessionTracker(StreamJob):
    """Tracks each session in a log stream from login until logout, another login or expiry.

    Micro-batches must arrive in ``log_time`` order. The table is partitioned by outcome, and the
    ``open`` partition is the only session state: one atomic commit replaces it and appends newly
    ended sessions. Unlike a per-user stateful function, this spreads a hot user over many tasks.

    A login or logout older than the high-water mark could change closed sessions, so it is
    excluded, written to the ``late`` table and reported with a warning.
    """

    inputs = (select_fields(LOGS.schema, "user_id", "log_time", "event_type"),)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = VersionedTable(
            spark, f"{self.folder}/sessions", TRACKED_SESSIONS_SCHEMA, "outcome"
        )
        self.late = VersionedTable(spark, f"{self.folder}/late", self.inputs[0])

    def _without_late(self, rows: DataFrame, batch: MicroBatchId) -> DataFrame:
        high_water_mark = (
            self.table.read().filter(F.col("outcome") == CLOCK_MARKER).first()
        )
        if high_water_mark is None:
            return rows
        is_late = F.col("log_time") < timestamp_ntz_literal(high_water_mark.end_time)
        late_events = auth_events(rows).filter(is_late)
        if count := late_events.count():
            self.late.append(late_events, batch)
            logger.warning(
                "%s logins and logouts came out of order, see %s", count, self.late.path
            )
        return rows.filter(~is_late)

    def store(self, rows: DataFrame, batch: MicroBatchId) -> None:
        if self.table.has_applied(batch):
            return
        rows = self._without_late(rows, batch)
        max_event_time = rows.agg(F.max("log_time")).first()[0]
        if max_event_time is None:
            return
        open_sessions = self.table.read().filter(F.col("outcome") == "open")
        open_logins = open_sessions.select("user_id", "login_time", F.lit("login"))
        events = auth_events(rows).union(open_logins)
        events = with_previous_row(
            events, user_timeline(rows).backwards(), ["event_type", "log_time"]
        )

        next_event = F.col("previous")
        has_ended = is_recent("log_time", next_event.log_time)
        logged_out = has_ended & (next_event.event_type == "logout")
        outcome = (
            F.when(logged_out, "logged_out")
            .when(has_ended, "replaced")
            .when(is_recent("log_time", timestamp_ntz_literal(max_event_time)), "open")
            .otherwise("expired")
        )
        sessions = events.filter(is_event("login")).select(
            "user_id",
            F.col("log_time").alias("login_time"),
            F.when(has_ended, next_event.log_time).alias("end_time"),
            outcome.alias("outcome"),
            F.when(logged_out, micros_between("log_time", next_event.log_time)).alias(
                "duration_us"
            ),
        )
        self.table.discard_unused()
        high_water_mark = self.spark.range(1, numPartitions=1).select(
            timestamp_ntz_literal(max_event_time).alias("end_time"),
            F.lit(CLOCK_MARKER).alias("outcome"),
        )
        self.table.replace_partitions(
            union_all([sessions, high_water_mark]), ["open", CLOCK_MARKER], batch
        )

    def result(self) -> DataFrame:
        return self.table.read().filter(F.col("outcome") != CLOCK_MARKER)


class LoginState(AggregateJob):
    """Tracks each user's latest activity and login state, regardless of arrival order.

    The state is two max aggregates per user, so duplicate or late rows cannot roll it back.
    """

    inputs = (
        log_record_schema("user_id", "event_type", "server_response", "log_time"),
    )
    schema = build_schema(
        user_id=TEXT, last_time=TIME, last_event=TEXT, auth_time=TIME, logged_in=FLAG
    )
    keys = ("user_id",)

    def transform(self, incoming_logs: DataFrame) -> DataFrame:
        event = F.struct("log_time", "record_no", "event_type")
        state_change = F.when(is_auth() & succeeded(), event)
        return (
            incoming_logs.dropna(subset=list(LOGS.key))
            .groupBy("user_id")
            .agg(F.max(event).alias("last"), F.max(state_change).alias("auth"))
            .select(
                "user_id",
                F.col("last.log_time").alias("last_time"),
                F.col("last.event_type").alias("last_event"),
                F.col("auth.log_time").alias("auth_time"),
                F.col("auth.event_type").eqNullSafe("login").alias("logged_in"),
            )
        )
