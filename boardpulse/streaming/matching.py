"""Join message write events from the log to message records from a second stream."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardpulse.functions.events import is_event, succeeded
from boardpulse.functions.times import (
    to_day,
    interval_literal,
    micros_between,
    time_bucket,
)
from boardpulse.model import (
    DAY,
    FLAG,
    INTEGER,
    MESSAGES,
    TEXT,
    TIME,
    select_fields,
    build_schema,
)
from boardpulse.operators.calendar import collect_distinct_days, expand_days
from boardpulse.operators.skew import (
    fits_broadcast,
    find_hot_key_hashes,
    is_hot,
    shuffle_partitions,
    union_all,
)
from boardpulse.sources.atomic import MicroBatchId, VersionedTable
from boardpulse.streaming.runner import StreamJob, log_record_schema

# Write events and message records received so far, with only the columns the join needs.
MESSAGE_EVENTS_SCHEMA = build_schema(
    is_write=FLAG, record_no=INTEGER, message_id=TEXT, time=TIME, topic_id=TEXT, day=DAY
)
MATCHES_SCHEMA = build_schema(
    log_record_no=INTEGER,
    message_id=TEXT,
    log_time=TIME,
    message_record_no=INTEGER,
    topic_id=TEXT,
    delay_us=INTEGER,
    day=DAY,
)


def _salt_hot_ids(events: DataFrame, hot_key_hashes: list[int]) -> DataFrame:
    """Salt hot ids over a square grid, replicating writes along a row and records along a column.

    Each write/record pair then shares exactly one ``cell``. Other ids use a single cell.
    """
    hot_grid_size = math.ceil(math.sqrt(shuffle_partitions(events)))
    grid_size = F.when(is_hot(["message_id"], hot_key_hashes), hot_grid_size).otherwise(
        1
    )
    salt = F.pmod(F.xxhash64("record_no"), grid_size)
    replica = F.col("_other")
    cell = F.when(F.col("is_write"), salt * grid_size + replica).otherwise(
        replica * grid_size + salt
    )
    replicated = events.withColumn(
        "_other", F.explode(F.sequence(F.lit(0), grid_size - 1))
    )
    return replicated.withColumn("cell", cell)


def match_writes(events: DataFrame, max_delay: timedelta) -> DataFrame:
    """Left join each write to the records of its message created up to ``max_delay`` later.

    The join key includes a time bucket, so a frequently reused id is never compared with records
    distant in time. Hot ids on either side are salted to reduce skew.
    """
    hot_key_hashes = (
        [] if fits_broadcast(events) else find_hot_key_hashes(events, ["message_id"])
    )
    salted = _salt_hot_ids(events.distinct(), hot_key_hashes)
    writes = salted.filter("is_write").select(
        F.col("record_no").alias("log_record_no"),
        "message_id",
        F.col("time").alias("log_time"),
        "day",
        "cell",
    )
    record_bucket = time_bucket("time", max_delay)
    records = salted.filter(~F.col("is_write")).select(
        F.col("record_no").alias("message_record_no"),
        F.col("message_id").alias("id"),
        F.col("time").alias("created_at"),
        F.col("cell").alias("record_cell"),
        "topic_id",
        F.explode(F.array(record_bucket - 1, record_bucket)).alias("stretch"),
    )
    log_time = F.col("log_time")
    join_condition = (
        (F.col("message_id") == F.col("id"))
        & (F.col("cell") == F.col("record_cell"))
        & (time_bucket(log_time, max_delay) == F.col("stretch"))
        & F.col("created_at").between(log_time, log_time + interval_literal(max_delay))
    )
    joined = (
        writes.join(records, join_condition, "left")
        .withColumn("delay_us", micros_between(log_time, "created_at"))
        .select(*MATCHES_SCHEMA.names)
    )
    if not hot_key_hashes:
        return joined
    # A salted write is unmatched only if none of its replicas matched.
    matched = joined.dropna(subset="message_record_no")
    unmatched = joined.filter(F.col("message_record_no").isNull()).distinct()
    matched_keys = matched.select("log_record_no").distinct()
    return matched.unionByName(
        unmatched.join(matched_keys, "log_record_no", "left_anti")
    )


class MessageMatcher(StreamJob):
    """Maintains a left join of logged message writes to their message records.

    A stream-stream outer join requires a watermark, which would drop late rows and never emit the
    final unmatched writes. Instead, both sides are stored partitioned by day, and each micro-batch
    recomputes the affected days. A write appears immediately, unmatched until its message arrives.
    """

    inputs = (
        log_record_schema("event_type", "object_id", "server_response", "log_time"),
        select_fields(
            MESSAGES.incoming_schema, "record_no", "id", "topic_id", "created_at"
        ),
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_delay: timedelta = timedelta(minutes=10),
    ) -> None:
        super().__init__(spark, folder)
        self.max_delay = max_delay
        self.sightings = VersionedTable(
            spark, f"{self.folder}/sightings", MESSAGE_EVENTS_SCHEMA, "day"
        )
        self.matches = VersionedTable(
            spark, f"{self.folder}/matches", MATCHES_SCHEMA, "day"
        )

    def transform(
        self, incoming_logs: DataFrame, incoming_messages: DataFrame
    ) -> DataFrame:
        writes = incoming_logs.filter(is_event("write_message") & succeeded()).select(
            F.lit(True).alias("is_write"),
            "record_no",
            F.col("object_id").alias("message_id"),
            F.col("log_time").alias("time"),
        )
        records = incoming_messages.select(
            F.lit(False).alias("is_write"),
            "record_no",
            F.col("id").alias("message_id"),
            F.col("created_at").alias("time"),
            "topic_id",
        )
        events = union_all([writes, records]).dropna(subset=["message_id", "time"])
        return events.withColumn("day", to_day("time"))

    def store(self, rows: DataFrame, batch: MicroBatchId) -> None:
        self.sightings.append(rows.distinct(), batch)
        earliest_write_day = F.when(F.col("is_write"), F.col("day")).otherwise(
            to_day(F.col("time") - interval_literal(self.max_delay))
        )
        write_days = F.explode(F.sequence(earliest_write_day, "day")).alias("write_day")
        affected_days = collect_distinct_days(rows.select(write_days), "write_day")
        input_days = expand_days(affected_days, after=self.max_delay.days + 1)
        events = self.sightings.read().filter(F.col("day").isin(sorted(input_days)))
        matches = match_writes(events, self.max_delay).filter(
            F.col("day").isin(sorted(affected_days))
        )
        self.matches.discard_unused()
        self.matches.replace_partitions(matches, affected_days, batch)

    def result(self) -> DataFrame:
        return self.matches.read().drop("day")
