"""Lookups and consistency checks on the stored log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpulse.functions.events import (
    failed,
    is_allowed,
    is_event,
    infer_object_type,
    succeeded,
)
from boardpulse.functions.ratios import percent, sum_if
from boardpulse.functions.times import to_day, timestamp_ntz_literal
from boardpulse.model import EVENT_TYPES
from boardpulse.operators import lookups
from boardpulse.operators.calendar import log_calendar
from boardpulse.operators.extracts import get_member_ids, with_anonymous_flag
from boardpulse.operators.skew import union_all


def recent_first_visits(logs: DataFrame, k: int) -> DataFrame:
    """Return the user, time and server response of the ``k`` latest first visits."""
    return lookups.first_visits(logs, k).select(
        "place", "user_id", "log_time", "server_response"
    )


def latest_events(logs: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` latest events of each type, without response details."""
    return lookups.latest_events(logs, k).select(
        "event_type", "place", "user_id", "object_id", "server_response", "log_time"
    )


def object_audit(
    logs: DataFrame, object_type: str | None = None, object_id: str | None = None
) -> DataFrame:
    """Return the numbered audit trail of each topic and message, optionally filtered by type or id.

    ``after_deletion`` flags the steps that follow a successful deletion.
    """
    deletions = {"deletions": (is_event("delete_topic") & succeeded()).cast("int")}
    return lookups.object_history(logs, object_type, object_id, deletions).select(
        "object_type",
        "object_id",
        F.col("place").alias("step"),
        "user_id",
        "event_type",
        "server_response",
        "log_time",
        (F.col("deletions") > 0).alias("after_deletion"),
    )


def object_type_agreement(logs: DataFrame) -> DataFrame:
    """Compare the logged and inferred object types for each (event type, object type) pair."""
    inferred_type = infer_object_type(F.col("event_type"))
    return logs.groupBy("event_type", "object_type").agg(
        inferred_type.alias("derived_type"),
        inferred_type.eqNullSafe(F.col("object_type")).alias("agrees"),
        F.count("*").alias("row_count"),
    )


def _count_actions_by_role(
    logs: DataFrame, users: DataFrame, user_key: Column
) -> DataFrame:
    """Count attempts per day, event type and ``user_key``, and add the user's ``anonymous`` flag."""
    counts = logs.groupBy(
        to_day().alias("day"), "event_type", user_key.alias("user_id")
    ).agg(
        F.count("*").alias("attempts"),
        F.count_if(succeeded()).alias("succeeded"),
        F.count_if(failed()).alias("refused"),
    )
    return with_anonymous_flag(counts, get_member_ids(users))


def event_permissions(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Count attempts and successes per day, role and event type, and flag permitted actions."""
    anonymous = F.col("anonymous")
    return (
        _count_actions_by_role(logs, users, F.col("user_id"))
        .groupBy(
            "day",
            F.when(anonymous, "visitor").otherwise("member").alias("user_role"),
            "event_type",
            is_allowed(anonymous).alias("allowed"),
        )
        .agg(F.sum("attempts").alias("attempts"), F.sum("succeeded").alias("succeeded"))
    )


def coverage_audit(
    logs: DataFrame,
    users: DataFrame,
    min_per_type: int = 5,
    min_rejected: int = 2,
    anon_pct_range: tuple[float, float] = (40.0, 60.0),
) -> DataFrame:
    """Check each day's event type coverage, rejected anonymous topics and anonymous message share.

    Expects the unvalidated log, because validation removes the rejected attempts counted here.
    """
    needs_role = is_event("create_topic", "write_message")
    anonymous = F.col("anonymous")
    counts_by_type = (
        _count_actions_by_role(logs, users, F.when(needs_role, F.col("user_id")))
        .groupBy("day", "event_type")
        .agg(
            F.sum("attempts").alias("attempts"),
            sum_if(anonymous, "attempts").alias("anon_attempts"),
            sum_if(anonymous, "refused").alias("anon_refused"),
        )
    )
    is_covered = is_event(*EVENT_TYPES) & (F.col("attempts") >= min_per_type)
    is_message = is_event("write_message")
    daily_coverage = (
        log_calendar(logs)
        .join(counts_by_type, "day", "left")
        .groupBy("day")
        .agg(
            (len(EVENT_TYPES) - F.count_if(is_covered)).alias("scarce_types"),
            sum_if(is_event("create_topic"), "anon_refused").alias("refused_topics"),
            percent(
                sum_if(is_message, "anon_attempts"), sum_if(is_message, "attempts")
            ).alias("anon_messages_pct"),
        )
    )
    passed = (
        (F.col("scarce_types") == 0)
        & (F.col("refused_topics") >= min_rejected)
        & F.col("anon_messages_pct").between(*anon_pct_range)
    )
    return daily_coverage.withColumn("passed", passed.eqNullSafe(True))


def reconcile_log_with_objects(
    logs: DataFrame, topics: DataFrame, messages: DataFrame, logged_since: date
) -> DataFrame:
    """Return discrepancies between successful log events and the topic and message tables.

    Objects created before ``logged_since`` need no log row. Both sides are unioned and aggregated
    rather than joined, so a hot key with millions of log rows is combined map-side.
    """
    object_events = logs.filter(
        is_event("create_topic", "write_message", "delete_topic")
        & succeeded()
        & F.col("object_id").isNotNull()
    ).select(
        infer_object_type(F.col("event_type")).alias("object_type"),
        "object_id",
        "user_id",
        (~is_event("delete_topic")).alias("created"),
        is_event("delete_topic").alias("deleted"),
    )

    def normalize_stored(
        df: DataFrame, object_type: str, *extra_cols: str
    ) -> DataFrame:
        return df.select(
            F.lit(object_type).alias("object_type"),
            F.col("id").alias("object_id"),
            "user_id",
            F.lit(True).alias("stored"),
            (F.col("created_at") >= timestamp_ntz_literal(logged_since)).alias(
                "recent"
            ),
            *extra_cols,
        )

    flag_cols = ["created", "deleted", "stored", "recent", "is_deleted"]
    flag_aggs = [F.max(name).alias(name) for name in flag_cols]
    is_created = F.col("created")
    is_stored = F.col("stored")
    objects = (
        union_all(
            [
                object_events,
                normalize_stored(topics, "topic", "is_deleted"),
                normalize_stored(messages, "message"),
            ]
        )
        .fillna(False, subset=flag_cols)
        .groupBy("object_type", "object_id", "user_id")
        .agg(*flag_aggs)
        .groupBy("object_type", "object_id")
        .agg(
            *flag_aggs,
            F.max(is_stored & F.col("user_id").isNotNull() & ~is_created).alias(
                "disowned"
            ),
        )
    )
    is_topic = F.col("object_type") == "topic"
    checks = {
        "not_stored": is_created & ~is_stored,
        "not_logged": F.col("recent") & ~is_created,
        "author_differs": is_created & F.col("disowned"),
        "deletion_differs": is_topic
        & is_stored
        & (F.col("is_deleted") != F.col("deleted")),
    }
    finding = F.explode(
        F.array(*[F.when(condition, name) for name, condition in checks.items()])
    )
    return objects.select("object_type", "object_id", finding.alias("finding")).dropna()
