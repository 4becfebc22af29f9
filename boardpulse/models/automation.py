"""Score users for bot and spam behaviour, using signals that moderators can interpret."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardpulse.functions.events import is_event
from boardpulse.functions.ratios import sum_if
from boardpulse.functions.times import to_day
from boardpulse.operators.alerts import threshold_breaches, traffic_totals
from boardpulse.operators.extracts import get_member_ids, with_anonymous_flag
from boardpulse.operators.skew import lookup
from boardpulse.sources.workspace import materialize

# Human users rarely generate this many events within one clock minute.
BURST_EVENTS = 4
# Added to share denominators to dampen the scores of users with few events.
SMOOTHING_COUNT = 10
# Maximum number of distinct clock hours per day in which a human is expected to be active.
WAKING_HOURS = 16

SIGNAL_COLUMNS = ("burst_share", "repeat_share", "sleepless_share")


def _aggregate_daily_activity(logs: DataFrame) -> DataFrame:
    per_minute_df = logs.groupBy(
        "user_id",
        to_day().alias("day"),
        F.hour("log_time").alias("hour"),
        F.minute("log_time"),
    ).agg(
        F.count("*").alias("events"),
        F.count_if(is_event("write_message")).alias("messages"),
    )
    return per_minute_df.groupBy("user_id", "day").agg(
        F.sum("events").alias("events"),
        F.sum("messages").alias("messages"),
        sum_if(F.col("events") >= BURST_EVENTS, "events").alias("burst_events"),
        F.bit_count(F.bit_or(F.expr("shiftleft(1, hour)"))).alias("hours"),
    )


def _find_alert_days(logs: DataFrame, member_ids_df: DataFrame) -> DataFrame:
    """Return one row per day on which the anonymous message share exceeds its threshold."""
    totals_df = traffic_totals(
        logs.filter(is_event("write_message")), member_ids_df, "day", to_day()
    )
    alerts_df = threshold_breaches(totals_df).filter(
        F.col("rule") == "anon_message_share"
    )
    return alerts_df.select("day", F.lit(True).alias("alerted"))


def _compute_repeat_shares(messages: DataFrame) -> DataFrame:
    duplicate_count = F.count("*") - F.count_distinct(F.sha2("content", 256))
    share = duplicate_count / (F.count("*") + SMOOTHING_COUNT)
    return (
        messages.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(share.alias("repeat_share"))
    )


def detect_automated_users(
    logs: DataFrame, users: DataFrame, messages: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Score every user in ``logs`` from 0 to 1, and flag those above ``threshold``.

    - ``burst_share``: share of events in minutes with at least ``BURST_EVENTS`` events.
    - ``repeat_share``: share of messages that exactly duplicate one the user sent earlier.
    - ``sleepless_share``: how far the user's maximum daily active hours exceed ``WAKING_HOURS``.

    ``score`` is a noisy-OR that treats each signal as a probability, so any one signal can produce
    a high score. ``alert_messages`` counts the user's anonymous messages on days when the anonymous
    share triggered an alert; sort the flagged users by it to see who caused those alerts.
    """
    member_ids_df = get_member_ids(users)
    excess_hours = F.greatest(F.max("hours") - WAKING_HOURS, F.lit(0))
    alert_days_df = materialize(_find_alert_days(logs, member_ids_df))
    activity_df = (
        lookup(
            _aggregate_daily_activity(logs), alert_days_df, ["day"], spread_by="user_id"
        )
        .groupBy("user_id")
        .agg(
            F.sum("events").alias("event_count"),
            sum_if(F.col("alerted"), "messages").alias("alert_messages"),
            (F.sum("burst_events") / (F.sum("events") + SMOOTHING_COUNT)).alias(
                "burst_share"
            ),
            (excess_hours / (24 - WAKING_HOURS)).alias("sleepless_share"),
        )
    )
    score = 1 - math.prod(1 - F.col(signal) for signal in SIGNAL_COLUMNS)
    return (
        with_anonymous_flag(activity_df, member_ids_df)
        .join(_compute_repeat_shares(messages), "user_id", "left")
        .fillna({"repeat_share": 0.0})
        .withColumn(
            "alert_messages", F.col("alert_messages") * F.col("anonymous").cast("long")
        )
        .select(
            "user_id", "anonymous", "event_count", "alert_messages", *SIGNAL_COLUMNS
        )
        .withColumns({"score": score, "is_automated": score > threshold})
    )
