"""Compute individual report metrics, running only the steps that each one needs.

Each returns one row per day with well-formed logs and matches the report on the days it covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpulse.functions.events import is_event
from boardpulse.functions.ratios import (
    percent,
    percent_change,
    sum_if,
    mean_whole_seconds,
    decimal_sum,
)
from boardpulse.functions.times import to_day, micros_between
from boardpulse.operators.calendar import with_previous_day
from boardpulse.operators.extracts import get_member_ids, with_anonymous_flag
from boardpulse.operators.report import daily_totals
from boardpulse.operators.schema_rules import is_well_formed
from boardpulse.operators.sequence_rules import STANDARD_POLICY, preaggregate_logs
from boardpulse.operators.sessions import ends_session


def _user_id_for_event(event_type: str) -> Column:
    return F.when(is_event(event_type), F.col("user_id"))


def _aggregate_daily(logs: DataFrame, **aggregates: Column) -> DataFrame:
    by_day = logs.filter(is_well_formed()).groupBy(to_day().alias("day"))
    return by_day.agg(*[expr.alias(name) for name, expr in aggregates.items()])


def _count_events_by_role(
    logs: DataFrame, users: DataFrame, event_type: str
) -> DataFrame:
    """Count daily events of one type, for all users (``total``) and members (``by_members``)."""
    user_counts = (
        logs.filter(is_well_formed())
        .groupBy(to_day().alias("day"), _user_id_for_event(event_type).alias("user_id"))
        .agg(F.count_if(is_event(event_type)).alias("events"))
    )
    member_events = sum_if(~F.col("anonymous"), "events").alias("by_members")
    by_day = with_anonymous_flag(user_counts, get_member_ids(users)).groupBy("day")
    return by_day.agg(F.sum("events").alias("total"), member_events)


def new_accounts(logs: DataFrame) -> DataFrame:
    return _aggregate_daily(
        logs, new_accounts=F.count_distinct(_user_id_for_event("registration"))
    )


def total_messages(logs: DataFrame) -> DataFrame:
    return _aggregate_daily(logs, total_messages=F.count_if(is_event("write_message")))


def anon_messages_pct(logs: DataFrame, users: DataFrame) -> DataFrame:
    anon_pct = percent(F.col("total") - F.col("by_members"), "total")
    return _count_events_by_role(logs, users, "write_message").select(
        "day", anon_pct.alias("anon_messages_pct")
    )


def topics_growth_pct(logs: DataFrame, users: DataFrame) -> DataFrame:
    daily_counts = with_previous_day(
        _count_events_by_role(logs, users, "create_topic"), before="by_members"
    )
    growth = percent_change(F.col("before"), F.col("by_members"))
    return daily_counts.select("day", growth.alias("topics_growth_pct"))


def avg_session_duration(logs: DataFrame) -> DataFrame:
    avg_duration = mean_whole_seconds(decimal_sum("length"), F.count("length"))
    return (
        preaggregate_logs(
            logs.filter(is_well_formed()), STANDARD_POLICY.without_warnings()
        )
        .withColumn(
            "length",
            F.when(ends_session(), micros_between("previous_time", "log_time")),
        )
        .groupBy(to_day().alias("day"))
        .agg(avg_duration.alias("avg_session_duration_sec"))
    )


def d1_retention_pct(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Compute day-1 retention. Needs full validation, as dropped rows do not count as activity."""
    retention = percent("returned", "previous_registrants").alias("d1_retention_pct")
    return daily_totals(logs.filter(is_well_formed()), users).select("day", retention)
