"""Supplementary metrics on the validated logs, beyond the six in the daily report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpulse.functions.events import is_auth, is_event
from boardpulse.functions.ratios import (
    fraction,
    percent,
    mean_whole_seconds,
    decimal_sum,
)
from boardpulse.functions.times import to_day, enclosing_periods, micros_between
from boardpulse.operators.calendar import with_previous_day
from boardpulse.operators.extracts import get_member_ids, with_anonymous_flag
from boardpulse.operators.histories import collapse_runs, user_timeline
from boardpulse.operators.report import (
    TRAFFIC_COUNTS,
    user_days_window,
    is_active,
    aggregate_user_days,
)
from boardpulse.operators.schema_rules import is_well_formed
from boardpulse.operators.sequence_rules import (
    STANDARD_POLICY,
    ValidationPolicy,
    accepted_counts,
)
from boardpulse.operators.sessions import is_recent
from boardpulse.operators.skew import union_all


def report_rollup(
    logs: DataFrame, users: DataFrame, policy: ValidationPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute weekly, monthly and all-time metrics, counting each user once per period."""
    user_periods = (
        aggregate_user_days(logs, users, policy)
        .filter(is_active())
        .select("*", enclosing_periods("day", "week", "month", "all"))
        .groupBy("user_id", "grain", "period")
        .agg(
            F.min("day").alias("day"),
            F.max("registered").alias("registered"),
            *[F.sum(name).alias(name) for name in (*TRAFFIC_COUNTS, "topics")],
        )
    )
    return (
        user_periods.groupBy("grain", "period")
        .agg(
            F.coalesce("period", F.min("day")).alias("period_start"),
            F.count("*").alias("active_users"),
            F.count_if("registered").alias("new_accounts"),
            F.sum("messages").alias("total_messages"),
            percent(F.sum("anon_messages"), F.sum("messages")).alias(
                "anon_messages_pct"
            ),
            F.sum("topics").alias("topics_created"),
            fraction(F.sum("errors"), F.sum("responses")).alias("error_rate"),
        )
        .drop("period")
    )


def error_rate(
    logs: DataFrame, users: DataFrame, policy: ValidationPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute the daily fraction of failed responses, per event type and overall (``all``)."""
    return (
        accepted_counts(logs, users, policy)
        .withColumn("event_type", F.explode(F.array("event_type", F.lit("all"))))
        .groupBy("day", "event_type")
        .agg(F.sum("responses").alias("responses"), F.sum("errors").alias("errors"))
        .withColumn("error_rate", fraction("errors", "responses"))
    )


def pre_registration_visitors(
    logs: DataFrame, users: DataFrame, policy: ValidationPolicy = STANDARD_POLICY
) -> DataFrame:
    """Count each day's registrants who were active on the previous day, and on any earlier day."""
    registered = F.col("registered")
    days_since_active = F.col("days_away")
    return (
        aggregate_user_days(logs, users, policy)
        .filter(is_active())
        .withColumn(
            "days_away", F.datediff("day", F.lag("day").over(user_days_window()))
        )
        .groupBy("day")
        .agg(
            F.count_if(registered).alias("registrants"),
            F.count_if(registered & (days_since_active == 1)).alias(
                "active_day_before"
            ),
            F.count_if(registered & days_since_active.isNotNull()).alias(
                "active_earlier"
            ),
        )
    )


def two_day_messages(logs: DataFrame) -> DataFrame:
    """Count messages per day, with a rolling total over two calendar days."""
    daily_counts = (
        logs.filter(is_well_formed())
        .groupBy(to_day().alias("day"))
        .agg(F.count_if(is_event("write_message")).alias("day_messages"))
    )
    return with_previous_day(daily_counts, earlier="day_messages").select(
        "day",
        "day_messages",
        (F.col("day_messages") + F.col("earlier")).alias("two_day_messages"),
    )


def _accepted_auth_gaps(logs: DataFrame) -> DataFrame:
    """Emit each accepted login or logout twice: for its event ``day`` and for the next day.

    ``gap_us`` is the time to the user's next accepted auth event, or null if there is none by the
    end of ``day``.
    """

    def starts_new_run(previous: Column, current: Column) -> Column:
        both_logouts = (previous.event_type == "logout") & (
            current.event_type == "logout"
        )
        return ~(both_logouts & is_recent(previous.log_time, current.log_time))

    # Each run is one accepted row followed by any repeated logouts that validation drops.
    auth_logs = logs.filter(is_auth() & is_well_formed())
    start = F.col("first.log_time")
    end = F.col("following.log_time")
    day = F.col("day")
    return (
        collapse_runs(
            auth_logs,
            user_timeline(logs),
            ["log_time", "event_type"],
            breaks=starts_new_run,
        )
        .withColumn(
            "day", F.explode(F.array(to_day(start), F.date_add(to_day(start), 1)))
        )
        .select(
            "day",
            (day == to_day(start)).alias("is_own_day"),
            F.when(to_day(end) <= day, micros_between(start, end)).alias("gap_us"),
        )
    )


def _other_accepted_days(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Return the days with accepted non-auth events. The result may contain duplicates."""
    topic_author = F.when(is_event("create_topic"), F.col("user_id")).alias("user_id")
    non_auth_events = logs.filter(~is_auth() & is_well_formed()).select(
        to_day().alias("day"), topic_author
    )
    return (
        with_anonymous_flag(non_auth_events.distinct(), get_member_ids(users))
        .filter(F.col("user_id").isNull() | ~F.col("anonymous"))
        .select("day", F.lit(True).alias("is_own_day"))
    )


def avg_auth_gap(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the mean time between consecutive auth events over each day and the previous day.

    Unlike session duration, this includes the time from a logout to the next login. A gap counts
    for every day whose two-day window contains both of its events.
    """
    return (
        union_all([_accepted_auth_gaps(logs), _other_accepted_days(logs, users)])
        .groupBy("day")
        .agg(
            F.count("gap_us").alias("gap_count"),
            mean_whole_seconds(decimal_sum("gap_us"), F.count("gap_us")).alias(
                "avg_gap_sec"
            ),
            F.max("is_own_day").alias("has_rows"),
        )
        .filter("has_rows")
        .drop("has_rows")
    )
