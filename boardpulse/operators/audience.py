"""Audience metrics: user segments, active users, retention and the sign-up funnel.

Most operators first aggregate the log to one row per user and day. This bounds each user's rows by
the number of days, so grouping or sorting by user is safe from skew even for the busiest account.
"""

from __future__ import annotations

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardpulse.functions.events import failed, is_anonymous, is_event, succeeded
from boardpulse.functions.ratios import percent, sum_if
from boardpulse.functions.times import (
    MICROS_PER_SECOND,
    to_day,
    interval_literal,
    micros_between,
)
from boardpulse.operators.calendar import log_calendar
from boardpulse.operators.histories import user_timeline
from boardpulse.operators.skew import lookup

# The sign-up funnel stages, in order, mapped to the event type that completes each.
FUNNEL_STAGES = {
    "visited": "first_visit",
    "registered": "registration",
    "logged_in": "login",
    "wrote": "write_message",
}


def user_segments(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Label each user in either table as member, visitor or unknown, and summarize their activity."""
    activity = logs.groupBy("user_id").agg(
        F.count("*").alias("event_count"),
        F.count_distinct(to_day()).alias("active_days"),
        F.count_if(is_event("write_message")).alias("messages"),
        F.count_if(failed()).alias("errors"),
        F.min("log_time").alias("first_time"),
        F.max("log_time").alias("last_time"),
    )
    segment = F.when(is_anonymous(), "visitor").otherwise("member")
    known_users = users.select("user_id", segment.alias("segment"))
    return (
        known_users.join(activity, "user_id", "full")
        .fillna({"segment": "unknown"})
        .fillna(0)
    )


def pre_signup_messages(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Count, per day, the messages that current members wrote before they registered.

    The report uses each user's current record, so its anonymous share for a past day decreases as
    that day's visitors register. ``anon_then_pct`` is the point-in-time share, which is stable.
    """
    messages = lookup(
        logs.filter(is_event("write_message")), users, ["user_id"], "log_time"
    )
    anonymous_count = F.count_if(is_anonymous())
    pre_signup_count = F.count_if(
        ~is_anonymous() & (F.col("log_time") < F.col("created_at"))
    )
    return messages.groupBy(to_day().alias("day")).agg(
        F.count("*").alias("total_messages"),
        pre_signup_count.alias("pre_signup_messages"),
        percent(anonymous_count, F.count("*")).alias("anon_now_pct"),
        percent(anonymous_count + pre_signup_count, F.count("*")).alias(
            "anon_then_pct"
        ),
    )


def rolling_active_users(
    logs: DataFrame, window_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Count, per day, new users and exact distinct users over each of the trailing ``window_days``.

    Each active day starts an interval that ends at the user's next active day. A user's intervals
    never overlap, so the distinct counts reduce to sums over a table bounded by the date range.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_to_next = F.datediff(F.lead("day").over(user_window), "day")
    intervals = (
        logs.select("user_id", to_day().alias("day"))
        .distinct()
        .select(
            "day",
            F.least(days_to_next, F.lit(max(window_days))).alias("length"),
            F.lag("day").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("day", "length", "is_first")
        .agg(F.count("*").alias("users"))
    )
    age = F.col("age")
    interval_days = intervals.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("length") - 1))
    )
    return (
        log_calendar(logs)
        .join(interval_days.withColumn("day", F.date_add("day", age)), "day", "left")
        .groupBy("day")
        .agg(
            *[
                sum_if(age < days, "users").alias(f"active_{days}d")
                for days in window_days
            ],
            sum_if(F.col("is_first") & (age == 0), "users").alias("new_users"),
        )
    )


def retention_cohorts(logs: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Compute day-N retention for each daily registration cohort, up to ``horizon_days``."""
    day = to_day()
    registrants = (
        logs.groupBy("user_id", day.alias("day"))
        .agg(F.max(is_event("registration")).alias("registered"))
        .groupBy("user_id")
        .agg(
            F.collect_list("day").alias("active_days"),
            F.collect_list(F.when(F.col("registered"), F.col("day"))).alias(
                "cohort_days"
            ),
        )
        .select(F.explode("cohort_days").alias("cohort_day"), "active_days")
    )
    retained_counts = [
        F.count_if(F.array_contains("active_days", F.date_add("cohort_day", offset)))
        for offset in range(1, horizon_days + 1)
    ]
    last_day = logs.agg(to_day(F.max("log_time"))).scalar()
    return (
        registrants.groupBy("cohort_day")
        .agg(
            F.count("*").alias("cohort_size"),
            F.array(*retained_counts).alias("returns"),
        )
        .select("*", F.posexplode("returns").alias("index", "returned_users"))
        .select(
            "cohort_day",
            (F.col("index") + 1).alias("day_offset"),
            "cohort_size",
            "returned_users",
            percent("returned_users", "cohort_size").alias("retention_pct"),
        )
        .filter(F.date_add("cohort_day", "day_offset") <= last_day)
    )


def _funnel_candidates(logs: DataFrame) -> DataFrame:
    """Return the successful events that could complete a funnel stage for their user.

    Within each user's time slice, a candidate is a stage's first event, or its first event after a
    candidate of the previous stage. This keeps at most ten rows per slice, regardless of its size.
    """
    log_time = F.col("log_time")
    slice_window = Window.partitionBy("user_id", "slice")
    events = user_timeline(logs).sliced(
        logs.filter(succeeded() & is_event(*FUNNEL_STAGES.values()))
    )
    events = events.withColumnRenamed("_slice", "slice")
    candidate_cols: list[str] = []
    prev_stage_cols: list[str] = []
    for stage, event in FUNNEL_STAGES.items():
        conditions = [
            is_event(event),
            *[is_event(event) & (log_time > F.col(c)) for c in prev_stage_cols],
        ]
        first_times = {
            f"{stage}_{index}": F.min(F.when(condition, log_time)).over(slice_window)
            for index, condition in enumerate(conditions)
        }
        events, prev_stage_cols = events.withColumns(first_times), list(first_times)
        candidate_cols += prev_stage_cols
    is_candidate = log_time.isin(*map(F.col, candidate_cols))
    return events.filter(is_candidate).select("user_id", "event_type", "log_time")


def signup_funnel(
    logs: DataFrame, conversion_window: timedelta = timedelta(hours=168)
) -> DataFrame:
    """Count each day's new visitors who reach each stage, in order, within ``conversion_window``."""
    log_time = F.col("log_time")
    user_window = Window.partitionBy("user_id")
    entry_time = F.min(F.when(is_event(FUNNEL_STAGES["visited"]), log_time)).over(
        user_window
    )
    events = _funnel_candidates(logs).withColumn("visited", entry_time)
    events = events.filter(
        log_time.between(
            F.col("visited"), F.col("visited") + interval_literal(conversion_window)
        )
    )
    for prev_stage, stage in pairwise(FUNNEL_STAGES):
        reaches_stage = is_event(FUNNEL_STAGES[stage]) & (log_time > F.col(prev_stage))
        events = events.withColumn(
            stage, F.min(F.when(reaches_stage, log_time)).over(user_window)
        )
    signup_sec = micros_between("visited", "registered") / MICROS_PER_SECOND
    return (
        events.filter(log_time == F.col("visited"))
        .groupBy(to_day("visited").alias("entry_day"))
        .agg(
            *[F.count(stage).alias(stage) for stage in FUNNEL_STAGES],
            F.avg(signup_sec).alias("avg_signup_sec"),
        )
    )
