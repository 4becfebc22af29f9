"""Login state, sessions and visits, derived from each user's ordered events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardpulse.functions.events import failed, is_auth, is_event, succeeded
from boardpulse.functions.ratios import fraction, percent, sum_if, decimal_sum
from boardpulse.functions.times import (
    MICROS_PER_SECOND,
    to_day,
    interval_literal,
    micros_between,
    truncate_to_day,
    time_bucket,
)
from boardpulse.model import AUTH_EVENTS
from boardpulse.operators.extracts import (
    auth_events,
    get_member_ids,
    with_anonymous_flag,
)
from boardpulse.operators.histories import (
    HistorySpec,
    collapse_runs,
    user_timeline,
    with_previous_row,
    with_running_aggregates,
)

IDLE_LIMIT = timedelta(minutes=30)

# Maps each session counter column to the event type it counts.
SESSION_ACTIONS = {
    "views": "view_topic",
    "messages": "write_message",
    "topics": "create_topic",
}


def is_recent(earlier: Column | str, later: Column | str) -> Column:
    """Return whether ``earlier`` is at most one calendar day before ``later``.

    Older logins and logouts are ignored, so that a daily run, which reads two days of data,
    matches a run over the full log.
    """
    return F.datediff(to_day(later), to_day(earlier)) <= 1


def with_last_auth(
    logs: DataFrame, timeline: HistorySpec, also: Sequence[str] = ()
) -> DataFrame:
    """Return logins, logouts and the event types in ``also``, each with its preceding auth event.

    ``last_event`` and ``last_time`` describe the user's latest earlier login or logout, of any age.
    ``timeline`` is the :func:`user_timeline` of ``logs`` or of its source table.
    """
    if not also:
        events = with_previous_row(
            auth_events(logs), timeline, ["event_type", "log_time"]
        )
        last_cols = {
            "last_event": F.col("previous.event_type"),
            "last_time": F.col("previous.log_time"),
        }
        return events.withColumns(last_cols).drop("previous")
    auth_times = {
        f"_{event}": F.when(is_event(event), F.col("log_time")) for event in AUTH_EVENTS
    }
    events = with_running_aggregates(
        logs.filter(is_event(*AUTH_EVENTS, *also)), timeline, maxima=auth_times
    )
    last_time = F.greatest(*auth_times)
    last_event = [
        F.when(F.col(f"_{event}") == last_time, event) for event in AUTH_EVENTS
    ]
    last_cols = {"last_event": F.coalesce(*last_event), "last_time": last_time}
    return events.withColumns(last_cols).drop(*auth_times)


def with_previous_auth(
    logs: DataFrame, timeline: HistorySpec, also: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`with_last_auth`, but set ``previous_event`` and ``previous_time`` if recent."""
    recent = is_recent("last_time", "log_time")
    previous_cols = {
        "previous_event": F.when(recent, F.col("last_event")),
        "previous_time": F.when(recent, F.col("last_time")),
    }
    events = with_last_auth(logs, timeline, also)
    return events.withColumns(previous_cols).drop("last_event", "last_time")


def follows(event_type: str) -> Column:
    """Return whether the row's ``previous_event`` equals ``event_type``. Never null."""
    return F.expr(f"previous_event <=> '{event_type}'")


def ends_session() -> Column:
    return is_event("logout") & follows("login")


def auth_gaps(logs: DataFrame) -> DataFrame:
    """Return each auth event with the user's previous one and the gap in microseconds."""
    events = with_previous_auth(
        logs.select("user_id", "log_time", "event_type"), user_timeline(logs)
    )
    return events.withColumn("gap_us", micros_between("previous_time", "log_time"))


def build_sessions(logs: DataFrame) -> DataFrame:
    """Return one row per login-to-logout session, with its duration and action counts.

    With consecutive logins, the session starts at the last one. Repeated logouts are ignored.
    """

    def is_boundary(prev: Column, curr: Column) -> Column:
        return (prev.event_type == "logout") | (curr.event_type == "login")

    runs = collapse_runs(
        logs.filter(is_event(*AUTH_EVENTS, *SESSION_ACTIONS.values())),
        user_timeline(logs),
        ["log_time", "event_type"],
        is_boundary,
        sums={
            name: is_event(event).cast("int") for name, event in SESSION_ACTIONS.items()
        },
    )
    return runs.filter(
        (F.col("first.event_type") == "login")
        & (F.col("last.event_type") == "logout")
        & is_recent("first.log_time", "last.log_time")
    ).select(
        "user_id",
        F.col("first.log_time").alias("login_time"),
        F.col("last.log_time").alias("logout_time"),
        micros_between("first.log_time", "last.log_time").alias("duration_us"),
        *SESSION_ACTIONS,
    )


def _session_count_changes(logs: DataFrame) -> DataFrame:
    """Return the sessions ``opened`` and the net ``change`` in open sessions per timestamp.

    A session that crosses midnight reopens at 00:00, so each day can be counted from zero.
    """
    login_time = F.col("previous_time")
    logout_time = F.col("log_time")
    midnight = truncate_to_day(logout_time)
    ends_after_midnight = logout_time > midnight

    def make_change(time: Column, delta: int) -> Column:
        return F.struct(time.alias("time"), F.lit(delta).alias("change"))

    changes = F.array(
        make_change(login_time, 1),
        make_change(F.when(ends_after_midnight & (login_time < midnight), midnight), 1),
        make_change(F.when(ends_after_midnight, logout_time), -1),
    )
    return (
        auth_gaps(logs)
        .filter(ends_session())
        .select(F.inline(changes))
        .dropna()
        .groupBy("time")
        .agg(
            F.count_if(F.col("change") > 0).alias("opened"),
            F.sum("change").alias("change"),
        )
    )


def peak_concurrent_sessions(logs: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent sessions and when it was first reached.

    Peaks are computed relative to each minute's start, so the daily window has one row per minute.
    """

    def build_peak_aggs(level_col: str) -> list[Column]:
        sort_key = F.struct((-F.col(level_col)).alias("depth"), "time")
        return [F.max(level_col).alias("level"), F.min(sort_key).time.alias("time")]

    minute_window = Window.partitionBy("minute").orderBy("time")
    minute_peaks = (
        _session_count_changes(logs)
        .withColumn("minute", time_bucket("time", timedelta(minutes=1)))
        .withColumn("level", F.sum("change").over(minute_window))
        .groupBy("minute")
        .agg(
            F.sum("opened").alias("opened"),
            F.sum("change").alias("change"),
            *build_peak_aggs("level"),
        )
        .withColumn("day", to_day("time"))
    )
    start_level = F.sum("change").over(
        Window.partitionBy("day").orderBy("minute")
    ) - F.col("change")
    return (
        minute_peaks.withColumn("level", start_level + F.col("level"))
        .groupBy("day")
        .agg(F.sum("opened").alias("open_sessions"), *build_peak_aggs("level"))
        .withColumnsRenamed({"level": "peak_sessions", "time": "peak_time"})
    )


def idle_visits(logs: DataFrame, idle_limit: timedelta = IDLE_LIMIT) -> DataFrame:
    """Sessionize each user's events into visits, splitting on gaps longer than ``idle_limit``."""
    visits = collapse_runs(
        logs,
        user_timeline(logs),
        ["log_time", "event_type"],
        breaks=lambda prev, curr: curr.log_time - prev.log_time
        > interval_literal(idle_limit),
        sums={"event_count": F.lit(1), "error_count": failed().cast("int")},
    )
    return visits.select(
        "user_id",
        F.col("first.log_time").alias("start_time"),
        F.col("last.log_time").alias("end_time"),
        F.col("first.event_type").alias("entry_event"),
        F.col("last.event_type").alias("exit_event"),
        "event_count",
        "error_count",
    )


def failed_login_bursts(
    logs: DataFrame, min_failures: int = 5, max_gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Find bursts of failed logins per user, and flag those soon followed by a successful login."""

    def is_within_gap(prev: Column, curr: Column) -> Column:
        return curr.log_time - prev.log_time <= interval_literal(max_gap)

    def is_boundary(prev: Column, curr: Column) -> Column:
        return ~is_within_gap(prev, curr) | (
            prev.server_response != curr.server_response
        )

    runs = collapse_runs(
        logs.filter(is_event("login")),
        user_timeline(logs),
        ["log_time", "server_response"],
        is_boundary,
        sums={"failures": failed().cast("int")},
    )
    last = F.col("last")
    following = F.col("following")
    then_succeeded = (following.server_response == "success") & is_within_gap(
        last, following
    )
    return runs.filter(F.col("failures") >= min_failures).select(
        "user_id",
        F.col("first.log_time").alias("first_time"),
        last.log_time.alias("last_time"),
        "failures",
        then_succeeded.eqNullSafe(True).alias("then_succeeded"),
    )


def event_transitions(logs: DataFrame, idle_limit: timedelta = IDLE_LIMIT) -> DataFrame:
    """Return the count, share and average gap of each event transition within ``idle_limit``."""
    pairs = with_previous_row(
        logs, user_timeline(logs), ["event_type", "log_time"]
    ).filter(
        F.col("log_time") - F.col("previous.log_time") <= interval_literal(idle_limit)
    )
    transition_counts = (
        pairs.withColumn("gap_us", micros_between("previous.log_time", "log_time"))
        .withColumns(
            {
                "from_event": F.col("previous.event_type"),
                "to_event": F.col("event_type"),
            }
        )
        .groupBy("from_event", "to_event")
        .agg(
            F.count("*").alias("transitions"),
            decimal_sum("gap_us").cast("double").alias("gap_us"),
        )
    )
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_event"))
    return transition_counts.select(
        "from_event",
        "to_event",
        "transitions",
        fraction("transitions", total_outgoing).alias("share"),
        (fraction("gap_us", "transitions") / MICROS_PER_SECOND).alias("avg_gap_sec"),
    )


def logged_out_message_share(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Break down daily messages by visitors, logged-in members and logged-out members.

    Only successful logins and logouts change the login state.
    """
    is_message = is_event("write_message")
    events = logs.filter(is_message | (is_auth() & succeeded()))
    message_counts = (
        with_previous_auth(events, user_timeline(logs), also=["write_message"])
        .filter(is_message)
        .groupBy("user_id", to_day().alias("day"), follows("login").alias("logged_in"))
        .agg(F.count("*").alias("messages"))
    )
    is_visitor = F.col("anonymous")
    is_logged_in = F.col("logged_in")
    visitor_count = sum_if(is_visitor, "messages")
    logged_out_count = sum_if(~is_visitor & ~is_logged_in, "messages")
    return (
        with_anonymous_flag(message_counts, get_member_ids(users))
        .groupBy("day")
        .agg(
            visitor_count.alias("visitor_messages"),
            sum_if(~is_visitor & is_logged_in, "messages").alias("logged_in_messages"),
            logged_out_count.alias("logged_out_messages"),
            percent(visitor_count, F.sum("messages")).alias("anon_messages_pct"),
            percent(visitor_count + logged_out_count, F.sum("messages")).alias(
                "not_logged_in_pct"
            ),
        )
    )
