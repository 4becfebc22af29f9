"""Queries for sessions, visits and other patterns in user event sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boardpulse.model import EVENT_TYPES
from boardpulse.operators import sessions as timelines
from boardpulse.operators.histories import user_timeline
from boardpulse.queries.shared_sql import (
    ANONYMOUS,
    ENDED_SESSIONS,
    EVENT_TYPE_LIST,
    sequenced_sql,
)
from boardpulse.sources.tables import ForumData


def prev_auth_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event of a known type with the user's previous login or logout, if recent."""
    events = ForumData(spark, data_dir).logs.select("user_id", "log_time", "event_type")
    return timelines.with_previous_auth(events, user_timeline(events), also=EVENT_TYPES)


PREV_AUTH_EVENT_SQL = f"""
SELECT user_id, log_time, event_type, previous_event, previous_time
FROM {sequenced_sql("forum_logs")} WHERE event_type IN {EVENT_TYPE_LIST}
"""


def auth_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each login and logout with the user's previous auth event and the elapsed time."""
    return timelines.auth_gaps(ForumData(spark, data_dir).logs)


AUTH_GAPS_SQL = f"""
SELECT *, epoch_us(log_time) - epoch_us(previous_time) AS gap_us
FROM ({PREV_AUTH_EVENT_SQL}) WHERE event_type IN ('login', 'logout')
"""


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return login-to-logout sessions with their duration and activity counts."""
    return timelines.build_sessions(ForumData(spark, data_dir).logs)


SESSIONS_SQL = f"""
SELECT s.user_id, login_time, logout_time, duration_us,
    count(*) FILTER (event_type = 'view_topic') AS views,
    count(*) FILTER (event_type = 'write_message') AS messages,
    count(*) FILTER (event_type = 'create_topic') AS topics
FROM {ENDED_SESSIONS} s
LEFT JOIN forum_logs l ON l.user_id = s.user_id AND log_time > login_time AND log_time < logout_time
GROUP BY ALL
"""


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak number of concurrent sessions and when it was first reached."""
    return timelines.peak_concurrent_sessions(ForumData(spark, data_dir).logs)


PEAK_CONCURRENT_SESSIONS_SQL = f"""
WITH parts AS (
    SELECT day, greatest(login_time, day::TIMESTAMP) AS opens, logout_time AS closes
    FROM (
        SELECT *, unnest(list_distinct([login_time::DATE, logout_time::DATE])) AS day
        FROM {ENDED_SESSIONS})
    WHERE opens < closes),
levels AS (
    SELECT day, opens, (
        SELECT count(*) FROM parts other
        WHERE other.day = p.day AND other.opens <= p.opens AND p.opens < other.closes) AS level
    FROM parts p)
SELECT day, count(*) AS open_sessions, max(level) AS peak_sessions,
    first(opens ORDER BY level DESC, opens) AS peak_time
FROM levels GROUP BY day
"""


def idle_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events into visits by idle timeout, which also covers users who never log out."""
    return timelines.idle_visits(ForumData(spark, data_dir).logs)


IDLE_VISITS_SQL = """
WITH paused AS (
    SELECT *, log_time > lag(log_time) OVER (PARTITION BY user_id ORDER BY log_time)
        + INTERVAL 30 MINUTE AS after_pause
    FROM forum_logs),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY log_time) AS visit
    FROM paused)
SELECT user_id, min(log_time) AS start_time, max(log_time) AS end_time,
    arg_min(event_type, log_time) AS entry_event, arg_max(event_type, log_time) AS exit_event,
    count(*) AS event_count, count(*) FILTER (server_response = 'error') AS error_count
FROM numbered GROUP BY user_id, visit
"""


def failed_login_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of failed logins per account and flag those followed by a successful login."""
    return timelines.failed_login_bursts(ForumData(spark, data_dir).logs)


FAILED_LOGIN_BURSTS_SQL = """
WITH logins AS (
    SELECT *,
        coalesce(lag(server_response) OVER w = 'error'
            AND log_time <= lag(log_time) OVER w + INTERVAL 5 MINUTE, false) AS continues,
        coalesce(lead(server_response) OVER w = 'success'
            AND lead(log_time) OVER w <= log_time + INTERVAL 5 MINUTE, false) AS success_follows
    FROM forum_logs WHERE event_type = 'login'
    WINDOW w AS (PARTITION BY user_id ORDER BY log_time)),
failed AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY user_id ORDER BY log_time) AS run
    FROM logins WHERE server_response = 'error')
SELECT user_id, min(log_time) AS first_time, max(log_time) AS last_time, count(*) AS failures,
    arg_max(success_follows, log_time) AS then_succeeded
FROM failed GROUP BY user_id, run HAVING count(*) >= 5
"""


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and average gap of transitions between users' consecutive events."""
    return timelines.event_transitions(ForumData(spark, data_dir).logs)


EVENT_TRANSITIONS_SQL = """
SELECT from_event, to_event, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_event) AS share,
    avg(gap_us) / 1e6 AS avg_gap_sec
FROM (
    SELECT event_type AS from_event, lead(event_type) OVER w AS to_event,
        epoch_us(lead(log_time) OVER w) - epoch_us(log_time) AS gap_us
    FROM forum_logs WINDOW w AS (PARTITION BY user_id ORDER BY log_time))
WHERE gap_us <= 1800000000 GROUP BY from_event, to_event
"""


def logged_out_message_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily anonymous message share by login state and by current account status."""
    data = ForumData(spark, data_dir)
    return timelines.logged_out_message_share(data.logs, data.users)


LOGGED_OUT_MESSAGE_SHARE_SQL = f"""
SELECT day, count(*) FILTER ({ANONYMOUS}) AS visitor_messages,
    count(*) FILTER (username <> '' AND previous_event = 'login') AS logged_in_messages,
    count(*) - visitor_messages - logged_in_messages AS logged_out_messages,
    100.0 * visitor_messages / count(*) AS anon_messages_pct,
    100.0 * (count(*) - logged_in_messages) / count(*) AS not_logged_in_pct
FROM {sequenced_sql("forum_logs", counts="server_response = 'success'")}
LEFT JOIN forum_users USING (user_id)
WHERE event_type = 'write_message' GROUP BY day
"""
