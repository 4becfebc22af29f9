"""Reusable SQL fragments shared by multiple queries."""

from __future__ import annotations

LOG_COLUMNS = "user_id, event_type, object_type, object_id, server_response, response_details, log_time"

EVENT_TYPE_LIST = """('first_visit', 'registration', 'login', 'logout',
    'create_topic', 'view_topic', 'delete_topic', 'write_message')"""

ANONYMOUS = "coalesce(username, '') = ''"

WELL_FORMED = f"""coalesce(
    user_id IS NOT NULL AND log_time IS NOT NULL AND response_details IS NOT NULL
    AND event_type IN {EVENT_TYPE_LIST}
    AND server_response IN ('success', 'error')
    AND (object_type IS NULL OR object_type IN ('topic', 'message')), false)"""

LOADABLE = f"({WELL_FORMED} AND json_valid(response_details))"

KNOWN_USERS = """(SELECT user_id FROM forum_users
    UNION SELECT user_id FROM incoming_users WHERE user_id IS NOT NULL)"""

KNOWN_TOPICS = """(SELECT id FROM forum_topics
    UNION SELECT id FROM incoming_topics WHERE id IS NOT NULL)"""

NAMED_USERS = """(SELECT user_id FROM forum_users WHERE username <> ''
    UNION SELECT user_id FROM incoming_users WHERE username <> '' AND user_id IS NOT NULL)"""

LOG_DAYS = """(
    SELECT unnest(generate_series(min(log_time)::DATE, max(log_time)::DATE, INTERVAL 1 DAY))::DATE
        AS day
    FROM forum_logs)"""


def string_member_sql(field_name: str) -> str:
    """Return SQL that extracts a top-level string field from the ``response_details`` JSON."""
    return f"""CASE WHEN json_valid(response_details) THEN
        CASE WHEN json_type(response_details, '$.{field_name}') = 'VARCHAR'
            THEN json_extract_string(response_details, '$.{field_name}') END END"""


def sequenced_sql(relation: str, counts: str = "true") -> str:
    """Return SQL that adds the user's preceding login or logout to each row of ``relation``.

    Only events matching the ``counts`` predicate are considered. The ``last_*`` columns hold the
    preceding event; ``previous_*`` hold it only if it occurred on the same or the previous day.
    """
    is_auth = f"event_type IN ('login', 'logout') AND {counts}"
    return f"""(
    SELECT *,
        if(log_time::DATE - last_time::DATE <= 1, last_event, NULL) AS previous_event,
        if(log_time::DATE - last_time::DATE <= 1, last_time, NULL) AS previous_time
    FROM (
        SELECT *, log_time::DATE AS day,
            last_value(if({is_auth}, event_type, NULL) IGNORE NULLS) OVER earlier AS last_event,
            max(if({is_auth}, log_time, NULL)) OVER earlier AS last_time
        FROM {relation}
        WINDOW earlier AS (
            PARTITION BY user_id ORDER BY log_time
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)))"""


def well_formed_sql(logs: str = "forum_logs", users: str = "forum_users") -> str:
    """Return SQL for schema-valid ``logs`` with the username and preceding login or logout."""
    return sequenced_sql(f"""(SELECT l.*, username, {ANONYMOUS} AS anonymous
        FROM {logs} l LEFT JOIN {users} USING (user_id) WHERE {WELL_FORMED})""")


def accepted_sql(logs: str = "forum_logs", users: str = "forum_users") -> str:
    """Return SQL for the rows of ``logs`` that pass standard validation."""
    return f"""(SELECT * FROM {well_formed_sql(logs, users)}
    WHERE NOT (event_type = 'create_topic' AND anonymous)
        AND NOT (event_type = 'logout' AND previous_event IS NOT DISTINCT FROM 'logout'))"""


def report_sql(accepted_logs: str) -> str:
    """Return SQL that computes the daily report from ``accepted_logs``."""
    return f"""
WITH kept AS {accepted_logs},
daily AS (
    SELECT day,
        count(DISTINCT user_id) FILTER (event_type = 'registration') AS registrants,
        count(*) FILTER (event_type = 'write_message') AS messages,
        count(*) FILTER (event_type = 'write_message' AND anonymous) AS anon_messages,
        count(*) FILTER (event_type = 'create_topic') AS topics
    FROM kept GROUP BY day),
ended AS (
    SELECT day, sum(epoch_us(log_time) - epoch_us(previous_time)) // (count(*) * 1000000) AS mean
    FROM kept WHERE event_type = 'logout' AND previous_event = 'login' GROUP BY day),
came_back AS (
    SELECT day, count(DISTINCT user_id) AS users FROM kept
    WHERE (user_id, day - 1) IN (SELECT (user_id, day) FROM kept WHERE event_type = 'registration')
    GROUP BY day)
SELECT d.day, d.registrants AS new_accounts,
    100.0 * d.anon_messages / nullif(d.messages, 0) AS anon_messages_pct,
    d.messages AS total_messages,
    100.0 * (d.topics - p.topics) / nullif(p.topics, 0) AS topics_growth_pct,
    e.mean::BIGINT AS avg_session_duration_sec,
    100.0 * coalesce(c.users, 0) / nullif(p.registrants, 0) AS d1_retention_pct
FROM daily d
LEFT JOIN daily p ON p.day = d.day - 1
LEFT JOIN ended e ON e.day = d.day
LEFT JOIN came_back c ON c.day = d.day
"""


ACCEPTED = accepted_sql()

ENDED_SESSIONS = f"""(
    SELECT user_id, previous_time AS login_time, log_time AS logout_time,
        epoch_us(log_time) - epoch_us(previous_time) AS duration_us
    FROM {sequenced_sql("forum_logs")} WHERE event_type = 'logout' AND previous_event = 'login')"""
