"""Queries that backfill each streaming job by replaying the input tables in micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardpulse.functions.times import epoch_micros
from boardpulse.model import ENTITIES, LOGS
from boardpulse.operators.extracts import get_member_ids
from boardpulse.queries.reports import DAILY_REPORT_SQL
from boardpulse.queries.shared_sql import LOADABLE, LOG_COLUMNS, NAMED_USERS
from boardpulse.sources.store import create_store
from boardpulse.sources.tables import ForumData
from boardpulse.sources.workspace import new_scratch_path
from boardpulse.streaming.alerts import HourlyAlerts
from boardpulse.streaming.holding import ForeignKeyBuffer
from boardpulse.streaming.ingest import LogIngest
from boardpulse.streaming.matching import MessageMatcher
from boardpulse.streaming.monitors import BusyTopicMonitor, LateRowMonitor
from boardpulse.streaming.replay import replay
from boardpulse.streaming.report import IncrementalReport
from boardpulse.streaming.runner import StreamJob
from boardpulse.streaming.sessions import LoginState, SessionTracker


def _replay_in_delivery_order(job: StreamJob, *input_dfs: DataFrame) -> DataFrame:
    return replay(job, input_dfs, order=F.col("record_no"))


def incremental_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily report incrementally as log files arrive, correcting for late data."""
    data = ForumData(spark, data_dir)
    job = IncrementalReport(spark, new_scratch_path(spark, "report"), data.users)
    # Replay in storage order, so late rows arrive out of event-time order.
    return replay(job, [data.logs], order=F.monotonically_increasing_id())


INCREMENTAL_REPORT_SQL = DAILY_REPORT_SQL


def stream_ingest_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw logs into the month-partitioned store, deduplicating by key."""
    job = LogIngest(spark, new_scratch_path(spark, "ingest"), create_store(spark))
    stored_df = _replay_in_delivery_order(job, ForumData(spark, data_dir).incoming_logs)
    return stored_df.select(*LOGS.columns, "record_no", "log_month")


STREAM_INGEST_LOGS_SQL = f"""
SELECT {LOG_COLUMNS}, record_no, strftime(log_time, '%Y-%m') AS log_month
FROM incoming_logs WHERE {LOADABLE}
QUALIFY row_number() OVER (PARTITION BY user_id, log_time ORDER BY record_no) = 1
"""


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise and retract hourly error rate and anonymous message share alerts as logs arrive."""
    data = ForumData(spark, data_dir)
    job = HourlyAlerts(
        spark,
        new_scratch_path(spark, "alerts"),
        get_member_ids(data.users, data.incoming_users),
    )
    return _replay_in_delivery_order(job, data.incoming_logs)


STREAM_ANOMALY_ALERTS_SQL = f"""
WITH records AS (
    SELECT DISTINCT *, date_trunc('hour', log_time) AS hour_start FROM incoming_logs
    WHERE user_id IS NOT NULL AND log_time IS NOT NULL AND server_response IN ('success', 'error'))
FROM (
    SELECT hour_start, 'error_rate' AS rule, avg((server_response = 'error')::INT) AS value,
        0.5::DOUBLE AS threshold, count(*) AS base_count
    FROM records GROUP BY hour_start
    UNION ALL
    SELECT hour_start, 'anon_message_share', avg((user_id NOT IN {NAMED_USERS})::INT), 0.8, count(*)
    FROM records WHERE event_type = 'write_message' GROUP BY hour_start)
WHERE value > threshold
"""


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each session from login until it ends with a logout, a newer login or expiry."""
    job = SessionTracker(spark, new_scratch_path(spark, "sessions"))
    return replay(
        job, [ForumData(spark, data_dir).logs], order=epoch_micros("log_time")
    )


STREAM_SESSIONS_SQL = """
SELECT user_id, log_time AS login_time,
    if(next_time::DATE - log_time::DATE <= 1, next_time, NULL) AS end_time,
    CASE WHEN end_time IS NOT NULL THEN if(next_event = 'logout', 'logged_out', 'replaced')
        WHEN last_day - log_time::DATE >= 2 THEN 'expired' ELSE 'open' END AS outcome,
    if(outcome = 'logged_out', epoch_us(next_time) - epoch_us(log_time), NULL) AS duration_us
FROM (
    SELECT *, lead(event_type) OVER w AS next_event, lead(log_time) OVER w AS next_time,
        (SELECT max(log_time)::DATE FROM forum_logs) AS last_day
    FROM forum_logs WHERE event_type IN ('login', 'logout')
    WINDOW w AS (PARTITION BY user_id ORDER BY log_time))
WHERE event_type = 'login'
"""


def stream_login_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each user's login state and last activity from out-of-order events."""
    job = LoginState(spark, new_scratch_path(spark, "login-state"))
    return _replay_in_delivery_order(job, ForumData(spark, data_dir).incoming_logs)


STREAM_LOGIN_STATE_SQL = """
SELECT user_id, max(log_time) AS last_time,
    last(event_type ORDER BY log_time, record_no) AS last_event,
    max(log_time) FILTER (changes_state) AS auth_time,
    coalesce(last(event_type ORDER BY log_time, record_no) FILTER (changes_state) = 'login', false)
        AS logged_in
FROM (
    SELECT *, event_type IN ('login', 'logout') AND server_response = 'success' AS changes_state
    FROM incoming_logs WHERE user_id IS NOT NULL AND log_time IS NOT NULL)
GROUP BY user_id
"""


def stream_topic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect high-traffic topics using six-hour windows that slide every two hours."""
    job = BusyTopicMonitor(spark, new_scratch_path(spark, "busy-topics"))
    return _replay_in_delivery_order(job, ForumData(spark, data_dir).incoming_logs)


STREAM_TOPIC_WINDOWS_SQL = """
SELECT window_start, topic_id, count(*) AS views, max(log_time) AS last_view
FROM (
    SELECT DISTINCT record_no, object_id AS topic_id, log_time,
        time_bucket(INTERVAL 2 HOUR, log_time) - unnest([0, 2, 4]) * INTERVAL 1 HOUR AS window_start
    FROM incoming_logs
    WHERE event_type = 'view_topic' AND server_response = 'success'
        AND log_time IS NOT NULL AND object_id IS NOT NULL)
GROUP BY ALL HAVING count(*) >= 5
"""


def stream_message_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join ``write_message`` events to the message stream, keeping unmatched events."""
    data = ForumData(spark, data_dir)
    job = MessageMatcher(spark, new_scratch_path(spark, "matches"))
    return _replay_in_delivery_order(job, data.incoming_logs, data.incoming_messages)


STREAM_MESSAGE_MATCHING_SQL = """
SELECT DISTINCT w.record_no AS log_record_no, object_id AS message_id, log_time,
    m.record_no AS message_record_no, topic_id,
    epoch_us(created_at) - epoch_us(log_time) AS delay_us
FROM incoming_logs w
LEFT JOIN incoming_messages m
    ON id = object_id AND created_at BETWEEN log_time AND log_time + INTERVAL 10 MINUTE
WHERE event_type = 'write_message' AND server_response = 'success'
    AND object_id IS NOT NULL AND log_time IS NOT NULL
"""


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's log rows that arrive after the report deadline and require a rerun."""
    job = LateRowMonitor(spark, new_scratch_path(spark, "late-rows"))
    return _replay_in_delivery_order(job, ForumData(spark, data_dir).incoming_logs)


STREAM_LATE_ROWS_SQL = """
SELECT day, count(*) FILTER (received_at <= day + INTERVAL 30 HOUR) AS on_time,
    count(*) - on_time AS late, count(*) FILTER (log_time > received_at) AS clock_ahead,
    max(epoch_us(received_at) - epoch_us(log_time)) AS max_delay_us, max(received_at) AS complete_at
FROM (SELECT DISTINCT *, log_time::DATE AS day FROM incoming_logs WHERE log_time IS NOT NULL)
GROUP BY day
"""


def stream_hold_for_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer logs, topics and messages until the users and topics they reference have arrived."""
    data = ForumData(spark, data_dir)
    job = ForeignKeyBuffer(
        spark, new_scratch_path(spark, "holding"), data.users, data.topics
    )
    input_dfs = [data.incoming(entity) for entity in ENTITIES]
    return replay(job, input_dfs, order=epoch_micros("received_at"))


STREAM_HOLD_FOR_PARENTS_SQL = """
WITH users AS (
    SELECT user_id, min(received_at) AS user_since FROM (
        SELECT user_id, received_at FROM incoming_users
        UNION ALL SELECT user_id, TIMESTAMP '-infinity' FROM forum_users)
    GROUP BY user_id),
records AS (
    SELECT *, if(user_id IS NULL OR user_since IS NOT NULL, greatest(received_at, user_since), NULL)
        AS has_user_at
    FROM (
        SELECT 'incoming_messages' AS table_name, record_no, received_at, user_id, topic_id, id
        FROM incoming_messages
        UNION SELECT 'incoming_topics', record_no, received_at, user_id, NULL, id
        FROM incoming_topics
        UNION SELECT 'incoming_logs', record_no, received_at, user_id, NULL, NULL
        FROM incoming_logs)
    LEFT JOIN users USING (user_id)),
topics AS (
    SELECT id AS topic_id, min(has_user_at) AS topic_since FROM (
        SELECT id, has_user_at FROM records WHERE table_name = 'incoming_topics'
        UNION ALL SELECT id, TIMESTAMP '-infinity' FROM forum_topics)
    GROUP BY id)
SELECT table_name, record_no, received_at,
    if(has_user_at IS NOT NULL AND (topic_id IS NULL OR topic_since IS NOT NULL),
        greatest(has_user_at, topic_since), NULL) AS released_at,
    CASE WHEN released_at IS NULL THEN 'waiting' WHEN released_at > received_at THEN 'delayed'
        ELSE 'direct' END AS outcome
FROM records LEFT JOIN topics USING (topic_id)
"""
