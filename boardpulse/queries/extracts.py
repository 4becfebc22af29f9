"""Queries that read, filter, join and union the tables and fill in default values."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from boardpulse.model import ENTITIES, LOGS
from boardpulse.operators import calendar, constraints, defaults, extracts
from boardpulse.operators.skew import union_all
from boardpulse.period import Period
from boardpulse.queries.shared_sql import LOG_COLUMNS
from boardpulse.sources.tables import ForumData

JUNE = Period(date(2026, 6, 1), date(2026, 6, 30))
MAY_TO_AUGUST = Period(date(2026, 5, 1), date(2026, 8, 31))


def typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the four stored tables with their declared schemas, and count each column's nulls."""
    data = ForumData(spark, data_dir)
    return union_all(
        constraints.column_profile(data.stored(entity), entity.stored_name)
        for entity in ENTITIES
    )


TYPED_SCAN_SQL = " UNION ALL ".join(f"""
    SELECT '{entity.stored_name}' AS table_name, '{column.name}' AS column_name,
        '{column.dataType.simpleString()}' AS data_type,
        count(*) AS row_count, count(*) - count({column.name}) AS null_count
    FROM {entity.stored_name}""" for entity in ENTITIES for column in entity.schema)


def data_availability(
    spark: SparkSession, data_dir: str, period: Period = MAY_TO_AUGUST
) -> DataFrame:
    """Report which days in the period have logs."""
    return extracts.data_availability(ForumData(spark, data_dir).dated_logs, period)


DATA_AVAILABILITY_SQL = """
SELECT day, count(log_time) AS row_count, min(log_time) AS first_time, max(log_time) AS last_time,
    row_count > 0 AS available,
    day - 1 IN (SELECT log_time::DATE FROM forum_logs) AS previous_day_available
FROM (SELECT range::DATE AS day FROM range(DATE '2026-05-01', DATE '2026-09-01', INTERVAL 1 DAY))
LEFT JOIN forum_logs ON log_time::DATE = day GROUP BY day
"""


def period_filter(
    spark: SparkSession, data_dir: str, period: Period = JUNE
) -> DataFrame:
    """Return the log rows within a date range."""
    return calendar.filter_by_period(
        ForumData(spark, data_dir).dated_logs, period
    ).select(*LOGS.columns)


PERIOD_FILTER_SQL = f"""
SELECT {LOG_COLUMNS} FROM forum_logs WHERE log_time::DATE BETWEEN '2026-06-01' AND '2026-06-30'
"""


def auth_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the login and logout events."""
    return extracts.auth_events(ForumData(spark, data_dir).logs)


AUTH_EVENTS_SQL = (
    f"SELECT {LOG_COLUMNS} FROM forum_logs WHERE event_type IN ('login', 'logout')"
)


def enrich_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each log row with the username and a ``known_user`` flag."""
    data = ForumData(spark, data_dir)
    return extracts.enrich_logs(data.logs, data.users)


ENRICH_LOGS_SQL = f"""
SELECT {LOG_COLUMNS}, username, u.user_id IS NOT NULL AS known_user
FROM forum_logs LEFT JOIN forum_users u USING (user_id)
"""


def known_user_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the logs to the user table, keeping all user columns."""
    data = ForumData(spark, data_dir)
    return extracts.known_user_logs(data.logs, data.users)


KNOWN_USER_LOGS_SQL = f"""
SELECT {LOG_COLUMNS}, username, email, created_at FROM forum_logs JOIN forum_users USING (user_id)
"""


def extract_logs(
    spark: SparkSession, data_dir: str, period: Period = JUNE
) -> DataFrame:
    """Return the log rows for a period plus a one-day lookback, enriched with usernames."""
    data = ForumData(spark, data_dir)
    return extracts.extract_logs(data.dated_logs, data.users, period)


EXTRACT_LOGS_SQL = f"""
SELECT *, log_time::DATE = '2026-05-31' AS is_lookback
FROM ({ENRICH_LOGS_SQL}) WHERE log_time::DATE BETWEEN '2026-05-31' AND '2026-06-30'
"""


def union_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored and incoming log rows, keeping duplicates."""
    data = ForumData(spark, data_dir)
    return extracts.union_logs(data.logs, data.incoming_logs)


UNION_LOGS_SQL = f"""
SELECT {LOG_COLUMNS}, 'stored' AS origin, NULL::BIGINT AS batch_id FROM forum_logs
UNION ALL SELECT {LOG_COLUMNS}, 'incoming', batch_id FROM incoming_logs
"""


def normalize_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming user rows, defaulting a visitor's null ``created_at`` to 1970-01-01."""
    return defaults.normalize_users(ForumData(spark, data_dir).incoming_users)


NORMALIZE_USERS_SQL = """
SELECT record_no, batch_id, received_at, user_id, username, email,
    coalesce(created_at, TIMESTAMP '1970-01-01') AS created_at
FROM incoming_users
"""


def apply_defaults(
    spark: SparkSession, data_dir: str, load_time: datetime = datetime(2026, 8, 10, 6)
) -> DataFrame:
    """Return each incoming record's timestamp and deletion flag after applying defaults."""
    data = ForumData(spark, data_dir)
    incoming_by_entity = {entity: data.incoming(entity) for entity in ENTITIES}
    return defaults.defaults_report(incoming_by_entity, load_time)


APPLY_DEFAULTS_SQL = """
SELECT DISTINCT table_name, record_no,
    coalesce(sent, if(table_name = 'incoming_users', '1970-01-01', '2026-08-10 06:00')::TIMESTAMP)
        AS row_time,
    sent IS NULL AS time_defaulted, is_deleted
FROM (
    SELECT 'incoming_topics' AS table_name, record_no, created_at AS sent,
        coalesce(is_deleted, false) AS is_deleted
    FROM incoming_topics
    UNION ALL SELECT 'incoming_logs', record_no, log_time, NULL FROM incoming_logs
    UNION ALL SELECT 'incoming_users', record_no, created_at, NULL FROM incoming_users
    UNION ALL SELECT 'incoming_messages', record_no, created_at, NULL FROM incoming_messages)
"""
