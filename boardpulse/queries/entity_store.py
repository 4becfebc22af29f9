"""Queries that run the user, topic and message maintenance jobs, each against a new store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boardpulse.model import MESSAGES, TOPICS, USERS
from boardpulse.operators import merges
from boardpulse.plans import entity_loads
from boardpulse.queries.shared_sql import ANONYMOUS, KNOWN_TOPICS, KNOWN_USERS
from boardpulse.sources.store import create_store
from boardpulse.sources.tables import ForumData


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming records into the user table, so a visitor who registers keeps their id."""
    data = ForumData(spark, data_dir)
    return entity_loads.upsert_users(
        create_store(spark, users=data.users), data.incoming_users
    )


UPSERT_USERS_SQL = """
WITH versions AS (
    SELECT user_id, username, email, created_at, record_no FROM incoming_users
    WHERE user_id IS NOT NULL AND NOT coalesce(length(username) > 50 OR length(email) > 100, false)
    UNION ALL SELECT user_id, username, email, created_at, NULL FROM forum_users),
merged AS (
    SELECT user_id,
        any_value(username ORDER BY record_no DESC NULLS LAST) AS username,
        any_value(email ORDER BY record_no DESC NULLS LAST) AS email,
        coalesce(any_value(created_at ORDER BY record_no DESC NULLS LAST), '1970-01-01')
            AS created_at
    FROM versions GROUP BY user_id)
SELECT m.*,
    CASE WHEN u.user_id IS NULL THEN 'inserted'
        WHEN m.username IS DISTINCT FROM u.username OR m.email IS DISTINCT FROM u.email
            OR m.created_at <> u.created_at THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM merged m LEFT JOIN forum_users u USING (user_id)
"""


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 user history, to distinguish events before and after registration."""
    data = ForumData(spark, data_dir)
    return merges.user_history(data.users, data.incoming_users)


USER_HISTORY_SQL = f"""
WITH changes AS (
    FROM (
        SELECT user_id, username, email, record_no, received_at FROM incoming_users
        WHERE user_id IS NOT NULL
        UNION SELECT user_id, username, email, NULL, NULL FROM forum_users)
    WINDOW queue AS (PARTITION BY user_id ORDER BY record_no NULLS FIRST)
    QUALIFY row_number() OVER queue = 1
        OR username IS DISTINCT FROM lag(username) OVER queue
        OR email IS DISTINCT FROM lag(email) OVER queue)
SELECT user_id, row_number() OVER w AS version_no, username, email, received_at AS valid_from,
    lead(received_at) OVER w AS valid_to, NOT ({ANONYMOUS}) AS is_member
FROM changes WINDOW w AS (PARTITION BY user_id ORDER BY record_no NULLS FIRST)
"""


def upsert_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new topics and soft deletes into the topic table."""
    data = ForumData(spark, data_dir)
    store = create_store(spark, topics=data.topics)
    return entity_loads.upsert_topics(
        store, data.incoming_topics, data.known_ids(USERS)
    )


UPSERT_TOPICS_SQL = f"""
WITH versions AS (
    SELECT id, user_id, title, is_deleted, coalesce(created_at, received_at) AS created_at,
        record_no
    FROM incoming_topics
    WHERE id IS NOT NULL AND title IS NOT NULL AND (user_id IS NULL OR user_id IN {KNOWN_USERS})
    UNION ALL SELECT id, user_id, title, is_deleted, created_at, NULL FROM forum_topics)
SELECT id, first(user_id ORDER BY record_no NULLS FIRST) AS user_id,
    last(title ORDER BY record_no NULLS FIRST) AS title,
    coalesce(bool_or(is_deleted), false) AS is_deleted,
    first(created_at ORDER BY record_no NULLS FIRST) AS created_at,
    count(record_no) = count(*) AS is_new
FROM versions GROUP BY id
"""


def append_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming messages that satisfy the table constraints and return the appended rows."""
    data = ForumData(spark, data_dir)
    store = create_store(spark, messages=data.messages)
    entity_loads.append_messages(
        store, data.incoming_messages, data.known_ids(TOPICS), data.known_ids(USERS)
    )
    return store.messages.read().dropna(subset="record_no").select(*MESSAGES.columns)


APPEND_MESSAGES_SQL = f"""
SELECT id, topic_id, user_id, content, coalesce(created_at, received_at) AS created_at
FROM incoming_messages ANTI JOIN forum_messages USING (id)
WHERE id IS NOT NULL AND content IS NOT NULL
    AND (topic_id IS NULL OR topic_id IN {KNOWN_TOPICS})
    AND (user_id IS NULL OR user_id IN {KNOWN_USERS})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_no) = 1
"""


def delete_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete requested users not referenced by logs or topics, and null their messages' author."""
    data = ForumData(spark, data_dir)
    store = create_store(spark, users=data.users, messages=data.messages)
    return entity_loads.delete_users(
        store, data.deletion_requests, data.logs, data.topics
    )


DELETE_USERS_SQL = """
SELECT user_id,
    CASE WHEN NOT known THEN 'unknown' WHEN log_rows + topic_rows > 0 THEN 'blocked'
        ELSE 'deleted' END AS outcome,
    log_rows, topic_rows, message_rows,
    if(outcome = 'deleted', message_rows, 0) AS detached_messages
FROM (
    SELECT DISTINCT user_id, user_id IN (SELECT user_id FROM forum_users) AS known,
        (SELECT count(*) FROM forum_logs WHERE user_id = d.user_id) AS log_rows,
        (SELECT count(*) FROM forum_topics WHERE user_id = d.user_id) AS topic_rows,
        (SELECT count(*) FROM forum_messages WHERE user_id = d.user_id) AS message_rows
    FROM user_deletions d WHERE user_id IS NOT NULL)
"""


def detach_deleted_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all messages, with ``user_id`` set to null where the author requested deletion."""
    data = ForumData(spark, data_dir)
    return merges.detach_authors(data.messages, data.deletion_requests)


DETACH_DELETED_AUTHORS_SQL = """
SELECT id, topic_id, if(detached, NULL, user_id) AS user_id, content, created_at, detached
FROM (
    SELECT *, EXISTS (FROM user_deletions d WHERE d.user_id = m.user_id) AS detached
    FROM forum_messages m)
"""
