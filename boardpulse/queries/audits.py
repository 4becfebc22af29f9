"""Log lookups, and audits of the log against the forum's business rules and other tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from boardpulse.operators import audits
from boardpulse.queries.shared_sql import ANONYMOUS, EVENT_TYPE_LIST, LOG_DAYS
from boardpulse.sources.tables import ForumData


def recent_first_visits(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the ``k`` most recent first visits to the forum."""
    return audits.recent_first_visits(ForumData(spark, data_dir).logs, k)


RECENT_FIRST_VISITS_SQL = """
SELECT row_number() OVER (ORDER BY log_time DESC, user_id) AS place,
    user_id, log_time, server_response
FROM forum_logs WHERE event_type = 'first_visit' QUALIFY place <= 100
"""


def latest_events(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the ``k`` most recent events of each type."""
    return audits.latest_events(ForumData(spark, data_dir).logs, k)


LATEST_EVENTS_SQL = """
SELECT event_type,
    row_number() OVER (PARTITION BY event_type ORDER BY log_time DESC, user_id) AS place,
    user_id, object_id, server_response, log_time
FROM forum_logs QUALIFY place <= 20
"""


def object_audit(
    spark: SparkSession,
    data_dir: str,
    object_type: str | None = None,
    object_id: str | None = None,
) -> DataFrame:
    """Return the ordered history of each topic and message, optionally filtered by type or id."""
    return audits.object_audit(ForumData(spark, data_dir).logs, object_type, object_id)


OBJECT_AUDIT_SQL = """
SELECT object_type, object_id, count(*) OVER earlier + 1 AS step,
    user_id, event_type, server_response, log_time,
    count(*) FILTER (event_type = 'delete_topic' AND server_response = 'success') OVER earlier > 0
        AS after_deletion
FROM forum_logs WHERE object_type IN ('topic', 'message') AND object_id IS NOT NULL
WINDOW earlier AS (
    PARTITION BY object_type, object_id ORDER BY log_time, user_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def derive_object_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the object type derived from each raw event's type with the logged object type."""
    return audits.object_type_agreement(ForumData(spark, data_dir).incoming_logs)


DERIVE_OBJECT_TYPE_SQL = """
SELECT event_type, object_type,
    CASE WHEN contains(event_type, 'topic') THEN 'topic'
        WHEN contains(event_type, 'message') THEN 'message' END AS derived_type,
    derived_type IS NOT DISTINCT FROM object_type AS agrees, count(*) AS row_count
FROM incoming_logs GROUP BY event_type, object_type
"""


def event_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily attempts and successes for each role's allowed and disallowed event types."""
    data = ForumData(spark, data_dir)
    return audits.event_permissions(data.logs, data.users)


EVENT_PERMISSIONS_SQL = f"""
SELECT log_time::DATE AS day, if({ANONYMOUS}, 'visitor', 'member') AS user_role, event_type,
    if({ANONYMOUS},
        event_type IN ('first_visit', 'registration', 'view_topic', 'write_message'),
        event_type IN (
            'login', 'logout', 'create_topic', 'view_topic', 'delete_topic', 'write_message')
    ) AS allowed,
    count(*) AS attempts, count(*) FILTER (server_response = 'success') AS succeeded
FROM forum_logs LEFT JOIN forum_users USING (user_id) GROUP BY ALL
"""


def coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check daily event type coverage, rejected anonymous topics and anonymous message share."""
    data = ForumData(spark, data_dir)
    return audits.coverage_audit(data.logs, data.users)


COVERAGE_AUDIT_SQL = f"""
WITH actions AS (
    SELECT *, log_time::DATE AS day, {ANONYMOUS} AS anonymous,
        count(*) OVER (PARTITION BY log_time::DATE, event_type) AS of_type
    FROM forum_logs LEFT JOIN forum_users USING (user_id))
SELECT day,
    8 - count(DISTINCT event_type) FILTER (of_type >= 5 AND event_type IN {EVENT_TYPE_LIST})
        AS scarce_types,
    count(*) FILTER (event_type = 'create_topic' AND anonymous AND server_response = 'error')
        AS refused_topics,
    avg(100 * anonymous::INT) FILTER (event_type = 'write_message') AS anon_messages_pct,
    scarce_types = 0 AND refused_topics >= 2
        AND coalesce(anon_messages_pct BETWEEN 40 AND 60, false) AS passed
FROM {LOG_DAYS} LEFT JOIN actions USING (day) GROUP BY day
"""


def reconcile_log_with_objects(
    spark: SparkSession, data_dir: str, logged_since: date = date(2026, 5, 18)
) -> DataFrame:
    """Reconcile the log with the topic and message tables, since no foreign key links them."""
    data = ForumData(spark, data_dir)
    return audits.reconcile_log_with_objects(
        data.logs, data.topics, data.messages, logged_since
    )


RECONCILE_LOG_WITH_OBJECTS_SQL = """
WITH used AS (FROM forum_logs WHERE server_response = 'success' AND object_id IS NOT NULL),
created AS (
    SELECT if(event_type = 'create_topic', 'topic', 'message') AS object_type, object_id, user_id
    FROM used WHERE event_type IN ('create_topic', 'write_message')),
kept AS (
    SELECT 'topic' AS object_type, id AS object_id, user_id, created_at FROM forum_topics
    UNION ALL SELECT 'message', id, user_id, created_at FROM forum_messages)
SELECT object_type, object_id, 'not_stored' AS finding
FROM created ANTI JOIN kept USING (object_type, object_id)
UNION
SELECT object_type, object_id, 'not_logged'
FROM kept ANTI JOIN created USING (object_type, object_id) WHERE created_at >= '2026-05-18'
UNION
SELECT object_type, object_id, 'author_differs'
FROM kept JOIN created USING (object_type, object_id)
GROUP BY object_type, object_id HAVING bool_and(kept.user_id <> created.user_id)
UNION
SELECT 'topic', id, 'deletion_differs' FROM forum_topics
WHERE coalesce(is_deleted, false)
    <> (id IN (SELECT object_id FROM used WHERE event_type = 'delete_topic'))
"""
