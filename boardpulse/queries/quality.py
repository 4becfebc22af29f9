"""Log validation and table constraint checks for raw incoming data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boardpulse.model import ENTITIES, LOGS, TOPICS, USERS
from boardpulse.operators import constraints, schema_rules, sequence_rules
from boardpulse.operators.extracts import get_member_ids
from boardpulse.operators.skew import union_all
from boardpulse.plans.validation_job import run_schema_validation, run_validation
from boardpulse.queries.shared_sql import (
    ACCEPTED,
    ANONYMOUS,
    EVENT_TYPE_LIST,
    KNOWN_TOPICS,
    KNOWN_USERS,
    LOG_COLUMNS,
    NAMED_USERS,
    sequenced_sql,
    well_formed_sql,
)
from boardpulse.sources.tables import ForumData
from boardpulse.sources.workspace import new_scratch_path

SCHEMA_RULE_RESULTS = f"""map_entries(MAP {{
    'event_type_null': event_type IS NULL,
    'event_type_unknown': event_type NOT IN {EVENT_TYPE_LIST},
    'log_time_null': log_time IS NULL,
    'object_type_unknown': object_type NOT IN ('topic', 'message'),
    'response_details_null': response_details IS NULL,
    'server_response_null': server_response IS NULL,
    'server_response_unknown': server_response NOT IN ('success', 'error'),
    'user_id_null': user_id IS NULL}})"""


def schema_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write schema-valid and invalid raw logs separately; return each row's validation result."""
    incoming_logs = ForumData(spark, data_dir).incoming_logs
    run = run_schema_validation(incoming_logs, new_scratch_path(spark, "checked"))
    return run.accepted.union(run.dropped).select(
        "record_no", *LOGS.key, "violations", "accepted"
    )


SCHEMA_VALIDATE_SQL = f"""
SELECT record_no, user_id, log_time,
    coalesce(array_to_string([r.key FOR r IN {SCHEMA_RULE_RESULTS} IF r.value], ','), '')
        AS violations,
    violations = '' AS accepted
FROM incoming_logs
"""


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw log rows that fail each schema rule, by ingestion date."""
    return schema_rules.validation_report(ForumData(spark, data_dir).incoming_logs)


VALIDATION_REPORT_SQL = f"""
SELECT received_at::DATE AS received_day, broken.key AS rule, count(*) AS checked_rows,
    count(*) FILTER (broken.value) AS failed_rows,
    count(DISTINCT batch_id) FILTER (broken.value) AS failed_batches,
    min(record_no) FILTER (broken.value) AS first_record_no
FROM (SELECT *, unnest({SCHEMA_RULE_RESULTS}) AS broken FROM incoming_logs)
GROUP BY ALL
"""


def clean_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate logs, quarantine rejected rows with the violated rule and return accepted rows."""
    data = ForumData(spark, data_dir)
    policy = sequence_rules.STANDARD_POLICY.without_warnings()
    run = run_validation(
        data.logs, data.users, new_scratch_path(spark, "validated"), policy
    )
    return run.accepted.select(*LOGS.columns, "username")


CLEAN_LOGS_SQL = f"SELECT {LOG_COLUMNS}, username FROM {ACCEPTED}"


def logic_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted log rows, each with its sequence rule warning, if any."""
    data = ForumData(spark, data_dir)
    validated = sequence_rules.validate_logs(data.logs, data.users)
    return validated.filter(sequence_rules.is_accepted()).select(
        *LOGS.key, "event_type", "warning"
    )


LOGIC_VALIDATE_SQL = f"""
SELECT user_id, log_time, event_type,
    CASE WHEN event_type = 'logout' AND previous_event IS NULL THEN 'orphan_logout'
        WHEN event_type = 'create_topic' AND previous_event IS DISTINCT FROM 'login'
        THEN 'logged_out_topic' END AS warning
FROM {ACCEPTED}
"""


def repeated_logouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored logouts that follow a recent logout by the same user."""
    violations = sequence_rules.repeated_logouts(ForumData(spark, data_dir).logs)
    return violations.select(*LOGS.key, "server_response", "previous_time")


REPEATED_LOGOUTS_SQL = f"""
SELECT user_id, log_time, server_response, previous_time
FROM {sequenced_sql("forum_logs")} WHERE event_type = 'logout' AND previous_event = 'logout'
"""


def unregistered_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored topic creation attempts by anonymous users."""
    data = ForumData(spark, data_dir)
    violations = sequence_rules.unregistered_topics(
        data.logs, get_member_ids(data.users)
    )
    return violations.select(*LOGS.key, "object_id", "server_response")


UNREGISTERED_TOPICS_SQL = f"""
SELECT user_id, log_time, object_id, server_response
FROM forum_logs LEFT JOIN forum_users USING (user_id)
WHERE event_type = 'create_topic' AND {ANONYMOUS}
"""


def orphan_logouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logouts not preceded by a recent login or logout."""
    return sequence_rules.orphan_logouts(ForumData(spark, data_dir).logs)


ORPHAN_LOGOUTS_SQL = f"""
SELECT user_id, log_time, last_event AS older_event, last_time AS older_time
FROM {well_formed_sql()} WHERE event_type = 'logout' AND previous_event IS NULL
"""


def logged_out_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find topic creation attempts by registered users who were not logged in."""
    data = ForumData(spark, data_dir)
    return sequence_rules.logged_out_topics(data.logs, data.users)


LOGGED_OUT_TOPICS_SQL = f"""
SELECT user_id, log_time, object_id, server_response, previous_time AS logout_time
FROM {well_formed_sql()}
WHERE event_type = 'create_topic' AND NOT anonymous AND previous_event IS DISTINCT FROM 'login'
"""


def sequence_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeated logouts and topic creation attempts by unregistered users in the raw logs."""
    data = ForumData(spark, data_dir)
    return sequence_rules.sequence_violations(
        data.incoming_logs, data.users, data.incoming_users
    )


SEQUENCE_VIOLATIONS_SQL = f"""
WITH records AS (
    FROM incoming_logs WHERE user_id IS NOT NULL AND log_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, log_time ORDER BY record_no) = 1)
SELECT record_no, user_id, log_time, 'repeated_logout' AS rule, previous_time
FROM {sequenced_sql("records")} WHERE event_type = 'logout' AND previous_event = 'logout'
UNION ALL
SELECT record_no, user_id, log_time, 'unregistered_topic', NULL
FROM records WHERE event_type = 'create_topic' AND user_id NOT IN {NAMED_USERS}
"""


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys in each of the four incoming tables."""
    data = ForumData(spark, data_dir)
    return union_all(
        constraints.duplicate_keys(data.incoming(entity), entity) for entity in ENTITIES
    )


DUPLICATE_KEYS_SQL = """
SELECT table_name, key_id, key_time, count(*) AS row_count,
    count(DISTINCT record_no) AS record_count, min(record_no) AS first_record_no
FROM (
    SELECT 'incoming_logs' AS table_name, user_id AS key_id, log_time AS key_time, record_no
    FROM incoming_logs WHERE log_time IS NOT NULL
    UNION ALL SELECT 'incoming_users', user_id, NULL, record_no FROM incoming_users
    UNION ALL SELECT 'incoming_topics', id, NULL, record_no FROM incoming_topics
    UNION ALL SELECT 'incoming_messages', id, NULL, record_no FROM incoming_messages)
WHERE key_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming foreign keys that match no stored or incoming user or topic."""
    data = ForumData(spark, data_dir)
    known_ids = {parent: data.known_ids(parent) for parent in (USERS, TOPICS)}
    return union_all(
        constraints.orphan_references(data.incoming(entity), entity, known_ids)
        for entity in ENTITIES
        if entity.foreign_keys
    )


ORPHAN_REFERENCES_SQL = f"""
SELECT table_name, column_name, missing_id, count(*) AS row_count, min(record_no) AS first_record_no
FROM (
    SELECT 'incoming_logs' AS table_name, 'user_id' AS column_name, user_id AS missing_id, record_no
    FROM incoming_logs
    UNION ALL SELECT 'incoming_topics', 'user_id', user_id, record_no FROM incoming_topics
    UNION ALL SELECT 'incoming_messages', 'user_id', user_id, record_no FROM incoming_messages
    UNION ALL SELECT 'incoming_messages', 'topic_id', topic_id, record_no FROM incoming_messages)
WHERE missing_id IS NOT NULL
    AND NOT if(column_name = 'user_id', missing_id IN {KNOWN_USERS}, missing_id IN {KNOWN_TOPICS})
GROUP BY ALL
"""


def column_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming values that violate a not-null, length, allowed-values or JSON constraint."""
    data = ForumData(spark, data_dir)
    return union_all(
        constraints.column_constraints(data.incoming(entity), entity)
        for entity in ENTITIES
    )


COLUMN_CONSTRAINTS_SQL = f"""
SELECT DISTINCT table_name, record_no, found[1] AS column_name, found[2] AS rule
FROM (
    SELECT 'incoming_logs' AS table_name, record_no, unnest([
        ('user_id', 'not_null', user_id IS NULL),
        ('event_type', 'not_null', event_type IS NULL),
        ('server_response', 'not_null', server_response IS NULL),
        ('log_time', 'not_null', log_time IS NULL),
        ('event_type', 'value_list', event_type NOT IN {EVENT_TYPE_LIST}),
        ('object_type', 'value_list', object_type NOT IN ('topic', 'message')),
        ('server_response', 'value_list', server_response NOT IN ('success', 'error')),
        ('response_details', 'valid_json', NOT json_valid(response_details))]) AS found
    FROM incoming_logs
    UNION ALL
    SELECT 'incoming_users', record_no, unnest([
        ('user_id', 'not_null', user_id IS NULL),
        ('created_at', 'not_null', created_at IS NULL),
        ('username', 'max_length', length(username) > 50),
        ('email', 'max_length', length(email) > 100)])
    FROM incoming_users
    UNION ALL
    SELECT 'incoming_topics', record_no,
        unnest([('id', 'not_null', id IS NULL), ('title', 'not_null', title IS NULL)])
    FROM incoming_topics
    UNION ALL
    SELECT 'incoming_messages', record_no,
        unnest([('id', 'not_null', id IS NULL), ('content', 'not_null', content IS NULL)])
    FROM incoming_messages)
WHERE found[3]
"""


def malformed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming IDs that the store accepts but a database UUID column would reject."""
    data = ForumData(spark, data_dir)
    return union_all(
        constraints.malformed_ids(data.incoming(entity), entity) for entity in ENTITIES
    )


MALFORMED_IDS_SQL = """
SELECT DISTINCT table_name, record_no, column_name, value
FROM (
    SELECT 'incoming_logs' AS table_name, * FROM incoming_logs
    UNION ALL BY NAME SELECT 'incoming_users' AS table_name, * FROM incoming_users
    UNION ALL BY NAME SELECT 'incoming_topics' AS table_name, * FROM incoming_topics
    UNION ALL BY NAME SELECT 'incoming_messages' AS table_name, * FROM incoming_messages)
UNPIVOT (value FOR column_name IN (id, user_id, topic_id, object_id))
WHERE NOT regexp_full_match(
    if(value LIKE '{%}', value[2:-2], value), '([0-9a-fA-F]{4}-?){7}[0-9a-fA-F]{4}')
"""


def store_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count primary key, foreign key and column constraint violations in the four stored tables."""
    data = ForumData(spark, data_dir)
    return constraints.integrity_report(
        {entity: data.stored(entity) for entity in ENTITIES}
    )


STORE_INTEGRITY_SQL = f"""
WITH checks AS (
    SELECT 'forum_logs' AS table_name, [
        ('user_id,log_time', 'primary_key', count_if(holders > 1)),
        ('user_id', 'foreign_key', count_if(user_id NOT IN (SELECT user_id FROM forum_users))),
        ('user_id', 'not_null', count_if(user_id IS NULL)),
        ('event_type', 'not_null', count_if(event_type IS NULL)),
        ('server_response', 'not_null', count_if(server_response IS NULL)),
        ('log_time', 'not_null', count_if(log_time IS NULL)),
        ('event_type', 'value_list', count_if(event_type NOT IN {EVENT_TYPE_LIST})),
        ('object_type', 'value_list', count_if(object_type NOT IN ('topic', 'message'))),
        ('server_response', 'value_list', count_if(server_response NOT IN ('success', 'error'))),
        ('response_details', 'valid_json', count_if(NOT json_valid(response_details)))] AS found
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id, log_time) AS holders FROM forum_logs)
    UNION ALL
    SELECT 'forum_users', [
        ('user_id', 'primary_key', count_if(holders > 1)),
        ('user_id', 'not_null', count_if(user_id IS NULL)),
        ('created_at', 'not_null', count_if(created_at IS NULL)),
        ('username', 'max_length', count_if(length(username) > 50)),
        ('email', 'max_length', count_if(length(email) > 100))]
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS holders FROM forum_users)
    UNION ALL
    SELECT 'forum_topics', [
        ('id', 'primary_key', count_if(holders > 1)),
        ('user_id', 'foreign_key', count_if(user_id NOT IN (SELECT user_id FROM forum_users))),
        ('id', 'not_null', count_if(id IS NULL)),
        ('title', 'not_null', count_if(title IS NULL))]
    FROM (SELECT *, count(*) OVER (PARTITION BY id) AS holders FROM forum_topics)
    UNION ALL
    SELECT 'forum_messages', [
        ('id', 'primary_key', count_if(holders > 1)),
        ('user_id', 'foreign_key', count_if(user_id NOT IN (SELECT user_id FROM forum_users))),
        ('topic_id', 'foreign_key', count_if(topic_id NOT IN (SELECT id FROM forum_topics))),
        ('id', 'not_null', count_if(id IS NULL)),
        ('content', 'not_null', count_if(content IS NULL))]
    FROM (SELECT *, count(*) OVER (PARTITION BY id) AS holders FROM forum_messages))
SELECT table_name, finding[1] AS column_name, finding[2] AS rule,
    coalesce(finding[3], 0)::BIGINT AS violations
FROM (SELECT table_name, unnest(found) AS finding FROM checks)
"""
