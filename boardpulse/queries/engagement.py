"""User engagement and topic activity queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boardpulse.operators import audience, topics
from boardpulse.queries.shared_sql import ANONYMOUS, LOG_DAYS
from boardpulse.sources.tables import ForumData


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each user as member, visitor or unknown, and summarize their activity."""
    data = ForumData(spark, data_dir)
    return audience.user_segments(data.logs, data.users)


USER_SEGMENTS_SQL = f"""
SELECT user_id,
    CASE WHEN u.user_id IS NULL THEN 'unknown' WHEN {ANONYMOUS} THEN 'visitor' ELSE 'member' END
        AS segment,
    count(log_time) AS event_count, count(DISTINCT log_time::DATE) AS active_days,
    count(*) FILTER (event_type = 'write_message') AS messages,
    count(*) FILTER (server_response = 'error') AS errors,
    min(log_time) AS first_time, max(log_time) AS last_time
FROM forum_logs FULL JOIN forum_users u USING (user_id) GROUP BY ALL
"""


def pre_signup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily anonymous message share by point-in-time and current account status."""
    data = ForumData(spark, data_dir)
    return audience.pre_signup_messages(data.logs, data.users)


PRE_SIGNUP_MESSAGES_SQL = f"""
SELECT log_time::DATE AS day, count(*) AS total_messages,
    count(*) FILTER (username <> '' AND log_time < created_at) AS pre_signup_messages,
    100 * avg(({ANONYMOUS})::INT) AS anon_now_pct,
    100 * avg(({ANONYMOUS} OR log_time < created_at)::INT) AS anon_then_pct
FROM forum_logs LEFT JOIN forum_users USING (user_id)
WHERE event_type = 'write_message' GROUP BY day
"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact 1-day, 7-day and 30-day active user counts and new user counts per day."""
    return audience.rolling_active_users(ForumData(spark, data_dir).logs)


ROLLING_ACTIVE_USERS_SQL = f"""
WITH active AS (
    SELECT DISTINCT user_id, log_time::DATE AS seen,
        min(log_time::DATE) OVER (PARTITION BY user_id) AS first_seen
    FROM forum_logs)
SELECT day, count(DISTINCT user_id) FILTER (seen = day) AS active_1d,
    count(DISTINCT user_id) FILTER (seen > day - 7) AS active_7d,
    count(DISTINCT user_id) AS active_30d,
    count(DISTINCT user_id) FILTER (first_seen = day) AS new_users
FROM {LOG_DAYS} LEFT JOIN active ON seen BETWEEN day - 29 AND day GROUP BY day
"""


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day 1 to day 30 retention for each daily registration cohort."""
    return audience.retention_cohorts(ForumData(spark, data_dir).logs)


RETENTION_COHORTS_SQL = """
WITH cohorts AS (
    SELECT DISTINCT user_id, log_time::DATE AS cohort_day, unnest(range(1, 31))::INT AS day_offset
    FROM forum_logs WHERE event_type = 'registration'),
active AS (SELECT DISTINCT user_id, log_time::DATE AS day FROM forum_logs)
SELECT cohort_day, day_offset, count(*) AS cohort_size, count(day) AS returned_users,
    100.0 * returned_users / cohort_size AS retention_pct
FROM cohorts c LEFT JOIN active a ON a.user_id = c.user_id AND day = cohort_day + day_offset
WHERE cohort_day + day_offset <= (SELECT max(day) FROM active) GROUP BY cohort_day, day_offset
"""


def signup_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion funnel: first visit, registration, login and message."""
    return audience.signup_funnel(ForumData(spark, data_dir).logs)


SIGNUP_FUNNEL_SQL = """
WITH done AS (FROM forum_logs WHERE server_response = 'success'),
entries AS (
    SELECT user_id, min(log_time) AS t0 FROM done WHERE event_type = 'first_visit' GROUP BY ALL),
in_time AS (FROM done JOIN entries USING (user_id) WHERE log_time <= t0 + INTERVAL 168 HOUR),
signups AS (
    SELECT user_id, min(log_time) AS t1 FROM in_time
    WHERE event_type = 'registration' AND log_time > t0 GROUP BY ALL),
logins AS (
    SELECT user_id, min(log_time) AS t2 FROM in_time JOIN signups USING (user_id)
    WHERE event_type = 'login' AND log_time > t1 GROUP BY ALL),
writes AS (
    SELECT user_id, min(log_time) AS t3 FROM in_time JOIN logins USING (user_id)
    WHERE event_type = 'write_message' AND log_time > t2 GROUP BY ALL)
SELECT t0::DATE AS entry_day, count(t0) AS visited, count(t1) AS registered, count(t2) AS logged_in,
    count(t3) AS wrote, avg(epoch_us(t1) - epoch_us(t0)) / 1e6 AS avg_signup_sec
FROM entries
LEFT JOIN signups USING (user_id) LEFT JOIN logins USING (user_id) LEFT JOIN writes USING (user_id)
GROUP BY entry_day
"""


def top_topics_daily(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each day's top ``k`` topics by distinct viewers, with their titles."""
    data = ForumData(spark, data_dir)
    return topics.top_topics_daily(data.logs, data.topics, k)


TOP_TOPICS_DAILY_SQL = """
SELECT day,
    row_number() OVER (PARTITION BY day ORDER BY viewers DESC, views DESC, topic_id) AS place,
    topic_id, title, viewers, views
FROM (
    SELECT log_time::DATE AS day, object_id AS topic_id,
        count(DISTINCT user_id) AS viewers, count(*) AS views
    FROM forum_logs
    WHERE event_type = 'view_topic' AND server_response = 'success' AND object_id IS NOT NULL
    GROUP BY ALL)
LEFT JOIN forum_topics ON id = topic_id QUALIFY place <= 10
"""


def topic_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view, message and participant counts and the time to first reply for each topic."""
    data = ForumData(spark, data_dir)
    return topics.topic_activity(data.topics, data.messages, data.logs, data.users)


TOPIC_ACTIVITY_SQL = f"""
WITH seen AS (
    SELECT t.id AS topic_id, count(l.user_id) AS views, count(DISTINCT l.user_id) AS viewers
    FROM forum_topics t
    LEFT JOIN forum_logs l
        ON object_id = t.id AND event_type = 'view_topic' AND server_response = 'success'
    GROUP BY t.id),
discussed AS (
    SELECT t.id AS topic_id, count(m.id) AS messages, count(DISTINCT m.user_id) AS writers,
        count(m.id) FILTER ({ANONYMOUS}) AS anon_messages,
        min(epoch_us(m.created_at) - epoch_us(t.created_at))
            FILTER (m.created_at >= t.created_at AND coalesce(m.user_id <> t.user_id, true))
            AS first_reply_us
    FROM forum_topics t
    LEFT JOIN forum_messages m ON m.topic_id = t.id
    LEFT JOIN forum_users u ON u.user_id = m.user_id
    GROUP BY t.id)
FROM seen JOIN discussed USING (topic_id)
"""


def live_topic_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily growth in the number of live topics, net of deletions."""
    data = ForumData(spark, data_dir)
    return topics.live_topic_growth(data.topics, data.logs)


LIVE_TOPIC_GROWTH_SQL = f"""
WITH lives AS (
    SELECT coalesce(created_at::DATE, DATE '-infinity') AS starts,
        greatest(starts, coalesce(min(log_time)::DATE, DATE 'infinity')) AS ends
    FROM forum_topics
    LEFT JOIN forum_logs
        ON object_id = id AND event_type = 'delete_topic' AND server_response = 'success'
    GROUP BY id, created_at)
SELECT day, started, ended, live_topics,
    100.0 * (live_topics - live_before) / nullif(live_before, 0) AS growth_pct
FROM (
    SELECT day, count(*) FILTER (starts = day) AS started, count(*) FILTER (ends = day) AS ended,
        count(*) FILTER (ends > day) AS live_topics, count(*) FILTER (starts < day) AS live_before
    FROM {LOG_DAYS} LEFT JOIN lives ON day BETWEEN starts AND ends GROUP BY day)
"""
