"""Graph analyses, predictions and scores."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from boardpulse.graphs import communities, identities, influence
from boardpulse.models import (
    automation,
    clustering,
    forecast,
    propensity,
    recommendations,
)
from boardpulse.period import Period
from boardpulse.queries.shared_sql import ANONYMOUS, string_member_sql
from boardpulse.sources.tables import ForumData

RECENT_REGISTRATIONS = Period(date(2026, 6, 29), date(2026, 7, 18))
RECENT_FIRST_DAYS = Period(date(2026, 6, 28), date(2026, 7, 12))
COMING_WEEK = Period(date(2026, 7, 13), date(2026, 7, 19))


def linked_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve user IDs linked by shared cookies or emails to a single identity."""
    data = ForumData(spark, data_dir)
    return identities.resolve_identities(data.logs, data.users)


LINKED_IDENTITIES_SQL = f"""
WITH RECURSIVE signs AS (
    SELECT DISTINCT user_id, 'cookie' AS kind, {string_member_sql("cookie")} AS sign
    FROM forum_logs SEMI JOIN forum_users USING (user_id)
    UNION ALL
    SELECT user_id, 'email',
        translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM forum_users),
links AS (
    SELECT a.user_id AS one, b.user_id AS other
    FROM signs a JOIN signs b USING (kind, sign) WHERE sign <> ''),
reached AS (
    SELECT user_id, user_id AS member FROM forum_users
    UNION
    SELECT user_id, other FROM reached JOIN links ON one = member)
SELECT user_id, min(member) AS identity_id, count(*) AS identity_size FROM reached GROUP BY user_id
"""


def user_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by replies to their topics, weighted by each replier's influence."""
    data = ForumData(spark, data_dir)
    return influence.compute_user_influence(data.messages, data.topics)


def discussion_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of users who mostly reply to one another's topics."""
    data = ForumData(spark, data_dir)
    return communities.detect_communities(data.messages, data.topics)


def predict_next_day_return(
    spark: SparkSession,
    data_dir: str,
    learn_until: date = date(2026, 6, 27),
    period: Period = RECENT_REGISTRATIONS,
) -> DataFrame:
    """Predict the probability that each new user returns the day after registering."""
    return propensity.predict_next_day_return(
        ForumData(spark, data_dir).logs, learn_until, period
    )


def predict_registration(
    spark: SparkSession,
    data_dir: str,
    learn_until: date = date(2026, 6, 20),
    period: Period = RECENT_FIRST_DAYS,
) -> DataFrame:
    """Predict the 7-day registration probability for new visitors who left without an account."""
    return propensity.predict_registration(
        ForumData(spark, data_dir).logs, learn_until, period
    )


def cluster_users(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Cluster users by event type distribution, e.g. into readers, writers and topic starters."""
    return clustering.cluster_users(ForumData(spark, data_dir).logs, k)


def recommend_topics(
    spark: SparkSession, data_dir: str, before: date = COMING_WEEK.first
) -> DataFrame:
    """Recommend ten unread topics per user using collaborative filtering on topic views."""
    data = ForumData(spark, data_dir)
    return recommendations.recommend_topics(data.logs, data.topics, before)


def forecast_hourly_load(
    spark: SparkSession, data_dir: str, period: Period = COMING_WEEK
) -> DataFrame:
    """Forecast hourly event counts by event type for the given period."""
    return forecast.forecast_hourly_load(ForumData(spark, data_dir).logs, period)


def detect_automated_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users for bot or spam behaviour, with their contribution to anonymous-share alerts."""
    data = ForumData(spark, data_dir)
    return automation.detect_automated_users(data.logs, data.users, data.messages)


DETECT_AUTOMATED_USERS_SQL = f"""
WITH actions AS (
    SELECT user_id, {ANONYMOUS} AS anonymous, event_type = 'write_message' AS is_message,
        avg(anonymous::INT) FILTER (is_message) OVER (PARTITION BY log_time::DATE) > 0.8 AS alerted,
        count(*) OVER (PARTITION BY user_id, date_trunc('minute', log_time)) AS in_minute,
        count(DISTINCT hour(log_time)) OVER (PARTITION BY user_id, log_time::DATE) AS hours_awake
    FROM forum_logs LEFT JOIN forum_users USING (user_id)),
activity AS (
    SELECT user_id, anonymous, count(*) AS event_count,
        count(*) FILTER (is_message AND anonymous AND alerted) AS alert_messages,
        count(*) FILTER (in_minute >= 4) / (count(*) + 10) AS burst_share,
        greatest(max(hours_awake) - 16, 0) / 8 AS sleepless_share
    FROM actions GROUP BY user_id, anonymous),
texts AS (
    SELECT user_id, (count(*) - count(DISTINCT content)) / (count(*) + 10) AS repeated
    FROM forum_messages GROUP BY user_id)
SELECT user_id, anonymous, event_count, alert_messages, burst_share,
    coalesce(repeated, 0) AS repeat_share, sleepless_share,
    1 - (1 - burst_share) * (1 - repeat_share) * (1 - sleepless_share) AS score,
    score > 0.5 AS is_automated
FROM activity LEFT JOIN texts USING (user_id)
"""
