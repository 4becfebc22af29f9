"""Daily report queries, jobs and variants."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from boardpulse.operators import figures, metrics, report
from boardpulse.operators.sequence_rules import STRICT_POLICY
from boardpulse.period import Period, utc_now
from boardpulse.plans import restatement
from boardpulse.plans.report_job import run_report
from boardpulse.queries.shared_sql import (
    ACCEPTED,
    LOADABLE,
    LOG_COLUMNS,
    WELL_FORMED,
    accepted_sql,
    report_sql,
    well_formed_sql,
)
from boardpulse.sources.exports import export_report, read_report
from boardpulse.sources.tables import ForumData
from boardpulse.sources.workspace import new_scratch_path

REPORT_DAY = date(2026, 7, 1)
REPORT_PERIOD = Period(date(2026, 6, 1), date(2026, 7, 15))


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily signups, messages, anonymous share, topic growth, session length, retention."""
    data = ForumData(spark, data_dir)
    return report.daily_report(data.logs, data.users)


DAILY_REPORT_SQL = report_sql(ACCEPTED)


def strict_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily report from successful events only; logouts and topics require a login."""
    data = ForumData(spark, data_dir)
    return report.daily_report(data.logs, data.users, STRICT_POLICY)


STRICT_DAILY_REPORT_SQL = report_sql(f"""(
    SELECT * FROM {well_formed_sql("(FROM forum_logs WHERE server_response = 'success')")}
    WHERE (event_type NOT IN ('logout', 'create_topic') OR previous_event = 'login')
        AND NOT (event_type = 'create_topic' AND anonymous))""")


def period_report_job(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Run the report job for a date range and read back its CSV output."""
    data = ForumData(spark, data_dir)
    run = run_report(
        data.dated_logs, data.users, new_scratch_path(spark, "report"), period
    )
    return read_report(spark, run.report_path)


PERIOD_REPORT_JOB_SQL = (
    f"FROM ({DAILY_REPORT_SQL}) WHERE day BETWEEN '2026-06-01' AND '2026-07-15'"
)


def daily_report_job(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Run the report job for one day and read back its CSV output."""
    return period_report_job(spark, data_dir, Period.of_day(day))


DAILY_REPORT_JOB_SQL = f"FROM ({DAILY_REPORT_SQL}) WHERE day = '2026-07-01'"


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the report for the full log history to a single CSV file and read it back."""
    path = export_report(
        daily_report(spark, data_dir), new_scratch_path(spark, "report"), utc_now()
    )
    return read_report(spark, path)


EXPORT_CSV_SQL = DAILY_REPORT_SQL


def _per_day_sql(metric_expr: str) -> str:
    return f"SELECT day, {metric_expr} FROM {well_formed_sql()} GROUP BY day"


def new_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct users who registered on each day."""
    return metrics.new_accounts(ForumData(spark, data_dir).logs)


NEW_ACCOUNTS_SQL = _per_day_sql(
    "count(DISTINCT user_id) FILTER (event_type = 'registration') AS new_accounts"
)


def total_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per day."""
    return metrics.total_messages(ForumData(spark, data_dir).logs)


TOTAL_MESSAGES_SQL = _per_day_sql(
    "count(*) FILTER (event_type = 'write_message') AS total_messages"
)


def anon_messages_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily percentage of messages written by anonymous users."""
    data = ForumData(spark, data_dir)
    return metrics.anon_messages_pct(data.logs, data.users)


ANON_MESSAGES_PCT_SQL = _per_day_sql(
    "100 * avg(anonymous::INT) FILTER (event_type = 'write_message') AS anon_messages_pct"
)


def topics_growth_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percent change in topics created relative to the previous calendar day."""
    data = ForumData(spark, data_dir)
    return metrics.topics_growth_pct(data.logs, data.users)


TOPICS_GROWTH_PCT_SQL = f"""
WITH daily AS (
    {_per_day_sql("count(*) FILTER (event_type = 'create_topic' AND NOT anonymous) AS n")})
SELECT d.day, 100 * (d.n - p.n) / nullif(p.n, 0) AS topics_growth_pct
FROM daily d LEFT JOIN daily p ON p.day = d.day - 1
"""


def avg_session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean session duration (login to logout) in whole seconds, by logout date."""
    return metrics.avg_session_duration(ForumData(spark, data_dir).logs)


AVG_SESSION_DURATION_SQL = f"""
SELECT day, avg_session_duration_sec
FROM ({_per_day_sql("count(*)")}) LEFT JOIN ({DAILY_REPORT_SQL}) USING (day)
"""


def d1_retention_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute D1 retention: the percentage of the previous day's registrants active on each day."""
    data = ForumData(spark, data_dir)
    return metrics.d1_retention_pct(data.logs, data.users)


D1_RETENTION_PCT_SQL = f"""
WITH daily AS ({NEW_ACCOUNTS_SQL})
SELECT d.day, if(p.new_accounts > 0, coalesce(d1_retention_pct, 0), NULL) AS d1_retention_pct
FROM daily d LEFT JOIN ({DAILY_REPORT_SQL}) r USING (day) LEFT JOIN daily p ON p.day = d.day - 1
"""


def restate_reports(
    spark: SparkSession, data_dir: str, published_before: date = date(2026, 7, 20)
) -> DataFrame:
    """Return the published report metrics that change when late-arriving logs are included."""
    data = ForumData(spark, data_dir)
    return restatement.restate_reports(
        data.dated_logs, data.users, data.incoming_logs, published_before
    )


COMPLETED_LOG = f"""(
    SELECT {LOG_COLUMNS} FROM forum_logs
    UNION ALL
    SELECT {LOG_COLUMNS} FROM incoming_logs ANTI JOIN forum_logs USING (user_id, log_time)
    WHERE {LOADABLE} AND log_time < '2026-07-20'
    QUALIFY row_number() OVER (PARTITION BY user_id, log_time ORDER BY record_no) = 1)"""

RESTATE_REPORTS_SQL = f"""
WITH published AS (SELECT day, COLUMNS(* EXCLUDE day)::DOUBLE FROM ({DAILY_REPORT_SQL})),
restated AS (
    SELECT day, COLUMNS(* EXCLUDE day)::DOUBLE FROM ({report_sql(accepted_sql(COMPLETED_LOG))}))
SELECT day, metric, old_value, new_value
FROM (FROM published UNPIVOT (old_value FOR metric IN (COLUMNS(* EXCLUDE day))))
FULL JOIN (FROM restated UNPIVOT (new_value FOR metric IN (COLUMNS(* EXCLUDE day))))
    USING (day, metric)
WHERE coalesce(abs(old_value - new_value) > 1e-9, true)
"""


def report_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly, monthly and all-time metrics, counting distinct users per period."""
    data = ForumData(spark, data_dir)
    return figures.report_rollup(data.logs, data.users)


REPORT_ROLLUP_SQL = f"""
WITH kept AS {ACCEPTED},
periods AS (
    SELECT 'week' AS grain, date_trunc('week', day)::DATE AS period_start, * FROM kept
    UNION ALL SELECT 'month', date_trunc('month', day)::DATE, * FROM kept
    UNION ALL SELECT 'all', min(day) OVER (), * FROM kept)
SELECT grain, period_start, count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (event_type = 'registration') AS new_accounts,
    count(*) FILTER (event_type = 'write_message') AS total_messages,
    100 * avg(anonymous::INT) FILTER (event_type = 'write_message') AS anon_messages_pct,
    count(*) FILTER (event_type = 'create_topic') AS topics_created,
    avg((server_response = 'error')::INT) AS error_rate
FROM periods GROUP BY grain, period_start
"""


def two_day_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily message counts with a trailing two-day total."""
    return figures.two_day_messages(ForumData(spark, data_dir).logs)


TWO_DAY_MESSAGES_SQL = f"""
WITH daily AS (
    SELECT log_time::DATE AS day, count(*) FILTER (event_type = 'write_message') AS messages
    FROM forum_logs WHERE {WELL_FORMED} GROUP BY day)
SELECT d.day, d.messages AS day_messages, d.messages + coalesce(p.messages, 0) AS two_day_messages
FROM daily d LEFT JOIN daily p ON p.day = d.day - 1
"""


def avg_auth_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean gap between consecutive login/logout events in a trailing two-day window."""
    data = ForumData(spark, data_dir)
    return figures.avg_auth_gap(data.logs, data.users)


AVG_AUTH_GAP_SQL = f"""
WITH kept AS {ACCEPTED},
gaps AS (
    SELECT d.day,
        epoch_us(log_time)
            - lag(epoch_us(log_time)) OVER (PARTITION BY d.day, user_id ORDER BY log_time) AS gap
    FROM (SELECT DISTINCT day FROM kept) d
    LEFT JOIN kept k ON k.day IN (d.day, d.day - 1) AND event_type IN ('login', 'logout'))
SELECT day, count(gap) AS gap_count, (sum(gap) // (count(gap) * 1000000))::BIGINT AS avg_gap_sec
FROM gaps GROUP BY day
"""


def pre_registration_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's registrants who were active before their registration date."""
    data = ForumData(spark, data_dir)
    return figures.pre_registration_visitors(data.logs, data.users)


PRE_REGISTRATION_VISITORS_SQL = f"""
WITH active AS (
    SELECT user_id, day, bool_or(event_type = 'registration') AS registered
    FROM {ACCEPTED} GROUP BY user_id, day)
SELECT a.day,
    count(DISTINCT a.user_id) FILTER (a.registered) AS registrants,
    count(DISTINCT b.user_id) FILTER (b.day = a.day - 1) AS active_day_before,
    count(DISTINCT b.user_id) AS active_earlier
FROM active a LEFT JOIN active b ON a.registered AND b.user_id = a.user_id AND b.day < a.day
GROUP BY a.day
"""
