"""Alerts, range checks and server errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boardpulse.operators import alerts, errors, figures, report
from boardpulse.period import Period, utc_now
from boardpulse.plans.report_job import emit_alerts, warn_out_of_range
from boardpulse.queries.reports import DAILY_REPORT_SQL, REPORT_PERIOD
from boardpulse.queries.shared_sql import ACCEPTED, ANONYMOUS, string_member_sql
from boardpulse.sources.exports import read_alerts
from boardpulse.sources.tables import ForumData
from boardpulse.sources.workspace import materialize, new_scratch_path


def anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily anonymous-share and error-rate breaches to an alert file and return them."""
    data = ForumData(spark, data_dir)
    totals = report.daily_totals(data.logs, data.users)
    breaches = materialize(alerts.threshold_breaches(totals).drop("base_count"))
    emit_alerts(breaches, new_scratch_path(spark, "alerts"), utc_now())
    return breaches


ANOMALY_ALERTS_SQL = f"""
WITH kept AS {ACCEPTED}
FROM (
    SELECT day, 'anon_message_share' AS rule, avg(anonymous::INT) AS value, 0.8::DOUBLE AS threshold
    FROM kept WHERE event_type = 'write_message' GROUP BY day
    UNION ALL
    SELECT day, 'error_rate', avg((server_response = 'error')::INT), 0.5 FROM kept GROUP BY day)
WHERE value > threshold
"""


def export_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export alerts for the full log history to a file and read them back."""
    data = ForumData(spark, data_dir)
    breaches = alerts.threshold_breaches(report.daily_totals(data.logs, data.users))
    return read_alerts(
        spark, emit_alerts(breaches, new_scratch_path(spark, "alerts"), utc_now())
    )


EXPORT_ALERTS_SQL = ANOMALY_ALERTS_SQL


def adaptive_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily anonymous message share and error rate to rolling 14-day baselines."""
    data = ForumData(spark, data_dir)
    return alerts.adaptive_alerts(data.logs, data.users)


ADAPTIVE_ALERTS_SQL = f"""
WITH ratios AS (
    SELECT log_time::DATE AS day, 'anon_message_share' AS rule, avg(({ANONYMOUS})::INT) AS value
    FROM forum_logs LEFT JOIN forum_users USING (user_id)
    WHERE event_type = 'write_message' GROUP BY day
    UNION ALL
    SELECT log_time::DATE, 'error_rate', avg((server_response = 'error')::INT)
    FROM forum_logs GROUP BY 1),
history AS (
    SELECT r.day, r.rule, h.value, median(h.value) OVER (PARTITION BY r.day, r.rule) AS baseline
    FROM ratios r JOIN ratios h ON h.rule = r.rule AND r.day - h.day BETWEEN 1 AND 14),
norms AS (
    SELECT day, rule, baseline, median(abs(value - baseline)) AS spread
    FROM history GROUP BY day, rule, baseline HAVING count(*) >= 7)
SELECT *, coalesce(value - (baseline + 5 * spread) > 1e-9, false) AS is_anomaly
FROM ratios LEFT JOIN norms USING (day, rule)
"""


def metric_range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily report metric with its valid range, and log out-of-range values."""
    data = ForumData(spark, data_dir)
    checks = materialize(
        alerts.metric_range_checks(report.daily_report(data.logs, data.users))
    )
    warn_out_of_range(checks)
    return checks


METRIC_RANGE_CHECKS_SQL = f"""
SELECT day, metric, value,
    if(metric = 'topics_growth_pct', -100, 0)::DOUBLE AS lower_bound,
    if(metric IN ('anon_messages_pct', 'd1_retention_pct'), 100, NULL)::DOUBLE AS upper_bound,
    NOT coalesce(value < lower_bound OR value > upper_bound, false) AS in_range
FROM (SELECT day, COLUMNS(* EXCLUDE day)::DOUBLE FROM ({DAILY_REPORT_SQL}))
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE day)))
"""


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily error rate, overall and per event type."""
    data = ForumData(spark, data_dir)
    return figures.error_rate(data.logs, data.users)


ERROR_RATE_SQL = f"""
SELECT day, coalesce(kept.event_type, 'all') AS event_type, count(*) AS responses,
    count(*) FILTER (server_response = 'error') AS errors, errors / responses AS error_rate
FROM {ACCEPTED} kept GROUP BY GROUPING SETS ((day, kept.event_type), (day))
"""


def error_analysis(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return error counts and first and last error times per user and day in the given period."""
    return errors.error_analysis(ForumData(spark, data_dir).dated_logs, period)


ERROR_ANALYSIS_SQL = """
SELECT day, user_id, count(*) AS errors, min(log_time) AS first_time, max(log_time) AS last_time,
    first(event_type ORDER BY of_type DESC, event_type) AS top_event
FROM (
    SELECT *, log_time::DATE AS day,
        count(*) OVER (PARTITION BY log_time::DATE, user_id, event_type) AS of_type
    FROM forum_logs WHERE server_response = 'error')
WHERE day BETWEEN '2026-06-01' AND '2026-07-15' GROUP BY day, user_id
"""


def error_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily errors by event type and the reason in ``response_details``."""
    return errors.error_reasons(ForumData(spark, data_dir).logs)


ERROR_REASONS_SQL = f"""
SELECT log_time::DATE AS day, event_type, {string_member_sql("reason")} AS reason,
    count(*) AS errors, count(DISTINCT user_id) AS affected_users
FROM forum_logs WHERE server_response = 'error' GROUP BY ALL
"""


def error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive high-error-rate hours into incidents with time range and affected users."""
    return errors.error_incidents(ForumData(spark, data_dir).logs)


ERROR_INCIDENTS_SQL = """
WITH answered AS (
    SELECT user_id, date_trunc('hour', log_time) AS hour, server_response = 'error' AS failed
    FROM forum_logs),
bad_hours AS (
    SELECT hour, avg(failed::INT) AS rate,
        hour - row_number() OVER (ORDER BY hour) * INTERVAL 1 HOUR AS incident
    FROM answered GROUP BY hour HAVING count(*) >= 5 AND rate > 0.5)
SELECT min(hour) AS start_time, max(hour) + INTERVAL 1 HOUR AS end_time, count(*) AS responses,
    count(*) FILTER (failed) AS errors, count(DISTINCT user_id) FILTER (failed) AS affected_users,
    max(rate) AS peak_error_rate
FROM bad_hours JOIN answered USING (hour) GROUP BY incident
"""
