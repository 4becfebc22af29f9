"""Report job: check, extract, validate, aggregate, export and alert for a date range."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardpulse.exceptions import AnomalyError
from boardpulse.operators.alerts import (
    THRESHOLDS,
    metric_range_checks,
    threshold_breaches,
)
from boardpulse.operators.calendar import filter_by_period
from boardpulse.operators.extracts import require_logs
from boardpulse.operators.report import daily_totals, report_from_totals
from boardpulse.operators.sequence_rules import STANDARD_POLICY, ValidationPolicy
from boardpulse.period import Period, utc_now
from boardpulse.sources.exports import export_alerts, export_report
from boardpulse.sources.workspace import Workspace

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReportResult:
    """Output paths of a report run, with per-rule counts of dropped rows and rows with warnings."""

    report_path: str
    alert_path: str | None
    dropped: Mapping[str, int]
    warned: Mapping[str, int]


def warn_out_of_range(checks: DataFrame) -> None:
    """Log a warning for each failed range check. Collects at most six rows per day."""
    for check in checks.filter(~F.col("in_range")).collect():
        logger.warning(
            "%s: %s = %s is out of range", check.day, check.metric, check.value
        )


def emit_alerts(alerts: DataFrame, folder: str, run_time: datetime) -> str | None:
    """Write the alert file, then log and return its path. Return None if there are no alerts."""
    path = export_alerts(alerts, folder, run_time)
    if path:
        logger.warning("anomalies found, see %s", path)
    return path


def _collect_daily_totals(
    logs: DataFrame, users: DataFrame, period: Period, policy: ValidationPolicy
) -> pa.Table:
    """Collect the period's totals to the driver: one row per day, regardless of log size."""
    require_logs(logs, period)
    logs_with_lookback = filter_by_period(
        logs, period.with_lookback(policy.lookback_days)
    )
    with Workspace(logs.sparkSession) as workspace:
        totals = daily_totals(
            logs_with_lookback, users, policy, count_rules=True, save=workspace.save
        )
        return totals.filter(F.col("day") >= period.first).toArrow()


def run_report(
    logs: DataFrame,
    users: DataFrame,
    folder: str,
    period: Period | None = None,
    policy: ValidationPolicy = STANDARD_POLICY,
    thresholds: Mapping[str, float] = THRESHOLDS,
    fail_on_alert: bool = False,
    run_time: datetime | None = None,
) -> ReportResult:
    """Write the report and any alerts for ``period`` (default: yesterday) to ``folder``.

    Raises before writing anything if the period has no logs. The logs are aggregated once into
    daily totals, which feed the rule counts, range checks, CSV and alerts. Alerts are emitted
    last, so the CSV is kept even when ``fail_on_alert`` raises an error.
    """
    period = period or Period.yesterday()
    run_time = run_time or utc_now()
    arrow_totals = _collect_daily_totals(logs, users, period, policy)
    totals = logs.sparkSession.createDataFrame(arrow_totals)

    drop_counts = {
        rule: sum(arrow_totals[rule].to_pylist())
        for rule in (*policy.row_rules(), *policy.drop)
    }
    warning_counts = {rule: sum(arrow_totals[rule].to_pylist()) for rule in policy.warn}
    logger.info("%s: rows dropped by rule: %s", period, drop_counts)
    logger.info("%s: rows kept with a warning: %s", period, warning_counts)

    report = report_from_totals(totals)
    warn_out_of_range(metric_range_checks(report))
    report_path = export_report(report, folder, run_time)
    logger.info("%s: report written to %s", period, report_path)
    alert_path = emit_alerts(
        threshold_breaches(totals, "day", thresholds), folder, run_time
    )
    if alert_path and fail_on_alert:
        raise AnomalyError(f"anomalies found, see {alert_path}")
    return ReportResult(report_path, alert_path, drop_counts, warning_counts)
