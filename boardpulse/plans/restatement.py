"""Compute the impact of late-arriving log rows on published reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardpulse.functions.times import timestamp_ntz_literal
from boardpulse.model import LOGS
from boardpulse.operators.calendar import (
    collect_distinct_days,
    filter_by_days,
    expand_days,
)
from boardpulse.operators.extracts import deduplicate_log_records
from boardpulse.operators.report import (
    days_affected_by,
    diff_reports,
    report_for_days,
    prune_logs_for_report,
)
from boardpulse.operators.schema_rules import is_loadable
from boardpulse.operators.sequence_rules import STANDARD_POLICY, ValidationPolicy
from boardpulse.sources.workspace import materialize


def restate_reports(
    logs: DataFrame,
    users: DataFrame,
    incoming_logs: DataFrame,
    published_before: date,
    policy: ValidationPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return the report values that change when the late rows in ``incoming_logs`` are added.

    A row is late if it is loadable, predates ``published_before`` and has a key not yet in
    ``logs``. Only the logs needed for the affected days are read, in a single scan, and the report
    is computed with and without the late rows.
    """
    late_candidates = incoming_logs.filter(
        F.col("log_time") < timestamp_ntz_literal(published_before)
    )
    affected_days = days_affected_by(collect_distinct_days(late_candidates), policy)
    logs_with_lookback = filter_by_days(
        logs, expand_days(affected_days, before=policy.lookback_days)
    )
    stored_logs = materialize(
        prune_logs_for_report(logs_with_lookback).select(*LOGS.columns)
    )

    deduplicated = deduplicate_log_records(
        prune_logs_for_report(late_candidates.filter(is_loadable())), keep="first"
    )
    late_logs = deduplicated.join(stored_logs, list(LOGS.key), "left_anti")
    combined_logs = stored_logs.unionByName(
        materialize(late_logs.select(*LOGS.columns))
    )
    return diff_reports(
        report_for_days(stored_logs, users, affected_days, policy),
        report_for_days(combined_logs, users, affected_days, policy),
    )
