"""Build the daily report for all or selected days, and compare reports."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from boardpulse.functions.events import failed, is_event
from boardpulse.functions.ratios import (
    percent,
    percent_change,
    sum_if,
    mean_whole_seconds,
    decimal_sum,
)
from boardpulse.functions.times import to_day, micros_between
from boardpulse.model import REPORT_SCHEMA
from boardpulse.operators.calendar import filter_by_days, expand_days, with_previous_day
from boardpulse.operators.extracts import get_member_ids, with_anonymous_flag
from boardpulse.operators.sequence_rules import (
    STANDARD_POLICY,
    ValidationPolicy,
    is_accepted,
    sequence_rules,
    preaggregate_logs,
)
from boardpulse.operators.sessions import ends_session
from boardpulse.sources.workspace import Materializer, materialize

METRICS = tuple(REPORT_SCHEMA.fieldNames()[1:])

# Additive counts used to derive the error rate and anonymous message share at any time grain.
TRAFFIC_COUNTS = ("responses", "errors", "messages", "anon_messages")

# Absolute tolerance for comparing metrics. Smaller differences are floating-point noise.
TOLERANCE = 1e-9


def prune_logs_for_report(logs: DataFrame) -> DataFrame:
    """Shrink the logs for materialization without changing the resulting report.

    The report never reads ``object_id`` and only checks whether ``response_details`` is null.
    """
    details_placeholder = F.when(F.col("response_details").isNotNull(), "{}")
    null_object_id = F.lit(None).cast("string")
    return logs.withColumns(
        {"response_details": details_placeholder, "object_id": null_object_id}
    )


def aggregate_user_days(
    logs: DataFrame,
    users: DataFrame,
    policy: ValidationPolicy = STANDARD_POLICY,
    count_rules: bool = False,
    save: Materializer = materialize,
) -> DataFrame:
    """Validate the logs and aggregate activity per user and day.

    Aggregation runs before the join to users, so even a hot key contributes only one row per day.
    Role-dependent counts are computed for both visitors and members, and the matching set is
    selected after the join. ``count_rules`` adds a violation count column for each rule.
    """
    policy = policy if count_rules else policy.without_warnings()
    accepted = is_accepted()

    def build_counts(conditions: Mapping[str, Column]) -> list[Column]:
        return [
            sum_if(condition, "rows").alias(name)
            for name, condition in conditions.items()
        ]

    def build_role_counts(anonymous: Column) -> Column:
        accepted_for_role = policy.reason(anonymous).isNull()
        conditions = {
            "responses": accepted_for_role,
            "errors": accepted_for_role & failed(),
            "topics": accepted_for_role & is_event("create_topic"),
        }
        if count_rules:
            conditions |= {
                name: accepted & rule
                for name, rule in sequence_rules(anonymous).items()
            }
        return F.struct(*build_counts(conditions))

    # No sequence rule drops a message, a registration or the logout that ends a session.
    common_conditions = {
        "messages": accepted & is_event("write_message"),
        "sessions": ends_session(),
    }
    if count_rules:
        common_conditions |= {
            name: F.col("reason") == name for name in policy.row_rules()
        }
    session_us = F.when(ends_session(), micros_between("previous_time", "log_time"))
    user_counts = (
        preaggregate_logs(logs, policy, save)
        .groupBy("user_id", to_day().alias("day"))
        .agg(
            *build_counts(common_conditions),
            F.sum(session_us).alias("session_us"),
            F.max(accepted & is_event("registration")).alias("registered"),
            build_role_counts(F.lit(True)).alias("as_visitor"),
            build_role_counts(F.lit(False)).alias("as_member"),
        )
    )
    anonymous = F.col("anonymous")
    return (
        with_anonymous_flag(user_counts, get_member_ids(users))
        .withColumn(
            "own", F.when(anonymous, F.col("as_visitor")).otherwise(F.col("as_member"))
        )
        .withColumn("anon_messages", F.when(anonymous, F.col("messages")).otherwise(0))
        .select("*", "own.*")
        .drop("as_visitor", "as_member", "own")
    )


def is_active() -> Column:
    """Check whether an aggregated row includes any events that passed validation."""
    return F.col("responses") > 0


def user_days_window() -> WindowSpec:
    """Return a per-user window over :func:`aggregate_user_days`, ordered by day.

    With one row per user and day, partitions stay small even for hot keys.
    """
    return Window.partitionBy("user_id").orderBy("day")


def daily_totals(
    logs: DataFrame,
    users: DataFrame,
    policy: ValidationPolicy = STANDARD_POLICY,
    count_rules: bool = False,
    save: Materializer = materialize,
) -> DataFrame:
    """Compute the totals used by the report and the alerts, one row per day with logs.

    ``count_rules`` adds a violation count column for each of the policy's rules.
    """
    registration_day = F.when(F.col("registered"), F.col("day"))
    registered_yesterday = F.lag(registration_day).over(
        user_days_window()
    ) == F.date_sub("day", 1)
    rule_names = (
        [*policy.row_rules(), *policy.drop, *policy.warn] if count_rules else []
    )
    totals = (
        aggregate_user_days(logs, users, policy, count_rules, save)
        .withColumn("returned", registered_yesterday & is_active())
        .groupBy("day")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in (*TRAFFIC_COUNTS, "topics", "sessions", *rule_names)
            ],
            decimal_sum("session_us").alias("session_us"),
            F.count_if("registered").alias("registrants"),
            F.count_if("returned").alias("returned"),
        )
    )
    return with_previous_day(
        totals, previous_topics="topics", previous_registrants="registrants"
    )


def report_from_totals(totals: DataFrame) -> DataFrame:
    """Derive the seven report columns from :func:`daily_totals` for each day with accepted rows."""
    avg_duration = mean_whole_seconds(F.col("session_us"), F.col("sessions"))
    return totals.filter(is_active()).select(
        "day",
        F.col("registrants").alias("new_accounts"),
        percent("anon_messages", "messages").alias("anon_messages_pct"),
        F.col("messages").alias("total_messages"),
        percent_change(F.col("previous_topics"), F.col("topics")).alias(
            "topics_growth_pct"
        ),
        avg_duration.alias("avg_session_duration_sec"),
        percent("returned", "previous_registrants").alias("d1_retention_pct"),
    )


def daily_report(
    logs: DataFrame, users: DataFrame, policy: ValidationPolicy = STANDARD_POLICY
) -> DataFrame:
    """Validate the logs and compute the forum's metrics for each day with accepted rows.

    - ``new_accounts``: distinct users with a registration.
    - ``total_messages``, ``anon_messages_pct``: messages written, and the visitors' share of them.
    - ``topics_growth_pct``: the change in topics created against the previous calendar day.
    - ``avg_session_duration_sec``: the mean duration of the sessions that end that day.
    - ``d1_retention_pct``: the share of the previous day's registrants who are active that day.

    A metric whose denominator is zero is null.
    """
    return report_from_totals(daily_totals(logs, users, policy))


def days_affected_by(
    log_days: Collection[date], policy: ValidationPolicy = STANDARD_POLICY
) -> set[date]:
    """Return the days whose report can change when log rows are added on ``log_days``."""
    return expand_days(log_days, after=policy.lookback_days)


def report_for_days(
    logs: DataFrame,
    users: DataFrame,
    days: Collection[date],
    policy: ValidationPolicy = STANDARD_POLICY,
    save: Materializer = materialize,
) -> DataFrame:
    """Compute :func:`daily_report` for ``days``, reading only those days and their lookback."""
    input_logs = filter_by_days(logs, expand_days(days, before=policy.lookback_days))
    totals = daily_totals(input_logs, users, policy, save=save)
    return report_from_totals(totals).filter(F.col("day").isin(sorted(days)))


def unpivot_report(report: DataFrame) -> DataFrame:
    """Unpivot a report into ``(day, metric, value)`` rows, including null values."""
    metric_structs = [
        F.struct(F.lit(name).alias("metric"), F.col(name).cast("double").alias("value"))
        for name in METRICS
    ]
    return report.select("day", F.inline(F.array(*metric_structs)))


def diff_reports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the values that differ between two reports. A missing day's metrics count as null."""
    old_metrics = unpivot_report(old).withColumnRenamed("value", "old_value")
    new_metrics = unpivot_report(new).withColumnRenamed("value", "new_value")
    old_value = F.col("old_value")
    new_value = F.col("new_value")
    return old_metrics.join(new_metrics, ["day", "metric"], "full").filter(
        (old_value.isNull() != new_value.isNull())
        | (F.abs(old_value - new_value) > TOLERANCE)
    )
