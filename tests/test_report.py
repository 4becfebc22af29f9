"""Tests for the daily report, its variants and its alerts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from boardpulse.model import REPORT_SCHEMA
from boardpulse.operators import alerts, figures, report
from boardpulse.operators.sequence_rules import (
    STANDARD_POLICY,
    STRICT_POLICY,
    ValidationPolicy,
    validate_logs,
)
from boardpulse.sources.tables import ForumData
from tests import worked_example
from tests.builders import make_log_row, make_df, make_logs_df, on, user, make_users_df
from tests.compare import assert_same_rows, collect_rows, values


@pytest.fixture
def example(spark):
    return make_logs_df(spark, *worked_example.LOG_EVENTS), make_users_df(
        spark, *worked_example.USERS
    )


def test_daily_report_matches_worked_example(example):
    assert collect_rows(report.daily_report(*example)) == worked_example.EXPECTED_REPORT


def test_additional_metrics_match_worked_example(example):
    is_june_first = F.col("day") == on("06-01")
    gaps = figures.avg_auth_gap(*example).filter(is_june_first)
    assert collect_rows(gaps, "gap_count", "avg_gap_sec") == [(5, 18_420)]
    visitors = figures.pre_registration_visitors(*example).filter(is_june_first)
    assert values(visitors, "active_day_before") == [1]
    messages = figures.two_day_messages(example[0]).filter(is_june_first)
    assert values(messages, "two_day_messages") == [3]
    overall_rates = figures.error_rate(*example).filter(F.col("event_type") == "all")
    assert [rate for _, rate in collect_rows(overall_rates, "day", "error_rate")] == [
        0.0,
        0.1,
        0.75,
        0.0,
    ]


def test_report_is_independent_of_row_order_and_partitioning(spark, configure, example):
    configure("spark.sql.shuffle.partitions", 3)
    shuffled_df = make_logs_df(spark, *reversed(worked_example.LOG_EVENTS)).repartition(
        5
    )
    assert (
        collect_rows(report.daily_report(shuffled_df, example[1]))
        == worked_example.EXPECTED_REPORT
    )


def test_retention_excludes_dropped_rows(spark):
    logs = make_logs_df(
        spark,
        make_log_row("visitor", "06-01 10:00", "registration"),
        make_log_row("visitor", "06-02 10:00", "create_topic"),
        make_log_row("other", "06-02 10:00", "view_topic"),
        make_log_row("visitor", "06-03 10:00", "create_topic"),
    )
    result_df = report.daily_report(logs, make_users_df(spark, user("visitor", "")))
    assert collect_rows(result_df, "day", "d1_retention_pct") == [
        (on("06-01"), None),
        (on("06-02"), 0.0),
    ]


def test_session_duration_is_unaffected_by_dst_transition(spark, configure):
    configure("spark.sql.session.timeZone", "Europe/Berlin")
    logs = make_logs_df(
        spark,
        make_log_row("u", "03-29 01:30", "login"),
        make_log_row("u", "03-29 03:30", "logout"),
    )
    assert values(
        report.daily_report(logs, make_users_df(spark)), "avg_session_duration_sec"
    ) == [7200]


@pytest.mark.parametrize(
    "policy", [STANDARD_POLICY, STRICT_POLICY], ids=["standard", "strict"]
)
def test_report_for_days_matches_full_report(spark, awkward, policy):
    data = ForumData(spark, awkward)
    days = [on("06-02"), on("06-24"), on("07-01")]
    expected_df = report.daily_report(data.logs, data.users, policy).filter(
        F.col("day").isin(days)
    )
    assert_same_rows(
        report.report_for_days(data.logs, data.users, days, policy), expected_df
    )


@pytest.mark.parametrize(
    "policy",
    [
        STANDARD_POLICY,
        STRICT_POLICY,
        ValidationPolicy(drop=("logged_out_topic",), warn=("unregistered_topic",)),
    ],
    ids=["standard", "strict", "custom"],
)
def test_daily_totals_match_row_level_validation(spark, awkward, policy):
    data = ForumData(spark, awkward)
    validation_results = collect_rows(
        validate_logs(data.logs, data.users, policy), "reason", "warning"
    )
    totals = report.daily_totals(
        data.logs, data.users, policy, count_rules=True
    ).toArrow()
    assert sum(totals["responses"].to_pylist()) == sum(
        reason is None for reason, _ in validation_results
    )
    for rule in (*policy.row_rules(), *policy.drop, *policy.warn):
        assert sum(totals[rule].to_pylist()) == sum(
            rule in result for result in validation_results
        )


def test_both_alerts_fire_only_on_anomalous_day(example):
    breaches = alerts.threshold_breaches(report.daily_totals(*example))
    assert collect_rows(breaches, "day", "rule", "value") == [
        (on("06-02"), "anon_message_share", 1.0),
        (on("06-02"), "error_rate", 0.75),
    ]


def test_ratio_equal_to_threshold_does_not_alert(spark):
    messages = [
        make_log_row(
            "member" if n < 2 else "visitor", f"06-01 0{n}:00", "write_message"
        )
        | {"server_response": "error" if n % 2 else "success"}
        for n in range(10)
    ]
    totals = report.daily_totals(
        make_logs_df(spark, *messages), make_users_df(spark, user("member", "Ann"))
    )
    assert values(alerts.alert_ratios(totals, "day"), "value") == [0.5, 0.8]
    assert collect_rows(alerts.threshold_breaches(totals)) == []


def test_range_checks_flag_invalid_values_and_allow_nulls(spark):
    row = {
        "day": on("06-01"),
        "new_accounts": -1,
        "anon_messages_pct": float("nan"),
        "topics_growth_pct": -100.0,
        "d1_retention_pct": 120.0,
    }
    checks = alerts.metric_range_checks(make_df(spark, REPORT_SCHEMA, [row]))
    assert checks.count() == len(report.METRICS)
    failed_metrics = values(checks.filter(~F.col("in_range")), "metric")
    assert failed_metrics == ["anon_messages_pct", "d1_retention_pct", "new_accounts"]
