"""Tests for the report job's output files, logging and error handling."""

from __future__ import annotations

import logging
from datetime import timedelta
from functools import partial

import pytest

from boardpulse.exceptions import AnomalyError, NoLogsError, WriteConflictError
from boardpulse.period import Period, utc_now
from boardpulse.plans.report_job import run_report
from boardpulse.sources.exports import read_report
from boardpulse.sources.files import Files
from tests import worked_example
from tests.builders import make_log_row, parse_time, make_logs_df, make_users_df
from tests.compare import values

CSV_NAME = "result_file_2026-06-05_06-30-00.csv"
ALERT_NAME = "report_2026-06-05_06-30-00.txt"
HEADER = (
    "day,new_accounts,anon_messages_pct,total_messages,topics_growth_pct,"
    "avg_session_duration_sec,d1_retention_pct"
)


@pytest.fixture
def run(spark, tmp_path):
    logs = make_logs_df(spark, *worked_example.LOG_EVENTS)
    users = make_users_df(spark, *worked_example.USERS)
    job = partial(
        run_report, logs, users, str(tmp_path), run_time=parse_time("06-05 06:30")
    )
    return lambda period, **options: job(Period.parse(period), **options)


def list_visible_files(directory):
    return sorted(
        path.name for path in directory.iterdir() if not path.name.startswith(".")
    )


def test_day_without_anomalies_writes_one_csv_and_no_alert_file(run, tmp_path, caplog):
    caplog.set_level(logging.INFO, "boardpulse")
    result = run("2026-06-01")
    assert list_visible_files(tmp_path) == [CSV_NAME]
    lines = (tmp_path / CSV_NAME).read_text().splitlines()
    assert lines == [HEADER, "2026-06-01,1,50.0,2,50.0,1201,50.0"]
    assert result.alert_path is None
    violation_counts = {rule: count for rule, count in result.dropped.items() if count}
    assert violation_counts == {"repeated_logout": 1, "unregistered_topic": 1}
    assert result.warned == {"orphan_logout": 0, "logged_out_topic": 1}
    assert "'repeated_logout': 1" in caplog.text


def test_period_report_is_sorted_by_day_with_one_line_per_alert(spark, run, tmp_path):
    result = run("2026-05-20..2026-06-10")
    assert list(map(tuple, read_report(spark, result.report_path).collect())) == (
        worked_example.EXPECTED_REPORT
    )
    assert (tmp_path / ALERT_NAME).read_text().splitlines() == [
        "2026-06-02 anon_message_share 1.0 exceeds 0.8",
        "2026-06-02 error_rate 0.75 exceeds 0.5",
    ]


def test_day_without_logs_fails_before_writing(run, tmp_path):
    with pytest.raises(NoLogsError, match="2026-06-03"):
        run("2026-06-03")
    assert list_visible_files(tmp_path) == []


def test_fail_on_alert_raises_after_writing_csv(run, tmp_path):
    with pytest.raises(AnomalyError):
        run("2026-06-02", fail_on_alert=True)
    assert list_visible_files(tmp_path) == [ALERT_NAME, CSV_NAME]


def test_failed_run_leaves_no_partial_file(run, tmp_path, monkeypatch):
    def raise_os_error(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Files, "publish", raise_os_error)
        run("2026-06-01")
    assert list_visible_files(tmp_path) == []
    run("2026-06-01")
    assert list_visible_files(tmp_path) == [CSV_NAME]


def test_existing_report_is_not_overwritten(run, tmp_path):
    (tmp_path / CSV_NAME).write_text("earlier")
    with pytest.raises(WriteConflictError):
        run("2026-06-01")
    assert (tmp_path / CSV_NAME).read_text() == "earlier"


def test_writes_only_header_when_all_rows_are_dropped(spark, tmp_path):
    logs = make_logs_df(spark, make_log_row("visitor", "06-01 10:00", "create_topic"))
    run_report(logs, make_users_df(spark), str(tmp_path), Period.parse("2026-06-01"))
    (path,) = tmp_path.glob("*.csv")
    assert path.read_text().splitlines() == [HEADER]


def test_period_defaults_to_yesterday(spark, tmp_path):
    yesterday = utc_now() - timedelta(days=1)
    logs = make_logs_df(
        spark,
        make_log_row("u", yesterday, "login"),
        make_log_row("u", utc_now(), "logout"),
    )
    result = run_report(logs, make_users_df(spark), str(tmp_path))
    assert values(read_report(spark, result.report_path), "day") == [yesterday.date()]
